"""Social-post engagement: flatten fetched feed pages and report tags, views and timing.

A page holds up to a hundred posts; a post fetched on two pages keeps the copy
from the latest fetch (then the highest page number). Flattening is one
``explode`` and one aggregation by post id; every report then reads the
flat posts table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import (
    epoch_to_local,
    equal_width_bin,
    extract_hashtags,
    month_label,
    month_start,
    nested_count,
)
from quarry.operators.relational import top_k
from quarry.session import write_version
from quarry.sources.tables import load_table

FEED_TZ = "Europe/Moscow"

# Parts of the day: label, first hour, last hour (inclusive).
DAY_PARTS = [("До 6:00", 0, 6), ("До 12:00", 7, 12), ("До 18:00", 13, 18), ("До 00:00", 19, 23)]

POST_COLUMNS = ["post_id", "posted_at", "text", "tags", "views", "likes", "comments", "reposts", "fetched_at"]


def flatten_pages(pages: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """One row per post occurrence on a page, with flat counts, local time and hashtags."""
    items = pages.select("page_no", "fetched_at", F.explode("response.items").alias("p"))
    return items.select(
        F.col("p.id").alias("post_id"),
        epoch_to_local(F.col("p.date"), tz).alias("posted_at"),
        F.col("p.text").alias("text"),
        extract_hashtags(F.col("p.text")).alias("tags"),
        nested_count(F.col("p.views")).alias("views"),
        nested_count(F.col("p.likes")).alias("likes"),
        nested_count(F.col("p.comments")).alias("comments"),
        nested_count(F.col("p.reposts")).alias("reposts"),
        "fetched_at",
        "page_no",
    )


def latest_copies(occurrences: DataFrame) -> DataFrame:
    """Keep each post's copy from the latest fetch, then the highest page number."""
    payload = F.struct(*[F.col(c) for c in POST_COLUMNS])
    latest = occurrences.groupBy("post_id").agg(
        F.max_by(payload, F.struct("fetched_at", "page_no")).alias("_p")
    )
    return latest.select("_p.*")


def normalize_posts(pages: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    return latest_copies(flatten_pages(pages, tz))


def top_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent lower-cased tags; share is over all tag occurrences, before the cut."""
    tags = posts.select(F.explode(F.transform("tags", F.lower)).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.select(F.sum("occurrences")).scalar()
    shared = counts.withColumn("share", F.col("occurrences") / total)
    ranked = top_k(shared, [F.col("occurrences").desc(), F.col("tag")], k)
    return ranked.select("rank", "tag", "occurrences", "share")


def top_tags_by_views(posts: DataFrame, k: int = 10) -> DataFrame:
    tags = posts.select(F.explode(F.transform("tags", F.lower)).alias("tag"), "views")
    means = tags.groupBy("tag").agg(F.avg("views").alias("mean_views")).filter(F.col("mean_views").isNotNull())
    ranked = top_k(means, [F.col("mean_views").desc(), F.col("tag")], k)
    return ranked.select("rank", "tag", "mean_views")


def monthly_views(posts: DataFrame) -> DataFrame:
    month = month_start("posted_at")
    return (
        posts.groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("views").alias("mean_views"))
        .select("month", month_label("month").alias("month_label"), "posts", "mean_views")
    )


def length_vs_views(posts: DataFrame, bins: int = 20) -> DataFrame:
    """Mean views per equal-width band of text length (code points)."""
    rated = posts.filter(F.col("views").isNotNull() & F.col("text").isNotNull()).select(
        F.length("text").alias("length"), "views"
    )
    lo = rated.select(F.min("length").cast("double")).scalar()
    hi = rated.select(F.max("length").cast("double")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    binned = rated.withColumn("bin", equal_width_bin("length", lo, hi, bins))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("views").alias("mean_views")
    ).select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        "posts",
        "mean_views",
    )


def part_of_day(ts: str) -> Column:
    """Number of the part of the day, from 1; null without a time."""
    hour = F.hour(ts)
    return F.coalesce(*[F.when(hour.between(first, last), i) for i, (_, first, last) in enumerate(DAY_PARTS, start=1)])


def daypart_views(posts: DataFrame) -> DataFrame:
    """Mean views in the four parts of the day; always four rows, 0 for an empty part."""
    means = posts.groupBy(part_of_day("posted_at").alias("part_order")).agg(F.avg("views").alias("mean_views"))
    labels = posts.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("day_part"), F.lit(i).alias("part_order"))
                    for i, (name, _, _) in enumerate(DAY_PARTS, start=1)
                ]
            )
        )
    )
    return labels.join(means, "part_order", "left").select(
        "day_part", "part_order", F.coalesce(F.col("mean_views"), F.lit(0.0)).alias("mean_views")
    )


def posting_plan(posts: DataFrame) -> DataFrame:
    """Mean likes, comments and reposts of each tag's posts by part of the day, best part first.

    Tags differ by more than case, and a tag repeated in a post counts once. Posts
    without a time have a null part, which comes last on ties.
    """
    tags = F.array_distinct(F.transform("tags", F.lower))
    tagged = posts.select(F.explode(tags).alias("tag"), part_of_day("posted_at").alias("part"), "likes", "comments", "reposts")
    means = tagged.groupBy("tag", "part").agg(
        F.count(F.lit(1)).alias("posts"), *[F.avg(c).alias(f"mean_{c}") for c in ("likes", "comments", "reposts")]
    )
    best = Window.partitionBy("tag").orderBy(F.col("mean_likes").desc_nulls_last(), F.col("part").asc_nulls_last())
    name = F.element_at(F.array(*[F.lit(label) for label, _, _ in DAY_PARTS]), F.col("part"))
    return means.select(
        "tag", name.alias("day_part"), "posts", "mean_likes", "mean_comments", "mean_reposts", F.row_number().over(best).alias("rank")
    )


def top_tags_liked(posts: DataFrame, threshold: int = 100, k: int = 10) -> DataFrame:
    return top_tags(posts.filter(F.col("likes") > threshold), k)


def top_tags_commented(posts: DataFrame, threshold: int = 3, k: int = 10) -> DataFrame:
    return top_tags(posts.filter(F.col("comments") > threshold), k)


# ---------------------------------------------------------------- jobs


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_posts(load_table(spark, data_dir, "feed_pages"))


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_version(_posts(spark, data_dir), "posts")


def top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags(_posts(spark, data_dir))


def top_tags_by_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags_by_views(_posts(spark, data_dir))


def monthly_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_views(_posts(spark, data_dir))


def length_vs_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_vs_views(_posts(spark, data_dir))


def daypart_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daypart_views(_posts(spark, data_dir))


def posting_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting_plan(_posts(spark, data_dir))


def top_tags_liked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags_liked(_posts(spark, data_dir))


def top_tags_commented_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags_commented(_posts(spark, data_dir))
