"""Staff analytics: headcount, attrition and pay reports over the staff table.

Group keys are compared exactly (case and blanks included) and a null key
forms its own group, as in SQL. Every report is one aggregation with partial
aggregation map-side; ranks are taken over the aggregated groups, which are
few, so no window ever runs over the staff table itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import bucketize
from quarry.operators.relational import global_rank, join_dimension, top_k
from quarry.session import ship_library
from quarry.sources.tables import load_table

# Five-year age bands: upper bounds (exclusive) and labels, lowest first.
AGE_BAND_EDGES = [25, 30, 35, 40, 45, 50, 55, 60, 65]
AGE_BAND_LABELS = [
    "less than 25",
    "25 - 30",
    "30 - 35",
    "35 - 40",
    "40 - 45",
    "45 - 50",
    "50 - 55",
    "55 - 60",
    "60 - 65",
    "more than 65",
]

# What performance scores may depend on.
SCORE_FACTORS = ["manager_name", "department", "sex", "racedesc", "maritaldesc", "employee_source"]


def chi_square_tail(x: float | None, dof: int | None) -> float | None:
    """Probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``x``; null without degrees."""
    if x is None or not dof:
        return None
    if x <= 0:
        return 1.0
    half = x / 2
    odd = dof % 2
    terms = (math.exp((i + odd / 2) * math.log(half) - half - math.lgamma(i + odd / 2 + 1)) for i in range(dof // 2))
    return (math.erfc(math.sqrt(half)) if odd else 0.0) + math.fsum(terms)


def staff_dependence_tests(hr: DataFrame, level: float = 0.05) -> DataFrame:
    """Chi-square test of performance scores against each of ``SCORE_FACTORS``.

    Values that differ only in case or outer spaces are equal. Rows without a
    score or factor are left out of that test. The staff table is read
    once; all else works on its counts by factor level and score.
    """
    ship_library(hr.sparkSession)
    plain = lambda c: F.lower(F.trim(c))
    factors = F.array(*[F.struct(F.lit(c).alias("factor"), plain(c).alias("value")) for c in SCORE_FACTORS])
    rows = hr.select(plain("performance_score").alias("score"), F.inline(factors)).dropna()
    cells = rows.groupBy("factor", "value", "score").agg(F.count(F.lit(1)).alias("n"))
    total = lambda *keys: F.sum("n").over(Window.partitionBy("factor", *keys))
    cells = cells.withColumn("staff", total()).withColumn("expected", total("value") * total("score") / F.col("staff"))
    tests = cells.groupBy("factor").agg(
        F.max("staff").alias("staff"),
        # A cell without staff adds what is expected in it.
        (F.sum((F.col("n") - F.col("expected")) ** 2 / F.col("expected")) + F.max("staff") - F.sum("expected")).alias("chi"),
        F.count_distinct("value").alias("levels"),
        F.count_distinct("score").alias("scores"),
    )
    named = hr.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in SCORE_FACTORS])).alias("factor"))
    dof = (F.col("levels") - 1) * (F.col("scores") - 1)
    tests = named.join(tests, "factor", "left").withColumn("dof", dof).withColumn("chi_square", F.when(F.col("dof") == 0, 0.0).otherwise(F.greatest("chi", F.lit(0.0))))
    tests = tests.withColumn("chi_square", F.when(F.col("dof").isNotNull(), F.col("chi_square")))
    strength = F.sqrt(F.col("chi_square") / (F.col("staff") * (F.least("levels", "scores") - 1)))
    tail = F.udf(lambda x, dof: chi_square_tail(x, dof), "double")("chi_square", "dof")
    return tests.select(
        "factor",
        F.coalesce("staff", F.lit(0)).cast("bigint").alias("staff"),
        "chi_square",
        "dof",
        F.when(F.col("dof") > 0, strength).alias("cramers_v"),
        (tail < level).alias("dependent"),
    )


def gender_summary(hr: DataFrame) -> DataFrame:
    return hr.groupBy("sex").agg(
        F.count("sex").alias("number"),
        F.avg("age").alias("mean_age"),
        F.avg("days_employed").alias("mean_duration"),
        F.avg("pay_rate").alias("mean_pay"),
    )


def race_headcount(hr: DataFrame) -> DataFrame:
    return hr.groupBy("racedesc").agg(F.count("racedesc").alias("number"))


def manager_performance(hr: DataFrame) -> DataFrame:
    counts = hr.groupBy("manager_name", "performance_score").agg(
        F.count("performance_score").alias("number")
    )
    w = Window.partitionBy("manager_name").orderBy(
        F.col("number").desc(), F.col("performance_score").asc_nulls_last()
    )
    return counts.withColumn("rank", F.row_number().over(w))


def manager_performance_share(hr: DataFrame) -> DataFrame:
    """Share of each score in every manager's team, zero-filled over all scores in the table."""
    scored = hr.filter(F.col("performance_score").isNotNull())
    counts = scored.groupBy("manager_name", "performance_score").agg(F.count(F.lit(1)).alias("number"))
    scores = scored.select(F.array_sort(F.collect_set("performance_score"))).scalar()
    managers = counts.groupBy("manager_name").agg(F.sum("number").alias("total"))
    grid = managers.select("manager_name", "total", F.explode(scores).alias("performance_score"))
    c = counts.alias("c")
    g = grid.alias("g")
    on = F.col("g.manager_name").eqNullSafe(F.col("c.manager_name")) & (
        F.col("g.performance_score") == F.col("c.performance_score")
    )
    joined = g.join(c, on, "left")
    return joined.select(
        F.col("g.manager_name").alias("manager_name"),
        F.col("g.performance_score").alias("performance_score"),
        (100.0 * F.coalesce(F.col("number"), F.lit(0)) / F.col("total")).alias("pct"),
    )


def marital_summary(hr: DataFrame) -> DataFrame:
    groups = hr.groupBy("maritaldesc").agg(
        F.count(F.lit(1)).alias("number"),
        F.avg("days_employed").alias("mean_duration"),
        F.avg("pay_rate").alias("mean_pay"),
    )
    w = Window.orderBy(F.col("mean_duration").desc_nulls_last(), F.col("maritaldesc").asc_nulls_last())
    return groups.withColumn("rank", F.row_number().over(w))


def age_band_summary(hr: DataFrame) -> DataFrame:
    band = bucketize("age", AGE_BAND_EDGES, AGE_BAND_LABELS)
    order = bucketize("age", AGE_BAND_EDGES, [str(i + 1) for i in range(len(AGE_BAND_LABELS))]).cast("int")
    return (
        hr.select(band.alias("category"), order.alias("band_order"), "days_employed", "pay_rate")
        .groupBy("category", "band_order")
        .agg(
            F.count(F.lit(1)).alias("number"),
            F.avg("days_employed").alias("mean_duration"),
            F.avg("pay_rate").alias("mean_pay"),
        )
    )


def _top_counts(hr: DataFrame, col: str, k: int) -> DataFrame:
    counts = hr.groupBy(col).agg(F.count(F.lit(1)).alias("number"))
    ranked = top_k(counts, [F.col("number").desc(), F.col(col).asc_nulls_last()], k)
    return ranked.select("rank", col, "number")


def top_hiring_sources(hr: DataFrame, k: int = 5) -> DataFrame:
    return _top_counts(hr, "employee_source", k)


def top_termination_reasons(hr: DataFrame, k: int = 5) -> DataFrame:
    return _top_counts(hr, "reason_for_term", k)


LEAVER_REASONS = ["unhappy", "more money"]


def leaver_profile(hr: DataFrame, reasons=LEAVER_REASONS) -> DataFrame:
    return hr.filter(F.col("reason_for_term").isin(list(reasons))).select(
        "emp_id",
        "reason_for_term",
        "department",
        "position",
        "manager_name",
        "performance_score",
        "age",
        "sex",
        "maritaldesc",
    )


def leavers_by_manager(hr: DataFrame, reason: str = "unhappy") -> DataFrame:
    groups = (
        hr.filter(F.col("reason_for_term") == reason)
        .groupBy("manager_name")
        .agg(F.count(F.lit(1)).alias("number"))
    )
    w = Window.orderBy(F.col("number").desc(), F.col("manager_name").asc_nulls_last())
    return groups.withColumn("rank", F.row_number().over(w))


def leaver_quality(hr: DataFrame, reason: str = "unhappy") -> DataFrame:
    production = hr.filter(F.col("daily_error_rate").isNotNull())
    return production.filter(F.col("reason_for_term") == reason).select(
        "emp_id", "daily_error_rate", "complaints_90d"
    )


def salary_gap(hr: DataFrame, grid: DataFrame, reason: str = "more money") -> DataFrame:
    """Percent gap of each leaver's pay from the salary midpoint of their position.

    The global ranking is range-partitioned (see ``global_rank``), so it
    never pulls all leavers into one task.
    """
    leavers = hr.filter(F.col("reason_for_term") == reason).select("emp_id", "position", "pay_rate")
    joined = join_dimension(leavers, grid.select("position", "hourly_mid"), "position", "inner")
    gap = F.try_divide(100.0 * (F.col("pay_rate") - F.col("hourly_mid")), F.col("hourly_mid"))
    scored = joined.select("emp_id", "position", F.when(F.col("hourly_mid") != 0, gap).alias("gap_pct"))
    ranked = global_rank(scored, [F.col("gap_pct").asc_nulls_last(), F.col("emp_id")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


# ---------------------------------------------------------------- jobs


def _hr(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hr_staff")


def staff_dependence_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_dependence_tests(load_table(spark, data_dir, "hr_staff"))


def gender_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_summary(_hr(spark, data_dir))


def race_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_headcount(_hr(spark, data_dir))


def manager_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return manager_performance(_hr(spark, data_dir))


def manager_performance_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return manager_performance_share(_hr(spark, data_dir))


def marital_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marital_summary(_hr(spark, data_dir))


def age_band_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_band_summary(_hr(spark, data_dir))


def top_hiring_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_hiring_sources(_hr(spark, data_dir))


def top_termination_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_termination_reasons(_hr(spark, data_dir))


def leaver_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaver_profile(_hr(spark, data_dir))


def leavers_by_manager_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leavers_by_manager(_hr(spark, data_dir))


def leaver_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaver_quality(_hr(spark, data_dir))


def salary_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_gap(_hr(spark, data_dir), load_table(spark, data_dir, "salary_grid"))
