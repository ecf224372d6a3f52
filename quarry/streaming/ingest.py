"""Exactly-once file-stream ingestion into keyed tables.

Both streams follow one pattern. Structured Streaming reads arriving files
with a declared schema and records its progress in a checkpoint. Each
micro-batch is written by ``foreachBatch`` into an append-only log folder
named after the batch id (rows failing validation go to a quarantine folder
the same way). A replayed batch after a crash carries the same files and
overwrites the same folders, so nothing is applied twice and nothing is
lost. The keyed table is then materialised from the base table and the
whole log by the same rules as the one-shot job, which makes the result
independent of how the files were split into batches.

Per-batch work is proportional to the batch; the materialisation reads the
base table once, like the batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sync import synchronise
from quarry.plans.posts import flatten_pages, latest_copies
from quarry.sources.schemas import FEED_PAGES, TRANSACTIONS


def file_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing_dir``, read with a declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_to_log(
    stream: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    to_log: Callable[[DataFrame], DataFrame],
    quarantine_dir: str | None = None,
    to_quarantine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process every file available now, one batch folder per micro-batch, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        to_log(batch).write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
        if quarantine_dir is not None and to_quarantine is not None:
            to_quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """All logged batches, in the declared column order (the batch id folder is dropped)."""
    return spark.read.parquet(log_dir).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# ---------------------------------------------------------------- order lines


def order_line_rule() -> Column:
    from quarry.plans.sync_jobs import valid_order_line

    return valid_order_line()


def _keys_and_rule() -> Column:
    rule = order_line_rule()
    for k in ("order_id", "user_id", "product_id"):
        rule = rule & F.col(k).isNotNull()
    return F.coalesce(rule, F.lit(False))


def ingest_order_lines(stream: DataFrame, root: str) -> None:
    """Log valid arriving order lines and quarantine invalid ones, batch by batch."""
    run_to_log(
        stream,
        f"{root}/log",
        f"{root}/checkpoint",
        to_log=lambda b: b.filter(_keys_and_rule()),
        quarantine_dir=f"{root}/quarantine",
        to_quarantine=lambda b: b.filter(~_keys_and_rule()).withColumn("reason", F.lit("invalid")),
    )


def order_line_store(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """The store after every logged batch: the base upserted with all arrivals at once.

    Keys delivered with conflicting rows anywhere in the log are rejected,
    so a row applied from an early batch is withdrawn when a later batch
    conflicts with it.
    """
    arrivals = read_log(spark, f"{root}/log", TRANSACTIONS)
    plan = synchronise(base, arrivals, ["order_id", "user_id", "product_id"], valid=order_line_rule())
    return plan.result


# ---------------------------------------------------------------- feed pages


def ingest_feed_pages(stream: DataFrame, root: str) -> None:
    """Log every post occurrence of the arriving pages, batch by batch."""
    run_to_log(stream, f"{root}/log", f"{root}/checkpoint", to_log=flatten_pages)


def feed_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post: the copy of the latest fetch, then the highest page, over all batches."""
    return latest_copies(spark.read.parquet(f"{root}/log").drop("batch_id"))


__all__ = [
    "FEED_PAGES",
    "TRANSACTIONS",
    "feed_posts",
    "file_stream",
    "ingest_feed_pages",
    "ingest_order_lines",
    "order_line_store",
    "read_log",
    "run_to_log",
]
