"""Joins, windows, ranking and set operations as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (in rows) joined with an explicit broadcast hint.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows of a partition, about, where partitions follow the number of rows.
ROWS_PER_PARTITION = 300_000
# Up to so many partitions, a task writes the rows it deals out straight to disk (Spark's default of
# spark.shuffle.sort.bypassMergeThreshold). For more, it first holds them in memory.
DIRECT_PARTITIONS = 200


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a dimension to a fact table, broadcasting it only when its row count is checked small.

    Above the limit the join stays a shuffle join and AQE picks the strategy
    from runtime sizes.
    """
    small = dim.count() <= max_broadcast_rows
    return fact.join(F.broadcast(dim) if small else dim, on, how)


def partition_by_size(
    df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_partition: int | None = None, in_small_tasks: bool = False
) -> DataFrame:
    """The rows partitioned by ``keys``, in as many partitions as ``n_rows`` needs, so that a task's memory stays the same.

    A task that reads a large file, or joins each row to many, may deal out any number of rows. Many
    partitions are therefore reached in two steps, of which the first needs no memory for the rows.
    ``in_small_tasks`` leaves it out, for rows that come from tasks of bounded size.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, ceil(n_rows / (rows_per_partition or ROWS_PER_PARTITION)))
    if tasks > DIRECT_PARTITIONS and not in_small_tasks:
        df = df.withColumn("_part", F.xxhash64(*keys)).repartition(DIRECT_PARTITIONS, "_part").drop("_part")
    return df.repartition(tasks, *keys)


def attach_group_max(df: DataFrame, key: str | Sequence[str], col: str, name: str) -> DataFrame:
    """Each row gets the maximum of ``col`` over its key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn(name, F.max(col).over(Window.partitionBy(*keys)))


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(keys, on, "left_anti")


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Dense 1..n position inside each group (``row_number``), by an explicit total order."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn(name, F.row_number().over(w.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each sorted group; Spark plans it as a per-group limit."""
    return rank_within(df, keys, order, name).filter(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Global top ``k`` with a 1..k rank column (``TakeOrderedAndProject``, then numbering k rows)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def group_first_last(
    df: DataFrame, keys: Sequence[str], order: Column, value: Column, first: str, last: str
) -> DataFrame:
    """Value at the lowest and highest ``order`` per group."""
    return df.groupBy(*keys).agg(F.min_by(value, order).alias(first), F.max_by(value, order).alias(last))


def collect_ordered(df: DataFrame, keys: Sequence[str], rank: str, value: str, name: str) -> DataFrame:
    """Ordered list per group, sorted by a rank column."""
    return df.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(value).alias("v")))),
            lambda s: s["v"],
        ).alias(name)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def month_spine(spark, start: str, end: str) -> DataFrame:
    """One row per first day of month from ``start`` to ``end`` (ISO dates), both included."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    keys: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """1..n by a total order, over the whole table or within ``keys``, without one-task windows.

    Rows are range-partitioned on (keys, order), so each partition holds one
    contiguous slice of every group it touches; the slices are checkpointed to
    pin their boundaries, each (slice, group) is numbered locally, and a small
    count table per (group, slice) gives every slice its offset. A group far
    larger than the rest is spread over many slices instead of one task.
    """
    from quarry.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    keys = list(keys)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    sizes = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    on = [sliced["_slice"] == offsets["_slice"]] + [sliced[k].eqNullSafe(offsets[k]) for k in keys]
    joined = sliced.join(offsets, on).select(sliced["*"], offsets["_off"])
    return joined.withColumn(name, F.col("_off") + local).drop("_slice", "_off")


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str,
    keys: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Sum of ``value`` over the rows strictly before each row (by a total ``order``) within ``keys``.

    Distributed like :func:`global_rank`: range slices, per-slice totals, and
    offsets from a small table, so a large group never lands in one task.
    """
    from quarry.session import shared_root

    spark = df.sparkSession
    shared_root(spark)
    keys = list(keys)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_slice", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    local = F.coalesce(
        F.sum(value).over(
            Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    on = [sliced["_slice"] == offsets["_slice"]] + [sliced[k].eqNullSafe(offsets[k]) for k in keys]
    joined = sliced.join(offsets, on).select(sliced["*"], offsets["_off"])
    return joined.withColumn(name, F.col("_off") + local).drop("_slice", "_off")
