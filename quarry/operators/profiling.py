"""Table profiling: null profiles, numeric and categorical summaries, correlations, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.expressions import equal_width_bin
from quarry.operators.relational import prefix_sums, union_all
from quarry.session import write_version


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per top-level column: type, row count, null count and whole-number null percentage.

    One aggregate pass over the table; an empty string is a value, not a null.
    """
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count_if(F.col(f"`{f.name}`").isNull()).alias("null_count"),
        )
        for f in df.schema.fields
    ]
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*entries).alias("_c"))
    flat = agg.select(F.lit(table_name).alias("table_name"), "row_count", F.inline("_c"))
    return flat.select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        F.bround(F.try_divide(100.0 * F.col("null_count"), F.col("row_count")), 0).cast("int").alias("null_pct"),
    )


def exact_quantiles(df: DataFrame, col: str, fractions: Sequence[float]) -> dict[float, Column]:
    """Linearly interpolated quantiles at position f * (n - 1) of the sorted non-null values.

    Equal values are counted first, so a value in most rows costs no task more
    than another. Sums of the counts then tell which values lie around each position.
    Returns one scalar-subquery column per fraction.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    counts = write_version(prefix_sums(counts, [F.col("v")], "n", "before"), "value_counts")
    n = counts.agg(F.sum("n")).first()[0] or 0

    def at(position: int) -> Column:
        return counts.filter(F.lit(position).between(F.col("before"), F.col("before") + F.col("n") - 1)).select(F.first("v")).scalar()

    out = {}
    for f in fractions:
        if n == 0:
            out[f] = F.lit(None).cast("double")
            continue
        pos = f * (n - 1)
        lo, hi = int(pos // 1), int(-(-pos // 1))
        frac = pos - lo
        a, b = at(lo), at(hi)
        out[f] = a + (b - a) * F.lit(frac)
    return out


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column."""
    parts = []
    for c in cols:
        q = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        v = F.col(c).cast("double")
        parts.append(
            df.agg(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            ).select(
                "column_name", "count", "mean", "std", "min",
                q[0.25].alias("q25"), q[0.5].alias("q50"), q[0.75].alias("q75"), "max",
            )
        )
    return union_all(*parts)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value of every column, values as text."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_s")
    ).select("_s.*")
    return stacked.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency."""
    counts = value_counts(df, cols)
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("m"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return value_counts(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair; NULL for a constant column."""
    entries = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            sx, sy = F.stddev_samp(x), F.stddev_samp(y)
            value = F.try_divide(F.covar_samp(x, y), sx * sy)
            if a == b:
                value = F.when(sx > 0, F.lit(1.0))
            else:
                value = F.when((sx > 0) & (sy > 0), value)
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr")))
    return df.agg(F.array(*entries).alias("_c")).select(F.inline("_c"))


def histogram(df: DataFrame, col: str, bins: int, by: str, classes: Sequence[str]) -> DataFrame:
    """Equal-width bins over the column's range, shared by every class; zero-filled.

    Bin b (1..bins) holds lower <= v < upper, the last bin also holds the
    maximum; with min = max every value is in bin 1.
    """
    v = F.col(col).cast("double")
    lo = df.select(F.min(v)).scalar()
    hi = df.select(F.max(v)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    counts = (
        df.filter(v.isNotNull())
        .select(F.col(by).alias("_class"), equal_width_bin(v, lo, hi, bins).alias("bin"))
        .groupBy("_class", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in classes])).alias("_class"),
    ).select("_class", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["_class", "bin"], "left").select(
        F.lit(col).alias("column_name"),
        F.col("_class"),
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Every combination of the non-null values of two columns, with its row count (0 if none)."""
    rows = df.select(F.array_sort(F.collect_set(row))).scalar()
    cols = df.select(F.array_sort(F.collect_set(col))).scalar()
    grid = df.sparkSession.range(1).select(F.explode(rows).alias(row)).select(row, F.explode(cols).alias(col))
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
