"""Projections, filters, imputation and type narrowing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_columns(
    df: DataFrame,
    prefix: str = "",
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Drop, rename, then prefix columns."""
    out = df.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if prefix:
        out = out.withColumnsRenamed({c: prefix + c for c in out.columns})
    return out


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``; other columns may be null."""
    return df.dropna(how="any", subset=list(cols))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls of ``col`` with its exact median, computed once as a scalar subquery."""
    med = df.select(F.median(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), med))


def sigma_filter(df: DataFrame, col: str, n: float = 3.0) -> DataFrame:
    """Rows with ``col`` within mean plus or minus ``n`` sample deviations, bounds included."""
    mu = df.select(F.avg(col)).scalar()
    sd = df.select(F.stddev_samp(col)).scalar()
    return df.filter(F.col(col).between(mu - n * sd, mu + n * sd))


def group_outliers(df: DataFrame, keys: Sequence[str], col: str, n: float = 1.0) -> DataFrame:
    """Rows strictly above their group's mean plus ``n`` sample deviations."""
    stats = df.groupBy(*keys).agg(F.avg(col).alias("_mu"), F.stddev_samp(col).alias("_sd"))
    return (
        df.join(stats, list(keys))
        .filter(F.col(col) > F.col("_mu") + n * F.col("_sd"))
        .drop("_mu", "_sd")
    )


INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def narrow_types(df: DataFrame) -> DataFrame:
    """The narrowest safe type per numeric column, from one min/max pass.

    Integer columns fit in ``int`` when every non-null value lies in the
    32-bit range; doubles narrow to ``float``. The check is one aggregate with
    partial aggregation, so it costs a single pass at any size.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    fits = {
        f.name: F.coalesce(F.bool_and(F.col(f.name).between(INT32_MIN, INT32_MAX)), F.lit(True))
        for f in fields
        if isinstance(f.dataType, T.LongType)
    }
    entries = []
    for f in fields:
        src = f.dataType.simpleString()
        if f.name in fits:
            narrowed = F.when(fits[f.name], F.lit("int")).otherwise(F.lit("bigint"))
        elif src == "double":
            narrowed = F.lit("float")
        else:
            narrowed = F.lit(src)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(src).alias("source_type"),
                narrowed.alias("narrowed_type"),
            )
        )
    return df.agg(F.array(*entries).alias("_t")).select(F.inline("_t"))


def apply_narrowing(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by :func:`narrow_types` (a few rows, one per column)."""
    target = {r["column_name"]: r["narrowed_type"] for r in plan.collect()}
    return df.withColumns({c: F.col(c).cast(t) for c, t in target.items()})
