"""Entry validation of input tables: non-empty and carrying the required columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ContractError(ValueError):
    """An input table is empty or lacks required columns."""


def table_contract(df: DataFrame, required: Sequence[str], name: str = "table") -> DataFrame:
    """Fail on an empty table or missing columns (names match exactly); extra columns pass."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ContractError(f"{name} lacks required columns {missing}")
    if df.isEmpty():
        raise ContractError(f"{name} is empty")
    return df


def contract_report(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: row count, required columns absent (sorted), and whether it passes.

    Row counts come from one aggregate per table; Parquet answers them from
    footers without reading column data.
    """
    parts = []
    for name, (df, required) in tables.items():
        missing = sorted(set(required) - set(df.columns))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
                ((F.col("row_count") > 0) & F.lit(not missing)).alias("ok"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
