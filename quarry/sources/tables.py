"""Scans and sinks: Parquet tables with declared schemas, CSV, JSON and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.session import new_version_path
from quarry.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``: its declared columns, in their declared types.

    A declared column that isn't stored under exactly that name is left out,
    so that jobs which need it fail instead of reading nulls.
    """
    stored = stored_table(spark, data_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return stored
    present = StructType([field for field in schema if field.name in stored.columns])
    return spark.read.schema(present).parquet(table_path(data_dir, name)) if present else stored


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with every column as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    timestamp_format: str | None = None,
    drop_index: str | None = None,
) -> DataFrame:
    """Header CSV with a declared schema; optionally drop a leading index column."""
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    df = reader.csv(path)
    return df.drop(drop_index) if drop_index else df


def load_delivery(spark: SparkSession, path: str, schema: StructType, table: str, file_format: str = "csv") -> DataFrame:
    """All records of delivered CSV files with headers, or of JSON lines, stored as a table.

    A record is damaged if a value doesn't fit its type or, in CSV, if it has too few
    or too many fields. Damaged records keep only their text, in ``raw``, which is
    null in sound ones. The two kinds are stored apart, under ``damaged=true`` and
    ``damaged=false``. The files are read once, and always with all columns, since
    a record's damage may lie in a column that a query doesn't ask for.
    """
    raw = StructField("raw", StringType(), True)
    reader = spark.read.schema(StructType([*schema, raw])).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "raw")
    records = reader.option("header", True).option("columnPruning", False).csv(path) if file_format == "csv" else reader.json(path)
    damaged = F.col("raw").isNotNull()
    kept = records.select(*[F.when(~damaged, F.col(c)).alias(c) for c in schema.names], "raw", damaged.alias("damaged"))
    target = new_version_path(spark, table)
    kept.write.partitionBy("damaged").parquet(target)
    stored = StructType([*schema, raw, StructField("damaged", StringType(), True)])
    return spark.read.schema(stored).parquet(target).drop("damaged")


def json_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Landed JSON files (one document per line) with a declared nested schema."""
    return spark.read.schema(schema).json(path)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """A relational table or ``(query) alias`` read in parallel slices of a numeric key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a header CSV folder at ``path`` (no index column).

    ``single_file`` funnels the rows through one task and is meant only for
    small deliverables such as a submission file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
