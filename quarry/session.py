"""Shared storage for artefacts and lineage cuts.

Every job that writes a table or an artefact writes under one shared root:
the folder the cluster names in ``spark.checkpoint.dir``. A machine-local
folder would not be visible to other executors, so on a cluster a session
without that setting is an error. Only a ``local[...]`` session, whose
executors share one machine, gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session: its checkpoint directory."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh path for a new version of ``table``; never the one being read."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/tables/{table}/v{stamp}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, table: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet version of ``table`` and read it back.

    Reading the written files back cuts the lineage, so a lost executor
    recomputes from the shared table rather than from the raw inputs.
    """
    spark = df.sparkSession
    path = new_version_path(spark, table)
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def artefact_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named model artefact under the shared root."""
    return "/".join([shared_root(spark), "artefacts", *parts])


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Python functions refer to helpers of this package by module name, so a
    worker must be able to import it. One zip of the package is written to a
    temporary folder of the driver, and ``addPyFile`` serves it to every
    executor, whatever store the checkpoint directory is in.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="run-")) / f"{package.name}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(target))
    _shipped.add(sc.applicationId)
