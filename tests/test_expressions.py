"""Column expressions on single values."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.expressions import bucketize
from quarry.sources.tables import csv_scan, csv_sink


@pytest.mark.parametrize(("right", "want"), [(False, ["low", "mid", "mid", "high", "high", None]), (True, ["low", "low", "mid", "mid", "high", None])])
def test_values_on_an_edge(spark, right, want):
    rows = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0), (4, 5.0), (5, None)], "k int, v double")
    found = rows.select("k", bucketize("v", [2.0, 4.0], ["low", "mid", "high"], right).alias("band"))
    assert [r.band for r in found.orderBy(F.col("k")).collect()] == want


def test_csv_comes_back_as_written(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a, b"), (2, None), (3, 'say "so"')], "k int, t string")
    csv_sink(rows, str(tmp_path / "out"), single_file=True)
    assert sorted(csv_scan(spark, str(tmp_path / "out"), rows.schema).collect()) == sorted(rows.collect())
