"""Searches, merges and evaluations whose partitions follow the number of rows, so that no task grows with its tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import neighbors, pivot_search, relational
from quarry.plans import baskets


@pytest.fixture
def points(spark):
    random = np.random.default_rng(8)
    rows = [(i, random.integers(0, 9, 3).astype(float).tolist(), i % 50) for i in range(1000)]
    return spark.createDataFrame(rows, "id long, vec array<double>, leaf int").cache()


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def dealt(plan, *keys):
    """Numbers of partitions that rows are dealt to by the keys."""
    return [int(n) for n in re.findall(r"hashpartitioning\(" + "".join(rf"{k}#\d+L?, " for k in keys) + r"(\d+)\), REPARTITION_BY_NUM", plan)]


def test_many_partitions_are_reached_in_two_steps(spark, monkeypatch, capsys):
    monkeypatch.setattr(relational, "DIRECT_PARTITIONS", 12)
    rows = spark.createDataFrame([(i % 40 or None, i % 7) for i in range(400)], "user long, n int")
    for n_rows, small, steps in ((400, False, ["12", "40"]), (400, True, ["40"]), (120, False, ["12"])):
        found = relational.partition_by_size(rows, ["user"], n_rows, 10, in_small_tasks=small)
        assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_of(found, capsys))[::-1] == steps
        assert found.columns == rows.columns and found.exceptAll(rows).count() == 0 == rows.exceptAll(found).count()
        assert found.select("user", F.spark_partition_id()).distinct().count() == 40


def test_groups_are_searched_in_tasks_of_bounded_size(points, monkeypatch, capsys):
    monkeypatch.setattr(neighbors, "SEARCH_ROWS_PER_TASK", 50)
    monkeypatch.setattr(relational, "ROWS_PER_PARTITION", 100)
    found = neighbors.knn_within(points, points, "leaf", 4, overlapping=True)
    plan = plan_of(found, capsys)
    assert set(dealt(plan, "leaf")) == {20} and dealt(plan, "query_id") == [40]
    assert "ENSURE_REQUIREMENTS" not in plan
    assert found.count() == 4000


def test_blocks_are_searched_in_tasks_of_bounded_size(points, monkeypatch, capsys):
    monkeypatch.setattr(pivot_search, "SEARCH_ROWS_PER_TASK", 80)
    plans, write = [], pivot_search.write_version

    def kept(df, table):
        if table == "pivot_neighbours":
            plans.append(plan_of(df, capsys))
        return write(df, table)

    monkeypatch.setattr(pivot_search, "write_version", kept)
    assert pivot_search.PivotIndex(points, block_rows=40, pivots=6).nearest(points, 4).count() == 4000
    few, many = (dealt(plan, "_group", "_block") for plan in plans)
    assert few == dealt(plans[0], "_asking", "_block") and many == dealt(plans[1], "_asking", "_block")
    assert 8 < few[0] < many[0]


def test_evaluation_stays_on_the_partitions_by_user(spark, monkeypatch, capsys):
    monkeypatch.setattr(baskets, "LINES_PER_PARTITION", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recs = spark.createDataFrame([(u, r, 10 * u + r) for u in range(20) for r in (1, 2, 3)], "user_id long, rank int, product_id long")
        test = spark.createDataFrame([(u, 10 * u + r) for u in range(1, 30) for r in (1, 3, 3)] + [(None, 1)], "user_id long, product_id long")
        quality = baskets.evaluate_recommendations(recs, baskets.lines_by_user(test, 90), 3)
        plan = plan_of(quality, capsys)
        assert dealt(plan, "user_id") == [18]
        assert not re.search(r"hashpartitioning\(user_id#\d+L?, product_id", plan)
        assert quality.first()[:] == pytest.approx((19, 2 / 3, 5 / 6))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
