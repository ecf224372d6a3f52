"""Limits that must fail loudly, edges of bands, and independence of the session's time zone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.expressions import epoch_to_local, equal_width_bin
from quarry.operators.logistic_grid import fit_logistic_grid
from quarry.plans.baskets import serve_neighbors
from quarry.session import ship_library


def test_local_time_ignores_the_session_zone(spark):
    seen = set()
    for zone in ("UTC", "Europe/Moscow"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            seen.add(spark.range(1).select(epoch_to_local(F.lit(1500000000), "Europe/Moscow").cast("string")).first()[0])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen == {"2017-07-14 05:40:00"}


def test_values_on_an_edge_are_in_the_bin_that_starts_there(spark):
    width = 44 / 20
    rows = spark.range(45).select("id", equal_width_bin("id", F.lit(0.0), F.lit(44.0), 20).alias("bin")).collect()
    assert all(r.bin == 20 or (r.bin - 1) * width <= r.id < r.bin * width for r in rows)


def test_stored_neighbours_are_never_cut_short(spark):
    stored = spark.createDataFrame([(p, r) for p in range(5) for r in (1, 2, 3)], "product_id long, rank int")
    assert serve_neighbors(stored, 2).count() == 10
    with pytest.raises(ValueError):
        serve_neighbors(stored, 4)


def test_models_that_have_not_converged_are_an_error(spark):
    rng = np.random.default_rng(1)
    rows = [([float(x)], int(x + rng.normal() > 0), k % 2) for k, x in enumerate(rng.normal(size=60))]
    with pytest.raises(RuntimeError):
        fit_logistic_grid(spark.createDataFrame(rows, "features array<double>, label int, fold int"), [1.0], 2, max_iter=1)


def test_the_package_is_served_from_the_driver(spark, monkeypatch):
    """``addPyFile`` must get a file that exists on the driver, even if checkpoints are in a remote store."""
    import os

    from quarry import session

    added = []
    monkeypatch.setattr(session, "_shipped", set())
    monkeypatch.setattr(session, "shared_root", lambda _: "hdfs://store/checkpoints")
    monkeypatch.setattr(spark.sparkContext, "addPyFile", added.append)
    ship_library(spark)
    assert len(added) == 1 and os.path.isfile(added[0])
