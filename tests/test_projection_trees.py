"""Recall of the projection trees on products of a large catalogue, made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.neighbors import knn_join
from quarry.operators.projection_trees import forest_neighbors
from quarry.session import write_version

SCHEMA = "product_id long, vec array<double>, codes array<long>"


def catalogue(n):
    """Few products are bought by many, most by a handful; aisles lie in departments."""
    random = np.random.default_rng(12)
    buyers = np.ceil(random.pareto(0.9, n) * 3) + 1
    vectors = np.stack([buyers, random.normal(11, 2, n).round(2), random.integers(1, 30, n) / 2, np.floor(buyers * random.uniform(0.2, 3, n))], axis=1)
    aisle = random.integers(0, 134, n)
    codes = np.stack([aisle, aisle // 7, random.integers(0, 7, n), random.binomial(23, 0.6, n)], axis=1)
    return [(k, v, c) for k, (v, c) in enumerate(zip(vectors.tolist(), codes.tolist(), strict=True))]


def test_recall_at_fifty_thousand_products(spark):
    space = write_version(spark.createDataFrame(catalogue(50_000), SCHEMA), "test_space")
    found = forest_neighbors(space, 10, "product_id", "vec", "codes").filter("query_id % 100 = 0").collect()
    exact = knn_join(space.filter("product_id % 100 = 0"), space, 10, "product_id", "vec", "codes").collect()
    assert len(found) == len(exact) == 5000
    distance = {(r.query_id, r.neighbor_id): r.distance for r in exact}
    hits = [r for r in found if (r.query_id, r.neighbor_id) in distance]
    assert all(abs(r.distance - distance[r.query_id, r.neighbor_id]) < 1e-9 for r in hits)
    assert len(hits) / len(exact) >= 0.9


@pytest.mark.parametrize("n", [0, 3, 40])
def test_small_catalogues_are_searched_in_full(spark, n):
    space = spark.createDataFrame(catalogue(40)[:n], SCHEMA)
    rows = forest_neighbors(space, 10, "product_id", "vec", "codes").groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert [r.n for r in rows] == [min(n, 10)] * n
