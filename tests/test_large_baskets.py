"""Basket jobs over many lines and products: bounded partitions, light aggregation and the search by blocks."""

import numpy as np
import pytest

from quarry.plans import baskets

LINE = "order_id long, user_id long, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double, product_id long, add_to_cart_order int, reordered int"


@pytest.fixture(scope="module")
def lines():
    random = np.random.default_rng(3)
    rows = []
    for user in range(60):
        for number in range(1, 5):
            for place, product in enumerate(random.choice(30, 5, replace=False).tolist(), 1):
                gap = None if number == 1 else float(random.integers(1, 30))
                rows.append((10 * user + number, user or None, number, int(random.integers(7)), int(random.integers(24)), gap, product, place, int(number > 1)))
    return rows


def test_partitions_follow_the_number_of_lines(spark, lines, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_PARTITION", 40)
    names = "product_id long, product_name string, aisle_id int, department_id int, aisle string, department string"
    products = spark.createDataFrame([(p, f"p{p}", p % 4, p % 2, "a", "d") for p in range(30)], names)
    prepared = baskets.prepare_baskets(products, spark.createDataFrame(lines + lines[:50], LINE))
    assert prepared.count() == len(lines)
    assert prepared.rdd.getNumPartitions() == -(-(len(lines) + 50) // 40)


@pytest.mark.parametrize("approximate", [False, True])
def test_medians_have_no_buffers_for_single_buyers(spark, lines, capsys, approximate):
    train = spark.createDataFrame([(*row, 1, 2) for row in lines], LINE + ", aisle_id int, department_id int")
    features = baskets.product_features(train, approximate)
    features.explain()
    assert "merge_" not in capsys.readouterr().out
    for r in features.collect():
        own = [row for row in lines if row[6] == r.product_id]
        assert r.n_users == len({row[1] for row in own} - {None})
        assert r.total_reordered == sum(row[8] for row in own)
        if not approximate:
            assert (r.median_dow, r.median_hour_of_day, r.median_cart_position) == tuple(np.median([row[i] for row in own]) for i in (3, 4, 7))


def test_blocks_of_products_give_the_neighbours_of_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(5)
    rows = [(p, random.integers(0, 50, 4).astype(float).tolist(), random.integers(0, 3, 4).tolist()) for p in range(300)]
    space = spark.createDataFrame(rows, "product_id long, vec array<double>, codes array<long>").cache()
    every = sorted(map(tuple, baskets.nearest_products(space, 7).collect()))
    monkeypatch.setattr(baskets, "ALL_PAIRS_PRODUCTS", 100)
    monkeypatch.setattr(baskets, "knn_join", None)
    assert sorted(map(tuple, baskets.nearest_products(space, 7).collect())) == every and len(every) == 2100


def test_candidates_of_large_catalogues_are_partitioned_by_their_number(spark, lines, monkeypatch):
    train = spark.createDataFrame(lines, LINE).dropna(subset=["user_id"])
    near = spark.createDataFrame([(p, r, (p * 7 + r) % 30, float(r)) for p in range(30) for r in range(1, 5)], "product_id long, rank int, neighbor_id long, distance double")
    history = baskets.user_top_products(train, 5)
    broadcast = sorted(map(tuple, baskets.recommend(history, near, 6).collect()))
    monkeypatch.setattr(baskets, "BROADCAST_ROW_LIMIT", 100)
    monkeypatch.setattr(baskets, "LINES_PER_PARTITION", 50)
    spread = baskets.recommend(history, near, 6)
    assert spread.rdd.getNumPartitions() == -(-history.count() * 4 // 50)
    assert sorted(map(tuple, spread.collect())) == broadcast and len(broadcast) == 59 * 6
