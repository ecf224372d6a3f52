"""Runs over one model store find what earlier runs saved, and recommend what a new store would."""

from quarry.plans import baskets
from quarry.session import new_version_path, write_version


def test_chosen_users_get_their_rows_from_a_stored_model(spark, sf001):
    lines = write_version(baskets.prepare_baskets(*baskets._inputs(spark, sf001)), "lines")
    root = new_version_path(spark, "store")
    every, *first = baskets.recommend_from_store(lines, "inference", root)
    some, *second = baskets.recommend_from_store(lines.repartition(5), "inference", root, users=[3, 5, 5, None])
    assert first == [True, True] and second == [False, False]
    assert sorted(some.collect()) == sorted(every.filter("user_id in (3, 5)").collect())
    assert baskets.recommend_from_store(lines.limit(100), "inference", root)[1]
