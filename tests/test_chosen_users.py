"""Recommendations for chosen users equal those of a run for everyone."""

from quarry.plans import baskets
from quarry.sources.tables import load_table


def test_chosen_users_get_the_rows_of_the_full_run(spark, sf001):
    lines = baskets.prepare_baskets(load_table(spark, sf001, "products"), load_table(spark, sf001, "transactions"))
    everyone = {}
    for r in baskets.recommend_from_lines(lines, "inference").collect():
        everyone.setdefault(r.user_id, set()).add(r)
    a, b = sorted(everyone)[:2]
    neighbors = baskets.stored_neighbors(baskets.product_features(lines), "inference", 12)
    assert set(baskets.recommend_from_lines(lines, "inference", users=a, neighbors=neighbors).collect()) == everyone[a]
    assert set(baskets.recommend_from_lines(lines, "inference", users=[b, a, b, None, -1], neighbors=neighbors).collect()) == everyone[a] | everyone[b]

    batch = {r.user_id for r in load_table(spark, sf001, "transaction_updates").select("user_id").distinct().collect()}
    found = baskets.recommend_for_users_job(spark, sf001).collect()
    assert set(found) == set().union(*(everyone[u] for u in batch if u in everyone))
