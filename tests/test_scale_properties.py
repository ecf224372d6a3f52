"""Results do not depend on partitioning, and hot paths keep row-wise Python out of the plan."""

from quarry.plans import baskets, hr
from quarry.sources.tables import load_table


def test_features_independent_of_partitioning(spark, sf001):
    products = load_table(spark, sf001, "products")
    lines = load_table(spark, sf001, "transactions")
    a = baskets.product_features(baskets.train_rows(baskets.prepare_baskets(products, lines)))
    b = baskets.product_features(baskets.train_rows(baskets.prepare_baskets(products, lines.repartition(13))))
    assert sorted(a.collect()) == sorted(b.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_wise_python_in_report_plans(spark, sf001):
    staff = load_table(spark, sf001, "hr_staff")
    for df in [hr.gender_summary(staff), hr.manager_performance_share(staff)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    staff = load_table(spark, sf001, "hr_staff")
    df = hr.leaver_quality(staff)
    plan = _plan(df)
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(daily_error_rate)" in pushed and "EqualTo(reason_for_term,unhappy)" in pushed
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "pay_rate" not in read and "daily_error_rate" in read


def test_matrix_distance_equals_compact_form(spark, sf001):
    import numpy as np

    products = load_table(spark, sf001, "products")
    lines = load_table(spark, sf001, "transactions")
    feats = baskets.product_features(baskets.train_rows(baskets.prepare_baskets(products, lines))).persist()
    m = baskets.product_matrix(feats).toPandas().sort_values("product_id")
    s = baskets.product_space(feats).toPandas().sort_values("product_id")
    x = np.stack(m.features.to_numpy())
    v, c = np.stack(s.vec.to_numpy()), np.stack(s.codes.to_numpy())
    full = ((x[:, None] - x[None]) ** 2).sum(-1)
    compact = ((v[:, None] - v[None]) ** 2).sum(-1) + 2.0 * (c[:, None] != c[None]).sum(-1)
    assert np.allclose(full, compact)
