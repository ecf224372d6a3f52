"""Reports for planning: posting times, dependence of staff scores, courses, churn risk, backtests, neighbour requests."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import baskets, churn, courses, hr, posts
from quarry.sources.tables import load_table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_posting_plan_equals_a_count_by_hand(spark, folder):
    marks = defaultdict(list)
    for p in posts.feed_ingest_job(spark, folder).collect():
        hour = p.posted_at.hour if p.posted_at else None
        part = None if hour is None else next(name for name, _, last in posts.DAY_PARTS if hour <= last)
        for tag in {t.lower() for t in p.tags}:
            marks[tag, part].append((p.likes, p.comments, p.reposts))
    found = posts.posting_plan_job(spark, folder).collect()
    assert {(r.tag, r.day_part): r.posts for r in found} == {key: len(v) for key, v in marks.items()}
    by_tag = defaultdict(list)
    for r in found:
        for value, column in zip((r.mean_likes, r.mean_comments, r.mean_reposts), zip(*marks[r.tag, r.day_part])):
            known = [x for x in column if x is not None]
            assert value == (pytest.approx(sum(known) / len(known)) if known else None)
        by_tag[r.tag].append(r)
    order = [name for name, _, _ in posts.DAY_PARTS] + [None]
    for rows in by_tag.values():
        rows.sort(key=lambda r: (r.mean_likes is None, -(r.mean_likes or 0), order.index(r.day_part)))
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_staff_scores_are_tested_by_their_counts(spark, folder):
    staff = load_table(spark, folder, "hr_staff").collect()
    found = {r.factor: r for r in hr.staff_dependence_tests_job(spark, folder).collect()}
    assert list(found) and set(found) == set(hr.SCORE_FACTORS)
    for factor, r in found.items():
        pairs = [(s[factor].strip(" ").lower(), s.performance_score.strip(" ").lower()) for s in staff if s[factor] is not None and s.performance_score is not None]
        cells, rows, columns = Counter(pairs), Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
        chi = sum((cells[a, b] - rows[a] * columns[b] / len(pairs)) ** 2 / (rows[a] * columns[b] / len(pairs)) for a in rows for b in columns)
        assert (r.staff, r.dof) == (len(pairs), (len(rows) - 1) * (len(columns) - 1))
        assert r.chi_square == pytest.approx(chi)
        assert r.cramers_v == pytest.approx(math.sqrt(chi / len(pairs) / (min(len(rows), len(columns)) - 1)))


def test_staff_dependence_without_degrees_of_freedom_or_rows(spark):
    columns = [*hr.SCORE_FACTORS, "performance_score"]
    schema = ", ".join(f"{c} string" for c in columns)
    row = ["Ann", "it", "m", "x", "y", None, "good"]
    one = {r.factor: r for r in hr.staff_dependence_tests(spark.createDataFrame([row, [" ann", *row[1:]]], schema)).collect()}
    assert tuple(one["manager_name"])[1:] == (2, 0.0, 0, None, None)
    assert tuple(one["employee_source"])[1:] == (0, None, None, None, None)


def test_chi_square_tail_at_tabled_points():
    # 95 % points of the chi-square distribution.
    for dof, point in ((1, 3.841459), (2, 5.991465), (5, 11.070498), (10, 18.307038), (100, 124.342113)):
        assert hr.chi_square_tail(point, dof) == pytest.approx(0.05, abs=1e-6)


def test_course_report_takes_its_values_from_the_single_reports(spark, folder):
    def best(job, value, key, sign):
        out = {}
        for r in job(spark, folder).collect():
            if r[value]:
                out.setdefault(r.course_id, []).append((sign * r[value], r[key]))
        return {course: min(rows)[1] for course, rows in out.items()}

    found = {r.course_id: r for r in courses.course_report_job(spark, folder).collect()}
    popular = {r.course_id: r for r in courses.course_popularity_job(spark, folder).collect()}
    assert {c: (r.course_title, r.student_count) for c, r in found.items()} == {c: (r.course_title, r.student_count) for c, r in popular.items()}
    for name, wanted in {
        "peak_new_month": best(courses.monthly_new_students_job, "new_students", "month", -1),
        "peak_work_month": best(courses.monthly_workload_job, "hw_count", "month", -1),
        "slowest_module": best(courses.module_duration_stats_job, "median_days", "module_number", -1),
    }.items():
        assert {c: r[name] for c, r in found.items()} == {c: wanted.get(c) for c in found}
    risk = Counter(r.course_id for r in courses.at_risk_students_job(spark, folder).collect())
    assert {c: r.at_risk_count for c, r in found.items()} == {c: risk[c] for c in found}


def test_churn_risk_models_reach_their_minimum(spark, sf001):
    features = churn.churn_features_job(spark, sf001).collect()
    found = churn.churn_risk_list_job(spark, sf001).orderBy("rank").collect()
    assert {r.customerID for r in found} == {r.customerID for r in features if r.label == 0}
    assert [r.rank for r in found] == list(range(1, len(found) + 1))
    assert found == sorted(found, key=lambda r: (-r.probability, r.customerID))
    # The margins of a fold are linear in the features, so its coefficients can be read off and their gradient checked.
    placed = {r.customerID: r.fold for r in churn.hash_positions(spark.createDataFrame(features)).select("customerID", ((F.col("_pos") - 1) % 5).alias("fold")).collect()}
    x = np.array([[*r.features, 1.0] for r in features])
    y, fold = np.array([r.label for r in features]), np.array([placed[r.customerID] for r in features])
    at = {r.customerID: i for i, r in enumerate(features)}
    mine = [r for r in found if r.fold == 0]
    assert all(placed[r.customerID] == r.fold for r in found)
    fit = fold != 0
    w = np.zeros(x.shape[1])
    ridge = np.r_[np.ones(len(w) - 1), 0.0]
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[fit] @ w))
        w -= np.linalg.solve((x[fit].T * (p * (1 - p))) @ x[fit] + np.diag(ridge + 1e-12), x[fit].T @ (p - y[fit]) + ridge * w)
    wanted = 1 / (1 + np.exp(-x[[at[r.customerID] for r in mine]] @ w))
    assert np.allclose([r.probability for r in mine], wanted, atol=1e-6)


def test_churn_risk_fails_without_leavers(spark):
    rows = [(f"c{i}", 0, [float(i)]) for i in range(10)]
    with pytest.raises(ValueError, match="both labels"):
        churn.churn_risk_list(spark.createDataFrame(rows, "customerID string, label int, features array<double>"))


def test_backtest_of_the_last_order_is_the_evaluation(spark, folder):
    found = {(r.fold, r.method): r for r in baskets.recommender_backtest_job(spark, folder).collect()}
    assert set(found) == {(f, m) for f in (1, 2, 3) for m in ("recommender", "history", "popular")}
    want = baskets.recommender_evaluation_job(spark, folder).first()
    assert tuple(found[1, "recommender"])[2:] == pytest.approx(tuple(want))
    for fold in (1, 2, 3):
        assert len({found[fold, m].users for m in ("recommender", "history", "popular")}) == 1


def test_neighbor_requests_search_only_when_no_list_is_long_enough(spark, folder):
    found = baskets.neighbor_requests_job(spark, folder).orderBy("request").collect()
    assert [(r.k, r.searched) for r in found] == [(5, True), (10, True), (7, False), (20, True), (15, False)]
    fresh = baskets.product_neighbors(baskets.product_features_job(spark, folder), 15)
    want = fresh.groupBy().agg(F.count("*"), F.avg("distance")).first()
    assert tuple(found[4])[3:] == pytest.approx(tuple(want))
