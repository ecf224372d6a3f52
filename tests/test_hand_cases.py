"""Small hand-computed cases for the rules the reports and the recommender rely on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.expressions import elapsed_days, extract_hashtags, months_spanned
from quarry.operators.metrics import roc_auc
from quarry.plans import baskets, hr, posts
from quarry.plans.churn import prepare_customers
from quarry.sources.schemas import TELECOM_USERS


def test_blank_total_charges_repaired(spark):
    # A made-up new customer for the test: tenure 3, monthly 20.0, blank total charges.
    row = ["0001-AAAAA", "Male", 0, "No", "No", 3, "Yes", "No", "DSL"] + ["No"] * 6 + [
        "Month-to-month", "No", "Mailed check", 20.0, " ", "No",
    ]
    raw = spark.createDataFrame([tuple(row)], TELECOM_USERS)
    out = prepare_customers(raw).first()
    assert out["TotalCharges"] == 60.0 and out["charges_repaired"] is True


def test_elapsed_days_floors(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 2, 0, 0, 0, 500000), dt.datetime(2019, 1, 2, 0, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(elapsed_days("a", "b")).first()[0] == -1


def test_months_spanned(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 15), dt.date(2019, 3, 10))], "a date, b date")
    full = df.select(months_spanned("a", "b")).first()[0]
    ends = df.select(months_spanned("a", "b", month_ends_only=True)).first()[0]
    assert [m.month for m in full] == [1, 2, 3]
    assert [m.month for m in ends] == [1, 2]
    back = spark.createDataFrame([(dt.date(2019, 3, 1), dt.date(2019, 1, 1))], "a date, b date")
    assert back.select(months_spanned("a", "b")).first()[0] == []


def test_hashtags_unicode(spark):
    df = spark.createDataFrame([("a #в_закладки #Ab",), (None,)], "t string")
    assert [r[0] for r in df.select(extract_hashtags("t")).collect()] == [["#в_закладки", "#Ab"], []]


def test_day_parts(spark):
    hours = [0, 6, 7, 12, 18, 19, 23]
    rows = [(dt.datetime(2020, 1, 1, h), 10 * (i + 1)) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "posted_at timestamp_ntz, views long")
    got = {r["part_order"]: r["mean_views"] for r in posts.daypart_views(df).collect()}
    assert got == {1: 15.0, 2: 35.0, 3: 50.0, 4: 65.0}
    empty = posts.daypart_views(df.filter("views > 60"))
    assert sorted(r["mean_views"] for r in empty.collect()) == [0.0, 0.0, 0.0, 70.0]


def test_age_bands(spark):
    df = spark.createDataFrame([(24,), (25,), (62,), (65,), (None,)], "age int").select(
        "age", F.lit(1).alias("days_employed"), F.lit(1.0).alias("pay_rate")
    )
    got = {r["category"]: r["band_order"] for r in hr.age_band_summary(df).collect()}
    assert got == {"less than 25": 1, "25 - 30": 2, "60 - 65": 9, "more than 65": 10, None: None}


def test_roc_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, probability double")
    assert roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)


def _neighbors(spark, rows):
    return spark.createDataFrame(rows, "product_id long, rank int, neighbor_id long, distance double")


def test_recommend_scores_and_dedupe(spark):
    history = spark.createDataFrame([(1, 1, 10, 4), (1, 2, 20, 1)], "user_id long, rank int, product_id long, weight long")
    nb = _neighbors(spark, [(10, 1, 10, 0.0), (10, 2, 20, 0.5), (20, 1, 20, 0.0), (20, 2, 10, 0.5)])
    got = [(r["product_id"], r["score"]) for r in baskets.recommend(history, nb, 2).orderBy("rank").collect()]
    assert got == [(10, 0.25), (20, 0.375)]
    history2 = spark.createDataFrame([(1, 1, 10, 2), (1, 2, 20, 2)], "user_id long, rank int, product_id long, weight long")
    nb2 = _neighbors(spark, [(10, 1, 10, 0.0), (10, 2, 20, 0.0), (20, 1, 10, 0.0), (20, 2, 20, 0.0)])
    got2 = [r["product_id"] for r in baskets.recommend(history2, nb2, 2).orderBy("rank").collect()]
    assert got2 == [10, 20]
    raw = [r["product_id"] for r in baskets.recommend(history2, nb2, 2, dedupe=False).orderBy("rank").collect()]
    assert raw == [10, 10]


def test_precision_and_average_precision(spark):
    recs = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 3)], "user_id long, rank int, product_id long")
    test = spark.createDataFrame([(1, 1), (1, 3)], "user_id long, product_id long")
    row = baskets.evaluate_recommendations(recs, test, n=3).first()
    assert row["precision_at_3"] == pytest.approx(2 / 3)
    assert row["map_at_3"] == pytest.approx(5 / 6)


def test_module_conversion_example(spark):
    from quarry.plans import courses

    counts = spark.createDataFrame(
        [
            ("c", 1, "first", 1, 4, 0, 0, 0), ("c", 1, "last", 2, 4, 0, 0, 0),
            ("c", 2, "first", 1, 0, 0, 5, 0), ("c", 2, "last", 2, 0, 0, 5, 0),
            ("c", 3, "first", 1, 0, 0, 1, 0), ("c", 3, "last", 1, 0, 0, 1, 0),
        ],
        "course_id string, module_number int, pos string, lesson_number int, done long, fail long, start long, wait long",
    )
    got = {r["module_number"]: r["conversion"] for r in courses.conversion_from_counts(counts).collect()}
    assert got == {1: 100.0, 2: 125.0, 3: None}
