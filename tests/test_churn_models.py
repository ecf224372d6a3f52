"""Churn features and neighbour votes against plain versions, and the quality of each model on held-out customers."""

import os

import numpy as np
import pytest

from quarry.operators.metrics import roc_auc
from quarry.plans import churn
from quarry.session import write_version


@pytest.fixture(scope="module")
def features(spark, sf001):
    return churn._features(spark, sf001)


@pytest.fixture(scope="module")
def parts(spark):
    """Training and test customers of a larger table, enough for stable figures."""
    train, test = churn.split_features(churn._features(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")))
    return train, test


def test_features_equal_a_plain_encoding(spark, sf001, features):
    rows = [r for r in churn._prepared(spark, sf001).collect() if r.MonthlyCharges is not None and r.TotalCharges]
    least = {c: min(r[c] for r in rows) for c in churn.BINARY_FEATURES}
    levels = {c: sorted({r[c] for r in rows} - {"No internet service"}) for c in churn.ONE_HOT_FEATURES}
    want = {
        r.customerID: (
            int(r.Churn == "Yes"),
            [float(r.tenure), r.MonthlyCharges]
            + [float(r[c] != least[c]) for c in churn.BINARY_FEATURES]
            + [float(r[c] == level) for c in churn.ONE_HOT_FEATURES for level in levels[c]],
        )
        for r in rows
    }
    assert {r.customerID: (r.label, r.features) for r in features.collect()} == want
    assert {len(v) for _, v in want.values()} == {32}


def test_neighbour_votes_equal_a_plain_search(features):
    train, test = churn.split_features(features)
    known = sorted((r.customerID, r.label, r.features) for r in train.collect())
    vectors, labels = np.array([v for _, _, v in known]), np.array([y for _, y, _ in known])
    found = {r.customerID: r for r in churn.knn_scores(train, test, 5).collect()}
    rows = test.collect()
    assert len(found) == len(rows)
    for r in rows:
        distance = np.sqrt(((vectors - np.array(r.features)) ** 2).sum(axis=1)).round(9)
        share = labels[np.argsort(distance, kind="stable")[:5]].mean()
        assert abs(found[r.customerID].probability - share) < 1e-12 and found[r.customerID].prediction == int(share > 0.5)


@pytest.mark.parametrize(("name", "floor"), [("decision_tree", 0.65), ("random_forest", 0.75), ("logistic", 0.75), ("linear_svm", 0.75)])
def test_models_rank_leavers_above_stayers(parts, name, floor):
    train, test = parts
    fit = {"decision_tree": churn.decision_tree_model, "random_forest": churn.random_forest_model, "logistic": churn.logistic_model}
    scores = write_version(churn.linear_svm_scores(train, test) if name == "linear_svm" else churn._scored(fit[name](train), test), "test_scores")
    rows = scores.collect()
    assert sorted(r.customerID for r in rows) == sorted(r.customerID for r in test.select("customerID").collect())
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)
    assert roc_auc(scores).first()["roc_auc"] >= floor
