"""Cross-validated linear support vector machines, one fit a task for each penalty and fold.

The hinge loss has a corner, so Newton steps minimise it with the corner rounded
off, ever more narrowly. Fits share the bounded sample of labelled rows that
``tree_grid`` uses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.tree_grid import SAMPLE_ROWS, labelled_sample
from quarry.session import ship_library

#: Widths of the rounded corner, one after another.
CORNERS = (1.0, 0.3, 0.1, 0.03, 0.01, 0.003)


def fit_hinge(features: np.ndarray, label: np.ndarray, c: float, steps: int = 50) -> np.ndarray:
    """Weights and intercept with the least ``|w|**2 / 2 + c * sum(max(0, 1 - y * (w @ x + b)))`` for labels 0 and 1."""
    x, y = np.hstack([features, np.ones((len(features), 1))]), 2.0 * label - 1
    penalty = np.r_[np.ones(features.shape[1]), 0.0]
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray, corner: float) -> float:
        gap = np.maximum(0, 1 - y * (x @ w))
        return penalty @ w**2 / 2 + c * np.where(gap < corner, gap**2 / (2 * corner), gap - corner / 2).sum()

    for corner in CORNERS:
        for _ in range(steps):
            gap = 1 - y * (x @ weights)
            slope = penalty * weights - c * (y * np.clip(gap / corner, 0, 1)) @ x
            near = x[(gap > 0) & (gap < corner)]
            move = np.linalg.solve(np.diag(penalty + 1e-8) + c / corner * near.T @ near, slope)
            before, size = loss(weights, corner), 1.0
            while size > 1e-10 and loss(weights - size * move, corner) > before - 1e-4 * size * slope @ move:
                size /= 2
            weights = weights - size * move
            if slope @ move < 1e-10 * max(1.0, before) or size <= 1e-10:
                break
    return weights


def hinge_weights(train: DataFrame, id_col: str, c: float, sample_rows: int = SAMPLE_ROWS) -> list[float]:
    """Weights and intercept fitted on the training rows, or on the bounded sample of them, in a task of its own."""
    spark = train.sparkSession
    ship_library(spark)
    data = labelled_sample(train, id_col, ["label"], sample_rows)
    shared = spark.sparkContext.broadcast((data["features"], data["label"]))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"weights": [fit_hinge(*shared.value, c).tolist() for _ in range(len(batch))]})

    return spark.range(1).mapInPandas(fit, "weights array<double>").first()["weights"]


def search_hinge_grid(folded: DataFrame, id_col: str, cs: Sequence[float], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Mean fold accuracy for each penalty: ``place`` in ``cs``, ``c`` and ``cv_accuracy``.

    ``folded`` has ``features``, ``label`` and ``fold``.
    """
    spark = folded.sparkSession
    ship_library(spark)
    data = labelled_sample(folded, id_col, ["label", "fold"], sample_rows)
    shared = spark.sparkContext.broadcast((data["features"], data["label"], data["fold"]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, label, folds = shared.value
        for batch in batches:
            found = []
            for fold, c in zip(batch["fold"], batch["c"], strict=True):
                held = folds == fold
                weights = fit_hinge(features[~held], label[~held], c)
                found.append((((features[held] @ weights[:-1] + weights[-1]) > 0) == label[held]).mean())
            yield batch.assign(accuracy=found)

    fits = [(k, float(c), f) for k, c in enumerate(cs) for f in np.unique(data["fold"]).tolist()]
    tasks = spark.createDataFrame(fits, "place int, c double, fold int").repartition(max(1, len(fits)))
    return tasks.mapInPandas(score, "place int, c double, fold int, accuracy double").groupBy("place", "c").agg(F.avg("accuracy").alias("cv_accuracy"))
