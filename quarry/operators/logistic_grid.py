"""Many L2 logistic regressions over one dataset, fitted together by Newton steps.

Cross-validating a regularisation grid means fitting (grid size x folds)
small models on the same rows. Fitting them one by one costs one scan per
iteration per model; here every Newton step is one Spark job for all
models: each task reads its rows once and emits, per model, the gradient and
Hessian of its rows (NumPy over the task's batch); a grouped sum merges the
tasks, and the driver solves one (d+1) x (d+1) system per model. What
reaches the driver is bounded by the number of models and features, never
by the rows.

Objective per model: summed log loss over its training rows plus
||w||^2 / (2C); the intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from quarry.session import ship_library


def _design(pdf: pd.DataFrame, width: int) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["features"].to_numpy()])
    return np.hstack([x, np.ones((len(x), 1))])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.where(z >= 0, 1.0 / (1.0 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1.0 + np.exp(-np.abs(z))))


def _partial_stats(weights: np.ndarray, width: int):
    folds, grid, dim = weights.shape

    def stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = np.zeros((folds, grid, dim))
        h = np.zeros((folds, grid, dim * dim))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _design(pdf, width)
            y = pdf["label"].to_numpy(dtype=np.float64)
            fold = pdf["fold"].to_numpy()
            outer = (x[:, :, None] * x[:, None, :]).reshape(len(x), dim * dim)
            for f in range(folds):
                keep = fold != f
                if not keep.any():
                    continue
                xf, yf = x[keep], y[keep]
                p = _sigmoid(xf @ weights[f].T)
                g[f] += ((p - yf[:, None]).T @ xf)
                h[f] += (p * (1.0 - p)).T @ outer[keep]
        rows = [
            (f, c, g[f, c].tolist(), h[f, c].tolist()) for f in range(folds) for c in range(grid)
        ]
        yield pd.DataFrame(rows, columns=["fold", "c", "g", "h"])

    return stats


def fit_logistic_grid(
    points: DataFrame, cs: Sequence[float], folds: int, max_iter: int = 100, tol: float = 1e-9
) -> np.ndarray:
    """Weights (folds, len(cs), d + 1) of the models trained on all folds but one, for every C.

    ``points`` has ``features`` (array<double>), ``label`` (0/1) and ``fold`` (0..folds-1).
    """
    ship_library(points.sparkSession)
    width = len(points.select("features").first()[0])
    dim = width + 1
    inv_c = 1.0 / np.asarray(cs, dtype=np.float64)
    weights = np.zeros((folds, len(cs), dim))
    penalty = np.ones(dim)
    penalty[-1] = 0.0
    schema = "fold int, c int, g array<double>, h array<double>"
    for _ in range(max_iter):
        stats = points.mapInPandas(_partial_stats(weights, width), schema)
        summed = stats.groupBy("fold", "c").agg(
            vector_to_array(Summarizer.sum(array_to_vector("g"))).alias("g"),
            vector_to_array(Summarizer.sum(array_to_vector("h"))).alias("h"),
        ).collect()
        grad = np.zeros((folds, len(cs), dim))
        hess = np.zeros((folds, len(cs), dim, dim))
        for r in summed:
            grad[r["fold"], r["c"]] = r["g"]
            hess[r["fold"], r["c"]] = np.asarray(r["h"]).reshape(dim, dim)
        grad += weights * penalty * inv_c[None, :, None]
        hess += np.eye(dim)[None, None] * (penalty * inv_c[:, None])[None, :, :, None]
        step = np.linalg.solve(hess + 1e-12 * np.eye(dim), grad[..., None])[..., 0]
        weights = weights - step
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(weights))):
            return weights
    raise RuntimeError(f"the logistic models haven't converged in {max_iter} steps")


def held_out_scores(points: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score of every row of fold f under each of fold f's models: (c, fold, label, probability)."""
    folds, grid, dim = weights.shape
    width = dim - 1

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _design(pdf, width)
            fold = pdf["fold"].to_numpy()
            label = pdf["label"].to_numpy()
            for f in range(folds):
                mine = fold == f
                if not mine.any():
                    continue
                p = _sigmoid(x[mine] @ weights[f].T)
                n = int(mine.sum())
                yield pd.DataFrame(
                    {
                        "c": np.tile(np.arange(grid, dtype=np.int32), n),
                        "fold": np.full(n * grid, f, dtype=np.int32),
                        "label": np.repeat(label[mine], grid).astype(np.int32),
                        "probability": p.reshape(-1),
                    }
                )

    return points.mapInPandas(score, "c int, fold int, label int, probability double")


def log_grid(lo_exp: float, hi_exp: float, n: int) -> list[float]:
    """``n`` values evenly spaced in log scale from 10^lo_exp to 10^hi_exp."""
    return [10.0 ** (lo_exp + (hi_exp - lo_exp) * i / (n - 1)) for i in range(n)]
