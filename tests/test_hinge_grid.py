"""The linear support vector machine against nearby weights and a plain search."""

import numpy as np
import pytest

from quarry.operators.hinge_grid import fit_hinge, search_hinge_grid


def rows(n=300):
    random = np.random.default_rng(8)
    x = np.concatenate([random.integers(0, 70, (n, 1)), random.integers(0, 2, (n, 3))], axis=1).astype(float)
    return x, (x[:, 0] / 35 + x[:, 1] + random.normal(0, 0.7, n) > 1.5).astype(int)


def hinge(x, y, w, c):
    return (w[:-1] ** 2).sum() / 2 + c * np.maximum(0, 1 - (2 * y - 1) * (x @ w[:-1] + w[-1])).sum()


@pytest.mark.parametrize("c", [0.01, 0.06, 5.0])
def test_no_nearby_weights_have_less_loss(c):
    x, y = rows()
    found, random = fit_hinge(x, y, c), np.random.default_rng(1)
    least = hinge(x, y, found, c)
    tried = [hinge(x, y, found + random.normal(0, size, 5), c) for size in (1e-3, 1e-2, 0.1, 1) for _ in range(300)]
    assert least <= min(tried) * 1.002


def test_accuracy_of_each_penalty(spark):
    x, y = rows()
    table = [(f"c{k}", v.tolist(), int(label), k % 3) for k, (v, label) in enumerate(zip(x, y, strict=True))]
    found = search_hinge_grid(spark.createDataFrame(table, "id string, features array<double>, label int, fold int"), "id", [0.01, 1.0]).collect()
    for r in found:
        right = []
        for held in (np.arange(300) % 3 == fold for fold in range(3)):
            weights = fit_hinge(x[~held], y[~held], r.c)
            right.append(((x[held] @ weights[:-1] + weights[-1] > 0) == y[held]).mean())
        assert abs(r.cv_accuracy - np.mean(right)) < 0.011
    assert sorted(r.c for r in found) == [0.01, 1.0]
