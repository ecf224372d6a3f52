"""Hard negatives against brute force with Python integers."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long, anchor string"


def expected(rows, scale=256):
    """Rows by the rules, one pair at a time."""
    least = {}
    for i, vector, label, *_ in rows:
        if i is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [np.float32(x) for x in vector])
        least[i] = min(least.get(i, row), row)
    whole = {i: (label, [math.floor(scale * float(x)) for x in v]) for i, (label, v) in least.items()}
    dot = lambda a, b: max(-(1 << 56), min(1 << 56, sum(x * y for x, y in zip(whole[a][1], whole[b][1]))))
    out = Counter()
    for a in [i for i in whole if i % 10 == 0]:
        ranked = sorted((-dot(a, i), i) for i in whole if i != a)
        for p, positive in [(-s, i) for s, i in ranked if whole[i][0] == whole[a][0]][:5]:
            hard = [(-s, i) for s, i in ranked if whole[i][0] != whole[a][0] and 80 * p <= -100 * s <= 100 * p][:5]
            out.update((a, positive, k + 1, i, p, s) for k, (s, i) in enumerate(hard))
    return out


def mined(spark, rows, **options):
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, **options)
    return Counter(map(tuple, found.collect()))


@pytest.mark.parametrize("anchor_bytes", [16 << 20, 2000])
def test_equals_brute_force(spark, anchor_bytes):
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 12))
    rows = [(k, (centres[k % 4] + 0.4 * random.normal(size=12)).round(1).tolist(), int(k % 4 if k % 7 else (k + 1) % 4), 1, "x") for k in range(240)]
    want = expected(rows)
    assert want and mined(spark, rows, anchor_bytes=anchor_bytes) == want


def test_odd_rows(spark):
    """Nulls, non-finite, short, empty, huge and repeated vectors, ties, and labels of one row."""
    rows = [(k, [1.0, float(k % 3)], k % 2, None, None) for k in range(40)]
    rows += [(10, None, 1, 1, ""), (41, [1.0, None], 0, 1, ""), (42, [float("nan"), 1.0], 0, 1, ""), (43, [float("inf")], 0, 1, "")]
    rows += [(None, [1.0, 1.0], 0, 1, ""), (44, [2.0], 1, 1, ""), (45, [], 1, 1, ""), (46, [1.0, 1.0], None, 1, ""), (20, [0.5, 0.5], 0, 1, "")]
    rows += [(50, [3e38, -3e38], 0, 1, ""), (51, [2e5, 0.25], 1, 1, ""), (52, [-2e5, 0.25], 0, 1, ""), (60, [-1.0, -5.0], 7, 1, "")]
    assert mined(spark, rows) == expected(rows)
    assert mined(spark, []) == Counter()
    assert mined(spark, [(1, [1.0], 0, 1, "")]) == Counter()


def test_packed_fields_hold_the_largest_scores():
    ends = np.array([[-32768.0] * 40, [32768.0] * 40, [0.0] * 40])
    assert (hard_negatives.scores(ends, ends) == (ends @ ends.T).astype(np.int64)).all()
    small = np.random.default_rng(1).integers(-90, 90, (33, 64)).astype(float)
    assert (hard_negatives.packed_scores(small, small) == (small @ small.T).astype(np.int64)).all()
    assert (hard_negatives.wide_scores(small, small) == (small @ small.T).astype(np.int64)).all()
