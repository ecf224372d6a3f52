"""The blocked neighbour search and distance sums against brute force on small made-up points."""

import numpy as np
import pytest

from quarry.operators.neighbors import _near_pairs, distance_sums_by_group, knn_join, knn_within, pair_distances
from quarry.operators.pivot_search import PivotIndex


def _points(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    vec = rng.integers(0, 4, size=(n, 3)).astype(float)  # small integer grid: many exact ties
    codes = rng.integers(0, 3, size=(n, 2))
    rows = [(i, vec[i].tolist(), codes[i].tolist(), int(i % 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, vec array<double>, codes array<long>, fold int")
    return df, vec, codes


def _brute(vec, codes, k, exclude=None):
    d = np.sqrt(((vec[:, None] - vec[None]) ** 2).sum(-1) + 2.0 * (codes[:, None] != codes[None]).sum(-1))
    if exclude is not None:
        d[exclude[:, None] == exclude[None]] = np.inf
    out = {}
    for i in range(len(vec)):
        order = sorted(range(len(vec)), key=lambda j: (round(d[i, j], 9), j))
        out[i] = [j for j in order if np.isfinite(d[i, j])][:k]
    return out, d


def test_knn_matches_brute_force_with_ties(spark):
    df, vec, codes = _points(spark)
    got = knn_join(df, df, 7, id_col="id", vec_col="vec", codes_col="codes", block_rows=64).toPandas()
    want, d = _brute(vec, codes, 7)
    for i, ids in want.items():
        rows = got[got.query_id == i].sort_values("rank")
        assert rows.neighbor_id.tolist() == ids
        assert np.allclose(rows.distance.to_numpy(), d[i, ids])


def test_knn_excludes_same_fold(spark):
    df, vec, codes = _points(spark, n=120)
    got = knn_join(df, df, 5, id_col="id", vec_col="vec", codes_col="codes", exclude_col="fold", block_rows=32)
    want, _ = _brute(vec, codes, 5, exclude=np.arange(120) % 5)
    pdf = got.toPandas()
    for i, ids in want.items():
        assert pdf[pdf.query_id == i].sort_values("rank").neighbor_id.tolist() == ids


def test_grouped_search_is_exact_within_groups(spark):
    df, vec, codes = _points(spark, n=100)
    got = knn_within(df, df, "fold", 4, id_col="id", vec_col="vec", codes_col="codes").toPandas()
    fold = np.arange(100) % 5
    for i in range(100):
        same = [j for j in range(100) if fold[j] == fold[i]]
        d = {j: np.sqrt(((vec[i] - vec[j]) ** 2).sum() + 2.0 * (codes[i] != codes[j]).sum()) for j in same}
        ids = sorted(same, key=lambda j: (round(d[j], 9), j))[:4]
        assert got[got.query_id == i].sort_values("rank").neighbor_id.tolist() == ids


def test_distance_sums(spark):
    df, vec, codes = _points(spark, n=150)
    sums = distance_sums_by_group(df, "fold", id_col="id", vec_col="vec", codes_col="codes", block_rows=32).toPandas()
    _, d = _brute(vec, codes, 1)
    fold = np.arange(150) % 5
    for r in sums.itertuples():
        assert r.dist_sum == pytest.approx(d[r.id, fold == r.group].sum())
        assert r.members == (fold == r.group).sum()


@pytest.mark.parametrize("exclude", [None, "fold"])
def test_search_by_pivots_matches_brute_force_with_ties(spark, exclude):
    df, vec, codes = _points(spark)
    index = PivotIndex(df, codes_col="codes", block_rows=32, pivots=6)
    got = index.nearest(df, 7, exclude_col=exclude, payload=["fold"]).toPandas()
    want, d = _brute(vec, codes, 7, exclude=np.arange(300) % 5 if exclude else None)
    for i, ids in want.items():
        rows = got[got.query_id == i].sort_values("rank")
        assert rows.neighbor_id.tolist() == ids and rows.fold.tolist() == [j % 5 for j in ids]
        assert np.allclose(rows.distance.to_numpy(), d[i, ids])
    assert PivotIndex(df.limit(0)).nearest(df, 7).count() == 0
    assert PivotIndex(df.limit(3)).nearest(df, 7).count() == 900


def test_search_by_pivots_takes_missing_codes(spark):
    rows = [(i, [float(i * 37 % 50), float(i % 3)], [i % 4 or None, i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, vec array<double>, codes array<long>")
    got = PivotIndex(df, codes_col="codes", block_rows=32, pivots=6).nearest(df, 5).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, knn_join(df, df, 5, codes_col="codes").collect()))
    assert len(got) == 1000


def test_search_by_pivots_skips_most_blocks(spark):
    """Points along a curve: rows within 1 of a query lie in few of the blocks."""
    t = np.random.default_rng(4).uniform(0, 1000, 2000)
    rows = [(i, [float(x), float(50 * np.sin(x / 90)), float(i % 2)]) for i, x in enumerate(t)]
    index = PivotIndex(spark.createDataFrame(rows, "id long, vec array<double>"), block_rows=50)
    asked = index.corpus.selectExpr("*", "1.0D as _reach")
    assert len(index.numbers) == 40
    assert index.further_blocks(asked).count() < 0.1 * 40 * 2000


@pytest.mark.parametrize("shift", [0.0, 1e6])
def test_few_pairs_are_measured_exactly_and_no_tie_is_lost(shift):
    random = np.random.default_rng(6)
    vec, codes = np.round(random.uniform(0, 40, (1500, 3))) + shift, random.integers(0, 3, (1500, 2))
    rows, cols = map(np.concatenate, zip(*_near_pairs(vec, vec, codes, codes, 2.0, 5, None)))
    exact = pair_distances(vec, vec, codes, codes, 2.0)
    wanted = exact <= np.sort(exact, axis=1)[:, 4:5]
    found = np.zeros(exact.shape, bool)
    found[rows, cols] = True
    assert found[wanted].all() and len(rows) < 0.01 * exact.size
