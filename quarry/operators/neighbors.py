"""Exact nearest-neighbour search and all-pairs distance sums as blocked Spark jobs.

Spark has no k-NN join, so the search is expressed as a block-pair join:
queries are hashed into ``Q`` blocks and the corpus into ``C`` blocks, every
query block meets every corpus block in one ``cogroup`` task, that task keeps
only its local top ``k`` per query (NumPy over two blocks), and a final
per-query window merges the ``C`` partial lists. No task ever holds more than
two blocks, no pair list is materialised, and the shuffle carries ``k`` rows
per query and corpus block instead of all pairs.

Distance is Euclidean over a dense vector, plus an optional penalty for each
differing categorical code: a one-hot block contributes exactly 2 to the
squared distance when two rows differ in that category, so one-hot features
can be searched in their compact code form.

Ties: distances equal to within 1e-9 relative count as tied and are broken by
ascending id, both inside a block and in the merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import partition_by_size
from quarry.session import ship_library

DEFAULT_BLOCK_ROWS = 2048
#: The search for neighbours holds no matrix of all pairs of two blocks, so its blocks are larger.
SEARCH_BLOCK_ROWS = 8192
MIN_BLOCK_ROWS = 128
SIGNIFICANT_DIGITS = 9
#: Rows of either side that a task searches, about, where groups are dealt out by their number.
SEARCH_ROWS_PER_TASK = 50_000
#: Pairs whose rough distances are looked at together; they fit a processor's cache.
CACHED_PAIRS = 1 << 18


def quantize(d: np.ndarray) -> np.ndarray:
    """Round to nine significant digits, so distances within 1e-9 relative compare equal."""
    out = np.zeros_like(d, dtype=np.float64)
    pos = np.isfinite(d) & (d > 0)
    if pos.any():
        e = np.floor(np.log10(d[pos]))
        scale = 10.0 ** (e - (SIGNIFICANT_DIGITS - 1))
        out[pos] = np.round(d[pos] / scale) * scale
    out[~np.isfinite(d)] = np.inf
    return out


def _matrix(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _int_matrix(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0 or width == 0:
        return np.zeros((len(series), width), dtype=np.int64)
    return np.stack([np.asarray(v, dtype=np.int64) for v in series.to_numpy()])


def pair_distances(
    qv: np.ndarray, cv: np.ndarray, qc: np.ndarray, cc: np.ndarray, penalty: float
) -> np.ndarray:
    """Distances between every query and corpus row of two blocks.

    Differences are taken coordinate by coordinate, so d(p, q) = d(q, p)
    bit for bit and identical rows are exactly 0.
    """
    sq = np.zeros((qv.shape[0], cv.shape[0]))
    for j in range(qv.shape[1]):
        diff = qv[:, j, None] - cv[None, :, j]
        sq += diff * diff
    for j in range(qc.shape[1]):
        sq += penalty * (qc[:, j, None] != cc[None, :, j])
    return np.sqrt(sq)


def _near_pairs(
    qv: np.ndarray, cv: np.ndarray, qc: np.ndarray, cc: np.ndarray, penalty: float, k: int, excluded: tuple[np.ndarray, np.ndarray] | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows among which are the ``k`` nearest corpus rows of every query, with all their ties, a few queries at a time.

    One matrix product gives rough squared distances. Its rounding errors are bounded, so pairs
    that are farther than the ``k``-th by more than that, and by more than ties differ, are left out.
    """
    centre = cv.mean(axis=0)
    qv, cv = qv - centre, cv - centre
    q_size, c_size = (qv**2).sum(axis=1), (cv**2).sum(axis=1)
    error = (qv.shape[1] + 10) * 1e-15 * (q_size + c_size.max() + penalty * qc.shape[1])
    step = max(1, CACHED_PAIRS // len(cv))
    for start in range(0, len(qv), step):
        part = slice(start, start + step)
        rough = qv[part] @ (-2 * cv.T)
        rough += q_size[part, None]
        rough += c_size
        if qc.shape[1]:
            differing = np.zeros(rough.shape, np.int16)
            for j in range(qc.shape[1]):
                differing += qc[part, j, None] != cc[None, :, j]
            rough += penalty * differing
        if excluded:
            rough[excluded[0][part, None] == excluded[1][None, :]] = np.inf
        last = np.partition(rough, k - 1, axis=1)[:, k - 1]
        limit = (last + error[part]) * (1 + 10.0 ** (2 - SIGNIFICANT_DIGITS)) + error[part]
        rows, cols = np.nonzero((rough <= limit[:, None]) & (rough < np.inf))
        yield rows + start, cols


def _nearest_pairs(
    qv: np.ndarray, cv: np.ndarray, qc: np.ndarray, cc: np.ndarray, penalty: float, k: int, excluded: tuple[np.ndarray, np.ndarray] | None
) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` nearest corpus rows: rows of both, distances as by ``pair_distances``, and these rounded for ties."""
    found = []
    for rows, cols in _near_pairs(qv, cv, qc, cc, penalty, k, excluded):
        sq = np.zeros(len(rows))
        for j in range(qv.shape[1]):
            sq += (qv[rows, j] - cv[cols, j]) ** 2
        for j in range(qc.shape[1]):
            sq += penalty * (qc[rows, j] != cc[cols, j])
        dist = np.sqrt(sq)
        qd = quantize(dist)
        order = np.lexsort((cols, qd, rows))
        order = order[(np.arange(len(rows)) - np.searchsorted(rows, rows) < k) & np.isfinite(qd[order])]
        found.append((rows[order], cols[order], dist[order], qd[order]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _plan_blocks(nq: int, nc: int, parallelism: int, block_rows: int) -> tuple[int, int]:
    """Block counts so each task holds at most ``block_rows`` per side and tasks outnumber cores."""
    rows = max(block_rows, MIN_BLOCK_ROWS)
    while rows > MIN_BLOCK_ROWS:
        q, c = math.ceil(nq / rows), math.ceil(nc / rows)
        if q * c >= 2 * parallelism:
            break
        rows //= 2
    return max(1, math.ceil(nq / rows)), max(1, math.ceil(nc / rows))


def _block_pairs(
    queries: DataFrame,
    corpus: DataFrame,
    id_col: str,
    cols: Sequence[str],
    corpus_extra: Sequence[str],
    block_rows: int,
):
    spark = queries.sparkSession
    ship_library(spark)
    nq, nc = queries.count(), corpus.count()
    q_blocks, c_blocks = _plan_blocks(nq, nc, spark.sparkContext.defaultParallelism, block_rows)

    def bucket(n: int):
        return F.pmod(F.xxhash64(F.col(id_col)), F.lit(n)).cast("int")

    # Fresh aliases keep the two sides apart when queries and corpus are one DataFrame.
    q = queries.select(
        bucket(q_blocks).alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("_cb"),
        *[F.col(x).alias(x) for x in cols],
    )
    c = corpus.select(
        F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("_qb"),
        bucket(c_blocks).alias("_cb"),
        *[F.col(x).alias(x) for x in [*cols, *corpus_extra]],
    )
    return q.groupBy("_qb", "_cb"), c.groupBy("_qb", "_cb")


def _knn_schema(queries: DataFrame, corpus: DataFrame, id_col: str, payload: Sequence[str]) -> T.StructType:
    id_type = queries.schema[id_col].dataType
    return T.StructType(
        [
            T.StructField("query_id", id_type),
            T.StructField("neighbor_id", id_type),
            T.StructField("distance", T.DoubleType()),
            T.StructField("_qd", T.DoubleType()),
            *[T.StructField(p, corpus.schema[p].dataType) for p in payload],
        ]
    )


def _widths(queries: DataFrame, vec_col: str, codes_col: str | None) -> tuple[int, int]:
    first = queries.select(vec_col, *([codes_col] if codes_col else [])).first()
    if first is None:
        return 0, 0
    return len(first[0]), (len(first[1]) if codes_col else 0)


def _local_top_k(schema, k, id_col, vec_col, codes_col, code_penalty, exclude_col, payload, width, code_width):
    """The per-task search: local top ``k`` of each query row against one corpus block."""
    names = [f.name for f in schema.fields]

    def local_top_k(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        cdf = cdf.sort_values(id_col, kind="stable")
        qv, cv = _matrix(qdf[vec_col], width), _matrix(cdf[vec_col], width)
        # Rows with values that aren't finite are at no distance from any other.
        sound = np.isfinite(qv).all(axis=1), np.isfinite(cv).all(axis=1)
        (qdf, qv), (cdf, cv) = (qdf[sound[0]], qv[sound[0]]), (cdf[sound[1]], cv[sound[1]])
        if len(qdf) == 0 or len(cdf) == 0:
            return pd.DataFrame({n: [] for n in names})
        qc = _int_matrix(qdf[codes_col], code_width) if codes_col else np.zeros((len(qdf), 0), np.int64)
        cc = _int_matrix(cdf[codes_col], code_width) if codes_col else np.zeros((len(cdf), 0), np.int64)
        excluded = (qdf[exclude_col].to_numpy(), cdf[exclude_col].to_numpy()) if exclude_col else None
        rows, cols_, dist, qd = _nearest_pairs(qv, cv, qc, cc, code_penalty, min(k, len(cdf)), excluded)
        out = {
            "query_id": qdf[id_col].to_numpy()[rows],
            "neighbor_id": cdf[id_col].to_numpy()[cols_],
            "distance": dist,
            "_qd": qd,
        }
        for p in payload:
            out[p] = cdf[p].to_numpy()[cols_]
        return pd.DataFrame(out)

    return local_top_k


def _merge_top_k(partial: DataFrame, k: int, payload: Sequence[str]) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("_qd", "neighbor_id")
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "neighbor_id", "distance", *payload)
    )


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "id",
    vec_col: str = "vec",
    codes_col: str | None = None,
    code_penalty: float = 2.0,
    exclude_col: str | None = None,
    payload: Sequence[str] = (),
    block_rows: int = SEARCH_BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` nearest corpus rows of every query row, exactly.

    Returns ``(query_id, rank, neighbor_id, distance, *payload)``, where
    payload columns are taken from the neighbour. With ``exclude_col``, pairs
    whose values of that column are equal are skipped (cross-validation folds).
    Inputs should be materialised, as their row counts size the blocks.
    """
    width, code_width = _widths(queries, vec_col, codes_col)
    cols = [id_col, vec_col] + ([codes_col] if codes_col else []) + ([exclude_col] if exclude_col else [])
    qg, cg = _block_pairs(queries, corpus, id_col, cols, list(payload), block_rows)
    schema = _knn_schema(queries, corpus, id_col, payload)
    local_top_k = _local_top_k(schema, k, id_col, vec_col, codes_col, code_penalty, exclude_col, payload, width, code_width)
    partial = qg.cogroup(cg).applyInPandas(local_top_k, schema)
    return _merge_top_k(partial, k, payload)


def knn_within(
    queries: DataFrame,
    corpus: DataFrame,
    group_col: str,
    k: int,
    id_col: str = "id",
    vec_col: str = "vec",
    codes_col: str | None = None,
    code_penalty: float = 2.0,
    payload: Sequence[str] = (),
    overlapping: bool = False,
) -> DataFrame:
    """The ``k`` nearest corpus rows of each query among those sharing its ``group_col`` value.

    Each group is searched whole, so groups must be bounded by the caller (the
    approximate search uses tree leaves of a bounded row count). With ``overlapping``
    groups, a pair that meets in several of them counts once. Inputs should be
    materialised, as their row counts size the tasks.
    """
    ship_library(queries.sparkSession)
    n_queries = queries.count()
    n_rows = n_queries if corpus is queries else max(n_queries, corpus.count())
    width, code_width = _widths(queries, vec_col, codes_col)
    cols = [id_col, vec_col] + ([codes_col] if codes_col else [])
    schema = _knn_schema(queries, corpus, id_col, payload)
    fn = _local_top_k(schema, k, id_col, vec_col, codes_col, code_penalty, None, payload, width, code_width)
    q = queries.select(group_col, *[F.col(c).alias(c) for c in cols])
    c = corpus.select(group_col, *[F.col(x).alias(x) for x in [*cols, *payload]])
    q, c = (partition_by_size(side, [group_col], n_rows, SEARCH_ROWS_PER_TASK).groupBy(group_col) for side in (q, c))
    partial = partition_by_size(q.cogroup(c).applyInPandas(fn, schema), ["query_id"], n_queries * k, in_small_tasks=True)
    return _merge_top_k(partial.dropDuplicates(["query_id", "neighbor_id"]) if overlapping else partial, k, payload)


def distance_sums_by_group(
    points: DataFrame,
    k_groups_col: str,
    id_col: str = "id",
    vec_col: str = "vec",
    codes_col: str | None = None,
    code_penalty: float = 2.0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """For every point, the sum and count of its distances to the members of each group.

    All pairs are visited (self pairs add distance 0 and are counted), but only
    one row per (point, group) and block pair leaves a task, and a grouped sum
    merges the partial sums. Output: ``(id, group, dist_sum, members)``.
    """
    width = len(points.select(vec_col).first()[0])
    code_width = len(points.select(codes_col).first()[0]) if codes_col else 0
    cols = [id_col, vec_col] + ([codes_col] if codes_col else [])
    qg, cg = _block_pairs(points, points, id_col, cols, [k_groups_col], block_rows)
    id_type = points.schema[id_col].dataType
    group_type = points.schema[k_groups_col].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("group", group_type),
            T.StructField("dist_sum", T.DoubleType()),
            T.StructField("members", T.LongType()),
        ]
    )

    def local_sums(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(cdf) == 0:
            return pd.DataFrame({"id": [], "group": [], "dist_sum": [], "members": []})
        qv, cv = _matrix(qdf[vec_col], width), _matrix(cdf[vec_col], width)
        qc = _int_matrix(qdf[codes_col], code_width) if codes_col else np.zeros((len(qdf), 0), np.int64)
        cc = _int_matrix(cdf[codes_col], code_width) if codes_col else np.zeros((len(cdf), 0), np.int64)
        dist = pair_distances(qv, cv, qc, cc, code_penalty)
        groups = cdf[k_groups_col].to_numpy()
        parts = []
        for g in np.unique(groups):
            mask = groups == g
            parts.append(
                pd.DataFrame(
                    {
                        "id": qdf[id_col].to_numpy(),
                        "group": g,
                        "dist_sum": dist[:, mask].sum(axis=1),
                        "members": int(mask.sum()),
                    }
                )
            )
        return pd.concat(parts, ignore_index=True)

    partial = qg.cogroup(cg).applyInPandas(local_sums, schema)
    return partial.groupBy("id", "group").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("members").alias("members")
    )
