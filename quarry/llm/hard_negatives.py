"""Hard negatives for contrastive training, by exact integer scores.

Vector components are whole numbers after scaling. Several candidates are laid
side by side in one wide integer per component, each in a field of its own with a
bias that keeps it from going below zero. One multiplication per anchor component
then adds up the scores of all of them, and the fields are read out exactly.

Anchors are taken in blocks of bounded size that every task holds; the table of
vectors is read where it lies and only the best few rows a task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_library, write_version

#: Bytes of anchor components that are broadcast at once.
ANCHOR_BYTES = 16 << 20
#: Scores held at once: anchors times candidates.
TILE = 1 << 22
#: Doubles hold every whole number below 2**53.
EXACT_BITS = 53
#: Components up to this size take the packed path in doubles; rows with larger ones are packed in Python integers.
NARROW = float(1 << 15)
#: Scores beyond this size, either way, count as this size.
LARGEST = 1 << 56


def whole_components(vectors: list[np.ndarray], scale: float, width: int | None = None) -> np.ndarray:
    """One row per vector of floored, scaled components; shorter vectors end in zeros."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    out = np.zeros((len(vectors), max(int(lengths.max(initial=0)), width or 0)))
    if len(vectors):
        out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * np.concatenate(vectors).astype(np.float64))
    return out


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows of small whole components.

    The fields are as wide as the largest possible sum of products, so no field
    runs over into the next one.
    """
    low_a, low_r = anchors.min(initial=0), rows.min(initial=0)
    a, r = anchors - low_a, rows - low_r
    bits = max(1, int(a.max(axis=0, initial=0) @ r.max(axis=0, initial=0)).bit_length())
    fields = max(1, EXACT_BITS // bits)
    padded = np.zeros((-(-len(r) // fields) * fields, r.shape[1]))
    padded[: len(r)] = r
    wide = sum(padded[k::fields] * float(1 << (bits * k)) for k in range(fields))
    products = (a @ wide.T).astype(np.int64)
    out = np.empty((len(a), len(padded)), np.int64)
    for k in range(fields):
        out[:, k::fields] = (products >> (bits * k)) & ((1 << bits) - 1)
    # a * r is (a - la)(r - lr) + la * (r - lr) + lr * a, summed over the components.
    return out[:, : len(r)] + (low_a * r.sum(axis=1)).astype(np.int64) + (low_r * anchors.sum(axis=1)).astype(np.int64)[:, None]


def wide_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The same for components of any size: all rows are packed into one Python integer per component."""
    a = [[int(x) for x in row] for row in anchors]
    r = [[int(x) for x in row] for row in rows]
    low = min((min(row, default=0) for row in r), default=0)
    largest = max((abs(x) for row in a for x in row), default=0) * max((x - low for row in r for x in row), default=0)
    bits = (2 * largest * max(1, anchors.shape[1]) + 1).bit_length() + 1
    half = 1 << (bits - 1)
    wide = [sum((row[j] - low) << (bits * k) for k, row in enumerate(r)) for j in range(anchors.shape[1])]
    level = sum(half << (bits * k) for k in range(len(r)))
    out = np.zeros((len(a), len(r)), np.int64)
    for i, row in enumerate(a):
        total, base = level + sum(x * w for x, w in zip(row, wide, strict=True)), low * sum(row)
        for k in range(len(r)):
            score = ((total >> (bits * k)) & ((1 << bits) - 1)) - half + base
            out[i, k] = max(-LARGEST, min(LARGEST, score))
    return out


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole components, with larger ones held to ``LARGEST``."""
    small_a = np.abs(anchors).max(axis=1, initial=0) <= NARROW
    small_r = np.abs(rows).max(axis=1, initial=0) <= NARROW
    out = np.empty((len(anchors), len(rows)), np.int64)
    out[np.ix_(small_a, small_r)] = packed_scores(anchors[small_a], rows[small_r])
    for a, r in ((small_a, ~small_r), (~small_a, small_r), (~small_a, ~small_r)):
        if a.any() and r.any():
            out[np.ix_(a, r)] = wide_scores(anchors[a], rows[r])
    return out


class Vectors:
    """Ids, labels and whole components of some rows, in order of their ids."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[np.ndarray], scale: float, width: int | None = None):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.parts = whole_components([vectors[k] for k in order], scale, width)

    def __len__(self) -> int:
        return len(self.ids)


def tiles(anchors: Vectors, rows: Vectors) -> Iterator[tuple[int, np.ndarray]]:
    """First anchor and scores of one bounded group of anchors after another."""
    width = max(anchors.parts.shape[1], rows.parts.shape[1])
    a, r = (np.pad(v.parts, ((0, 0), (0, width - v.parts.shape[1]))) for v in (anchors, rows))
    step = max(1, TILE // max(1, len(rows)))
    for at in range(0, len(anchors), step):
        yield at, scores(a[at : at + step], r)


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the first ``k`` rows of each group by falling score, then by id."""
    order = np.lexsort((ids, -score, group))
    sorted_group = group[order]
    begins = np.flatnonzero(np.r_[True, sorted_group[1:] != sorted_group[:-1]]) if len(order) else np.zeros(0, np.int64)
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    return order[rank < k]


class Shortlist:
    """The best few rows of each group among all that a task has seen."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.array([group, score, ids], np.int64).reshape(3, -1)], axis=1)
        self.rows = rows[:, best(*rows, self.k)]


def _read(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[Vectors]:
    for batch in batches:
        vectors = batch["vector"]
        flat, at = vectors.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))]
        split = [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        yield Vectors(batch["id"].to_numpy(), batch["label"].to_numpy(), split, scale)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 5,
    low_percent: int = 80,
    scale: float = 256,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """The hardest rows of another label for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components count as
    ``floor(scale * x)``. An anchor's positives are the best other rows of its
    label. Its negatives for a positive are the best rows of other labels whose
    score is at most the positive's and at least ``low_percent`` of it, so a
    positive with a score below zero has none. Equal scores go by smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Of rows that share an id, the one least in label and vector
    counts. Shorter vectors count as zero beyond their end, and scores beyond
    2**56 either way as that. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    first = usable.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), "anchor")).alias("row")
    )
    rows = write_version(first.select("id", "row.*"), "vectors")
    size, width = rows.filter("anchor").agg(F.sum(F.size("vector") * 8 + 32), F.max(F.size("vector"))).first()
    blocks = (size or 0) // anchor_bytes + 1

    def search(block: int) -> DataFrame:
        found = rows.filter(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "vector").toArrow()
        anchors = spark.sparkContext.broadcast(next(_read(iter(found.combine_chunks().to_batches()), scale), Vectors(*[np.zeros(0, np.int64)] * 2, [], scale, width)))

        def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top, known = Shortlist(n_positives), anchors.value
            for part in _read(batches, scale):
                for at, score in tiles(known, part):
                    ids, labels = known.ids[at : at + len(score), None], known.labels[at : at + len(score), None]
                    score = np.where((labels == part.labels) & (ids != part.ids), score, -2 * LARGEST)
                    k = max(0, len(part) - n_positives)
                    least = np.partition(score, k, axis=1)[:, k, None] if len(part) else score
                    a, r = np.nonzero((score >= least) & (score > -2 * LARGEST))
                    top.add(a + at, score[a, r], part.ids[r])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, top.rows)), ["anchor", "score", "id"])

        local = rows.select("id", "label", "vector").mapInArrow(positives, "anchor long, score long, id long")
        order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        near = local.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n_positives).toArrow()
        column = {name: near[name].to_numpy() for name in near.column_names}
        slots = np.full((2, len(anchors.value), n_positives), -2 * LARGEST)
        slots[:, column["anchor"], column["rank"] - 1] = column["score"], column["id"]
        targets = spark.sparkContext.broadcast(slots)

        def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top, known, wanted = Shortlist(n_negatives), anchors.value, targets.value[0]
            highest = wanted.max(axis=1)
            lowest = np.where(wanted >= 0, wanted, highest[:, None]).min(axis=1)
            for part in _read(batches, scale):
                for at, score in tiles(known, part):
                    span = slice(at, at + len(score))
                    hard = (known.labels[span, None] != part.labels) & (score <= highest[span, None])
                    a, r = np.nonzero(hard & (100 * score >= low_percent * lowest[span, None]))
                    found = score[a, r]
                    for slot in range(n_positives):
                        goal = wanted[a + at, slot]
                        fits = (found <= goal) & (100 * found >= low_percent * goal)
                        top.add((a[fits] + at) * n_positives + slot, found[fits], part.ids[r[fits]])
            group, score, ids = top.rows
            slot = group // n_positives, group % n_positives
            columns = [known.ids[slot[0]], targets.value[1][slot], ids, targets.value[0][slot], score]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

        return rows.select("id", "label", "vector").mapInArrow(
            negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
        )

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = reduce(DataFrame.unionAll, [search(k) for k in range(blocks)]).withColumn("rank", F.row_number().over(order))
    return found.filter(F.col("rank") <= n_negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
