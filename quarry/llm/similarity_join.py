"""Near-duplicate documents: a similarity join of word shingle sets over count vectors.

Every document is a set of word shingles. Hashing shingles into groups and
counting each group gives a point, and two sets overlap by no more than the
summed minima of their coordinates. Trees over the points, with the largest
coordinate of each node, rule out most pairs at once; the pairs left are
verified on the sets themselves.

Points in so many dimensions can't be split into regions that few pairs cross.
Documents therefore meet at shingles instead: in any fixed order of shingles, two
sets that are similar enough share one among their first few. Each such
meeting place has a tree of its own, and a crowded one is split into cells.
Equal sets are joined once, by their first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.texts import Texts, mix, row_key, slices, windows
from quarry.session import ship_library, write_version

GROUPS = 256
#: Shingles in a group of the finer points, which pairs must pass before their sets are read.
FINE_GROUP = 4
#: Shingles in this share of all documents come last in the order, so that few documents meet at them.
FREQUENT_SHARE = 0.01
#: Documents of a meeting place that share a cell with so many others at most.
CELL = 256
#: Rounds that link each document to its likeliest partner in another group, before all pairs between groups are searched.
BEST_ROUNDS = 2
#: Rows of meeting places that a task takes up at once.
ROWS_HELD = 2048
#: Points in a leaf of a tree.
LEAF = 16
#: Counts as one byte: exact up to 200, then rounded up by 12 % at most, which keeps every bound.
COUNTS = np.r_[np.arange(201), np.ceil(200 * 1.12 ** np.arange(1, 55)), 1 << 30].astype(np.int32)


def shingle_sets(texts: Texts, size: int, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts and their text indices, by text and then in the fixed order.

    The order is by hash, with the sorted hashes ``last`` behind all others.
    """
    starts, ends, text = texts.words()
    hashes, first = windows(texts.hasher(lower=True)(starts, ends), text, size, short=True)
    owner = text[first]
    late = last[np.minimum(np.searchsorted(last, hashes), len(last) - 1)] == hashes if len(last) else np.zeros(len(hashes), bool)
    order = np.lexsort((hashes, late, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def frequent_shingles(docs: DataFrame, size: int, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Sorted hashes of shingles in about ``share`` of all documents or more.

    There are at most the mean set size divided by the share, whatever the
    number of documents. The order they define may be any, so shingles that are rare
    in a slice needn't be counted there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, _ = shingle_sets(Texts(part["text"]), size, np.zeros(0, np.uint64))
            found, times = np.unique(hashes, return_counts=True)
            often = times >= max(3, share * part.num_rows / 2)
            yield pa.RecordBatch.from_pydict({"shingle": np.r_[found[often].view(np.int64), 0], "n": np.r_[times[often], 0], "documents": np.r_[np.zeros(int(often.sum()), np.int64), part.num_rows]})

    counts = docs.select("text").mapInArrow(count, "shingle long, n long, documents long").groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = write_version(counts, "shingle_counts")
    documents = counts.agg(F.sum("documents")).first()[0] or 0
    rows = counts.filter((F.col("n") > 1) & (F.col("n") >= share * documents)).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def sketches(docs: DataFrame, size: int, percent: int, last: np.ndarray) -> DataFrame:
    """``doc_id``, set size ``n``, set ``digest``, group ``counts`` and the ``meeting`` shingles of each document."""
    late = docs.sparkSession.sparkContext.broadcast(last)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, owner = shingle_sets(Texts(part["text"]), size, late.value)
            n = np.bincount(owner, minlength=part.num_rows)
            begin = np.cumsum(n) - n
            sums = [np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)] for salt in (1, 2)]
            digests = np.stack([s[begin + n] - s[begin] for s in sums], axis=1)
            counts = np.bincount(owner * GROUPS + (hashes >> np.uint64(56)).astype(np.int64), minlength=part.num_rows * GROUPS)
            counts = np.searchsorted(COUNTS, counts).astype(np.uint8)
            firsts = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
            chosen = np.arange(len(hashes)) - begin[owner] < firsts[owner]
            fixed = lambda data, width: pa.Array.from_buffers(pa.binary(width), part.num_rows, [None, pa.py_buffer(data.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part["doc_id"],
                    "n": n,
                    "digest": fixed(digests, 16),
                    "counts": fixed(counts, GROUPS),
                    "meeting": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(firsts)], pa.int32()), pa.array(hashes[chosen].view(np.int64))),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n long, digest binary, counts binary, meeting array<long>")


class CountTree:
    """Points packed into a binary tree; each node knows its largest coordinates and its smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self.rows, self.most, self.least = rows, points[rows].max(axis=0), sizes[rows].min()
        self.parts = []
        if len(rows) > LEAF:
            spread = points[rows].max(axis=0) - points[rows].min(axis=0)
            widest = int(spread.argmax())
            by_size = sizes[rows].max() - self.least > spread[widest]
            rows = rows[np.argsort(sizes[rows] if by_size else points[rows, widest], kind="stable")]
            self.parts = [CountTree(points, sizes, half) for half in np.array_split(rows, 2)]


def may_link(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with this overlap at most, and this sum of sizes, can be similar enough."""
    return (100 + percent) * overlap.astype(np.int64) >= percent * sizes


def tree_pairs(a: CountTree, b: CountTree, points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the two trees that may link, and the bound of their overlap; a tree with itself gives each pair once."""
    if not may_link(np.minimum(a.most, b.most).sum(), a.least + b.least, percent):
        return
    if a.parts and b.parts:
        for i, left in enumerate(a.parts):
            for right in b.parts[i:] if a is b else b.parts:
                yield from tree_pairs(left, right, points, sizes, percent)
    elif a.parts or b.parts:
        for left in a.parts or [a]:
            for right in b.parts or [b]:
                yield from tree_pairs(left, right, points, sizes, percent)
    else:
        overlap = np.minimum(points[a.rows][:, None], points[b.rows][None]).sum(axis=2)
        near = may_link(overlap, sizes[a.rows][:, None] + sizes[b.rows][None], percent)
        i, j = np.nonzero(np.triu(near, 1) if a is b else near)
        yield a.rows[i], b.rows[j], overlap[i, j]


def cell_pairs(cells: pa.RecordBatch, percent: int, best: bool) -> pa.RecordBatch:
    """Pairs of different labels that may link, in each cell of sorted rows; with ``best`` only the best pair of each row."""
    column = lambda name: cells[name].to_numpy(zero_copy_only=False)
    doc, sizes, label, strip, low, high = (column(c) for c in ("doc", "n", "label", "strip", "low", "high"))
    points = COUNTS[np.frombuffer(b"".join(cells["counts"].to_pylist()), np.uint8)].reshape(-1, GROUPS)
    same = np.ones(len(doc), bool)
    for name in ("key", "low", "high"):
        values = column(name)
        same[1:] &= values[1:] == values[:-1]
    begins = np.flatnonzero(~same | (np.arange(len(doc)) == 0))
    counts = np.diff(np.r_[begins, len(doc)])
    found = []
    small = np.repeat(counts <= LEAF, counts)
    group = np.repeat(np.arange(len(counts)), counts)
    for step in range(1, LEAF):
        i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:])) if step < len(doc) else np.zeros(0, np.int64)
        overlap = np.minimum(points[i], points[i + step]).sum(axis=1)
        near = may_link(overlap, sizes[i] + sizes[i + step], percent)
        found.append((i[near], i[near] + step, overlap[near]))
    for at, count in zip(begins[counts > LEAF].tolist(), counts[counts > LEAF].tolist(), strict=True):
        rows = np.arange(at, at + count)
        if low[at] == high[at]:
            left = right = CountTree(points, sizes, rows)
        else:
            sides = [rows[strip[rows] == s] for s in (low[at], high[at])]
            if not all(map(len, sides)):
                continue
            left, right = (CountTree(points, sizes, side) for side in sides)
        found += tree_pairs(left, right, points, sizes, percent)
    i, j, overlap = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = label[i] != label[j]
    i, j, overlap = i[keep], j[keep], overlap[keep]
    ratio = overlap / (sizes[i] + sizes[j])
    if best:
        row, other, ratio = np.r_[i, j], np.r_[j, i], np.tile(ratio, 2)
        order = np.lexsort((doc[other], -ratio, row))
        order = order[np.unique(row[order], return_index=True)[1]]
        i, j, ratio = row[order], other[order], ratio[order]
    return pa.RecordBatch.from_pydict({"a": doc[i], "b": doc[j], "score": ratio.astype(np.float64)})


def near_in_size(places: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``doc`` of the documents that meet another whose set isn't too large or too small to link.

    Near copies meet at many shingles. Places where the same documents meet become
    one, whose key is drawn from those documents; equal keys can only join places.
    """
    by_size = Window.partitionBy("key").orderBy("n")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    near = (100 * smaller >= percent * F.col("n")) | (100 * F.col("n") >= percent * larger)
    same = F.bit_xor(F.xxhash64("doc")).over(Window.partitionBy("key"))
    return places.withColumn("near", near).filter("near").select(same.alias("key"), "doc").distinct()


def candidate_pairs(points: DataFrame, places: DataFrame, percent: int, best: bool) -> DataFrame:
    """Distinct pairs ``a`` > ``b`` of documents that meet, may link, and differ in label.

    With ``best``, these are only each document's pair with the highest bound.
    ``points`` has ``doc``, ``n``, ``counts`` and ``label``; ``places`` has ``key`` and ``doc``.
    """
    labelled = places.join(points.select("doc", "label"), "doc")
    crowds = labelled.groupBy("key").agg(F.count(F.lit(1)).alias("crowd"), F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most")
    strips = F.ceil(F.col("crowd") / CELL)
    cells = (
        places.join(crowds, "key")
        .withColumn("strip", F.pmod(F.xxhash64("doc"), strips))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), strips - 1)))
        .select("key", F.least("strip", "other").alias("low"), F.greatest("strip", "other").alias("high"), "strip", "doc")
        .join(points, "doc")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for part in (batch.slice(at, ROWS_HELD) for batch in batches for at in range(0, batch.num_rows, ROWS_HELD)):
            table = pa.Table.from_batches([part])
            waiting = pa.concat_tables([waiting, table]) if waiting is not None else table
            last = [waiting[c][-1].as_py() for c in ("key", "low", "high")]
            same = [pa.compute.equal(waiting[c], value) for c, value in zip(("key", "low", "high"), last, strict=True)]
            whole = waiting.num_rows - pa.compute.sum(pa.compute.and_(pa.compute.and_(*same[:2]), same[2])).as_py()
            if whole:
                yield cell_pairs(waiting.slice(0, whole).combine_chunks().to_batches()[0], percent, best)
                waiting = waiting.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield cell_pairs(waiting.combine_chunks().to_batches()[0], percent, best)

    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = cells.repartition(tasks, "key", "low", "high").sortWithinPartitions("key", "low", "high", "doc")
    found = spread.mapInArrow(search, "a long, b long, score double")
    if best:
        found = found.groupBy("a").agg(F.max_by("b", F.struct("score", -F.col("b"))).alias("b"))
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def fine_point(shingles: np.ndarray) -> bytes:
    """Counts of a set in about a quarter as many groups as it has shingles, a power of two."""
    bits = max(8, (len(shingles) // FINE_GROUP).bit_length())
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.searchsorted(COUNTS, counts).astype(np.uint8).tobytes()


def fine_overlap(x: np.ndarray, y: np.ndarray) -> int:
    """Upper bound of the overlap of two sets by their fine points; the finer one is added up to the other's groups."""
    x, y = COUNTS[x], COUNTS[y]
    groups = min(len(x), len(y))
    return int(np.minimum(x.reshape(groups, -1).sum(axis=1), y.reshape(groups, -1).sum(axis=1)).sum())


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough: shared shingles are at least ``percent`` of all.

    Only pairs that pass the bound of their fine points have their sets compared.
    """

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = ([np.frombuffer(v.as_buffer(), np.uint8) for v in batch[side]] for side in ("x", "y"))
            overlap = np.array([fine_overlap(x, y) for x, y in zip(*points, strict=True)], np.int64)
            near = may_link(overlap, batch["nx"].to_numpy() + batch["ny"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    size = F.col("n_set")
    left, right = (sets.select(F.col("doc").alias(doc), F.col("fine").alias(point), size.alias("n" + point)) for doc, point in (("a", "x"), ("b", "y")))
    pairs = write_version(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", "nx", "ny").mapInArrow(sift, "a long, b long"), "sifted_pairs")
    left, right = (sets.select(F.col("doc").alias(doc), F.col("shingles").alias(point)).join(pairs.select(doc), doc, "left_semi") for doc, point in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``size``-word shingles share at least
    ``percent`` of all shingles of both; ``component_id`` is the smallest
    ``doc_id`` that links reach. A text of fewer words is one shingle. Texts without
    words, null ones too, link with nothing. Rows without an id take the
    component of their text, which is null if all of it lack one.
    """
    ship_library(docs.sparkSession)
    table = write_version(sketches(docs, size, percent, frequent_shingles(docs, size)), "shingle_sketches")
    classes = table.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc")).filter("doc is not null")
    firsts = table.join(classes.select("doc"), table["doc_id"] == classes["doc"], "left_semi").dropDuplicates(["doc_id", "digest"])
    points = firsts.select(F.col("doc_id").alias("doc"), "n", "counts", F.col("doc_id").alias("label"))
    places = write_version(near_in_size(firsts.select(F.explode("meeting").alias("key"), F.col("doc_id").alias("doc"), "n"), percent), "meeting_places")

    pairs = write_version(candidate_pairs(points, places, percent, best=True), "candidate_pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, owner = shingle_sets(Texts(part["text"]), size, np.zeros(0, np.uint64))
            cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
            own = [hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            columns = {"doc": part["doc_id"], "n_set": np.diff(cuts), "fine": pa.array(map(fine_point, own), pa.binary())}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array([x.tobytes() for x in own], pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sets = write_version(rows.join(involved, rows["doc_id"] == involved["doc"], "left_semi").mapInArrow(full, "doc long, n_set long, fine binary, shingles binary"), "shingle_sets")

    links = tested = None
    left = points.join(involved, "doc")
    for best in [True] * BEST_ROUNDS + [False]:
        if links is not None:
            pairs = write_version(candidate_pairs(left, places, percent, best).join(tested, ["a", "b"], "left_anti"), "candidate_pairs")
        tested = pairs if tested is None else tested.unionAll(pairs)
        found = verified_links(pairs, sets, percent)
        links = write_version(found if links is None else links.unionAll(found), "similar_pairs")
        if best:
            labels = components(links)
            left = points.join(involved, "doc").join(labels, F.col("doc") == F.col("node"), "left").select("doc", "n", "counts", F.coalesce("component", "doc").alias("label"))
            left = write_version(left, "labelled_points")
    final = components(links)
    named = classes.join(final, classes["doc"] == final["node"], "left").select("digest", F.coalesce("component", "doc").alias("component_id"))
    return table.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates; all columns stay.

    Documents without an id come last in their group, and rows that share an id
    are documents of their own if their texts differ. Rows of equal id and text count as one.
    """
    key = row_key("doc_id", "text")
    groups = similar_documents(docs.select(key.alias("doc_id"), "text"), size, percent).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = docs.select(key.alias("_row"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "_row")
    first = groups.join(ids, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return docs.withColumn("_row", key).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def similarity_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 of 100 three-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
