"""Packing of tokenised documents into windows of fixed length by multiway differencing.

Windows as full as the text allows waste little compute in training. Long
documents fill windows of their own; what is left of them, and short documents,
are spread over the fewest windows whose sums the Karmarkar-Karp method can
keep within the capacity. Where pieces are too much alike to fill windows, as
with documents of one length, they are cut smaller. Each task packs the
documents it has read, in blocks of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import Texts, slices
from quarry.llm.tokens import ids_crc32, text_encoder, tokenizer_file
from quarry.session import ship_library

CAPACITY = 2048
#: Rests of documents are cut into pieces of at most so many ids.
PIECE = 512
#: Pieces that are balanced together.
BLOCK = 1024
#: Share of windows beyond the least possible number from which pieces are cut smaller, and the size at which cutting ends.
SPARE = 0.01
LEAST_PIECE = 16

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def balanced_groups(sizes: np.ndarray, groups: int) -> list[list[int]]:
    """Split items into ``groups`` sets with near-equal sums: Karmarkar-Karp differencing.

    Each partial split is a list of sums in descending order. The two with the
    widest gaps are merged, the largest sums of one with the smallest of the other.
    """
    if groups == 1:
        return [list(range(len(sizes)))]
    left, right = list(range(len(sizes))), [-1] * len(sizes)
    none = np.full(groups, -1, np.int64)
    order = count()
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, sets = np.zeros(groups, np.int64), none.copy()
        sums[0], sets[0] = size, item
        heap.append((-size, next(order), sums, sets))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, sets = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        sums, others = sums + other[::-1], others[::-1]
        both = np.flatnonzero((sets >= 0) & (others >= 0))
        merged = np.maximum(sets, others)
        left += sets[both].tolist()
        right += others[both].tolist()
        merged[both] = np.arange(len(left) - len(both), len(left))
        rank = np.argsort(-sums, kind="stable")
        sums = sums[rank]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), next(order), sums, merged[rank]))
    out = []
    for top in heap[0][3].tolist():
        items, stack = [], [top] if top >= 0 else []
        while stack:
            node = stack.pop()
            if right[node] < 0:
                items.append(node)
            else:
                stack += [left[node], right[node]]
        out.append(sorted(items))
    return out


def fitting_groups(sizes: np.ndarray, capacity: int, most: int | None = None) -> list[list[int]] | None:
    """The balanced groups for the first group count at which none exceeds ``capacity``; none if that takes over ``most``."""
    groups = max(1, -(-int(sizes.sum()) // capacity))
    while most is None or groups <= most:
        found = balanced_groups(sizes, groups)
        if max(int(sizes[g].sum()) for g in found) <= capacity:
            return found
        groups += 1
    return None


def cut_to_fit(sizes: np.ndarray, capacity: int, piece: int) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Owner and size of the parts that the given pieces are cut into, and groups of parts with little room left.

    Pieces stay whole if they fit nearly the least number of groups. Otherwise
    the longest allowed part is halved until they do.
    """
    most = int((1 + SPARE) * -(-int(sizes.sum()) // capacity)) + 1
    owner, parts = np.arange(len(sizes)), sizes
    while piece > LEAST_PIECE and (groups := fitting_groups(parts, capacity, most)) is None:
        piece //= 2
        number = -(-sizes // piece)
        owner = np.repeat(np.arange(len(sizes)), number)
        last = np.cumsum(number) - 1
        parts = np.full(len(owner), piece, np.int64)
        parts[last] = sizes - (number - 1) * piece
    return owner, parts, groups if piece > LEAST_PIECE else fitting_groups(parts, capacity)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, piece: int = PIECE, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its window (``sequence_id``) and its ``offset`` there.

    Each document is its ids and ``end_id``; a null text is an empty one, and
    repeated rows are packed as often as they occur. ``with_ids`` adds the ids
    as little-endian unsigned 32-bit integers in a binary column ``ids``.
    """
    ship_library(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = text_encoder(tokenizer)
        numbers = count(TaskContext.get().partitionId() << 33)

        def rows(pieces: list[tuple], places: list[tuple[int, int]]) -> pa.RecordBatch:
            doc, start, ids, total = zip(*pieces, strict=True)
            sequence, offset = zip(*places, strict=True)
            columns = {"doc_id": pa.array(doc, pa.int64()), "start": start, "length": [len(x) for x in ids], "ids_crc32": pa.array(map(ids_crc32, ids), pa.int64())}
            columns |= {"doc_tokens": total, "sequence_id": sequence, "offset": offset}
            if with_ids:
                columns["ids"] = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            return pa.RecordBatch.from_pydict(columns)

        def placed(waiting: list[tuple]) -> pa.RecordBatch:
            owner, sizes, groups = cut_to_fit(np.array([len(p[2]) for p in waiting]), capacity, piece)
            before = np.cumsum(sizes) - sizes
            before -= before[np.searchsorted(owner, owner)]
            parts = []
            for k, a, size in zip(owner.tolist(), before.tolist(), sizes.tolist(), strict=True):
                doc, start, ids, total = waiting[k]
                parts.append((doc, start + a, ids[a : a + size], total))
            places = [(0, 0)] * len(parts)
            for group in groups:
                if group:
                    sequence, offset = next(numbers), 0
                    for k in group:
                        places[k] = sequence, offset
                        offset += len(parts[k][2])
            return rows(parts, places)

        waiting: list[tuple] = []
        for part in slices(batches, limit=1 << 21):
            ids, before = encode(Texts(part["text"]))
            full = []
            for doc, a, b in zip(part["doc_id"].to_pylist(), before[:-1].tolist(), before[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id))
                whole = len(own) // capacity * capacity
                full += [(doc, k, own[k : k + capacity], len(own)) for k in range(0, whole, capacity)]
                waiting += [(doc, k, own[k : k + piece], len(own)) for k in range(whole, len(own), piece)]
            if full:
                yield rows(full, [(next(numbers), 0) for _ in full])
            while len(waiting) >= 2 * BLOCK:
                yield placed(waiting[:BLOCK])
                waiting = waiting[BLOCK:]
        if waiting:
            yield placed(waiting)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES + (", ids binary" if with_ids else ""))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(), end_id=1)
