"""Removal of benchmark passages from training text.

The windows of ten words of every benchmark item form a hash set that each
task holds. Document windows are looked up in it, hits are compared word by
word, and the words inside true hits are marked. A benchmark beyond the size
limit is taken in blocks of items that each keep to it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import Texts, slices, windows
from quarry.session import ship_library

WINDOW = 10
#: Bytes of benchmark text whose windows are broadcast at once.
BROADCAST_BYTES = 32 << 20

#: Bytes of words: digits, letters, and all bytes of characters outside ASCII.
_WORD = np.zeros(256, bool)
_WORD[0x80:] = True
_WORD[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


class WordWindows:
    """Words of several texts, in lower case, and their windows."""

    def __init__(self, texts: Texts):
        self.raw = texts.bytes
        self.starts, self.ends, self.text = texts.runs(_WORD[texts.bytes])
        self.hashes = texts.hasher(lower=True)(self.starts, self.ends)

    def phrase(self, first: int, length: int) -> bytes:
        """The words from ``first`` on, joined by spaces."""
        spans = zip(self.starts[first : first + length].tolist(), self.ends[first : first + length].tolist(), strict=True)
        return b" ".join(self.raw[a:b].tobytes() for a, b in spans).lower()


class BenchmarkWindows:
    """Hash set of item windows: sorted hashes for each window length, with the phrase and items behind each."""

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW):
        self.by_length: dict[int, np.ndarray] = {}
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        found = defaultdict(list)
        for item, text in items:
            words = WordWindows(Texts(pa.array([text], pa.string())))
            hashes, first = windows(words.hashes, words.text, size, short=True)
            length = min(size, len(words.hashes))
            for value, at in zip(hashes.tolist(), first.tolist(), strict=True):
                found[length].append(value)
                self.owners[words.phrase(at, length)].add(item)
        for length, hashes in found.items():
            self.by_length[length] = np.unique(np.array(hashes, np.uint64))

    def hits(self, words: WordWindows) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of each document window that is an item window."""
        for length, known in self.by_length.items():
            hashes, first = windows(words.hashes, words.text, length)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for k in first[known[at] == hashes].tolist():
                if owners := self.owners.get(words.phrase(k, length)):
                    yield k, length, owners


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit`` (numbers of the words inside item windows) and ``items`` of every document.

    An item of fewer than ``size`` words is one window; texts without a word,
    null ones too, have none. Repeated item ids pool their windows. Beyond
    ``broadcast_bytes`` of benchmark text, rows equal in id and text are told
    apart by number only.
    """
    spark = docs.sparkSession
    ship_library(spark)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // broadcast_bytes + 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")

    def scan(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        known = spark.sparkContext.broadcast(BenchmarkWindows([tuple(r) for r in rows], size))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                words = WordWindows(Texts(part["text"]))
                marked: dict[int, set[int]] = defaultdict(set)
                owners: dict[int, set[str]] = defaultdict(set)
                counts = np.bincount(words.text, minlength=part.num_rows)
                before = np.cumsum(counts) - counts
                for first, length, found in known.value.hits(words):
                    text = int(words.text[first])
                    marked[text].update(range(first - int(before[text]), first - int(before[text]) + length))
                    owners[text] |= found
                n = range(part.num_rows)
                columns = {"doc_id": part["doc_id"], "digest": part["digest"], "n_words": counts.astype(np.int64)}
                columns["hit"] = pa.array([sorted(marked.get(k, ())) for k in n], pa.list_(pa.int64()))
                columns["items"] = pa.array([sorted(owners.get(k, ())) for k in n], pa.list_(pa.string()))
                yield pa.RecordBatch.from_pydict(columns)

        digest = F.xxhash64("text") if blocks > 1 else F.lit(0).cast("long")
        return docs.select(F.col("doc_id").cast("long"), digest.alias("digest"), "text").mapInArrow(find, "doc_id long, digest long, n_words long, hit array<long>, items array<string>")

    found = reduce(DataFrame.unionAll, [scan(k) for k in range(blocks)])
    if blocks > 1:
        merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit", "items")]
        found = found.groupBy("doc_id", "digest", "n_words").agg(*merged, (F.count(F.lit(1)) / blocks).cast("int").alias("rows"))
        found = found.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows")))
    return found.select("doc_id", "n_words", "hit", "items")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item window, with all their columns."""
    bad = benchmark_hits(docs, benchmark).filter(F.size("hit") > 0).select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_bad"]), "left_anti")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in each document."""
    found = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
