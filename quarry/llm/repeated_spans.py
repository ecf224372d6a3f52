"""Removal of long byte strings that occur earlier in the corpus, by ranking of growing strings.

A full suffix array needs many times the size of the corpus. Here only some
positions are ranked: of every string of 100 bytes, the inner string of 25 bytes
with the smallest hash is its anchor, wherever the string occurs. Spark sorts
anchors by the name of their string and the name of its surroundings. Strings
that are unique leave; occurrences with equal surroundings are repeated as a
whole after the first; the others are split and sorted again with longer
strings, until these are unique or have reached the full length.
"""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import Texts, mix, slices
from quarry.session import ship_library, write_version

LENGTH, ANCHOR = 100, 25
#: Windows that share a sorted string in each round after the first; the string then has ``LENGTH + 1`` less this many bytes.
STEPS = (19, 5, 1)
#: Bytes of text whose anchors are sought at once; their places take the low 26 bits of a hash.
SEGMENT = 1 << 22
_PLACE = np.uint64((1 << 26) - 1)
#: Stands for a null document id while sorting.
_NAMELESS = -(1 << 63)


def anchors(texts: Texts) -> dict[str, np.ndarray]:
    """Each anchor's place, and the first and last window of ``LENGTH`` bytes that it stands for."""
    n = len(texts.bytes)
    starts, ends = texts.offsets[:-1], texts.offsets[1:] - LENGTH + 1
    if n < LENGTH or not (ends > starts).any():
        return {k: np.zeros(0, np.int64) for k in ("at", "first", "last")}
    place = np.arange(n - ANCHOR + 1)
    least = (texts.hasher()(place, place + ANCHOR) & ~_PLACE) | place.astype(np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: n - LENGTH + 1], least[wanted - width :][: n - LENGTH + 1])
    at = (least & _PLACE).astype(np.int64)
    edges = np.zeros(n + 2, np.int64)
    np.add.at(edges, starts[ends > starts], 1)
    np.add.at(edges, ends[ends > starts], -1)
    inside = np.cumsum(edges)[: len(at)] > 0
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    new[texts.offsets[texts.offsets < len(at)]] = True
    cuts = np.flatnonzero(new)
    keep = inside[cuts[:-1]]
    return {"at": at[cuts[:-1]][keep], "first": cuts[:-1][keep], "last": cuts[1:][keep] - 1}


def segments(texts: Texts, size: int) -> Iterator[tuple[int, Texts]]:
    """The texts in parts of ``size`` windows, each with its first byte; parts overlap so that no window is cut."""
    for begin in range(0, len(texts.bytes), size):
        part = copy.copy(texts)
        part.bytes = texts.bytes[begin : begin + size + LENGTH - 1]
        part.offsets = np.clip(texts.offsets - begin, 0, len(part.bytes))
        yield begin, part


def names(texts: Texts, at: np.ndarray, first: np.ndarray, last: np.ndarray, step: int) -> dict[str, np.ndarray]:
    """Names of the string that the windows of a block share, and of all their bytes.

    A window is numbered by its distance to the anchor, and blocks of ``step``
    numbers begin at multiples of it, so equal windows are in equal blocks.
    """
    low, high = at - last, at - first
    block = low // step * step
    hasher = texts.hasher()
    shared = hasher(at - block, at - (block + step - 1) + LENGTH)
    whole = hasher(first, last + LENGTH)
    salt = lambda x: mix(x.astype(np.uint64) + np.uint64(1))
    return {"string": mix(shared ^ salt(block)).view(np.int64), "around": mix(whole ^ salt(low * 128 + high)).view(np.int64)}


def _thinned(rows: dict) -> pa.RecordBatch:
    """The rows, of which those with an equal one earlier in the batch are marked as repeated.

    Marked rows needn't meet the others, so each gets a name of its own: a string
    that very many documents share then comes from each batch once, not from each document.
    """
    order = np.lexsort((rows["place"], rows["doc"]))
    pairs = mix(rows["string"].view(np.uint64)) ^ rows["around"].view(np.uint64)
    _, first, which = np.unique(pairs[order], return_index=True, return_inverse=True)
    first = order[first][which]
    known = np.zeros(len(order), bool)
    known[order] = (rows["doc"][order] != rows["doc"][first]) | (rows["place"][order] != rows["place"][first])
    own = mix(rows["doc"].astype(np.uint64) ^ mix(rows["place"].astype(np.uint64))).view(np.int64)
    return pa.RecordBatch.from_pydict(rows | {"string": np.where(known, own, rows["string"]), "known": known})


def sorted_out(named: DataFrame) -> DataFrame:
    """The rows that aren't unique: ``repeated`` ones as a whole, the others to be split.

    Rows of one document and place are one occurrence, so repeated rows of the table don't repeat each other.
    """
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = Window.partitionBy("string", "around").orderBy("doc", "place")
    string = Window.partitionBy("string")
    ranked = named.repartition(tasks, "string").withColumn("repeated", F.col("known") | (F.rank().over(same) > 1))
    varied = F.min("around").over(string) < F.max("around").over(string)
    return ranked.withColumn("varied", varied).filter("repeated or varied").drop("string", "around", "varied", "known")


def _blocks(low: np.ndarray, high: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, lowest and highest window number of each block that a row's windows fall into."""
    count = high // step - low // step + 1
    row = np.repeat(np.arange(len(low)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row] // step
    return row, np.maximum(low[row], number * step), np.minimum(high[row], number * step + step - 1)


def _split(doc: np.ndarray, place: np.ndarray, contexts: Texts, low: np.ndarray, high: np.ndarray, step: int) -> pa.RecordBatch:
    """Named blocks of the windows ``low`` .. ``high`` around each place; each context starts at window ``high``."""
    row, a, b = _blocks(low, high, step)
    at = contexts.offsets[row] + high[row]
    first, last = at - b, at - a
    raw = contexts.bytes.tobytes()
    bytes_of = [raw[x:y] for x, y in zip(first.tolist(), (last + LENGTH).tolist(), strict=True)] if step > 1 else [None] * len(row)
    return _thinned({"doc": doc[row], "place": place[row], "low": a, "high": b, **names(contexts, at, first, last, step), "context": pa.array(bytes_of, pa.binary())})


ROWS = "doc long, place long, low long, high long"


def repeated_runs(docs: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """``doc``, ``start`` and ``end`` of byte runs made of strings that occur earlier; runs may overlap."""

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            whole = Texts(part["text"])
            for begin, texts in segments(whole, segment):
                found = anchors(texts)
                at, owner = found["at"], np.searchsorted(texts.offsets, found["at"], "right") - 1
                place = begin + at - whole.offsets[owner]
                doc = part["doc"].to_numpy()[owner]
                yield _thinned({"doc": doc, "place": place, "low": at - found["last"], "high": at - found["first"], **names(texts, **found, step=LENGTH - ANCHOR + 1)})

    found = write_version(sorted_out(docs.mapInArrow(anchor_rows, ROWS + ", string long, around long, known boolean")), "repeated_anchors")
    runs = [found.filter("repeated").select(*ROWS.replace(" long", "").split(", "))]

    open_rows = found.filter("not repeated").groupBy(F.col("doc").alias("owner")).agg(F.collect_set(F.struct("place", "low", "high")).alias("anchors"))

    def first_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, place, low, high, context = [], [], [], [], []
            for own, text, rows in zip(part["doc"].to_pylist(), part["text"].to_pylist(), part["anchors"].to_pylist(), strict=True):
                raw = (text or "").encode()
                for r in rows:
                    piece = raw[max(0, r["place"] - r["high"]) : r["place"] - r["low"] + LENGTH]
                    if len(piece) == LENGTH + r["high"] - r["low"]:
                        doc.append(own), place.append(r["place"]), low.append(r["low"]), high.append(r["high"]), context.append(piece)
            if doc:
                yield _split(np.array(doc), np.array(place), Texts(pa.array(context, pa.binary())), np.array(low), np.array(high), STEPS[0])

    columns = ROWS + ", string long, around long, context binary, known boolean"
    named = docs.join(open_rows, docs["doc"] == open_rows["owner"]).select("doc", "text", "anchors").mapInArrow(first_split, columns)
    for step in [*STEPS[1:], 0]:
        found = write_version(sorted_out(named), "repeated_blocks")
        runs.append(found.filter("repeated").select("doc", "place", "low", "high"))
        if step:

            def split(batches: Iterator[pa.RecordBatch], step: int = step) -> Iterator[pa.RecordBatch]:
                for part in batches:
                    if part.num_rows:
                        doc, place, low, high = (part[c].to_numpy() for c in ("doc", "place", "low", "high"))
                        yield _split(doc, place, Texts(part["context"]), low, high, step)

            named = found.filter("not repeated").select("doc", "place", "low", "high", "context").mapInArrow(split, columns)
    spans = [r.select("doc", (F.col("place") - F.col("high")).alias("start"), (F.col("place") - F.col("low") + LENGTH).alias("end")) for r in runs]
    out = spans[0]
    for s in spans[1:]:
        out = out.unionAll(s)
    return out


def merged(runs: np.ndarray) -> np.ndarray:
    """Maximal runs, in order, of sorted ones that may overlap or touch."""
    if not len(runs):
        return runs
    reach = np.maximum.accumulate(runs[:, 1])
    new = np.r_[True, runs[1:, 0] > reach[:-1]]
    return np.stack([runs[new, 0], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(runs) - 1]]], axis=1)


def remove_repeated_spans(docs: DataFrame, with_text: bool = True, segment: int = SEGMENT) -> DataFrame:
    """Every document without the bytes of strings of 100 bytes that also start earlier.

    Earlier means a smaller ``doc_id``, null ids first, or an earlier start in
    the same document; strings are judged on the input. ``spans`` lists the removed
    byte runs, ``kept_sha256`` is the digest of the rest, and ``kept`` is the rest itself,
    which may cut a character. Null texts are empty. Rows that share a
    ``doc_id`` count as one document; if their texts differ, each loses the runs of all.
    Texts are searched in parts of ``segment`` bytes, which bounds memory and leaves the result as it is.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NAMELESS)).alias("doc"), "text")
    runs = repeated_runs(docs, segment).groupBy(F.col("doc").alias("owner")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for doc, text, runs in zip(part["doc"].to_pylist(), part["text"], part["runs"], strict=True):
                raw = (text.as_py() or "").encode()
                found = runs.values.flatten() if runs.is_valid else []
                spans = merged(np.minimum(np.stack([x.to_numpy() for x in found], axis=1), len(raw))) if len(found) else np.zeros((0, 2), np.int64)
                edges = [0, *spans.ravel().tolist(), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                row = {"doc_id": None if doc == _NAMELESS else doc, "n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": int((spans[:, 1] > spans[:, 0]).sum())}
                row |= {"kept_sha256": hashlib.sha256(kept).hexdigest()}
                out.append(row | ({"spans": [{"start": a, "end": b} for a, b in spans.tolist()], "kept": kept} if with_text else {}))
            yield pa.RecordBatch.from_pylist(out, schema)

    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if with_text:
        fields += [("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
        columns += ", spans array<struct<start:long,end:long>>, kept binary"
    schema = pa.schema(fields)
    return docs.join(runs, docs["doc"] == runs["owner"], "left").select("doc", "text", "runs").mapInArrow(cut, columns)


def repeated_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents after removal of strings that occur earlier."""
    return remove_repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False)
