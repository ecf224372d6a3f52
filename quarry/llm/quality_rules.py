"""Quality rules: text statistics of each document, and lines that a host repeats across documents.

Menus, notices and footers recur in many documents of a host. Lines are hashed
without case and outer white space, and the documents that carry each are
counted per host. Lines above the limit are boilerplate; a document that
consists mostly of them is depleted and rejected.

Copies of one document also repeat lines, but are no boilerplate: one copy must
survive until duplicates are removed. A group of copies therefore counts as one
document. How many copies a document has is read from a sample of its shingles:
nearly all shingles of a copy occur in the other copies too, while a page that
shares only a template has shingles of its own. Where these are few, because the
page is nearly all template, its other lines tell: they are new throughout, while
an edited copy changes a few words of lines that the other copies have too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.similarity_join import shingle_sets
from quarry.llm.texts import Texts, mix, per_text, ragged, row_key, slices, windows
from quarry.session import ship_library, write_version

#: A line is frequent from so many documents of its host on, and from this share of them.
MIN_DOCUMENTS = 10
MIN_SHARE = 0.01
#: A document is depleted when less than this share of its words is left.
LEFT_SHARE = 0.5
#: Words of a shingle, shingles in the sample of a document, and the share of them that a copy may have for itself.
SHINGLE = 3
SAMPLE = 64
OWN_SHARE = 0.15
#: Shingles of its own that a copy may have for each word outside its frequent lines.
NEW_SHARE = 0.75

SYMBOLS = b"#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The columns of ``STATISTICS`` for each text."""
    n, data = len(texts), texts.bytes
    starts, ends, text = texts.words()
    hasher = texts.hasher()
    letters = np.cumsum(np.r_[0, (data & 0xC0) != 0x80])
    symbols = np.cumsum(np.r_[0, np.isin(data, np.frombuffer(SYMBOLS, np.uint8))])

    own = mix(np.arange(n, dtype=np.uint64))
    hashes, first = windows(hasher(starts, ends), text, 3)
    _, which, times = np.unique(hashes ^ own[text[first]], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(starts), bool)
    again = first[times[which] > 1]
    for k in range(3):
        repeated[again + k] = True

    begins, stops, line_text = texts.lines()
    worded = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops, line_text = begins[worded], stops[worded], line_text[worded]
    _, distinct = np.unique(hasher(begins, stops) ^ own[line_text], return_index=True)
    return {
        "n_words": per_text(text, n),
        "word_chars": per_text(text, n, letters[ends] - letters[starts]),
        "n_symbols": np.diff(symbols[texts.offsets]),
        "n_dup_lines": per_text(line_text, n) - per_text(line_text[distinct], n),
        "n_repeat_words": per_text(text[repeated], n),
    }


def line_table(texts: Texts) -> dict[str, np.ndarray]:
    """Each line with a word: text index, line number, hash, words, and whether the text has it for the first time.

    A line is hashed by its words in lower case, so white space doesn't matter.
    """
    starts, ends, text = texts.words()
    words = texts.hasher(lower=True)(starts, ends)
    begins, stops, line_text = texts.lines()
    a, b = np.searchsorted(starts, begins), np.searchsorted(starts, stops)
    worded = b > a
    a, b, line_text = a[worded], b[worded], line_text[worded]
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(a, b - a).astype(np.uint64) if len(a) else words
    sums = np.cumsum(np.r_[np.uint64(0), mix(words + place * np.uint64(0x9E3779B97F4A7C15))], dtype=np.uint64)
    hashes = mix(sums[b] - sums[a])
    first = np.zeros(len(a), bool)
    first[np.unique(hashes ^ mix(line_text.astype(np.uint64)), return_index=True)[1]] = True
    number = np.arange(len(a)) - np.searchsorted(line_text, line_text)
    return {"text": line_text, "line_no": number, "line": hashes.view(np.int64), "words": b - a, "first": first}


def keyed(docs: DataFrame, host: str) -> DataFrame:
    """``row``, ``host`` and ``text`` of all documents; only equal rows share a ``row``."""
    name = F.coalesce(F.col(host).cast("string"), F.lit(""))
    return docs.select(row_key("doc_id", host, "text").alias("row"), name.alias("host"), "text")


def lines_of(rows: DataFrame) -> DataFrame:
    """One row per document and line with a word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = line_table(Texts(part["text"]))
            text = pa.array(found.pop("text"))
            yield pa.RecordBatch.from_pydict({"row": part["row"].take(text), "host": part["host"].take(text), **found})

    return rows.mapInArrow(split, "row long, host string, line_no long, line long, words long, first boolean")


def copies_of(rows: DataFrame, framed: DataFrame) -> DataFrame:
    """``row`` and number of ``copies``, itself included, of the documents that have copies in their host.

    ``framed`` holds the ``row`` of each document with frequent lines and their words, ``in_frame``.

    The sample holds the smallest hashes, so copies sample the same shingles.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part["text"])
            words = per_text(texts.words()[2], len(texts))
            hashes, owner = shingle_sets(texts, SHINGLE, np.zeros(0, np.uint64))
            n = np.bincount(owner, minlength=part.num_rows)
            size = np.minimum(n, SAMPLE)
            chosen = hashes[ragged(np.cumsum(n) - n, size)]
            text = np.repeat(np.arange(part.num_rows), size)
            yield pa.RecordBatch.from_pydict({"row": part["row"].take(pa.array(text)), "size": size[text], "shingles": n[text], "in_text": words[text], "shingle": (chosen ^ part["salt"].to_numpy().view(np.uint64)[text]).view(np.int64)})

    sampled = rows.select("row", F.xxhash64("host").alias("salt"), "text").mapInArrow(sample, "row long, size long, shingles long, in_text long, shingle long")
    shared = sampled.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1")
    counts = sampled.join(shared, "shingle").groupBy("row", "size", "shingles", "in_text").agg(F.array_sort(F.collect_set(F.struct("documents", "shingle"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    place = F.floor(OWN_SHARE * F.col("size")) - own
    edited = own * F.col("shingles") <= NEW_SHARE * F.col("size") * (F.col("in_text") - F.col("in_frame"))
    copies = counts.filter(place >= 0).join(framed, "row").filter((own == 0) | edited)
    return copies.select("row", F.get("shared", place.cast("int"))["documents"].alias("copies"))


def frequent_lines(rows: DataFrame) -> DataFrame:
    """All occurrences of the lines above the limits: ``row``, ``line_no`` and ``words``.

    Counts are added up before the shuffle, so a line in a third of all documents costs a task no more than any other.
    """
    hosts = rows.groupBy("host").agg(F.greatest(F.lit(MIN_DOCUMENTS), MIN_SHARE * F.count(F.lit(1))).alias("least"))
    lines = lines_of(rows)
    often = lines.filter("first").groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") >= MIN_DOCUMENTS)
    often = often.join(hosts, "host").filter("documents >= least").select("host", "line", "least")
    found = write_version(lines.join(often, ["host", "line"]), "frequent_lines")
    framed = found.groupBy("row", "line_no").agg(F.max("words").alias("words")).groupBy("row").agg(F.sum("words").alias("in_frame"))
    one = 1 / F.coalesce("copies", F.lit(1))
    distinct = found.filter("first").join(copies_of(rows, framed), "row", "left").groupBy("host", "line", "least").agg(F.sum(one).alias("documents"))
    boilerplate = distinct.filter(F.round("documents", 6) >= F.col("least"))
    return found.join(boilerplate.select("host", "line"), ["host", "line"], "left_semi").select("row", "line_no", "words")


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` marks texts under 50 words and texts half of whose words are
    repeated; ``kept`` is false for those and for depleted documents.
    ``boilerplate`` lists the numbers of its frequent lines (lines without a
    word aren't numbered), each time they occur, and ``boilerplate_words`` counts
    their words. A null text has no words.
    """
    return judged_rows(docs, host).drop("row")


def judged_rows(docs: DataFrame, host: str) -> DataFrame:
    """The result of ``judge_documents`` with the ``row`` of each document."""
    ship_library(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield pa.RecordBatch.from_pydict({"row": rows["row"], "doc_id": rows["doc_id"], **text_statistics(Texts(rows["text"]))})

    key = row_key("doc_id", host, "text").alias("row")
    statistics = docs.select(key, F.col("doc_id").cast("long"), "text").mapInArrow(measure, "row long, doc_id long, " + STATISTICS)
    hits = (
        frequent_lines(keyed(docs, host))
        .dropDuplicates(["row", "line_no"])
        .groupBy("row")
        .agg(F.sum("words").alias("boilerplate_words"), F.array_sort(F.collect_list("line_no")).alias("boilerplate"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    removed = F.coalesce("boilerplate_words", F.lit(0))
    return (
        statistics.join(hits, "row", "left")
        .withColumn("boilerplate_words", removed)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("boilerplate_words") >= LEFT_SHARE * F.col("n_words")))
    )


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their frequent lines; all columns stay, and ``n_chars`` follows the text."""
    verdict = judged_rows(docs, host).filter("kept").select(F.col("row").alias("_row"), F.col("boilerplate").alias("_lines")).dropDuplicates(["_row"])
    joined = docs.withColumn("_row", row_key("doc_id", host, "text")).join(verdict, "_row")
    worded = F.split("text", "\n")
    numbered = F.transform(worded, lambda line: F.struct(line.alias("line"), F.when(line.rlike(r"[^\x20\x09-\x0D]"), 1).otherwise(0).alias("has_word")))
    kept = F.aggregate(
        numbered,
        F.struct(F.array().cast("array<string>").alias("lines"), F.lit(0).alias("number")),
        lambda state, row: F.struct(
            F.when((row["has_word"] == 1) & F.array_contains("_lines", state["number"].cast("long")), state["lines"])
            .otherwise(F.concat(state["lines"], F.array(row["line"])))
            .alias("lines"),
            (state["number"] + row["has_word"]).alias("number"),
        ),
        lambda state: F.array_join(state["lines"], "\n"),
    )
    text = F.when(F.size("_lines") > 0, kept).otherwise(F.col("text"))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of all documents, with their source as host."""
    verdict = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words")
