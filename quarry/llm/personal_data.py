"""Personal data: fixed patterns, and contexts learnt from what they find.

E-mail addresses, IP addresses, payment cards and phone numbers have a form
that a pattern can check. They also seed a search for identifiers without a
known form: the two words before a seed make a lexical pattern, whatever the seed
looks like. Patterns and the tokens they pick out form a graph on which Spark
scores both in turn, so patterns that mostly pick out known entities vouch for
the other tokens they find. Words that ordinary text follows as well are no pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import Texts, mix, row_key, slices
from quarry.session import ship_library, write_version

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only contexts have found.
LEARNT = "identifier"
ROUNDS = 3
#: Distinct tokens that a pattern must pick out, and the scores from which patterns and tokens count.
MIN_TOKENS = 5
MIN_PATTERN = 0.7
MIN_TOKEN = 0.7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match starts where its digits do, so long runs of digits are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
#: Tokens that may identify someone: they hold a digit.
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*")
_EDGES = "\"'()[]{}<>,.;:!?"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Patterns are in lower case with digits as 0.
_FOLD = {c: ord(chr(c).lower()) if c >= 65 else 48 for c in [*range(48, 58), *range(65, 91)]}
_FOLD_BYTES = np.array([_FOLD.get(c, c) for c in range(256)], np.uint8)


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts twice, less 9 if above 9."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each @ left over the characters of a local part, right over a domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed kinds, by kind and start, in code points with exclusive ends."""
    out = [("email", a, b) for a, b in emails(text)]
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return out


def words_before(text: str, at: int) -> str:
    """The two whole words before the one at ``at``, folded; empty if there are none or they are very long."""
    begin = max(0, at - 120)
    words = _WORD.findall(text[begin:at] + "|")[:-1]
    return " ".join(words[1 if begin else 0 :][-2:]).translate(_FOLD) if len(words) > 2 or not begin else ""


def word_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the one before it, folded, and the text index of each."""
    texts.bytes = _FOLD_BYTES[texts.bytes]
    starts, ends, text = texts.words()
    words = texts.hasher()(starts, ends)
    before = np.zeros_like(words)
    before[1:] = np.where(text[1:] == text[:-1], words[:-1], np.uint64(0))
    return mix(words + mix(before)), text


def candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is a known span, pattern and token of everything that may identify someone.

    The pattern is the two words before, in lower case with digits as 0.
    """
    known = sorted((a, b) for _, a, b in spans)
    found = [(a, b, True) for a, b in known]
    at = 0
    for m in _TOKEN.finditer(text):
        core = m[0].strip(_EDGES)
        start = m.start() + m[0].find(core)
        while at < len(known) and known[at][1] <= start:
            at += 1
        if len(core) >= 6 and not (at < len(known) and known[at][0] < start + len(core)):
            found.append((start, start + len(core), False))
    for a, b, is_known in found:
        if before := words_before(text, a):
            yield a, b, is_known, before, text[a:b]


SCHEMA = "key long, doc_id long, row long, n_email long, n_ip long, n_card long, n_phone long, base string, found array<struct<start:long,end:long,known:boolean,pattern:string,token:string>>"
_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_()), ("pattern", pa.string()), ("token", pa.string())]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def fixed_table(docs: DataFrame) -> DataFrame:
    """Fixed spans of each document, and its candidates with their patterns."""
    ship_library(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for part in slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            spans = [fixed_spans(t) for t in texts]
            columns = {"key": part["key"], "doc_id": part["doc_id"], "row": range(row, row + len(texts))}
            row += len(texts)
            columns |= {f"n_{kind}": [sum(s[0] == kind for s in own) for own in spans] for kind in KINDS}
            columns["base"] = pa.array(map(_joined, spans), pa.string())
            keys = ("start", "end", "known", "pattern", "token")
            columns["found"] = pa.array([[dict(zip(keys, c, strict=True)) for c in candidates(t, s)] for t, s in zip(texts, spans, strict=True)], _FOUND)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(row_key("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text").mapInArrow(find, SCHEMA)


def trusted_pairs(occurrences: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern`` and ``token`` of the unknown tokens that high-confidence patterns pick out.

    Known tokens score 1. In each round a pattern scores the mean of its tokens,
    and an unknown token the mean of its patterns that have enough tokens.
    """
    edges = write_version(occurrences.groupBy("pattern", "token").agg(F.max("known").alias("known")), "identifier_graph")
    supported = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("tokens"), F.max("known").alias("seeded")).filter(F.col("tokens") >= MIN_TOKENS)
    edges = write_version(edges.join(supported.filter("seeded").select("pattern"), "pattern"), "identifier_graph")
    scores = edges.groupBy("token").agg(F.max(F.col("known").cast("double")).alias("score"))
    for _ in range(rounds):
        patterns = edges.join(scores, "token").groupBy("pattern").agg(F.avg("score").alias("confidence"))
        voted = edges.join(patterns, "pattern").groupBy("token").agg(F.max("known").alias("known"), F.avg("confidence").alias("mean"))
        scores = write_version(voted.select("token", F.when(F.col("known"), 1.0).otherwise(F.col("mean")).alias("score")), "identifier_scores")
    patterns = edges.join(scores, "token").groupBy("pattern").agg(F.avg("score").alias("confidence")).filter(F.col("confidence") >= MIN_PATTERN)
    return edges.filter("not known").join(patterns, "pattern").join(scores.filter(F.col("score") >= MIN_TOKEN), "token").select("pattern", "token")


def leading_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """The given patterns, with the ``found`` tokens of each, that lead to such a token nearly each time they occur."""
    rows = patterns.toPandas()
    hashes, owner = word_pairs(Texts(pa.array(rows["pattern"], pa.string())))
    last = hashes[np.searchsorted(owner, np.arange(len(rows)), "right") - 1] if len(rows) else hashes
    known = docs.sparkSession.sparkContext.broadcast(np.unique(last))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            pairs, text = word_pairs(Texts(part["text"]))
            followed = np.r_[text[1:] == text[:-1], False] if len(text) else np.zeros(0, bool)
            seen, times = np.unique(pairs[followed & np.isin(pairs, known.value)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": seen.view(np.int64), "times": times})

    times = dict(map(tuple, docs.select("text").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times")).collect())) if len(rows) else {}
    kept = [(p,) for p, n, h in zip(rows["pattern"], rows["found"], last.view(np.int64).tolist(), strict=True) if n >= MIN_PATTERN * times.get(h, 0)]
    return docs.sparkSession.createDataFrame(kept, "pattern string")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data in every document; a null text has none.

    ``base`` holds the fixed spans as kind:start:end and ``learnt`` those that
    contexts have added; repeated rows each get their own result.
    """
    return keyed_personal_data(docs).drop("key")


def keyed_personal_data(docs: DataFrame) -> DataFrame:
    """The result of ``find_personal_data`` with a ``key`` that only rows of equal id and text share."""
    table = write_version(fixed_table(docs), "personal_data")
    occurrences = table.select("row", F.explode("found").alias("f")).select("row", "f.*")
    trusted = write_version(trusted_pairs(occurrences.select("pattern", "token", "known")), "identifier_pairs")
    patterns = occurrences.join(trusted.select("pattern"), "pattern", "left_semi").groupBy("pattern").agg(F.count(F.lit(1)).alias("found"))
    new = occurrences.filter("not known").join(trusted.join(leading_patterns(docs, patterns), "pattern"), ["pattern", "token"])
    span = F.concat_ws(":", F.lit(LEARNT), "start", "end")
    learnt = new.groupBy("row").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", span.alias("span")))), lambda s: s["span"]), ",").alias("learnt"))
    return table.drop("found").join(learnt, "row", "left").drop("row").withColumn("learnt", F.coalesce("learnt", F.lit("")))


def redact(docs: DataFrame) -> DataFrame:
    """All documents with each span of personal data replaced by its kind in brackets; ``n_chars`` follows the text."""
    spans = keyed_personal_data(docs).select(F.col("key").alias("_id"), F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("learnt", F.lit(""))).alias("_spans")).filter("_spans != ''").dropDuplicates(["_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part["text"].to_pylist()
            for k, own in enumerate(part["_spans"].to_pylist()):
                if own and texts[k]:
                    texts[k] = without_spans(texts[k], own)
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array(texts, pa.string()))

    joined = docs.withColumn("_id", row_key("doc_id", "text")).join(spans, "_id", "left").drop("_id")
    out = joined.mapInArrow(cut, joined.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def without_spans(text: str, joined: str) -> str:
    """Text with the given spans replaced by their kinds; of overlapping spans the first counts."""
    out, end = [], 0
    spans = sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in joined.split(",")))
    for a, b, kind in spans:
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    spans = F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("learnt", F.lit("")))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base", 256).alias("base_sha256"), spans.alias("spans"))
