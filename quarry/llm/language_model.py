"""Text likelihoods by a hidden Markov model that is trained on the corpus itself.

A latent state follows each word of a text. It picks a word class, and the class
picks the word by its share of the class's training tokens. Words seen twice or
more share ``CLASSES`` classes by hash. Words seen once form a class with unseen
ones, which count as one word and get half of the class. So the model has a fixed
size, while its word counts cover the whole corpus.

Word counts are exact. Texts are cut into slices that list each of their words
once, Spark adds up the lists by word, and each slice gets the sums back. Passes of
the Baum-Welch algorithm then read the texts as class numbers of two bytes; each
task adds up its expected counts and Spark sums them by class. Scores come from the
scaled forward recursion over whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import Texts, per_text, ragged, slices
from quarry.session import ship_library, write_version

STATES = 8
#: Word classes; class 0 holds words seen once or never.
CLASSES = 1 << 14
#: Training starts with this many passes over one part of the texts in ``PARTS``, then reads all of them ``FULL_PASSES`` times.
FIRST_PASSES, PARTS, FULL_PASSES = 8, 8, 2
#: Training reads texts in passages of this many words, each of which starts anew.
PASSAGE = 256
#: Passages whose state probabilities are held at once.
PASSAGES_HELD = 2048
#: Tokens' worth of trust in the overall class shares, for each state.
PRIOR = 50.0
#: Bytes of text that list their words together.
SLICE_BYTES = 2 << 20
#: Words of slices that one task adds up.
WORDS_A_TASK = 1 << 20
#: Stands for the end of a text among the word hashes.
END = np.uint64(0x0E4D)


def word_lists(docs: DataFrame) -> DataFrame:
    """Slices of texts as places in a list of their distinct words, with how often training texts hold each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            texts = Texts(part["text"])
            starts, ends, owner = texts.words()
            lengths = per_text(owner, len(texts)) + 1
            stream = np.full(int(lengths.sum()), END)
            stream[ragged(np.cumsum(lengths) - lengths, lengths - 1)] = texts.hasher(lower=True)(starts, ends)
            words, place = np.unique(stream, return_inverse=True)
            training = part["training"].to_numpy(zero_copy_only=False).astype(bool)
            times = np.bincount(place[np.repeat(training, lengths)], minlength=len(words))
            # Common words first, so that the upper bytes of most places are zero and compress away.
            order = np.argsort(-np.bincount(place), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            planes = rank[place].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
            key = int(np.random.default_rng().integers(1 << 62))
            lists = [part["doc_id"], part["training"], pa.array(lengths), pa.array(words[order].view(np.int64)), pa.array(times[order])]
            planes = pa.compress(planes, "zstd", asbytes=True)
            whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int64()), pa.array([planes], pa.binary()), *whole], ["slice", "places", "doc_id", "training", "lengths", "words", "times"]
            )

    return docs.mapInArrow(
        read, "slice long, places binary, doc_id array<long>, training array<boolean>, lengths array<long>, words array<long>, times array<long>"
    )


def coded_texts(docs: DataFrame) -> DataFrame:
    """Each text as word classes, with what its words' training counts add up to.

    ``docs`` has ``doc_id``, ``text`` and ``training``. ``new_words`` and
    ``new_rare`` add up to the number of distinct training words and of those seen
    once, when summed over all rows.
    """
    listed = write_version(word_lists(docs), "word_lists")
    tasks = (listed.agg(F.sum(F.size("words"))).first()[0] or 0) // WORDS_A_TASK + 1
    words = listed.select("slice", F.posexplode(F.arrays_zip("words", "times")).alias("at", "w")).select("slice", "at", "w.words", "w.times")
    same = Window.partitionBy("words")
    met = words.repartition(tasks, "words").select(
        "slice",
        "at",
        F.pmod("words", F.lit(CLASSES - 1)).cast("short").alias("kind"),
        F.sum("times").over(same).alias("total"),
        (F.col("slice") == F.min("slice").over(same)).alias("first"),
    )
    totals = met.groupBy("slice").agg(
        F.collect_list("at").alias("at"),
        F.collect_list("kind").alias("kind"),
        F.collect_list("total").alias("total"),
        F.count_if(F.col("first") & (F.col("total") > 0)).alias("new_words"),
        F.count_if(F.col("first") & (F.col("total") == 1)).alias("new_rare"),
    )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k] for name in batch.schema.names}
                lengths, at, kinds, total = (row[name].values.to_numpy(zero_copy_only=False) for name in ("lengths", "at", "kind", "total"))
                before = np.r_[0, np.cumsum(lengths)]
                counts, kind = np.empty(len(at), np.int64), np.empty(len(at), "<u2")
                counts[at], kind[at] = total, np.where(total > 1, 1 + kinds, 0)
                planes = pa.decompress(row["places"].as_buffer(), 4 * int(before[-1]), "zstd")
                place = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()

                def per_row(values: np.ndarray, begins: np.ndarray = before[:-1], place: np.ndarray = place) -> np.ndarray:
                    return np.add.reduceat(values[place], begins)

                classes = kind[place].tobytes()
                cut = [classes[2 * a : 2 * b] for a, b in zip(before[:-1], before[1:], strict=True)]
                news = np.zeros((2, len(lengths)), np.int64)
                news[:, 0] = row["new_words"].as_py(), row["new_rare"].as_py()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": row["doc_id"].values,
                        "training": row["training"].values,
                        "part": np.array([zlib.crc32(c) % PARTS for c in cut], np.int32),
                        "n_tokens": lengths,
                        "n_known": per_row((counts > 0).astype(np.int64)),
                        "n_rare": per_row((counts == 1).astype(np.int64)),
                        "log_shares": per_row(np.log10(np.maximum(counts, 1))),
                        "log_next": per_row(np.log10(counts + 1)),
                        "new_words": news[0],
                        "new_rare": news[1],
                        "classes": pa.array(cut, pa.binary()),
                    }
                )

    schema = "doc_id long, training boolean, part int, n_tokens long, n_known long, n_rare long, log_shares double, log_next double, new_words long, new_rare long, classes binary"
    return write_version(listed.drop("words", "times").join(totals, "slice").mapInArrow(code, schema), "coded_texts")


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state, and of each class in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def seeded(cls, shares: np.ndarray, states: int, seed: int = 1) -> HiddenMarkovModel:
        """States that tend to stay and whose classes differ at random from the overall shares."""
        emit = shares[:, None] * np.random.default_rng(seed).gamma(1.0, 1.0, (len(shares), states))
        move = np.full((states, states), 0.1 / max(1, states - 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    def expected(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts over passages, longest first: rows for each class, then each state moved from, then the start."""
        states, size = len(self.start), len(self.emit)
        emit, move = self.emit.astype(np.float32), self.move.astype(np.float32)
        active = np.searchsorted(-lengths, -np.arange(int(lengths[0])), "left")
        seen, forward, scales, out = [], [], [], np.zeros((size + states + 1, states))
        for k, n in enumerate(active):
            kind = classes[starts[:n] + k]
            likely = emit[kind]
            state = (forward[-1][:n] @ move if k else self.start.astype(np.float32)) * likely
            scale = state.sum(axis=1, keepdims=True)
            seen.append((kind, likely))
            forward.append(state / scale)
            scales.append(scale)
        backward, kinds, shares = np.ones((len(starts), states), np.float32), [], []
        for k in range(len(active) - 1, -1, -1):
            n, (kind, likely) = active[k], seen[k]
            kinds.append(kind)
            shares.append(forward[k] * backward[:n])
            if k:
                ahead = likely * backward[:n] / scales[k]
                out[size:-1] += forward[k - 1][:n].T @ ahead
                backward[:n] = ahead @ move.T
        out[size:-1] *= self.move
        out[-1] = shares[-1].sum(axis=0)
        kind, share = np.concatenate(kinds), np.concatenate(shares)
        for state in range(states):
            out[:size, state] = np.bincount(kind, share[:, state], size)
        return out

    def log10(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Log probability of each whole sequence; ``weights`` multiply the probabilities of the classes."""
        order = np.argsort(-lengths, kind="stable")
        starts, emit = starts[order], self.emit * weights[:, None]
        active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
        total = np.zeros(len(lengths))
        state = np.tile(self.start, (len(lengths), 1))
        for k, n in enumerate(active):
            state = (state[:n] @ self.move if k else state) * emit[classes[starts[:n] + k]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out


def _classes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all rows end to end, and where each row starts and how long it is."""
    raw = Texts(part["classes"])
    return raw.bytes.view("<u2"), raw.offsets[:-1] // 2, np.diff(raw.offsets) // 2


def _pass(texts: DataFrame, model: HiddenMarkovModel | None, states: int) -> np.ndarray:
    """Expected counts of one pass over the texts; plain class counts, in the first column, without a model."""
    known = texts.sparkSession.sparkContext.broadcast(model)
    size = CLASSES + states + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, states))
        for part in slices(batches, "classes", 1 << 22):
            classes, starts, lengths = _classes(part)
            if known.value is None:
                total[:CLASSES, 0] += np.bincount(classes, minlength=CLASSES)
                continue
            pieces = -(-lengths // PASSAGE)
            within = PASSAGE * ragged(np.zeros(len(pieces), np.int64), pieces)
            starts, lengths = np.repeat(starts, pieces) + within, np.minimum(np.repeat(lengths, pieces) - within, PASSAGE)
            order = np.argsort(-lengths, kind="stable")
            for k in range(0, len(order), PASSAGES_HELD):
                held = order[k : k + PASSAGES_HELD]
                total += known.value.expected(classes, starts[held], lengths[held])
        cells = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), *map(pa.array, total[cells].T.copy())], ["cell", *names])

    names = [f"s{k}" for k in range(states)]
    counted = texts.select("classes").mapInArrow(count, "cell int, " + ", ".join(f"{c} double" for c in names))
    table = counted.groupBy("cell").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    out = np.zeros((size, states))
    out[table["cell"].to_numpy()] = np.stack([table[c].to_numpy() for c in names], axis=1)
    return out


def train(texts: DataFrame, states: int = STATES) -> tuple[HiddenMarkovModel, np.ndarray]:
    """A model of coded texts, and the number of training tokens of each class."""
    sizes = _pass(texts, None, states)[:CLASSES, 0]
    shares = np.maximum(sizes, 0.5 * (np.arange(CLASSES) == 0))
    shares /= shares.sum()
    model = HiddenMarkovModel.seeded(shares, states)
    for k in range(FIRST_PASSES + FULL_PASSES):
        counts = _pass(texts.filter(F.col("part") == 0) if k < FIRST_PASSES else texts, model, states)
        if counts.any():
            emit, moves, start = counts[:CLASSES], counts[CLASSES:-1] + 1, counts[-1] + 1
            emit = (emit + PRIOR * shares[:, None]) / (emit.sum(axis=0) + PRIOR)
            model = HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emit)
    return model, sizes


def score_texts(docs: DataFrame, training: Column, states: int = STATES) -> DataFrame:
    """Log10 probabilities of all texts by a model of those that ``training`` picks.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case, and each text ends with one end token. Texts with no word, null ones
    too, are that token alone. A null ``training`` counts as false. Repeated rows
    and ids are scored, and learnt from, each for itself.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (the sum over tokens by word counts
    plus one) and ``score`` (the model's).
    """
    ship_library(docs.sparkSession)
    texts = coded_texts(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training")))
    taught = F.sum(F.when(F.col("training"), F.col("n_tokens")))
    n_train, n_words, n_rare = (int(x or 0) for x in texts.agg(taught, F.sum("new_words"), F.sum("new_rare")).first())
    model, sizes = train(texts.filter("training"), states)
    known = docs.sparkSession.sparkContext.broadcast((model, 1 / np.maximum(sizes, 1) ** (np.arange(CLASSES) > 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = known.value
        for part in slices(batches, "classes", 1 << 23):
            value = model.log10(*_classes(part), weights)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(value)], [*part.schema.names[:-1], "path"])

    columns = "doc_id long, training boolean, n_tokens long, n_known long, n_rare long, log_shares double, log_next double"
    scored = texts.select("doc_id", "training", "n_tokens", "n_known", "n_rare", "log_shares", "log_next", "classes").mapInArrow(score, columns + ", path double")
    unseen = F.col("n_tokens") - F.col("n_known")
    half = float(np.log10(0.5)) if n_rare else 0.0
    return scored.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_next") - F.col("n_tokens") * float(np.log10(n_train + n_words + 1))).alias("base_score"),
        (F.col("path") + F.col("log_shares") + unseen * half + F.col("n_rare") * (half - float(np.log10(max(n_rare, 1))))).alias("score"),
    )


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; about a seventh of them, picked by a checksum of their ids, is held out of training."""
    left_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ~left_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
