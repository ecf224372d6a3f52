"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces that end at each
character; dynamic programming carries the best score and the number of pieces
up to there. Sums run in reading order, and of equal scores the piece that
starts first wins, as in the tokenizers library, so counts are equal to its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import Texts, slices
from quarry.session import ship_library

#: The mark that stands for the white space before a word.
SPACE = "▁"
#: An unknown character scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words that a worker remembers; beyond it starts anew.
REMEMBERED = 1 << 20


class PieceCounter:
    """Number of pieces of a word in the best segmentation; unknown characters count as their bytes."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[int, int] = {}

    def count(self, text: str) -> int:
        n = len(text)
        scores, counts, single = [0.0] + [None] * n, [0] * (n + 1), -1
        at = 0

        def finish(stop: int) -> None:
            """Close all positions up to ``stop``: a character that is no piece may be unknown."""
            nonlocal at
            while at < stop:
                if single != at:
                    score = scores[at] + self.unknown
                    if scores[at + 1] is None or score > scores[at + 1]:
                        scores[at + 1], counts[at + 1] = score, counts[at] + len(text[at].encode())
                at += 1

        for last, (length, piece) in self.automaton.iter(text):
            finish(last)
            score = scores[last + 1 - length] + piece
            if scores[last + 1] is None or score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[last + 1 - length] + 1
            if length == 1:
                single = last
        finish(n)
        return counts[n]

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Words and pieces of each text; each distinct word is segmented once."""
        starts, ends, text = texts.words()
        keys, first, which = np.unique(texts.hasher()(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        raw, counts = texts.bytes.tobytes(), []
        for key, a, b in zip(keys.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            if (pieces := self.known.get(key)) is None:
                pieces = self.known[key] = self.count(SPACE + raw[a:b].decode())
            counts.append(pieces)
        n = len(texts)
        pieces = np.array(counts, np.int64)[which] if counts else np.zeros(0, np.int64)
        return np.bincount(text, minlength=n).astype(np.int64), np.bincount(text, pieces, n).astype(np.int64)


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file; pieces that span words are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]
    return [(piece, score) for piece, score in pieces if SPACE not in piece[1:]]


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document under the vocabulary file; null texts have none."""
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for part in slices(batches, limit=1 << 22):
            words, pieces = counter(Texts(part["text"]))
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_words": words, "n_tokens": pieces})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
