"""The hidden Markov model against sums over all state paths, word counts, and held-out texts."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model
from quarry.llm.language_model import HiddenMarkovModel


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["</s>"]


def check_counts(docs, training):
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("t")).collect()
    counts = Counter(w for r in rows if r.t for w in tokens(r.text))
    total = sum(counts.values())
    base = lambda words: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
    want = Counter((r.doc_id, r.t, len(w), sum(counts[x] > 0 for x in w), total, round(base(w), 6)) for r in rows for w in [tokens(r.text)])
    found = language_model.score_texts(docs, training).collect()
    assert Counter((*r[:5], round(r.base_score, 6)) for r in found) == want
    assert all(r.score <= 1e-9 and math.isfinite(r.score) for r in found)
    return found


@pytest.mark.parametrize("slice_bytes", [language_model.SLICE_BYTES, 200])
def test_counts_of_odd_texts(odd_documents, no_documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    check_counts(odd_documents, F.col("doc_id") % 4 != 0)
    check_counts(odd_documents, F.lit(None).cast("boolean"))
    assert language_model.score_texts(no_documents, F.lit(True)).count() == 0


def test_model_beats_word_counts_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = check_counts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    held = [r for r in found if not r.training]
    length = sum(r.n_tokens for r in held)
    assert sum(r.score for r in held) / length > sum(r.base_score for r in held) / length + 0.5


def every_path(model, kinds):
    """Probability of each state path of a sequence, and so of the sequence."""
    paths = {}
    for path in itertools.product(range(len(model.start)), repeat=len(kinds)):
        p = model.start[path[0]] * model.emit[kinds[0], path[0]]
        for k in range(1, len(kinds)):
            p *= model.move[path[k - 1], path[k]] * model.emit[kinds[k], path[k]]
        paths[path] = p
    return paths


def test_recursions_equal_sums_over_all_paths():
    model = HiddenMarkovModel.seeded(np.array([0.1, 0.2, 0.3, 0.4]), 3)
    sequences = [[3, 1, 1, 0, 2], [2, 2, 3], [0]]
    classes, lengths = np.concatenate(sequences), np.array([5, 3, 1])
    starts = np.cumsum(lengths) - lengths
    totals = [sum(every_path(model, s).values()) for s in sequences]
    assert np.allclose(10 ** model.log10(classes, starts, lengths, np.ones(4)), totals)
    want = np.zeros((4 + 3 + 1, 3))
    for kinds, total in zip(sequences, totals, strict=True):
        for path, p in every_path(model, kinds).items():
            want[-1, path[0]] += p / total
            for k, state in enumerate(path):
                want[kinds[k], state] += p / total
                if k:
                    want[4 + path[k - 1], state] += p / total
    assert np.allclose(model.expected(classes, starts, lengths), want, atol=1e-5)


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    """One-word texts of every training word and one unseen word; the end token follows with certainty in training."""
    texts = ["a b b c", "b b a", "c d e", "f", "g a"]
    words = sorted({w for t in texts for w in t.split()}) + ["unseen"]
    rows = [(k, t, True) for k, t in enumerate(texts)] + [(100 + k, w, False) for k, w in enumerate(words)] + [(99, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, picked boolean")
    scored = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("picked"), states=1).collect()}
    # With one state, a text of one word has the probability of that word times that of the end.
    end = 10 ** scored[99]
    assert abs(sum(10 ** scored[100 + k] / end for k in range(len(words))) + end - 1) < 1e-6
