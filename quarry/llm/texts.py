"""Words, lines and byte windows of many texts at once, as NumPy arrays.

Operators that read whole texts work on Arrow batches: the texts of a batch lie
end to end in one byte array, and words, lines and windows are index arrays
into it. Nothing here holds more than one bounded slice of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
NEWLINE = 0x0A
#: Odd multipliers of the rolling hashes.
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix((values + np.uint64(1)) * _BASE) | np.uint64(1)


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        inverse = pow(int(_BASE), -1, 1 << 64)
        tables = []
        for base in (_BASE, np.uint64(inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


class Texts:
    """Texts, or byte strings, of one Arrow column laid end to end; a null one is empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bytes = whole[at[0] : at[-1]]
        self.offsets = at - at[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of each maximal run of marked bytes inside one text."""
        if not len(inside):
            return (np.zeros(0, np.int64),) * 3
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        edge[1:-1] |= inside[1:] != inside[:-1]
        cuts = np.flatnonzero(edge)
        keep = inside[cuts[:-1]]
        starts, ends = cuts[:-1][keep], cuts[1:][keep]
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of each word, a run of bytes other than white space."""
        return self.runs(~np.isin(self.bytes, np.array(SPACES, np.uint8)))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of each line that isn't empty, without its line feed."""
        return self.runs(self.bytes != NEWLINE)

    def hasher(self, lower: bool = False) -> "SpanHash":
        """Hashes of byte spans; ``lower`` folds A-Z to a-z."""
        return SpanHash(self.bytes, lower)


class SpanHash:
    """64-bit hashes of any byte spans of one array, from prefix sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[lower][data] * _power_tables(len(data))[0][: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power_tables(len(self.sums))[1][starts])


def windows(words: np.ndarray, text: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words within one text.

    ``words`` are word hashes in order, ``text`` the text index of each. With
    ``short``, a text of fewer words gives one window of all its words.
    """

    def rolled(first: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(first), length, np.uint64)
        for k in range(length):
            out = out * _STEP + words[first + k]
        return mix(out)

    n = max(0, len(words) - size + 1)
    first = np.flatnonzero(text[:n] == text[len(text) - n :])
    hashes, firsts = [rolled(first, size)], [first]
    if short and len(words):
        begins = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        counts = np.diff(np.r_[begins, len(text)])
        for length in range(1, size):
            few = begins[counts == length]
            if len(few):
                hashes.append(rolled(few, length))
                firsts.append(few)
    return np.concatenate(hashes), np.concatenate(firsts)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows again, in slices of about ``limit`` text bytes; one longer text is a slice of its own."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def per_text(text: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of whole ``weights``, for each of ``n`` texts."""
    return np.bincount(text, weights, n).astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all ranges ``starts[i] .. starts[i] + lengths[i]``, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def row_key(*columns: str) -> Column:
    """A hash of the given columns that tells rows apart where ids are missing or repeated; null and empty differ."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])
