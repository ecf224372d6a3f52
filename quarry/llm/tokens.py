"""Token ids of whole texts by the tokenizers library, encoding each distinct chunk of text once.

A byte-level BPE never merges across the gap between a word and the white
space after it. So a text may be cut there, and each distinct chunk (white
space and the word after it) needs the tokenizer only once per worker.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np

from quarry.llm.texts import SPACES, Texts, ragged

#: Distinct chunks that a worker remembers; beyond it starts anew.
REMEMBERED = 1 << 20


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

_OTHER, _SPACE, _SOLID, _STOP, _LETTER = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[:0x80] = _SOLID
_KINDS[list(SPACES)] = _SPACE
_KINDS[list(b",.")] = _STOP
_KINDS[[c for c in range(0x80) if chr(c).isalpha()]] = _LETTER


class TextEncoder:
    """Encodes batches of texts; equal to encoding each text alone, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slot = np.zeros(0, np.int64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each chunk.

        Cuts lie before white space that follows a character surely not white
        space, and before a comma or full stop that follows an ASCII letter.
        Unicode has white space outside ASCII, so after a character of two bytes
        with lead byte 0xC2, or of three or four bytes, no cut is made.
        """
        data = texts.bytes
        kind = _KINDS[data]
        solid = kind >= _SOLID
        solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((kind[1:] == _SPACE) & solid[:-1]) | ((kind[1:] == _STOP) & (kind[:-1] == _LETTER))
        cut[texts.offsets] = True
        at = np.flatnonzero(cut)
        return at[:-1], at[1:]

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and the number of ids before each text and after the last."""
        if not len(texts.bytes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts, ends = self.chunks(texts)
        keys, first, inverse = np.unique(texts.hasher()(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = texts.bytes.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            slots = np.arange(len(self.start), len(self.start) + len(new))
            self.start = np.r_[self.start, len(self.ids) + np.cumsum(lengths) - lengths]
            self.length = np.r_[self.length, lengths]
            self.ids = np.r_[self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))]
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.slot = np.insert(self.slot, at[new], slots)
            at = np.searchsorted(self.keys, keys)
        slot = self.slot[at][inverse]
        lengths = self.length[slot]
        before = np.r_[0, np.cumsum(lengths)]
        return self.ids[ragged(self.start[slot], lengths)], before[np.searchsorted(starts, texts.offsets)]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's own encoder for a tokenizer file."""
    return TextEncoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
