"""Words of many texts at once, as numpy arrays.

The operators of this package look at every word of every text. Python loops
over single words would dominate their run time, so the texts of an Arrow batch
are read as one array of UTF-8 bytes: word borders, word hashes and runs of
words (shingles) are found for the whole batch with array operations.

A word is a run of characters other than space and the control characters tab
to carriage return, unless a caller asks for letters and punctuation apart.
Words are told apart by 64-bit hashes; two different words of a corpus of a
billion distinct words share one with a chance of about 3 in 100.
Null texts have no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about this many bytes, which bounds the memory of a task.
BLOCK_BYTES = 2 << 20
_HASH_SPAN = 1 << 14  # bytes hashed at once; longer words are hashed one by one
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0x100000001B3)

SPACE, LETTER, MARK = 0, 1, 2


def _byte_kinds() -> np.ndarray:
    """For each byte: white space, part of a letter or digit, or punctuation."""
    kinds = np.full(256, LETTER, np.uint8)
    for b in range(128):
        if not chr(b).isalnum():
            kinds[b] = MARK
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    return kinds


KINDS = _byte_kinds()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A to Z


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse."""
    n = 2 * _HASH_SPAN
    inverse = pow(_BASE, -1, 1 << 64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE, np.uint64)], dtype=np.uint64)
        inverses = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse, np.uint64)], dtype=np.uint64)
    return powers, inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray  # the UTF-8 bytes of all texts
    text_bytes: np.ndarray  # where each text begins in data, and the end of the last
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    offsets: np.ndarray  # the first word of each text, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes; equal words have equal hashes."""
        powers, inverses = _tables()
        out = np.zeros(len(self.starts), np.uint64)
        long = self.ends - self.starts > _HASH_SPAN
        lo, n = 0, len(out)
        with np.errstate(over="ignore"):
            while lo < n:
                at = self.starts[lo]
                if long[lo]:
                    digest = hashlib.blake2b(self.data[at : self.ends[lo]].tobytes(), digest_size=8)
                    out[lo] = int.from_bytes(digest.digest(), "little")
                    lo += 1
                    continue
                hi = int(np.searchsorted(self.ends, at + 2 * _HASH_SPAN - 1, "right"))
                if long[lo:hi].any():
                    hi = lo + int(np.argmax(long[lo:hi]))
                size = int(self.ends[hi - 1] - at)
                part = (self.data[at : at + size].astype(np.uint64) + np.uint64(1)) * powers[:size]
                sums = np.zeros(size + 1, np.uint64)
                np.cumsum(part, out=sums[1:])
                first = self.starts[lo:hi] - at
                out[lo:hi] = (sums[self.ends[lo:hi] - at] - sums[first]) * inverses[first]
                lo = hi
        return mix(out)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and where each begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words_of(texts: pa.Array, *, lower: bool = False, marks_apart: bool = False, marks: bool = True,
             kinds_of: np.ndarray = KINDS) -> Words:
    """The words of the texts. ``lower`` turns A to Z into lower case first;
    ``marks_apart`` makes runs of ASCII punctuation words of their own, and
    ``marks=False`` leaves them out."""
    data, at = _bytes_of(texts)
    if lower:
        data = LOWER[data]
    kinds = kinds_of[data]
    if marks and not marks_apart:
        kinds = (kinds != SPACE).astype(np.uint8)
    border = np.empty(len(data) + 1, bool)
    border[1:-1] = kinds[1:] != kinds[:-1]
    border[at] = True
    cuts = np.flatnonzero(border)
    if not len(data):
        cuts = np.zeros(1, np.int64)
    starts, ends = cuts[:-1], cuts[1:]
    keep = kinds[starts] != SPACE if marks else kinds[starts] == LETTER
    starts, ends = starts[keep], ends[keep]
    return Words(data, at, starts, ends, np.searchsorted(starts, at))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the texts into runs (first, end) of about ``block_bytes`` bytes, a longer text alone."""
    _, at = _bytes_of(texts)
    first, n = 0, len(at) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
        yield first, end
        first = end


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words and the first run of each text.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    counts, first = words.counts, words.offsets[:-1]
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            runs *= _STEP
            runs += hashes[k : k + len(runs)]
        # Runs must not cross from one text into the next; a short text has one run of its own.
        whole = np.ones(len(hashes), bool)
        for k in range(1, size):
            whole[np.maximum(words.offsets[1:][counts >= k] - k, 0)] = False
        short = np.flatnonzero((counts > 0) & (counts < size))
        if not len(short):
            return mix(runs[whole[: len(runs)]]), np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))])
        own = np.zeros(len(short), np.uint64)
        for k in range(size):
            at = np.minimum(first[short] + k, len(hashes) - 1)
            own = own * _STEP + np.where(counts[short] > k, hashes[at], np.uint64(k + 1))
    every = np.concatenate([runs, np.zeros(len(hashes) - len(runs), np.uint64)])
    every[first[short]], whole[first[short]] = own, True
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(every[whole]), np.concatenate([[0], np.cumsum(per_text)])
