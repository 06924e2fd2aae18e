"""Token ids of many texts, from a vocabulary file of the ``tokenizers`` library.

Words come again and again, so every different word is encoded once and puts
the texts together from the words' ids. That gives the same ids as encoding whole
texts, for tokenizers that drop white space and never join what stands on its two
sides; ``TokenIds`` refuses others.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from storelens.llm.words import words_of

_KNOWN_WORDS = 1_500_000  # whose ids a Python worker keeps, about 50 bytes each
_BETWEEN = "\x1e"  # stands between words that are encoded together
_TOGETHER = 200


def _drops_white_space(settings: dict) -> bool:
    """Whether the pre-tokenizer keeps only matches of a pattern that white space never is part of."""
    steps = settings.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    return any(s.get("type") in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer") for s in steps) or any(
        s.get("type") == "Split" and s.get("behavior") == "Removed" and s.get("invert") and "\\s" in s["pattern"].get("Regex", "")
        and " ?" not in s["pattern"]["Regex"] for s in steps)


class TokenIds:
    """Encodes texts with a tokenizer given as the text of its JSON file, without special tokens around them."""

    def __init__(self, tokenizer_json: str) -> None:
        if not _drops_white_space(json.loads(tokenizer_json)):
            raise ValueError("the tokenizer must drop white space between words")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        between = self._tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self._between = between[0] if len(between) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)  # hashes, ascending
        self._first = np.zeros(0, np.int64)  # where each word's ids begin
        self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array and the number of each word's ids."""
        if self._between is None or any(_BETWEEN in word for word in words):
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for ids in encoded for i in ids], np.uint32), np.array([len(ids) for ids in encoded], np.int64)
        rows = [f" {_BETWEEN} ".join(words[i : i + _TOGETHER]) + f" {_BETWEEN}" for i in range(0, len(words), _TOGETHER)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(rows, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self._between)
        return ids[ids != self._between], np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, size = self._encode_words(words)
        first = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, ids])
        at = np.searchsorted(self._words, hashes)
        self._words, self._first, self._size = (
            np.insert(old, at, new) for old, new in ((self._words, hashes), (self._first, first), (self._size, size)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins in it; null texts have none."""
        words = words_of(texts)
        different, example, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = ~np.isin(different, self._words, assume_unique=True)
        if new.any() and len(self._words) > _KNOWN_WORDS:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(different[new], [words.text(words.starts[i], words.ends[i]) for i in example[new]])
        at = np.searchsorted(self._words, different)[which]
        first, size = self._first[at], self._size[at]
        ends = np.cumsum(size)
        source = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first - (ends - size), size)
        return self._ids[source], np.concatenate([[0], ends])[words.offsets]


@cache
def worker_encoder(tokenizer_json: str) -> TokenIds:
    """The encoder of this Python worker, which keeps the words it knows from task to task."""
    return TokenIds(tokenizer_json)
