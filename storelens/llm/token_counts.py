"""Count word pieces with a longest-match automaton, without building the pieces.

Greedy word-piece splitting takes the longest piece of the vocabulary that
begins at the current place of a word, again and again. The automaton does this
in one pass over the letters. Its states are the prefixes of the pieces. Where a
state has no way on for the next letter, its failure link leads to the state of
the letters that remain after the pieces that are certain by then, and the
number of those popped pieces is stored with the link.

Letters that are no piece by themselves count as their UTF-8 bytes, which is how
vocabularies with byte pieces write them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm.batches import measure
from storelens.llm.words import words_of

_LETTER_BITS = 21  # of a code point
_REMEMBERED = 300_000  # words whose counts a task keeps, a few dozen MB

WORD_START = "▁"  # marks the beginning of a word in the vocabularies read here


def _bytes_in(letter: str) -> int:
    return len(letter.encode("utf-8", "replace"))


@dataclass
class PieceAutomaton:
    steps: dict[int, int]  # state and next letter to the next state; 0 is the root
    failure: list[int]
    popped: list[int]  # pieces taken on following the failure link
    rest: list[int]  # pieces taken if the word ends in the state

    @classmethod
    def build(cls, pieces: Iterable[str]) -> PieceAutomaton:
        known = {piece for piece in pieces if piece}
        steps: dict[int, int] = {}
        parent, letter_of, cost = [0], [""], [0]
        # Single letters are pieces too; those outside the vocabulary cost their bytes.
        for piece in sorted(known | {letter for piece in known for letter in piece}):
            state = 0
            for letter in piece:
                way = state << _LETTER_BITS | ord(letter)
                if way not in steps:
                    steps[way] = len(parent)
                    parent.append(state)
                    letter_of.append(letter)
                    cost.append(0)
                state = steps[way]
            cost[state] = 1 if piece in known else _bytes_in(piece)
        children: list[list[int]] = [[] for _ in parent]
        for state in range(1, len(parent)):
            children[parent[state]].append(state)
        failure, popped, rest = [0] * len(parent), [0] * len(parent), [0] * len(parent)
        waiting = deque(children[0])
        while waiting:  # shorter prefixes first
            state = waiting.popleft()
            waiting.extend(children[state])
            if cost[state]:
                popped[state] = cost[state]
            else:
                at, taken = failure[parent[state]], popped[parent[state]]
                while (way := at << _LETTER_BITS | ord(letter_of[state])) not in steps:
                    at, taken = failure[at], taken + popped[at]
                failure[state], popped[state] = steps[way], taken
            rest[state] = popped[state] + rest[failure[state]]
        return cls(steps, failure, popped, rest)

    def count(self, word: str) -> int:
        """The number of pieces of one word, word-start mark included."""
        steps, failure, popped = self.steps, self.failure, self.popped
        state = total = 0
        for letter in word:
            code = ord(letter)
            while (following := steps.get(state << _LETTER_BITS | code)) is None:
                if not state:
                    total += _bytes_in(letter)
                    following = 0
                    break
                total += popped[state]
                state = failure[state]
            state = following
        return total + self.rest[state]


def read_pieces(model_path: str) -> list[str]:
    """The text pieces of a sentencepiece model file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


def count_pieces(docs: DataFrame, pieces: Iterable[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``n_pieces`` of every document.

    Words stand between white space and are split greedily, each with the mark of
    a word's start before it. Null and empty texts have 0 of both. The vocabulary
    is sent to all executors; it has a fixed size.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton.build(pieces))
    counted: dict[int, int] = {}  # filled in each task

    def count(texts: pa.Array, _rows: pa.RecordBatch) -> list[np.ndarray]:
        words = words_of(texts)
        different, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(counted) > _REMEMBERED:
            counted.clear()
        per_word = np.empty(len(different), np.int64)
        for i, (word, at) in enumerate(zip(different.tolist(), first.tolist())):
            n = counted.get(word)
            if n is None:
                n = automaton.value.count(WORD_START + words.text(words.starts[at], words.ends[at]))
                counted[word] = n
            per_word[i] = n
        sums = np.concatenate([[0], np.cumsum(per_word[place])])
        return [words.counts.astype(np.int64), sums[words.offsets[1:]] - sums[words.offsets[:-1]]]

    return measure(docs, [key], "n_words long, n_pieces long", count, text)
