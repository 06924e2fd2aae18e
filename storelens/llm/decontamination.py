"""Find benchmark items in training documents.

The test items are indexed by BM25 over pairs of adjacent words. Every document
is cut into overlapping passages, and every passage is a query: all items whose
score reaches a share of what a full copy of the item would score are retrieved.
Block-max WAND does this exactly, while skipping items that cannot reach the
threshold: the largest weight of a term bounds its part of any score, and the
largest weight in a block of postings bounds it for the items there. Retrieved
items count as leaks if both their question and their answer overlap the text.

Items longer than ``ITEM_WORDS`` words are indexed in parts, so that each part fits
into one passage. Items are taken in blocks of bounded size, one pass over the
documents for each, so the index that executors hold is bounded too. How many parts
there are, how long they are and how many hold a word pair is counted once over all
items, so an item's scores do not depend on its block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import gather, keep_where, saved
from storelens.llm.words import Words, shingles, words_of

ITEM_WORDS = 64
_STRIDE = 64  # passages begin this many words apart and are twice as long
_POSTINGS_BLOCK = 32
_K1, _B = 1.2, 0.75
_END = np.iinfo(np.int64).max


def split_item(text: str) -> tuple[str, str]:
    """The question and the answer of an item given as one text: its last sentence or line is the answer."""
    parts = [part for part in re.split(r"(?<=[.!?])\s+|\n+", text.strip()) if part]
    if len(parts) < 2:
        return text, text
    return " ".join(parts[:-1]), parts[-1]


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return shingles(words, words.hashes(), 2)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words."""
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            runs = runs * np.uint64(0x100000001B3) + hashes[k : k + len(runs)]
    return runs


@dataclass
class _Passage:
    """The runs of up to three words of a question or an answer."""

    size: int
    runs: np.ndarray

    @classmethod
    def of(cls, text: str) -> _Passage:
        hashes = words_of(pa.array([text]), lower=True, marks=False).hashes()
        size = max(1, min(3, len(hashes)))
        return cls(size, np.unique(_runs(hashes, size)))

    def share_in(self, hashes: np.ndarray) -> float:
        """The share of the runs that these words hold."""
        return float(np.isin(self.runs, _runs(hashes, self.size)).mean()) if len(self.runs) else 1.0


@dataclass
class _Cursor:
    """A place in the postings of one term."""

    items: np.ndarray
    weights: np.ndarray
    block_ends: np.ndarray  # last item of each block
    block_maxima: np.ndarray
    most: float
    at: int = 0

    @property
    def item(self) -> int:
        return int(self.items[self.at]) if self.at < len(self.items) else _END

    def seek(self, item: int) -> None:
        self.at += int(np.searchsorted(self.items[self.at:], item))

    def block(self, item: int) -> tuple[float, int]:
        """The largest weight of the block that would hold ``item``, and the block's last item."""
        block = int(np.searchsorted(self.block_ends, item))
        return (float(self.block_maxima[block]), int(self.block_ends[block])) if block < len(self.block_ends) else (0.0, _END)


def _item_parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The number of the item, the distinct word pairs and their counts of every part of the items."""
    pairs, first = _pairs(words_of(texts, lower=True, marks=False))
    for item in range(len(texts)):
        own = pairs[first[item] : first[item + 1]]
        for start in range(0, len(own), ITEM_WORDS - 1):
            # The last part is as long as the others where the item allows it.
            begin = max(0, min(start, len(own) - (ITEM_WORDS - 1)))
            yield item, *np.unique(own[begin : begin + ITEM_WORDS - 1], return_counts=True)


@dataclass
class ItemStatistics:
    """What BM25 needs to know about all items: the number of parts, their mean length, and in how many each word pair is."""

    parts: int
    mean_size: float
    found: DataFrame  # ``term`` and ``n``

    @classmethod
    def of(cls, rows: DataFrame) -> ItemStatistics:
        def count(blocks: Iterator[tuple[pa.Array, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
            for texts, _ in blocks:
                parts = list(_item_parts(texts))
                if parts:
                    terms, n = np.unique(np.concatenate([terms for _, terms, _ in parts]), return_counts=True)
                    size = sum(int(counts.sum()) for _, _, counts in parts)
                    # One more row, without a term, for the parts themselves.
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), pa.array([len(parts), *n.tolist()]),
                         pa.array([size] + [0] * len(n))], ["term", "n", "size"])

        sums = saved(gather(rows, [], "term long, n long, size long", count).groupBy("term").agg(F.sum("n").alias("n"), F.sum("size").alias("size")))
        whole = sums.where("term IS NULL").first()
        return cls(whole["n"] if whole else 0, whole["size"] / whole["n"] if whole else 0.0, sums.where("term IS NOT NULL"))

    def holding(self, terms: np.ndarray) -> np.ndarray:
        """In how many parts of all items each of the distinct, ascending ``terms`` is."""
        own = self.found.sparkSession.createDataFrame(pa.table({"term": terms.view(np.int64)}))
        counts = own.join(self.found, "term").select("term", "n").toArrow()  # the terms of one block
        order = np.argsort(counts["term"].to_numpy().view(np.uint64))
        return counts["n"].to_numpy()[order]


class ItemIndex:
    """BM25 postings of test items; a full copy of an item scores 1."""

    def __init__(self, items: list[tuple[int, str]], statistics: ItemStatistics | None = None):
        self.ids = [item for item, _ in items]
        self.passages = [tuple(map(_Passage.of, split_item(text))) for _, text in items]
        parts = list(_item_parts(pa.array([text for _, text in items], pa.string())))
        self.part_item = [item for item, _, _ in parts]
        sizes = np.array([counts.sum() for _, _, counts in parts], np.float64)
        owner = np.repeat(np.arange(len(parts)), [len(terms) for _, terms, _ in parts])
        terms = np.concatenate([terms for _, terms, _ in parts]) if parts else np.zeros(0, np.uint64)
        counts = np.concatenate([counts for _, _, counts in parts]) if parts else np.zeros(0)
        self.terms, place, found = np.unique(terms, return_inverse=True, return_counts=True)
        n_parts, mean_size = len(parts), sizes.mean() if parts else 0.0
        if statistics is not None and parts:
            n_parts, mean_size, found = statistics.parts, statistics.mean_size, statistics.holding(self.terms)
        idf = np.log(1 + (n_parts - found + 0.5) / (found + 0.5))
        long = _K1 * (1 - _B + _B * sizes / mean_size) if parts else sizes
        weights = idf[place] * counts * (_K1 + 1) / (counts + long[owner])
        weights /= np.bincount(owner, weights=weights, minlength=len(parts))[owner]
        order = np.lexsort((owner, place))
        self.items, self.weights = owner[order], weights[order]
        self.borders = np.searchsorted(place[order], np.arange(len(self.terms) + 1))
        self.most = np.maximum.reduceat(self.weights, self.borders[:-1]) if parts else np.zeros(0)
        # Most words of a corpus are in no item: a bitmap of hash ends answers that at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms & np.uint64(0xFFFFF)] = True

    def known(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms that some item holds are, and their numbers."""
        at = np.flatnonzero(self.maybe[terms & np.uint64(0xFFFFF)])
        if not len(self.terms) or not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms[at]), len(self.terms) - 1)
        same = self.terms[place] == terms[at]
        return at[same], place[same]

    def _cursor(self, term: int) -> _Cursor:
        own = slice(self.borders[term], self.borders[term + 1])
        items, weights = self.items[own], self.weights[own]
        starts = np.arange(0, len(items), _POSTINGS_BLOCK)
        ends = np.minimum(starts + _POSTINGS_BLOCK, len(items)) - 1
        return _Cursor(items, weights, items[ends], np.maximum.reduceat(weights, starts), float(self.most[term]))

    def search(self, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """All item parts that score at least ``threshold`` for these distinct terms (block-max WAND)."""
        cursors = [self._cursor(int(term)) for term in terms]
        least = threshold - 1e-9
        while True:
            cursors = sorted((c for c in cursors if c.item != _END), key=lambda c: c.item)
            bound, pivot = 0.0, -1
            for i, cursor in enumerate(cursors):
                bound += cursor.most
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                return
            item = cursors[pivot].item
            while pivot + 1 < len(cursors) and cursors[pivot + 1].item == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            blocks = [cursor.block(item) for cursor in ahead]
            if sum(most for most, _ in blocks) < least:
                # No item up to the end of the nearest block can reach the threshold.
                following = min(end for _, end in blocks) + 1
                if pivot + 1 < len(cursors):
                    following = min(following, cursors[pivot + 1].item)
                for cursor in ahead:
                    cursor.seek(max(following, item + 1))
            elif cursors[0].item == item:
                score = sum(float(cursor.weights[cursor.at]) for cursor in ahead)
                if score >= least:
                    yield item, score
                for cursor in ahead:
                    cursor.at += 1
            else:
                for cursor in ahead:
                    cursor.seek(item)

    def leaks(self, texts: pa.Array, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """Text number, item number, best score, and shares of question and answer found in the text around."""
        words = words_of(texts, lower=True, marks=False)
        pairs, first = _pairs(words)
        at, terms = self.known(pairs)
        if not len(at):
            return
        text_of = np.searchsorted(first, at, "right") - 1
        stretch = (at - first[text_of]) // _STRIDE
        # The bounds of all known terms of a passage, two stretches long, must reach the threshold.
        key = text_of * (int(stretch.max()) + 2) + stretch
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        bounds = np.add.reduceat(self.most[terms], starts)
        own, ends = key[starts], np.append(starts[1:], len(key))
        best: dict[tuple[int, int], list[float]] = {}
        for i in range(len(own)):
            pair = i + 1 < len(own) and own[i + 1] == own[i] + 1
            if bounds[i] + (bounds[i + 1] if pair else 0.0) < threshold - 1e-9:
                continue
            text = int(text_of[starts[i]])
            for part, score in self.search(np.unique(terms[starts[i] : ends[i + 1] if pair else ends[i]]), threshold):
                found = best.setdefault((text, self.part_item[part]), [0.0, np.inf, 0])
                place = int(stretch[starts[i]]) * _STRIDE
                found[:] = max(found[0], score), min(found[1], place), max(found[2], place + 2 * _STRIDE)
        hashes = words.hashes() if best else None
        for (text, item), (score, begin, end) in best.items():
            lo, hi = words.offsets[text], words.offsets[text + 1]
            around = hashes[max(lo, lo + int(begin) - ITEM_WORDS) : min(hi, lo + int(end) + ITEM_WORDS)]
            question, answer = (passage.share_in(around) for passage in self.passages[item])
            if question >= overlap and answer >= overlap:
                yield text, item, score, question, answer


def _item_blocks(items: DataFrame, item_key: str, item_text: str, block_bytes: int) -> Iterator[ItemIndex]:
    """Indexes over all items that have words, each over about ``block_bytes`` bytes of text at most."""
    rows = (
        items.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text"))
        .where(F.col("text").rlike(r"\S")).distinct()
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-2 * total // block_bytes) or 1  # twice as many as needed, as hashing fills them unevenly
    if total <= block_bytes:
        n = 1
    statistics = ItemStatistics.of(rows) if n > 1 else None
    for block in range(n):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).orderBy("item", "text")
        found = [(row["item"], row["text"]) for row in own.collect()]
        if found:
            yield ItemIndex(found, statistics)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text",
               block_bytes: int = 32 << 20) -> DataFrame:
    """One row for each document and test item that leaked into it.

    Returns ``key``, ``item_key``, ``score`` (BM25, a full copy scores 1),
    ``question_overlap`` and ``answer_overlap`` (shares of their runs of three words).
    ``threshold`` is the least score for retrieval, ``overlap`` the least of both
    shares. Items and documents without words match nothing.
    """
    context = docs.sparkSession.sparkContext
    key_type = docs.schema[key].dataType.simpleString()
    item_type = items.schema[item_key].dataType.simpleString()
    schema = (f"`{key}` {key_type}, `{item_key}` {item_type}, score double, question_overlap double, "
              "answer_overlap double")
    result = docs.sparkSession.createDataFrame([], schema)

    def search(index) -> DataFrame:
        def run(blocks: Iterator[tuple[pa.Array, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
            for texts, rows in blocks:
                found = list(index.value.leaks(texts, threshold, overlap))
                if found:
                    at, item, *measures = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(at)), pa.array([index.value.ids[i] for i in item]),
                         *map(pa.array, measures)],
                        [key, item_key, "score", "question_overlap", "answer_overlap"])

        return gather(docs, [key], schema, run, text)

    for index in _item_blocks(items, item_key, item_text, block_bytes):
        result = result.unionByName(search(context.broadcast(index)))
    return result


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6, text: str = "text",
                item_key: str = "item_id", item_text: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """The documents, with all their columns, that hold no test item."""
    def clean(index):
        def test(texts: pa.Array) -> np.ndarray:
            passed = np.ones(len(texts), bool)
            passed[[at for at, *_ in index.value.leaks(texts, threshold, overlap)]] = False
            return passed
        return test

    for index in _item_blocks(items, item_key, item_text, block_bytes):
        docs = keep_where(docs, clean(docs.sparkSession.sparkContext.broadcast(index)), text)
    return docs
