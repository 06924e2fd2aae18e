"""Score toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell toxic examples from others:
words, and beginnings of words for endings that the examples do not show. The
nearest examples by cosine are found exactly with an inverted index whose
examples lie in blocks: the largest weight of each term in each block bounds the
cosine of every example there, and blocks that cannot hold one of the nearest
examples are not opened. The neighbours vote, nearer ones more, and the votes
are drawn towards the share of toxic examples when there are few. All examples that
are as near as the last neighbour share the last places, so the order of the examples
does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from storelens.llm.batches import keep_where, measure
from storelens.llm.quality import learned
from storelens.llm.words import Words, mix, text_blocks, words_of

_BLOCK = 64  # examples
_LEARNED_BYTES = 1 << 18  # of text that is read at once to learn from
_SAME = 1e-9  # cosines that differ by less are equal, up to rounding
_NAMED = 5  # documents that the evidence of a text names
_STEMS = (4, 6, 8)  # letters of the beginnings of longer words


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of every text and the text that each is in."""
    words = words_of(texts, lower=True, marks_apart=True)
    letters = np.flatnonzero((words.data & 0xC0) != 0x80)  # where each letter begins
    borders, first = np.append(letters, len(words.data)), np.searchsorted(letters, words.starts)
    owner = words.text_of
    hashes, owners = [words.hashes()], [owner]
    for length in _STEMS:
        stem_ends = borders[np.minimum(first + length, len(letters))]
        longer = stem_ends < words.ends
        stems = Words(words.data, words.text_bytes, words.starts[longer], stem_ends[longer], words.offsets)
        hashes.append(mix(stems.hashes()))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _counted(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term once per text, ordered by text, with its count."""
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])][: len(terms)])
    return terms[new], owner[new], np.diff(np.r_[new, len(terms)])


def _document_counts(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms of the texts, in how many texts each is, and in how many toxic ones.

    Counts of several blocks are added up as soon as they outnumber the sums so far,
    so the memory needed is that of the different terms.
    """
    held = [(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32))]

    def added() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, *counts = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(terms)
        terms = terms[order]
        new = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
        return terms[new], *(np.add.reduceat(x[order], new) if len(new) else x for x in counts)

    for first, end in text_blocks(texts, _LEARNED_BYTES):
        terms, owner, _ = _counted(*_terms(texts.slice(first, end - first)))
        different, place = np.unique(terms, return_inverse=True)
        held.append((different, np.bincount(place, minlength=len(different)).astype(np.int32),
                     np.bincount(place[toxic[owner + first]], minlength=len(different)).astype(np.int32)))
        if sum(len(x) for x, _, _ in held[1:]) > max(len(held[0][0]), 200_000):
            held = [added()]
    return added()


def _surplus(found_toxic: np.ndarray, found: np.ndarray, share: float) -> np.ndarray:
    """The log-likelihood ratio (G squared) of terms that toxic examples hold more often than ``share``; else 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(found > found_toxic, (found - found_toxic) * np.log((1 - found_toxic / found) / (1 - share)), 0.0)
        ratio = 2 * (found_toxic * np.log(found_toxic / (found * share)) + rest)
    return np.where(found_toxic > found * share, ratio, 0.0)


@dataclass
class ExampleIndex:
    """An inverted index of labelled examples with block maxima."""

    terms: np.ndarray  # sorted hashes of the terms that count
    idf: np.ndarray
    examples: np.ndarray  # postings: examples, by term and then example
    weights: np.ndarray
    blocks: np.ndarray  # [term, block] where the term's postings of the block begin; one more column for the end
    maxima: np.ndarray  # [term, block] the largest weight
    rows: np.ndarray  # the place of each example in the texts given to ``build``
    toxic: np.ndarray  # label of each example
    silent: float  # share of toxic examples among those without any of the terms
    base: float  # share of toxic examples
    keys: np.ndarray  # the document of each example

    @classmethod
    def build(cls, texts: pa.Array, labels: np.ndarray, keys: np.ndarray | None = None) -> ExampleIndex:
        """The terms are all those that toxic examples hold more often than chance explains."""
        keys = np.arange(len(texts)) if keys is None else keys
        # Copies of one text would make each of its words look telling. They count once, as toxic if one of them is.
        copy_of = texts.dictionary_encode(null_encoding="encode").indices.to_numpy()
        different, kept = np.unique(copy_of, return_index=True)  # codes are given in the order of the texts
        toxic, keys = np.bincount(copy_of, weights=np.asarray(labels, bool), minlength=len(different)) > 0, keys[kept]
        if len(kept) < len(texts):
            texts = texts.take(pa.array(kept))
        n = len(texts)
        # First all terms are counted, block by block; then only the chosen ones are kept for each text.
        different, found, found_toxic = _document_counts(texts, toxic)
        n_toxic = toxic.sum()
        # Toxic examples' share of the texts, or of all terms if they are longer texts.
        share = max(n_toxic / max(n, 1), found_toxic.sum() / max(found.sum(), 1))
        more = np.flatnonzero(found_toxic > found * share)
        # So high that not one of all the terms should reach it by chance.
        least = 2 * np.log(max(len(different), 1) / 0.05)
        best = more[_surplus(found_toxic[more], found[more], share) >= least]

        chosen, found = different[best], found[best]
        idf = np.log((n + 1) / (found + 1)) + 1
        parts = [(np.zeros(0, np.int64),) * 3]
        for first, end in text_blocks(texts, _LEARNED_BYTES) if len(chosen) else ():
            terms, owner = _terms(texts.slice(first, end - first))
            place = np.minimum(np.searchsorted(chosen, terms), len(chosen) - 1)
            known = chosen[place] == terms
            term, owner, counts = _counted(place[known], owner[known])
            parts.append((term, owner + first, counts))
        term, owner, counts = (np.concatenate(x) for x in zip(*parts))
        weights = (1 + np.log(counts)) * idf[term]
        norms = np.sqrt(np.bincount(owner, weights=weights**2, minlength=n))
        weights = weights / norms[owner]
        quiet = norms == 0
        silent = float((toxic[quiet].sum() + 0.5 * quiet.any()) / (quiet.sum() + 20))
        # Only examples with terms are indexed, those with the same heaviest term side by side.
        heaviest = np.full(n, -1)
        by_weight = np.argsort(weights, kind="stable")
        heaviest[owner[by_weight]] = term[by_weight]
        rows = np.argsort(heaviest, kind="stable")[int(quiet.sum()):]
        moved = np.zeros(n, np.int64)
        moved[rows] = np.arange(len(rows))
        owner = moved[owner]
        order = np.lexsort((owner, term))
        term, owner, weights = term[order], owner[order], weights[order]
        n_blocks = max(1, -(-len(rows) // _BLOCK))
        cell = term * n_blocks + owner // _BLOCK
        borders = np.searchsorted(cell, np.arange(len(best) * n_blocks + 1))
        maxima = np.zeros(len(best) * n_blocks)
        np.maximum.at(maxima, cell, weights)
        blocks = np.column_stack([borders[:-1].reshape(-1, n_blocks), borders[n_blocks::n_blocks]])
        return cls(chosen, idf, owner, weights, blocks, maxima.reshape(-1, n_blocks), rows, toxic[rows],
                   silent, float(n_toxic / n) if n else 0.0, keys[rows])

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest examples by cosine, nearest first, and all others that are as near as the last of them."""
        bounds = weight @ self.maxima[term]
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        least = 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < least - _SAME or bounds[block] <= 0:
                break
            cosines = np.zeros(_BLOCK)
            for t, w in zip(term, weight):
                own = slice(self.blocks[t, block], self.blocks[t, block + 1])
                cosines[self.examples[own] - block * _BLOCK] += w * self.weights[own]
            found = np.flatnonzero(cosines > max(least - _SAME, 0))
            best = np.concatenate([best, found + block * _BLOCK])
            scores = np.concatenate([scores, cosines[found]])
            if len(scores) > k:
                least = np.partition(scores, -k)[-k]
                near = scores >= least - _SAME
                best, scores = best[near], scores[near]
        order = np.lexsort((self.keys[best], -np.round(scores, 9)))
        return best[order], scores[order]

    def score(self, texts: pa.Array, k: int = 15) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Each text's chance of being toxic, and its nearest examples with their cosines."""
        scores = np.full(len(texts), self.silent)
        nothing = (np.zeros(0, np.int64), np.zeros(0))
        evidence = [nothing] * len(texts)
        if not len(self.terms):
            return np.full(len(texts), self.base), evidence
        terms, owner = _terms(texts)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        terms, owner, counts = _counted(place[known], owner[known])
        weights = (1 + np.log(counts)) * self.idf[terms]
        borders = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True]) if len(owner) else [0]
        for a, b in zip(borders[:-1], borders[1:]):
            own = weights[a:b] / np.sqrt((weights[a:b] ** 2).sum())
            examples, cosines = self.nearest(terms[a:b], own, k)
            shares = cosines.copy()
            if len(cosines) > k:
                last = cosines <= cosines[k - 1] + _SAME
                shares[last] *= (k - (~last).sum()) / last.sum()
            votes = (shares * self.toxic[examples]).sum()
            scores[owner[a]] = (votes + self.base) / (shares.sum() + 1)
            evidence[owner[a]] = (examples, cosines)
        return scores, evidence


def train_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None, label: str = "toxic",
                   sample_rows: int = 8_000, key: str = "doc_id", text: str = "text") -> ExampleIndex:
    """An index of at most ``sample_rows`` labelled documents among those where ``use`` holds.

    Without any labelled document every text scores 0.
    """
    allowed = labels if use is None else labels.where(use)
    return learned(lambda keys, texts, marks: ExampleIndex.build(texts, marks, keys), docs, allowed, label, sample_rows, key, text)


def score_toxicity(docs: DataFrame, index: ExampleIndex, threshold: float = 0.5, neighbours: int = 15,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score``, ``predicted`` (1 from ``threshold``) and the evidence of every document.

    The evidence is the number of nearest examples, how many of them are toxic, the
    cosine of the nearest and the keys of the first few. More examples than ``neighbours``
    are counted where several are as near as the last; these share its vote. Texts without any telling term, null and empty ones
    too, have no neighbours; they score the share of toxic examples among such texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # at most sample_rows examples
    key_type = to_arrow_type(docs.schema[key].dataType)

    def score(texts: pa.Array, _rows: pa.RecordBatch) -> list[np.ndarray]:
        scores, evidence = shared.value.score(texts, neighbours)
        toxic = shared.value.toxic
        return [
            scores, (scores >= threshold).astype(np.int32),
            np.array([len(examples) for examples, _ in evidence], np.int32),
            np.array([toxic[examples].sum() for examples, _ in evidence], np.int32),
            np.array([cosines[0] if len(cosines) else 0.0 for _, cosines in evidence]),
            pa.array([shared.value.keys[examples[:_NAMED]].tolist() for examples, _ in evidence], pa.list_(key_type)),
        ]

    schema = "score double, predicted int, neighbours int, toxic_neighbours int, nearest_cosine double, "
    schema += f"nearest array<{docs.schema[key].dataType.simpleString()}>"
    return measure(docs, [key], schema, score, text)


def keep_civil(docs: DataFrame, index: ExampleIndex, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return keep_where(docs, lambda texts: shared.value.score(texts)[0] < threshold, text)
