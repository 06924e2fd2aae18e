"""Words, shingles and the operators on texts against plain Python versions. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm.class_model import _find, exchange_classes
from storelens.llm.decontamination import ItemIndex
from storelens.llm.packing import best_borders
from storelens.llm.token_counts import WORD_START, PieceAutomaton
from storelens.llm.words import shingles, text_blocks, words_of

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="abAB é\n\t.|", max_size=30)), min_size=1, max_size=8)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@given(TEXTS, st.integers(1, 6))
@settings(max_examples=150, deadline=None)
def test_words_and_shingles_match_a_plain_split(texts, size):
    words = words_of(pa.array(texts, pa.string()))
    plain = [WORD.findall(text or "") for text in texts]
    assert [words.text(a, b) for a, b in zip(words.starts, words.ends)] == [w for own in plain for w in own]
    assert words.counts.tolist() == [len(own) for own in plain]
    hashes = words.hashes()
    names = dict(zip(hashes.tolist(), (w for own in plain for w in own)))
    assert [names[h] for h in hashes.tolist()] == [w for own in plain for w in own]
    runs, first = shingles(words, hashes, size)
    expected = [[tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))] if own else [] for own in plain]
    assert np.diff(first).tolist() == [len(own) for own in expected]
    flat = [run for own in expected for run in own]
    assert len(set(runs.tolist())) == len(set(flat)) == len(set(zip(runs.tolist(), flat)))


def test_long_words_and_texts_hash_like_short_ones():
    long = "x" * 50_000
    words = words_of(pa.array([f"a {long} b", long, "b " * 40_000]))
    hashes = words.hashes()
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4] == hashes[-1]
    assert list(text_blocks(pa.array(["aaaa", "b", "c", None, "dddddd"]), 4)) == [(0, 1), (1, 4), (4, 5)]


@given(st.sets(st.text(alphabet="abc" + WORD_START, min_size=1, max_size=4), max_size=12), st.text(alphabet="abcdé", max_size=12))
@settings(max_examples=300, deadline=None)
def test_piece_automaton_equals_greedy_longest_match(pieces, word):
    word = WORD_START + word
    count, at = 0, 0
    while at < len(word):
        fits = [n for n in range(1, 5) if word[at : at + n] in pieces and at + n <= len(word)]
        count += 1 if fits else len(word[at].encode())
        at += max(fits, default=1)
    assert PieceAutomaton.build(pieces).count(word) == count


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=8), st.integers(1, 4))
@settings(max_examples=100, deadline=None)
def test_borders_have_the_least_padding_of_all_choices(histogram, buckets):
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths])

    def padding(borders):
        return sum(c * (min(b for b in borders if b >= n) - n) for n, c in zip(lengths, counts))

    best = best_borders(lengths, counts, buckets)
    choices = [(*own, lengths[-1]) for k in range(min(buckets, len(lengths))) for own in combinations(lengths[:-1], k)]
    assert len(best) <= buckets and padding(best) == min(map(padding, choices))


@given(st.lists(st.lists(st.sampled_from("abcdefgh"), min_size=1, max_size=12), min_size=1, max_size=40),
       st.lists(st.sampled_from("abcdefgh"), min_size=1, max_size=20), st.floats(0.1, 1.0))
@settings(max_examples=150, deadline=None)
def test_block_max_wand_finds_what_scoring_all_items_finds(items, passage, threshold):
    index = ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    words = words_of(pa.array([" ".join(passage)]))
    terms = np.unique(index.known(shingles(words, words.hashes(), 2)[0])[1])
    scores = Counter()
    for term in terms:
        for at in range(index.borders[term], index.borders[term + 1]):
            scores[int(index.items[at])] += index.weights[at]
    found = dict(index.search(terms, threshold))
    assert found.keys() == {item for item, score in scores.items() if score >= threshold - 1e-9}
    assert all(abs(scores[item] - score) < 1e-9 for item, score in found.items())


def test_exchange_separates_words_that_never_meet():
    # Words 0, 2, 4 follow each other, and so do 1, 3, 5.
    pairs = np.array([[50.0 * (a % 2 == b % 2) for b in range(6)] for a in range(6)])
    group = exchange_classes(pairs, 2, 10)
    assert len(set(group[::2])) == len(set(group[1::2])) == 1 and group[0] != group[1]


@pytest.mark.parametrize("texts", [[], [None], ["", None, " \n "]])
def test_texts_without_words(texts):
    words = words_of(pa.array(texts, pa.string()))
    assert len(words.hashes()) == 0 and len(shingles(words, words.hashes(), 5)[0]) == 0


@pytest.mark.parametrize("top", [1 << 64, 1 << 12])  # spread evenly, and all with the same first bits
def test_words_are_found_by_their_hashes(top):
    hashes = np.random.default_rng(3).integers(0, top - 1, 3_000, np.uint64, endpoint=True)
    for size in (0, 1, 2, 1_000):
        known = np.unique(hashes[:size])
        places = {h: i for i, h in enumerate(known.tolist())}
        assert _find(known, hashes).tolist() == [places.get(h, -1) for h in hashes.tolist()]
