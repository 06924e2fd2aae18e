"""Token ids against the tokenizer itself, and packing against its lower bound. Texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storelens.llm import sequences, token_ids

ODD = ["don't I'll 'S we'RE (so).", "a\x0bb\x0cc\rd\x85e\xa0f　g", "e ́x İ ΣΑΣ", "x<|endoftext|>y <| endoftext|>", "",
       " \n\t", "日本語 １２ ½", "a\x1eb \x1e c", "again and Again " * 3_000, None, "one", "one"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_whole_texts(vocabulary):
    plain, encoder = Tokenizer.from_str(vocabulary), token_ids.TokenIds(vocabulary)
    for texts in (ODD, ODD[::-1], ["once more one", "new words"]):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == \
            [plain.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_ids.TokenIds(file.read())


def test_documents_can_be_read_back_from_sequences(spark, vocabulary):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(ODD * 3)], "doc_id long, text string, number string, offset int")
    pieces = sequences.token_pieces(docs.repartition(3), vocabulary, capacity=64, end_id=0)
    rows = sequences.pack_sequences(pieces, capacity=64).collect()
    filled, texts = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] <= 64
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
        texts[row["doc_id"]].append((row["piece"], row["start"], ids))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    plain = Tokenizer.from_str(vocabulary)
    for i, text in enumerate(ODD * 3):
        joined = []
        for piece, (number, start, ids) in enumerate(sorted(texts[i])):
            assert (number, start) == (piece, len(joined)) and (len(ids) == 64 or piece == len(texts[i]) - 1)
            joined += ids
        assert joined == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    assert sequences.pack_sequences(sequences.token_pieces(docs.limit(0), vocabulary)).count() == 0


def _used(plan, counts):
    held = np.zeros_like(counts)
    for times, lengths in plan:
        assert times > 0 and sum(lengths) < len(counts)
        np.add.at(held, np.array(lengths), times)
    assert (held == counts).all()
    return sum(times for times, _ in plan)


def test_every_piece_is_packed_and_bounds_hold():
    rng = np.random.default_rng(4)
    for lengths in (rng.lognormal(4, 1, 5_000), rng.integers(30, 70, 400), np.ones(999), [], [128] * 3, [65] * 9 + [1] * 40):
        counts = np.bincount(np.clip(np.array(lengths, np.int64), 1, 128), minlength=129)
        found, simple = _used(sequences.complete_bins(counts), counts), _used(sequences.best_fit(counts), counts)
        assert sequences.least_bins(counts) <= found <= simple
    counts = np.bincount(np.minimum(rng.lognormal(4, 1, 5_000).astype(int) + 1, 128), minlength=129)
    assert _used(sequences.complete_bins(counts), counts) == sequences.least_bins(counts)


def _fewest(lengths, capacity):
    """By trying all places of every piece."""
    best = len(lengths)
    for places in product(range(len(lengths)), repeat=len(lengths)):
        filled = np.bincount(places, lengths)
        if filled.max() <= capacity:
            best = min(best, int((filled > 0).sum()))
    return best


def test_small_sets_need_no_more_than_the_fewest_sequences():
    rng = random.Random(8)
    for _ in range(25):
        lengths = [rng.randint(2, 9) for _ in range(6)]
        assert _used(sequences.complete_bins(np.bincount(lengths, minlength=14)), np.bincount(lengths, minlength=14)) == _fewest(lengths, 13)
