"""Collocations against plain counting of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from storelens.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
SCHEMA = "text string, lang string, rank string, phrase string, first string, n string"


def _plain(rows, least, limit):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for phrase, a in phrases.items():
            for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 else ():
                longest[part] = max(longest[part], a)
        rows = []
        for phrase, a in phrases.items():
            if longest[phrase] * 100 >= a * 50:
                continue
            score, cut = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:limit], 1):
            yield lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score


def _texts():
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "ÜBER", "über", "a-b", "x\x85y", "é"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n", "; "]) for _ in range(rng.randint(1, 60))),
             rng.choice(["en", "de", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", "fr"), (" \t\n", None), ("go on " * 9_000, "en"), ("one", "xx"), ("new york city", "en"), ("new york city", "en")]


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_BLOCK_WORDS", 3_000)  # several stripes of each prefix
    docs = spark.createDataFrame([(*row, "x", "y", "z", "w") for row in _texts()], SCHEMA).repartition(4)
    for least, limit in ((10, 2000), (2, 7)):
        found = collocations.find_collocations(docs, least, limit)
        assert sorted(map(tuple, found.collect())) == sorted(_plain(_texts(), least, limit))
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_scores_need_more_than_64_bits(spark):
    a, left, right = 3 * 10**12 + 1, 5 * 10**12 + 7, 9 * 10**12 + 11
    rows = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert rows.select(collocations._score(rows.a, rows.l, rows.r)).first()[0] == 1_000_000 * a * a // (left * right)
