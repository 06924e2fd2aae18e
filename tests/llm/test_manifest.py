"""The manifest against a plain tree over the same rows. All documents are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storelens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _plain(rows):
    """(doc_id, leaf, subroot, root, proof, folded root) of every row; tampered texts are upper case."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))
    trees = {name: _tree([_leaf(row) for row in groups[name]]) for name in names}
    top = _tree([trees[name][-1][0] for name in names])
    for number, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            siblings, folded = [], _leaf((*row[:4], row[4] and row[4].upper()))
            for levels, at in ((trees[name], place), (top, number)):
                for nodes in levels[:-1]:
                    first = at - at % 3
                    left, right = nodes[first:at], nodes[at + 1 : first + 3]
                    siblings += left + right
                    folded = _digest(*left, folded, *right)
                    at //= 3
            yield row[0], _leaf(row), trees[name][-1][0], top[-1][0], _digest(*siblings), folded


ROWS = (
    [(i * i * 7 - 300, f"s{i % 4}", "en", i, f"TEXT {i}" if i % 3 else f"text {i}") for i in range(90)]
    + [(-(1 << 62) - 5, "s0", None, None, None), ((1 << 63) - 1, "s0", "de", 0, ""), (63, "é", "fr", 1, "ü\n"), (5, None, None, 3, "LONG" * 5_000)]
    + [(None, "s1", "en", 1, "no key"), (None, "s1", "en", 1, "no key"), (None, None, "en", 1, "NO KEY")]
    + [(-300, "s0", "en", 0, "same key")] * 3
)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, levels):
    docs = spark.createDataFrame([(*row, "x", "y") for row in ROWS], SCHEMA).repartition(4)
    found = manifest.build_manifest(docs, {"text": F.upper("text")}, levels=levels).collect()
    assert Counter(tuple(row)[:6] for row in found) == Counter(_plain(ROWS))
    assert all(row["verified"] == (row["folded_root"] == row["root"]) for row in found)
    assert {row["verified"] for row in found} == {True, False}


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(*ROWS[0], "x", "y")], SCHEMA)
    assert manifest.build_manifest(docs.limit(0)).count() == 0
    row = manifest.build_manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] == _leaf(ROWS[0]) and row["proof_sha256"] == _digest() and row["verified"]
