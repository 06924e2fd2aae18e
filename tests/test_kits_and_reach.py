"""Kit explosion against a brute-force path walk; approximate order reach
against exact distinct counts over the whole sales table."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import frame
from storelens.operators.graph import explode_kits
from storelens.sources.api import kit_component_lines


def brute_force(edges):
    graph = defaultdict(list)
    for kit, comp, qty in edges:
        graph[kit].append((comp, qty))
    out = {}

    def walk(root, node, qty, depth, path):
        for comp, q in graph[node]:
            total = qty * q
            if comp in graph and comp not in path:
                walk(root, comp, total, depth + 1, path | {comp})
            else:
                key = (root, comp)
                prev = out.get(key, (0.0, 0, False))
                out[key] = (prev[0] + total, max(prev[1], depth + 1), prev[2] or (comp in path))

    for kit in graph:
        walk(kit, kit, 1.0, 0, {kit})
    return out


EDGES = [
    ("K1", "A", 2.0), ("K1", "K2", 3.0), ("K2", "B", 1.0), ("K2", "K3", 2.0), ("K3", "A", 5.0),
    ("K3", "K2", 1.0),                     # a cycle K2 -> K3 -> K2
    ("K4", "K4", 1.0),                     # a kit containing itself
    ("K5", None, 4.0), ("K5", "A", 1.0),   # a component without code
    ("K1", "A", 1.0),                      # the same part listed twice
]


def test_explosion_matches_brute_force(spark):
    edges = spark.createDataFrame(EDGES, "kit_code string, component_code string, qty double")
    got = {(r.kit_code, r.leaf_code): (r.qty, r.depth, r.cycle) for r in explode_kits(edges).collect()}
    assert got == brute_force(EDGES)


def test_kits_shared_on_every_level_do_not_multiply(spark):
    levels = 9  # with three kits each, so 3 ** 9 routes lead to the part
    edges = [(f"K{n}-{a}", f"K{n + 1}-{b}", 1.0) for n in range(levels) for a in range(3) for b in range(3)]
    edges += [(f"K{levels}-{a}", "part", 2.0) for a in range(3)] + [("K0-0", "K0-1", 1.0), ("K0-1", "K0-0", 1.0)]
    df = spark.createDataFrame(edges, "kit_code string, component_code string, qty double")
    got = {(r.kit_code, r.leaf_code): (r.qty, r.depth, r.cycle) for r in explode_kits(df).collect()}
    assert got["K0-2", "part"] == (2.0 * 3 ** levels, levels + 1, False)
    assert got["K0-0", "part"] == (4.0 * 3 ** levels, levels + 2, False) and got["K0-0", "K0-0"] == (1.0, 2, True)
    assert len(got) == 3 * (levels + 1) + 2


def test_explosion_is_independent_of_edge_order(spark):
    forward = spark.createDataFrame(EDGES, "kit_code string, component_code string, qty double")
    backward = spark.createDataFrame(list(reversed(EDGES)), "kit_code string, component_code string, qty double")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(explode_kits(forward)) == rows(explode_kits(backward))


def test_explosion_of_saved_kits_matches_brute_force(spark, data_dir):
    boms = spark.read.parquet(os.path.join(data_dir, "sf0.01", "api_boms.parquet"))
    lines = kit_component_lines(boms)
    edges = [(r.kit_code, r.component_code, r.qty) for r in lines.collect()]
    got = {(r.kit_code, r.leaf_code): (r.qty, r.depth, r.cycle) for r in explode_kits(lines).collect()}
    expected = brute_force(edges)
    assert got.keys() == expected.keys()
    for k, (q, d, c) in expected.items():
        assert got[k][0] == pytest.approx(q) and got[k][1:] == (d, c)


def test_kit_documents_with_one_code_are_merged(spark):
    boms = frame(spark, "api_boms", [
        {"product": {"id": 1, "code": "K", "components": [{"id": 1, "code": "A", "qty": 1.0}]}, "page_no": 1},
        {"product": {"id": 2, "code": "K", "components": [{"id": 2, "code": "B", "qty": 2.0}]}, "page_no": 2},
    ])
    got = {(r.kit_code, r.leaf_code): r.qty for r in explode_kits(kit_component_lines(boms)).collect()}
    assert got == {("K", "A"): 1.0, ("K", "B"): 2.0}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["K1", "K2", "K3", "K4"]), st.sampled_from(["K1", "K2", "K3", "K4", "A", "B"]),
                          st.sampled_from([1.0, 2.0, 3.0])), min_size=1, max_size=9))
def test_explosion_matches_brute_force_on_random_kit_graphs(spark, edges):
    df = spark.createDataFrame(edges, "kit_code string, component_code string, qty double")
    got = {(r.kit_code, r.leaf_code): (r.qty, r.depth, r.cycle) for r in explode_kits(df).collect()}
    expected = brute_force(edges)
    assert got.keys() == expected.keys()
    for k, (q, d, c) in expected.items():
        assert got[k][0] == pytest.approx(q) and got[k][1:] == (d, c)
