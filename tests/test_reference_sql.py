"""Each report against its reference SQL (DuckDB) on whole test tables.

Runs at sf0.01 and on the odd tables, which hold nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle_compare import compare, duckdb_rows
from storelens import jobs
from storelens.oracles import load_oracle_sql

ORACLES = load_oracle_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(root, ORACLES[name], df.columns)
    assert got, f"{name} returned no rows on {folder}"
    problems = compare(got, expected)
    assert not problems, "\n".join(problems)
