"""Reference SQL for the reports, one ``.sql`` file beside each report's code.

Each file is DuckDB SQL over the input tables registered as views under their
dataset names, at the exports' report time (2026-07-01 00:00:00).  The tests
compare each report with its SQL; the file name is the report's name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.rglob("*.sql"))}


ORACLE_SQL = load_oracle_sql()
