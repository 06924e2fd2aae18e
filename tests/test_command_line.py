"""The command line runs a report end to end in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_writes_a_dated_report(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    result = subprocess.run(
        [sys.executable, "-m", "storelens", "report", "wholesale_price_list",
         "--input", os.path.join(data_dir, "sf0.001"), "--output", out, "--as-of", "2026-07-01 00:00:00"],
        cwd=REPO, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    written = spark.read.parquet(os.path.join(out, "wholesale_price_list", "report_date=2026-07-01"))
    assert f"wholesale_price_list: {written.count()} rows" in result.stdout
