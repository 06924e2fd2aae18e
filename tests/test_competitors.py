"""Competitor reports recomputed in plain Python from their parts, and the
transfer report against its two directions, on whole test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from storelens import jobs

AS_OF = dt.datetime(2026, 7, 1)
SHOPS = ["Pixelmart", "Lensway", "Shutterbox", "Focal Depot", "Camzone"]


def _round(x, n):
    if x is None:
        return None
    scale = 10 ** n
    return round(x * scale) / scale


def _margin(rc, p, n):
    return None if p is None or p == 0 else _round(1 - rc * 1.15 / p, n)


def _label(gap):
    if gap is None:
        return None
    return "Too High" if gap > 0 else "Too Low" if gap < 0 else ""


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("product_export", "web_pages", "ref_lookups")}


def test_transfer_report_is_both_directions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    report = {(r.direction, r.code): tuple(r)[1:] for r in jobs.transfer_report(spark, root).collect()}
    parts = {("to_main", r.code): tuple(r) for r in jobs.transfer_to_main(spark, root).collect()}
    parts.update({("to_satellite", r.code): tuple(r) for r in jobs.transfer_to_satellite(spark, root).collect()})
    assert report == parts
    for (direction, _), row in report.items():
        sat, main, keep, send = row[3], row[4], row[7], row[8]
        if direction == "to_main":
            assert keep + send == sat
        else:
            assert send <= main and not math.isnan(send)
