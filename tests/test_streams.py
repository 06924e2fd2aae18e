"""Streams: restarts and re-delivery must not double count, and the final
result must equal the batch report over the whole table."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import frame
from storelens.plans import backorders
from storelens.streaming import backorders as backorder_stream

AS_OF = dt.datetime(2026, 7, 1)


def _split(src: str, out_dir: str, parts: int, order=None) -> list[str]:
    """Writes the table as ``parts`` files; returns their paths (not yet in place)."""
    table = pq.read_table(src)
    if order is not None:
        table = table.take(order)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _deliver(paths, source):
    for p in paths:
        os.replace(p, os.path.join(source, os.path.basename(p)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backorder_alerts_use_latest_version_whatever_the_arrival_order(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "odd", "api_sales_orders.parquet")
    n = pq.read_metadata(src).num_rows
    # Newest rows first: later versions of an order arrive before older ones.
    staged = _split(src, os.path.join(scratch_dir, "staged"), 3, order=list(reversed(range(n))))
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    ck, out = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out")
    _deliver(staged[:1], source)
    backorder_stream.backorder_alert_stream(spark, source, ck, out)
    _deliver(staged[1:], source)
    got = backorder_stream.backorder_alert_stream(spark, source, ck, out, max_files_per_trigger=1)
    waiting = backorders.waiting_lines(spark.read.parquet(src)).select(
        "line_id", "order_id", "reference", "stage", "so_eta", "code", "bo_qty")
    assert _rows(got) == _rows(waiting)
    raised = spark.read.parquet(out).where("event = 'raise'").groupBy("line_id").count().where("count > 1")
    assert raised.count() == 0


def test_alert_events_of_one_order(spark, scratch_dir):
    """Made-up versions of one order: a line is raised, changed, and no longer waits; another takes its place."""
    sink = backorder_stream.AlertSink(scratch_dir + "/alerts", compact_every=2)

    def save(batch_id, *lines, stage="Backorder"):
        items = [{"id": i, "code": "A", "qty": float(qty), "qtyShipped": 0.0, "holdingQty": 0.0} for i, qty in lines]
        order = {"id": 1, "status": "APPROVED", "stage": stage, "page_no": 1, "fetched_at": AS_OF, "lineItems": items}
        sink(backorder_stream.newest_versions(frame(spark, "api_sales_orders", [order])), batch_id)
        events = spark.read.parquet(scratch_dir + "/alerts").where(F.col("batch_id") == batch_id)
        return sorted((r.line_id, r.event) for r in events.collect())

    assert save(0, (10, 1), (11, 0)) == [(10, "raise")]
    assert save(1, (10, 1), (11, 0)) == []
    assert save(2, (10, 2), (11, 1)) == [(10, "update"), (11, "raise")]
    assert save(2, (10, 2), (11, 1)) == [(10, "update"), (11, "raise")]  # replayed after a restart
    assert save(3, (11, 1)) == [(10, "retract")]
    assert [(r.line_id, r.bo_qty) for r in sink.read(spark).collect()] == [(11, 1.0)]
    assert save(4, (11, 1), stage="Dispatched") == [(11, "retract")]
    assert sink.read(spark).count() == 0
