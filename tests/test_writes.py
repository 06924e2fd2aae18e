"""Writing jobs: ingests, the current-orders merge, the daily run and
reading text exports by header."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import frame
from storelens.plans import runs
from storelens.sources import current_orders, files, ingest, schemas
from storelens.sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_product_export_ingest_quarantines_and_reruns(spark, scratch_dir):
    products = frame(spark, "product_export", [
        {"code": "A", "product_name": " Lens "}, {"code": "B"}, {"code": "B"}, {"code": "  "}, {"code": None},
    ])
    first = _rows(ingest.ingest_product_export(products, scratch_dir, dt.date(2026, 7, 1)))
    again = _rows(ingest.ingest_product_export(products, scratch_dir, dt.date(2026, 7, 1)))
    assert first == again
    assert [(r[0], r[1]) for r in first] == [("A", " Lens ")]
    bad = spark.read.parquet(os.path.join(scratch_dir, "catalog_quarantine"))
    assert sorted(((r.code, r.reason) for r in bad.collect()), key=str) == sorted(
        [("B", "repeated code"), ("B", "repeated code"), ("  ", "blank code"), (None, "blank code")], key=str)
    ingest.ingest_product_export(products.where("code = 'A'"), scratch_dir, dt.date(2026, 7, 2))
    dates = {r.snapshot_date for r in spark.read.parquet(os.path.join(scratch_dir, "catalog")).collect()}
    assert dates == {dt.date(2026, 7, 1), dt.date(2026, 7, 2)}


def test_sales_ingest_keeps_repeats_and_rewrites_only_touched_days(spark, scratch_dir):
    day = dt.datetime(2026, 6, 1, 10)
    lines = frame(spark, "sales_lines", [
        {"order_ref": "SO-1", "created_date": day, "item_code": "A", "item_qty": 1.0},
        {"order_ref": "SO-1", "created_date": day, "item_code": "A", "item_qty": 1.0},
        {"order_ref": "SO-2", "created_date": day + dt.timedelta(days=1), "item_code": " ", "item_qty": 1.0},
        {"order_ref": "SO-3", "created_date": day - dt.timedelta(days=400), "item_code": "B", "item_qty": 2.0},
    ])
    got = ingest.ingest_sales_lines(lines, scratch_dir)
    assert got.count() == 3
    later = frame(spark, "sales_lines", [
        {"order_ref": "SO-9", "created_date": day, "item_code": "C", "item_qty": 5.0}])
    ingest.ingest_sales_lines(later, scratch_dir)
    table = spark.read.parquet(os.path.join(scratch_dir, "sales_lines"))
    assert sorted((r.sale_date.isoformat(), r.item_code) for r in table.collect()) == [
        ("2025-04-27", "B"), ("2026-06-01", "C")]


def _orders(spark, rows):
    base = {"reference": "SO", "status": "APPROVED", "stage": "Backorder", "createdDate": AS_OF, "lineItems": []}
    return frame(spark, "api_sales_orders", [{**base, **r} for r in rows])


def test_current_orders_merge(spark, scratch_dir):
    path = os.path.join(scratch_dir, "current")
    t1, t2 = dt.datetime(2026, 6, 30), dt.datetime(2026, 7, 1)
    first = _orders(spark, [
        {"id": 1, "page_no": 1, "fetched_at": t1, "stage": "New"},
        {"id": 1, "page_no": 2, "fetched_at": t1, "stage": "Backorder"},
        {"id": 2, "page_no": 1, "fetched_at": t1},
        {"id": 3, "page_no": 1, "fetched_at": t1, "dispatchedDate": t1},
    ])
    merged = current_orders.merge_open_orders(first, path)
    assert sorted((r.id, r.stage) for r in merged.collect()) == [(1, "Backorder"), (2, "Backorder")]
    assert _rows(current_orders.merge_open_orders(first, path)) == _rows(merged)
    later = _orders(spark, [
        {"id": 2, "page_no": 1, "fetched_at": t2, "dispatchedDate": t2},
        {"id": 4, "page_no": 1, "fetched_at": t2},
        {"id": 1, "page_no": 9, "fetched_at": dt.datetime(2026, 6, 1), "stage": "Old copy"},
    ])
    after = current_orders.merge_open_orders(later, path)
    assert sorted((r.id, r.stage) for r in after.collect()) == [(1, "Backorder"), (4, "Backorder")]
    # An old page of an order that was dispatched does not bring it back.
    stale = _orders(spark, [{"id": 2, "page_no": 1, "fetched_at": t1}])
    assert sorted(r.id for r in current_orders.merge_open_orders(stale, path).collect()) == [1, 4]


def test_current_orders_merge_rewrites_only_touched_buckets(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "current")
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "api_sales_orders.parquet"))
    full = current_orders.merge_open_orders(pages, path, buckets=8)
    expected = pages.where("dispatchedDate IS NULL")
    assert full.count() == current_orders.merge_open_orders(pages, path, buckets=8).count()
    one = pages.orderBy("id").limit(1)
    for _ in range(3):
        current_orders.merge_open_orders(one, path, buckets=8)
    stored = spark.read.parquet(path)
    versions = {}
    for r in stored.select("bucket", "version").distinct().collect():
        versions.setdefault(r.version, set()).add(r.bucket)
    # Only the touched bucket went on, and no more than its last two versions stay.
    assert len(versions[2]) == 7 and len(versions[4]) == len(versions[5]) == 1 and 3 not in versions
    assert len(stored.inputFiles()) == 16
    got = current_orders.current_orders(spark, path)
    latest_ids = {r.id for r in pages.groupBy("id").agg(F.max_by("dispatchedDate", F.struct("fetched_at", "page_no")).alias("d")).where("d IS NULL").collect()}
    assert {r.id for r in got.collect()} == latest_ids
    assert expected.count() >= got.count()


def test_daily_run_resumes_and_isolates_failures(spark, data_dir, scratch_dir):
    tables = Tables.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    calls = []

    def failing(t, out_root, as_of, policy):
        calls.append("failing")
        raise RuntimeError("made-up failure for the test")

    def counted(run):
        def wrapper(t, out_root, as_of, policy):
            calls.append(run.__name__)
            return run(t, out_root, as_of, policy)
        return wrapper

    reports = (
        ("wholesale_price_list", counted(runs.run_wholesale_price_list)),
        ("listing_backlog", failing),
        ("daily_product_check", counted(runs.run_daily_product_check)),
    )
    result = {r.report: r.rows for r in runs.daily_report_run(tables, scratch_dir, AS_OF, reports=reports).collect()}
    expected_rows = tables.product_export.where(F.col("wholesale_nzd_excl") > 0).count()
    assert result == {"wholesale_price_list": expected_rows, "listing_backlog": None,
                      "daily_product_check": tables.product_export.count()}
    assert not os.path.exists(os.path.join(scratch_dir, "listing_backlog"))
    calls.clear()
    again = {r.report: r.rows for r in runs.daily_report_run(tables, scratch_dir, AS_OF, reports=reports).collect()}
    assert again == result
    assert calls == ["failing"]
    written = files.read_report(spark, scratch_dir, "wholesale_price_list", AS_OF.date())
    assert written.count() == expected_rows


def test_text_export_binds_columns_by_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up export rows; columns deliberately out of schema order.
        f.write("\ufeffitem_qty,order_ref,created_date,item_code,item_name\n")
        f.write('2,SO-1,2026-06-01 10:00:00,A,"Lens, 50mm\nwith hood"\n')
        f.write("x,SO-2,2026-06-02 10:00:00,B,Cap\n")
    df = files.read_export(spark, path, schemas.SALES_LINES, fmt="csv")
    rows = {r.order_ref: r for r in df.collect()}
    assert rows["SO-1"].item_qty == 2.0 and rows["SO-1"].item_name == "Lens, 50mm\nwith hood"
    assert rows["SO-2"].item_qty is None and rows["SO-2"].branch is None
    assert df.schema == schemas.SALES_LINES


def test_kit_run_writes_the_same_rows_as_each_kit_report(spark, data_dir, scratch_dir):
    from storelens import jobs

    root = os.path.join(data_dir, "odd")
    tables = Tables.from_folder(spark, root)
    main = runs.run_kit_pricing_report(tables, scratch_dir, AS_OF)
    assert _rows(main) == _rows(jobs.kit_pricing_report(spark, root))
    for name in ("kit_regular_pricing", "kit_special_pricing", "kit_inactive_components", "kit_promo_check"):
        written = files.read_report(spark, scratch_dir, name, AS_OF.date())
        assert _rows(written) == _rows(getattr(jobs, name)(spark, root).select(*written.columns)), name


def test_empty_reports_replace_old_rows(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1)], "code string, n int")
    day = AS_OF.date()
    files.write_report(rows.limit(0), scratch_dir, "first_empty", day, ("code",))
    assert files.read_report(spark, scratch_dir, "first_empty", day).count() == 0
    files.write_report(rows, scratch_dir, "later_empty", day, ("code",))
    files.write_report(rows.where("n > 1"), scratch_dir, "later_empty", day, ("code",))
    assert files.read_report(spark, scratch_dir, "later_empty", day).count() == 0


def test_failed_rerun_leaves_the_earlier_report(spark, scratch_dir):
    rows = spark.createDataFrame([("b", 1), ("a", 2), (None, 3)], "code string, n int")
    files.write_report(rows, scratch_dir, "report", AS_OF.date(), ("code",))
    failing = rows.withColumn("n", F.when(F.col("n") == 3, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("n")))
    with pytest.raises(Exception, match="made-up failure"):
        files.write_report(failing, scratch_dir, "report", AS_OF.date(), ("code",))
    assert [r.code for r in files.read_report(spark, scratch_dir, "report", AS_OF.date()).collect()] == ["a", "b", None]


def test_days_without_valid_lines_keep_no_old_ones(spark, scratch_dir):
    def lines(codes):
        return frame(spark, "purchase_lines", [
            {"order_ref": "PO-1", "created_date": dt.datetime(2026, 6, day, 9), "item_code": code, "item_qty": 1.0,
             "fully_received": dt.datetime(2026, 6, 20) if day == 1 else None} for day, code in codes])

    def held(name, column):
        table = spark.read.parquet(os.path.join(scratch_dir, name))
        return sorted((r[column].day, r.item_code) for r in table.collect())

    got = ingest.ingest_purchase_lines(lines([(1, "A"), (1, "A"), (2, "B"), (3, " ")]), scratch_dir).collect()
    assert sorted((r.item_code, r.received, r.created_day.day) for r in got) == [("A", True, 1), ("A", True, 1), ("B", False, 2)]
    assert held("purchase_lines_quarantine", "created_day") == [(3, " ")]
    # The corrected export has only blank codes on day 2 and a good line on day 3; day 1 is not in it.
    ingest.ingest_purchase_lines(lines([(2, ""), (3, "C")]), scratch_dir)
    assert held("purchase_lines", "created_day") == [(1, "A"), (1, "A"), (3, "C")]
    assert held("purchase_lines_quarantine", "created_day") == [(2, "")]


def test_corrected_lines_clear_their_quarantine(spark, data_dir, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from storelens.sources import ingest

    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "sales_lines.parquet")).limit(50)
    ingest.ingest_sales_lines(lines.withColumn("item_code", F.lit(None).cast("string")).union(lines), scratch_dir)
    held = f"{scratch_dir}/sales_lines_quarantine"
    assert spark.read.parquet(held).count() >= 50
    ingest.ingest_sales_lines(lines.withColumn("item_code", F.lit("X-1")), scratch_dir)
    assert spark.read.parquet(held).count() == 0


def test_daily_run_resumes_through_its_job(spark, data_dir, scratch_dir):
    import os

    from storelens import jobs

    folder = os.path.join(data_dir, "sf0.001")
    first = {r["report"]: r["rows"] for r in jobs.daily_report_run(spark, folder, AS_OF, scratch_dir).collect()}
    for name, rows in first.items():
        assert files.read_report(spark, scratch_dir, name, AS_OF.date()).count() == rows
    stamp = max(e.stat().st_mtime for e in os.scandir(scratch_dir))
    again = {r["report"]: r["rows"] for r in jobs.daily_report_run(spark, folder, AS_OF, scratch_dir).collect()}
    assert again == first and max(e.stat().st_mtime for e in os.scandir(scratch_dir)) == stamp
