"""Round trips of exports, saved API pages and dated reports through files."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from builders import frame
from storelens.sources import api, daily_files, files, schemas


def test_snapshot_is_found_by_date(spark, scratch_dir):
    day = dt.date(2026, 7, 1)
    path = files.snapshot_path(scratch_dir, "ProductExport", day)
    assert path.endswith("ProductExport-01-07-2026.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code,retail_nzd_incl,brand\nA,10.5,Acme\nB,bad,\n")
    df = files.read_snapshot(spark, scratch_dir, "ProductExport", day, schemas.PRODUCT_EXPORT)
    rows = {r.code: r for r in df.collect()}
    assert rows["A"].retail_nzd_incl == 10.5 and rows["B"].retail_nzd_incl is None
    assert df.schema == schemas.PRODUCT_EXPORT


def test_saved_api_pages_round_trip(spark, scratch_dir):
    pages_dir = os.path.join(scratch_dir, "pages")
    os.makedirs(pages_dir)
    # Made-up API pages: JSON arrays of orders with nested line items.
    page1 = [{"id": 1, "reference": "SO-1", "status": "APPROVED", "stage": "Backorder",
              "createdDate": "2026-06-01T10:00:00", "lineItems": [{"id": 11, "code": "A", "qty": 2}]}]
    page2 = [{"id": 2, "reference": "SO-2", "status": "VOID", "lineItems": []}]
    for i, page in enumerate([page1, page2, []]):
        with open(os.path.join(pages_dir, f"page-{i}.json"), "w") as f:
            json.dump(page, f)
    df = api.read_api_pages(spark, pages_dir, schemas.API_SALES_ORDERS, where=F.col("status") == "APPROVED")
    rows = df.collect()
    assert [(r.id, r.lineItems[0].code, r.lineItems[0].qty) for r in rows] == [(1, "A", 2.0)]
    assert rows[0].createdDate == dt.datetime(2026, 6, 1, 10)


def test_dated_report_replaces_only_its_date(spark, scratch_dir):
    df = frame(spark, "product_export", [{"code": "A"}, {"code": "B"}]).select("code")
    files.write_report(df, scratch_dir, "r", dt.date(2026, 7, 1), ("code",))
    files.write_report(df.where("code = 'A'"), scratch_dir, "r", dt.date(2026, 7, 2))
    files.write_report(df.where("code = 'B'"), scratch_dir, "r", dt.date(2026, 7, 2))
    day1 = [r.code for r in files.read_report(spark, scratch_dir, "r", dt.date(2026, 7, 1)).collect()]
    day2 = [r.code for r in files.read_report(spark, scratch_dir, "r", dt.date(2026, 7, 2)).collect()]
    assert day1 == ["A", "B"] and day2 == ["B"]
    csv_path = files.write_report(df, scratch_dir, "c", dt.date(2026, 7, 1), ("code",), fmt="csv")
    back = spark.read.option("header", True).csv(os.path.join(csv_path, "report_date=2026-07-01"))
    assert [r.code for r in back.collect()] == ["A", "B"]


def test_unreadable_values_and_cut_off_pages_are_kept_apart(spark, scratch_dir):
    folder, out, day = f"{scratch_dir}/in", f"{scratch_dir}/out", dt.date(2026, 7, 1)
    os.makedirs(f"{folder}/api_stock-01-07-2026.json")
    # Made-up damage: text in number columns, and pages that end at various places.
    with open(f"{folder}/purchase_lines-01-07-2026.csv", "w", encoding="utf-8") as f:
        f.write('order_ref,item_code,created_date,item_qty\nPO-1,A,2026-06-01 10:00:00,"1,200"\nPO-2,B,soon,n/a\nPO-3,C,,""\nPO-4,D,,3\n')
    pages = {
        "page-1": '[{"code":"A","branchId":3,"available":1.5},{"code":"B","branchId":"x","available":2}]',
        "page-2": '[{"code":"C","branchId":3,"available":1.5, "branchName": "a } , { [ \\" b"} , {"code":"D","branchId":',
        "page-3": '[{"code":"E"}', "page-4": '[{"co', "page-5": "", "page-6": "[]", "page-7": "<html>busy</html>",
    }
    for name, text in pages.items():
        with open(f"{folder}/api_stock-01-07-2026.json/{name}.json", "w", encoding="utf-8") as f:
            f.write(text)
    for _ in range(2):
        summary = daily_files.load_daily_files(spark, folder, out, day, ("purchase_lines", "api_stock"))
        assert {r.dataset: r.rows for r in summary.collect()} == {"purchase_lines": 4, "api_stock": 4}
        found = {tuple(r)[:5] for r in daily_files.quarantined_input(spark, out, day).collect()}
        assert found == {
            ("purchase_lines", "PO-1", None, "item_qty", "1,200"), ("purchase_lines", "PO-2", None, "item_qty", "n/a"),
            ("purchase_lines", "PO-2", None, "created_date", "soon"), ("api_stock", "B", None, "branchId", "x"),
            ("api_stock", "D", 2, None, None), ("api_stock", None, 4, None, None), ("api_stock", None, 7, None, None)}
    loaded = daily_files.loaded_tables(spark, out, day, ("purchase_lines", "api_stock"))
    assert sorted(r.code for r in loaded.api_stock.collect()) == ["A", "B", "C", "E"]
    assert [r.item_qty for r in loaded.purchase_lines.orderBy("order_ref").collect()] == [None, None, None, 3.0]
