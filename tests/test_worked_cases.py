"""Worked cases for boundaries and business quirks, on rows built here.

Every product, order, page and lookup row in this file is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import frame, lookups
from storelens.functions import PO_KEY_CHARS, clean_key, parse_plus_quantity, price_label
from storelens.plans import backorders, catalog, kits, pricing, suppliers, transfers

AS_OF = dt.datetime(2001, 8, 1, 12, 0, 0)


def ago(days: float) -> dt.datetime:
    return AS_OF - dt.timedelta(days=days)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_clean_key_of_po_reference(spark):
    row = spark.range(1).select(clean_key(F.lit("PO-12 (a)/$"), PO_KEY_CHARS).alias("k")).first()
    assert row.k == "po12a"
    empty = spark.range(1).select(clean_key(F.lit(" -/"), PO_KEY_CHARS).alias("k")).first()
    assert empty.k is None


def test_plus_quantities(spark):
    df = spark.createDataFrame([("10+",), ("-3",), ("n/a",), ("",), (None,)], "q string")
    got = [r.v for r in df.select(parse_plus_quantity("q").alias("v")).collect()]
    assert got == [10.0, -3.0, None, None, None]


def test_price_label(spark):
    df = spark.createDataFrame([(5.0,), (-1.0,), (0.0,), (None,)], "gap double")
    assert [r.l for r in df.select(price_label(F.col("gap")).alias("l")).collect()] == ["Too High", "Too Low", "", None]


def test_special_ending_twelve_hours_before_as_of_is_not_current(spark):
    products = frame(spark, "product_export", [
        {"code": "A", "special_start_date": dt.datetime(2001, 7, 12), "special_days": 20},
        {"code": "B", "special_start_date": dt.datetime(2001, 7, 12), "special_days": 21},
        {"code": "C", "special_start_date": dt.datetime(2001, 9, 1), "special_days": 5},
        {"code": "D"},
    ])
    got = {r.code: (r.ends_in, r.special_current) for r in pricing.promotion_status(products, AS_OF).collect()}
    assert got == {"A": (0, False), "B": (1, True), "C": (36, True), "D": (None, False)}


def test_replacement_cost_and_rrp_margin(spark):
    products = frame(spark, "product_export", [{
        "code": "A", "cost_nzd_excl": 100.0, "rebate_calc": 0.9, "scan_value": 10.0,
        "scan_end_date1": dt.datetime(2001, 8, 5), "retail_nzd_incl": 230.0,
    }, {"code": "B", "cost_nzd_excl": 50.0, "rebate_calc": 0.0, "retail_nzd_incl": 0.0}])
    got = {r.code: r for r in pricing.priced_catalog(products, AS_OF).collect()}
    assert got["A"].replacement_cost == 80.0
    assert got["A"].rrp_margin == 0.6
    assert got["B"].replacement_cost == 50.0
    assert got["B"].rrp_margin is None


def _d1_sales(spark, code="X"):
    return frame(spark, "sales_lines", [
        {"order_ref": "SO-1", "created_date": ago(30), "item_code": code, "item_qty": 10.0},
        {"order_ref": "SO-2", "created_date": ago(31), "item_code": code, "item_qty": 20.0},
        {"order_ref": "SO-3", "created_date": ago(180), "item_code": code, "item_qty": 30.0},
    ])


def test_clearance_tiers(spark):
    products = frame(spark, "product_export", [
        {"code": "X", "retail_nzd_incl": 230.0, "average_landed_cost": 100.0, "cost_nzd_excl": 100.0}])
    row = one(pricing.clearance_prices(products))
    assert (row.t1, row.t2, row.t3) == (190.9, 152.95, 117.3)


def test_transfers_each_way(spark):
    products = frame(spark, "product_export", [
        {"code": c, "product_name": "Item", "brand": "Acme", "stock_avail": 10.0} for c in ("A", "B", "C", "E")
    ])
    stock = frame(spark, "api_stock", [
        {"code": "A", "branchId": 3, "available": 10.0},
        {"code": "B", "branchId": 3, "available": 2.0},
        {"code": "B", "branchId": 3, "available": 2.0},
        {"code": "C", "branchId": 5, "available": 5.0},
        {"code": "E", "branchId": 5, "available": 5.0},
    ])
    exclusions = spark.createDataFrame([("E",)], "code string")
    lines = frame(spark, "sales_lines", [])
    to_main = {r.code: (r.keep, r.send) for r in transfers.transfer_to_main(products, lines, stock, AS_OF).collect()}
    assert to_main == {"A": (3.0, 7.0), "B": (1.0, 1.0)}
    to_sat = {r.code: (r.keep, r.send) for r in transfers.transfer_to_satellite(
        products, lines, stock, exclusions, AS_OF).collect()}
    assert to_sat == {"C": (4.0, 1.0)}


def _order(oid, stage, lines, status="APPROVED", eta=None):
    return {"id": oid, "reference": f"SO-{oid}", "status": status, "stage": stage, "createdDate": ago(10),
            "estimatedDeliveryDate": eta, "lineItems": lines, "page_no": 1, "fetched_at": AS_OF}


def test_uncovered_backorders_repeat_the_code_shortfall(spark):
    orders = frame(spark, "api_sales_orders", [
        _order(1, "Backorder", [{"id": 11, "code": "X", "qty": 2.0}]),
        _order(2, "Awaiting Supplier (Existing PO)", [{"id": 21, "code": "X", "qty": 1.0, "qtyShipped": 0.0}]),
        _order(3, "Awaiting Supplier (PO Pending)", [{"id": 31, "code": "X", "qty": 1.0}]),
    ])
    pos = frame(spark, "api_purchase_orders", [{
        "id": 7, "reference": "PO-7", "status": "APPROVED", "lineItems": [{"code": "X", "qty": 2.0}, {"code": "X", "qty": -4.0}],
        "page_no": 1, "fetched_at": AS_OF}])
    products = frame(spark, "api_products", [{
        "id": 1, "name": "x", "status": "Public", "page_no": 1,
        "productOptions": [{"id": 1, "productId": 1, "code": "X", "stockOnHand": 0.0, "stockAvailable": -5.0}]}])
    got = {r.line_id: r.to_order for r in backorders.uncovered_backorders(orders, pos, products).collect()}
    assert got == {11: 3.0, 21: 3.0}


def test_awaiting_lines_split_by_po_eta(spark):
    orders = frame(spark, "api_sales_orders", [
        _order(1, "Awaiting Supplier (Existing PO)", [
            {"id": 11, "code": "X", "qty": 1.0, "option2": "po 12"},
            {"id": 12, "code": "X", "qty": 1.0, "option2": "PO/13\t"},
            {"id": 13, "code": "X", "qty": 1.0, "option2": None},
            {"id": 14, "code": "X", "qty": 1.0, "qtyShipped": 1.0, "option2": "PO-12"},
        ]),
    ])
    pos = frame(spark, "api_purchase_orders", [
        {"id": 12, "reference": "PO-12", "status": "APPROVED", "estimatedArrivalDate": dt.datetime(2001, 8, 30, 9),
         "lineItems": [], "page_no": 1, "fetched_at": AS_OF},
        {"id": 13, "reference": "PO-13", "status": "APPROVED", "lineItems": [], "page_no": 1, "fetched_at": AS_OF},
    ])
    with_eta = backorders.awaiting_with_eta(orders, pos).collect()
    assert [(r.line_id, r.customer_eta) for r in with_eta] == [(11, "02/09/2001")]
    without = {(r.line_id, r.po_reference) for r in backorders.awaiting_without_eta(orders, pos).collect()}
    assert without == {(12, "PO-13"), (13, None)}


def test_supplier_message_update_when_sku_is_missing_from_feed(spark):
    products = frame(spark, "product_export", [
        {"code": "A", "supplier": "Dove Ltd", "supplier_code": "SC-1 (A)", "stock_status_out": "In stock with Supplier"},
        {"code": "B", "supplier": "Dove Ltd", "supplier_code": "sc-2", "stock_status_out": None},
        {"code": "C", "supplier": "Other", "supplier_code": "sc-2", "stock_status_out": "x"},
    ])
    feed = frame(spark, "supplier_feed_rows", [
        {"feed": 1, "stock_code": "SC2", "brand": "Acme", "quantity": "10+", "line_no": 1},
        {"feed": 1, "stock_code": "SC1A", "brand": "Other brand", "quantity": "5", "line_no": 2},
    ])
    refs = lookups(spark, [("supplier_feed", "1", "Dove Ltd"), ("feed_brand", "1", "Acme")])
    got = {r.code: (r.old_message, r.new_message) for r in suppliers.stock_message_updates(products, feed, refs).collect()}
    assert got == {"A": ("In stock with Supplier", ""), "B": (None, "In stock with Supplier")}


def test_kit_regular_price_rounds_half_to_even(spark):
    products = frame(spark, "product_export", [
        {"code": "K", "retail_nzd_incl": 160.0},
        {"code": "C1", "retail_nzd_incl": 100.0, "cost_nzd_excl": 40.0},
        {"code": "C2", "retail_nzd_incl": 25.0, "cost_nzd_excl": 10.0},
    ])
    boms = frame(spark, "api_boms", [{"product": {"id": 1, "code": "K", "name": "Kit", "components": [
        {"id": 1, "code": "C1", "qty": 1.0}, {"id": 2, "code": "C2", "qty": 2.0}, {"id": 3, "code": "X-9", "qty": 1.0},
    ]}, "page_no": 1}])
    row = one(kits.kit_regular_pricing(boms, products, AS_OF))
    assert row.sum_rrp == 150.0 and row.new_rrp == 148.0 and row.rrp_change == -12.0
    assert row.margin == round(1 - 60.0 * 1.15 / 148.0, 2)
    assert row.has_inactive_component
    assert kits.kit_special_pricing(boms, products, AS_OF).count() == 0


def test_listing_backlog_priorities(spark):
    products = frame(spark, "product_export", [
        {"code": "A", "product_name": "Lens", "soh": 2.0},
        {"code": "B", "product_name": "Lens", "soh": 0.0, "incoming_stock": 3.0},
        {"code": "C", "product_name": None},
        {"code": "D", "product_name": "Lens", "description": ""},
        {"code": "E", "product_name": "Shipping fee"},
        {"code": "F", "product_name": "Lens"},
    ])
    refs = lookups(spark, [("listing_exclusion", "F", None)])
    got = {r.code: r.priority for r in catalog.listing_backlog(products, refs).collect()}
    assert got == {"A": 1, "B": 2, "C": 3}


def test_brand_stock_report_fails_on_a_sku_matching_two_products(spark):
    products = frame(spark, "product_export", [
        {"code": "A", "brand": "Gor trilo\r", "supplier_code": "S-1", "soh": 2.0},
        {"code": "B", "brand": "gortrilo", "supplier_code": "S-2", "incoming_stock": 5.0},
        {"code": "C", "brand": "Other", "supplier_code": "S-2", "soh": 9.0},
    ])
    refs = lookups(spark, [("brand_template", "S-1", "one"), ("brand_template", "S-1", "one again"),
                           ("brand_template", "S-2", "two"), ("brand_template", "S-3", "three")])
    got = sorted((r.sku, r.product_name, r.incoming_qty, r.soh) for r in
                 suppliers.brand_stock_report(refs, products).collect())
    assert got == [("S-1", "one", 0.0, 2.0), ("S-1", "one again", 0.0, 2.0), ("S-2", "two", 5.0, 0.0),
                   ("S-3", "three", None, None)]
    twice = products.unionByName(frame(spark, "product_export", [{"code": "D", "brand": "GORTRILO", "supplier_code": "S-1"}]))
    with pytest.raises(Exception, match="several catalog rows"):
        suppliers.brand_stock_report(refs, twice).collect()


def test_stock_turn_sheet_rejects_conflicting_brands(spark):
    from storelens.sources.lookups import stock_turn_by_brand

    ok = lookups(spark, [("stock_turn", "\ufeffAcme ", "3"), ("stock_turn", "acme", "3"), ("stock_turn", "Zed", "x")])
    assert sorted(tuple(r) for r in stock_turn_by_brand(ok).collect()) == [("acme", 3), ("zed", None)]
    bad = lookups(spark, [("stock_turn", "Acme", "3"), ("stock_turn", "ACME", "4")])
    with pytest.raises(Exception, match="conflicting stock turn"):
        stock_turn_by_brand(bad).collect()


def test_generic_helpers(spark):
    from storelens.functions import calendar_days, parse_timestamp, row_min, shift_date
    from storelens.operators import relational as R

    df = spark.createDataFrame(
        [("a", "x", 1.0, "01/02/2026 10:30"), ("a", None, 2.0, "31/02/2026 10:30"), (None, "y", None, None)],
        "k string, v string, q double, t string",
    )
    assert R.filter_values(df, "v", ["x"], exclude=True).count() == 2
    assert R.filter_values(df, "v", ["x"]).count() == 1
    present, missing = R.split_missing(df, ["k", "v"])
    assert (present.count(), missing.count()) == (1, 2)
    assert [tuple(r) for r in R.sum_by(df, ["k"], ["q"]).collect()] == [("a", 3.0)]
    assert R.changed_rows(df, "k", "v", null_as="").count() == 3
    filled = R.fill_defaults(df, {"q": 0.0}, {"q": 2.0}).orderBy("t").collect()
    assert sorted(r.q for r in filled) == [0.0, 0.0, 1.0]
    row = df.select(parse_timestamp("t", ["dd/MM/yyyy HH:mm"]).alias("ts")).collect()
    assert [r.ts for r in row] == [dt.datetime(2026, 2, 1, 10, 30), None, None]
    dates = spark.range(1).select(
        shift_date(F.lit("2026-02-27 10:00:00").cast("timestamp_ntz"), 3, "dd/MM/yyyy").alias("s"),
        calendar_days(F.lit("2026-02-27 23:00:00").cast("timestamp_ntz"), F.lit("2026-03-01 01:00:00").cast("timestamp_ntz")).alias("d"),
        row_min(F.lit(None).cast("double"), F.lit(3.0), F.lit(2.0)).alias("m"),
    ).first()
    assert (dates.s, dates.d, dates.m) == ("02/03/2026", 2, 2.0)
    pivot = R.pivot_sum(spark.createDataFrame([("c", 3, 2.0), ("c", 5, 1.0), ("c", 3, 1.0)], "code string, b int, a double"),
                        "code", "b", [3, 4, 5], "a", "avail_").first()
    assert (pivot.avail_3, pivot.avail_4, pivot.avail_5) == (3.0, 0.0, 1.0)


def test_kit_buildable_stock_takes_the_scarcest_part(spark):
    products = frame(spark, "product_export", [
        {"code": "K1", "stock_avail": 5.0}, {"code": "K2", "stock_avail": 0.0}, {"code": "A"}, {"code": "B"},
    ])
    boms = frame(spark, "api_boms", [
        {"product": {"id": 1, "code": "K1", "name": "Kit one", "components": [
            {"id": 1, "code": "A", "qty": 2.0}, {"id": 2, "code": "B", "qty": 1.0}, {"id": 3, "code": "Z", "qty": 0.0}]},
         "page_no": 1},
        {"product": {"id": 2, "code": "K2", "name": "Kit two", "components": [
            {"id": 4, "code": "A", "qty": 1.0}, {"id": 5, "code": "X-1", "qty": 1.0}]}, "page_no": 1},
        {"product": {"id": 3, "code": "K9", "name": "Not sold", "components": [{"id": 6, "code": "A", "qty": 1.0}]},
         "page_no": 1},
    ])
    stock = frame(spark, "api_products", [
        {"id": 1, "status": "Public", "page_no": 1, "productOptions": [
            {"id": 1, "code": "A", "stockAvailable": 7.0}, {"id": 2, "code": "B", "stockAvailable": -2.0}]},
        {"id": 2, "status": "Inactive", "page_no": 1, "productOptions": [{"id": 3, "code": "B", "stockAvailable": 50.0}]},
    ])
    got = {r.kit_code: (r.components, r.buildable, r.limiting_component, r.overstated)
           for r in kits.kit_buildable_stock(boms, products, stock).collect()}
    assert got == {"K1": (2, 0, "B", True), "K2": (2, 0, "X-1", False)}


def test_latest_per_key_keeps_one_latest_row(spark):
    from storelens.operators.relational import latest_per_key

    rows = [(1, 1, 1, "old")] * 50 + [(1, 2, 1, "new")] * 3 + [(1, 1, 9, "mid")] + [(2, 5, 1, "only")]
    df = spark.createDataFrame(rows, "id int, fetched int, page int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, "id", ["fetched", "page"]).collect())
    assert got == [(1, 2, 1, "new"), (2, 5, 1, "only")]


def test_repeated_lookup_rows_count_once_except_the_template(spark):
    feed = frame(spark, "supplier_feed_rows", [{"feed": 4, "stock_code": "A1", "quantity": "3", "line_no": 1}])
    refs = lookups(spark, [("supplier_feed", "4", "Vend Ltd"), ("supplier_feed", "4", "Vend Ltd"),
                           ("brand_template", "S-1", "one"), ("brand_template", "S-1", "one")])
    assert suppliers.supplier_feed_normalised(feed, refs).count() == 1
    assert suppliers.brand_stock_report(refs, frame(spark, "product_export", [])).count() == 2
