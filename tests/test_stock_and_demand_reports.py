"""Worked cases of the margin, promotion, ageing, basket, allocation, forecast and
second-rival reports.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import frame
from storelens.plans import ageing, allocation, baskets, earnings, forecast
from storelens.sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 1)


def ago(days: float) -> dt.datetime:
    return AS_OF - dt.timedelta(days=days)


def test_margin_after_discount_and_tax(spark):
    products = frame(spark, "product_export", [
        {"code": "A", "brand": "Acme ", "average_landed_cost": 45.0}, {"code": "B", "brand": "ACME"},
    ])
    sales = frame(spark, "sales_lines", [
        {"item_code": "A", "created_date": ago(20), "item_qty": 2.0, "item_price": 115.0, "item_total_discount": 23.0},
        {"item_code": "B", "created_date": ago(20), "item_qty": 1.0, "item_price": 11.5},
        {"item_code": "A", "created_date": ago(20), "item_qty": 5.0},
        {"item_code": "gone", "created_date": ago(20), "item_qty": -1.0, "item_price": 23.0, "item_total_discount": 11.5},
    ])
    rows = {r["brand_key"]: r for r in earnings.realised_margin(sales, products).collect()}
    acme = rows["acme"]
    assert (acme["month"], acme["units"]) == (dt.date(2026, 6, 1), 8.0)
    assert [round(acme[c], 6) for c in ("revenue", "costed_revenue", "cost", "margin")] == [190.0, 180.0, 90.0, 0.5]
    assert round(rows[None]["revenue"], 6) == -10.0 and rows[None]["margin"] is None


def test_special_against_the_time_before(spark):
    products = frame(spark, "product_export", [
        {"code": "A", "special_start_date": ago(10), "special_days": 5},
        {"code": "runs", "special_start_date": ago(1.5), "special_days": 30},
        {"code": "later", "special_start_date": ago(-1), "special_days": 5},
    ])
    sales = frame(spark, "sales_lines", [
        {"item_code": "A", "created_date": ago(d), "item_qty": q, "item_price": 10.0}
        for d, q in ((15.001, 50.0), (15, 4.0), (10, 6.0), (5, 70.0))
    ])
    rows = {r["code"]: r for r in earnings.promotion_effect(products, sales, AS_OF).collect()}
    assert set(rows) == {"A", "runs"}
    assert (rows["A"]["units_before"], rows["A"]["units_during"], rows["A"]["units_uplift"]) == (4.0, 6.0, 0.5)
    assert (rows["runs"]["days"], rows["runs"]["units_during"], rows["runs"]["units_uplift"]) == (1.5, 0.0, None)


def test_stock_on_hand_came_with_the_newest_receipts(spark):
    products = frame(spark, "product_export", [
        {"code": "A", "soh": 10.0, "cost_nzd_excl": 2.0}, {"code": "none", "soh": 3.0}, {"code": "sold", "soh": 0.0},
    ])
    receipts = frame(spark, "purchase_lines", [
        {"item_code": "A", "fully_received": ago(d), "item_qty_moved": q}
        for d, q in ((20, 1.0), (20, 3.0), (200, 8.0), (400, 9.0), (-1, 5.0))
    ])
    rows = {r["code"]: r for r in ageing.stock_ageing(products, receipts, AS_OF).collect()}
    a = rows["A"]
    assert [a[c] for c in ("qty_90", "qty_180", "qty_365", "qty_older", "qty_unknown", "oldest_days", "aged_value")] == [
        4.0, 0.0, 6.0, 0.0, 0.0, 200, 12.0]
    assert (rows["none"]["qty_unknown"], rows["none"]["oldest_days"]) == (3.0, None)
    assert "sold" not in rows


@pytest.mark.parametrize("min_orders", [1, 2, 3, 6])
def test_pairs_are_whole_with_very_large_orders(spark, min_orders):
    orders = {f"big{n}": [f"i{k:02}" for k in range(n, 30)] for n in range(4)}
    orders |= {f"small{n}": [f"i{n:02}", "i10", " MiscItem "] for n in range(8)}
    sales = frame(spark, "sales_lines", [
        {"order_ref": ref, "item_code": item, "item_qty": 1.0} for ref, items in orders.items() for item in items * 2
    ])
    kits = frame(spark, "api_boms", [{"product": {"components": [{"code": "i05"}, {"code": "i10"}]}}])
    expected = {}
    for items in orders.values():
        kept = sorted(i for i in set(items) if i != " MiscItem ")
        for i, a in enumerate(kept):
            for b in kept[i + 1:]:
                expected[a, b] = expected.get((a, b), 0) + 1
    rows = baskets.bought_together(sales, kits, min_orders).collect()
    assert {(r["item_a"], r["item_b"]): r["orders"] for r in rows} == {
        pair: n for pair, n in expected.items() if n >= min_orders}
    assert {(r["item_a"], r["item_b"]) for r in rows if r["in_kit"]} <= {("i05", "i10")}


def test_oldest_order_is_served_first(spark):
    def order(number, qty, held=0.0):
        return {
            "id": number, "reference": f"SO-{number}", "status": "APPROVED", "stage": "Backorder",
            "createdDate": ago(50 - number), "fetched_at": AS_OF, "page_no": 1,
            "lineItems": [{"id": number, "code": "A", "qty": qty + held, "holdingQty": held}],
        }

    sales = frame(spark, "api_sales_orders", [order(4, 2.0), order(1, 2.0, 1.0), order(2, 2.0), order(3, 3.0)])
    products = frame(spark, "api_products", [{"id": 1, "status": "Public", "productOptions": [{"code": "A", "stockOnHand": 4.0}]}])
    purchases = frame(spark, "api_purchase_orders", [
        {"id": n, "status": "APPROVED", "estimatedArrivalDate": eta, "lineItems": [{"code": "A", "qty": qty}]}
        for n, eta, qty in ((1, ago(-9), 3.0), (2, ago(-4), 2.0), (3, None, 90.0))
    ])
    rows = allocation.backorder_allocation(sales, products, purchases, AS_OF).orderBy("line_id").collect()
    assert [(r["from_stock"], r["from_incoming"], r["short"], r["ready_on"]) for r in rows] == [
        (2.0, 0.0, 0.0, dt.date(2026, 7, 1)), (1.0, 1.0, 0.0, dt.date(2026, 7, 8)),
        (0.0, 3.0, 0.0, dt.date(2026, 7, 13)), (0.0, 1.0, 1.0, None),
    ]


def test_forecast_is_no_worse_than_the_plain_average(spark, data_dir):
    as_of = dt.datetime(2026, 6, 1)
    sales = Tables.from_folder(spark, os.path.join(data_dir, "sf0.01")).sales_lines
    made = forecast.demand_forecast(sales, as_of)
    again = forecast.demand_forecast(sales.where(F.col("created_date") < F.lit("2026-06-01")).orderBy("item_qty"), as_of)
    assert sorted(made.collect()) == sorted(again.collect())
    day = F.timestamp_diff("HOUR", F.lit("2026-06-01").cast("timestamp_ntz"), F.col("created_date")) / 24
    past = (F.col("created_date") < "2026-06-01") & (day >= -180)
    real = (F.col("created_date") >= "2026-06-01") & (day < 30)
    totals = sales.groupBy("item_code").agg(
        F.greatest(F.sum(F.when(past, F.col("item_qty")).otherwise(0.0)) / 6, F.lit(0.0)).alias("plain"),
        F.sum(F.when(real, F.col("item_qty")).otherwise(0.0)).alias("sold"),
    )
    ours, plain = made.join(totals, "item_code").agg(
        F.sum(F.abs(F.col("expected_units") - F.col("sold"))), F.sum(F.abs(F.col("plain") - F.col("sold")))
    ).first()
    assert ours <= 1.02 * plain
