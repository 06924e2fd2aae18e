"""Physical plan checks: no cartesian products, no row-at-a-time Python,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from storelens import jobs
from storelens.plans import pricing
from storelens.streaming.backorders import newest_versions

BATCH_REPORTS = [
    "reorder_report", "overstock_report", "transfer_to_main", "backorder_report", "uncovered_backorders",
    "kit_regular_pricing", "kit_special_pricing", "daily_product_check", "listing_backlog", "sales_velocity",
    "sales_trend", "discount_rate", "stock_cover", "supplier_stock", "unpaid_orders_report", "recently_received",
    "on_hold_report", "reorder_supplier_availability", "approx_item_order_reach", "brand_stock_report",
    "kit_buildable_stock", "brand_stock_summary", "supplier_lead_time",
]
PAGE_REPORTS = ["market_position_report", "rival_catalog_compare", "watch_list_price_check", "transfer_report"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_REPORTS + PAGE_REPORTS)
def test_no_cartesian_product_or_row_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name in BATCH_REPORTS:
        assert "MapInPandas" not in plan and "MapInArrow" not in plan and "ArrowEvalPython" not in plan


def test_order_reach_sketches_grow_with_an_items_orders(spark, data_dir):
    """Hash aggregation would reserve the registers of a full sketch for every item that a task meets."""
    plan = _plan(jobs.approx_item_order_reach(spark, os.path.join(data_dir, "sf0.001")))
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan


def test_sales_window_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.sales_velocity(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_lines" in line][0]
    assert re.search(r"PushedFilters: \[.*GreaterThan\(created_date", scan)
    assert "ReadSchema: struct<created_date:timestamp_ntz,item_code:string,item_qty:double>" in scan


def test_catalog_columns_are_pruned(spark, data_dir):
    plan = _plan(pricing.wholesale_price_list(spark.read.parquet(os.path.join(data_dir, "sf0.001", "product_export.parquet"))))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "description" not in read_schema and "wholesale_nzd_excl" in read_schema


def test_promotions_read_no_older_sales(spark, data_dir):
    plan = _plan(jobs.promotion_effect(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(created_date," in plan


def test_copies_of_an_order_are_reduced_before_the_shuffle(spark, data_dir):
    plan = _plan(newest_versions(spark.read.parquet(os.path.join(data_dir, "sf0.001", "api_sales_orders.parquet"))))
    assert "Python" not in plan and "Pandas" not in plan
    assert plan.index("max_by") < plan.index("Exchange") < plan.index("partial_max_by")
