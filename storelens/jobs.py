"""Job entry points: ``job(spark, root)`` runs one report over a data folder.

``root`` holds one Parquet file per dataset (``<root>/<name>.parquet``).
Each job reads only what its report needs and returns the report as a
DataFrame; reports at a date default to the exports' report time.  Reports that
the business keeps are written, dated and sorted, into ``out_root`` and returned
as written; without ``out_root``, jobs write into a new folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.graph import explode_kits
from storelens.operators.relational import sort_columns
from storelens.plans import (
    ageing, allocation, backorders, baskets, catalog, competitors, demand, earnings, forecast, kits, orders, price_history, pricing,
    replenishment, suppliers, transfers,
)
from storelens.plans import runs
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY
from storelens.session import work_folder
from storelens.sources import api, current_orders, ingest, lookups, pages
from storelens.sources.tables import Tables
from storelens.streaming import backorders as backorder_streams
from storelens.streaming import sales as sales_streams


BY_ETA = ("so_eta", "line_id")


def _out(spark: SparkSession, out_root: str | None) -> str:
    """The folder for written reports: the caller's, or a new one."""
    return out_root or work_folder(spark, "reports")


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.from_folder(spark, root)


# Saved API pages ----------------------------------------------------------

def flatten_sales_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return api.flatten_sales_order_lines(_t(spark, root).api_sales_orders).select(
        *api.FLATTEN_SALES_ORDER_LINES_COLUMNS
    )


def open_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return api.open_order_lines(_t(spark, root).api_sales_orders).select(*api.OPEN_ORDER_LINES_COLUMNS)


def flatten_purchase_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return api.flatten_purchase_order_lines(_t(spark, root).api_purchase_orders)


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return api.open_purchase_orders(_t(spark, root).api_purchase_orders)


def incoming_stock(spark: SparkSession, root: str) -> DataFrame:
    return api.incoming_stock(_t(spark, root).api_purchase_orders)


def product_option_stock(spark: SparkSession, root: str) -> DataFrame:
    return api.product_option_stock(_t(spark, root).api_products)


def kit_component_lines(spark: SparkSession, root: str) -> DataFrame:
    return api.kit_component_lines(_t(spark, root).api_boms)


# Backorders ----------------------------------------------------------------

def waiting_lines(spark: SparkSession, root: str) -> DataFrame:
    return backorders.waiting_lines(_t(spark, root).api_sales_orders)


def awaiting_with_eta(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backorders.awaiting_with_eta(t.api_sales_orders, t.api_purchase_orders)


def awaiting_without_eta(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backorders.awaiting_without_eta(t.api_sales_orders, t.api_purchase_orders)


def uncovered_backorders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backorders.uncovered_backorders(t.api_sales_orders, t.api_purchase_orders, t.api_products)


def overdue_sales_orders(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return backorders.overdue_sales_orders(_t(spark, root).api_sales_orders, as_of).orderBy(*sort_columns(BY_ETA))


def backorders_with_stock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backorders.backorders_with_stock(t.api_sales_orders, t.api_products)


def overdue_purchase_orders(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return backorders.overdue_purchase_orders(t.api_sales_orders, t.api_purchase_orders, as_of).orderBy(*sort_columns(BY_ETA))


def late_promises(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backorders.late_promises(t.api_sales_orders, t.api_purchase_orders).orderBy(*sort_columns(BY_ETA))


def backorder_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_backorder_report(_t(spark, root), _out(spark, out_root), as_of)


def pending_action_lines(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_pending_action_lines(_t(spark, root), _out(spark, out_root), as_of)


def on_hold_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_on_hold_report(_t(spark, root), _out(spark, out_root), as_of)


# Demand and replenishment --------------------------------------------------

def sales_velocity(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return demand.sales_velocity(_t(spark, root).sales_lines, as_of)


def purchase_history(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return demand.purchase_history(_t(spark, root).purchase_lines, as_of)


def sales_trend(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return demand.sales_trend(_t(spark, root).sales_lines, as_of)


def discount_rate(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return demand.discount_rate(_t(spark, root).sales_lines, as_of)


def approx_item_order_reach(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return demand.approx_item_order_reach(_t(spark, root).sales_lines, as_of)


def stock_cover(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return demand.stock_cover(t.product_export, t.sales_lines, t.purchase_lines, as_of)


def reorder_po_numbers(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return replenishment.reorder_po_numbers(t.product_export, t.sales_lines, t.purchase_lines, t.ref_lookups, as_of)


def reorder_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_reorder_report(_t(spark, root), _out(spark, out_root), as_of)


def reorder_supplier_availability(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return replenishment.reorder_supplier_availability(
        t.product_export, t.sales_lines, t.purchase_lines, t.supplier_feed_rows, t.ref_lookups, as_of
    )


def overstock_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_overstock_report(_t(spark, root), _out(spark, out_root), as_of)


def overstock_market_position(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                              own_shop: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return competitors.overstock_market_position(
        t.product_export, t.sales_lines, t.purchase_lines, t.ref_lookups, t.web_pages, as_of, own_shop
    )


def clearance_prices(spark: SparkSession, root: str) -> DataFrame:
    return pricing.clearance_prices(_t(spark, root).product_export)


# Transfers -----------------------------------------------------------------

def branch_sales(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return transfers.branch_sales(_t(spark, root).sales_lines, as_of)


def branch_availability(spark: SparkSession, root: str) -> DataFrame:
    return transfers.branch_availability(_t(spark, root).api_stock)


def transfer_to_main(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return transfers.transfer_to_main(t.product_export, t.sales_lines, t.api_stock, as_of)


def transfer_to_satellite(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return transfers.transfer_to_satellite(
        t.product_export, t.sales_lines, t.api_stock, pages.exclusion_codes(t.web_pages), as_of
    )


def transfer_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_transfer_report(_t(spark, root), _out(spark, out_root), as_of)


def exclusion_codes(spark: SparkSession, root: str) -> DataFrame:
    return pages.exclusion_codes(_t(spark, root).web_pages)


# Pricing and catalog -------------------------------------------------------

def promotion_status(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return pricing.promotion_status(_t(spark, root).product_export, as_of)


def replacement_cost(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return pricing.replacement_cost(_t(spark, root).product_export, as_of)


def priced_catalog(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return pricing.priced_catalog(_t(spark, root).product_export, as_of)


def daily_product_check(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_daily_product_check(_t(spark, root), _out(spark, out_root), as_of)


def wholesale_price_list(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_wholesale_price_list(_t(spark, root), _out(spark, out_root), as_of)


def described_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.described_products(_t(spark, root).product_export)


def listing_backlog(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_listing_backlog(_t(spark, root), _out(spark, out_root), as_of)


def stock_turn_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return lookups.stock_turn_by_brand(_t(spark, root).ref_lookups)


# Kits ----------------------------------------------------------------------

def kit_components(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return kits.kit_components(t.api_boms, t.product_export, as_of).select(*kits.KIT_COMPONENT_COLUMNS)


def kit_inactive_components(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return kits.kit_inactive_components(t.api_boms, t.product_export)


def kit_promo_check(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, skip_kits: Sequence[str] = ()) -> DataFrame:
    t = _t(spark, root)
    return kits.kit_promo_check(t.api_boms, t.product_export, as_of, skip_kits)


def kit_regular_pricing(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, skip_kits: Sequence[str] = ()) -> DataFrame:
    t = _t(spark, root)
    return kits.kit_regular_pricing(t.api_boms, t.product_export, as_of, skip_kits)


def kit_special_pricing(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, skip_kits: Sequence[str] = ()) -> DataFrame:
    t = _t(spark, root)
    return kits.kit_special_pricing(t.api_boms, t.product_export, as_of, skip_kits)


def kit_pricing_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_kit_pricing_report(_t(spark, root), _out(spark, out_root), as_of)


def kit_full_explosion(spark: SparkSession, root: str) -> DataFrame:
    return explode_kits(api.kit_component_lines(_t(spark, root).api_boms))


# Orders --------------------------------------------------------------------

def unpaid_wholesale(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return orders.unpaid_wholesale(t.order_list, t.sales_lines, t.ref_lookups)


def unpaid_other(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return orders.unpaid_other(t.order_list, t.sales_lines, t.ref_lookups)


def unpaid_orders_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_unpaid_orders_report(_t(spark, root), _out(spark, out_root), as_of)


def recently_received(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_recently_received(_t(spark, root), _out(spark, out_root), as_of)


# Suppliers -----------------------------------------------------------------

def supplier_feed_normalised(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.supplier_feed_normalised(t.supplier_feed_rows, t.ref_lookups)


def supplier_stock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.supplier_stock(t.product_export, t.supplier_feed_rows, t.ref_lookups)


def stock_message_updates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.stock_message_updates(t.product_export, t.supplier_feed_rows, t.ref_lookups)


def brand_stock_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None,
                       brand: str = "gortrilo") -> DataFrame:
    return runs.run_brand_stock_report(_t(spark, root), _out(spark, out_root), as_of, brand=brand)


def uncovered_backorders_supplier_stock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return backorders.uncovered_backorders_supplier_stock(
        t.api_sales_orders, t.api_purchase_orders, t.api_products, t.product_export, t.supplier_feed_rows,
        t.ref_lookups,
    )


# Competitor prices ---------------------------------------------------------

def shop_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return pages.shop_listing_rows(_t(spark, root).web_pages)


def shop_price_list(spark: SparkSession, root: str) -> DataFrame:
    return competitors.shop_price_list(_t(spark, root).web_pages)


def product_page_fields(spark: SparkSession, root: str) -> DataFrame:
    return pages.product_page_fields(_t(spark, root).web_pages)


def product_page_blocks(spark: SparkSession, root: str) -> DataFrame:
    return pages.product_page_blocks(_t(spark, root).web_pages)


def page_extraction_errors(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_page_extraction_errors(_t(spark, root), _out(spark, out_root), as_of)


def market_position_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None,
                           own_shop: str = DEFAULT_POLICY.own_shop) -> DataFrame:
    return runs.run_market_position_report(_t(spark, root), _out(spark, out_root), as_of, replace(DEFAULT_POLICY, own_shop=own_shop))


def rival_price_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """``out_root`` holds the prices stored by earlier days, which this day's pages extend."""
    t = _t(spark, root)
    return price_history.rival_price_history([t.web_pages, t.second_rival_pages], _out(spark, out_root))


def watch_list_price_check(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_watch_list_price_check(_t(spark, root), _out(spark, out_root), as_of)


def second_rival_watch_list(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_second_rival_watch_list(_t(spark, root), _out(spark, out_root), as_of)


def rival_catalog_compare(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_rival_catalog_compare(_t(spark, root), _out(spark, out_root), as_of)


def campaign_sku_compare(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_campaign_sku_compare(_t(spark, root), _out(spark, out_root), as_of)


# Writing jobs ----------------------------------------------------------------
# These keep their outputs in a new folder under the session's shared
# checkpoint folder and return what they wrote.

def ingest_product_export(spark: SparkSession, root: str, out_root: str | None = None,
                          snapshot_date: dt.date = ingest.DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    return ingest.ingest_product_export(_t(spark, root).product_export, _out(spark, out_root), snapshot_date)


def ingest_sales_lines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return ingest.ingest_sales_lines(_t(spark, root).sales_lines, _out(spark, out_root))


def ingest_purchase_lines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return ingest.ingest_purchase_lines(_t(spark, root).purchase_lines, _out(spark, out_root))


def ingest_order_list(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return ingest.ingest_order_list(_t(spark, root).order_list, _out(spark, out_root))


def open_orders_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """``table`` is the folder of the current orders that the saved pages are merged into."""
    return current_orders.merge_open_orders(_t(spark, root).api_sales_orders, table or work_folder(spark, "current_orders"))


def daily_report_run(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     out_root: str | None = None) -> DataFrame:
    """Given the same ``out_root`` again, reports already complete are not run again."""
    return runs.daily_report_run(_t(spark, root), _out(spark, out_root), as_of)


def _stream_folders(spark: SparkSession, name: str, folder: str | None) -> tuple[str, str]:
    """The checkpoint and the output of a stream; given the same ``folder`` again, it goes on where it stopped."""
    base = folder.rstrip("/") if folder else work_folder(spark, name)
    return f"{base}/checkpoint", f"{base}/output"


def sales_velocity_stream(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    ckpt, out = _stream_folders(spark, "sales_velocity_stream", folder)
    return sales_streams.sales_velocity_stream(spark, root, ckpt, out, as_of, file_pattern="sales_lines.parquet")


def daily_item_sales_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    ckpt, out = _stream_folders(spark, "daily_item_sales_stream", folder)
    return sales_streams.daily_item_sales_stream(spark, root, ckpt, out, file_pattern="sales_lines.parquet")


def sales_branch_mix_stream(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    ckpt, out = _stream_folders(spark, "sales_branch_mix_stream", folder)
    return sales_streams.sales_branch_mix_stream(spark, root, ckpt, out, as_of, file_pattern="sales_lines.parquet")


def backorder_alert_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    ckpt, out = _stream_folders(spark, "backorder_alert_stream", folder)
    return backorder_streams.backorder_alert_stream(spark, root, ckpt, out, file_pattern="api_sales_orders.parquet")


def supplier_stock_update(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    return runs.run_supplier_stock_update(_t(spark, root), _out(spark, out_root), as_of)


def kit_buildable_stock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return kits.kit_buildable_stock(t.api_boms, t.product_export, t.api_products)


def brand_stock_summary(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return demand.brand_stock_summary(t.product_export, t.sales_lines, as_of)


def supplier_lead_time(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return orders.supplier_lead_time(t.purchase_lines, t.product_export)


def backorder_allocation(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return allocation.backorder_allocation(t.api_sales_orders, t.api_products, t.api_purchase_orders, as_of)


def bought_together(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    t = _t(spark, root)
    return baskets.bought_together(t.sales_lines, t.api_boms, min_orders)


def demand_forecast(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return forecast.demand_forecast(_t(spark, root).sales_lines, as_of)


def promotion_effect(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return earnings.promotion_effect(t.product_export, t.sales_lines, as_of)


def realised_margin(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return earnings.realised_margin(t.sales_lines, t.product_export)


def stock_ageing(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return ageing.stock_ageing(t.product_export, t.purchase_lines, as_of)
