"""Each report's key identifies its rows: no key repeats, even on the odd
tables with repeated rows, repeated keys and repeated lookup entries."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from storelens import jobs

REPORT_KEYS = {
    'approx_item_order_reach': ('item_code',),
    'awaiting_with_eta': ('line_id', 'po_reference'),
    'awaiting_without_eta': ('line_id', 'po_reference'),
    'backorder_alert_stream': ('line_id',),
    'backorder_report': ('line_id', 'po_reference'),
    'backorders_with_stock': ('line_id',),
    'branch_availability': ('code',),
    'branch_sales': ('item_code',),
    'campaign_sku_compare': ('code', 'url'),
    'clearance_prices': ('code',),
    'daily_item_sales_stream': ('item_code', 'sale_date'),
    'daily_product_check': ('code',),
    'daily_report_run': ('report',),
    'described_products': ('code',),
    'discount_rate': ('item_code',),
    'exclusion_codes': ('code',),
    'flatten_purchase_order_lines': ('po_id', 'line_no'),
    'flatten_sales_order_lines': ('line_id',),
    'incoming_stock': ('code',),
    'ingest_order_list': ('ref',),
    'ingest_product_export': ('code',),
    'kit_component_lines': ('component_id',),
    'kit_components': ('component_id',),
    'kit_full_explosion': ('kit_code', 'leaf_code'),
    'kit_inactive_components': ('component_id',),
    'kit_pricing_report': ('kit_code',),
    'kit_promo_check': ('kit_code', 'comp_name_promo', 'comp_description_promo'),
    'kit_regular_pricing': ('kit_code',),
    'kit_special_pricing': ('kit_code',),
    'late_promises': ('line_id', 'po_id'),
    'listing_backlog': ('code',),
    'market_position_report': ('code',),
    'on_hold_report': ('line_id',),
    'open_order_lines': ('line_id',),
    'open_orders_upsert': ('id',),
    'open_purchase_orders': ('po_id',),
    'overdue_purchase_orders': ('line_id', 'po_reference'),
    'overdue_sales_orders': ('line_id',),
    'overstock_market_position': ('code',),
    'overstock_report': ('code',),
    'page_extraction_errors': ('url',),
    'pending_action_lines': ('order_id', 'line_id'),
    'priced_catalog': ('code',),
    'product_option_stock': ('product_id', 'option_id'),
    'product_page_blocks': ('url', 'block_no'),
    'product_page_fields': ('url',),
    'promotion_status': ('code',),
    'purchase_history': ('item_code',),
    'reorder_po_numbers': ('supplier_type', 'supplier'),
    'reorder_report': ('code',),
    'reorder_supplier_availability': ('code',),
    'replacement_cost': ('code',),
    'rival_catalog_compare': ('code',),
    'sales_branch_mix_stream': ('item_code',),
    'sales_trend': ('item_code',),
    'sales_velocity': ('item_code',),
    'sales_velocity_stream': ('item_code',),
    'shop_listing_rows': ('page_id', 'row_no'),
    'shop_price_list': ('site', 'product'),
    'stock_cover': ('code',),
    'stock_message_updates': ('code', 'new_message'),
    'stock_turn_by_brand': ('brand_key',),
    'supplier_feed_normalised': ('line_no',),
    'supplier_stock': ('code', 'line_no'),
    'supplier_stock_update': ('code', 'new_message'),
    'transfer_report': ('direction', 'code'),
    'transfer_to_main': ('code',),
    'transfer_to_satellite': ('code',),
    'uncovered_backorders': ('line_id',),
    'uncovered_backorders_supplier_stock': ('line_id',),
    'unpaid_orders_report': ('ref',),
    'unpaid_other': ('ref',),
    'unpaid_wholesale': ('ref',),
    'waiting_lines': ('line_id',),
    'watch_list_price_check': ('code', 'block_no'),
    'wholesale_price_list': ('code',),
}
REPORT_KEYS.update({
    "kit_buildable_stock": ("kit_code",),
    "brand_stock_summary": ("brand",),
    "supplier_lead_time": ("supplier",),
    "backorder_allocation": ("line_id",),
    "bought_together": ("item_a", "item_b"),
    "demand_forecast": ("item_code",),
    "promotion_effect": ("code",),
    "realised_margin": ("month", "brand_key"),
    "second_rival_watch_list": ("code", "url", "block_no"),
    "stock_ageing": ("code",),
})
# Jobs that write to storage are covered by their own tests.
WRITING = {"daily_report_run", "open_orders_upsert", "ingest_product_export", "ingest_order_list"}


@pytest.mark.parametrize("name", sorted(set(REPORT_KEYS) - WRITING))
def test_report_keys_do_not_repeat(spark, data_dir, name):
    keys = REPORT_KEYS[name]
    rows = getattr(jobs, name)(spark, os.path.join(data_dir, "odd")).select(*keys).collect()
    repeated = [k for k, n in Counter(tuple(r) for r in rows).items() if n > 1]
    assert not repeated, repeated[:5]
