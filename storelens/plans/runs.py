"""Report runs: compute a report, write it dated, and write its side reports.

Each ``run_*`` function writes its main report under ``<out_root>/<name>``
for the date of ``as_of`` and returns the written rows (read back from the
files), so what a caller sees is exactly what was written.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.plans import backorders, catalog, competitors, kits, orders, pricing, replenishment, suppliers, transfers
from storelens.operators.relational import changed_rows
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from storelens.sources import pages
from storelens.sources.files import read_report, try_read, write_partitioned, write_report
from storelens.sources.tables import Tables


logger = logging.getLogger(__name__)


def _day(as_of: dt.datetime) -> dt.date:
    return as_of.date()


def _write(df: DataFrame, out_root: str, name: str, as_of: dt.datetime, order=()) -> DataFrame:
    write_report(df, out_root, name, _day(as_of), order)
    return read_report(df.sparkSession, out_root, name, _day(as_of))


def run_overstock_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    df = replenishment.overstock_report(t.product_export, t.sales_lines, t.purchase_lines, t.ref_lookups, as_of, policy)
    return _write(df, out_root, "overstock_report", as_of, replenishment.OVERSTOCK_ORDER)


def run_reorder_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    df = replenishment.reorder_report(t.product_export, t.sales_lines, t.purchase_lines, t.ref_lookups, as_of, policy)
    return _write(df, out_root, "reorder_report", as_of, replenishment.REORDER_ORDER)


def run_transfer_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    """Both directions in one report, plus one report per direction."""
    exclusions = pages.exclusion_codes(t.web_pages).checkpoint()
    df = transfers.transfer_report(t.product_export, t.sales_lines, t.api_stock, exclusions, as_of, policy)
    written = _write(df, out_root, "transfer_report", as_of, transfers.TRANSFER_ORDER)
    for direction in ("to_main", "to_satellite"):
        part = written.where(F.col("direction") == direction).drop("direction")
        write_report(part, out_root, f"transfer_{direction}", _day(as_of), transfers.TRANSFER_ORDER[1:])
    return written


def run_backorder_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    """Flattens the three API page sets once, then writes all exception reports."""
    inputs = backorders.backorder_inputs(t.api_sales_orders, t.api_purchase_orders, t.api_products, policy).checkpointed()
    for name, (df, order) in backorders.backorder_exception_reports(inputs, as_of, policy).items():
        write_report(df, out_root, name, _day(as_of), order)
    return _write(backorders.backorder_report_from(inputs.matched), out_root, "backorder_report", as_of,
                  ("so_eta", "line_id"))


def run_market_position_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    df = competitors.market_position_report(t.product_export, t.web_pages, as_of, None, policy)
    return _write(df, out_root, "market_position_report", as_of, ("brand", "code"))


def run_kit_pricing_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY,
                           skip_kits=()):
    """Regular and special kit prices, inactive components and promo check.

    The kits are priced from their components once; the priced components
    are checkpointed and all five reports are derived from them.
    """
    day = _day(as_of)
    components = kits.kit_components(t.api_boms, t.product_export, as_of, policy).checkpoint()
    totals = kits.kit_totals_from(components, as_of, skip_kits, policy)
    write_report(kits.regular_pricing_from(totals), out_root, "kit_regular_pricing", day, ("kit_code",))
    write_report(kits.special_pricing_from(totals), out_root, "kit_special_pricing", day, ("kit_code",))
    write_report(kits.inactive_components_from(components), out_root, "kit_inactive_components", day,
                 ("kit_code", "component_id"))
    write_report(kits.kit_promo_check_from(components, t.product_export, skip_kits), out_root, "kit_promo_check",
                 day, ("kit_code",))
    return _write(kits.pricing_report_from(totals), out_root, "kit_pricing_report", as_of, ("pricing", "kit_code"))


def run_daily_product_check(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(pricing.daily_product_check(t.product_export, as_of, policy), out_root, "daily_product_check",
                  as_of, ("code",))


def run_wholesale_price_list(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(pricing.wholesale_price_list(t.product_export), out_root, "wholesale_price_list", as_of,
                  ("brand", "code"))


def run_listing_backlog(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(catalog.listing_backlog(t.product_export, t.ref_lookups, policy), out_root, "listing_backlog",
                  as_of, ("priority", "brand", "code"))


def run_on_hold_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(orders.on_hold_report(t.api_sales_orders, t.ref_lookups), out_root, "on_hold_report", as_of,
                  orders.ON_HOLD_ORDER)


def run_supplier_stock_update(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    """Supplier stock report, and the update file the catalog import accepts."""
    stock = suppliers.supplier_stock(t.product_export, t.supplier_feed_rows, t.ref_lookups, policy).checkpoint()
    write_report(stock, out_root, "supplier_stock", _day(as_of), ("supplier", "code"))
    updates = changed_rows(stock, "old_message", "new_message", null_as="").select(
        "code", "supplier", "old_message", "new_message"
    ).distinct()
    written = _write(updates, out_root, "stock_message_updates", as_of, ("code",))
    write_report(written.select("code", F.col("new_message").alias("stock_status_out")), out_root,
                 "stock_message_import", _day(as_of), ("code",), fmt="csv")
    return written


def run_unpaid_orders_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    df = orders.unpaid_orders_report(t.order_list, t.sales_lines, t.ref_lookups)
    written = _write(df, out_root, "unpaid_orders_report", as_of, ("segment", "created", "ref"))
    for segment in ("wholesale", "other"):
        write_report(written.where(F.col("segment") == segment).drop("segment"), out_root,
                     f"unpaid_{segment}", _day(as_of), ("created", "ref"))
    return written


def run_brand_stock_report(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY,
                           brand: str = "gortrilo"):
    return _write(suppliers.brand_stock_report(t.ref_lookups, t.product_export, brand), out_root,
                  f"brand_stock_report_{brand}", as_of, ("sku",))


def run_recently_received(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(orders.recently_received(t.purchase_lines, t.product_export, as_of), out_root,
                  "recently_received", as_of, orders.RECENTLY_RECEIVED_ORDER)


def run_pending_action_lines(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(orders.pending_action_lines(t.api_sales_orders, policy), out_root, "pending_action_lines",
                  as_of, ("reference", "line_id"))


def run_watch_list_price_check(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(competitors.watch_list_price_check(t.product_export, t.ref_lookups, t.web_pages, as_of, policy),
                  out_root, "watch_list_price_check", as_of, ("code", "block_no"))


def run_second_rival_watch_list(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    df = competitors.second_rival_watch_list(t.product_export, t.second_rival_watch, t.second_rival_pages, as_of, policy)
    return _write(df, out_root, "second_rival_watch_list", as_of, ("code", "url", "block_no"))


def run_rival_catalog_compare(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(competitors.rival_catalog_compare(t.product_export, t.web_pages, as_of, policy), out_root,
                  "rival_catalog_compare", as_of, ("brand", "code"))


def run_campaign_sku_compare(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    return _write(competitors.campaign_sku_compare(t.product_export, t.web_pages, as_of, policy), out_root,
                  "campaign_sku_compare", as_of, ("code", "url"))


def run_page_extraction_errors(t: Tables, out_root: str, as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY):
    """Extracted page fields and, beside them, the pages to fetch again."""
    fields = pages.product_page_fields(t.web_pages).checkpoint()
    write_report(fields, out_root, "product_page_fields", _day(as_of), ("url",))
    errors = fields.where(F.col("error").isNotNull()).select("url", "kind", "error")
    return _write(errors, out_root, "page_extraction_errors", as_of, ("url",))


# The nine reports of the daily run, in the order they run.
DAILY_REPORTS: tuple[tuple[str, Callable], ...] = (
    ("overstock_report", run_overstock_report),
    ("reorder_report", run_reorder_report),
    ("transfer_report", run_transfer_report),
    ("backorder_report", run_backorder_report),
    ("market_position_report", run_market_position_report),
    ("kit_pricing_report", run_kit_pricing_report),
    ("daily_product_check", run_daily_product_check),
    ("wholesale_price_list", run_wholesale_price_list),
    ("listing_backlog", run_listing_backlog),
)

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("rows", T.LongType()),
])


def daily_report_run(t: Tables, out_root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     policy: Policy = DEFAULT_POLICY, reports=DAILY_REPORTS) -> DataFrame:
    """Runs the daily reports in order; a rerun skips reports already complete.

    A report is complete once its row count is recorded in the run log
    (``<out_root>/_run_log``), which happens only after its files were
    committed.  A failing report is logged with no row count, leaves no new
    files for the date, and does not stop the reports after it.
    """
    spark = t.spark
    day = _day(as_of)
    log_path = f"{out_root.rstrip('/')}/_run_log"
    log = try_read(spark, log_path)
    done = {}
    if log is not None:
        done = {
            r["report"]: r["rows"]
            for r in log.where((F.col("report_date") == F.lit(day)) & F.col("rows").isNotNull()).collect()
        }
    results = []
    for name, run in reports:
        if name in done:
            results.append(Row(report=name, report_date=day, rows=done[name]))
            continue
        try:
            rows = run(t, out_root, as_of, policy).count()
        except Exception:
            # The report is retried on the next run; the others go on.
            logger.exception("report %s for %s failed", name, day)
            results.append(Row(report=name, report_date=day, rows=None))
            continue
        entry = spark.createDataFrame([Row(report=name, report_date=day, rows=rows)], RUN_LOG_SCHEMA)
        write_partitioned(entry, log_path, ["report_date", "report"], balance=False)
        results.append(Row(report=name, report_date=day, rows=rows))
    return spark.createDataFrame(results, RUN_LOG_SCHEMA)
