"""Backorder exception reports.

Open sales-order lines are flattened once, matched once to open purchase
orders on the cleaned PO reference typed by staff, and each exception report
is then a filter of that one matched table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import (
    PO_KEY_CHARS, as_of_date, calendar_days, clean_key, not_equal_keep_null, shift_date,
)
from storelens.operators.relational import join_on_clean_key
from storelens.plans.suppliers import feed_availability
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from storelens.sources.api import (
    incoming_stock, open_order_lines, open_purchase_orders, product_option_stock,
)

WAITING_COLUMNS = (
    "line_id", "order_id", "reference", "company", "stage", "so_eta", "code", "name", "bo_qty", "po_text",
)


def waiting_lines(api_sales_orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open lines in the Backorder or the two Awaiting Supplier stages."""
    return open_order_lines(api_sales_orders, policy).where(
        F.col("stage").isin(*policy.waiting_stages)
    ).select(*WAITING_COLUMNS)


def matched_lines(waiting: DataFrame, open_pos: DataFrame) -> DataFrame:
    """Waiting lines left-joined to open POs on the cleaned reference.

    A line repeats once per open PO with the same cleaned reference; null and
    empty keys never match.
    """
    pos = open_pos.select(
        "po_id", F.col("reference").alias("po_reference"), "po_key",
        F.col("stage").alias("po_stage"), "po_eta",
    )
    return join_on_clean_key(waiting, pos, clean_key("po_text", PO_KEY_CHARS), F.col("po_key")).drop("po_key")


def _matched(api_sales_orders, api_purchase_orders, policy):
    return matched_lines(waiting_lines(api_sales_orders, policy), open_purchase_orders(api_purchase_orders, policy))


def stock_by_code(api_products: DataFrame) -> DataFrame:
    """Available stock and stock on hand per option code of public products."""
    return product_option_stock(api_products).where(F.col("code").isNotNull()).groupBy("code").agg(
        F.sum("stock_available").alias("available"), F.sum("stock_on_hand").alias("soh")
    )


@dataclass(frozen=True)
class BackorderInputs:
    """The flattened inputs every exception report is a filter of.

    ``matched`` is the waiting lines joined to open POs; ``stock`` is stock per
    code; ``incoming`` is open PO quantity per code.
    """

    matched: DataFrame
    stock: DataFrame
    incoming: DataFrame

    @property
    def waiting(self) -> DataFrame:
        return self.matched.select(*WAITING_COLUMNS).distinct()

    def checkpointed(self) -> "BackorderInputs":
        """The same inputs cut from their lineage, written once to the shared folder."""
        return BackorderInputs(self.matched.checkpoint(), self.stock.checkpoint(), self.incoming.checkpoint())


def backorder_inputs(api_sales_orders: DataFrame, api_purchase_orders: DataFrame, api_products: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> BackorderInputs:
    return BackorderInputs(
        _matched(api_sales_orders, api_purchase_orders, policy),
        stock_by_code(api_products),
        incoming_stock(api_purchase_orders, policy),
    )


def awaiting_with_eta_from(m: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    promise = shift_date("po_eta", policy.customer_eta_buffer_days, "dd/MM/yyyy")
    return m.where(F.col("stage").isin(*policy.awaiting_stages) & F.col("po_eta").isNotNull()).select(
        "line_id", "reference", "stage", "so_eta", "code", "bo_qty", "po_reference", "po_stage",
        "po_eta", promise.alias("customer_eta"),
    )


def awaiting_with_eta(api_sales_orders: DataFrame, api_purchase_orders: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Awaiting lines whose PO has an ETA, with the date to promise the customer."""
    return awaiting_with_eta_from(_matched(api_sales_orders, api_purchase_orders, policy), policy)


def awaiting_without_eta_from(m: DataFrame) -> DataFrame:
    return m.where(F.col("po_eta").isNull()).select(
        "line_id", "reference", "stage", "so_eta", "code", "bo_qty", "po_text", "po_reference",
    )


def awaiting_without_eta(api_sales_orders: DataFrame, api_purchase_orders: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Waiting lines with no open PO, or whose PO has no ETA."""
    return awaiting_without_eta_from(_matched(api_sales_orders, api_purchase_orders, policy))


def uncovered_backorders_from(waiting: DataFrame, stock: DataFrame, incoming: DataFrame,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    lines = waiting.where(
        not_equal_keep_null("stage", policy.awaiting_po_pending) & (F.col("code") != policy.misc_code)
    )
    df = lines.join(stock.select("code", "available"), "code", "inner").join(incoming, "code", "left")
    df = df.withColumn("incoming", F.coalesce(F.col("incoming"), F.lit(0.0)))
    df = df.withColumn("to_order", -(F.col("available") + F.col("incoming")))
    return df.where(F.col("to_order") > 0).select(
        "line_id", "reference", "stage", "code", "bo_qty", "available", "incoming", "to_order",
    )


def uncovered_backorders(api_sales_orders: DataFrame, api_purchase_orders: DataFrame,
                         api_products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Waiting lines short even after incoming stock, with the per-code shortfall.

    Lines already marked "PO Pending" are on their way to a PO and are left
    out; so are products unknown to the product pages.
    """
    return uncovered_backorders_from(
        waiting_lines(api_sales_orders, policy), stock_by_code(api_products),
        incoming_stock(api_purchase_orders, policy), policy,
    )


def overdue_sales_orders_from(waiting: DataFrame, as_of: dt.datetime) -> DataFrame:
    today = as_of_date(as_of)
    return waiting.where(F.col("so_eta").isNotNull() & (F.to_date("so_eta") < today)).select(
        "line_id", "reference", "company", "stage", "so_eta", "code", "bo_qty",
        calendar_days("so_eta", today).alias("days_overdue"),
    )


def overdue_sales_orders(api_sales_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Waiting lines whose promised delivery date has passed."""
    return overdue_sales_orders_from(waiting_lines(api_sales_orders, policy), as_of)


def backorders_with_stock_from(waiting: DataFrame, stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    lines = waiting.where(F.col("code") != policy.misc_code)
    return lines.join(stock.select("code", "soh"), "code", "inner").where(F.col("soh") > 0).select(
        "line_id", "reference", "stage", "code", "bo_qty", "soh",
    )


def backorders_with_stock(api_sales_orders: DataFrame, api_products: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Waiting lines whose product now has stock on hand."""
    return backorders_with_stock_from(waiting_lines(api_sales_orders, policy), stock_by_code(api_products), policy)


def overdue_purchase_orders_from(m: DataFrame, as_of: dt.datetime) -> DataFrame:
    return m.where(F.to_date("po_eta") < as_of_date(as_of)).select(
        "line_id", "reference", "stage", "so_eta", "code", "bo_qty", "po_reference", "po_eta",
        calendar_days("so_eta", "po_eta").alias("days"),
    )


def overdue_purchase_orders(api_sales_orders: DataFrame, api_purchase_orders: DataFrame,
                            as_of: dt.datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Waiting lines whose PO should have arrived already.

    ``days`` is PO ETA minus customer ETA, the gap the business tracks.
    """
    return overdue_purchase_orders_from(_matched(api_sales_orders, api_purchase_orders, policy), as_of)


def late_promises_from(m: DataFrame) -> DataFrame:
    return m.where(F.to_date("po_eta") > F.to_date("so_eta")).select(
        "line_id", "order_id", "reference", "stage", "so_eta", "code", "bo_qty", "po_id",
        "po_reference", "po_eta",
        calendar_days("so_eta", "po_eta").alias("days_late"),
    )


def late_promises(api_sales_orders: DataFrame, api_purchase_orders: DataFrame,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Waiting lines whose PO arrives after the date promised to the customer."""
    return late_promises_from(_matched(api_sales_orders, api_purchase_orders, policy))


def backorder_report_from(m: DataFrame) -> DataFrame:
    return m.select(
        "line_id", "order_id", "reference", "stage", "code", "bo_qty", "so_eta", "po_reference",
        "po_stage", "po_eta",
    )


def backorder_report(api_sales_orders: DataFrame, api_purchase_orders: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every waiting line with its matched open PO (null when none)."""
    return backorder_report_from(_matched(api_sales_orders, api_purchase_orders, policy))


def backorder_exception_reports(inputs: BackorderInputs, as_of: dt.datetime = DEFAULT_AS_OF,
                                policy: Policy = DEFAULT_POLICY) -> dict[str, tuple[DataFrame, tuple]]:
    """The seven exception reports of one backorder run, with their sort keys."""
    m = inputs.matched
    waiting = inputs.waiting
    by_eta = ("so_eta", "line_id")
    by_code = ("code", "line_id")
    return {
        "awaiting_with_eta": (awaiting_with_eta_from(m, policy), by_eta),
        "awaiting_without_eta": (awaiting_without_eta_from(m), by_eta),
        "uncovered_backorders": (uncovered_backorders_from(waiting, inputs.stock, inputs.incoming, policy), by_code),
        "overdue_sales_orders": (overdue_sales_orders_from(waiting, as_of), by_eta),
        "backorders_with_stock": (backorders_with_stock_from(waiting, inputs.stock, policy), by_code),
        "overdue_purchase_orders": (overdue_purchase_orders_from(m, as_of), by_eta),
        "late_promises": (late_promises_from(m), by_eta),
    }


def uncovered_backorders_supplier_stock(api_sales_orders: DataFrame, api_purchase_orders: DataFrame,
                                        api_products: DataFrame, product_export: DataFrame,
                                        supplier_feed_rows: DataFrame, ref_lookups: DataFrame,
                                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Uncovered backorders that the supplier's feed says it can ship today."""
    short = uncovered_backorders(api_sales_orders, api_purchase_orders, api_products, policy)
    feeds = feed_availability(product_export, supplier_feed_rows, ref_lookups, policy).where(
        F.col("supplier_in_stock")
    ).select("code", F.col("in_stock_quantity").alias("feed_quantity"))
    suppliers = product_export.select("code", "supplier")
    return short.join(feeds, "code", "inner").join(suppliers, "code", "left").select(
        "line_id", "reference", "code", "bo_qty", "to_order", "supplier", "feed_quantity",
    )
