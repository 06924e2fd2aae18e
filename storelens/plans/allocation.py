"""Sharing stock and incoming orders among waiting customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import as_of_date
from storelens.plans.backorders import stock_by_code
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from storelens.sources.api import flatten_purchase_order_lines, flatten_sales_order_lines, open_order_lines

# Quantities are added as decimals, so that a line is short only if supply truly ran out.
EXACT = "decimal(28,6)"


def _running_demand(lines: DataFrame) -> DataFrame:
    """``upto``: the quantity owed on a code up to and including each line, oldest order first.

    Days are totalled first and the lines of a day counted on from there, so no task
    walks through all lines of a code that many customers wait for.
    """
    days = lines.groupBy("code", "day").agg(F.sum("owed").alias("day_owed"))
    earlier = Window.partitionBy("code").orderBy("day")
    days = days.select("code", "day", (F.sum("day_owed").over(earlier) - F.col("day_owed")).alias("before_day"))
    within = Window.partitionBy("code", "day").orderBy("created_date", "line_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = lines.withColumn("in_day", F.sum("owed").over(within))
    return counted.join(days, ["code", "day"]).withColumn("upto", F.col("before_day") + F.col("in_day"))


def _incoming_by_day(api_purchase_orders: DataFrame, policy: Policy) -> DataFrame:
    """Per code, the arrival days of open purchase orders with the quantity arrived by then."""
    days = flatten_purchase_order_lines(api_purchase_orders).where(
        (F.col("status") == policy.approved_status) & F.col("fully_received_date").isNull()
        & F.col("po_eta").isNotNull() & F.col("code").isNotNull() & (F.col("qty") > 0)
    ).groupBy("code", F.to_date("po_eta").alias("arrives")).agg(F.sum(F.col("qty").cast(EXACT)).alias("qty"))
    arrived = F.sum("qty").over(Window.partitionBy("code").orderBy("arrives"))
    return days.withColumn("arrived", arrived).groupBy("code").agg(
        F.array_sort(F.collect_list(F.struct("arrives", "arrived"))).alias("arrivals"), F.max("arrived").alias("incoming")
    )


def backorder_allocation(api_sales_orders: DataFrame, api_products: DataFrame, api_purchase_orders: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each waiting line gets from free stock and from dated purchase orders, and when.

    Lines and supply of a code are laid along one scale of quantity: a line takes the
    stretch between the demand before it and its own end, stock covers the scale's
    beginning, and purchase orders follow by arrival.  A line is ready some days after
    the arrival that covers its end.
    """
    lines = open_order_lines(api_sales_orders, policy).where(
        F.col("stage").isin(*policy.waiting_stages) & (F.col("code") != policy.misc_code)
    ).select(
        "line_id", "order_id", "reference", "company", "code", "so_eta", "bo_qty", "created_date",
        F.coalesce(F.unix_date(F.to_date("created_date")), F.lit(-1_000_000)).alias("day"), F.col("bo_qty").cast(EXACT).alias("owed"),
    )
    held = flatten_sales_order_lines(api_sales_orders).where(
        F.col("dispatched_date").isNull() & (F.col("holding_qty") > 0)
    ).groupBy("code").agg(F.sum("holding_qty").alias("held"))
    zero = F.lit(0).cast(EXACT)
    free = (F.coalesce("soh", F.lit(0.0)) - F.coalesce("held", F.lit(0.0))).cast(EXACT)
    stock = stock_by_code(api_products).join(held, "code", "left").select("code", F.greatest(free, zero).alias("free"))
    shared = _running_demand(lines).join(stock, "code", "left").join(
        _incoming_by_day(api_purchase_orders, policy), "code", "left"
    ).withColumns({"free": F.coalesce("free", zero), "incoming": F.coalesce("incoming", zero)})

    def covered(limit: Column) -> Column:
        """How much of the line's stretch lies below ``limit``."""
        return F.least("upto", limit) - F.least(F.col("upto") - F.col("owed"), limit)

    from_stock, supplied = covered(F.col("free")), covered(F.col("free") + F.col("incoming"))
    last = F.element_at(F.filter("arrivals", lambda a: a["arrived"] + F.col("free") >= F.col("upto")), 1)["arrives"]
    ready = F.when(F.col("upto") <= F.col("free"), as_of_date(as_of)).when(
        F.col("upto") <= F.col("free") + F.col("incoming"), F.date_add(last, policy.customer_eta_buffer_days)
    )
    return shared.select(
        "line_id", "order_id", "reference", "company", "code", "so_eta", "bo_qty",
        from_stock.cast("double").alias("from_stock"), (supplied - from_stock).cast("double").alias("from_incoming"),
        (F.col("owed") - supplied).cast("double").alias("short"), ready.alias("ready_on"),
    )
