"""Expected sales per item for the next 30 days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import MICROS_PER_DAY, as_of_literal, days_before
from storelens.policy import DEFAULT_AS_OF
from storelens.session import checkpoint_root

PERIOD_DAYS = 30
PERIODS = 6
# How much less each older period counts; 1 is the plain average of all six.
FADES = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5)


def _faded_mean(first: int, fade: float) -> Column:
    """The mean of six periods from ``first`` back, older ones counting less; at least 0."""
    weights = [fade ** k for k in range(PERIODS)]
    total = sum((F.col(f"p{first + k}") * F.lit(w / sum(weights)) for k, w in enumerate(weights)), F.lit(0.0))
    return F.greatest(total, F.lit(0.0))


def demand_forecast(sales_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Units each item should sell in the 30 days from ``as_of`` on.

    The forecast is a mean of the last six 30-day periods in which older periods count
    less.  How much less is learned from the sales themselves: the fade is chosen that
    would have forecast the latest period best from the six before it, over all items.
    """
    checkpoint_root(sales_lines.sparkSession)
    micros = F.timestamp_diff("MICROSECOND", F.col("created_date"), as_of_literal(as_of)) - F.lit(1)
    lines = sales_lines.where(
        F.col("item_code").isNotNull() & (F.col("created_date") < as_of_literal(as_of))
        & (F.col("created_date") >= days_before(as_of, PERIOD_DAYS * (PERIODS + 1)))
    ).select("item_code", "item_qty", F.floor(micros / F.lit(MICROS_PER_DAY * PERIOD_DAYS)).alias("period"))
    periods = lines.groupBy("item_code").agg(
        F.min("period").alias("latest"),
        *[F.coalesce(F.sum(F.when(F.col("period") == k, F.col("item_qty"))), F.lit(0.0)).alias(f"p{k}")
          for k in range(PERIODS + 1)],
    ).checkpoint()
    misses = periods.select(*[
        F.round(F.sum(F.abs(_faded_mean(1, fade) - F.col("p0"))), 3).alias(str(i)) for i, fade in enumerate(FADES)
    ]).first()
    best = min(range(len(FADES)), key=lambda i: (misses[i] or 0.0, i))
    return periods.where(F.col("latest") < PERIODS).select(
        "item_code", F.round(_faded_mean(0, FADES[best]), 6).alias("expected_units")
    )
