"""Backorder alerts raised once per waiting line as saved order pages arrive.

Saved pages of an order can arrive in any order and more than once.  A streaming
aggregate keeps the newest version of each order (latest fetch, then highest
page); copies are reduced within each task before they are shuffled.  The waiting
lines of the orders that a micro-batch touched are compared with the alerts held
for them: a newly waiting line gives a ``raise``, one whose fields changed an
``update``, and one that stopped waiting a ``retract``.  An older or repeated
version changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.backorders import waiting_lines
from storelens.policy import DEFAULT_POLICY, Policy
from storelens.session import checkpoint_root
from storelens.sources.api import latest_saved_orders
from storelens.sources.schemas import API_SALES_ORDERS
from storelens.streaming.sales import read_file_stream
from storelens.streaming.sink import ChangelogSink, run_to_completion

LINE = ("order_id", "line_id")
FIELDS = ("reference", "stage", "so_eta", "code", "bo_qty")
ALERT_COLUMNS = ("line_id", "order_id", *FIELDS)
ALERTS = ("line_id long, order_id long, reference string, stage string, so_eta timestamp_ntz, code string, "
          "bo_qty double")
#: Order columns that no alert shows; the state does without them.
UNUSED = ("firstName", "lastName", "company", "internalComments")


def newest_versions(pages: DataFrame) -> DataFrame:
    """The newest saved version of each order; dispatched ones without their lines."""
    lines = F.when(F.col("dispatchedDate").isNull(), F.col("lineItems"))
    unused = {name: F.lit(None).cast("string") for name in UNUSED}
    return latest_saved_orders(pages.withColumns({"lineItems": lines, **unused}))


def alert_events(waiting: DataFrame, held: DataFrame) -> DataFrame:
    """What changed between the alerts ``held`` and the lines now ``waiting``, with the kind of ``event``."""
    now = waiting.dropDuplicates(LINE).select(*LINE, F.struct(*FIELDS).alias("now"))
    both = now.join(held.select(*LINE, F.struct(*FIELDS).alias("held")), list(LINE), "full")
    event = F.when(F.col("held").isNull(), "raise").when(F.col("now").isNull(), "retract").otherwise("update")
    return both.where(~F.col("now").eqNullSafe(F.col("held"))).select(
        *LINE, event.alias("event"), F.coalesce("now", "held").alias("line")
    ).select(*LINE, "line.*", "event")


class AlertSink(ChangelogSink):
    """Takes the newest versions of the orders of a micro-batch and stores the events they cause."""

    def __init__(self, path: str, policy: Policy = DEFAULT_POLICY, compact_every: int = 20):
        super().__init__(path, LINE, compact_every, keep=F.col("event") != "retract")
        self.policy = policy

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        orders = batch.checkpoint()  # read twice, but the state is to be updated once
        held = self.read(batch.sparkSession, upto=batch_id - 1)
        if held is None:
            held = batch.sparkSession.createDataFrame([], ALERTS)
        touched = held.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        super().__call__(alert_events(waiting_lines(orders, self.policy), touched), batch_id)


def backorder_alert_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                           policy: Policy = DEFAULT_POLICY, file_pattern: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the alert stream over the saved pages that have arrived; returns current alerts."""
    pages = read_file_stream(spark, API_SALES_ORDERS, source, file_pattern, max_files_per_trigger)
    sink = AlertSink(output, policy)
    run_to_completion(
        newest_versions(pages).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(sink).queryName("backorder_alerts").trigger(availableNow=True).start()
    )
    alerts = sink.read(spark)
    return (spark.createDataFrame([], ALERTS) if alerts is None else alerts).select(*ALERT_COLUMNS)
