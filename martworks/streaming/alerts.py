"""Alerts for orders that stay pending too long."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from martworks.functions.times import day_of, literal
from martworks.models.orders import filter_valid_orders
from martworks.operators.keys import collect_key_stats
from martworks.streaming.runner import maintain
from martworks.warehouse import Table, by_batch
from martworks.warehouse.layers import AUDIT, STATE, Warehouse
from martworks.warehouse.writes import write_micro_batch


def alert_stuck_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    name: str = "stuck_orders",
    patience: timedelta = timedelta(days=7),
) -> Table:
    """Append one alert per order that is not completed or cancelled within ``patience`` of its first pending event.

    The raw stream must be ordered by ``loaded_at``, which drives the high-water mark. Each batch advances it and
    checks the orders whose deadlines have since passed, even if they have no new event. The high-water mark is
    stored as the alerts table's stamp, so a replayed batch produces no duplicate alerts.

    A completion or cancellation can arrive any time before the pending event, so order history can never expire.
    It is stored in ``state.<name>_seen``: a batch reads only a small part of that table, whereas streaming state
    is reloaded in full.
    """
    events = filter_valid_orders(orders).select(
        "order_id", "status", "loaded_at", day_of("loaded_at").alias("loaded_on")
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        events_table = warehouse.table(f"{name}_seen", STATE, by_batch(batch_no))
        alerts_table = warehouse.table(name, AUDIT, by_batch(batch_no))
        write_micro_batch(events_table, batch_df, batch_no, "order_id")
        high_water_mark = alerts_table.stamp()
        start = (
            datetime.fromisoformat(high_water_mark)
            if high_water_mark
            else datetime.min + patience
        )
        end = max(start, batch_df.agg(F.max("loaded_at")).first()[0] or start)
        if end > start or not high_water_mark:
            timed_out_orders = _find_timed_out_orders(
                events_table.read(), start, end, patience
            )
            write_micro_batch(
                alerts_table,
                timed_out_orders,
                batch_no,
                "order_id",
                stamp=end.isoformat(),
            )

    return maintain(warehouse.table(name, AUDIT, by_batch(0)), events, process_batch)


def _find_timed_out_orders(
    events: DataFrame, start: datetime, end: datetime, patience: timedelta
) -> DataFrame:
    """Return the orders whose deadline falls in ``[start, end)`` and that were still pending at that deadline."""

    def is_due_in_window(column: str) -> Column:
        return (col(column) >= literal(start - patience)) & (
            col(column) < literal(end - patience)
        )

    is_pending = col("status") == "pending"
    loaded_at = col("loaded_at")
    recent_events = events.where(col("loaded_on") >= day_of(literal(start - patience)))
    candidate_keys = collect_key_stats(
        recent_events.where(is_pending & is_due_in_window("loaded_at")), "order_id"
    )
    return (
        candidate_keys.narrow(events)
        .groupBy("order_id")
        .agg(
            F.min(when(is_pending, loaded_at)).alias("pending_since"),
            F.min(when(~is_pending, loaded_at)).alias("settled_at"),
        )
        .withColumn("due_at", col("pending_since") + patience)
        .where(
            is_due_in_window("pending_since")
            & (isnull("settled_at") | (col("settled_at") > col("due_at")))
        )
        .drop("settled_at")
    )
