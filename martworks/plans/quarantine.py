"""Split raw orders into a clean table that passes every order check and a quarantine table with rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from martworks.functions.columns import all_not_null
from martworks.functions.times import END_OF_TIME, literal
from martworks.models.staging import ORDER_STATUSES
from martworks.operators.checks import find_orphan_keys
from martworks.operators.sequences import build_sliced_window, position
from martworks.operators.skew import lookup_join
from martworks.session import materialize
from martworks.warehouse.layers import AUDIT, STAGING, Warehouse
from martworks.warehouse.writes import write_split


def with_rejection_reason(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's first rejection reason, or null for an order's latest valid row."""
    orphan_keys = materialize(
        find_orphan_keys(raw_orders, "customer_id", raw_customers, "customer_id")
    )
    flagged = lookup_join(
        raw_orders, orphan_keys.withColumn("is_stranger", lit(True)), "customer_id"
    )
    validation_error = (
        when(isnull("order_id"), "missing_id")
        .when(isnull("status") | ~col("status").isin(*ORDER_STATUSES), "bad_status")
        .when(
            ~all_not_null("customer_id", "product_id", "amount_cents", "ordered_at"),
            "missing_value",
        )
        .when(col("amount_cents") <= 0, "not_positive")
        .when(col("is_stranger"), "unknown_customer")
    )
    validated = flagged.select(*raw_orders.columns, validation_error.alias("defect"))
    # Orders loaded from CSV have no loaded_at column.
    time_columns = [
        name for name in ("loaded_at", "ordered_at") if name in raw_orders.columns
    ]
    newest_first = [literal(END_OF_TIME) - col(name) for name in time_columns]
    valid_first = [
        "defect",
        *newest_first,
        "status",
        "amount_cents",
        "customer_id",
        "product_id",
    ]
    window = build_sliced_window(validated, "order_id", valid_first, like=raw_orders)
    reason = coalesce("defect", when(col("place") > 1, "superseded"))
    return (
        window.annotate(place=position())
        .to_frame()
        .select(*raw_orders.columns, reason.alias("reason"))
    )


def quarantine_orders(
    warehouse: Warehouse, raw_orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Overwrite ``staging.clean_orders`` and ``audit.quarantined_orders`` in one pass; return the quarantined rows."""
    clean_table = warehouse.table("clean_orders", STAGING)
    quarantine_table = warehouse.table("quarantined_orders", AUDIT)
    validated = with_rejection_reason(raw_orders, raw_customers)
    clean_path, quarantine_path = write_split(
        validated, isnull("reason"), clean_table.new_folder()
    )
    clean_table.point_at(clean_path, raw_orders.schema)
    quarantine_table.point_at(quarantine_path, validated.schema)
    return quarantine_table.read()
