"""Raw order filters and deduplication shared by reports and jobs. Amounts stay in cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from martworks.functions.columns import all_not_null
from martworks.models.staging import stg_orders
from martworks.operators.ranking import first_per_key


def filter_valid_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the rows that pass the staging filter, preserving the raw schema."""
    return raw_orders.where(stg_orders.accepts())


def filter_completed_sales(raw_orders: DataFrame) -> DataFrame:
    """Return the rows that count as revenue: completed orders with a non-null id and timestamp."""
    return raw_orders.where(
        all_not_null("order_id", "ordered_at") & (col("status") == "completed")
    )


def latest_delivery_ordering() -> list[Column]:
    """Return the sort order for deduplicating orders, latest first. Only exact duplicates can tie."""
    latest_first = [desc_nulls_last("loaded_at"), desc_nulls_last("ordered_at")]
    return latest_first + [
        asc_nulls_last(name)
        for name in ("status", "amount_cents", "customer_id", "product_id")
    ]


def get_latest_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the most recently loaded valid record for each order."""
    return first_per_key(
        filter_valid_orders(raw_orders), "order_id", latest_delivery_ordering()
    )
