"""Mart models: the order fact table and customer dimensions, built from staging data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martworks.functions.columns import all_not_null, zero_fill
from martworks.functions.money import sum_dollars
from martworks.models.profiles import PROFILE_LOG
from martworks.operators.scd2 import build_scd2
from martworks.operators.skew import skew_safe_left_join, lookup_join

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "full_name",
    "amount_dollars",
    "status",
    "ordered_at",
)


def fct_orders(
    orders: DataFrame, customers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Add the customer name to each order, or null if unmatched. ``keep`` lists extra order columns to include.

    Rows are not deduplicated: a duplicate customer id fans out its orders, which the data quality checks detect.
    """
    order_columns = [name for name in FACT_COLUMNS if name != "full_name"]
    joined = skew_safe_left_join(
        orders.select(*order_columns, *keep),
        customers.select("customer_id", "full_name"),
        "customer_id",
    )
    return joined.select(*FACT_COLUMNS, *keep)


def compute_lifetime_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate order count, total spend and first and last order time per customer, across all order statuses."""
    return (
        orders.where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("total_orders"),
            sum_dollars("amount_dollars").alias("total_spent"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add lifetime metrics to each customer. Customers without orders get zero totals and null order timestamps."""
    profiles = customers.select("customer_id", "full_name", "email", "status")
    joined = lookup_join(profiles, compute_lifetime_metrics(orders), "customer_id")
    return joined.withColumns(
        {name: zero_fill(name) for name in ("total_orders", "total_spent")}
    )


def dim_customer_profile_scd2(profile_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name, email and status, with validity intervals."""
    return build_scd2(profile_log, PROFILE_LOG)
