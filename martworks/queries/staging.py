"""Queries for the staging views and related transformations."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martworks.functions import money
from martworks.operators.filters import limit_recent
from martworks.plans.build import build_models, read_model
from martworks.queries.shared_sql import (
    CUSTOMERS,
    VALID_ORDERS,
    dollars_sql,
    total_dollars,
)
from martworks.queries.trial import (
    MID_YEAR,
    TODAY,
    build_and_read_model,
    create_trial_warehouse,
)
from martworks.sources.landing import split_into_deliveries
from martworks.sources.raw import read_raw


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the staging view of customers with a non-null ID, including their full names."""
    return build_and_read_model(spark, data_dir, "stg_customers")


STG_CUSTOMERS_SQL = f"SELECT customer_id, first_name, last_name, full_name, email, created_at, status FROM {CUSTOMERS}"


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the staging view of orders with a non-null ID and valid status, with amounts in dollars."""
    return build_and_read_model(spark, data_dir, "stg_orders")


STG_ORDERS_SQL = f"SELECT order_id, customer_id, product_id, amount_dollars, status, ordered_at FROM {VALID_ORDERS}"


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the staging view of active products, priced in dollars."""
    return build_and_read_model(spark, data_dir, "stg_products")


STG_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, {dollars_sql('price_cents')} AS price_dollars, is_active
FROM raw_products WHERE product_id IS NOT NULL AND is_active
"""


def stg_product2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the staging view that normalizes mixed dollar and cent prices to dollars."""
    return build_and_read_model(spark, data_dir, "stg_product2")


STG_PRODUCT2_SQL = f"""
SELECT product_id, product_name, category,
    {dollars_sql('price::BIGINT * if(is_dollar, 100, 1)')} AS price_dollars, is_active
FROM raw_products2 WHERE product_id IS NOT NULL AND is_active
"""


def stg_customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the staging view of profile changes with a non-null customer ID and update timestamp."""
    return build_and_read_model(spark, data_dir, "stg_customer_profile_history")


STG_CUSTOMER_PROFILE_HISTORY_SQL = """
SELECT customer_id, full_name, email, status, updated_at FROM raw_customer_profile_history
WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
"""


def stg_customer_snapshot_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the staging view of valid profiles in the latest extract."""
    return build_and_read_model(spark, data_dir, "stg_customer_snapshot_source")


STG_CUSTOMER_SNAPSHOT_SOURCE_SQL = """
SELECT * EXCLUDE (extracted_at) FROM raw_customer_snapshot
QUALIFY extracted_at = max(extracted_at) OVER () AND customer_id IS NOT NULL AND updated_at IS NOT NULL
"""


def publish_live_view(
    spark: SparkSession, data_dir: str, published_at: datetime = MID_YEAR
) -> DataFrame:
    """Create the orders view, append later orders to its source table, and return the view's totals by status."""
    warehouse = create_trial_warehouse(spark)
    raw_orders = warehouse.table("raw_orders")
    initial_df, incremental_df = split_into_deliveries(
        read_raw(spark, data_dir, "raw_orders"), [published_at]
    )
    raw_orders.replace(initial_df)
    build_models(warehouse, ["stg_orders"])
    raw_orders.append(incremental_df)
    return (
        read_model(warehouse, "stg_orders")
        .groupBy("status")
        .agg(
            count("*").alias("order_rows"),
            money.sum_dollars("amount_dollars").alias("total_dollars"),
            F.max("ordered_at").alias("newest_at"),
        )
    )


PUBLISH_LIVE_VIEW_SQL = f"""
SELECT status, count(*) AS order_rows, {total_dollars()} AS total_dollars, max(ordered_at) AS newest_at
FROM {VALID_ORDERS} GROUP BY status
"""


def limit_recent_orders(
    spark: SparkSession,
    data_dir: str,
    target: str = "dev",
    today: date = TODAY,
    days: int = 100,
    column: str = "ordered_at",
) -> DataFrame:
    """Return raw orders from the last ``days`` days for the dev target, or all orders for other targets."""
    return limit_recent(
        read_raw(spark, data_dir, "raw_orders"), column, days, target, today
    )


LIMIT_RECENT_ORDERS_SQL = (
    "SELECT * FROM raw_orders WHERE ordered_at >= TIMESTAMP '2025-09-23'"
)


def cents_to_dollars(
    spark: SparkSession, data_dir: str, precisions: tuple[int, ...] = (0, 1, 2, 4)
) -> DataFrame:
    """Return each distinct order amount with its row count and its dollar value at each precision."""
    amounts_df = (
        read_raw(spark, data_dir, "raw_orders")
        .groupBy("amount_cents")
        .agg(count("*").alias("order_rows"))
    )
    return amounts_df.withColumns(
        {
            f"dollars_{scale}": money.cents_to_dollars("amount_cents", scale)
            for scale in precisions
        }
    )


CENTS_TO_DOLLARS_SQL = f"""
SELECT amount_cents, order_rows, round(exact, 0)::DECIMAL(18,0) AS dollars_0,
    round(exact, 1)::DECIMAL(18,1) AS dollars_1, exact AS dollars_2, exact::DECIMAL(18,4) AS dollars_4
FROM (SELECT amount_cents, count(*) AS order_rows, {dollars_sql('amount_cents')} AS exact FROM raw_orders GROUP BY 1)
"""
