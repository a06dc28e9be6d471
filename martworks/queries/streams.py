"""Queries that replay raw data in batches through streaming jobs, restarting from the checkpoint between batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martworks.models import marts
from martworks.models.staging import stg_customers
from martworks.queries.shared_sql import (
    CUSTOMER_IDS,
    CUSTOMER_NAMES,
    FACT_COLUMNS,
    LATEST_ORDERS,
    LIFETIME_METRICS,
    PROFILE_VERSIONS,
    VALID_ORDERS,
    total_dollars,
)
from martworks.queries.trial import RUN_CUTOFFS, create_trial_warehouse
from martworks.session import new_scratch_dir
from martworks.sources.landing import (
    split_into_deliveries,
    write_to_landing,
    read_landing_stream,
)
from martworks.sources.raw import read_raw
from martworks.streaming import alerts, orders, profiles, signups, totals
from martworks.warehouse import RevisedTable, Table

# Arrival timestamp column for each raw table.
ARRIVAL_COLUMNS = {
    "raw_orders": "loaded_at",
    "raw_customer_profile_history": "loaded_at",
    "raw_customers": "created_at",
}


def _replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Table | RevisedTable],
    *tables: str,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Land ``tables`` in batches, run ``job(warehouse, *streams)`` after each batch, and read its output table."""
    warehouse = create_trial_warehouse(spark)
    landing_dir = new_scratch_dir(spark, "landing")
    batches_per_table = [
        split_into_deliveries(
            read_raw(spark, data_dir, name), cutoffs, ARRIVAL_COLUMNS[name]
        )
        for name in tables
    ]
    for batches in zip(*batches_per_table):
        for name, batch_df in zip(tables, batches):
            write_to_landing(batch_df, f"{landing_dir}/{name}")
        output_table = job(
            warehouse,
            *[
                read_landing_stream(spark, f"{landing_dir}/{name}", name)
                for name in tables
            ],
        )
    return output_table.frozen()


def load_orders_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich and upsert orders as files land, and return the fact table with the latest record per order."""
    customers_df = stg_customers(read_raw(spark, data_dir, "raw_customers"))
    facts_df = _replay_deliveries(
        spark,
        data_dir,
        partial(orders.upsert_arriving_orders, customers=customers_df),
        "raw_orders",
    )
    return facts_df.select(*marts.FACT_COLUMNS)


LOAD_ORDERS_ON_ARRIVAL_SQL = f"""
SELECT {FACT_COLUMNS} FROM {LATEST_ORDERS} LEFT JOIN {CUSTOMER_NAMES} USING (customer_id)
"""


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, including records that the source resends in later batches."""
    return _replay_deliveries(
        spark, data_dir, orders.append_distinct_orders, "raw_orders"
    )


STREAM_DEDUP_ORDERS_SQL = (
    "SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_orders WHERE order_id IS NOT NULL"
)


def stream_signup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed within a week of signup, using a stream-stream join of customers and orders."""
    return _replay_deliveries(
        spark, data_dir, signups.append_signup_orders, "raw_customers", "raw_orders"
    )


STREAM_SIGNUP_ORDERS_SQL = f"""
SELECT customer_id, created_at, order_id, ordered_at, amount_dollars, o.status
FROM raw_customers JOIN {VALID_ORDERS} o USING (customer_id)
WHERE created_at <= ordered_at AND ordered_at < created_at + INTERVAL 7 DAY
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update order counts and revenue by day and status as files arrive, without dropping late data."""
    return _replay_deliveries(
        spark, data_dir, totals.update_daily_revenue, "raw_orders"
    )


STREAM_DAILY_REVENUE_SQL = f"""
SELECT ordered_at::DATE AS order_date, status, count(*) AS order_rows, {total_dollars()} AS total_dollars
FROM {VALID_ORDERS} WHERE ordered_at IS NOT NULL GROUP BY ALL
"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime order count, spend, and first and last order times from the order stream."""
    return _replay_deliveries(
        spark, data_dir, totals.update_customer_totals, "raw_orders"
    )


STREAM_CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, {LIFETIME_METRICS} FROM {VALID_ORDERS} WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the order stream by load date."""
    job = partial(
        totals.update_quality_counts,
        raw_customers=read_raw(spark, data_dir, "raw_customers"),
    )
    return _replay_deliveries(spark, data_dir, job, "raw_orders")


STREAM_QUALITY_COUNTS_SQL = f"""
SELECT loaded_at::DATE AS load_date, count(*) AS order_rows, count(*) - count(order_id) AS null_order_ids,
    count(*) - count(customer_id) AS null_customer_ids, count(*) - count(amount_cents) AS null_amounts,
    count(*) FILTER (status NOT IN ('pending', 'completed', 'cancelled')) AS bad_statuses,
    count(*) FILTER (amount_cents <= 0) AS not_positive,
    count(customer_id) FILTER (customer_id NOT IN {CUSTOMER_IDS}) AS unknown_customers
FROM raw_orders GROUP BY 1
"""


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for pending orders that are neither completed nor cancelled within seven days of arrival."""
    return _replay_deliveries(spark, data_dir, alerts.alert_stuck_orders, "raw_orders")


STREAM_STUCK_ORDERS_SQL = f"""
SELECT * FROM (
    SELECT order_id, min(loaded_at) AS pending_since, min(loaded_at) + INTERVAL 7 DAY AS due_at
    FROM {VALID_ORDERS} WHERE status = 'pending' GROUP BY order_id) p
WHERE due_at < (SELECT max(loaded_at) FROM {VALID_ORDERS})
    AND NOT EXISTS (FROM {VALID_ORDERS} o WHERE o.order_id = p.order_id AND status <> 'pending' AND loaded_at <= due_at)
"""


def stream_profile_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 profile dimension from change-log rows that arrive out of order."""
    versions_df = _replay_deliveries(
        spark,
        data_dir,
        profiles.update_profile_versions,
        "raw_customer_profile_history",
    )
    return versions_df.drop("updated_at")


STREAM_PROFILE_SCD2_SQL = f"""
SELECT customer_id, full_name, email, status, change_hash, updated_at AS valid_from, next_at AS valid_to,
    next_at IS NULL AS is_current
FROM {PROFILE_VERSIONS}
"""
