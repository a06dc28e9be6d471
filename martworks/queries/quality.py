"""Individual data quality checks that return their violations, plus audit and reconciliation reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martworks.models import suite
from martworks.models.marts import fct_orders
from martworks.models.staging import (
    CUSTOMER_STATUSES,
    ORDER_STATUSES,
    stg_customers,
    stg_orders,
)
from martworks.models.suite import POSITIVE_AMOUNTS, SOURCE_CHECKS
from martworks.operators.checks import (
    NotNull,
    Unique,
    find_null_values,
    orphans,
    find_unaccepted_values,
)
from martworks.plans import quarantine
from martworks.queries.shared_sql import (
    CUSTOMER_IDS,
    FACTS,
    IS_VALID,
    VALID_ORDERS,
    month,
    total_dollars,
)
from martworks.queries.staging import STG_PRODUCT2_SQL, STG_PRODUCTS_SQL
from martworks.queries.trial import union_with_labels, create_trial_warehouse
from martworks.reports import deliveries, reconciliation
from martworks.sources.raw import read_raw

FRESHNESS_TIMES = (
    datetime(2026, 1, 1),
    datetime(2026, 1, 5),
    datetime(2026, 1, 20),
    datetime(2026, 3, 1),
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders with nulls in required columns, one row per null value."""
    required_columns = [
        check.column
        for check in SOURCE_CHECKS
        if check.table == "raw_orders" and isinstance(check, NotNull)
    ]
    return find_null_values(read_raw(spark, data_dir, "raw_orders"), required_columns)


CHECK_NOT_NULL_SQL = """
SELECT 'order_id' AS column_name, * FROM raw_orders WHERE order_id IS NULL
UNION ALL SELECT 'customer_id', * FROM raw_orders WHERE customer_id IS NULL
UNION ALL SELECT 'amount_cents', * FROM raw_orders WHERE amount_cents IS NULL
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the raw sources with their row counts."""
    read_table = partial(read_raw, spark, data_dir)
    unique_checks = [check for check in SOURCE_CHECKS if isinstance(check, Unique)]
    return union_with_labels(
        "table_name",
        {
            check.table: check.violations(read_table).toDF("key_value", "row_count")
            for check in unique_checks
        },
    )


CHECK_UNIQUE_SQL = """
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_id FROM raw_orders
    UNION ALL SELECT 'raw_products', product_id FROM raw_products
    UNION ALL SELECT 'raw_products2', product_id FROM raw_products2)
GROUP BY ALL HAVING count(key_value) > 1
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid customer and order statuses with their row counts."""
    accepted_statuses = {
        "raw_customers": CUSTOMER_STATUSES,
        "raw_orders": ORDER_STATUSES,
    }
    violations = {
        name: find_unaccepted_values(
            read_raw(spark, data_dir, name), "status", accepted_statuses[name]
        )
        for name in accepted_statuses
    }
    return union_with_labels("table_name", violations).withColumnRenamed(
        "status", "bad_value"
    )


CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'raw_customers' AS table_name, status AS bad_value, count(*) AS row_count
FROM raw_customers WHERE status NOT IN ('active', 'inactive') GROUP BY status
UNION ALL
SELECT 'raw_orders', status, count(*)
FROM raw_orders WHERE status NOT IN ('pending', 'completed', 'cancelled') GROUP BY status
"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders that reference a nonexistent customer."""
    read_table = partial(read_raw, spark, data_dir)
    return orphans(
        stg_orders(read_table("raw_orders")),
        "customer_id",
        stg_customers(read_table("raw_customers")),
        "customer_id",
    )


CHECK_RELATIONSHIPS_SQL = f"""
SELECT order_id, customer_id, product_id, amount_dollars, status, ordered_at
FROM {VALID_ORDERS} WHERE customer_id IS NOT NULL AND customer_id NOT IN {CUSTOMER_IDS}
"""


def check_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose amount is zero or negative."""
    read_table = partial(read_raw, spark, data_dir)
    violations_df = stg_orders(read_table("raw_orders")).where(
        POSITIVE_AMOUNTS.broken()
    )
    facts_df = fct_orders(violations_df, stg_customers(read_table("raw_customers")))
    return facts_df.select("order_id", "amount_dollars")


CHECK_POSITIVE_AMOUNTS_SQL = (
    f"SELECT order_id, amount_dollars FROM {FACTS} WHERE amount_cents <= 0"
)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = FRESHNESS_TIMES
) -> DataFrame:
    """Check customer and order source freshness against warning and error thresholds at each ``as_of`` time."""
    return suite.check_source_freshness(partial(read_raw, spark, data_dir), as_of)


SOURCE_FRESHNESS_SQL = """
SELECT source_name, as_of, newest_at, date_diff('microsecond', newest_at, as_of) / 1e6 AS age_seconds,
    CASE WHEN age_seconds <= warn_days * 86400 THEN 'pass' WHEN age_seconds <= error_days * 86400 THEN 'warn'
        ELSE 'error' END AS status
FROM (
    SELECT *, unnest(['2026-01-01', '2026-01-05', '2026-01-20', '2026-03-01'])::TIMESTAMP AS as_of
    FROM (
        SELECT 'raw_customers', max(created_at), 7, 30 FROM raw_customers
        UNION ALL SELECT 'raw_orders', max(ordered_at), 1, 7 FROM raw_orders
    ) sources (source_name, newest_at, warn_days, error_days))
"""


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and high-water mark of each raw table."""
    return reconciliation.audit_tables(partial(read_raw, spark, data_dir))


TABLE_AUDIT_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS row_count, max(created_at) AS high_water_mark FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*), max(ordered_at) FROM raw_orders
UNION ALL SELECT 'raw_products', count(*), NULL FROM raw_products
UNION ALL SELECT 'raw_products2', count(*), NULL FROM raw_products2
UNION ALL SELECT 'raw_customer_profile_history', count(*), max(updated_at) FROM raw_customer_profile_history
UNION ALL SELECT 'raw_customer_snapshot', count(*), max(updated_at) FROM raw_customer_snapshot
"""


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and quarantined orders separately, and return the quarantined rows with their rejection reason."""
    read_table = partial(read_raw, spark, data_dir)
    return quarantine.quarantine_orders(
        create_trial_warehouse(spark),
        read_table("raw_orders"),
        read_table("raw_customers"),
    )


QUARANTINE_ORDERS_SQL = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'missing_id'
        WHEN ({IS_VALID}) IS NOT TRUE THEN 'bad_status'
        WHEN customer_id IS NULL OR product_id IS NULL OR amount_cents IS NULL OR ordered_at IS NULL
            THEN 'missing_value'
        WHEN amount_cents <= 0 THEN 'not_positive'
        WHEN customer_id NOT IN {CUSTOMER_IDS} THEN 'unknown_customer' END AS reason
    FROM raw_orders)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT * REPLACE ('superseded' AS reason) FROM (FROM judged WHERE reason IS NULL)
QUALIFY 1 < row_number() OVER (
    PARTITION BY order_id ORDER BY loaded_at DESC, ordered_at DESC, status, amount_cents, customer_id, product_id)
"""


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order counts and amounts across the raw, staging and fact layers."""
    read_table = partial(read_raw, spark, data_dir)
    return reconciliation.reconcile_order_totals(
        read_table("raw_orders"), read_table("raw_customers")
    )


RECONCILE_ORDER_TOTALS_SQL = f"""
SELECT {month('ordered_at')} AS order_month,
    count(*) FILTER (stage = 'raw') AS raw_rows, {total_dollars(where="stage = 'raw'")} AS raw_dollars,
    count(*) FILTER (stage = 'staged') AS staged_rows, {total_dollars(where="stage = 'staged'")} AS staged_dollars,
    count(*) FILTER (stage = 'fact') AS fact_rows, {total_dollars(where="stage = 'fact'")} AS fact_dollars,
    count(*) FILTER (stage = 'orphan') AS orphan_rows, {total_dollars(where="stage = 'orphan'")} AS orphan_dollars
FROM (
    SELECT 'raw' AS stage, ordered_at, amount_cents FROM raw_orders
    UNION ALL SELECT 'staged', ordered_at, amount_cents FROM {VALID_ORDERS}
    UNION ALL SELECT 'fact', ordered_at, amount_cents FROM {FACTS}
    UNION ALL SELECT 'orphan', ordered_at, amount_cents FROM {VALID_ORDERS} ANTI JOIN raw_customers USING (customer_id))
GROUP BY 1
"""


def reconcile_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two price lists, flagging missing products and price mismatches."""
    read_table = partial(read_raw, spark, data_dir)
    return reconciliation.reconcile_price_lists(
        read_table("raw_products"), read_table("raw_products2")
    )


RECONCILE_PRICE_LISTS_SQL = f"""
SELECT product_id, min(price_dollars) FILTER (list = 1) AS first_dollars,
    min(price_dollars) FILTER (list = 2) AS second_dollars,
    CASE WHEN max(list) = 1 THEN 'only_first' WHEN min(list) = 2 THEN 'only_second'
        WHEN first_dollars = second_dollars THEN 'equal'
        WHEN abs(first_dollars - second_dollars) < 1 THEN 'rounding' ELSE 'different' END AS verdict
FROM (SELECT 1 AS list, * FROM ({STG_PRODUCTS_SQL}) UNION ALL SELECT 2, * FROM ({STG_PRODUCT2_SQL}))
WHERE price_dollars IS NOT NULL GROUP BY product_id
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order arrival delays, to help choose a safe lookback window for incremental loads."""
    return deliveries.arrival_delays(read_raw(spark, data_dir, "raw_orders"))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {month('loaded_at')} AS load_month, count(*) AS order_rows, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 86400) AS over_day_rows, count(*) FILTER (delay > 604800) AS over_week_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT *, floor(date_diff('microsecond', ordered_at, loaded_at) / 1e6)::BIGINT AS delay FROM raw_orders)
WHERE delay IS NOT NULL GROUP BY 1
"""


def incremental_missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows that a daily high-water-mark load would silently skip."""
    return deliveries.missed_by_daily_load(read_raw(spark, data_dir, "raw_orders"))


INCREMENTAL_MISSED_ORDERS_SQL = f"""
SELECT order_id, status, amount_dollars, ordered_at, loaded_at,
    max(ordered_at) OVER (
        ORDER BY loaded_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS high_water_mark,
    CASE WHEN ordered_at IS NULL THEN 'no_time' WHEN ordered_at = high_water_mark THEN 'tie' ELSE 'late' END AS reason
FROM {VALID_ORDERS}
QUALIFY high_water_mark IS NOT NULL AND (ordered_at > high_water_mark) IS NOT TRUE
"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with unusually low or high order volume relative to the median of the previous four weeks."""
    return deliveries.volume_anomalies(read_raw(spark, data_dir, "raw_orders"))


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(ordered_at)::DATE, max(ordered_at)::DATE, INTERVAL 1 DAY))::DATE AS order_date
    FROM {VALID_ORDERS}),
counted AS (
    SELECT order_date, count(order_id) AS order_rows
    FROM days LEFT JOIN {VALID_ORDERS} ON ordered_at::DATE = order_date GROUP BY 1)
SELECT *, median(order_rows) OVER weeks AS usual_rows, if(order_rows < usual_rows, 'low', 'high') AS verdict
FROM counted WINDOW weeks AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER weeks = 28 AND usual_rows > 0 AND order_rows NOT BETWEEN usual_rows / 2 AND usual_rows * 2
"""
