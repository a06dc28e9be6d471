"""Reports on revenue and products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martworks.queries.shared_sql import (
    LATEST_ORDERS,
    LATEST_DELIVERY_FIRST,
    SALES,
    VALID_ORDERS,
    month,
    total_dollars,
)
from martworks.queries.trial import TODAY
from martworks.reports import revenue
from martworks.sources.raw import read_raw


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed-order revenue and buyers by month and category, with subtotals and a grand total."""
    return revenue.revenue_rollup(
        read_raw(spark, data_dir, "raw_orders"),
        read_raw(spark, data_dir, "raw_products"),
    )


REVENUE_ROLLUP_SQL = f"""
SELECT ['month_category', 'month', 'category', 'total'][grouping(order_month, category) + 1] AS grain,
    order_month, category, count(*) AS order_rows, count(DISTINCT customer_id) AS buyers,
    {total_dollars()} AS revenue_dollars
FROM (SELECT *, {month('ordered_at')} AS order_month FROM {SALES})
LEFT JOIN (SELECT product_id, min(category) AS category FROM raw_products GROUP BY 1) USING (product_id)
GROUP BY CUBE (order_month, category) HAVING count(*) > 0
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completed-order revenue with rolling 7-day, year-to-date and prior-year (same weekday) totals."""
    return revenue.daily_revenue_trend(read_raw(spark, data_dir, "raw_orders"))


DAILY_REVENUE_TREND_SQL = f"""
WITH daily AS (
    SELECT ordered_at::DATE AS order_date, count(*) AS order_rows, {total_dollars()} AS revenue_dollars
    FROM {SALES} GROUP BY 1)
SELECT *,
    (SELECT sum(revenue_dollars) FROM daily WHERE order_date BETWEEN d.order_date - 6 AND d.order_date
        )::DECIMAL(18,2) AS week_dollars,
    (SELECT sum(revenue_dollars) FROM daily WHERE order_date BETWEEN date_trunc('year', d.order_date) AND d.order_date
        )::DECIMAL(18,2) AS year_to_date_dollars,
    (SELECT revenue_dollars FROM daily WHERE order_date = d.order_date - 364) AS year_ago_dollars
FROM daily d
"""


def top_products_by_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` active products by revenue for each category and month."""
    orders_df = read_raw(spark, data_dir, "raw_orders")
    products_df = read_raw(spark, data_dir, "raw_products")
    return revenue.top_products(orders_df, products_df, count)


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT order_month, category,
    row_number() OVER (PARTITION BY order_month, category ORDER BY revenue_dollars DESC, product_id)::INT AS place,
    product_id, order_rows, revenue_dollars
FROM (
    SELECT {month('ordered_at')} AS order_month, product_id, count(*) AS order_rows,
        {total_dollars()} AS revenue_dollars
    FROM {SALES} GROUP BY 1, 2)
JOIN (SELECT product_id, min(category) AS category FROM raw_products WHERE is_active GROUP BY 1) USING (product_id)
QUALIFY place <= 10
"""


def next_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of products bought consecutively by the same customer, for cross-sell analysis."""
    return revenue.next_purchase_pairs(read_raw(spark, data_dir, "raw_orders"))


NEXT_PURCHASE_PAIRS_SQL = f"""
SELECT product_id, next_product_id, count(*) AS step_count, count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS step_share
FROM (
    SELECT *,
        lead(product_id) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id, product_id) AS next_product_id
    FROM (SELECT DISTINCT order_id, customer_id, product_id, ordered_at FROM {SALES})
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
WHERE next_product_id IS NOT NULL GROUP BY 1, 2
"""


def pending_backlog(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return counts and amounts by age band for orders whose latest record is still pending."""
    return revenue.pending_backlog(read_raw(spark, data_dir, "raw_orders"), today)


PENDING_BACKLOG_SQL = f"""
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age > 30 THEN 'older' WHEN age > 7 THEN 'month'
        WHEN age > 1 THEN 'week' ELSE 'day' END AS age_band,
    count(*) AS open_orders, count(DISTINCT customer_id) AS customers, {total_dollars()} AS open_dollars
FROM (SELECT *, DATE '2026-01-01' - ordered_at::DATE AS age FROM {LATEST_ORDERS})
WHERE status = 'pending' GROUP BY 1
"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as of each monthly close, with restatements from late, corrected and cancelled orders."""
    return revenue.revenue_restatements(read_raw(spark, data_dir, "raw_orders"))


REVENUE_RESTATEMENTS_SQL = f"""
WITH closes AS (
    SELECT close_month, lead(close_month) OVER (ORDER BY close_month) AS next_close
    FROM (SELECT DISTINCT {month('loaded_at')} AS close_month FROM raw_orders)),
books AS (
    SELECT close_month, next_close, order_id, {month('ordered_at')} AS order_month,
        coalesce(amount_cents, 0)::BIGINT AS cents
    FROM (
        FROM {VALID_ORDERS} JOIN closes ON {month('loaded_at')} <= close_month
        QUALIFY row_number() OVER (PARTITION BY close_month, order_id ORDER BY {LATEST_DELIVERY_FIRST}) = 1)
    WHERE status = 'completed' AND ordered_at IS NOT NULL)
SELECT close_month, order_month, count(*) FILTER (old_cents IS NULL) AS added_orders,
    count(*) FILTER (cents IS NULL) AS removed_orders, count(*) FILTER (cents <> old_cents) AS repriced_orders,
    count(cents) AS booked_orders, {total_dollars('cents')} AS revenue_dollars,
    {total_dollars('coalesce(cents, 0) - coalesce(old_cents, 0)')} AS change_dollars
FROM books FULL JOIN (
    SELECT next_close AS close_month, order_id, order_month, cents AS old_cents FROM books WHERE next_close IS NOT NULL
) USING (close_month, order_id, order_month)
GROUP BY 1, 2 HAVING added_orders + removed_orders + repriced_orders > 0
"""
