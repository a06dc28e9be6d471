"""Customer analytics and identity resolution queries."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martworks.models import identity
from martworks.queries.shared_sql import (
    CUSTOMERS,
    SALES,
    VALID_ORDERS,
    month,
    total_dollars,
)
from martworks.queries.trial import TODAY
from martworks.reports import customers
from martworks.sources.raw import read_raw


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have never placed a valid order."""
    read_table = partial(read_raw, spark, data_dir)
    return customers.customers_without_orders(
        read_table("raw_customers"), read_table("raw_orders")
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
SELECT customer_id, full_name, email, status, created_at FROM {CUSTOMERS} ANTI JOIN {VALID_ORDERS} USING (customer_id)
"""


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime spend, with a cumulative share to show spend concentration."""
    read_table = partial(read_raw, spark, data_dir)
    return customers.rank_customers_by_spend(
        read_table("raw_customers"), read_table("raw_orders")
    )


CUSTOMER_SPEND_RANKING_SQL = f"""
SELECT customer_id, row_number() OVER ranking AS place, total_spent,
    (sum(total_spent) OVER ranking)::DECIMAL(18,2) AS running_spent,
    running_spent::DOUBLE / nullif(sum(total_spent) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT customer_id, {total_dollars()} AS total_spent
    FROM (SELECT DISTINCT customer_id FROM {CUSTOMERS}) LEFT JOIN {VALID_ORDERS} USING (customer_id) GROUP BY 1)
WINDOW ranking AS (ORDER BY total_spent DESC, customer_id)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return customers.cohort_retention(read_raw(spark, data_dir, "raw_orders"))


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, {month('min(ordered_at)')} AS cohort_month FROM {SALES} GROUP BY 1)
    WHERE customer_id IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, {month('ordered_at')})::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention, {total_dollars()} AS revenue_dollars
FROM {SALES} JOIN members USING (customer_id) GROUP BY 1, 2, 3
"""


def rfm_scores(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_raw(spark, data_dir, "raw_orders"), today)


RFM_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_rows) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent_dollars) - 1) // count(*) OVER ())::INT AS money_score
FROM (
    SELECT customer_id, (DATE '2026-01-01' - max(ordered_at)::DATE)::INT AS recency_days, count(*) AS order_rows,
        {total_dollars()} AS spent_dollars
    FROM {SALES} WHERE customer_id IS NOT NULL AND ordered_at < TIMESTAMP '2026-01-01' GROUP BY 1)
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared current or historical email addresses."""
    return identity.build_identity_groups(
        read_raw(spark, data_dir, "raw_customer_profile_history")
    )


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM raw_customer_profile_history WHERE customer_id IS NOT NULL),
links AS (
    SELECT a.customer_id, b.customer_id AS other FROM addresses a JOIN addresses b USING (address)
    WHERE address LIKE '%@%' AND address NOT LIKE 'unknown@%'),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION SELECT other, origin FROM reached JOIN links USING (customer_id))
SELECT customer_id, min(origin) AS group_id, count(DISTINCT origin) AS group_size FROM reached GROUP BY 1
"""


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts, even when names or emails differ, and merge their profiles."""
    read_table = partial(read_raw, spark, data_dir)
    return identity.find_duplicate_accounts(
        read_table("raw_customers"), read_table("raw_customer_profile_history")
    )
