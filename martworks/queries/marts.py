"""Full and incremental builds of the order facts and customer metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martworks.models import marts
from martworks.models.profiles import deduplicate_profiles
from martworks.models.staging import (
    stg_customer_snapshot_source,
    stg_customers,
    stg_orders,
)
from martworks.plans.customers import update_customer_figures
from martworks.plans.facts import (
    backfill_months,
    get_order_partitioning,
    compute_monthly_drift,
    get_fact_table,
    load_new_facts,
    repair_names,
)
from martworks.queries.shared_sql import (
    CUSTOMERS,
    EXTRACTED_PROFILES,
    FACT_COLUMNS,
    FACTS,
    LIFETIME_METRICS,
    LATEST_DELIVERY_FIRST,
    RUNS,
    VALID_ORDERS,
    month,
)
from martworks.queries.trial import (
    MID_YEAR,
    RUN_CUTOFFS,
    collect_run_snapshots,
    build_and_read_model,
    create_trial_warehouse,
)
from martworks.sources.landing import filter_as_of, split_into_deliveries
from martworks.sources.raw import read_raw
from martworks.warehouse.writes import upsert


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``marts.fct_orders``: cleaned orders enriched with customer names."""
    return build_and_read_model(spark, data_dir, "fct_orders")


FCT_ORDERS_SQL = f"SELECT {FACT_COLUMNS} FROM {FACTS}"


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``marts.dim_customers``: lifetime order count, spend, and first and last order timestamps."""
    return build_and_read_model(spark, data_dir, "dim_customers")


DIM_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.full_name, c.email, c.status, figures.*
FROM {CUSTOMERS} c,
    LATERAL (SELECT {LIFETIME_METRICS} FROM {VALID_ORDERS} o WHERE o.customer_id = c.customer_id) figures
"""


def fct_orders_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Load rows past the high-water mark at each cutoff and in one final run, then return the fact table."""
    return _run_incremental_loads(
        spark, data_dir, cutoffs, "fct_orders_incremental", None
    )


def fct_orders_lookback(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
    look_back: timedelta = timedelta(days=7),
) -> DataFrame:
    """Load facts incrementally with a lookback window to capture high-water mark ties and late-arriving rows."""
    return _run_incremental_loads(
        spark, data_dir, cutoffs, "fct_orders_lookback", look_back
    )


def _run_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime],
    name: str,
    look_back: timedelta | None,
) -> DataFrame:
    warehouse = create_trial_warehouse(spark)
    raw_orders = read_raw(spark, data_dir, "raw_orders")
    customers = stg_customers(read_raw(spark, data_dir, "raw_customers"))
    for cutoff in (*cutoffs, None):
        orders = stg_orders(filter_as_of(raw_orders, cutoff))
        table = load_new_facts(
            warehouse,
            orders,
            customers,
            name=name,
            look_back=look_back,
            run_id=f"until {cutoff}",
        )
    return table.frozen()


_THREE_RUNS = f"""
WITH first AS (FROM {FACTS} WHERE loaded_at <= TIMESTAMP '2025-01-01'),
second_batch AS (
    FROM {FACTS} WHERE loaded_at <= TIMESTAMP '2025-07-01'
        AND (NOT EXISTS (FROM first) OR {{is_taken}} (SELECT max(ordered_at) FROM first))),
second AS (FROM first ANTI JOIN second_batch USING (order_id) UNION ALL FROM second_batch),
third_batch AS (FROM {FACTS} WHERE NOT EXISTS (FROM second) OR {{is_taken}} (SELECT max(ordered_at) FROM second))
SELECT {FACT_COLUMNS} FROM (FROM second ANTI JOIN third_batch USING (order_id) UNION ALL FROM third_batch)
"""
FCT_ORDERS_INCREMENTAL_SQL = _THREE_RUNS.format(is_taken="ordered_at >")
FCT_ORDERS_LOOKBACK_SQL = _THREE_RUNS.format(is_taken="ordered_at + INTERVAL 7 DAY >=")


def incremental_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incremental fact table with a full rebuild and report the drift for each month that differs."""
    orders = stg_orders(read_raw(spark, data_dir, "raw_orders"))
    customers = stg_customers(read_raw(spark, data_dir, "raw_customers"))
    return compute_monthly_drift(
        fct_orders_incremental(spark, data_dir), orders, customers
    )


INCREMENTAL_FACT_DRIFT_SQL = f"""
WITH stored AS ({FCT_ORDERS_INCREMENTAL_SQL}), rebuilt AS ({FCT_ORDERS_SQL})
SELECT {month('ordered_at')} AS order_month, count(*) FILTER (sign < 0) AS missing_rows,
    count(*) FILTER (sign > 0) AS surplus_rows, coalesce(sum(sign * amount_dollars), 0)::DECIMAL(18,2) AS drift_dollars
FROM (
    SELECT *, -1 AS sign FROM (FROM rebuilt EXCEPT ALL FROM stored)
    UNION ALL SELECT *, 1 FROM (FROM stored EXCEPT ALL FROM rebuilt))
GROUP BY 1
"""


def delete_insert_orders(
    spark: SparkSession, data_dir: str, stored_at: datetime = MID_YEAR
) -> DataFrame:
    """Write the raw orders loaded by ``stored_at``, upsert later ones on ``order_id``, and return the table."""
    warehouse = create_trial_warehouse(spark)
    table = warehouse.table(
        "upserted_orders", partitioning=get_order_partitioning(warehouse)
    )
    initial_batch, incremental_batch = split_into_deliveries(
        read_raw(spark, data_dir, "raw_orders"), [stored_at]
    )
    table.replace(initial_batch)
    upsert(table, incremental_batch, "order_id")
    return table.frozen()


DELETE_INSERT_ORDERS_SQL = """
SELECT * FROM raw_orders
QUALIFY loaded_at > TIMESTAMP '2025-07-01' OR order_id IS NULL
    OR max(loaded_at) OVER (PARTITION BY order_id) <= TIMESTAMP '2025-07-01'
"""


def backfill_fact_months(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = (date(2025, 5, 1), date(2025, 6, 1)),
    stored_at: datetime = MID_YEAR,
) -> DataFrame:
    """Write month-partitioned facts as of ``stored_at``, then backfill ``months`` to include late-arriving orders."""
    table = get_fact_table(create_trial_warehouse(spark), "fct_orders_by_month")
    raw_orders = read_raw(spark, data_dir, "raw_orders")
    customers = stg_customers(read_raw(spark, data_dir, "raw_customers"))
    table.replace(
        marts.fct_orders(stg_orders(filter_as_of(raw_orders, stored_at)), customers)
    )
    backfill_months(table, stg_orders(raw_orders), customers, months)
    return table.frozen(with_partition=True)


BACKFILL_FACT_MONTHS_SQL = f"""
SELECT {FACT_COLUMNS}, {month('ordered_at')} AS order_month FROM {FACTS}
WHERE loaded_at <= TIMESTAMP '2025-07-01' OR order_month IN (DATE '2025-05-01', DATE '2025-06-01')
"""


def repair_fact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts with customer names from the first extract, update them from the latest, and return the changes."""
    warehouse = create_trial_warehouse(spark)
    table_name = "fct_orders_named"
    extracts = read_raw(spark, data_dir, "raw_customer_snapshot")
    first_extract = extracts.where(
        col("extracted_at") == extracts.select(F.min("extracted_at")).scalar()
    )
    initial_profiles, latest_profiles = (
        deduplicate_profiles(stg_customer_snapshot_source(df))
        for df in (first_extract, extracts)
    )
    get_fact_table(warehouse, table_name).replace(
        marts.fct_orders(
            stg_orders(read_raw(spark, data_dir, "raw_orders")), initial_profiles
        )
    )
    return repair_names(warehouse, table_name, latest_profiles)


REPAIR_FACT_NAMES_SQL = f"""
WITH oldest AS (FROM {EXTRACTED_PROFILES} WHERE extracted_at = (SELECT min(extracted_at) FROM raw_customer_snapshot)),
newest AS (FROM {EXTRACTED_PROFILES} WHERE extracted_at = (SELECT max(extracted_at) FROM raw_customer_snapshot))
SELECT order_id, customer_id, ordered_at, oldest.full_name AS old_name, newest.full_name AS new_name
FROM {VALID_ORDERS} JOIN newest USING (customer_id) LEFT JOIN oldest USING (customer_id)
WHERE old_name IS DISTINCT FROM new_name
"""


def dim_customers_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Return the stored customer lifetime metrics after each run, counting only each order's latest loaded record."""
    batches = split_into_deliveries(read_raw(spark, data_dir, "raw_orders"), cutoffs)
    return collect_run_snapshots(
        create_trial_warehouse(spark), update_customer_figures, batches
    )


DIM_CUSTOMERS_INCREMENTAL_SQL = f"""
SELECT run_no, customer_id, {LIFETIME_METRICS}
FROM (
    FROM {VALID_ORDERS} JOIN {RUNS} ON loaded_at <= cutoff
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY {LATEST_DELIVERY_FIRST}) = 1)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""
