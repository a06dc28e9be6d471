"""Customer, product and order history: SCD Type 2 dimensions, snapshots and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martworks.functions.times import format_timestamp
from martworks.models import products, profiles
from martworks.models.staging import stg_customer_profile_history, stg_orders
from martworks.operators.scd2 import (
    audit_versions,
    annotate_change_log,
    number_versions,
    build_scd2,
)
from martworks.plans.history import (
    PROFILE_SNAPSHOT,
    merge_profile_changes,
    snapshot_extracts,
)
from martworks.queries.shared_sql import (
    EXTRACTED_PROFILES,
    LOG_WINDOW,
    PROFILE_LOG,
    PROFILE_VERSIONS,
    RUNS,
    VALID_ORDERS,
    VALID_TO_TEXT,
    dollars_sql,
    hash_sql,
)
from martworks.queries.trial import (
    RUN_CUTOFFS,
    TODAY,
    collect_run_snapshots,
    build_and_read_model,
    create_trial_warehouse,
)
from martworks.reports.deliveries import status_periods
from martworks.session import materialize, new_scratch_dir
from martworks.sources.landing import split_into_deliveries
from martworks.sources.raw import read_raw
from martworks.warehouse.layers import MARTS
from martworks.warehouse.writes import export_sorted


def _read_profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_customer_profile_history(
        read_raw(spark, data_dir, "raw_customer_profile_history")
    )


def _format_valid_to(versions: DataFrame) -> DataFrame:
    """Format the stored ``valid_to`` timestamp as a string for output, since pandas cannot represent year 9999."""
    return versions.withColumn("valid_to", format_timestamp("valid_to"))


def dim_customer_profile_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 profile dimension, with a validity interval and current flag for each version."""
    return _format_valid_to(
        build_and_read_model(spark, data_dir, "dim_customer_profile_scd2")
    )


_VERSION_COLUMNS = f"""customer_id, full_name, email, status, updated_at, change_hash,
    updated_at AS valid_from, {VALID_TO_TEXT} AS valid_to, next_at IS NULL AS is_current"""
DIM_CUSTOMER_PROFILE_SCD2_SQL = f"SELECT {_VERSION_COLUMNS} FROM {PROFILE_VERSIONS}"


def scd2_close_on_next_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile dimension with versions closed at the next log row, to compare with tables using that rule."""
    return _format_valid_to(
        build_scd2(
            _read_profile_log(spark, data_dir),
            profiles.PROFILE_LOG,
            close_on="next_row",
        )
    )


_CLOSED_ON_NEXT_ROW = f"""(
    SELECT *, lead(updated_at) OVER {LOG_WINDOW} AS next_at FROM {PROFILE_LOG}
    QUALIFY change_hash IS DISTINCT FROM lag(change_hash) OVER {LOG_WINDOW}
)"""
SCD2_CLOSE_ON_NEXT_ROW_SQL = f"SELECT {_VERSION_COLUMNS} FROM {_CLOSED_ON_NEXT_ROW}"


def scd2_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a validity gap or no current version when versions are closed at the next log row."""
    dimension = build_scd2(
        _read_profile_log(spark, data_dir), profiles.PROFILE_LOG, close_on="next_row"
    )
    versions = materialize(
        dimension.select("customer_id", "valid_from", "valid_to", "is_current")
    )
    audit = audit_versions(versions, profiles.PROFILE_LOG).withColumn(
        "has_current", col("current_versions") > 0
    )
    violations = audit.where((col("gaps") > 0) | ~col("has_current"))
    return violations.select(
        "customer_id", "versions", "gaps", "first_gap_at", "has_current"
    )


SCD2_GAP_AUDIT_SQL = f"""
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_gap) AS gaps,
    min(next_at) FILTER (is_gap) AS first_gap_at, bool_or(next_at IS NULL) AS has_current
FROM (SELECT *, next_at < lead(updated_at) OVER {LOG_WINDOW} AS is_gap FROM {_CLOSED_ON_NEXT_ROW})
GROUP BY customer_id HAVING gaps > 0 OR NOT has_current
"""


def profile_log_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each change log row with its hash, previous hash and next timestamp to explain change detection."""
    annotated_log = annotate_change_log(
        _read_profile_log(spark, data_dir), profiles.PROFILE_LOG
    )
    return annotated_log.select(
        "customer_id",
        "log_no",
        "updated_at",
        "change_hash",
        "previous_hash",
        "next_updated_at",
        "is_change",
    )


PROFILE_LOG_NEIGHBOURS_SQL = f"""
SELECT customer_id, row_number() OVER log AS log_no, updated_at, change_hash,
    lag(change_hash) OVER log AS previous_hash, lead(updated_at) OVER log AS next_updated_at,
    change_hash IS DISTINCT FROM previous_hash AS is_change
FROM {PROFILE_LOG} WINDOW log AS {LOG_WINDOW}
"""


def sort_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Number all profile versions by customer and ``valid_from``, and export them to globally sorted files."""
    columns = ["customer_id", "valid_from", "change_hash"]
    versions = materialize(
        build_scd2(_read_profile_log(spark, data_dir), profiles.PROFILE_LOG).select(
            *columns
        )
    )
    numbered_versions = number_versions(versions, profiles.PROFILE_LOG).select(
        "row_no", *columns
    )
    return export_sorted(
        numbered_versions,
        ["row_no"],
        folder or new_scratch_dir(spark, "sorted_history"),
    )


SORT_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id, updated_at, change_hash) AS row_no,
    customer_id, updated_at AS valid_from, change_hash
FROM {PROFILE_VERSIONS}
"""


def product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 product dimension, built from a change log with daily granularity."""
    versions = products.dim_product_scd2(
        read_raw(spark, data_dir, "raw_product_history")
    )
    return _format_valid_to(
        create_trial_warehouse(spark).table("dim_product_scd2", MARTS).replace(versions)
    )


PRODUCT_SCD2_SQL = f"""
WITH log AS (
    SELECT * EXCLUDE (effective_on), {hash_sql('product_name', 'category', 'price_cents', 'is_active')} AS change_hash,
        effective_on::TIMESTAMP AS valid_from
    FROM raw_product_history WHERE product_id IS NOT NULL AND effective_on IS NOT NULL),
changes AS (
    FROM log
    QUALIFY change_hash IS DISTINCT FROM
        lag(change_hash) OVER (PARTITION BY product_id ORDER BY valid_from, change_hash))
SELECT * EXCLUDE (next_at), {VALID_TO_TEXT} AS valid_to, next_at IS NULL AS is_current
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, change_hash) AS next_at
    FROM changes)
"""


def scd2_merge_late_changes(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Merge new and late-arriving changes into the profile dimension and return its state after each run."""
    batches = split_into_deliveries(
        read_raw(spark, data_dir, "raw_customer_profile_history"), cutoffs
    )
    return collect_run_snapshots(
        create_trial_warehouse(spark), merge_profile_changes, batches
    ).drop("updated_at", "is_current")


SCD2_MERGE_LATE_CHANGES_SQL = f"""
SELECT run_no, customer_id, full_name, email, status, change_hash, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY run_no, customer_id ORDER BY updated_at, change_hash) AS valid_to
FROM (
    FROM {PROFILE_LOG} JOIN {RUNS} ON loaded_at <= cutoff
    QUALIFY change_hash IS DISTINCT FROM
        lag(change_hash) OVER (PARTITION BY run_no, customer_id ORDER BY updated_at, change_hash))
"""


def customer_profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one snapshot per extract and return the profile history stored in the ``snapshots`` schema."""
    return snapshot_extracts(
        create_trial_warehouse(spark),
        read_raw(spark, data_dir, "raw_customer_snapshot"),
    ).frozen()


CUSTOMER_PROFILE_SNAPSHOT_SQL = f"""
SELECT customer_id, full_name, email, status, updated_at, {hash_sql('customer_id', 'extracted_at')} AS scd_id,
    extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM (
    FROM {EXTRACTED_PROFILES}
    QUALIFY [full_name, email, status] IS DISTINCT FROM
        lag([full_name, email, status]) OVER (PARTITION BY customer_id ORDER BY extracted_at))
"""


def snapshot_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot profiles with hard deletes: close a missing customer's version and open a new one if they reappear."""
    snapshot_config = replace(
        PROFILE_SNAPSHOT, name="customer_presence_snapshot", close_missing=True
    )
    extracts = read_raw(spark, data_dir, "raw_customer_snapshot")
    return snapshot_extracts(
        create_trial_warehouse(spark), extracts, snapshot_config
    ).frozen()


SNAPSHOT_WITH_DELETES_SQL = f"""
WITH runs AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT extracted_at) FROM raw_customer_snapshot)) AS extracted_at
    FROM raw_customer_snapshot GROUP BY customer_id),
states AS (
    SELECT *, if(updated_at IS NULL, NULL, [full_name, email, status]) AS state
    FROM runs LEFT JOIN {EXTRACTED_PROFILES} USING (customer_id, extracted_at))
SELECT customer_id, full_name, email, status, updated_at, {hash_sql('customer_id', 'extracted_at')} AS scd_id,
    extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY extracted_at))
QUALIFY state IS NOT NULL
"""


def snapshot_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full extracts to produce a change feed of customer inserts, updates and deletes."""
    return profiles.diff_consecutive_extracts(
        read_raw(spark, data_dir, "raw_customer_snapshot")
    )


SNAPSHOT_EXTRACT_DIFF_SQL = f"""
WITH extracts AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n FROM raw_customer_snapshot GROUP BY 1),
new AS (
    SELECT n, customer_id, [full_name, email, status] AS b
    FROM {EXTRACTED_PROFILES} JOIN extracts USING (extracted_at)),
old AS (SELECT n + 1 AS n, customer_id, b AS a FROM new)
SELECT extracted_at, customer_id,
    CASE WHEN a IS NULL THEN 'insert' WHEN b IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    coalesce(b, a)[1] AS full_name, coalesce(b, a)[2] AS email, coalesce(b, a)[3] AS status,
    CASE WHEN change_kind = 'update' THEN concat_ws(',',
        if(a[1] IS DISTINCT FROM b[1], 'full_name', NULL),
        if(a[2] IS DISTINCT FROM b[2], 'email', NULL),
        if(a[3] IS DISTINCT FROM b[3], 'status', NULL)) END AS changed_columns
FROM (SELECT n, customer_id, a, b FROM old FULL JOIN new USING (n, customer_id)) JOIN extracts USING (n)
WHERE a IS DISTINCT FROM b
"""


def snapshot_vs_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted profiles that do not match the change log as of the extract time."""
    return profiles.find_unlogged_profiles(
        read_raw(spark, data_dir, "raw_customer_snapshot"),
        _read_profile_log(spark, data_dir),
    )


SNAPSHOT_VS_CHANGE_LOG_SQL = f"""
SELECT extracted_at, customer_id, if(logged_at IS NULL, 'not_logged', 'differs') AS problem,
    logged_at, full_name, email, status
FROM (
    SELECT *, (
        SELECT max(h.updated_at) FROM raw_customer_profile_history h
        WHERE h.customer_id = e.customer_id AND h.updated_at <= e.extracted_at) AS logged_at
    FROM {EXTRACTED_PROFILES} e) e
WHERE NOT EXISTS (
    FROM raw_customer_profile_history h
    WHERE h.customer_id = e.customer_id AND h.updated_at = e.logged_at
        AND [h.full_name, h.email, h.status] IS NOT DISTINCT FROM [e.full_name, e.email, e.status])
"""


def orders_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's name, email and status as of the order time."""
    orders = stg_orders(read_raw(spark, data_dir, "raw_orders"))
    return profiles.with_profile_as_of(orders, _read_profile_log(spark, data_dir))


ORDERS_WITH_PROFILE_AS_OF_SQL = f"""
SELECT order_id, o.customer_id, ordered_at, amount_dollars, v.customer_id IS NOT NULL AS has_profile,
    full_name, email, v.status AS customer_status
FROM {VALID_ORDERS} o
LEFT JOIN (SELECT *, lead(updated_at, 1, 'infinity') OVER {LOG_WINDOW} AS next_at FROM {PROFILE_LOG}) v
    ON v.customer_id = o.customer_id AND v.updated_at <= ordered_at AND ordered_at < next_at
"""


def orders_with_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's amount with the product's list price as of the order date."""
    orders = stg_orders(read_raw(spark, data_dir, "raw_orders"))
    return products.with_list_price(
        orders, read_raw(spark, data_dir, "raw_product_history")
    )


ORDERS_WITH_LIST_PRICE_SQL = f"""
WITH listings AS (
    SELECT *, lead(effective_on, 1, 'infinity') OVER (
        PARTITION BY product_id ORDER BY effective_on, price_cents NULLS FIRST, is_active NULLS FIRST) AS next_on
    FROM raw_product_history WHERE effective_on IS NOT NULL)
SELECT order_id, o.product_id, ordered_at, amount_dollars, effective_on AS listed_on,
    {dollars_sql('price_cents')} AS list_dollars, is_active AS was_active,
    (amount_dollars - list_dollars)::DECIMAL(18,2) AS difference_dollars
FROM {VALID_ORDERS} o LEFT JOIN listings l
    ON l.product_id = o.product_id AND effective_on <= ordered_at::DATE AND ordered_at::DATE < next_on
"""


def customers_by_status_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = TODAY,
) -> DataFrame:
    """Count customers by account status at the start of each month."""
    return profiles.status_counts_by_month(
        _read_profile_log(spark, data_dir), first_month, last_month
    )


CUSTOMERS_BY_STATUS_MONTHLY_SQL = f"""
SELECT start::DATE AS month_start, status, count(*) AS customers
FROM (
    FROM {PROFILE_LOG}
    JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) months (start)
        ON updated_at <= start
    QUALIFY row_number() OVER (PARTITION BY start, customer_id ORDER BY updated_at DESC, change_hash DESC) = 1)
GROUP BY ALL
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's status intervals from its records across successive loads."""
    return status_periods(read_raw(spark, data_dir, "raw_orders"))


ORDER_STATUS_HISTORY_SQL = f"""
SELECT order_id, row_number() OVER periods AS period_no, status, lag(status) OVER periods AS previous_status,
    loaded_at AS valid_from, lead(loaded_at) OVER periods AS valid_to
FROM (
    FROM (SELECT order_id, loaded_at, min(status) AS status FROM {VALID_ORDERS} GROUP BY ALL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY loaded_at))
WINDOW periods AS (PARTITION BY order_id ORDER BY loaded_at)
"""
