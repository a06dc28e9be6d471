"""Customer profile history, built from the change log and full snapshot extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from martworks.functions.columns import all_not_null
from martworks.functions.text import change_hash
from martworks.functions.times import month_of, to_naive_timestamp
from martworks.models.staging import stg_customer_snapshot_source
from martworks.operators.asof import as_of_join
from martworks.operators.ranking import first_per_key
from martworks.operators.scd2 import Scd2Spec
from martworks.operators.sequences import lead, build_sliced_window
from martworks.operators.skew import lookup_join
from martworks.operators.snapshots import diff_snapshots
from martworks.session import materialize

PROFILE_COLUMNS = ("full_name", "email", "status")
PROFILE_LOG = Scd2Spec("customer_id", PROFILE_COLUMNS, "updated_at")


def clean_profile_extracts(raw_extracts: DataFrame) -> DataFrame:
    """Stage the extracts and keep the most recently updated row per extract and customer."""
    staged = stg_customer_snapshot_source(raw_extracts, keep=["extracted_at"])
    return deduplicate_profiles(staged, "extracted_at")


def deduplicate_profiles(staged: DataFrame, *partition_columns: str) -> DataFrame:
    """Keep the first row per customer and partition, ordered by update time, name, email and status descending."""
    ordering = [desc_nulls_last(name) for name in ("updated_at", *PROFILE_COLUMNS)]
    return first_per_key(staged, [*partition_columns, "customer_id"], ordering)


def diff_consecutive_extracts(raw_extracts: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive extracts, comparing all pairs in one join."""
    extract_times = materialize(raw_extracts.select("extracted_at").distinct())
    next_times = (
        build_sliced_window(extract_times, [], ["extracted_at"])
        .annotate(next_at=lead("extracted_at"))
        .to_frame()
    )
    profiles = clean_profile_extracts(raw_extracts)
    previous = lookup_join(
        profiles, next_times.where(all_not_null("next_at")), "extracted_at", "inner"
    )
    previous = previous.withColumn("extracted_at", col("next_at"))
    return diff_snapshots(
        previous, profiles, ["extracted_at", "customer_id"], PROFILE_COLUMNS
    )


def find_unlogged_profiles(
    raw_extracts: DataFrame, profile_log: DataFrame
) -> DataFrame:
    """Return extracted profiles that match no change log record in effect at extraction time."""
    profile = struct(*PROFILE_COLUMNS).alias("profile")
    extracted_profiles = as_of_join(
        materialize(
            clean_profile_extracts(raw_extracts).select(
                "extracted_at", "customer_id", profile
            )
        ),
        profile_log,
        "customer_id",
        time="extracted_at",
        log_time="updated_at",
        values=["updated_at"],
    ).withColumn("logged_at", col("state.updated_at"))
    logged_profiles = profile_log.select(
        "customer_id", col("updated_at").alias("logged_at"), profile
    ).distinct()
    mismatch_type = when(isnull("logged_at"), "not_logged").otherwise("differs")
    unmatched = extracted_profiles.join(
        logged_profiles, logged_profiles.columns, "left_anti"
    )
    return unmatched.select(
        "extracted_at",
        "customer_id",
        mismatch_type.alias("problem"),
        "logged_at",
        "profile.*",
    )


def with_profile_as_of(orders: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Add the customer's name, email and status as of the order time to each staged order."""
    joined = as_of_join(
        orders.select("order_id", "customer_id", "ordered_at", "amount_dollars"),
        profile_log,
        "customer_id",
        time="ordered_at",
        log_time="updated_at",
        values=PROFILE_COLUMNS,
        tie_breakers=[change_hash(PROFILE_COLUMNS)],
    )
    return joined.withColumns(
        {
            "has_profile": isnotnull("state"),
            "full_name": col("state.full_name"),
            "email": col("state.email"),
            "customer_status": col("state.status"),
        }
    ).drop("state")


def status_counts_by_month(
    profile_log: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers by status at the start of each month in the range.

    The log is first deduplicated to each customer's latest state per month, so a window partition has at most
    one row per month regardless of log size. Identical intervals are aggregated before being exploded into months.
    """
    update_month = month_of("updated_at")
    boundary_month = when(
        col("updated_at") == to_naive_timestamp(update_month), update_month
    )
    effective_month = greatest(
        boundary_month.otherwise(add_months(update_month, 1)), lit(first_month)
    )
    states = profile_log.select(
        "customer_id",
        "status",
        "updated_at",
        effective_month.alias("since"),
        change_hash(PROFILE_COLUMNS).alias("hash"),
    ).where(col("since") <= last_month)
    monthly_states = first_per_key(
        states, ["customer_id", "since"], [desc("updated_at"), desc("hash")]
    )
    next_effective_month = F.lead("since").over(
        Window.partitionBy("customer_id").orderBy("since")
    )
    intervals = monthly_states.withColumn(
        "until", coalesce(add_months(next_effective_month, -1), lit(last_month))
    )
    months = sequence("since", "until", expr("INTERVAL 1 MONTH"))
    return (
        intervals.groupBy("since", "until", "status")
        .count()
        .withColumn("month_start", explode(months))
        .groupBy("month_start", "status")
        .agg(F.sum("count").alias("customers"))
    )
