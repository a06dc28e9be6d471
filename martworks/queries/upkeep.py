"""Table maintenance: customer PII erasure and small-file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, trunc

from martworks.functions.money import sum_as_dollars
from martworks.functions.times import day_of
from martworks.plans import erasure
from martworks.plans.build import build_models
from martworks.plans.history import snapshot_extracts
from martworks.queries.history import CUSTOMER_PROFILE_SNAPSHOT_SQL
from martworks.queries.shared_sql import (
    CUSTOMERS,
    FACTS,
    PROFILE_VERSIONS,
    month,
    total_dollars,
)
from martworks.queries.trial import (
    create_trial_warehouse,
    create_warehouse_with_sources,
)
from martworks.session import run_concurrently, create_report_df
from martworks.sources.raw import read_raw
from martworks.warehouse.compaction import (
    TARGET_FILE_BYTES,
    collect_file_stats,
    compact_small_files,
)
from martworks.warehouse.tables import by_month


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write seven tables, erase deleted customers' names and emails from them, and return a per-column report."""
    warehouse = create_warehouse_with_sources(spark, data_dir, ["raw_orders"])
    tables_to_copy = (
        "raw_customers",
        "raw_customer_profile_history",
        "raw_customer_snapshot",
    )
    run_concurrently(
        spark,
        lambda name: warehouse.table(name).replace(read_raw(spark, data_dir, name)),
        tables_to_copy,
    )
    build_models(
        warehouse,
        ["fct_orders", "dim_customers", "dim_customer_profile_scd2"],
        upstream=True,
    )
    extracts_df = warehouse.read("raw_customer_snapshot")
    snapshot_extracts(warehouse, extracts_df)
    return erasure.erase_customers(
        warehouse, erasure.find_deleted_customers(extracts_df)
    ).report


ERASE_CUSTOMERS_SQL = """
WITH departed AS (
    SELECT customer_id FROM raw_customer_snapshot WHERE customer_id IS NOT NULL
    EXCEPT SELECT customer_id FROM raw_customer_snapshot
    WHERE extracted_at = (SELECT max(extracted_at) FROM raw_customer_snapshot))
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count({column}) FILTER (gone) AS erased_values, count({column}) FILTER (gone IS NULL) AS kept_values
    FROM {source_sql} LEFT JOIN (SELECT customer_id, true AS gone FROM departed) USING (customer_id)"""
    for table, source_sql, columns in (
        ("raw_customers", "raw_customers", "first_name last_name email"),
        (
            "raw_customer_profile_history",
            "raw_customer_profile_history",
            "full_name email",
        ),
        ("raw_customer_snapshot", "raw_customer_snapshot", "full_name email"),
        ("fct_orders", FACTS, "full_name"),
        ("dim_customers", CUSTOMERS, "full_name email"),
        ("dim_customer_profile_scd2", PROFILE_VERSIONS, "full_name email change_hash"),
        (
            "customer_profile_snapshot",
            f"({CUSTOMER_PROFILE_SNAPSHOT_SQL})",
            "full_name email",
        ),
    )
    for column in columns.split()
)


def compact_order_files(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load raw orders into monthly partitions in quarterly batches, compact small files, and return partition stats."""
    warehouse = create_trial_warehouse(spark, own_schemas=True)
    orders_df = read_raw(spark, data_dir, "raw_orders")
    table = warehouse.table(
        "raw_orders", partitioning=by_month("ordered_at", "order_month")
    )
    load_quarter = trunc(day_of("loaded_at"), "quarter")
    table.replace(orders_df.where(lit(False)))
    for (quarter,) in sorted(orders_df.select(load_quarter).distinct().collect()):
        table.append(orders_df.where(load_quarter == quarter))

    stats_before = collect_file_stats(table)
    compact_small_files(table, target_bytes)
    stats_rows = [
        (partition, *stats_before[partition], stats_after.number)
        for partition, stats_after in collect_file_stats(table).items()
    ]
    file_stats_df = create_report_df(
        spark,
        stats_rows,
        "name STRING, files_before BIGINT, bytes_before BIGINT, files_after BIGINT",
    )
    monthly_totals_df = (
        table.placed()
        .groupBy("order_month")
        .agg(
            count("*").alias("order_rows"),
            count_distinct(load_quarter).alias("loads"),
            sum_as_dollars("amount_cents").alias("total_dollars"),
        )
    )
    return monthly_totals_df.join(
        file_stats_df, table.partition_text().eqNullSafe(col("name"))
    ).drop("name")


# The columns of ``compact_order_files`` that do not depend on the physical file layout.
ORDERS_BY_MONTH_SQL = f"""
SELECT {month('ordered_at')} AS order_month, count(*) AS order_rows,
    count(DISTINCT date_trunc('quarter', loaded_at)) AS loads, {total_dollars()} AS total_dollars
FROM raw_orders GROUP BY 1
"""
