"""Full warehouse builds and selective refreshes, with their data quality reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from martworks.functions.money import DOLLARS_TYPE, sum_dollars
from martworks.models.staging import STAGING_MODELS
from martworks.models.suite import SOURCE_CHECKS, get_check_dependencies
from martworks.plans import build
from martworks.queries import suite_sql
from martworks.queries.feed_sql import LOADED_FEEDS
from martworks.queries.staging import STG_PRODUCT2_SQL
from martworks.queries.suite_sql import MODELS, LATEST_EXTRACT, SINGLE_EXTRACT, report
from martworks.queries.trial import (
    TODAY,
    union_with_labels,
    restore_csv_feeds,
    get_trial_database,
    create_trial_warehouse,
    create_warehouse_with_sources,
)
from martworks.sources.raw import FEED_SCHEMAS, register_raw_tables, read_raw
from martworks.warehouse.layers import MARTS, STAGING, Warehouse

# The (name, amount, timestamp) columns used to summarize each model; None where not applicable.
SUMMARY_COLUMNS = {
    "stg_customers": ("full_name", None, "created_at"),
    "stg_orders": (None, "amount_dollars", "ordered_at"),
    "stg_products": ("product_name", "price_dollars", None),
    "stg_product2": ("product_name", "price_dollars", None),
    "stg_customer_profile_history": ("full_name", None, None),
    "stg_customer_snapshot_source": ("full_name", None, None),
    "fct_orders": ("full_name", "amount_dollars", "ordered_at"),
    "fct_orders_incremental": ("full_name", "amount_dollars", "ordered_at"),
    "dim_customers": ("full_name", "total_spent", "last_order_at"),
    "dim_customer_profile_scd2": ("full_name", None, None),
}


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str = "dev"
) -> DataFrame:
    """Build the raw tables, staging views and marts from CSV files and return the results of all 67 checks."""
    return build.build_warehouse(
        create_trial_warehouse(spark, target),
        restore_csv_feeds(spark, data_dir),
        missing_ok=True,
    )


BUILD_WAREHOUSE_SQL = f"""
WITH {LOADED_FEEDS}, {MODELS}, {SINGLE_EXTRACT}
{report(suite_sql.SOURCE_CHECKS + suite_sql.STAGING_CHECKS + suite_sql.MART_CHECKS)}
"""


def build_warehouse_layered(
    spark: SparkSession, data_dir: str, run_id: str = TODAY.isoformat()
) -> DataFrame:
    """Run the daily build layer by layer and return one row per model. Mart checks run only if staging passes."""
    return build.build_by_layer(
        create_warehouse_with_sources(spark, data_dir, FEED_SCHEMAS), run_id
    )


BUILD_WAREHOUSE_LAYERED_SQL = f"""
WITH {MODELS}, {LATEST_EXTRACT},
failed AS (FROM ({report(suite_sql.STAGING_CHECKS + suite_sql.MART_CHECKS)}) WHERE status = 'fail'),
counts (table_name, row_count) AS (
    SELECT 'stg_customers', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_products', count(*) FROM stg_products
    UNION ALL SELECT 'stg_product2', count(*) FROM stg_product2
    UNION ALL SELECT 'stg_customer_profile_history', count(*) FROM stg_customer_profile_history
    UNION ALL SELECT 'stg_customer_snapshot_source', count(*) FROM stg_customer_snapshot_source
    UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
    UNION ALL SELECT 'fct_orders_incremental', count(*) FROM fct_orders
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_customer_profile_scd2', count(*) FROM dim_customer_profile_scd2)
SELECT table_name, if(table_name LIKE 'stg%', 'staging', 'marts') AS layer,
    if(layer = 'staging', 'view', 'table') AS stored_as, row_count,
    CASE WHEN layer = 'staging' OR NOT EXISTS (FROM failed WHERE failed.table_name LIKE 'stg%')
        THEN (SELECT count(*) FROM failed WHERE failed.table_name = counts.table_name) END AS failed_checks
FROM counts
"""


def _summarize_models(warehouse: Warehouse, models: Sequence[str]) -> DataFrame:
    def summarize(model: str) -> DataFrame:
        name_col, amount_col, time_col = SUMMARY_COLUMNS[model]
        return build.read_model(warehouse, model).agg(
            count("*").alias("row_count"),
            (
                count_if(isnull(name_col)) if name_col else lit(None).cast("bigint")
            ).alias("null_names"),
            (
                sum_dollars(amount_col) if amount_col else lit(None).cast(DOLLARS_TYPE)
            ).alias("total_dollars"),
            (F.max(time_col) if time_col else lit(None).cast("timestamp_ntz")).alias(
                "newest_at"
            ),
        )

    return union_with_labels(
        "table_name", {model: summarize(model) for model in models}
    )


def _summaries_sql(models: Sequence[str]) -> str:
    def summary_sql(model: str) -> str:
        name_col, amount_col, time_col = SUMMARY_COLUMNS[model]
        null_count_expr = f"count(*) - count({name_col})" if name_col else "NULL"
        total_expr = f"coalesce(sum({amount_col}), 0)" if amount_col else "NULL"
        return f"""SELECT '{model}' AS table_name, count(*) AS row_count, ({null_count_expr})::BIGINT AS null_names,
            {total_expr}::DECIMAL(18,2) AS total_dollars, max({time_col or 'NULL'})::TIMESTAMP AS newest_at
            FROM {model.removesuffix('_incremental')}"""

    return " UNION ALL ".join(map(summary_sql, models))


def build_dev_and_prod(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = 100
) -> DataFrame:
    """Build and summarize all models for the prod and dev targets. Only dev is limited to recent orders."""

    def build_and_summarize(target: str) -> DataFrame:
        warehouse = create_trial_warehouse(spark, target, own_schemas=True)
        register_raw_tables(warehouse, data_dir)
        build.build_target(warehouse, limit=True, today=today, days=days)
        return _summarize_models(warehouse, list(SUMMARY_COLUMNS)).select(
            "table_name", "row_count", "total_dollars"
        )

    return union_with_labels(
        "target", {target: build_and_summarize(target) for target in ("prod", "dev")}
    )


BUILD_DEV_AND_PROD_SQL = f"""
SELECT 'prod' AS target, table_name, row_count, total_dollars
FROM (WITH {MODELS}, {LATEST_EXTRACT} {_summaries_sql(list(SUMMARY_COLUMNS))})
UNION ALL
SELECT 'dev', table_name, row_count, total_dollars
FROM (
    WITH raw_orders AS (FROM raw_orders WHERE ordered_at >= TIMESTAMP '2025-09-23'), {MODELS}, {LATEST_EXTRACT}
    {_summaries_sql(list(SUMMARY_COLUMNS))})
"""


def build_from_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Copy four raw tables to a database as ``trial_<name>``, then build and summarize models from that source only.

    The JDBC ``url`` defaults to ``spark.martworks.jdbcUrl``. A local session can use an embedded database.
    """
    warehouse = create_trial_warehouse(spark, own_schemas=True)
    database = get_trial_database(spark, url)
    jdbc_tables = {
        name: f"trial_{name}" for name in build.get_source_tables(build.SHOP_MODELS)
    }
    for name, table in jdbc_tables.items():
        database.write(read_raw(spark, data_dir, name), table)
    build.build_from_database(warehouse, database, jdbc_tables)
    return _summarize_models(warehouse, build.SHOP_MODELS)


BUILD_FROM_DATABASE_SQL = f"WITH {MODELS} {_summaries_sql(build.SHOP_MODELS)}"


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve data quality checks on the raw source tables."""
    sources = {check.table for check in SOURCE_CHECKS}
    return build.check_tables(
        create_warehouse_with_sources(spark, data_dir, sources), sources
    )


CHECK_SOURCES_SQL = report(suite_sql.SOURCE_CHECKS)


def refresh_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate only the staging layer (the default refresh scope)."""
    return build.refresh_layer(
        create_warehouse_with_sources(spark, data_dir, FEED_SCHEMAS)
    )


REFRESH_STAGING_LAYER_SQL = (
    f"WITH {MODELS}, {LATEST_EXTRACT} {report(suite_sql.STAGING_CHECKS)}"
)


def refresh_marts_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate only the marts, using previously published staging views."""
    warehouse = create_warehouse_with_sources(
        spark, data_dir, build.get_source_tables(build.MART_MODELS)
    )
    build.build_models(
        warehouse,
        [
            name
            for name in build.include_upstream(build.MART_MODELS)
            if name in STAGING_MODELS
        ],
    )
    return build.refresh_layer(warehouse, MARTS)


REFRESH_MARTS_LAYER_SQL = f"WITH {MODELS} {report(suite_sql.MART_CHECKS)}"


def refresh_model_with_upstream(
    spark: SparkSession, data_dir: str, models: Sequence[str] = ("fct_orders",)
) -> DataFrame:
    """Build ``models`` and their upstream views in an empty warehouse, then summarize each table and view."""
    warehouse = create_warehouse_with_sources(
        spark, data_dir, build.get_source_tables(models), own_schemas=True
    )
    build.build_models(warehouse, models, upstream=True)

    def summarize(name: str, materialization: str) -> DataFrame:
        df = build.read_model(warehouse, name)
        distinct_id_count = count_distinct(df.columns[0]).alias("distinct_ids")
        return df.agg(
            lit(materialization).alias("stored_as"),
            count("*").alias("row_count"),
            distinct_id_count,
        )

    relations = warehouse.contents(STAGING) | warehouse.contents(MARTS)
    return union_with_labels(
        "table_name",
        {
            name: summarize(name, materialization)
            for name, materialization in relations.items()
        },
    )


REFRESH_MODEL_WITH_UPSTREAM_SQL = f"""
WITH {MODELS}
SELECT 'stg_customers' AS table_name, 'view' AS stored_as, count(*) AS row_count,
    count(DISTINCT customer_id) AS distinct_ids FROM stg_customers
UNION ALL SELECT 'stg_orders', 'view', count(*), count(DISTINCT order_id) FROM stg_orders
UNION ALL SELECT 'fct_orders', 'table', count(*), count(DISTINCT order_id) FROM fct_orders
"""


def quality_report_one_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "stg_orders",
    severities: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the checks for a single table. Orphaned foreign keys only warn unless ``severities`` is provided."""
    dependencies = get_check_dependencies(table)
    models = [name for name in dependencies if build.get_layer(name)]
    warehouse = create_warehouse_with_sources(
        spark, data_dir, build.get_source_tables(models) or dependencies
    )
    build.build_models(warehouse, models, upstream=True)
    return build.check_tables(
        warehouse,
        [table],
        {"relationships": "warn"} if severities is None else severities,
    )


QUALITY_REPORT_ONE_TABLE_SQL = f"""
WITH {MODELS} {report(suite_sql.STAGED_ORDER_CHECKS, "if(check_name = 'relationships', 'warn', 'fail')")}
"""


def normalize_prices_if_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the normalized price list if any raw price is already in dollars; otherwise report it as skipped."""
    return build.normalize_prices_if_mixed(
        create_warehouse_with_sources(spark, data_dir, ["raw_products2"])
    )


NORMALIZE_PRICES_IF_MIXED_SQL = f"""
SELECT 'built' AS outcome, count(*) AS product_rows, coalesce(sum(price_dollars), 0)::DECIMAL(18,2) AS total_dollars
FROM ({STG_PRODUCT2_SQL}) HAVING EXISTS (FROM raw_products2 WHERE is_dollar)
UNION ALL SELECT 'skipped', NULL, NULL WHERE NOT EXISTS (FROM raw_products2 WHERE is_dollar)
"""
