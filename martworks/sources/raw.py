"""Raw table schemas, and helpers to read and register the tables by logical name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martworks.session import run_concurrently
from martworks.warehouse import Warehouse

_PRODUCT_SCHEMA = "product_id BIGINT, product_name STRING, category STRING"
_PROFILE_SCHEMA = "customer_id BIGINT, full_name STRING, email STRING, status STRING, updated_at TIMESTAMP_NTZ"

# The columns that the source system sends in each feed.
FEED_SCHEMAS = {
    "raw_customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "created_at TIMESTAMP_NTZ, status STRING"
    ),
    "raw_orders": (
        "order_id BIGINT, customer_id BIGINT, product_id BIGINT, amount_cents INT, status STRING, "
        "ordered_at TIMESTAMP_NTZ"
    ),
    "raw_products": f"{_PRODUCT_SCHEMA}, price_cents INT, is_active BOOLEAN",
    "raw_products2": f"{_PRODUCT_SCHEMA}, price INT, is_active BOOLEAN, is_dollar BOOLEAN",
    "raw_customer_profile_history": _PROFILE_SCHEMA,
    "raw_customer_snapshot": _PROFILE_SCHEMA,
}

# Schemas of the Parquet tables. Some add an ingestion timestamp to the feed's columns.
TABLE_SCHEMAS = {
    **FEED_SCHEMAS,
    "raw_orders": f"{FEED_SCHEMAS['raw_orders']}, loaded_at TIMESTAMP_NTZ",
    "raw_customer_profile_history": f"{_PROFILE_SCHEMA}, loaded_at TIMESTAMP_NTZ",
    "raw_customer_snapshot": f"{_PROFILE_SCHEMA}, extracted_at TIMESTAMP_NTZ",
    "raw_product_history": f"{FEED_SCHEMAS['raw_products']}, effective_on DATE",
    "csv_records": "record_id BIGINT, feed STRING, file_name STRING, record_no INT, body STRING",
    "run_logs": "run_id BIGINT, archived_at TIMESTAMP_NTZ, body STRING",
}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(raw_path(data_dir, name))


def register_raw_tables(
    warehouse: Warehouse, data_dir: str, names: Iterable[str] = FEED_SCHEMAS
) -> None:
    """Register Parquet data as external tables in the target's schema, without copying it."""

    def register_table(name: str) -> None:
        warehouse.table(name).point_at(
            raw_path(data_dir, name), StructType.fromDDL(TABLE_SCHEMAS[name])
        )

    run_concurrently(warehouse.spark, register_table, set(names))
