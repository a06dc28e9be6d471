"""Helpers and default reporting dates for running queries in a temporary (trial) warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martworks.plans.build import build_models, read_model, get_source_tables
from martworks.session import is_local, new_scratch_dir
from martworks.sources.csv_archive import restore_files
from martworks.sources.jdbc import Database
from martworks.sources.raw import FEED_SCHEMAS, register_raw_tables, read_raw
from martworks.warehouse import RevisedTable, Warehouse

TODAY = date(2026, 1, 1)
MID_YEAR = datetime(2025, 7, 1)
# Source data is replayed in three batches: one up to each cutoff, then the remaining rows.
RUN_CUTOFFS = (datetime(2025, 1, 1), MID_YEAR)

JDBC_URL_CONF = "spark.martworks.jdbcUrl"
# Embedded in-memory Derby database. It needs no server but is unreachable from other machines.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:martworks;create=true"


def create_trial_warehouse(
    spark: SparkSession, target: str = "dev", own_schemas: bool = False
) -> Warehouse:
    """Create an empty warehouse in the scratch directory.

    Schema names have no prefix in an in-memory catalog. In a shared metastore they are prefixed with
    ``trial_`` so that a trial never overwrites a real table. With ``own_schemas``, a unique prefix
    also isolates them from earlier trials.
    """
    prefix = (
        ""
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        else "trial_"
    )
    if own_schemas:
        prefix = f"trial_{uuid.uuid4().hex[:8]}_"
    return Warehouse(
        spark, new_scratch_dir(spark, "warehouse"), target, prefix=prefix, isolated=True
    )


def create_warehouse_with_sources(
    spark: SparkSession,
    data_dir: str,
    raw_tables: Iterable[str],
    own_schemas: bool = False,
) -> Warehouse:
    """Create a trial warehouse and register the given raw tables from ``data_dir``."""
    warehouse = create_trial_warehouse(spark, own_schemas=own_schemas)
    register_raw_tables(warehouse, data_dir, raw_tables)
    return warehouse


def get_trial_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at ``url`` or ``spark.martworks.jdbcUrl``, falling back to embedded Derby in local mode."""
    url = url or spark.conf.get(
        JDBC_URL_CONF, EMBEDDED_JDBC_URL if is_local(spark) else None
    )
    if not url:
        raise ValueError(
            f"Set {JDBC_URL_CONF} to a database that all executors can reach."
        )
    # Disable predicate pushdown for embedded Derby: strings are stored as CLOBs, which it cannot compare.
    return Database(
        spark, url, options={"pushDownPredicate": str(url != EMBEDDED_JDBC_URL)}
    )


def restore_csv_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FEED_SCHEMAS
) -> str:
    """Restore feeds from the ``csv_records`` archive in ``data_dir`` as CSV files, and return the output directory."""
    output_dir = new_scratch_dir(spark, "feeds")
    restore_files(
        read_raw(spark, data_dir, "csv_records").where(col("feed").isin(*feeds)),
        output_dir,
    )
    return output_dir


def build_and_read_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    """Build a view or mart along with its upstream views, and return it as a DataFrame."""
    warehouse = create_warehouse_with_sources(
        spark, data_dir, get_source_tables([model_name])
    )
    build_models(warehouse, [model_name], upstream=True)
    return read_model(warehouse, model_name)


def collect_run_snapshots(
    warehouse: Warehouse,
    job: Callable[[Warehouse, DataFrame], RevisedTable],
    batches: Iterable[DataFrame],
) -> DataFrame:
    """Run ``job`` once per batch and union the snapshots of its output table after each run, labeled by ``run_no``."""
    return union_with_labels(
        "run_no",
        {
            run_no: job(warehouse, batch_df).frozen()
            for run_no, batch_df in enumerate(batches, start=1)
        },
    )


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's label as the first column."""
    labeled_dfs = [
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
