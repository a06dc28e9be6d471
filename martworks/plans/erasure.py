"""Erase customer PII (names and email addresses) from stored tables, preserving all rows, keys and amounts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    when,
    xxhash64,
)

from martworks.functions.columns import all_not_null
from martworks.operators.keys import distinct_keys
from martworks.operators.skew import lookup_join
from martworks.session import run_concurrently, materialize, create_report_df
from martworks.warehouse import Table
from martworks.warehouse.layers import AUDIT, MARTS, SNAPSHOTS, Warehouse

# The change hash is treated as PII because it could confirm a guessed name and email address.
PII_COLUMNS = ("first_name", "last_name", "full_name", "email", "change_hash")
# Full-build and snapshot tables that contain PII columns, mapped to their layers.
PII_TABLES = {
    "raw_customers": None,
    "raw_customer_profile_history": None,
    "raw_customer_snapshot": None,
    "fct_orders": MARTS,
    "fct_orders_incremental": MARTS,
    "dim_customers": MARTS,
    "dim_customer_profile_scd2": MARTS,
    "customer_profile_snapshot": SNAPSHOTS,
}
REPORT_SCHEMA = "request STRING, table_name STRING, column_name STRING, row_count BIGINT, erased_values BIGINT, kept_values BIGINT"


class ErasureResult(NamedTuple):
    """The stored ``report`` and the superseded folders from earlier runs, which may still contain the erased PII."""

    report: DataFrame
    folders_to_expire: list[str]


def find_deleted_customers(raw_extracts: DataFrame) -> DataFrame:
    """Return customer IDs that appear in an earlier profile extract but not in the latest."""
    last_seen = (
        raw_extracts.where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.max("extracted_at").alias("last"))
    )
    return last_seen.where(
        col("last") < raw_extracts.select(F.max("extracted_at")).scalar()
    ).select("customer_id")


def erase_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    tables: Mapping[str, str | None] | None = None,
) -> ErasureResult:
    """Set the PII columns to null on every row whose ``customer_id`` is in ``customers``, which can be any size.

    ``tables`` maps names to layers and defaults to the ``PII_TABLES`` that exist. Only partitions with
    values to erase are rewritten. The report has one row per table and PII column, and is stored in
    ``audit.erasures`` keyed by a hash of the IDs. Erased value counts are written before any table changes, so
    retrying an interrupted run still reports the full counts, and repeating a completed run keeps the original report.

    Superseded files are deleted where ``Table.free_replaced`` allows; the erasure is final only once the returned folders
    are also expired. Attached files, feeds and the scratch folder are outside the warehouse and are not modified.
    """
    spark = warehouse.spark
    audit_table = warehouse.table("erasures", AUDIT)
    if tables is None:
        tables = {
            name: layer
            for name, layer in PII_TABLES.items()
            if warehouse.table(name, layer).exists()
        }
    targets = {name: warehouse.stored(name, layer) for name, layer in tables.items()}
    ids = materialize(
        distinct_keys(
            customers.select(col("customer_id").cast("bigint")), "customer_id"
        )
    )
    request_id = ids.agg(
        concat_ws("-", count("*"), F.hex(bit_xor(xxhash64("customer_id"))))
    ).first()[0]
    is_this_request = col("request") == request_id

    def upsert_report(rows: list[tuple]) -> list[Row]:
        report = create_report_df(
            spark, [(request_id, *row) for row in rows], REPORT_SCHEMA
        )
        all_reports = (
            report.union(audit_table.read().where(~is_this_request))
            if audit_table.exists()
            else report
        )
        return (
            audit_table.replace(all_reports.coalesce(1))
            .where(is_this_request)
            .collect()
        )

    pii_counts = dict(
        zip(
            targets,
            run_concurrently(
                spark,
                lambda table: _count_pii_by_partition(table, ids),
                targets.values(),
            ),
        )
    )
    report_rows = (
        audit_table.read().where(is_this_request).collect()
        if audit_table.exists()
        else []
    )
    new_rows = [
        (name, column, None, sum(counts[column] for counts in pii_counts[name]), None)
        for name in targets.keys() - {row.table_name for row in report_rows}
        for column in _get_pii_columns(targets[name])
    ]
    if new_rows or not audit_table.exists():
        report_rows = upsert_report([row[1:] for row in report_rows] + new_rows)

    def erase_table_pii(name: str) -> list[str]:
        if partitions := {counts.partition for counts in pii_counts[name]}:
            _erase_pii_in_partitions(targets[name], partitions, ids)
        return targets[name].free_replaced()

    folders_to_expire = [
        folder
        for folders in run_concurrently(spark, erase_table_pii, targets)
        for folder in folders
    ]
    if pending := list(
        targets.keys()
        & {row.table_name for row in report_rows if row.row_count is None}
    ):
        remaining_counts = dict(
            zip(
                pending,
                run_concurrently(
                    spark, lambda name: _count_remaining_pii(targets[name]), pending
                ),
            )
        )
        upsert_report(
            [
                _build_report_row(row, remaining_counts.get(row.table_name))
                for row in report_rows
            ]
        )
    return ErasureResult(
        audit_table.read().where(is_this_request).drop("request"), folders_to_expire
    )


def _get_pii_columns(table: Table) -> list[str]:
    return [name for name in table.read().columns if name in PII_COLUMNS]


def _pii_count_exprs(table: Table) -> list[Column]:
    return [
        count("*").alias("row_count"),
        *(count(name).alias(name) for name in _get_pii_columns(table)),
    ]


def _count_pii_by_partition(table: Table, ids: DataFrame) -> list[Row]:
    """Count these customers' non-null PII values by partition and column, omitting partitions with none."""
    pii_columns = _get_pii_columns(table)
    not_null_flags = [
        when(all_not_null(name), True).alias(name) for name in pii_columns
    ]
    df = table.placed().select(
        "customer_id", table.partition_text().alias("partition"), *not_null_flags
    )
    pii_counts = (
        lookup_join(df, ids, "customer_id", "left_semi")
        .groupBy("partition")
        .agg(*_pii_count_exprs(table))
        .collect()
    )
    return [
        counts for counts in pii_counts if any(counts[name] for name in pii_columns)
    ]


def _erase_pii_in_partitions(
    table: Table, partitions: set[str | None], ids: DataFrame
) -> None:
    df = table.placed(partitions)
    flagged = lookup_join(df, ids.withColumn("_erased", lit(True)), "customer_id")
    redacted = flagged.withColumns(
        {name: when(isnull("_erased"), col(name)) for name in _get_pii_columns(table)}
    )
    table.rewrite(redacted.select(*df.columns), partitions)


def _count_remaining_pii(table: Table) -> Row:
    return table.read().agg(*_pii_count_exprs(table)).first()


def _build_report_row(row: Row, remaining_counts: Row | None) -> tuple:
    if remaining_counts is None:
        return row[1:]
    return (
        row.table_name,
        row.column_name,
        remaining_counts.row_count,
        row.erased_values,
        remaining_counts[row.column_name],
    )
