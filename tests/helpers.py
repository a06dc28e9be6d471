"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import contextlib
import io
import re
import sys
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, udf

from martworks.session import use_default_settings, materialize, create_report_df
from martworks.sources.raw import TABLE_SCHEMAS, raw_path


class Stop(Exception):
    """Simulates the process being killed."""


def day(number: float) -> datetime:
    """Convert a day number to a datetime, where day 1 is 1 January 2025."""
    return datetime(2024, 12, 31) + timedelta(days=number)


def create_df(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a raw table."""
    return create_report_df(spark, list(rows), TABLE_SCHEMAS.get(schema, schema))


def order(
    order_id,
    placed=1,
    *,
    customer=1,
    product=1,
    cents=100,
    status="completed",
    loaded=None,
) -> tuple:
    """Build a raw order row. Timestamps are given as day numbers."""
    ordered_at = None if placed is None else day(placed)
    return (
        order_id,
        customer,
        product,
        cents,
        status,
        ordered_at,
        day(loaded or placed or 1),
    )


def customer(
    customer_id, first="Ada", last="Byron", *, email="ada@shop.example", created=1
) -> tuple:
    """Build a raw customer row. Names and addresses in these tests are fictional."""
    return customer_id, first, last, email, day(created), "active"


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, rounding doubles to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(raw_path(data_dir, name)).create_view(name)
    return connection


def get_reference_sql(query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time a task reads one."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def record_read() -> bool:
        read_count.add(1)
        return True

    return df.where(udf(record_read, "boolean").asNondeterministic()()), read_count


def max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task."""
    with use_default_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = to_multiset(df.select(spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


def capture_stored_plans(monkeypatch, module) -> list[str]:
    """Patch ``module.materialize`` and return a list that records the plan of each DataFrame passed to it."""
    plans = []

    def record_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(explain_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return plans


def max_fixed_shuffle_partitions(plan: str, column: str) -> int:
    """Return the max partition count of non-coalescible shuffles whose first key is ``column``, or 0 if none."""
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({column}#.* (\d+)\), REPARTITION_BY_NUM", plan
    )
    return max(map(int, partition_counts), default=0)
