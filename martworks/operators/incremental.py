"""Incremental load operators: select new source rows and upsert them into the target."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martworks.functions.columns import Names
from martworks.operators.grouping import repartition_and_aggregate
from martworks.operators.keys import collect_key_stats


def filter_after_high_water_mark(
    source: DataFrame,
    target: DataFrame,
    column: str,
    look_back: timedelta | None = None,
    periods: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return source rows strictly after the target's high-water mark, or all rows if the target is empty.

    With ``look_back``, return rows at or after the mark minus that interval, to include ties and late-arriving
    rows. If the target column contains only nulls, there is no mark and no rows are returned.

    The mark is pushed down to the scan as a literal, but Spark's Parquet reader cannot skip rows on
    ``timestamp_ntz`` filters. To enable pruning, ``periods`` maps the source's date or partition columns to
    functions that derive them from the timestamp.
    """
    target_count, max_value = target.agg(
        count("*"), F.max(column).cast("string")
    ).first()
    if not target_count:
        return source
    high_water_mark = lit(max_value).cast(target.schema[column].dataType)
    start = high_water_mark if look_back is None else high_water_mark - lit(look_back)
    for name, to_period in (periods or {}).items():
        source = source.where(col(name) >= to_period(start))
    return source.where(
        col(column) > start if look_back is None else col(column) >= start
    )


def delete_insert(target: DataFrame, batch: DataFrame, key: Names) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the whole batch. Null keys never match."""
    return collect_key_stats(batch, key).others(target).unionByName(batch)


def diff_rows(
    actual: DataFrame, expected: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables, using null-safe comparison.

    ``surplus`` is the count in ``actual`` minus the count in ``expected``. ``like`` is a cheaper proxy for
    ``expected`` with similar rows and most of its columns, such as its source table. It only affects partitioning.
    """

    def aggregate_surplus(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*actual.columns)
            .agg(F.sum("surplus").alias("surplus"))
            .where(col("surplus") != 0)
        )

    like = expected if like is None else like
    key = [name for name in actual.columns if name in like.columns]
    signed_df = actual.withColumn("surplus", lit(1)).unionByName(
        expected.withColumn("surplus", lit(-1))
    )
    return repartition_and_aggregate(
        signed_df,
        key,
        aggregate_surplus,
        like=actual.select(*key).union(like.select(*key)),
    )
