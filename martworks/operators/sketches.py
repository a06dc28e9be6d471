"""Approximate aggregations using bounded-size sketches, in a single scan and without shuffling raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martworks.functions.columns import zero_fill

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14
# Sketches are merged in this many groups first, so that no task receives one from every input file.
MERGE_GROUPS = 512


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), REGISTER_BITS)


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate ``distinct_sketch`` results into an approximate distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count."""
    indexed_cols = list(enumerate(df.columns))
    partial_df = df.groupBy(merge_group()).agg(
        count("*").alias("rows"),
        *[
            count_if(isnull(name)).alias(f"nulls_{index}")
            for index, name in indexed_cols
        ],
        *[
            distinct_sketch(name).alias(f"sketch_{index}")
            for index, name in indexed_cols
        ],
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            zero_fill(F.sum("rows")).alias("row_count"),
            zero_fill(F.sum(f"nulls_{index}")).alias("null_rows"),
            distinct_estimate(f"sketch_{index}").alias("distinct_values"),
        )
        for index, name in indexed_cols
    ]
    return partial_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return values whose fraction of their column's non-null rows exceeds ``min_support``, with estimated counts.

    There are no false negatives, no value below ``min_support / 2`` is reported, and the count error is less than
    ``min_support / 4`` of the non-null rows. All columns must have the same type.
    """
    threshold = 0.75 * min_support
    # A frequent-items sketch with m counters has an error below 4/m of the row count.
    num_counters = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    values_df = df.unpivot([], list(columns), "column_name", "value").where(
        isnotnull("value")
    )
    partial_df = values_df.groupBy("column_name", merge_group()).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    items_df = merged_df.select(
        "column_name", "rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return items_df.where(col("count") > threshold * col("rows")).select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("estimated_rows"),
    )


def merge_group() -> Column:
    """Return an extra grouping column for the first stage of a two-stage sketch merge."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
