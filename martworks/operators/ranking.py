"""Top-N rows and exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from martworks.functions.columns import ColumnOrName, Names, as_name_list
from martworks.operators.sequences import build_sliced_window, running_sum, total
from martworks.session import materialize


def top_per_key(
    df: DataFrame,
    key: Names,
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so a hot key shuffles only
    ``limit`` rows from each input partition.
    """
    window = Window.partitionBy(*as_name_list(key)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, key: Names, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def cumulative_counts(
    df: DataFrame, key: Names, value_col: str, *aggregates: Column
) -> DataFrame:
    """Return cumulative counts per key and distinct value, for computing an exact ``quantile`` or ``median``.

    ``value_rows`` is the value's frequency, ``rows_so_far`` its cumulative frequency and ``key_rows`` the
    key's total; all three exclude nulls. Extra ``aggregates`` are computed in the same pass to save a scan.
    Unlike Spark's ``percentile``, no task ever holds all values of a key.
    """
    key = as_name_list(key)
    counts_df = materialize(
        df.groupBy(*key, value_col).agg(
            count(value_col).alias("value_rows"), *aggregates
        )
    )
    window = build_sliced_window(counts_df, key, [value_col])
    return window.annotate(
        rows_so_far=running_sum("value_rows"), key_rows=total("value_rows")
    ).to_frame()


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate ``cumulative_counts`` output to the value at 1-based position ceil(probability * n)."""
    meets_rank = (
        col("rows_so_far") * probability.denominator
        >= col("key_rows") * probability.numerator
    )
    return F.min(when(meets_rank, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate ``cumulative_counts`` output to the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(col("rows_so_far") * 2 > col("key_rows"), col(value_col)))
    return (quantile(value_col, Fraction(1, 2)) + upper_median) / 2
