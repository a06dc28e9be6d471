"""Lookback windows over tables with one row per day."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, unix_date


def with_lookback_columns(
    daily_df: DataFrame,
    date_column: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns with a lookback of at most one year.

    ``build_columns`` receives a window ordered by epoch day, so ``rangeBetween(-6, 0)`` spans seven calendar days
    even if dates are missing. Each partition holds one year plus a copy of the previous year, at most 731 rows.
    """
    year = F.year(date_column)
    replicated = daily_df.withColumn("_year", explode(array(year, year + 1)))
    window = Window.partitionBy("_year").orderBy(unix_date(date_column))
    return (
        replicated.withColumns(dict(build_columns(window)))
        .where(col("_year") == year)
        .drop("_year")
    )
