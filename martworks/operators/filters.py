"""Row filters applied during the file scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martworks.functions.times import days_ago

SAMPLE_RESOLUTION = 1 << 32


def limit_recent(
    df: DataFrame,
    column: str,
    days: int = 100,
    target: str = "dev",
    today: date | None = None,
) -> DataFrame:
    """For the ``dev`` target, keep rows at or after midnight ``days`` days ago. Other targets are not filtered."""
    return df.where(col(column) >= days_ago(days, today)) if target == "dev" else df


def has_matching_row(df: DataFrame, condition: Column | str) -> bool:
    """Return True if any row matches the condition. The scan stops at the first match."""
    return not df.where(condition).isEmpty()


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample approximately ``fraction`` of the keys and return all of their rows.

    Sampling depends only on a hash of the key and seed, so it needs no shuffle and is deterministic across
    tables and runs, which keeps samples joinable. A larger fraction returns a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}.")
    hash_bucket = pmod(
        xxhash64(lit(seed), col(key).cast("string")), lit(SAMPLE_RESOLUTION)
    )
    return df.where(
        col(key).isNotNull() & (hash_bucket < int(fraction * SAMPLE_RESOLUTION))
    )
