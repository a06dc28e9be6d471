"""Detect hot keys and salt skewed joins to avoid straggler tasks.

Adaptive query execution splits a skewed partition only when both join inputs come directly from a
shuffle, and never on the nullable side of an outer join. That excludes joins against aggregated or duplicate
dimension rows, so hot keys are detected here and salted explicitly. A lookup table within
``spark.sql.autoBroadcastJoinThreshold`` needs no salting and is left to Spark to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martworks.functions.columns import ColumnOrName, Names, as_name_list, all_not_null
from martworks.session import (
    TYPICAL_ROW_BYTES,
    get_broadcast_threshold,
    run_concurrently,
    estimate_size_bytes,
    fits_in_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)

MIN_SLICE_ROWS_CONF = "spark.martworks.minSliceRows"
MIN_SLICE_ROWS = 100_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16
SAMPLE_SEED = 7
COPIES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than a single task should process. All row counts are estimates."""

    hashes: tuple[int, ...]
    slice_rows: int
    largest_rows: int
    partition_rows: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def slices(self) -> int:
        """Number of slices needed for the largest key."""
        return max(1, math.ceil(self.largest_rows / self.slice_rows))

    def contains(self, *key: ColumnOrName) -> Column:
        return _key_hash(*key).isin(*self.hashes) if self else lit(False)


NO_HOT_KEYS = HotKeys((), MIN_SLICE_ROWS, 0, 0)


def _key_hash(*key: ColumnOrName) -> Column:
    return xxhash64(lit(0), *key)


def find_hot_keys(df: DataFrame, key: Names, tasks: int | None = None) -> HotKeys:
    """Estimate hot keys from a small sample of the key columns. An empty key treats the table as one group.

    A slice is a quarter of an average shuffle partition, and at least ``spark.martworks.minSliceRows``
    rows. A key is hot if it exceeds one slice, so there are at most ``MAX_SLICES`` hot keys. The
    estimate only affects partitioning, never an operator's result. Sampling is skipped if the table's files
    fit in about one slice. ``tasks`` overrides the session's shuffle partition count.
    """
    min_rows = int(df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(MIN_SLICE_ROWS)))
    if fits_in_bytes(df, min_rows * TYPICAL_ROW_BYTES):
        return NO_HOT_KEYS
    num_partitions = tasks or get_shuffle_partitions(df.sparkSession)
    max_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    sample_fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
    top_counts = (
        df.select(_key_hash(*as_name_list(key)).alias("key_hash"))
        .sample(sample_fraction, SAMPLE_SEED)
        .rollup("key_hash")
        .count()
        .orderBy(desc("count"), "key_hash")
        .take(max_slices + 1)
    )
    estimated_counts = {
        key_hash: math.ceil(sample_count / sample_fraction)
        for key_hash, sample_count in top_counts
    }
    total_rows = estimated_counts.pop(None, 0)
    rows_per_slice = max(min_rows, math.ceil(total_rows / max_slices))
    hot_counts = {
        key_hash: count
        for key_hash, count in estimated_counts.items()
        if count > rows_per_slice
    }
    return HotKeys(
        tuple(hot_counts),
        rows_per_slice,
        max(hot_counts.values(), default=0),
        total_rows // num_partitions,
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Names,
    how: str = "left",
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with any number of keys but few rows per key.

    Hot keys are salted across several tasks, and their lookup rows are replicated for each salt.
    ``like`` is a proxy table with the same hot keys that is cheaper to sample, such as the source of ``df``.
    A shuffle join runs in at least ``tasks`` tasks, regardless of how well its rows compress.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join is inner, left, left_semi or left_anti, not {how}."
        )
    key = as_name_list(key)
    if is_broadcastable(lookup):
        return df.join(lookup, key, how)
    hot_keys = find_hot_keys(df if like is None else like, key, tasks)
    return _salted_join(df, _disable_broadcast(lookup), key, how, hot_keys, tasks)


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would otherwise broadcast ``df``.

    Spark only considers compressed size, so it could broadcast many millions of highly compressible rows.
    """
    return (
        df.hint("merge")
        if estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)
        else df
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str,
    hot_keys: HotKeys,
    tasks: int | None = None,
) -> DataFrame:
    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            # Repartition both sides, or Spark would reuse the lower partition count of a lookup grouped by the key.
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if not hot_keys:
        return join(df, lookup, key)
    is_hot = hot_keys.contains(*_cast_key_like(df, key))
    salted_df = _with_round_robin_salt(df, "_salt", is_hot, hot_keys.slices)
    replicated_df = lookup.withColumn("_salt", _explode_salts(is_hot, hot_keys.slices))
    return join(salted_df, replicated_df, [*key, "_salt"]).drop("_salt")


def skew_safe_left_join(
    facts: DataFrame, dimension: DataFrame, key: Names
) -> DataFrame:
    """Left join with skew handling on both sides, for dimensions whose keys may not be unique.

    Unmatched facts appear once, with null dimension columns. Duplicate dimension keys fan out their facts.
    """
    key = as_name_list(key)
    dimension = dimension.where(all_not_null(*key))
    if is_broadcastable(dimension):
        return facts.join(dimension, key, "left")
    dimension = _disable_broadcast(dimension)
    fact_hot_keys, dim_hot_keys = run_concurrently(
        facts.sparkSession, lambda df: find_hot_keys(df, key), [facts, dimension]
    )
    if not dim_hot_keys:
        return _salted_join(facts, dimension, key, "left", fact_hot_keys)
    is_fact_hot = fact_hot_keys.contains(*_cast_key_like(facts, key))
    is_dim_hot = dim_hot_keys.contains(*_cast_key_like(dimension, key))
    left = _with_round_robin_salt(facts, "_salt", is_fact_hot, fact_hot_keys.slices)
    left = left.withColumn("_share", _explode_salts(is_dim_hot, dim_hot_keys.slices))
    right = _with_round_robin_salt(
        dimension, "_share", is_dim_hot, dim_hot_keys.slices
    ).withColumn("_matched", lit(True))
    right = right.withColumn("_salt", _explode_salts(is_fact_hot, fact_hot_keys.slices))
    # A hot dimension key always matches in some salt bucket, so drop its fact replicas that found no match.
    joined_df = left.join(right, [*key, "_salt", "_share"], "left").where(
        col("_matched") | ~is_dim_hot
    )
    return joined_df.drop("_salt", "_share", "_matched")


def _cast_key_like(df: DataFrame, key: list[str]) -> list[Column]:
    """Cast the key columns to their types in ``df``, since equal numbers of different widths hash differently."""
    return [col(name).try_cast(df.schema[name].dataType) for name in key]


def _with_round_robin_salt(
    df: DataFrame, salt_col: str, is_hot: Column, num_salts: int
) -> DataFrame:
    """Salt hot rows round-robin to spread even exact duplicates, sorting first so task retries are deterministic."""
    if num_salts == 1:
        return df.withColumn(salt_col, lit(0))
    row_hash = xxhash64(
        struct(*[df[index] for index in range(len(df.columns))]).cast("string")
    )
    salt = pmod(
        monotonically_increasing_id() + F.hash(spark_partition_id()), lit(num_salts)
    )
    sorted_df = df.sortWithinPartitions(when(is_hot, row_hash).otherwise(0))
    return sorted_df.withColumn(salt_col, when(is_hot, salt.cast("int")).otherwise(0))


def _explode_salts(is_hot: Column, num_salts: int) -> Column:
    return explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))


def count_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its count in ``count_col``. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def expand_copies(
    counts_df: DataFrame,
    count_col: str,
    colocate_by: Names = (),
    tasks: int | None = None,
) -> DataFrame:
    """Invert ``count_copies``, replacing ``count_col`` with a 1-based index for each row's copies.

    Large counts are split into blocks and repartitioned first, so no single task writes every copy. Rows with
    the same ``colocate_by`` values are colocated per block, which helps a later aggregation on those columns.
    ``tasks`` is the number of tasks that write the copies, defaulting to the session's shuffle partition count.
    """
    num_copies = col(count_col)
    block_start = col("_first_copy")
    blocks_df = counts_df.where(num_copies > 0).withColumn(
        "_first_copy", explode(sequence(lit(1), num_copies, lit(COPIES_PER_BLOCK)))
    )
    copy_indices = sequence(
        block_start, least(num_copies, block_start + COPIES_PER_BLOCK - 1)
    )
    partition_cols = as_name_list(colocate_by) or counts_df.columns
    repartitioned_df = blocks_df.repartition(
        tasks or get_shuffle_partitions(counts_df.sparkSession),
        *partition_cols,
        block_start,
    )
    return repartitioned_df.withColumn(count_col, explode(copy_indices)).drop(
        "_first_copy"
    )
