"""Batch write strategies that touch only the affected partitions of a table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, lit, xxhash64

from martworks.functions.columns import Names, as_name_list, all_not_null
from martworks.operators.incremental import delete_insert
from martworks.operators.keys import KeyStats, collect_key_stats
from martworks.session import cached, list_dir, get_shuffle_partitions
from martworks.warehouse.tables import Partitions, Table, by_batch

# Spark numbers its part files with five digits; beyond that, names no longer sort in order.
MAX_ORDERED_FILES = 100_000
BATCHES_PER_FOLD = 8


def collect_batch_key_stats(table: Table, batch_df: DataFrame, key: Names) -> KeyStats:
    """Collect key statistics for a batch, including the table partitions its rows belong to."""
    return collect_key_stats(batch_df, key, table.partitioning.value())


def upsert(
    table: Table,
    batch_df: DataFrame,
    key: Names,
    *,
    source: DataFrame | None = None,
    stamp: str | None = None,
) -> None:
    """Delete the existing rows whose key is in the batch, then insert the whole batch.

    Only partitions with deleted rows are rewritten. If the partition cannot be derived from the key,
    they are found by scanning the key column. ``source`` is a DataFrame with the same keys
    and partitions as the batch that is cheaper to read, such as the batch before a join.
    """
    if not table.exists():
        table.replace(batch_df, stamp)
        return
    key, spec = as_name_list(key), table.partitioning
    if spec is None:
        table.replace(delete_insert(table.read(), batch_df, key), stamp)
        return
    batch_keys = collect_batch_key_stats(
        table, batch_df if source is None else source, key
    )
    if spec.source in key:
        replace_rows(table, batch_keys, batch_df, stamp=stamp)
        return
    # Most batch keys are new, so the matched keys can be broadcast even when the full key set is too large.
    with cached(
        batch_keys.matching(
            table.spark.table(table.name).select(*key, spec.column)
        ).distinct()
    ) as matched_df:
        replace_rows(
            table,
            collect_key_stats(matched_df, key, col(spec.column)),
            batch_df,
            batch_keys.partitions,
            stamp,
        )


def replace_rows(
    table: Table,
    delete_keys: KeyStats,
    rows: DataFrame,
    into: Partitions = (),
    stamp: str | None = None,
) -> None:
    """Delete the rows matching ``delete_keys`` and insert ``rows`` in a single commit to a partitioned table.

    Deleted rows must be in the partitions of ``delete_keys``, and inserted rows in those partitions or in ``into``.
    The former are rewritten; the rest are only appended to.
    """
    affected = delete_keys.partitions.union(into)
    append_only = set(into) - delete_keys.partitions
    if not affected:
        table.set_stamp(stamp or table.stamp())
        return
    retained_df = delete_keys.others(table.read(delete_keys.partitions))
    if delete_keys.is_broadcast:
        table.replace_partitions(rows, affected, stamp, retained_df, append_only)
    else:
        table.replace_partitions(
            retained_df.unionByName(rows), affected, stamp, extended=append_only
        )


def write_micro_batch(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    sort_cols: Names,
    stamp: str | None = None,
) -> None:
    """Write a micro-batch to its own partition, so a replay overwrites only its previous output.

    Earlier batches will not be replayed, so they are compacted in tiers, sorted by ``sort_cols``: every 8 into one
    partition, every 8 of those into one, and so on. A year of hourly batches leaves fewer than 30 partitions and
    rewrites each row at most four times.
    """
    replace(table, partitioning=by_batch(batch_id)).replace_partitions(
        rows, [str(batch_id)], stamp
    )
    compaction_groups = defaultdict(list)
    for partition_id in map(int, table.partitions()):
        span = 1
        while partition_id // (span * BATCHES_PER_FOLD) < batch_id // (
            span * BATCHES_PER_FOLD
        ):
            span *= BATCHES_PER_FOLD
        compaction_groups[partition_id - partition_id % span].append(str(partition_id))
    for start_id, partitions in compaction_groups.items():
        if len(partitions) > 1:
            target = replace(table, partitioning=by_batch(start_id))
            target.replace_partitions(
                cluster_by_range(target.read(partitions), sort_cols),
                {*partitions, str(start_id)},
            )


def cluster_by_range(rows: DataFrame, sort_cols: Names) -> DataFrame:
    """Cluster rows by ``sort_cols`` so range scans can skip most files. A frequent value spans several files."""
    sort_cols = as_name_list(sort_cols)
    return rows.repartitionByRange(
        *sort_cols, xxhash64(*rows.columns)
    ).sortWithinPartitions(*sort_cols)


def union_distinct_with_new_flag(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return the distinct union, with ``is_new`` true for rows found only in the batch. Comparison is null-safe."""
    union_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        batch_df.withColumn("is_new", lit(True))
    )
    return union_df.groupBy(*existing_df.columns).agg(
        bool_and("is_new").alias("is_new")
    )


def append_new_rows(table: Table, batch_df: DataFrame, key: Names) -> None:
    """Append the distinct rows that are not already in a partitioned table. Comparison is null-safe.

    A retry adds only the rows a failed attempt missed. Existing files are never rewritten. Entire rows are
    compared; the batch's partitions and ``key`` values are only used to prune the existing rows.
    """
    if not table.exists():
        table.replace(batch_df.distinct())
        return
    batch_keys = collect_batch_key_stats(table, batch_df, key)
    if batch_keys.partitions:
        existing_df = table.read(batch_keys.partitions)
        candidates_df = batch_keys.narrow(existing_df).unionByName(
            existing_df.where(~all_not_null(*as_name_list(key)))
        )
        table.append(
            union_distinct_with_new_flag(candidates_df, batch_df).where("is_new"),
            batch_keys.partitions,
        )


def compact(table: Table, partitions: Partitions | None = None) -> None:
    """Compact the small files in the given partitions (all by default) into a few large ones."""
    if not (table.partitioning and table.partitioning.rebalance):
        raise ValueError(f"{table.name} is not laid out by key or by period.")
    partitions = table.partitions() if partitions is None else partitions
    table.replace_partitions(table.read(partitions), partitions, table.stamp())


def write_split(
    rows: DataFrame, condition: Column, folder: str, *partition_by: str
) -> tuple[str, str]:
    """Write rows matching ``condition`` and all other rows to separate directories in one pass; return both paths."""
    flagged_df = rows.select("*", condition.eqNullSafe(True).alias("matches"))
    flagged_df.write.parquet(folder, partitionBy=["matches", *partition_by])
    for missing_dir in {"matches=true", "matches=false"} - set(
        list_dir(rows.sparkSession, folder)
    ):
        rows.where(lit(False)).write.parquet(f"{folder}/{missing_dir}")
    return f"{folder}/matches=true", f"{folder}/matches=false"


def export_sorted(rows: DataFrame, sort_cols: Sequence[str], folder: str) -> DataFrame:
    """Write Parquet files that are globally sorted when read in filename order. ``folder`` must not exist yet."""
    spark = rows.sparkSession
    num_files = min(get_shuffle_partitions(spark), MAX_ORDERED_FILES)
    sorted_df = rows.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
