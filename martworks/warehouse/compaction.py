"""Compact the small files left by repeated loads without changing the table's data."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, element_at, lit, pmod, split, xxhash64

from martworks.session import create_report_df
from martworks.warehouse.tables import Table, get_input_dirs, parse_partition_value

TARGET_FILE_BYTES = 128 << 20


class FileStats(NamedTuple):
    """The count and total size of a partition's data files."""

    number: int
    bytes: int


def collect_file_stats(table: Table) -> dict[str | None, FileStats]:
    """Return file statistics for each partition that has files. Spark aggregates the listing without opening them."""
    input_dirs = sorted(get_input_dirs(table.placed()))
    if not input_dirs:
        return {}
    dir_name = element_at(split("path", "/"), -2) if table.partitioning else lit(None)
    stats_df = (
        table.spark.read.load(input_dirs, "binaryFile")
        .groupBy(dir_name)
        .agg(F.count("*"), F.sum("length"))
    )
    return {
        name and parse_partition_value(name): FileStats(count, size)
        for name, count, size in stats_df.collect()
    }


def compact_small_files(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite only the partitions that have more files than their size requires at ``target_bytes`` per file.

    One job writes all compacted files, one task per file, before the catalog switches to them, so an interrupted run
    loses no data. Afterwards every partition meets its target file count, so a rerun is a no-op. Replaced files are
    cleaned up where ``Table.free_replaced`` allows, and the directories it leaves behind are returned.
    """
    if target_bytes <= 0:
        raise ValueError("The target size of a file is a positive number of bytes.")
    # Compacted files compress better, so another pass may be needed. Each pass reduces the file count.
    while target_file_counts := _plan_compaction(table, target_bytes):
        _rewrite_partitions(table, target_file_counts)
    return table.free_replaced()


def _plan_compaction(table: Table, target_bytes: int) -> dict[str | None, int]:
    file_stats = collect_file_stats(table)
    target_file_counts = {
        partition: math.ceil(stats.bytes / target_bytes)
        for partition, stats in file_stats.items()
    }
    return {
        partition: count
        for partition, count in target_file_counts.items()
        if count < file_stats[partition].number
    }


def _rewrite_partitions(table: Table, file_counts: dict[str | None, int]) -> None:
    task_offsets = accumulate(file_counts.values(), initial=0)
    plan_schema = "_partition STRING, _files INT, _first_task INT"
    plan_df = create_report_df(
        table.spark,
        list(zip(file_counts, file_counts.values(), task_offsets)),
        plan_schema,
    )
    df = table.placed(file_counts)
    # Hashing the file path and row index spreads even exact duplicates evenly and is deterministic across task retries.
    hashed_df = df.select(
        "*", xxhash64("_metadata.file_path", "_metadata.row_index").alias("_draw")
    )
    joined_df = hashed_df.join(
        broadcast(plan_df), table.partition_text().eqNullSafe(col("_partition"))
    )
    task_id = (col("_first_task") + pmod("_draw", "_files")).cast("int")
    table.rewrite(
        joined_df.repartitionById(sum(file_counts.values()), task_id).select(
            *df.columns
        ),
        file_counts,
    )
