"""Match a batch's keys against a much larger table.

A shuffle join would shuffle the whole table for every batch, so key statistics are collected first. The key
range is pushed down to the table scan, and small key sets are broadcast to avoid shuffling the table. Only
batches above the broadcast limit use a shuffle join. Its task count is based on row count, because keys
compress too well for byte size to be a reliable guide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import NumericType, StructField

from martworks.functions.columns import Names, as_name_list, all_not_null
from martworks.functions.times import literal
from martworks.operators.grouping import repartition_and_aggregate, compute_task_count
from martworks.operators.skew import lookup_join
from martworks.session import is_broadcastable

# Broadcast size limit: a little over a million integer keys.
MAX_BROADCAST_BYTES = 32 << 20
ROW_BYTES, FIELD_BYTES = 16, 8


def distinct_keys(rows: DataFrame, key: Names) -> DataFrame:
    """Return the distinct non-null keys in ``rows``."""
    key = as_name_list(key)
    return rows.where(all_not_null(*key)).select(*key).distinct()


@dataclass(frozen=True)
class KeyStats:
    """A batch's keys, key statistics and partition values (as strings). See ``collect_key_stats``."""

    keys: DataFrame
    batch_rows: int
    is_broadcast: bool
    in_range: Column
    partitions: frozenset[str | None]

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is in the batch."""
        return self._join(rows.where(self.in_range), "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is null or not in the batch."""
        return self._join(rows, "left_anti")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prune rows without a shuffle: by exact match if the keys are broadcast, otherwise by key range."""
        return self.matching(rows) if self.is_broadcast else rows.where(self.in_range)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        key = self.keys.columns
        if self.is_broadcast:
            joined_df = rows.join(broadcast(self.keys), key, how)
        else:
            row_count = self.batch_rows + rows.count()
            distinct_keys_df = repartition_and_aggregate(
                self.keys, key, lambda df: df.distinct(), row_count
            )
            joined_df = lookup_join(
                rows,
                distinct_keys_df,
                key,
                how,
                tasks=compute_task_count(rows.sparkSession, row_count),
            )
        return joined_df.select(*rows.columns)


def collect_key_stats(
    batch: DataFrame, key: Names, partition: Column | None = None
) -> KeyStats:
    """Collect the size and range of a batch's keys, and its ``partition`` values, in a single scan."""
    key = as_name_list(key)
    keys_df = batch.where(all_not_null(*key)).select(*key)
    partition_stats = (
        batch.groupBy(
            (lit(None) if partition is None else partition).alias("partition")
        )
        .agg(
            count("*").alias("rows"),
            F.sum(
                sum(map(_estimate_field_bytes, keys_df.schema), lit(ROW_BYTES))
            ).alias("bytes"),
            array_compact(array(F.min(key[0]), F.max(key[0]))).alias("ends"),
        )
        .withColumn("partition", col("partition").cast("string"))
        .collect()
    )
    bounds = [bound for stats in partition_stats for bound in stats.ends]
    return KeyStats(
        keys_df,
        batch_rows=sum(stats.rows for stats in partition_stats),
        is_broadcast=sum(stats.bytes or 0 for stats in partition_stats)
        <= MAX_BROADCAST_BYTES,
        in_range=(
            col(key[0]).between(literal(min(bounds)), literal(max(bounds)))
            if bounds
            else lit(False)
        ),
        partitions=frozenset(stats.partition for stats in partition_stats),
    )


def prune_lookup(lookup: DataFrame, batch: DataFrame, key: Names) -> DataFrame:
    """Filter out rows of a large lookup table that cannot match the batch, so the join does not shuffle them."""
    return (
        lookup
        if is_broadcastable(lookup)
        else collect_key_stats(batch, key).narrow(lookup)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return lit(FIELD_BYTES)
    return octet_length(col(field.name).cast("string")) + FIELD_BYTES
