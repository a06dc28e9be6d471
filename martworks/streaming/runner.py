"""Run a streaming query over all available input, resuming from its last checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from martworks.session import changed_settings, use_default_settings
from martworks.warehouse import Table

# Per-customer state outgrows the heap, so keep it on disk in RocksDB unless the session overrides this.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def maintain(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    conf: Mapping[str, str] | None = None,
) -> Table:
    """Call ``process_batch(batch_df, batch_no)`` for each micro-batch of the available input, then return.

    The checkpoint is stored alongside the table's files. After an interruption, Spark replays the last batch with
    the same number, so ``process_batch`` must be idempotent or detect the repeated number. A query clones the
    session on startup, so ``conf`` is set only while it starts and does not affect other jobs afterwards.
    """

    def on_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no > 0 and not table.exists():
            raise LookupError(
                f"{table.name} is not in the catalog, but its stream has already consumed input."
            )
        process_batch(batch_df, batch_no)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    with use_default_settings(table.spark, STATE_STORE_CONF), changed_settings(
        table.spark, conf or {}
    ):
        query = writer.start(checkpointLocation=f"{table.home}/_progress")
    query.awaitTermination()
    return table
