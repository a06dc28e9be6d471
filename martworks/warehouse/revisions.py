"""Merge-on-read tables that support upserts and deletes by key and write only each batch's changes.

Hashing spreads the keys of a batch over all buckets, so rewriting the affected buckets would rewrite the whole table.
Instead, each batch adds a partition with its changed rows and a tombstone for each deleted key, and a view exposes the
latest revision of every key. The partitions are compacted periodically to keep reads cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from martworks.functions.columns import Names, as_name_list
from martworks.operators.keys import KeyStats
from martworks.warehouse import ddl
from martworks.warehouse.layers import STATE, Warehouse
from martworks.warehouse.tables import Table, by_batch
from martworks.warehouse.writes import cluster_by_range

MAX_REVISIONS = 24
# Compaction merges the revisions into the base (batch 0) once they exceed this fraction of its row count.
REBASE_SHARE = 0.2

_CURRENT_ROWS = """
SELECT {columns} FROM {log} LEFT ANTI JOIN (SELECT {key} FROM {log} WHERE batch_no > 0) USING ({key}) WHERE batch_no = 0
UNION ALL
SELECT {columns} FROM ({newest}) WHERE NOT is_removed
"""
_NEWEST_REVISIONS = """
SELECT * EXCEPT (age)
FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY batch_no DESC) AS age FROM {log} WHERE batch_no > 0)
WHERE age = 1
"""
# Selects the current rows in one scan. It also shuffles the base rows, so use it only for a subset of keys.
_CURRENT_ROWS_OF_KEYS = """
SELECT {columns} FROM (SELECT *, max(batch_no) OVER (PARTITION BY {key}) AS _newest FROM {log})
WHERE batch_no = _newest AND NOT is_removed
"""


@dataclass(frozen=True)
class RevisedTable:
    """The merge-on-read view ``<layer>.<label>`` over ``state.<label>_revisions``. The key must not be null."""

    warehouse: Warehouse
    label: str
    layer: str
    key: Names

    @property
    def view(self) -> Table:
        return self.warehouse.table(self.label, self.layer)

    @property
    def name(self) -> str:
        return self.view.name

    def exists(self) -> bool:
        return self.view.exists()

    def read(self, key_filter: KeyStats | None = None) -> DataFrame:
        """Return the current rows. An optional ``key_filter`` is applied before the latest revisions are resolved."""
        if key_filter is None:
            return self.view.read()
        return self._select(_CURRENT_ROWS_OF_KEYS, key_filter.matching(self._stored()))

    def frozen(self) -> DataFrame:
        """Return a snapshot of the current rows, pinned to the current files so that later writes don't affect it."""
        return self._select(_CURRENT_ROWS, self._log(0).frozen(with_partition=True))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._log(0).replace(rows.withColumn("is_removed", lit(False)))
        self.warehouse.publish_view(
            self.label,
            self.layer,
            self._sql(_CURRENT_ROWS, self._log(0).name, rows.columns),
        )
        return self.read()

    def revise(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``removed`` as a single revision.

        ``rows`` replace all existing rows with the same keys and take precedence over ``removed``. If upserts and
        deletes come from one query, ``rows`` can flag the deletes itself in an ``is_removed`` column.
        The changes are rebalanced into a few files. Disable ``rebalance`` if a shuffle has just sized the partitions.
        """
        changes = (
            rows
            if "is_removed" in rows.columns
            else rows.withColumn("is_removed", lit(False))
        )
        if not self.exists():
            self.replace(changes.where("NOT is_removed").drop("is_removed"))
            return
        if removed is not None:
            tombstones = removed.select(
                *as_name_list(self.key), lit(True).alias("is_removed")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        batch_no = 1 + max(map(int, self._log(0).partitions()), default=0)
        self._log(batch_no).replace_partitions(
            changes.hint("rebalance") if rebalance else changes, [str(batch_no)]
        )
        if batch_no >= MAX_REVISIONS:
            self.compact(REBASE_SHARE)

    def rebuild(self, key_filter: KeyStats, rows: DataFrame) -> None:
        """Replace the rows matching ``key_filter`` with ``rows``, writing only the diff. ``rows`` must have unique keys."""
        key = as_name_list(self.key)
        old = col("old")
        new = col("new")
        versions = {"old": self.read(key_filter), "new": rows}
        old_df, new_df = (
            df.select(*key, struct(*rows.columns).alias(name))
            for name, df in versions.items()
        )
        diff_df = old_df.join(new_df, key, "full").where(~old.eqNullSafe(new))
        value_columns = [
            new[name].alias(name) for name in rows.columns if name not in key
        ]
        self.revise(
            diff_df.select(*key, *value_columns, new.isNull().alias("is_removed"))
        )

    def compact(self, rebase_threshold: float = 0.0) -> None:
        """Merge the revisions into one partition, or into the base if they exceed ``rebase_threshold`` times its rows."""
        log_df = self._stored()
        base_count, delta_count = log_df.agg(
            count_if(col("batch_no") == 0), count_if(col("batch_no") > 0)
        ).first()
        if delta_count > base_count * rebase_threshold:
            self.replace(cluster_by_range(self.read(), self.key))
        else:
            latest_df = self._select(_NEWEST_REVISIONS, log_df).drop("batch_no")
            self._log(1).replace_partitions(
                cluster_by_range(latest_df, self.key),
                self._log(0).partitions() - {"0"} | {"1"},
            )

    def _log(self, batch_no: int) -> Table:
        return self.warehouse.table(
            f"{self.label}_revisions", STATE, by_batch(batch_no)
        )

    def _stored(self) -> DataFrame:
        return self.warehouse.read(f"{self.label}_revisions", STATE)

    def _select(self, template: str, log: DataFrame) -> DataFrame:
        columns = [
            name for name in log.columns if name not in ("is_removed", "batch_no")
        ]
        return log.sparkSession.sql(self._sql(template, "{log}", columns), log=log)

    def _sql(self, template: str, log: str, columns: list[str]) -> str:
        key, select_list = (
            ", ".join(map(ddl.identifier, names))
            for names in (as_name_list(self.key), columns)
        )
        return template.format(
            log=log,
            key=key,
            columns=select_list,
            newest=_NEWEST_REVISIONS.format(log=log, key=key),
        )
