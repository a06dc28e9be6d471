"""A warehouse with one schema per layer and one for its target environment."""

from __future__ import annotations

from pathlib import Path
from threading import Lock
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from martworks.session import OwnedDirs, is_local
from martworks.warehouse import ddl
from martworks.warehouse.run_log import RunLog
from martworks.warehouse.tables import (
    HOME,
    STAMP,
    Partitioning,
    Table,
    to_absolute_path,
    by_bucket,
    partition_by_column,
    by_day,
    by_month,
    get_input_dirs,
)

LAYERS = STAGING, MARTS, SNAPSHOTS, AUDIT, STATE = (
    "staging",
    "marts",
    "snapshots",
    "audit",
    "state",
)

# The schema that holds each target's raw tables. Other targets use their own name as the schema name.
TARGET_SCHEMAS = {"dev": "dev", "prod": "analytics"}
PERIODS = {"month": by_month, "day": by_day}


class Warehouse:
    """Tables and views in the session catalog, with their files under ``root``.

    ``prefix`` is prepended to every schema name so that several warehouses can share a catalog. An ``isolated``
    warehouse treats tables created under another root as missing, so with a new root it starts empty.

    A partition is the smallest unit of rewrite, so a large warehouse should use many. Tables partitioned by key
    have ``buckets`` partitions, and tables partitioned by time have one per ``period``: ``month`` or ``day``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = "dev",
        *,
        prefix: str = "",
        buckets: int = 8,
        period: str = "month",
        isolated: bool = False,
    ) -> None:
        if period not in PERIODS:
            raise ValueError(
                f"The period is one of {', '.join(PERIODS)}, not {period!r}."
            )
        if not is_local(spark) and _is_in_working_dir(root):
            raise ValueError(
                f"{root} lies in this machine's working folder. Name one that all executors share."
            )
        self.spark = spark
        self.root = to_absolute_path(root)
        self.target = target
        self.prefix = prefix
        self.buckets = buckets
        self.period = period
        self.isolated = isolated
        self.run_log = RunLog(prefix + target)
        self._own_folders = OwnedDirs()
        self._created: set[str] = set()
        self._creating = Lock()

    def schema_name(self, layer: str | None = None) -> str:
        """Return the prefix plus the trimmed layer name for any target, or plus the target's schema if no layer is set."""
        return self.prefix + (
            (layer or "").strip() or TARGET_SCHEMAS.get(self.target, self.target)
        )

    def by_key(self, column: str) -> Partitioning:
        """Return the hash partitioning for tables that are looked up by ``column``."""
        return by_bucket(column, self.buckets)

    def by_time(self, column: str, label: str) -> Partitioning:
        """Return the time partitioning on ``column``. It adds a ``<label>_month`` or ``<label>_day`` column."""
        return PERIODS[self.period](column, f"{label}_{self.period}")

    def table(
        self,
        name: str,
        layer: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a handle to the named table, creating its catalog schema if it does not exist."""
        schema = self.schema_name(layer)
        location = f"{self.root}/{schema}"
        with self._creating:
            if schema not in self._created:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {ddl.identifier(schema)} LOCATION {ddl.text(location)}"
                )
                self._created.add(schema)
        identifier = ddl.identifier(schema, name)
        return Table(
            self.spark,
            identifier,
            f"{location}/{name}",
            partitioning,
            self.isolated,
            self._own_folders,
        )

    def stored(self, name: str, layer: str | None = None) -> Table:
        """Return a handle to an existing table for maintenance, with its partition column read from the catalog."""
        table = self.table(name, layer)
        if (
            not table.exists()
            or self.spark.catalog.getTable(table.name).tableType == "VIEW"
        ):
            raise LookupError(f"{table.name} is no stored table.")
        partition_columns = [
            column.name
            for column in self.spark.catalog.listColumns(table.name)
            if column.isPartition
        ]
        if len(partition_columns) > 1:
            raise ValueError(f"{table.name} is partitioned by more than one column.")
        return (
            self.table(name, layer, partition_by_column(partition_columns[0]))
            if partition_columns
            else table
        )

    def read(self, name: str, layer: str | None = None) -> DataFrame:
        """Read a table or view by name, with all its columns."""
        return self.table(name, layer).read()

    def publish_view(
        self, name: str, layer: str | None, query: str, stamp: str | None = None
    ) -> None:
        """Create or replace a view. It is not materialized, so it always reflects the current data in its tables."""
        view = self.table(name, layer)
        properties = ddl.format_table_properties({HOME: view.home, STAMP: stamp or ""})
        self.spark.sql(f"CREATE OR REPLACE VIEW {view.name} {properties} AS {query}")

    def contents(self, layer: str | None = None) -> dict[str, str]:
        """Map the name of each catalog object in a layer to its type, ``view`` or ``table``."""
        schema = ddl.identifier(self.schema_name(layer))
        if not self.spark.catalog.databaseExists(schema):
            return {}
        entries = [
            entry
            for entry in self.spark.catalog.listTables(schema)
            if not entry.isTemporary
        ]
        return {
            entry.name: "view" if entry.tableType == "VIEW" else "table"
            for entry in entries
        }

    def unused_folders(self) -> list[str]:
        """List this warehouse's table directories that are no longer referenced by any table.

        Nothing is deleted here, since a query may still be reading an earlier version. Expire these directories
        according to your own retention policy, while no job is writing.
        """

        def parse_table_id(path: str) -> tuple[str, ...]:
            return tuple(
                path.partition(f"{urlparse(self.root).path}/")[2].split("/")[:2]
            )

        all_dirs = get_input_dirs(
            self.spark.read.load(self.root, "binaryFile", recursiveFileLookup=True)
        )
        schemas = {parse_table_id(path)[0] for path in all_dirs} | {
            self.schema_name(layer) for layer in LAYERS
        }
        tables = {
            (schema, name)
            for schema in schemas
            for name, object_type in self.contents(
                schema.removeprefix(self.prefix)
            ).items()
            if object_type == "table" and schema.startswith(self.prefix)
        }
        referenced_dirs = set().union(
            *[
                get_input_dirs(self.spark.table(ddl.identifier(*table)))
                for table in tables
            ]
        )
        return sorted(
            path
            for path in all_dirs - referenced_dirs
            if parse_table_id(path) in tables
        )


def _is_in_working_dir(root: str) -> bool:
    """Return True if ``root`` is a relative path or Spark's default warehouse directory."""
    uri = urlparse(root)
    path = Path(uri.path)
    return uri.scheme in ("", "file") and (
        not path.is_absolute() or path == Path.cwd() / "spark-warehouse"
    )
