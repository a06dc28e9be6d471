"""Catalog tables that are updated by writing to a new directory and switching the table location.

Spark's overwrite deletes a table's files before the new ones exist, and cannot read the table it is
replacing. Writing to a new directory and then switching locations avoids both problems: a job that
fails midway leaves the existing data intact. The switch is recorded in a table property first, so the
next job to open the table completes an interrupted switch. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from martworks.functions.times import day_of, month_of
from martworks.session import (
    OwnedDirs,
    list_dir,
    dir_exists,
    move_files,
    qualify_path,
    list_subdirs,
)
from martworks.warehouse import ddl

HOME = "martworks.home"
STAMP = "martworks.stamp"
SWITCH = "martworks.switch"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark splits partitions by compressed size, which stays low for repetitive rows, so salt each partition first.
WRITERS_PER_PARTITION = 8

Partitions = Collection[str | None]


@dataclass(frozen=True)
class Partitioning:
    """A partition ``column`` and the expression (``value``) that computes it, optionally from a ``source`` column.

    Rows are shuffled by partition before writing to limit the number of files per partition. Disable
    ``rebalance`` when a write targets only one or two partitions.
    """

    column: str
    source: str | None
    value: Callable[[], Column]
    rebalance: bool = True

    def values_in(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values of ``rows`` as strings."""
        values_df = rows.select(self.value().alias("value")).distinct()
        return {
            row.value for row in values_df.select(col("value").cast("string")).collect()
        }


def by_month(source: str, column: str) -> Partitioning:
    """Partition by calendar month, using the first day of the month as the partition value."""
    return Partitioning(column, source, lambda: month_of(source))


def by_day(source: str, column: str, rebalance: bool = True) -> Partitioning:
    """Partition by calendar day."""
    return Partitioning(column, source, lambda: day_of(source), rebalance)


def by_bucket(source: str, buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets. The column name includes the count so changes are detected."""
    return Partitioning(
        f"bucket_of_{buckets}", source, lambda: pmod(xxhash64(source), lit(buckets))
    )


def by_batch(batch_id: int) -> Partitioning:
    """Partition by streaming micro-batch. All rows are written to the partition for ``batch_id``."""
    return Partitioning(
        "batch_no", None, lambda: lit(batch_id).cast("bigint"), rebalance=False
    )


def partition_by_column(column: str) -> Partitioning:
    """Partition by an existing column, without shuffling before the write."""
    return Partitioning(column, None, lambda: col(column), rebalance=False)


@dataclass
class Table:
    """A handle to a Parquet table that may not exist yet. Each job gets its own from ``Warehouse.table``.

    Each write can include a ``stamp``, an idempotency marker stored with the table. A job that finds its own
    stamp knows the step has already completed. Partition-level writes keep the current stamp unless given a new one.
    """

    spark: SparkSession
    name: str
    home: str
    partitioning: Partitioning | None = None
    isolated: bool = False
    own_folders: OwnedDirs = field(default_factory=OwnedDirs, repr=False, compare=False)
    _is_known_whole: bool = field(default=False, init=False, repr=False)

    def exists(self) -> bool:
        return self._is_known_whole or self._properties() is not None

    def stamp(self) -> str | None:
        return (self._properties() or {}).get(STAMP) or None

    def partitions(self) -> set[str | None]:
        """Return the partition values registered in the catalog, as strings."""
        return {
            parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only the given partitions, without the derived partition column."""
        if not self.exists():
            raise LookupError(f"Table {self.name} has not been built.")
        df = self.spark.table(self.name)
        if self.partitioning is None:
            return df
        column = self.partitioning.column
        if column not in df.columns:
            raise ValueError(
                f"{self.name} is not partitioned by {column}. Rebuild it to change its layout."
            )
        if partitions is not None:
            df = df.where(_in_partitions(col(column), partitions))
        return df.drop(column)

    def partition_text(self) -> Column:
        """Return the partition column of ``placed`` cast to string, or null for an unpartitioned table."""
        return (col(self.partitioning.column) if self.partitioning else lit(None)).cast(
            "string"
        )

    def placed(self, partitions: Partitions | None = None) -> DataFrame:
        """Like ``read``, but include the partition column, as ``rewrite`` expects."""
        self.read()
        df = self.spark.table(self.name)
        if self.partitioning is None or partitions is None:
            return df
        return df.where(_in_partitions(col(self.partitioning.column), partitions))

    def frozen(self, with_partition: bool = False) -> DataFrame:
        """Read a snapshot pinned to the current directories, so replacing the table doesn't change the result."""
        df = self.read()
        if self.partitioning is None:
            return df
        if not (input_dirs := get_input_dirs(df)):
            return (self.spark.table(self.name) if with_partition else df).where(
                lit(False)
            )
        snapshot_df = self.spark.read.schema(df.schema).parquet(*input_dirs)
        if not with_partition:
            return snapshot_df
        column = self.spark.table(self.name).schema[self.partitioning.column]
        partition_value = substring_index(
            substring_index("_metadata.file_path", f"/{column.name}=", -1), "/", 1
        )
        return snapshot_df.withColumn(
            column.name, partition_value.try_cast(column.dataType)
        )

    def new_folder(self) -> str:
        return self.own_folders.new(self.home)

    def replace(self, rows: DataFrame, stamp: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return its new contents."""
        partitioned_df = self.laid_out(rows)
        self.point_at(self._write(partitioned_df), partitioned_df.schema, stamp)
        return self.read()

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Partitions,
        stamp: str | None = None,
        retained_df: DataFrame | None = None,
        extended: Partitions = (),
    ) -> None:
        """Overwrite the given partitions with the matching ``rows``, leaving all other partitions untouched.

        ``retained_df`` holds additional rows read from these partitions without a shuffle, copied file by file.
        Partitions listed in ``extended`` keep their existing files and are appended to in the same commit.
        """
        filtered_df = rows.where(_in_partitions(self.partitioning.value(), partitions))
        if not self.exists():
            self.replace(filtered_df, stamp)
            return
        output_df = self.laid_out(filtered_df.to(self.read().schema))
        if retained_df is not None:
            output_df = output_df.unionByName(
                retained_df.withColumn(
                    self.partitioning.column, self.partitioning.value()
                )
            )
        self._switch(
            self._write(output_df), partitions, stamp or self.stamp(), extended
        )

    def rewrite(self, partitioned_df: DataFrame, partitions: Partitions) -> None:
        """Rewrite the partitions with one file per task and partition of ``partitioned_df``, keeping the stamp."""
        folder = self._write(partitioned_df, maxRecordsPerFile=0)
        self._switch(folder, partitions if self.partitioning else None, self.stamp())

    def free_replaced(self) -> list[str]:
        """Delete the directories written by this run that the table no longer references.

        This invalidates DataFrames over earlier table versions. Stale directories of other runs are kept and returned.
        """
        active_dirs = {
            qualify_path(self.spark, folder) for folder in get_input_dirs(self.placed())
        }
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        # New partitions are created under the table location, so keep it even when it holds no data.
        required_dirs = active_dirs | {
            qualify_path(self.spark, fn(details["Location"])) for fn in (str, unquote)
        }

        def find_stale_dirs(parent: str) -> Iterator[str]:
            for folder in list_subdirs(self.spark, parent):
                qualified_path = qualify_path(self.spark, folder)
                if qualified_path in active_dirs:
                    continue
                is_required = any(
                    f"{path}/".startswith(f"{qualified_path}/")
                    for path in required_dirs
                )
                yield from find_stale_dirs(folder) if is_required else [folder]

        stale_dirs = (
            sorted(find_stale_dirs(self.home))
            if dir_exists(self.spark, self.home)
            else []
        )
        return [
            folder
            for folder in stale_dirs
            if not self.own_folders.remove(self.spark, folder)
        ]

    def append(self, rows: DataFrame, partitions: Partitions | None = None) -> None:
        """Append rows to the table in place. Pass their ``partitions``, if known, to avoid a scan."""
        rows = rows.to(self.read().schema)
        if self.partitioning:
            # Register partitions first, or a failure could leave files invisible to readers until a later append.
            partitions = (
                self.partitioning.values_in(rows) if partitions is None else partitions
            )
            # Even re-adding an existing partition would invalidate every cached result read from the table.
            missing = set(partitions) - self.partitions()
            self._alter_partitions(
                "ADD IF NOT EXISTS", " ", [self._spec(value) for value in missing]
            )
        self.laid_out(rows).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def set_stamp(self, stamp: str | None) -> None:
        self._alter(f"SET {ddl.format_table_properties({STAMP: stamp or ''})}")

    def point_at(
        self, folder: str, schema: StructType, stamp: str | None = None
    ) -> None:
        """Point the table at the Parquet files in ``folder``, creating or recreating it if needed."""
        folder = to_absolute_path(folder)
        # A table created elsewhere may be managed, in which case Spark would own the directory and could delete it.
        is_owned = HOME in (self._properties() or {})
        if is_owned and ddl.columns(self.spark.table(self.name).schema) == ddl.columns(
            schema
        ):
            self._switch(folder, None, stamp)
            return
        switch = {"folder": folder, "emptied": None, "stamp": stamp}
        partition_ddl, props = "", {STAMP: stamp or ""}
        if self.partitioning:
            switch["column"] = self.partitioning.column
            partition_ddl = f"PARTITIONED BY ({ddl.identifier(switch['column'])})"
            props = {SWITCH: json.dumps(switch)}
        self._is_known_whole = False
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({ddl.columns(schema)}) USING parquet {partition_ddl} "
            f"LOCATION {ddl.text(folder)} {ddl.format_table_properties({HOME: self.home, **props})}"
        )
        if self.partitioning:
            self._finish_switch(**switch)
        self._is_known_whole = True

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance to avoid small files while spreading large partitions over tasks."""
        if self.partitioning is None:
            return rows
        column = self.partitioning.column
        partitioned_df = rows.withColumn(column, self.partitioning.value())
        if not self.partitioning.rebalance:
            return partitioned_df
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
            # The rebalance hint requires AQE, which Spark disables in stateful streaming queries.
            return partitioned_df.repartitionByRange(column, xxhash64(*rows.columns))
        salted_df = partitioned_df.withColumn(
            "_writer", spark_partition_id() % WRITERS_PER_PARTITION
        )
        return salted_df.hint("rebalance", column, "_writer").drop("_writer")

    def _write(self, partitioned_df: DataFrame, **options: int) -> str:
        folder = self.new_folder()
        column = self.partitioning.column if self.partitioning else None
        partitioned_df.write.options(**options).parquet(folder, partitionBy=column)
        return folder

    def _properties(self) -> dict[str, str] | None:
        """Complete any interrupted switch and return the table properties, or None if the table does not exist."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        props = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if self.isolated and props.get(HOME) != self.home:
            return None
        if props.get(SWITCH):
            self._finish_switch(**json.loads(props[SWITCH]))
            return self._properties()
        self._is_known_whole = True
        return props

    def _switch(
        self,
        folder: str,
        partitions: Partitions | None,
        stamp: str | None,
        extended: Partitions = (),
    ) -> None:
        emptied = (
            None
            if partitions is None
            else list(set(partitions) - set(self._written(folder)) - set(extended))
        )
        emptied = emptied and list(self.partitions().intersection(emptied))
        append_dirs = sorted(get_input_dirs(self.read(extended))) if extended else []
        switch = {
            "folder": folder,
            "emptied": emptied,
            "stamp": stamp,
            "extended": append_dirs,
        }
        if self.partitioning:
            switch["column"] = self.partitioning.column
        self._is_known_whole = False
        self._alter(f"SET {ddl.format_table_properties({SWITCH: json.dumps(switch)})}")
        self._finish_switch(**switch)
        self._is_known_whole = True

    def _finish_switch(
        self,
        folder: str,
        emptied: Partitions | None,
        stamp: str | None,
        column: str | None = None,
        extended: Collection[str] = (),
    ) -> None:
        """Apply a pending switch idempotently. ``emptied`` lists partitions to drop; None drops all not written.

        ``extended`` lists the directories of partitions that keep their location and have new files moved in.
        """
        self._alter(f"SET LOCATION {ddl.text(folder)}")
        if column:
            written = self._written(folder)
            for partition_dir in extended:
                if staged_dir := written.pop(
                    parse_partition_value(partition_dir.rpartition("/")[2]), None
                ):
                    move_files(self.spark, staged_dir, partition_dir)
            if extended:
                self.spark.catalog.refreshTable(self.name)
            outdated = self.partitions() if emptied is None else {*emptied, *written}
            self._alter_partitions(
                "DROP IF EXISTS",
                ", ",
                [self._spec(value, column) for value in outdated],
            )
            add_specs = [
                f"{self._spec(value, column)} LOCATION {ddl.text(path)}"
                for value, path in written.items()
            ]
            self._alter_partitions("ADD", " ", add_specs)
        self._alter(
            f"SET {ddl.format_table_properties({SWITCH: '', STAMP: stamp or ''})}"
        )

    def _written(self, folder: str) -> dict[str | None, str]:
        """Map each partition value found in ``folder`` to its path."""
        names = list_dir(self.spark, folder)
        return {
            parse_partition_value(name): f"{folder}/{name}"
            for name in names
            if "=" in name
        }

    def _spec(self, value: str | None, column: str | None = None) -> str:
        return f"PARTITION ({ddl.identifier(column or self.partitioning.column)} = {ddl.text(value)})"

    def _alter_partitions(self, action: str, separator: str, specs: list[str]) -> None:
        if specs:
            self._alter(f"{action} {separator.join(specs)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def to_absolute_path(path: str) -> str:
    """Make a path absolute, or the catalog would resolve it against its own directory instead of the working one."""
    return path.rstrip("/") if urlparse(path).scheme else os.path.abspath(path)


def get_input_dirs(rows: DataFrame) -> set[str]:
    return {unquote(file).rpartition("/")[0] for file in rows.inputFiles()}


def parse_partition_value(dir_name: str) -> str | None:
    value = unquote(dir_name.split("=", 1)[1])
    return None if value == NULL_PARTITION else value


def _in_partitions(value: Column, partitions: Partitions) -> Column:
    predicate = value.isin(
        [partition for partition in partitions if partition is not None]
    )
    return predicate | value.isNull() if None in partitions else predicate
