"""Tests for table replace, upsert and append operations, including interrupted writes."""

from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from martworks import Warehouse
from martworks.session import materialize, new_scratch_dir
from martworks.warehouse import by_bucket, by_month
from martworks.warehouse.writes import append_new_rows, compact, export_sorted, upsert
from tests.helpers import Stop, to_multiset, day, create_df

SCHEMA = "id BIGINT, at TIMESTAMP_NTZ"
MONTH_PARTITIONING = by_month("at", "month")
EXISTING_ROWS = [(1, day(1)), (2, day(40)), (2, None), (3, day(70)), (None, day(70))]
BATCH = [(2, day(100)), (2, day(100)), (4, day(71)), (None, day(100))]
EXPECTED_AFTER_UPSERT = [(1, day(1)), (3, day(70)), (None, day(70)), *BATCH]


@pytest.mark.parametrize(
    ("target", "layer", "schema"),
    [
        ("prod", None, "analytics"),
        ("prod", " marts ", "marts"),
        ("dev", "staging", "staging"),
        ("ci", None, "ci"),
    ],
)
def test_layer_overrides_target_schema(spark, tmp_path, target, layer, schema):
    assert Warehouse(spark, str(tmp_path), target).schema_name(layer) == schema


def test_replace_supports_self_overwrite_and_schema_changes(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    snapshot_df = table.frozen()
    assert to_multiset(table.replace(table.read().where("id > 0"))) == to_multiset(
        [(1,), (2,)]
    )
    assert table.replace(table.read().withColumn("twice", col("id") * 2)).columns == [
        "id",
        "twice",
    ]
    assert snapshot_df.count() == 3


def test_managed_table_with_same_name_does_not_take_ownership_of_external_files(
    spark, warehouse, tmp_path
):
    table = warehouse.table("numbers")
    external_dir = str(tmp_path / "attached")
    spark.range(3).write.saveAsTable(table.name)
    spark.range(5).write.parquet(external_dir)
    table.point_at(external_dir, spark.range(5).schema)
    assert table.read().count() == 5
    table.replace(spark.range(2).toDF("other"))
    assert spark.read.parquet(external_dir).count() == 5


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3), stamp="first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(9).selectExpr("id DIV (id - 8) AS id"), stamp="second"
        )
    assert (table.read().count(), table.stamp()) == (3, "first")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("tiny_slices")


@pytest.mark.parametrize(
    "layout",
    [None, MONTH_PARTITIONING, by_bucket("id", 4)],
    ids=["plain", "by month", "by key"],
)
def test_upsert_deletes_by_key_and_inserts_the_whole_batch(
    spark, warehouse, either_join, layout
):
    table = warehouse.table("events", partitioning=layout)
    for batch, expected in [
        (EXISTING_ROWS, EXISTING_ROWS),
        (BATCH, EXPECTED_AFTER_UPSERT),
        ([], EXPECTED_AFTER_UPSERT),
    ]:
        upsert(table, create_df(spark, SCHEMA, batch), "id")
        assert to_multiset(table.read()) == to_multiset(expected)


def test_upsert_rewrites_only_partitions_with_deleted_rows(spark, warehouse):
    table = warehouse.table("events", partitioning=MONTH_PARTITIONING)
    files_before = set(
        table.replace(create_df(spark, SCHEMA, EXISTING_ROWS)).inputFiles()
    )
    upsert(table, create_df(spark, SCHEMA, BATCH), "id")
    files_after = set(table.read().inputFiles())
    assert files_before & files_after == {
        file
        for file in files_before
        if "month=2025-01-01" in file or "month=2025-03-01" in file
    }
    assert table.partitions() == {"2025-01-01", "2025-03-01", "2025-04-01"}
    assert set(warehouse.unused_folders()) == {
        unquote(file).rpartition("/")[0] for file in files_before - files_after
    }


def test_upsert_is_atomic_when_any_alter_statement_fails(spark, warehouse, monkeypatch):
    original_sql, outcomes = spark.sql, []
    for fail_after in count():
        table = warehouse.table(f"events_{fail_after}", partitioning=MONTH_PARTITIONING)
        table.replace(create_df(spark, SCHEMA, EXISTING_ROWS), stamp="old")
        alter_counter = count()

        def run_sql_or_fail(
            statement, alter_counter=alter_counter, fail_after=fail_after
        ):
            if statement.startswith("ALTER") and next(alter_counter) >= fail_after:
                raise Stop
            return original_sql(statement)

        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", run_sql_or_fail)
            try:
                upsert(table, create_df(spark, SCHEMA, BATCH), "id", stamp="new")
                break
            except Stop:
                pass
        reopened_table = warehouse.table(f"events_{fail_after}")
        outcomes.append(reopened_table.stamp())
        assert to_multiset(reopened_table.read().drop("month")) == to_multiset(
            EXISTING_ROWS if outcomes[-1] == "old" else EXPECTED_AFTER_UPSERT
        )
    assert outcomes[0] == "old" and outcomes[-1] == "new"


def test_append_new_rows_deduplicates_and_preserves_existing_files(
    spark, warehouse, either_join
):
    table = warehouse.table("events", partitioning=MONTH_PARTITIONING)
    append_new_rows(table, create_df(spark, SCHEMA, EXISTING_ROWS * 2), "id")
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        append_new_rows(table, create_df(spark, SCHEMA, EXISTING_ROWS + BATCH), "id")
        assert to_multiset(table.read()) == to_multiset(set(EXISTING_ROWS + BATCH))
    assert files_before < set(table.read().inputFiles())


def test_changing_partitioning_requires_full_replace(spark, warehouse):
    monthly_df = warehouse.table("events", partitioning=MONTH_PARTITIONING).replace(
        create_df(spark, SCHEMA, EXISTING_ROWS)
    )
    bucketed_table = warehouse.table("events", partitioning=by_bucket("id", 4))
    with pytest.raises(ValueError, match="not partitioned by"):
        bucketed_table.replace_partitions(create_df(spark, SCHEMA, BATCH), ["0"])
    assert to_multiset(bucketed_table.replace(monthly_df)) == to_multiset(EXISTING_ROWS)


def test_compact_merges_files_and_preserves_rows_and_stamp(spark, warehouse):
    table = warehouse.table("events", partitioning=MONTH_PARTITIONING)
    table.replace(create_df(spark, SCHEMA, EXISTING_ROWS), stamp="monday")
    table.append(create_df(spark, SCHEMA, EXISTING_ROWS))
    for partitions, expected_file_count in [(["2025-01-01"], 7), (None, 4)]:
        compact(table, partitions)
        assert (len(table.read().inputFiles()), table.stamp()) == (
            expected_file_count,
            "monday",
        )
        assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS * 2)
    with pytest.raises(ValueError):
        compact(warehouse.table("events"))


def test_append_to_emptied_partition_does_not_restore_deleted_rows(spark, warehouse):
    table = warehouse.table("events", partitioning=MONTH_PARTITIONING)
    table.replace(create_df(spark, SCHEMA, EXISTING_ROWS))
    table.replace_partitions(create_df(spark, SCHEMA, []), ["2025-01-01"])
    table.append(create_df(spark, SCHEMA, [(9, day(2))]))
    assert to_multiset(
        spark.table(table.name).where("month = '2025-01-01'")
    ) == to_multiset([(9, day(2), date(2025, 1, 1))])


def test_isolated_warehouse_ignores_tables_from_another_root(
    spark, warehouse, tmp_path
):
    warehouse.table("numbers").replace(spark.range(3))
    assert (
        Warehouse(spark, str(tmp_path), prefix=warehouse.prefix)
        .table("numbers")
        .exists()
    )
    assert (
        not Warehouse(spark, str(tmp_path), prefix=warehouse.prefix, isolated=True)
        .table("numbers")
        .exists()
    )


def test_export_is_globally_sorted_in_file_name_order(spark, tmp_path):
    export_sorted(spark.range(5_000).repartition(7), ["id"], str(tmp_path / "export"))
    files = sorted(Path(tmp_path, "export").glob("*.parquet"))
    assert len(files) > 1
    assert [
        value for file in files for value in pq.read_table(file)["id"].to_pylist()
    ] == list(range(5_000))


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_dir(spark, "a") != new_scratch_dir(spark, "a")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_root_in_working_directory_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("martworks.warehouse.layers.is_local", lambda _: False)
    for root in ("warehouse", f"file:{Path.cwd()}/spark-warehouse"):
        with pytest.raises(ValueError, match="executors share"):
            Warehouse(spark, root)
    assert (
        Warehouse(spark, "hdfs://namenode/warehouse").root
        == "hdfs://namenode/warehouse"
    )
