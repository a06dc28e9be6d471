"""Tests for tables that write only changed rows and tables that compact their micro-batches."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martworks.models.staging import stg_customers
from martworks.operators.keys import collect_key_stats
from martworks.plans.customers import update_customer_figures
from martworks.plans.history import merge_profile_changes
from martworks.session import cached
from martworks.sources.landing import (
    split_into_deliveries,
    write_to_landing,
    read_landing_stream,
)
from martworks.sources.raw import read_raw
from martworks.streaming.orders import upsert_arriving_orders
from martworks.streaming.profiles import update_profile_versions
from martworks.streaming.totals import update_customer_totals
from martworks.warehouse import RevisedTable, by_batch, revisions, writes
from tests.helpers import to_multiset, with_read_counter, create_df, explain_plan

SCHEMA = "key INT, value INT"


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(revisions, "MAX_REVISIONS", 3)
    table = RevisedTable(warehouse, "values", "marts", "key")
    rng = random.Random(0)
    expected = dict.fromkeys(range(50), 0)
    table.replace(create_df(spark, SCHEMA, expected.items()))
    snapshot_df = table.frozen()
    partition_history = []
    for revision in range(1, 7):
        updates, deleted_keys = dict.fromkeys(rng.sample(range(55), 2), revision), [
            revision,
            rng.randrange(3),
        ]
        table.revise(
            create_df(spark, SCHEMA, updates.items()),
            create_df(spark, "key INT", zip(deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
        assert to_multiset(warehouse.read("values", "marts")) == to_multiset(
            expected.items()
        )
        partition_history.append(
            warehouse.table("values_revisions", "state").partitions()
        )
    assert (
        {"0", "1"} in partition_history[2:]
        and {"0"} in partition_history
        and max(map(len, partition_history)) == 3
    )
    assert to_multiset(snapshot_df) == to_multiset((key, 0) for key in range(50))
    key_stats = collect_key_stats(create_df(spark, "key INT", zip(range(10))), "key")
    assert to_multiset(table.read(key_stats)) == to_multiset(
        row for row in expected.items() if row[0] < 10
    )


def test_read_by_keys_returns_all_latest_rows_in_one_scan(
    spark, warehouse, either_match
):
    table = RevisedTable(warehouse, "values", "marts", "key")
    table.replace(
        create_df(spark, SCHEMA, [(1, None), (1, None), (2, 0), (3, 0), (4, 0), (5, 0)])
    )
    table.revise(
        create_df(spark, SCHEMA, [(2, 1), (2, 1)]),
        create_df(spark, "key INT", zip([3, 4])),
    )
    table.revise(create_df(spark, SCHEMA, [(4, 2)]))
    result_df = table.read(
        collect_key_stats(
            create_df(spark, "key INT", zip([1, 1, 2, 3, 4, None])), "key"
        )
    )
    assert explain_plan(result_df).count("FileScan") == 1
    assert to_multiset(result_df) == to_multiset(
        [(1, None), (1, None), (2, 1), (2, 1), (4, 2)]
    )


def test_rebuild_writes_only_changed_rows_and_tombstones(spark, warehouse):
    table = RevisedTable(warehouse, "values", "marts", "key")
    table.replace(create_df(spark, SCHEMA, [(1, None), (2, 0), (3, None), (5, 0)]))
    key_stats = collect_key_stats(create_df(spark, "key INT", zip(range(5))), "key")
    table.rebuild(key_stats, create_df(spark, SCHEMA, [(1, None), (2, None), (4, 1)]))
    revision_df = warehouse.table("values_revisions", "state", by_batch(1)).read(["1"])
    assert to_multiset(revision_df) == to_multiset(
        [(2, None, False), (3, None, True), (4, 1, False)]
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, None), (2, None), (4, 1), (5, 0)]
    )


@pytest.mark.parametrize(
    ("job", "source", "is_stream"),
    [
        (merge_profile_changes, "raw_customer_profile_history", False),
        (update_profile_versions, "raw_customer_profile_history", True),
        (update_customer_figures, "raw_orders", False),
        (update_customer_totals, "raw_orders", True),
        (upsert_arriving_orders, "raw_orders", True),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_daily_increment_writes_under_ten_percent_of_table(
    spark, warehouse, sample_dir, tmp_path, job, source, is_stream
):
    read_source = partial(read_raw, spark, sample_dir(0.1))
    landing_dir = str(tmp_path / "landing")
    static_dfs = (
        [stg_customers(read_source("raw_customers"))]
        if job is upsert_arriving_orders
        else []
    )
    for batch_df in split_into_deliveries(
        read_source(source), [datetime(2025, 12, 15), datetime(2025, 12, 16)]
    )[:2]:
        files_before = set(Path(warehouse.root).rglob("*.parquet"))
        if is_stream:
            write_to_landing(batch_df, landing_dir)
        table = job(
            warehouse,
            read_landing_stream(spark, landing_dir, source) if is_stream else batch_df,
            *static_dfs,
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(warehouse.root).rglob("*.parquet")) - files_before
    )
    assert 0 < rows_written < table.read().count() / 10


def test_write_micro_batch_compacts_older_batches_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(writes, "BATCHES_PER_FOLD", 3)
    table = warehouse.table("seen", "state", by_batch(0))
    batch_ids = [1, 2, 3, 3, 4, 7, 8, 10, 11, 12, 12]
    for batch_id in batch_ids:
        writes.write_micro_batch(
            table,
            create_df(spark, SCHEMA, [(-batch_id, batch_id)]),
            batch_id,
            "key",
            stamp=f"batch {batch_id}",
        )
    assert (table.partitions(), table.stamp()) == ({"0", "9", "12"}, "batch 12")
    assert to_multiset(table.read()) == to_multiset(
        (-batch_id, batch_id) for batch_id in set(batch_ids)
    )


def test_append_does_not_recompute_rows_cached_from_target_table(spark, warehouse):
    table = warehouse.table("log", "state", warehouse.by_key("key"))
    existing_df, read_counter = with_read_counter(
        table.replace(create_df(spark, SCHEMA, [(1, 0), (None, 0)]))
    )
    with cached(existing_df):
        existing_df.count()
        table.append(existing_df)
    assert read_counter.value == 2
    table.append(create_df(spark, SCHEMA, [(key, 1) for key in range(20)]))
    assert to_multiset(table.read()) == to_multiset(
        [(1, 0), (None, 0)] * 2 + [(key, 1) for key in range(20)]
    )
