"""Tests for joining batch keys to a stored table: broadcast and shuffle equivalence, and the broadcast threshold."""

import pytest
from pyspark.sql.functions import col

from martworks.operators import keys
from martworks.operators.incremental import diff_rows
from martworks.operators.keys import collect_key_stats, prune_lookup
from martworks.sources.raw import read_raw
from tests.helpers import (
    to_multiset,
    day,
    max_fixed_shuffle_partitions,
    create_df,
    explain_plan,
)

VALUES_BY_TYPE = {
    "BIGINT": [-(2**40), -1, 0, 7, 2**40],
    "STRING": ["", "B", "a", "～", "😀"],
    "TIMESTAMP_NTZ": [day(-20_000), day(1), day(68.1), day(68.2), day(400)],
}


@pytest.mark.parametrize("bound", [0, 10_000], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
def test_splits_table_into_matched_and_unmatched_rows(
    spark, tiny_slices, monkeypatch, kind, bound
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", bound)
    values = VALUES_BY_TYPE[kind]
    schema = f"key {kind}, part INT"
    target_rows = [
        (value, part) for value in [*values, None] for part in (1, 2, None)
    ] + [(values[1], 1)] * 30
    batch_rows = [
        (values[1], 1),
        (values[1], 1),
        (values[3], 2),
        (values[2], None),
        (None, 1),
    ]
    key_stats = collect_key_stats(
        create_df(spark, schema, batch_rows), ["key", "part"], col("part")
    )
    target_df = create_df(spark, schema, target_rows)
    expected_matches = to_multiset(
        row for row in target_rows if row in batch_rows and None not in row
    )

    assert (key_stats.is_broadcast, key_stats.partitions) == (
        bound > 0,
        {"1", "2", None},
    )
    assert (
        to_multiset(key_stats.matching(target_df))
        == expected_matches
        <= to_multiset(key_stats.narrow(target_df))
        <= to_multiset(target_rows)
    )
    assert (
        to_multiset(key_stats.others(target_df))
        == to_multiset(target_rows) - expected_matches
    )


def test_empty_batch_matches_no_rows(spark):
    key_stats = collect_key_stats(spark.range(0), "id")
    target_df = spark.range(3)
    assert not key_stats.partitions
    assert (
        key_stats.matching(target_df).count(),
        key_stats.others(target_df).count(),
    ) == (0, 3)


def test_broadcast_threshold_uses_bytes_not_row_count(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 1_000)
    for key_length, is_broadcast in [(10, True), (1_000, False)]:
        batch_df = create_df(spark, "key STRING", [("k" * key_length,)])
        assert (
            "Broadcast"
            in explain_plan(collect_key_stats(batch_df, "key").others(batch_df))
        ) == is_broadcast


def test_small_batch_avoids_shuffle_and_pushes_down_key_range(spark, odd_dir):
    key_stats = collect_key_stats(spark.range(5, 9).toDF("order_id"), "order_id")
    plan = explain_plan(
        key_stats.matching(read_raw(spark, odd_dir, "raw_orders")), "formatted"
    )
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,8)" in plan
    assert "hashpartitioning" not in plan


def test_large_lookup_is_pruned_to_batch_keys(spark):
    batch_df = create_df(spark, "id BIGINT", [(3,), (3,), (None,), (70,)])
    small_df = spark.range(99)
    large_df = spark.range(10**7)
    assert prune_lookup(small_df, batch_df, "id") is small_df
    assert to_multiset(prune_lookup(large_df, batch_df, "id")) == to_multiset(
        [(3,), (70,)]
    )


def test_shuffle_join_partitions_scale_with_row_count(spark, task_rows):
    target_df = create_df(spark, "key BIGINT", [(key,) for key in [*range(150), None]])
    key_stats = collect_key_stats(
        create_df(spark, "key BIGINT", [(key,) for key in [*range(25), None] * 2]),
        "key",
    )
    assert (
        max_fixed_shuffle_partitions(explain_plan(key_stats.others(target_df)), "key")
        * task_rows
        >= 200
    )
    assert to_multiset(key_stats.others(target_df)) == to_multiset(
        (key,) for key in [*range(25, 150), None]
    )
    assert to_multiset(key_stats.matching(target_df)) == to_multiset(
        (key,) for key in range(25)
    )


def test_diff_rows_partitions_scale_with_row_count(spark, task_rows):
    target_df = create_df(
        spark, "key BIGINT", [(key,) for key in [*range(100), None, None]]
    )
    expected_df = create_df(
        spark, "key BIGINT", [(key,) for key in [*range(100), 7, None]]
    )
    diff_df = diff_rows(target_df, expected_df)
    assert max_fixed_shuffle_partitions(explain_plan(diff_df), "key") * task_rows >= 200
    assert to_multiset(diff_df) == to_multiset([(None, 1), (7, -1)])
