"""Test that salted joins match plain joins and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql.functions import col, create_map, lit, when

from martworks.operators.skew import (
    COPIES_PER_BLOCK,
    count_copies,
    skew_safe_left_join,
    expand_copies,
    find_hot_keys,
    lookup_join,
)
from martworks.session import (
    use_default_settings,
    estimate_size_bytes,
    is_broadcastable,
)
from tests.helpers import to_multiset, create_df, max_task_share, explain_plan


@pytest.fixture
def facts(spark):
    rng = random.Random(1)
    keys = [7] * 100 + [None] * 60 + [404] * 50 + list(range(90))
    return create_df(
        spark, "key BIGINT, amount INT", [(key, rng.randrange(40)) for key in keys]
    )


def test_small_sample_detects_only_the_hot_key(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    hot_keys = find_hot_keys(df, "key")
    assert to_multiset(df.where(hot_keys.contains("key")).distinct()) == to_multiset(
        [(-1,)]
    )
    assert hot_keys.largest_rows == pytest.approx(1_000_000, rel=0.3)
    assert not find_hot_keys(spark.range(3_000_000), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_narrower_key_type(
    spark, tiny_slices, facts, how
):
    lookup_df = create_df(
        spark,
        "key INT, name STRING",
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (500, "e")],
    )
    assert to_multiset(lookup_join(facts, lookup_df, "key", how)) == to_multiset(
        facts.join(lookup_df, "key", how)
    )


def test_skew_safe_left_join_matches_plain_join_with_skewed_facts(
    spark, tiny_slices, facts
):
    lookup_df = create_df(spark, "key INT, name STRING", [(7, "a"), (7, "b"), (8, "c")])
    assert to_multiset(skew_safe_left_join(facts, lookup_df, "key")) == to_multiset(
        facts.join(lookup_df, "key", "left")
    )


def test_skew_safe_left_join_matches_plain_join_with_hot_keys_on_both_sides(
    spark, tiny_slices, facts
):
    rows = (
        [(7, str(n)) for n in range(30)]
        + [(8, "copy")] * 30
        + [(None, "x")] * 30
        + [(500, "y")] * 30
        + [(9, None)]
    )
    lookup_df = create_df(spark, "key INT, name STRING", rows)
    assert to_multiset(skew_safe_left_join(facts, lookup_df, "key")) == to_multiset(
        facts.join(lookup_df, "key", "left")
    )


def test_lookup_join_distributes_hot_key_across_tasks(spark, tiny_slices):
    df = spark.range(2_000).selectExpr("id", "id DIV 2000 AS key")
    lookup_df = create_df(spark, "key BIGINT", [(0,), (1,)])
    assert max_task_share(df.join(lookup_df, "key", "left")) == 1
    assert max_task_share(lookup_join(df, lookup_df, "key")) < 0.5


def test_lookup_join_distributes_duplicates_from_one_partition_across_tasks(
    spark, tiny_slices
):
    df = (
        create_df(spark, "key BIGINT", [(0,)] * 500)
        .coalesce(1)
        .withColumn("notes", create_map(lit(1), "key"))
    )
    assert (
        max_task_share(
            lookup_join(df, create_df(spark, "key BIGINT", [(0,), (1,)]), "key")
        )
        < 0.5
    )


def test_highly_compressed_duplicates_are_detected_as_skew_and_not_broadcast(
    spark, tmp_path
):
    spark.range(3_000_000).selectExpr("7L AS key", "'copy' AS name").write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    facts_df = spark.range(10).toDF("key")
    assert estimate_size_bytes(duplicates_df) < 200_000
    assert not is_broadcastable(duplicates_df) and find_hot_keys(duplicates_df, "key")
    assert "Broadcast" not in explain_plan(
        skew_safe_left_join(facts_df, duplicates_df, "key")
    ) + explain_plan(lookup_join(facts_df, duplicates_df, "key"))


def test_lookup_is_broadcast_only_within_threshold(spark, facts):
    lookup_df = spark.range(10).toDF("key")

    def run_join(threshold):
        settings = {
            "spark.martworks.minSliceRows": "4",
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        }
        with use_default_settings(spark, settings):
            joined_df = lookup_join(facts, lookup_df, "key", "inner")
            return explain_plan(joined_df), to_multiset(joined_df)

    (broadcast_plan, broadcast_rows), (salted_plan, salted_rows) = run_join(
        "80"
    ), run_join("79")
    assert "Broadcast" in broadcast_plan and "_salt" not in broadcast_plan
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan
    assert broadcast_rows == salted_rows == to_multiset(facts.join(lookup_df, "key"))


def test_expand_copies_restores_and_numbers_duplicates(spark, facts):
    assert to_multiset(
        expand_copies(count_copies(facts, "copy"), "copy").drop("copy")
    ) == to_multiset(facts)
    num_copies = 3 * COPIES_PER_BLOCK + 1
    expanded_df = expand_copies(
        create_df(spark, "key INT, copy BIGINT", [(1, num_copies), (2, 0)]), "copy"
    )
    assert to_multiset(expanded_df) == to_multiset(
        (1, copy_number) for copy_number in range(1, num_copies + 1)
    )
