"""Test sliced windows, as-of joins, quantiles and connected components against brute-force results."""

import math
import random
import statistics
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql.functions import count_distinct

from martworks.operators import sequences as steps
from martworks.operators.asof import as_of_join
from martworks.operators.components import connected_components
from martworks.operators.ranking import cumulative_counts, median, quantile
from tests.helpers import to_multiset, day, create_df, max_task_share, explain_plan


def nulls_first(values):
    return tuple((value is not None, value) for value in values)


def brute_force_sequences(rows, keyed):
    sorted_rows = sorted(
        rows, key=lambda row: nulls_first(row if keyed else (*row[1:], row[0]))
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0] if keyed else None):
        group = list(group)
        values = [row[2] for row in group]
        for i, row in enumerate(group):
            preceding_values = [value for value in values[:i] if value is not None]
            running_values = [value for value in values[: i + 1] if value is not None]
            lag_and_lead = ([None, *values][i], [*values, None][i + 1])
            sums = (sum(running_values), sum(filter(None, values)))
            yield *row, *lag_and_lead, [None, *running_values][-1], max(
                preceding_values, default=None
            ), i + 1, *sums


@pytest.mark.parametrize("copies", [0, 150])
@pytest.mark.parametrize("keyed", [True, False])
def test_sliced_window_functions_match_brute_force(spark, tiny_slices, keyed, copies):
    rng = random.Random(copies)
    rows = [
        tuple(
            map(
                rng.choice,
                (
                    [1, 1, 1, None, rng.randrange(40)],
                    [None, *range(99)],
                    [None, None, -4, 3, 9],
                ),
            )
        )
        for _ in range(300)
    ] + [(1, 50, 2)] * copies
    df = create_df(spark, "key INT, time INT, value INT", rows)
    annotated = steps.build_sliced_window(
        df, "key" if keyed else [], ["time", "value", "key"]
    ).annotate(
        before=steps.lag("value"),
        after=steps.lead("value"),
        seen=steps.last_non_null("value"),
        record=steps.preceding_max("value"),
        place=steps.position(),
        so_far=steps.running_sum("value"),
        overall=steps.total("value"),
    )
    assert to_multiset(annotated.to_frame()) == to_multiset(
        brute_force_sequences(rows, keyed)
    )


@pytest.mark.parametrize(
    "time", ["id", "id DIV 2000"], ids=["one key", "one row copied"]
)
def test_sliced_window_sorts_hot_key_across_tasks(spark, tiny_slices, time):
    df = spark.range(2_000).selectExpr("id DIV 2000 AS key", f"{time} AS time")
    numbered_df = (
        steps.build_sliced_window(df, "key", ["time"])
        .annotate(place=steps.position())
        .to_frame()
    )
    assert to_multiset(numbered_df.select("place")) == to_multiset(
        (row_number,) for row_number in range(1, 2_001)
    )
    assert max_task_share(numbered_df.where("place > 0")) < 0.6


def test_slice_boundaries_are_parsed_at_planning_time(spark, tiny_slices):
    numbered_df = (
        steps.build_sliced_window(spark.range(2_000), [], ["id"])
        .annotate(place=steps.position())
        .to_frame()
    )
    assert "_slice" in explain_plan(numbered_df) and "from_json" not in explain_plan(
        numbered_df
    )


def test_as_of_join_matches_latest_entry_at_or_before_each_row(spark, tiny_slices):
    rng = random.Random(2)

    def generate_rows(count):
        timestamps = [None, *map(day, range(30))]
        return [
            (
                rng.choice([1, 1, 1, 2, 3, None]),
                rng.choice(timestamps),
                rng.choice([None, 1, 2]),
            )
            for _ in range(count)
        ]

    rows = generate_rows(200)
    log_rows = generate_rows(60)

    def get_state_as_of(key, timestamp):
        entries = [
            entry
            for entry in log_rows
            if key
            and timestamp
            and entry[0] == key
            and entry[1]
            and entry[1] <= timestamp
        ]
        return max(entries, key=nulls_first)[2:] if entries else None

    input_dfs = [
        create_df(spark, "key INT, at TIMESTAMP_NTZ, value INT", side)
        for side in (rows, log_rows)
    ]
    joined_df = as_of_join(
        *input_dfs, "key", time="at", log_time="at", values=["value"]
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, get_state_as_of(*row[:2])) for row in rows
    )


def test_quantiles_are_exact(spark, tiny_slices):
    rng = random.Random(3)
    groups = {
        key: [rng.randrange(-50, 200) for _ in range(size)]
        for key, size in enumerate([1, 2, 7, 100, 400])
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(9, None)]
    counts_df = cumulative_counts(
        create_df(spark, "key INT, value INT", rows), "key", "value"
    )
    result_df = counts_df.groupBy("key").agg(
        median("value"), quantile("value", Fraction(99, 100))
    )
    expected = [
        (
            key,
            statistics.median(values),
            sorted(values)[math.ceil(Fraction(99, 100) * len(values)) - 1],
        )
        for key, values in groups.items()
    ]
    assert to_multiset(result_df) == to_multiset([*expected, (9, None, None)])


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain_nodes = random.Random(4).sample(range(-150, 150), 300)
    star_edges = [(2_000, leaf) for leaf in range(1_000, 1_100)]
    cycle_edges = [(501, 502), (502, 503), (503, 501), (503, 501)]
    edges_df = create_df(
        spark,
        "a BIGINT, b BIGINT",
        [
            *zip(chain_nodes, chain_nodes[1:]),
            *star_edges,
            *cycle_edges,
            (700, 700),
            (701, None),
        ],
    )
    result_df = (
        connected_components(edges_df, "a", "b")
        .groupBy("component", "size")
        .agg(count_distinct("node"))
    )
    assert to_multiset(result_df) == to_multiset(
        [(-150, 300, 300), (1_000, 101, 101), (501, 3, 3)]
    )
