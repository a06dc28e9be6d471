"""Tests for SCD Type 2 dimensions and snapshots."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from martworks.functions.times import END_OF_TIME
from martworks.operators.scd2 import Scd2Spec, audit_versions, build_scd2
from martworks.operators.snapshots import apply_check_snapshot
from martworks.plans.history import Snapshot, merge_profile_changes, snapshot_extracts
from martworks.queries.history import CUSTOMER_PROFILE_SNAPSHOT_SQL
from martworks.sources.raw import read_raw
from tests.helpers import to_multiset, with_read_counter, day, connect_duckdb, create_df

SPEC = Scd2Spec("key", ["state"], "at", tie_breakers=["seq"])
CHANGES_BY_KEY = {
    1: [("A", 1), ("A", 2), ("B", 3)],
    2: [("A", 1), ("B", 2), ("B", 3)],
    3: [("A", 1), ("B", 2), ("A", 3)],
    4: [("A", 2), (None, 1)],
    5: [("B", 1), ("A", 1)],
}
EXPECTED_IN_BOTH_MODES = [
    (3, "A", 1, 2),
    (3, "B", 2, 3),
    (3, "A", 3, None),
    (4, None, 1, 2),
    (4, "A", 2, None),
]
EXPECTED_IN_BOTH_MODES += [(5, "B", 1, 1), (5, "A", 1, None)]


@pytest.fixture
def log(spark):
    rows = [
        (key, state, day(at), seq)
        for key, changes in CHANGES_BY_KEY.items()
        for seq, (state, at) in enumerate(changes)
    ]
    return create_df(spark, "key INT, state STRING, at TIMESTAMP_NTZ, seq INT", rows)


@pytest.mark.parametrize(
    ("close_on", "versions"),
    [
        (
            "next_change",
            [(1, "A", 1, 3), (1, "B", 3, None), (2, "A", 1, 2), (2, "B", 2, None)],
        ),
        (
            "next_row",
            [(1, "A", 1, 2), (1, "B", 3, None), (2, "A", 1, 2), (2, "B", 2, 3)],
        ),
    ],
)
def test_scd2_builds_versions_with_validity_intervals(log, close_on, versions):
    result_df = build_scd2(log, SPEC, close_on=close_on).select(
        "key", "state", "valid_from", "valid_to", "is_current"
    )
    assert to_multiset(result_df) == to_multiset(
        (key, state, day(start), day(end) if end else END_OF_TIME, end is None)
        for key, state, start, end in versions + EXPECTED_IN_BOTH_MODES
    )


def test_audit_reports_violations_only_in_next_row_mode(log):
    def get_violations(close_on):
        audit_df = audit_versions(build_scd2(log, SPEC, close_on=close_on), SPEC)
        violations_df = audit_df.where(
            "gaps > 0 OR overlaps > 0 OR current_versions <> 1"
        )
        return to_multiset(violations_df.select("key", "gaps", "current_versions"))

    assert not get_violations("next_change")
    assert get_violations("next_row") == to_multiset([(1, 1, 1), (2, 0, 0)])


def test_scd2_keys_and_metadata_columns_are_configurable(log):
    spec = replace(
        SPEC,
        key=["key", "state"],
        change_hash="h",
        valid_from="since",
        valid_to="until",
        is_current="now",
    )
    versions_df = build_scd2(log, spec, keep_helpers=True, open_end=None)
    assert versions_df.columns == [
        *log.columns,
        "h",
        "previous_h",
        "next_since",
        "since",
        "until",
        "now",
    ]
    assert to_multiset(versions_df.select("until", "now")) == {(None, True): 10}
    with pytest.raises(ValueError):
        build_scd2(log, spec, close_on="never")


def test_late_change_restores_collapsed_version_and_merge_is_idempotent(
    spark, warehouse
):
    def merge_batch(*changes):
        rows = [(key, name, None, None, day(at), day(9)) for key, name, at in changes]
        table = merge_profile_changes(
            warehouse, create_df(spark, "raw_customer_profile_history", rows)
        )
        return to_multiset(
            table.read().select("customer_id", "full_name", "valid_from", "valid_to")
        )

    assert merge_batch((1, "A", 1), (1, "A", 5), (2, "C", 1)) == to_multiset(
        [(1, "A", day(1), None), (2, "C", day(1), None)]
    )
    expected = to_multiset(
        [
            (1, "A", day(1), day(3)),
            (1, "B", day(3), day(5)),
            (1, "A", day(5), None),
            (2, "C", day(1), None),
        ]
    )
    assert merge_batch((1, "B", 3)) == expected
    assert merge_batch((1, "B", 3)) == expected
    assert warehouse.read("customer_profile_versions_log", "state").count() == 4


def test_merges_batch_with_nulls_and_duplicates_in_one_read(
    spark, warehouse, either_match
):
    def merge_batch(*changes):
        rows = [
            (key, name, None, None, at and day(at), day(9)) for key, name, at in changes
        ]
        batch_df, read_counter = with_read_counter(
            create_df(spark, "raw_customer_profile_history", rows)
        )
        table = merge_profile_changes(warehouse, batch_df)
        return (
            to_multiset(
                table.read().select(
                    "customer_id", "full_name", "valid_from", "valid_to"
                )
            ),
            read_counter.value,
        )

    merge_batch((1, "A", 1), (1, None, 5))
    late_changes = [
        (1, None, 3),
        (1, None, 3),
        (None, "B", 2),
        (1, "B", None),
        (1, "A", 1),
    ]
    expected = to_multiset([(1, "A", day(1), day(3)), (1, None, day(3), None)])
    assert merge_batch(*late_changes) == (expected, len(late_changes))
    assert merge_batch() == (expected, 0)


def make_current_snapshot(spark, states, note=""):
    return create_df(
        spark,
        "key INT, state STRING, note STRING",
        [(key, state, note) for key, state in states],
    )


def test_snapshot_runs_close_and_open_versions(spark, warehouse):
    snapshot = Snapshot("states", "key", ["state"])
    runs = [
        {1: "A", 2: "B", 3: None},
        {1: "A", 2: "C", 3: "D", 4: "E"},
        {2: "C", 3: "D", 4: "E"},
        {2: "B"},
    ]
    scd_ids, files = [], []
    for run_number, states in enumerate(runs, start=1):
        table = snapshot.run(
            warehouse,
            make_current_snapshot(spark, states.items(), f"run {run_number}"),
            day(run_number),
        )
        scd_ids.append({row.scd_id for row in table.read().collect()})
        files.append(
            {
                file
                for file in table.read().inputFiles()
                if "closed_on=2025-01-02" in file
            }
        )
    expected = [(1, "A", 1, None), (2, "B", 1, 2), (2, "C", 2, 4), (2, "B", 4, None)]
    expected += [(3, None, 1, 2), (3, "D", 2, None)]
    expected = to_multiset(
        (key, state, f"run {start}", day(start), end and day(end))
        for key, state, start, end in [*expected, (4, "E", 2, None)]
    )
    assert to_multiset(table.read().drop("scd_id")) == expected
    assert scd_ids[0] < scd_ids[1] == scd_ids[2] < scd_ids[3] and len(scd_ids[3]) == 7
    assert files[1] and files[1] == files[3]

    for run_number in (4, 2):
        snapshot.run(
            warehouse,
            make_current_snapshot(spark, runs[run_number - 1].items()),
            day(run_number),
        )
    with pytest.raises(ValueError, match="never took in"):
        snapshot.run(warehouse, make_current_snapshot(spark, runs[0].items()), day(2.5))
    assert to_multiset(table.read().drop("scd_id")) == expected


@pytest.mark.parametrize(
    ("states", "run"), [([(1, "B"), (1, "C")], 6), ([(None, "B")], 6), ([(1, "B")], 5)]
)
def test_snapshot_rejects_invalid_keys_and_out_of_order_runs(spark, states, run):
    history_df = apply_check_snapshot(
        None, make_current_snapshot(spark, [(1, "A")]), "key", ["state"], day(5)
    )
    with pytest.raises(SparkRuntimeException, match="snapshot"):
        apply_check_snapshot(
            history_df, make_current_snapshot(spark, states), "key", ["state"], day(run)
        ).collect()


def test_snapshot_backfill_from_partitioned_extracts_matches_sql(
    spark, warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr("martworks.plans.history.MAX_RESCANS", 2)
    table = snapshot_extracts(
        warehouse, read_raw(spark, odd_dir, "raw_customer_snapshot")
    )
    assert to_multiset(table.read()) == to_multiset(
        connect_duckdb(odd_dir).execute(CUSTOMER_PROFILE_SNAPSHOT_SQL).fetchall()
    )
