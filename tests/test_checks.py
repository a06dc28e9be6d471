"""Test data quality checks and freshness rules."""

from datetime import timedelta

import pytest

from martworks.models.suite import ALL_CHECKS
from martworks.operators.checks import (
    AcceptedValues,
    FreshnessRule,
    NotNull,
    Relationship,
    BusinessRule,
    Unique,
    quality_report,
    run_checks,
)
from tests.helpers import day, create_df

ROWS = [
    (1, 10, "ok", 5),
    (1, 10, "ok", 0),
    (None, 99, "bad", -1),
    (None, None, None, None),
    (2, 99, "bad", 3),
]
EXPECTED_FAILURE_COUNTS = {
    NotNull("rows", "id"): 2,
    Unique("rows", "id"): 1,
    AcceptedValues("rows", "status", ("ok",)): 1,
    Relationship("rows", "parent", "parents", "id"): 2,
    BusinessRule("rows", "amount", "positive", "amount <= 0"): 2,
}


@pytest.fixture
def read(spark):
    tables = {
        "rows": create_df(spark, "id INT, parent INT, status STRING, amount INT", ROWS),
        "parents": create_df(spark, "id BIGINT", [(10,), (10,), (None,)]),
    }
    tables["narrowed"] = tables["rows"].select("id")
    return lambda name: tables[name] if name in tables else spark.table(name)


def get_check_results(spark, read_table, checks):
    return [
        (row.failures, row.status)
        for row in quality_report(spark, read_table, checks).collect()
    ]


def test_each_check_type_counts_violations(spark, read):
    assert get_check_results(spark, read, list(EXPECTED_FAILURE_COUNTS)) == [
        (count, "fail") for count in EXPECTED_FAILURE_COUNTS.values()
    ]
    assert {
        check: check.violations(read).count() for check in EXPECTED_FAILURE_COUNTS
    } == EXPECTED_FAILURE_COUNTS


def test_severity_determines_check_status(spark, read):
    checks = [
        Unique("rows", "id", severity="warn"),
        Unique("rows", "amount", severity="warn"),
    ]
    assert get_check_results(spark, read, checks) == [(1, "warn"), (0, "pass")]
    with pytest.raises(ValueError):
        Unique("rows", "id", severity="ignore")


@pytest.mark.parametrize(
    "broken",
    [
        NotNull("rows", "absent"),
        NotNull("narrowed", "amount"),
        Unique("no_such_table", "id"),
        BusinessRule("rows", "amount", "fails_while_running", "1 / amount > 0"),
    ],
)
def test_check_error_does_not_abort_other_checks(spark, read, broken):
    checks = [NotNull("rows", "id"), broken, NotNull("rows", "status")]
    assert get_check_results(spark, read, checks) == [
        (2, "fail"),
        (None, "error"),
        (1, "fail"),
    ]


def test_failed_scan_is_not_retried_per_check(spark, tmp_path):
    # Deliberately write a corrupt Parquet file.
    (tmp_path / "rows.parquet").write_text("not Parquet")
    checks = [NotNull("rows", "id"), NotNull("rows", "status")]
    results = run_checks(
        spark,
        lambda _: spark.read.schema("id INT, status STRING").parquet(str(tmp_path)),
        checks,
    )
    assert [(result.status, result.interrupted) for result in results] == [
        ("error", True)
    ] * 2


def test_age_equal_to_freshness_threshold_does_not_breach_it(spark):
    rule = FreshnessRule("orders", "at", timedelta(days=1), timedelta(days=7))
    one_second = timedelta(seconds=1)

    def get_statuses(timestamps, as_of):
        df = create_df(spark, "at TIMESTAMP_NTZ", [(ts,) for ts in timestamps])
        return [row.status for row in rule.grade(lambda _: df, as_of).collect()]

    as_of = [day(0), day(2), day(2) + one_second, day(8), day(8) + one_second]
    assert get_statuses([day(1), None], as_of) == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]
    assert get_statuses([None], [day(1)]) == ["error"]


def test_suite_has_67_distinct_checks():
    assert (
        len({(check.table, check.column, check.name) for check in ALL_CHECKS})
        == len(ALL_CHECKS)
        == 67
    )
