"""Check reports on small inputs against hand-calculated results. Each case covers a tie, a null and a boundary."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from martworks.queries import get_all_queries
from tests.helpers import to_multiset, customer, day, order
from tests.odd_tables import write_tables

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
END_OF_JANUARY = 32 - 1 / 86_400


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, *drop_columns, **tables):
        return to_multiset(
            get_all_queries()[query_name](spark, write_tables(tmp_path, tables)).drop(
                *drop_columns
            )
        )

    return run_query


def profile(customer_id, name, load_day, *, email=None, status="active", edited=0):
    """Build a profile row for a snapshot extracted, or a change log loaded, on ``load_day``."""
    return (
        customer_id,
        name,
        email,
        status,
        None if edited is None else day(edited),
        day(load_day),
    )


def test_snapshot_with_deletes(result):
    extracts = [profile(1, "A", 1), profile(1, "B", 1), profile(1, "B", 3)]
    extracts += [
        profile(2, None, 1),
        profile(2, None, 2, edited=1),
        profile(2, "C", 3),
        profile(None, "D", 2),
    ]
    extracts += [profile(3, "E", 2), profile(3, "E", 3, edited=None)]
    actual = result(
        "snapshot_with_deletes",
        "email",
        "status",
        "updated_at",
        "scd_id",
        raw_customer_snapshot=extracts,
    )
    versions = [
        (1, "B", 1, 2),
        (1, "B", 3, None),
        (2, None, 1, 3),
        (2, "C", 3, None),
        (3, "E", 2, 3),
    ]
    assert actual == to_multiset(
        (key, name, day(start), end and day(end)) for key, name, start, end in versions
    )


def test_snapshot_extract_diff(result):
    extracts = [
        profile(1, None, 1),
        profile(1, "A", 1),
        profile(1, None, 2, status="inactive"),
    ]
    extracts += [
        profile(1, None, 3, status="inactive", edited=2),
        profile(2, "B", 1),
        profile(2, "B", 3),
    ]
    assert result(
        "snapshot_extract_diff", "email", raw_customer_snapshot=extracts
    ) == to_multiset(
        [
            (day(1), 1, "insert", "A", "active", None),
            (day(2), 1, "update", None, "inactive", "full_name,status"),
            (day(1), 2, "insert", "B", "active", None),
            (day(2), 2, "delete", "B", "active", None),
            (day(3), 2, "insert", "B", "active", None),
        ]
    )


def test_snapshot_vs_change_log(result):
    extracts = [
        profile(1, "A", 5),
        profile(2, "A", 5),
        profile(3, None, 5),
        profile(4, "A", 5),
    ]
    change_log = [
        profile(1, "A", 9, edited=3),
        profile(1, "B", 9, edited=3),
        profile(3, None, 9),
    ]
    change_log += [
        profile(2, "A", 9, edited=4),
        profile(2, "B", 9, edited=5),
        profile(4, "A", 9, edited=5.001),
    ]
    tables = {
        "raw_customer_snapshot": extracts,
        "raw_customer_profile_history": change_log,
    }
    actual = result("snapshot_vs_change_log", "email", "status", **tables)
    assert actual == to_multiset(
        [(day(5), 2, "differs", day(5), "A"), (day(5), 4, "not_logged", None, "A")]
    )


def test_revenue_rollup(result):
    products = [
        (1, "Kite", "toys", 1, True),
        (1, "Kite", "Toys", 1, False),
        (1, "Kite", None, 1, True),
    ]
    orders = [
        order(1, END_OF_JANUARY),
        order(1, END_OF_JANUARY),
        order(2, 32, cents=-30),
        order(3, None),
    ]
    orders += [
        order(4, 32, customer=None, product=9, cents=None),
        order(5, 1, status="pending"),
        order(None, 1),
    ]
    assert result(
        "revenue_rollup", raw_orders=orders, raw_products=products
    ) == to_multiset(
        [
            ("month_category", JAN, "Toys", 2, 1, D(2)),
            ("month_category", FEB, "Toys", 1, 1, D("-0.30")),
            ("month_category", FEB, None, 1, 0, D(0)),
            ("month", JAN, None, 2, 1, D(2)),
            ("month", FEB, None, 2, 1, D("-0.30")),
            ("category", None, "Toys", 3, 1, D("1.70")),
            ("category", None, None, 1, 0, D(0)),
            ("total", None, None, 4, 1, D("1.70")),
        ]
    )


def test_top_products_by_category(result):
    products = [(key, "Kite", "Toys", 1, True) for key in [1, *range(1, 13)]]
    products += [
        (20, "Yarn", None, 1, True),
        (20, "Yarn", "Crafts", 1, False),
        (21, "Old", "Toys", 1, None),
    ]
    orders = [order(key, product=key) for key in [*range(1, 13), 12, 21]] + [
        order(30, product=20, cents=None)
    ]
    tied_rows = [(JAN, "Toys", key + 1, key, 1, D(1)) for key in range(1, 10)]
    actual = result(
        "top_products_by_category", raw_orders=orders, raw_products=products
    )
    assert actual == to_multiset(
        [(JAN, "Toys", 1, 12, 2, D(2)), *tied_rows, (JAN, None, 1, 20, 1, D(0))]
    )


def test_next_purchase_pairs(result):
    orders = [
        order(2, 1, product=7),
        order(1, 1, product=8),
        order(1, 1, product=8, cents=5),
        order(3, 900, product=7),
    ]
    orders += [
        order(4, 1, customer=2, product=7),
        order(5, 2, customer=2, product=None),
    ]
    orders += [
        order(6, 3, customer=2, product=9),
        order(7, 1, customer=None),
        order(8, 2, customer=None),
    ]
    actual = result("next_purchase_pairs", raw_orders=orders)
    assert actual == to_multiset(
        [(8, 7, 1, 1, 1.0), (7, 7, 1, 1, 0.5), (7, 9, 1, 1, 0.5)]
    )


def test_pending_backlog(result):
    orders = [
        order(100 + age, 366.5 - age, status="pending")
        for age in (-3, 1, 2, 7, 8, 30, 31)
    ]
    orders += [
        order(1, None, status="pending", customer=None, cents=None),
        order(1, None, status="lost", loaded=9),
    ]
    orders += [
        order(2, 1, status="pending"),
        order(2, 1, status="completed"),
        order(None, 1, status="pending"),
    ]
    age_buckets = [
        ("day", 2, 1, D(2)),
        ("week", 2, 1, D(2)),
        ("month", 2, 1, D(2)),
        ("older", 1, 1, D(1)),
    ]
    assert result("pending_backlog", raw_orders=orders) == to_multiset(
        [*age_buckets, ("unknown", 1, 0, D(0))]
    )


def test_cohort_retention(result):
    orders = [
        order(1, END_OF_JANUARY),
        order(2, 32),
        order(2, 32),
        order(3, END_OF_JANUARY, customer=2, cents=None),
    ]
    orders += [
        order(4, 60, customer=2, cents=None),
        order(5, 32, customer=3),
        order(6, 1, customer=None),
    ]
    expected = [
        (JAN, 0, 2, 2, 1.0, D(1)),
        (JAN, 1, 2, 1, 0.5, D(2)),
        (JAN, 2, 2, 1, 0.5, D(0)),
    ]
    assert result("cohort_retention", raw_orders=orders) == to_multiset(
        [*expected, (FEB, 0, 1, 1, 1.0, D(1))]
    )


def test_customer_spend_ranking(result):
    customers = [customer(key) for key in (1, 2, 2, 3, 4, None)]
    orders = [
        order(1, customer=2, cents=300),
        order(2, customer=1, cents=300),
        order(3, customer=3, cents=-200),
    ]
    orders += [order(4, customer=4, cents=None), order(5, customer=9, cents=900)]
    expected = [
        (1, 1, D(3), D(3), 0.75),
        (2, 2, D(3), D(6), 1.5),
        (4, 3, D(0), D(6), 1.5),
        (3, 4, D(-2), D(4), 1.0),
    ]
    assert result(
        "customer_spend_ranking", raw_orders=orders, raw_customers=customers
    ) == to_multiset(expected)


def test_reconcile_order_totals(result):
    orders = [
        order(1, END_OF_JANUARY),
        order(None, 1),
        order(2, 32, customer=None),
        order(3, None, status="lost"),
    ]
    actual = result(
        "reconcile_order_totals",
        raw_orders=orders,
        raw_customers=list(map(customer, (1, 1, None))),
    )
    assert actual == to_multiset(
        [
            (JAN, 2, D(2), 1, D(1), 2, D(2), 0, D(0)),
            (FEB, 1, D(1), 1, D(1), 1, D(1), 1, D(1)),
            (None, 1, D(1), 0, D(0), 0, D(0), 0, D(0)),
        ]
    )


def test_reconcile_price_lists(result):
    first_list = [
        (key, "Kite", "Toys", cents, True)
        for key, cents in [(1, 500), (1, 900), (2, 599), (3, 600), (4, None)]
    ]
    prices = [
        (1, 500, None),
        (1, 5, True),
        (2, 5, True),
        (3, 5, True),
        (4, 70, False),
        (5, None, True),
    ]
    second_list = [
        (key, "Kite", "Toys", price, True, is_dollar)
        for key, price, is_dollar in prices
    ]
    actual = result(
        "reconcile_price_lists",
        raw_products=[*first_list, (5, "Yarn", None, 1, True)],
        raw_products2=second_list,
    )
    expected = [
        (1, D(5), D(5), "equal"),
        (2, D("5.99"), D(5), "rounding"),
        (3, D(6), D(5), "different"),
    ]
    assert actual == to_multiset(
        [
            *expected,
            (4, None, D("0.70"), "only_second"),
            (5, D("0.01"), None, "only_first"),
        ]
    )


def test_incremental_missed_orders(result):
    orders = [order(1, None, loaded=1), order(2, 2, loaded=2), order(3, 1, loaded=2.9)]
    orders += [
        order(4, 2, loaded=3),
        order(4, 2, loaded=3),
        order(5, None, loaded=3),
        order(6, 2.001, loaded=3),
    ]
    actual = result(
        "incremental_missed_orders",
        "status",
        "amount_dollars",
        raw_orders=[*orders, order(7, 2, loaded=5)],
    )
    expected = [(4, day(2), day(3), day(2), "tie")] * 2 + [
        (5, None, day(3), day(2), "no_time")
    ]
    assert actual == to_multiset([*expected, (7, day(2), day(5), day(2.001), "late")])


def test_order_status_history(result):
    status_updates = [
        ("pending", 1),
        ("pending", 2),
        ("completed", 3),
        ("cancelled", 3),
        (None, 4),
        ("pending", 5),
    ]
    orders = [
        order(1, None, status=status, loaded=load_day)
        for status, load_day in status_updates
    ] + [order(None)]
    expected = [
        (1, 1, "pending", None, day(1), day(3)),
        (1, 2, "cancelled", "pending", day(3), day(5)),
    ]
    actual = result("order_status_history", raw_orders=orders)
    assert actual == to_multiset(
        [*expected, (1, 3, "pending", "cancelled", day(5), None)]
    )


def test_customers_by_status_monthly(result):
    december = datetime(2025, 12, 1)
    january = datetime(2026, 1, 1)
    changes = [
        (1, "active", december),
        (1, "active", december),
        (1, None, december + ONE_MICROSECOND),
        (2, "Active", january),
    ]
    changes += [
        (3, "active", january + ONE_MICROSECOND),
        (4, "active", None),
        (None, "active", december),
    ]
    change_log = [
        (key, "Ada", None, status, updated_at, january)
        for key, status, updated_at in changes
    ]
    actual = result(
        "customers_by_status_monthly", raw_customer_profile_history=change_log
    )
    assert actual == to_multiset(
        [
            (december.date(), "active", 1),
            (january.date(), None, 1),
            (january.date(), "Active", 1),
        ]
    )


def test_run_log_failure_streaks(result):
    def make_log(run_id, run_day, *statuses, name="a"):
        return (
            run_id,
            day(run_day),
            json.dumps(
                {
                    "results": [
                        {"unique_id": name, "status": status} for status in statuses
                    ]
                }
            ),
        )

    logs = [
        make_log(1, 1, "error", "skipped", None),
        make_log(3, 2, "warn", "fail"),
        make_log(2, 2, "fail"),
        make_log(4, 3, "Pass"),
    ]
    logs += [
        make_log(5, 4, "error", name=None),
        (6, day(5), make_log(6, 5, "pass")[2] + ',"x":1'),
    ]
    actual = result("run_log_failure_streaks", run_logs=logs)
    assert actual == to_multiset(
        [("a", 1, 2, day(1), day(2), day(2)), ("a", 2, 1, day(2), day(2), None)]
    )
