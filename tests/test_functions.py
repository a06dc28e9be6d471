"""Test column expressions and row filters."""

import hashlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from martworks.functions.money import (
    cents_to_dollars,
    cents_to_dollars_sql,
    normalize_price,
)
from martworks.functions.text import change_hash, normalize_email, full_name
from martworks.functions.times import (
    END_OF_TIME,
    literal,
    seconds_between,
    format_timestamp,
)
from martworks.operators.filters import has_matching_row, limit_recent, sample_by_key
from tests.helpers import create_df


def values(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.integers(-(2**31), 2**31 - 1), max_size=50), st.integers(0, 6))
def test_cents_to_dollars_is_exact_in_column_and_sql_forms(
    spark, generated_cents, precision
):
    cents = [*generated_cents, 25, -25, 50, 1999, 2**31 - 1]
    expected = [
        (Decimal(n) / 100).quantize(Decimal(10) ** -precision, ROUND_HALF_UP)
        for n in cents
    ] + [None]
    for expression in (
        cents_to_dollars("n", precision),
        expr(cents_to_dollars_sql("n", precision)),
    ):
        assert (
            values(spark, "n INT", [(n,) for n in [*cents, None]], expression)
            == expected
        )


def test_normalize_price_assumes_cents_unless_flagged_as_dollars(spark):
    rows = [(250, True), (250, False), (250, None), (None, True)]
    prices = values(
        spark, "price INT, flag BOOLEAN", rows, normalize_price("price", "flag")
    )
    assert prices == [Decimal("250.00"), Decimal("2.50"), Decimal("2.50"), None]


def test_full_name_propagates_nulls(spark):
    rows = [("Ada", "Byron"), ("Ada", None), ("", " B")]
    assert values(spark, "a STRING, b STRING", rows, full_name("a", "b")) == [
        "Ada Byron",
        None,
        "  B",
    ]


def test_change_hash_distinguishes_nulls_empty_strings_and_column_position(spark):
    hashes = values(
        spark,
        "a STRING, b STRING",
        [("é", ""), ("é", None), (None, "é")],
        change_hash(["a", "b"]),
    )
    assert hashes[0] == hashlib.md5("é||".encode()).hexdigest()
    assert len(set(hashes)) == 3
    with pytest.raises(ValueError):
        change_hash([])


def test_normalize_email_standardizes_addresses_and_nulls_placeholders(spark):
    emails = [(" Ada@Shop.EXAMPLE ",), ("É@x",), ("none",), ("UNKNOWN@x",), (None,)]
    assert values(spark, "e STRING", emails, normalize_email("e")) == [
        "ada@shop.example",
        "É@x",
        None,
        None,
        None,
    ]


def test_timestamp_functions_ignore_session_timezone_dst_gap(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    before_gap = datetime(2024, 3, 10, 1)
    result_df = spark.range(1).select(
        format_timestamp(literal(in_dst_gap)),
        format_timestamp(literal(END_OF_TIME)),
        seconds_between(literal(before_gap), literal(in_dst_gap)),
    )
    assert tuple(result_df.first()) == (
        "2024-03-10 02:30:00.500000",
        "9999-12-31 23:59:59.000000",
        Decimal("5400.5"),
    )


@pytest.mark.parametrize(
    ("target", "kept"), [("dev", [1, 2]), ("prod", [0, 1, 2, 3]), ("Dev", [0, 1, 2, 3])]
)
def test_limit_recent_applies_only_to_dev_target(spark, target, kept):
    timestamps = [
        datetime(2020, 2, 29, 23, 59, 59),
        datetime(2020, 3, 1),
        datetime(2020, 4, 1),
        None,
    ]
    df = create_df(spark, "id INT, at TIMESTAMP_NTZ", enumerate(timestamps))
    assert [
        row.id
        for row in limit_recent(df, "at", 10, target, date(2020, 3, 11)).collect()
    ] == kept


def test_has_matching_row_ignores_false_and_null(spark):
    assert not has_matching_row(
        create_df(spark, "flag BOOLEAN", [(False,), (None,)]), "flag"
    )
    assert has_matching_row(
        create_df(spark, "flag BOOLEAN", [(None,), (True,)]), "flag"
    )


def test_key_samples_are_unbiased_nested_and_independent_of_other_rows(spark):
    def get_sampled_ids(df, fraction):
        return {row.id for row in sample_by_key(df, "id", fraction).collect()}

    sampled_ids = get_sampled_ids(spark.range(20_000), 0.1)
    lower_half_ids = {key for key in sampled_ids if key < 10_000}
    assert (
        abs(len(sampled_ids) - 2_000) < 200 and abs(len(lower_half_ids) - 1_000) < 150
    )
    assert sampled_ids < get_sampled_ids(spark.range(20_000), 0.2)
    assert (
        get_sampled_ids(
            spark.range(10_000).selectExpr("CAST(id AS INT) AS id").repartition(3), 0.1
        )
        == lower_half_ids
    )
