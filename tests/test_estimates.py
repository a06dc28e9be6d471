"""Test that sketch- and sample-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from martworks.queries import estimates
from martworks.queries.shared_sql import VALID_ORDERS, month
from tests.helpers import connect_duckdb


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, odd_dir):
    return sample_dir(0.1) if request.param == "sample" else odd_dir


def test_buyers_per_period(spark, data_dir):
    exact = (
        connect_duckdb(data_dir)
        .execute(
            f"""
        SELECT CASE WHEN m IS NOT NULL THEN 'month' WHEN y IS NOT NULL THEN 'year' ELSE 'total' END,
            coalesce(m, y), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, {month('ordered_at')} AS m, date_trunc('year', ordered_at)::DATE AS y FROM {VALID_ORDERS})
        WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ROLLUP (y, m)"""
        )
        .fetchall()
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_monthly_buyers(spark, data_dir).collect()
    }
    assert estimated == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    }


def test_amount_quantiles(spark, data_dir):
    groups = (
        connect_duckdb(data_dir)
        .execute(f"""
        SELECT {month('ordered_at')}, status, list(amount_dollars ORDER BY amount_dollars) FROM {VALID_ORDERS}
        WHERE ordered_at IS NOT NULL AND amount_cents IS NOT NULL GROUP BY ALL""")
        .fetchall()
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(groups)
    for order_month, status, amounts in groups:
        count, *quantiles = estimated[order_month, status]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_hot_keys(spark, data_dir):
    hot_keys = estimates.approx_hot_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        query = f"SELECT {column}, count(*) FROM raw_orders WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(connect_duckdb(data_dir).execute(query).fetchall())
        estimated, row_count = {
            key: count for name, key, count in hot_keys if name == column
        }, sum(exact.values())
        assert {
            key for key, count in exact.items() if count > 0.002 * row_count
        } <= set(estimated)
        assert all(
            exact[key] >= 0.001 * row_count >= abs(count - exact[key])
            for key, count in estimated.items()
        )


def test_column_profile(spark, data_dir):
    connection = connect_duckdb(data_dir)
    profiles = estimates.approx_column_profile(spark, data_dir).collect()
    assert len(profiles) == 13
    for table, column, *metrics in profiles:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        row_count, null_count, distinct_count = connection.execute(query).fetchone()
        assert metrics == [
            row_count,
            null_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        ]
