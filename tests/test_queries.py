"""Compare each query with its independent reference SQL on realistic, edge-case, skewed and empty tables."""

import re

import pytest

from martworks.queries import get_all_queries
from tests.helpers import to_multiset, connect_duckdb, explain_plan, get_reference_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# One query for each code path that splits or salts hot keys.
SPLITTING = """
    fct_orders dim_customers delete_insert_orders repair_fact_names dim_customers_incremental check_relationships
    dim_customer_profile_scd2 scd2_gap_audit profile_log_neighbours sort_history snapshot_vs_change_log
    orders_with_profile_as_of orders_with_list_price order_status_history quarantine_orders late_arrival_report
    incremental_missed_orders revenue_rollup next_purchase_pairs customer_spend_ranking rfm_scores
    customer_identity_groups run_log_timings run_log_failure_streaks fct_orders_lookback scd2_merge_late_changes
    snapshot_extract_diff load_orders_on_arrival stream_signup_orders
""".split()


def assert_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    expected = connect_duckdb(data_dir).execute(get_reference_sql(QUERIES[name]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", explain_plan(result_df)
    )
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir(0.001))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SPLITTING)
def test_matches_sql_when_hot_keys_are_split(spark, odd_dir, tiny_slices, name):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_approximate_queries_and_models_handle_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        13 if name == "approx_column_profile" else 0
    )


def test_result_is_unchanged_when_another_query_writes_same_table_name(spark, odd_dir):
    result_df = QUERIES["fct_orders_incremental"](spark, odd_dir)
    rows_before = to_multiset(result_df)
    QUERIES["refresh_marts_layer"](spark, odd_dir)
    assert to_multiset(result_df.select("*")) == rows_before
