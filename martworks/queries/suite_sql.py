"""DuckDB SQL for the models and their data quality checks, used by the build queries' SQL statements."""

from __future__ import annotations

from martworks.queries import history, marts, staging

# CTEs for the models. The snapshot source is defined separately because a CSV feed has no extract history.
MODELS = f"""
stg_customers AS ({staging.STG_CUSTOMERS_SQL}),
stg_orders AS ({staging.STG_ORDERS_SQL}),
stg_products AS ({staging.STG_PRODUCTS_SQL}),
stg_product2 AS ({staging.STG_PRODUCT2_SQL}),
stg_customer_profile_history AS ({staging.STG_CUSTOMER_PROFILE_HISTORY_SQL}),
fct_orders AS ({marts.FCT_ORDERS_SQL}),
dim_customers AS ({marts.DIM_CUSTOMERS_SQL}),
dim_customer_profile_scd2 AS ({history.DIM_CUSTOMER_PROFILE_SCD2_SQL})
"""
LATEST_EXTRACT = (
    f"stg_customer_snapshot_source AS ({staging.STG_CUSTOMER_SNAPSHOT_SOURCE_SQL})"
)
SINGLE_EXTRACT = """stg_customer_snapshot_source AS (
    FROM raw_customer_snapshot WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL)"""


def _check_sql(table: str, column: str, check_name: str, clauses: str) -> str:
    return f"SELECT '{table}', '{column}', '{check_name}', count(*) FROM (SELECT 1 FROM {table} {clauses})"


def _not_null_checks(table: str, columns: str) -> list[str]:
    return [
        _check_sql(table, column, "not_null", f"WHERE {column} IS NULL")
        for column in columns.split()
    ]


def _primary_key_checks(table: str, key: str, not_null_columns: str = "") -> list[str]:
    unique_check = _check_sql(
        table, key, "unique", f"GROUP BY {key} HAVING count({key}) > 1"
    )
    return [unique_check, *_not_null_checks(table, f"{key} {not_null_columns}")]


def _accepted_status_check(table: str, *accepted_statuses: str) -> str:
    return _check_sql(
        table,
        "status",
        "accepted_values",
        f"WHERE status NOT IN {accepted_statuses} GROUP BY status",
    )


def _customer_relationship_check(table: str, parent_table: str) -> str:
    anti_join_sql = (
        f"ANTI JOIN {parent_table} USING (customer_id) WHERE customer_id IS NOT NULL"
    )
    return _check_sql(table, "customer_id", "relationships", anti_join_sql)


SOURCE_CHECKS = [
    *_primary_key_checks("raw_customers", "customer_id", "email"),
    *_primary_key_checks("raw_orders", "order_id", "customer_id amount_cents"),
    *_primary_key_checks("raw_products", "product_id"),
    *_primary_key_checks("raw_products2", "product_id", "is_dollar"),
]
STAGED_ORDER_CHECKS = [
    *_primary_key_checks(
        "stg_orders", "order_id", "customer_id product_id amount_dollars status"
    ),
    _accepted_status_check("stg_orders", "pending", "completed", "cancelled"),
    _customer_relationship_check("stg_orders", "stg_customers"),
]
STAGING_CHECKS = [
    *STAGED_ORDER_CHECKS,
    *_primary_key_checks("stg_customers", "customer_id", "full_name email"),
    _accepted_status_check("stg_customers", "active", "inactive"),
    *_primary_key_checks("stg_products", "product_id", "product_name price_dollars"),
    *_primary_key_checks("stg_product2", "product_id", "product_name price_dollars"),
    "SELECT 'stg_product2', 'price', 'not_null', NULL",
    *_not_null_checks(
        "stg_customer_profile_history", "customer_id full_name email status updated_at"
    ),
    *_not_null_checks(
        "stg_customer_snapshot_source", "customer_id full_name email status updated_at"
    ),
]
MART_CHECKS = [
    *_primary_key_checks(
        "fct_orders", "order_id", "customer_id amount_dollars status ordered_at"
    ),
    _accepted_status_check("fct_orders", "pending", "completed", "cancelled"),
    _customer_relationship_check("fct_orders", "dim_customers"),
    _check_sql("fct_orders", "amount_dollars", "positive", "WHERE amount_dollars <= 0"),
    *_primary_key_checks(
        "dim_customers", "customer_id", "full_name email total_orders total_spent"
    ),
    *_not_null_checks(
        "dim_customer_profile_scd2", "customer_id full_name email status updated_at"
    ),
    *_not_null_checks("dim_customer_profile_scd2", "valid_from valid_to is_current"),
]


def report(checks: list[str], failure_status_expr: str = "'fail'") -> str:
    """Build SQL that reports the failure count and status of each check."""
    return f"""
SELECT *, CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE {failure_status_expr} END AS status
FROM ({' UNION ALL '.join(checks)}) AS checks (table_name, column_name, check_name, failures)
"""
