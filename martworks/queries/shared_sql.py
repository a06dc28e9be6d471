"""DuckDB SQL fragments shared by the ``*_SQL`` statements of several queries."""

from __future__ import annotations


def dollars_sql(cents_expr: str) -> str:
    return f"(({cents_expr})::DECIMAL(30,0) * 0.01)::DECIMAL(18,2)"


def total_dollars(cents_expr: str = "amount_cents", where: str = "true") -> str:
    return dollars_sql(f"coalesce(sum({cents_expr}) FILTER ({where}), 0)")


def month(timestamp_expr: str) -> str:
    return f"date_trunc('month', {timestamp_expr})::DATE"


def hash_sql(*columns: str) -> str:
    return (
        "md5("
        + " || '||' || ".join(
            f"coalesce({column}::VARCHAR, '__dbt_null__')" for column in columns
        )
        + ")"
    )


IS_VALID = "order_id IS NOT NULL AND status IN ('pending', 'completed', 'cancelled')"
VALID_ORDERS = f"(SELECT *, {dollars_sql('amount_cents')} AS amount_dollars FROM raw_orders WHERE {IS_VALID})"
SALES = f"(FROM {VALID_ORDERS} WHERE status = 'completed' AND ordered_at IS NOT NULL)"
CUSTOMERS = "(SELECT *, first_name || ' ' || last_name AS full_name FROM raw_customers WHERE customer_id IS NOT NULL)"
CUSTOMER_IDS = f"(SELECT customer_id FROM {CUSTOMERS})"
CUSTOMER_NAMES = f"(SELECT customer_id, full_name FROM {CUSTOMERS})"
FACTS = f"(FROM {VALID_ORDERS} LEFT JOIN {CUSTOMER_NAMES} USING (customer_id))"
FACT_COLUMNS = "order_id, customer_id, full_name, amount_dollars, status, ordered_at"
LATEST_DELIVERY_FIRST = """loaded_at DESC, ordered_at DESC NULLS LAST,
    status, amount_cents NULLS LAST, customer_id NULLS LAST"""
LATEST_ORDERS = f"""(
    FROM {VALID_ORDERS} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_DELIVERY_FIRST}) = 1
)"""
LIFETIME_METRICS = f"""count(*) AS total_orders, {total_dollars()} AS total_spent,
    min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at"""
RUNS = """(
    VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2025-07-01'), (3, 'infinity'::TIMESTAMP)
) AS runs (run_no, cutoff)"""

PROFILE_LOG = f"""(
    SELECT *, {hash_sql('full_name', 'email', 'status')} AS change_hash
    FROM raw_customer_profile_history WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
)"""
LOG_WINDOW = "(PARTITION BY customer_id ORDER BY updated_at, change_hash)"
PROFILE_VERSIONS = f"""(
    SELECT *, lead(updated_at) OVER {LOG_WINDOW} AS next_at
    FROM (FROM {PROFILE_LOG} QUALIFY change_hash IS DISTINCT FROM lag(change_hash) OVER {LOG_WINDOW})
)"""
VALID_TO_TEXT = "strftime(coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59'), '%Y-%m-%d %H:%M:%S.%f')"
EXTRACTED_PROFILES = """(
    FROM raw_customer_snapshot WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY extracted_at, customer_id
        ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, status DESC NULLS LAST)
)"""
