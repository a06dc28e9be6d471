"""Staging models: filter out invalid rows, standardize timestamp types and convert cents to dollars.

Each model is a filter and a projection defined as SQL expressions, so the same definition can be
registered as a catalog view or called to transform a batch or streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from martworks.functions.money import cents_to_dollars_sql, normalize_price_sql
from martworks.functions.text import full_name_sql

# Accepted status values. Matching is exact.
ORDER_STATUSES = ("pending", "completed", "cancelled")
CUSTOMER_STATUSES = ("active", "inactive")


@dataclass(frozen=True)
class StagingModel:
    """Staging transformation for a raw table. If it has the ``newest_by`` column, only the latest extract is used."""

    name: str
    source: str
    columns: tuple[str, ...]
    where: str
    newest_by: str | None = None

    def accepts(self) -> Column:
        """Return the predicate that selects valid raw rows."""
        return expr(self.where)

    def __call__(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Stage a DataFrame. ``keep`` lists passthrough columns; including ``newest_by`` retains all extracts."""
        if self.newest_by in raw.columns and self.newest_by not in keep:
            raw = raw.where(
                col(self.newest_by) == raw.select(F.max(self.newest_by)).scalar()
            )
        return raw.where(self.where).selectExpr(*self.columns, *keep)

    def sql(self, table: str, table_columns: Sequence[str]) -> str:
        """Build the equivalent SQL query against a catalog table."""
        query = f"SELECT {', '.join(self.columns)} FROM {table} WHERE ({self.where})"
        if self.newest_by in table_columns:
            query += (
                f" AND {self.newest_by} = (SELECT max({self.newest_by}) FROM {table})"
            )
        return query


def _time(column: str) -> str:
    return f"CAST({column} AS TIMESTAMP_NTZ) AS {column}"


def _make_product_model(name: str, source: str, price_sql: str) -> StagingModel:
    columns = (
        "product_id",
        "product_name",
        "category",
        f"{price_sql} AS price_dollars",
        "is_active",
    )
    return StagingModel(
        name, source, columns, where="product_id IS NOT NULL AND is_active"
    )


def _make_profile_model(
    name: str, source: str, newest_by: str | None = None
) -> StagingModel:
    columns = ("customer_id", "full_name", "email", "status", _time("updated_at"))
    return StagingModel(
        name,
        source,
        columns,
        "customer_id IS NOT NULL AND updated_at IS NOT NULL",
        newest_by,
    )


stg_customers = StagingModel(
    "stg_customers",
    "raw_customers",
    columns=(
        "customer_id",
        "first_name",
        "last_name",
        f"{full_name_sql('first_name', 'last_name')} AS full_name",
        "email",
        _time("created_at"),
        "status",
    ),
    where="customer_id IS NOT NULL",
)
stg_orders = StagingModel(
    "stg_orders",
    "raw_orders",
    columns=(
        "order_id",
        "customer_id",
        "product_id",
        f"{cents_to_dollars_sql('amount_cents')} AS amount_dollars",
        "status",
        _time("ordered_at"),
    ),
    where=f"order_id IS NOT NULL AND status IN {ORDER_STATUSES}",
)
stg_products = _make_product_model(
    "stg_products", "raw_products", cents_to_dollars_sql("price_cents")
)
stg_product2 = _make_product_model(
    "stg_product2", "raw_products2", normalize_price_sql("price", "is_dollar")
)
stg_customer_profile_history = _make_profile_model(
    "stg_customer_profile_history", "raw_customer_profile_history"
)
stg_customer_snapshot_source = _make_profile_model(
    "stg_customer_snapshot_source", "raw_customer_snapshot", "extracted_at"
)

STAGING_MODELS = {
    model.name: model
    for model in (
        stg_customers,
        stg_orders,
        stg_products,
        stg_product2,
        stg_customer_profile_history,
        stg_customer_snapshot_source,
    )
}
