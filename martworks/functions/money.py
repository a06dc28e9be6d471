"""Exact decimal arithmetic for monetary amounts. Values are never converted to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from martworks.functions.columns import ColumnOrName, as_column, zero_fill

DOLLARS_TYPE = "DECIMAL(18,2)"


def cents_to_dollars(cents: ColumnOrName, scale: int = 2) -> Column:
    """Convert cents to dollars, rounding half away from zero to ``scale`` decimal places. Nulls are preserved."""
    dollars = as_column(cents).cast("DECIMAL(19,0)") * lit(Decimal("0.01"))
    return dollars.cast(f"DECIMAL(18,{scale})")


def cents_to_dollars_sql(cents: str, scale: int = 2) -> str:
    """Return ``cents_to_dollars`` as a SQL expression, for use in catalog view definitions."""
    return f"CAST(CAST({cents} AS DECIMAL(19,0)) * 0.01BD AS DECIMAL(18,{scale}))"


def normalize_price_sql(price: str, is_dollar: str) -> str:
    """Return SQL that converts a price to dollars, treating it as cents unless ``is_dollar`` is true."""
    return f"IF({is_dollar}, CAST({price} AS {DOLLARS_TYPE}), {cents_to_dollars_sql(price)})"


def normalize_price(price: str, is_dollar: str) -> Column:
    """Return ``normalize_price_sql`` as a Column."""
    return expr(normalize_price_sql(price, is_dollar))


def sum_cents(cents: ColumnOrName) -> Column:
    """Sum amounts in cents, returning 0 if all are null."""
    return zero_fill(F.sum(cents))


def sum_as_dollars(cents: ColumnOrName) -> Column:
    """Sum amounts in cents and convert the total to dollars, returning 0.00 if all are null.

    Summing integers is several times faster than summing high-precision decimals, so only the total is converted.
    """
    return cents_to_dollars(sum_cents(cents))


def sum_dollars(dollars: ColumnOrName) -> Column:
    """Sum amounts that are already in dollars, returning 0.00 if all are null."""
    return zero_fill(F.sum(dollars)).cast(DOLLARS_TYPE)
