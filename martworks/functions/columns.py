"""Helpers for normalizing column arguments, combining predicates and handling nulls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_name_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where none of the columns is null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def zero_fill(column: ColumnOrName) -> Column:
    """Replace nulls with zero."""
    return coalesce(as_column(column), lit(0))
