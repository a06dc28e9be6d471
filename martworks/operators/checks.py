"""Data quality checks. Each check is a query that returns violations and passes if the result is empty."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cache
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from martworks.functions.columns import Names, as_name_list, all_not_null, zero_fill
from martworks.functions.times import literal, seconds_between, to_naive_timestamp
from martworks.operators.keys import distinct_keys
from martworks.operators.skew import lookup_join
from martworks.session import (
    run_concurrently,
    is_broadcastable,
    materialize,
    create_report_df,
)

log = logging.getLogger(__name__)

ReadTable = Callable[[str], DataFrame]
SEVERITIES = ("fail", "warn")
REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, status string"


def find_null_values(df: DataFrame, columns: Names) -> DataFrame:
    """Return each row once per null value in ``columns``, identifying the null column in ``column_name``."""
    columns = as_name_list(columns)
    null_columns = array_compact(
        array(*[when(isnull(name), lit(name)) for name in columns])
    )
    return df.where(~all_not_null(*columns)).select(
        explode(null_columns).alias("column_name"), "*"
    )


def find_duplicate_keys(df: DataFrame, key: Names) -> DataFrame:
    """Return each non-null key that occurs more than once, with its ``row_count``."""
    return _value_counts(df, as_name_list(key)).where(col("row_count") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each non-null value with no exact match in ``accepted_values``, with its ``row_count``."""
    return _value_counts(df.where(~col(column).isin(*accepted_values)), [column])


def find_orphan_keys(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the distinct non-null values of ``column`` missing from the parent table. Only keys are shuffled."""
    return distinct_keys(df, column).join(
        distinct_keys(parent_df, parent_column).toDF(column), column, "left_anti"
    )


def orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null foreign key ``column`` has no match in the parent table.

    If the parent is too large to broadcast, orphan keys are found first. They are usually few, so no rows are shuffled.
    """
    parent_keys = distinct_keys(parent_df, parent_column).toDF(column)
    if is_broadcastable(parent_keys):
        return (
            df.where(all_not_null(column))
            .join(parent_keys, column, "left_anti")
            .select(*df.columns)
        )
    orphan_keys = materialize(find_orphan_keys(df, column, parent_df, parent_column))
    return lookup_join(df, orphan_keys, column, "left_semi").select(*df.columns)


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    return (
        df.where(all_not_null(*columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on one table column. ``severity`` is the status reported if there are violations."""

    table: str
    column: str
    severity: str = field(default="fail", kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"A severity is one of {SEVERITIES}, not {self.severity!r}."
            )

    @property
    @abstractmethod
    def name(self) -> str:
        """The check name shown in the report."""

    @property
    def id(self) -> str:
        return f"{self.table}.{self.column}.{self.name}"

    @abstractmethod
    def violations(self, read_table: ReadTable) -> DataFrame:
        """Return the rows or values that violate the check."""

    def failures(self, read_table: ReadTable) -> int:
        """Return the number of violations."""
        return self.violations(read_table).count()


class AggregateCheck(Check):
    """A check that counts failures with a single aggregate expression, so multiple checks can share a table scan."""

    @abstractmethod
    def tally(self) -> Column:
        """Return an aggregate expression that counts violations."""


class RowCheck(AggregateCheck):
    """A check evaluated independently on each row."""

    def tally(self) -> Column:
        return count_if(self.broken())

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def violations(self, read_table: ReadTable) -> DataFrame:
        df = read_table(self.table)
        # Evaluate the predicate in a projection, since a filter could still resolve a dropped column.
        return df.withColumn("_broken", self.broken()).where("_broken").drop("_broken")


class NotNull(RowCheck):
    """Check that the column is not null. This is the only check that reports nulls."""

    name = "not_null"

    def broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class BusinessRule(RowCheck):
    """A business rule defined by a label and a SQL predicate that is true for failing rows."""

    label: str
    broken_if: str

    @property
    def name(self) -> str:
        return self.label

    def broken(self) -> Column:
        return expr(self.broken_if)


class Unique(Check):
    """Check that values are unique. Each duplicated value counts as one failure."""

    name = "unique"

    def violations(self, read_table: ReadTable) -> DataFrame:
        return find_duplicate_keys(read_table(self.table), self.column)


@dataclass(frozen=True)
class AcceptedValues(AggregateCheck):
    """Check that the column contains only accepted values. Each distinct invalid value counts as one failure."""

    values: tuple
    name = "accepted_values"

    def violations(self, read_table: ReadTable) -> DataFrame:
        return find_unaccepted_values(read_table(self.table), self.column, self.values)

    def tally(self) -> Column:
        return count_distinct(
            when(~col(self.column).isin(*self.values), col(self.column))
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against a parent table. Each orphan row counts as one failure."""

    parent: str
    parent_column: str
    name = "relationships"

    def violations(self, read_table: ReadTable) -> DataFrame:
        return orphans(
            read_table(self.table),
            self.column,
            read_table(self.parent),
            self.parent_column,
        )

    def failures(self, read_table: ReadTable) -> int:
        """Count orphan rows by aggregating the union of both tables' keys, with one shuffle of counts and no join."""
        child_keys = read_table(self.table).select(
            col(self.column).alias("key"), lit(False).alias("is_parent")
        )
        all_keys = child_keys.union(
            read_table(self.parent).select(self.parent_column, lit(True))
        ).where(all_not_null("key"))
        orphan_counts = all_keys.groupBy("key").agg(
            when(~bool_or("is_parent"), count("*")).alias("orphans")
        )
        return orphan_counts.agg(zero_fill(F.sum("orphans"))).first()[0]


class CheckResult(NamedTuple):
    """Result of a check. ``failures`` is None if it could not run; ``interrupted`` means a retry may succeed."""

    check: Check
    failures: int | None
    interrupted: bool = False

    @property
    def status(self) -> str:
        if self.failures is None:
            return "error"
        return self.check.severity if self.failures else "pass"


def quality_report(
    spark: SparkSession, read_table: ReadTable, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return one row per check with its failure count and status: pass, warn, fail or error.

    Only uniqueness and relationship checks need their own scan. A check that cannot run, for example because its
    column is missing, has null failures and status ``error``; it is logged and does not stop the others.
    """
    return build_check_report(spark, run_checks(spark, read_table, checks))


def run_checks(
    spark: SparkSession, read_table: ReadTable, checks: Sequence[Check]
) -> list[CheckResult]:
    read_table, batches = cache(read_table), defaultdict(list)
    for check in checks:
        batches[check.table if isinstance(check, AggregateCheck) else check].append(
            check
        )
    batch_results = run_concurrently(
        spark, lambda batch: _count_failures(read_table, batch), batches.values()
    )
    results_by_check = {
        result.check: result for batch in batch_results for result in batch
    }
    return [results_by_check[check] for check in checks]


def build_check_report(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    rows = [
        (r.check.table, r.check.column, r.check.name, r.failures, r.status)
        for r in results
    ]
    return create_report_df(spark, rows, REPORT_SCHEMA)


def _count_failures(read_table: ReadTable, checks: list[Check]) -> list[CheckResult]:
    """Count failures for a batch of checks in one scan. If a check causes an error, bisect the batch to isolate it."""
    try:
        df = read_table(checks[0].table)
        runnable = [check for check in checks if check.column in df.columns]
        counts = (
            df.agg(*[c.tally() for c in runnable]).first()
            if len(runnable) > 1
            else [c.failures(read_table) for c in runnable]
        )
        return [
            *map(CheckResult, runnable, counts),
            *(_broken(c, "no such column") for c in checks if c not in runnable),
        ]
    except (PySparkException, Py4JJavaError, LookupError) as error:
        is_retryable = not _is_check_error(error)
        if is_retryable or len(checks) == 1:
            return [
                _broken(check, str(error).partition("\n")[0], is_retryable)
                for check in checks
            ]
    midpoint = len(checks) // 2
    return _count_failures(read_table, checks[:midpoint]) + _count_failures(
        read_table, checks[midpoint:]
    )


def _is_check_error(error: Exception) -> bool:
    """Return True for name resolution errors and data exceptions (SQLSTATE class 22)."""
    if isinstance(error, (AnalysisException, LookupError)):
        return True
    return isinstance(error, PySparkException) and (
        error.getSqlState() or ""
    ).startswith("22")


def _broken(check: Check, reason: str, is_retryable: bool = False) -> CheckResult:
    log.warning(
        "Check %s on %s.%s could not run: %s",
        check.name,
        check.table,
        check.column,
        reason,
    )
    return CheckResult(check, None, is_retryable)


@dataclass(frozen=True)
class FreshnessRule:
    """Age thresholds for the latest row of a source. An age equal to a threshold does not breach it."""

    table: str
    column: str
    warn_after: timedelta
    error_after: timedelta

    def grade(self, read_table: ReadTable, as_of: Sequence[datetime]) -> DataFrame:
        """Return one status row per ``as_of`` time from a single scan. A source with no timestamps gets ``error``."""
        latest = read_table(self.table).agg(
            to_naive_timestamp(F.max(self.column)).alias("newest_at")
        )
        age = seconds_between("newest_at", "as_of")
        status = (
            when(age.isNull() | (age > self.error_after.total_seconds()), "error")
            .when(age > self.warn_after.total_seconds(), "warn")
            .otherwise("pass")
        )
        return latest.withColumn("as_of", explode(array(*map(literal, as_of)))).select(
            lit(self.table).alias("source_name"),
            "as_of",
            "newest_at",
            age.cast("double").alias("age_seconds"),
            status.alias("status"),
        )
