"""Typed CSV loading that rejects records with invalid values instead of converting the values to null.

Spark's CSV reader silently returns null for a TIMESTAMP_NTZ value with a time zone suffix, discards the raw text
of successfully parsed records, and fails the job on a record with too many fields. This module therefore reads
files as lines, then parses and casts the records with column expressions.

Fields are comma-separated. A quoted field may contain commas, line breaks and doubled quotes. Backslashes
are literal, whitespace is not trimmed, and an empty field is null whether quoted or not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from martworks.operators.sequences import (
    build_sliced_window,
    last_non_null,
    lag,
    running_sum,
)

# Matches a line that starts outside quotes and ends inside them.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
# Patterns for one field with its trailing comma, and for the accepted formats of each type.
FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
INTEGER_PATTERN = r"\A[+-]?\d++\z"
BOOLEAN = r"(?i)\A(?:true|false)\z"
DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIMESTAMP = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)
TYPE_PATTERNS = {IntegralType: INTEGER_PATTERN, BooleanType: BOOLEAN, DateType: DATE}


def read_csv(
    spark: SparkSession, path: str, ddl: str, multiline: bool = True
) -> DataFrame:
    """Read well-formed CSV records using the ``ddl`` schema. Use ``load_feed`` to also keep rejected records."""
    schema = StructType.fromDDL(ddl)
    parsed = parse_records(read_records(spark, path, multiline), schema)
    return parsed.where(is_loadable()).select(*schema.names)


def is_loadable() -> Column:
    """Return a predicate matching the valid, non-header rows from ``parse_records``."""
    return isnull("reason") & ~col("is_header")


def read_records(
    spark: SparkSession, path: str | list[str], multiline: bool = True
) -> DataFrame:
    """Read the CSV files under ``path`` as one row per record, including headers and skipping blank lines.

    ``body`` is the record's raw text. ``block`` and ``position`` order the records within each file's ``path``;
    positions within a block are consecutive. Large files are split across tasks. Lines are shuffled only if
    one of them has an unclosed quote; disabling ``multiline`` skips the scan that checks for this.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("body"),
    )
    body = col("body")
    if multiline and lines.where(_has_unclosed_quote(body)).count():
        records = _merge_multiline_records(lines)
    else:
        records = lines.where(~_is_blank(body)).withColumn(
            "position", monotonically_increasing_id()
        )
    return records.withColumn(
        "body", when(body.endswith("\r"), left(body, length(body) - 1)).otherwise(body)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    Each line either resets the quote state (inside or outside quotes) to a known value, preserves it, or toggles it.
    The state at the end of a line therefore follows from the last reset and the number of toggles since.
    """
    body = col("body")
    stays_in_quotes = ~body.contains('"') | _has_unclosed_quote(concat(lit('"'), body))
    flagged = lines.withColumns(
        {"from_outside": _has_unclosed_quote(body), "from_inside": stays_in_quotes}
    )
    is_reset = expr("from_outside = from_inside")
    is_toggle = expr("from_outside AND NOT from_inside")
    ends_in_quotes = (coalesce("settled", lit(0)) + col("reversals")) % 2 == 1
    starts_record = ~coalesce("continues", lit(False)) & ~_is_blank(body)
    numbered = (
        build_sliced_window(flagged, "path", ["block", "position"], like=lines)
        .annotate(reversals=running_sum(is_toggle.cast("int")))
        .annotate(
            settled=last_non_null(
                when(is_reset, col("from_outside").cast("int") + col("reversals"))
            )
        )
        .annotate(continues=lag(ends_in_quotes))
        .annotate(record=running_sum(starts_record.cast("int")))
        .where(col("continues") | starts_record)
    )
    merged_body = array_join(
        sort_array(collect_list(struct("block", "position", "body")))["body"], "\n"
    )
    records = (
        numbered.to_frame().groupBy("path", "record").agg(merged_body.alias("body"))
    )
    return records.select(
        "path",
        lit(0).cast("bigint").alias("block"),
        col("record").alias("position"),
        "body",
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(UNCLOSED_QUOTE_PATTERN)


def _is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record's ``body``, adding the schema's columns, ``reason``, ``column_name`` and ``is_header``.

    See ``first_parse_error`` for the rejection reasons. Time zone suffixes are dropped without converting the time.
    ``is_header`` is true if the fields match the schema's column names.
    """
    if conflicts := {*records.columns, "reason", "column_name", "is_header"} & {
        name.lower() for name in schema.names
    }:
        raise ValueError(
            f"A feed cannot have a column named {', '.join(sorted(conflicts))}."
        )
    typed = with_fields(records).withColumns(cast_fields(schema))
    validated = typed.withColumn(
        "_fault", first_parse_error({name: col(name) for name in schema.names})
    )
    is_header = col("_fields") == lit(schema.names)
    return validated.select(
        *records.columns, *schema.names, "_fault.*", is_header.alias("is_header")
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``_fields``, an array of the unquoted fields in ``body``. Most records have no quotes and are simply split."""
    body = col("body")
    unquoted = transform(
        regexp_extract_all(concat(body, lit(",")), lit(FIELD_PATTERN)), _unquote_field
    )
    fields = when(body.contains('"'), unquoted).otherwise(split(body, ","))
    # The explode blocks predicate pushdown, so later filters reuse the array instead of re-splitting per field.
    return records.withColumn("_fields", explode(array(fields)))


def cast_fields(schema: StructType) -> dict[str, Column]:
    """Return an expression per column that casts its value from ``_fields``. Empty or invalid values become null."""
    return {
        field.name: _cast_field(get("_fields", index), field.dataType)
        for index, field in enumerate(schema)
    }


def first_parse_error(typed_columns: Mapping[str, Column]) -> Column:
    """Return a record's first parse error as a struct of ``reason`` and ``column_name``, or null if it is valid.

    The reason is ``field_count`` if there are too few or too many fields. Otherwise it is ``bad_value``, with
    the leftmost column that failed to cast.
    """

    def build_error(reason: str, column_name: str | None = None) -> Column:
        return struct(
            lit(reason).alias("reason"), lit(column_name).alias("column_name")
        )

    error = when(size("_fields") != len(typed_columns), build_error("field_count"))
    for index, (name, value) in enumerate(typed_columns.items()):
        error = error.when(
            isnull(value) & (get("_fields", index) != ""),
            build_error("bad_value", name),
        )
    return error


def quote_field(text: Column) -> Column:
    """Quote ``text`` as a single CSV field, escaping embedded quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.endswith('"') & (field != '"'), unquoted
    ).otherwise(field)


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return regexp_extract(text, TIMESTAMP, 1).try_cast(data_type)
    type_pattern = next(
        (
            pattern
            for type_cls, pattern in TYPE_PATTERNS.items()
            if isinstance(data_type, type_cls)
        ),
        None,
    )
    return when(
        text.rlike(type_pattern) if type_pattern else text != "",
        text.try_cast(data_type),
    )
