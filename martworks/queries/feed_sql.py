"""DuckDB SQL that parses the CSV feeds by matching each full archived record against a schema-derived regex."""

from __future__ import annotations

from martworks.sources.raw import FEED_SCHEMAS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_TIMESTAMP_PATTERN = r"(\d{4}-\d{2}-\d{2}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?"
_TYPE_PATTERNS = {
    "BIGINT": r"([+-]?\d+)",
    "INT": r"([+-]?\d+)",
    "BOOLEAN": "(?i)(true|false)",
    "TIMESTAMP_NTZ": _TIMESTAMP_PATTERN,
}


def _get_column_types(feed: str) -> dict[str, str]:
    return dict(column_ddl.split() for column_ddl in FEED_SCHEMAS[feed].split(", "))


def _field_text_sql(name: str) -> str:
    return f"""nullif(if(fields.{name} LIKE '"%', replace(fields.{name}[2:-2], '""', '"'), fields.{name}), '')"""


def _typed_value_sql(name: str, data_type: str) -> str:
    if data_type == "STRING":
        return _field_text_sql(name)
    return f"try_cast(regexp_extract({_field_text_sql(name)}, '^{_TYPE_PATTERNS[data_type]}$', 1) AS {data_type.removesuffix('_NTZ')})"


def _parsed_records_sql(feed: str) -> str:
    column_types = _get_column_types(feed)
    record_pattern = "^" + ",".join([_FIELD_PATTERN] * len(column_types)) + "$"
    select_list = ", ".join(
        f"{_typed_value_sql(name, data_type)} AS {name}"
        for name, data_type in column_types.items()
    )
    cast_failure_cases = " ".join(
        f"WHEN {_field_text_sql(name)} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name in column_types
    )
    return f"""(
        SELECT *, CASE {cast_failure_cases} END AS column_name,
            CASE WHEN NOT regexp_matches(body, '{record_pattern}') THEN 'field_count'
                WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
        FROM (
            SELECT *, {select_list}
            FROM (
                SELECT *, regexp_extract(body, '{record_pattern}', {list(column_types)}) AS fields
                FROM csv_records WHERE feed = '{feed}' AND record_no <> 1)))"""


FEED_RECORDS = {feed: _parsed_records_sql(feed) for feed in FEED_SCHEMAS}


def loaded_feed_sql(feed: str) -> str:
    """Return SQL that selects a feed's well-formed records, cast to its schema."""
    return f"SELECT {', '.join(_get_column_types(feed))} FROM {FEED_RECORDS[feed]} WHERE reason IS NULL"


# CTEs that shadow each raw table with the parsed feed of the same name.
LOADED_FEEDS = ",\n".join(
    f"{feed} AS ({loaded_feed_sql(feed)})" for feed in FEED_SCHEMAS
)
