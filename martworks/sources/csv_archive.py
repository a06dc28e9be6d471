"""Validate and restore CSV files archived as a table with one row per record. Record 1 is the header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    floor,
    greatest,
    isnotnull,
    lit,
    regexp_replace,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from martworks.sources.csv_files import (
    first_parse_error,
    quote_field,
    cast_fields,
    with_fields,
)
from martworks.sources.raw import FEED_SCHEMAS

RECORDS_PER_PART = 250_000
# Match exactly one CSV record: not blank, with all quotes closed and line breaks only inside quoted fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'
RECORD_PATTERN = rf"\A(?!\s*+\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def find_malformed_records(archive: DataFrame) -> DataFrame:
    """Return the malformed records of all known feeds, with ``reason`` and ``column_name``, in a single scan."""
    feed = col("feed")
    parse_errors = [
        when(feed == name, first_parse_error(cast_fields(StructType.fromDDL(ddl))))
        for name, ddl in FEED_SCHEMAS.items()
    ]
    records = with_fields(
        archive.where(feed.isin(*FEED_SCHEMAS) & (col("record_no") != 1))
    )
    validated = records.withColumn("fault", coalesce(*parse_errors))
    return validated.where(isnotnull("fault")).select(*archive.columns, "fault.*")


def restore_files(
    archive: DataFrame, output_dir: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Restore the known feeds as CSV files in a new directory that the loader can read.

    Large files are split into parts, each with the feed's header, so they can be written and read in parallel.
    A record that would be skipped, split or merged with later records on read is written as a single quoted
    field, so that the loader rejects it without corrupting other records.
    """
    headers = create_map(
        *[
            lit(text)
            for feed, ddl in FEED_SCHEMAS.items()
            for text in (feed, _build_header(ddl))
        ]
    )
    partition_keys = ["feed", "file_name", "part"]
    record_no = col("record_no")
    part_no = floor(greatest(record_no - 2, lit(0)) / records_per_part)
    records = archive.where(col("feed").isin(*FEED_SCHEMAS)).withColumn("part", part_no)
    stripped_body = regexp_replace("body", r"\r++\z", "")
    body = when(col("body").rlike(RECORD_PATTERN), col("body")).otherwise(
        quote_field(stripped_body)
    )
    is_first_in_part = (
        row_number().over(Window.partitionBy(*partition_keys).orderBy(record_no)) == 1
    )
    flagged = records.withColumn("opens_part", is_first_in_part).where(
        col("opens_part") | (record_no != 1)
    )
    lines = concat_ws(
        "\n", when(col("opens_part"), headers[col("feed")]), when(record_no != 1, body)
    )
    output = flagged.sortWithinPartitions(*partition_keys, record_no).select(
        *partition_keys, lines.alias("lines")
    )
    output.write.partitionBy(*partition_keys).option("maxRecordsPerFile", 0).text(
        output_dir
    )


def _build_header(ddl: str) -> str:
    return ",".join(StructType.fromDDL(ddl).names)
