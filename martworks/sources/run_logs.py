"""JSON logs of warehouse runs, with one result for each table built or check run."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    json_array_length,
    lit,
    posexplode,
    when,
    xxhash64,
)

from martworks.functions.times import to_naive_timestamp

RESULTS_SCHEMA = """ARRAY<STRUCT<
    unique_id: STRING, status: STRING, execution_time: DOUBLE,
    adapter_response: STRUCT<rows_affected: BIGINT>, message: STRING, failures: BIGINT
>>"""
LOG_SCHEMA = (
    f"metadata MAP<STRING, STRING>, elapsed_time DOUBLE, results {RESULTS_SCHEMA}"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def write_log_file(spark: SparkSession, log: Mapping, path: str) -> None:
    """Write a run log as a single JSON file in a new directory."""
    single_row = spark.range(1, numPartitions=1)
    single_row.select(from_json(lit(json.dumps(log)), LOG_SCHEMA).alias("log")).select(
        "log.*"
    ).write.json(path)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``*.json`` files recursively into the ``run_logs`` schema, one row per file."""
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("run_id"),
        to_naive_timestamp("_metadata.file_modification_time").alias("archived_at"),
        col("value").alias("body"),
    )


def parse_log_entries(logs: DataFrame) -> DataFrame:
    """Explode each log into one row per result, numbered from 1 in ``entry_no``.

    A log that is not exactly one complete JSON object with a ``results`` array yields a single row with
    ``entry_no`` 0 and null fields, so malformed logs are visible without failing the job.
    """
    # Spark ignores content after the first JSON value. Only a single value is valid both as an object member
    # and as an array element, so parse it both ways.
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    wrapped = concat(lit('{"log":'), "body", lit(',"is_whole":true}'))
    parsed = from_json(
        wrapped,
        f"log STRUCT<results: {RESULTS_SCHEMA}>, is_whole BOOLEAN",
        STRICT_JSON_OPTIONS,
    )
    parsed_df = logs.select(
        "run_id",
        "archived_at",
        is_single_value.alias("is_alone"),
        inline(array(parsed)),
    )
    results = when(col("is_whole") & col("is_alone"), col("log.results"))
    entries_df = parsed_df.select(
        "run_id",
        "archived_at",
        results.isNotNull().alias("is_readable"),
        posexplode(coalesce(results, array(lit(None)).cast(RESULTS_SCHEMA))).alias(
            "index", "entry"
        ),
    )
    entry_no = when(col("is_readable"), col("index") + 1).otherwise(0)
    return entries_df.select(
        "run_id", "archived_at", entry_no.alias("entry_no"), "entry.*"
    )
