"""Read and write Parquet files in landing directories, and replay historical loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from martworks.functions.times import literal
from martworks.sources.raw import TABLE_SCHEMAS


def read_landing_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files in a landing directory, oldest first, using the schema of the named raw table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def write_to_landing(df: DataFrame, path: str) -> None:
    """Append rows to a landing directory as new Parquet files."""
    df.write.mode("append").parquet(path)


def filter_as_of(
    df: DataFrame, cutoff: datetime | None, column: str = "loaded_at"
) -> DataFrame:
    """Return the rows up to and including ``cutoff``, or all rows if it is None."""
    return df if cutoff is None else df.where(col(column) <= literal(cutoff))


def split_into_deliveries(
    df: DataFrame, cutoffs: Sequence[datetime], column: str = "loaded_at"
) -> list[DataFrame]:
    """Split rows into one batch for each of the ascending ``cutoffs``, plus a final batch with all remaining rows."""
    batches, remaining_df = [], df
    for cutoff in cutoffs:
        batches.append(filter_as_of(remaining_df, cutoff, column))
        remaining_df = df.where((col(column) > literal(cutoff)) | isnull(column))
    return [*batches, remaining_df]
