"""Shared Spark helpers for the operators: vectorized text processing, row keys, sampling and materialization."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martworks.llm.texts import SLICE_BYTES, iter_text_slices
from martworks.session import use_default_settings, is_local, materialize

SAMPLE_HASH_BUCKETS = 1 << 40


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers. On a cluster, use ``--py-files``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).resolve().parents[2])
        existing_paths = [
            path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*existing_paths, root])
        )


def clean_text(text: str) -> Column:
    return make_valid_utf8(coalesce(col(text).cast("string"), lit("")))


def row_key(doc_id: str, text: str) -> Column:
    """Build a non-null key from the id and a hash of the text, distinguishing rows that differ in either."""
    return concat_ws(
        ":", col(doc_id).cast("string"), xxhash64(clean_text(text)).cast("string")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def to_record_batch(schema: pa.Schema, columns: Mapping) -> pa.RecordBatch:
    """Build a record batch from named Arrow arrays, NumPy arrays or lists, ordered and cast to match ``schema``."""

    def to_typed_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema], schema
    )


def map_batches(
    df: DataFrame, columns: str, func: Callable[[Iterator], Iterator[Mapping]]
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings matching the DDL schema ``columns``."""
    add_package_to_worker_path(df.sparkSession)
    schema = ddl_to_arrow_schema(columns)
    return df.mapInArrow(
        lambda batches: (to_record_batch(schema, result) for result in func(batches)),
        columns,
    )


def map_groups(
    df: DataFrame, key: str, columns: str, func: Callable[[pa.Table], Mapping]
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns the DDL ``columns`` by name. Callers must bound group sizes."""
    add_package_to_worker_path(df.sparkSession)
    schema = ddl_to_arrow_schema(columns)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_record_batch(schema, func(group))), columns
    )


def add_columns(
    df: DataFrame, columns: str, func: Callable[..., Iterator[Mapping]], *inputs: Column
) -> DataFrame:
    """Add the DDL ``columns`` that ``func(*inputs)`` yields by name for consecutive slices of each batch.

    Only the input columns are serialized to Python, and no shuffle is needed.
    """
    add_package_to_worker_path(df.sparkSession)
    schema = ddl_to_arrow_schema(columns)
    result_col = unique_column_name(df, "added")

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in func(*(batch if isinstance(batch, tuple) else [batch])):
                yield to_record_batch(schema, chunk).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, StructType.fromDDL(columns)).asNondeterministic()
    result_df = df.withColumn(result_col, udf(*inputs))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def annotate(
    docs_df: DataFrame,
    text: str,
    columns: str,
    func: Callable[..., Mapping],
    *extra_cols: Column,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the DDL ``columns`` that ``func(texts, *extra_cols)`` returns by name for each slice of the documents."""

    def annotate_batch(*batch: pa.Array) -> Iterator[Mapping]:
        return (func(*args) for args in iter_text_slices(*batch, size=size))

    return add_columns(docs_df, columns, annotate_batch, clean_text(text), *extra_cols)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and let Spark clean up its upstream shuffle files."""
    with use_default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def bounded_sample(df: DataFrame, size: int, row_count: int | None = None) -> DataFrame:
    """Sample at most ``size`` rows by content hash, so the result is independent of partitioning."""
    row_count = df.count() if row_count is None else row_count
    bucket = pmod(xxhash64(*df.columns), lit(SAMPLE_HASH_BUCKETS))
    return (
        df.where(bucket <= SAMPLE_HASH_BUCKETS * min(1.0, 2 * size / max(row_count, 1)))
        .orderBy(bucket)
        .limit(size)
    )
