"""A size-bounded Bloom filter that prunes most non-matching rows before a join to avoid shuffling them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, xxhash64

from martworks.llm.frames import add_columns, unique_column_name

MIN_CELLS = 1 << 16
MAX_CELLS = 1 << 22
BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with one 64-bit cell per hash, capped at 32 MB. Saturation only adds false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes, aggregating in Spark and collecting only the cells."""
        cells = np.zeros(
            min(max(1 << hashes_df.count().bit_length(), MIN_CELLS), MAX_CELLS),
            np.int64,
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        cell_index = col("hash").bitwiseAND(len(cells) - 1).alias("cell")
        cell_masks = (
            hashes_df.toDF("hash")
            .groupBy(cell_index)
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in BIT_SHIFTS)
        )
        return self.cells[hashes & (len(self.cells) - 1)] & masks == masks


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of the materialized ``keys_df``, without shuffling it."""
    bloom_broadcast = df.sparkSession.sparkContext.broadcast(
        BloomFilter.of(keys_df.select(xxhash64(key)))
    )
    flag_col = unique_column_name(df, "maybe")

    def probe_filter(hashes: pa.Array) -> Iterator[dict]:
        yield {flag_col: bloom_broadcast.value.might_hold(hashes.to_numpy())}

    flagged_df = add_columns(df, f"{flag_col} BOOLEAN", probe_filter, xxhash64(key))
    return flagged_df.where(col(flag_col)).drop(flag_col), flagged_df.where(
        ~col(flag_col)
    ).drop(flag_col)
