"""Skew-safe window functions.

``Window.partitionBy(key)`` sorts all rows of a key in one task. Here, hot-key rows are materialized separately
and range-partitioned into slices using sampled boundaries. The window is evaluated per slice, then combined
with state carried over from other slices (such as the preceding value or running sum) through a table with
one row per slice. All other keys use a single scan and a regular window, as does the whole table unless
some key is larger than an average shuffle partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from martworks.functions.columns import (
    ColumnOrName,
    Names,
    all_of,
    as_column,
    as_name_list,
    zero_fill,
)
from martworks.operators.skew import (
    MAX_SLICES,
    SAMPLE_SEED,
    SAMPLES_PER_SLICE,
    count_copies,
    expand_copies,
    find_hot_keys,
)
from martworks.session import materialize

START = Window.unboundedPreceding
END = Window.unboundedFollowing
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and then merged.

    ``within`` computes the partial result within a slice, ``summary`` aggregates a slice given its sort key,
    ``carry`` derives each slice's carry-over from those summaries, and ``finish`` combines the partial result
    and carry-over into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, Column], Column]


def lag(column: ColumnOrName) -> SlicedWindowFunction:
    """Return the previous row's value within the key, or null for the first row."""
    value_struct = struct(as_column(column).alias("value"))
    return SlicedWindowFunction(
        within=F.lag(value_struct).over,
        summary=lambda sort_key: max_by(value_struct, sort_key),
        carry=lambda last_value, window: F.lag(last_value).over(window),
        finish=lambda partial, carry: coalesce(partial, carry)["value"],
    )


def lead(column: ColumnOrName) -> SlicedWindowFunction:
    """Return the next row's value within the key, or null for the last row."""
    value_struct = struct(as_column(column).alias("value"))
    return SlicedWindowFunction(
        within=F.lead(value_struct).over,
        summary=lambda sort_key: min_by(value_struct, sort_key),
        carry=lambda first_value, window: F.lead(first_value).over(window),
        finish=lambda partial, carry: coalesce(partial, carry)["value"],
    )


def last_non_null(column: ColumnOrName) -> SlicedWindowFunction:
    """Return the last non-null value within the key, up to and including the current row (forward fill)."""
    value = as_column(column)
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(START, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda last_value, window: last(last_value, ignorenulls=True).over(
            window.rowsBetween(START, -1)
        ),
        finish=coalesce,
    )


def preceding_max(column: ColumnOrName) -> SlicedWindowFunction:
    """Return the maximum over preceding rows within the key, or null if there is none."""
    return SlicedWindowFunction(
        within=lambda window: F.max(column).over(window.rowsBetween(START, -1)),
        summary=lambda _: F.max(column),
        carry=lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(START, -1)
        ),
        finish=greatest,
    )


def running_sum(column: ColumnOrName) -> SlicedWindowFunction:
    """Return the cumulative sum within the key, including the current row. Nulls count as zero."""
    value = zero_fill(column)
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(START, 0)),
        summary=lambda _: F.sum(value),
        carry=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(START, -1)
        ),
        finish=lambda partial, carry: partial + zero_fill(carry),
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the key as a 64-bit integer."""
    return running_sum(lit(1))


def total(column: ColumnOrName) -> SlicedWindowFunction:
    """Return the sum over all rows of the key. Nulls count as zero."""
    value = zero_fill(column)
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(START, END)),
        summary=lambda _: F.sum(value),
        carry=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(START, END)
        ),
        finish=lambda partial, carry: coalesce(carry, partial),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """Rows ordered within each key. Create with ``build_sliced_window``; chained calls share one shuffle."""

    _whole: DataFrame
    _sliced: DataFrame | None
    _key: list[str]
    _order: list[Column]
    _ties: tuple[Column, ...] = ()

    def annotate(self, **steps: SlicedWindowFunction) -> SlicedWindow:
        """Add one column per window function in ``steps``."""
        window = Window.partitionBy(*self._key).orderBy(*self._order)
        unsliced_cols = {
            name: step.finish(step.within(window), lit(None))
            for name, step in steps.items()
        }
        sliced_df = None if self._sliced is None else self._annotate_slices(steps)
        return replace(
            self, _whole=self._whole.withColumns(unsliced_cols), _sliced=sliced_df
        )

    def where(self, condition: Column | str) -> SlicedWindow:
        """Filter rows; subsequent window functions apply only to the remaining rows."""
        sliced_df = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _whole=self._whole.where(condition), _sliced=sliced_df)

    def to_frame(self) -> DataFrame:
        return (
            self._whole
            if self._sliced is None
            else self._whole.unionByName(self._sliced.drop("_slice", "_copy"))
        )

    def _annotate_slices(self, steps: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Evaluate ``steps`` per slice and merge in the carry-over values with a broadcast join.

        The broadcast table has one row per slice: at most one per boundary plus one per hot key.
        """
        slice_key = [*self._key, "_slice"]
        order_by = [*self._order, *self._ties]
        window = Window.partitionBy(*slice_key).orderBy(*order_by)
        carry_window = Window.partitionBy(*self._key).orderBy("_slice")
        summary_cols = [
            step.summary(_to_struct(order_by)).alias(name)
            for name, step in steps.items()
        ]
        carry_cols = [
            step.carry(col(name), carry_window).alias(name)
            for name, step in steps.items()
        ]
        carry_df = (
            self._sliced.groupBy(*slice_key)
            .agg(*summary_cols)
            .select(struct(*slice_key, *carry_cols).alias("_carried"))
        )

        partial_df = self._sliced.withColumns(
            {name: step.within(window) for name, step in steps.items()}
        )
        same_slice = all_of(
            col(name).eqNullSafe(col("_carried")[name]) for name in slice_key
        )
        final_cols = {
            name: step.finish(col(name), col("_carried")[name])
            for name, step in steps.items()
        }
        return (
            partial_df.join(broadcast(carry_df), same_slice, "left")
            .withColumns(final_cols)
            .drop("_carried")
        )


def build_sliced_window(
    df: DataFrame,
    key: Names,
    order_by: Sequence[ColumnOrName],
    like: DataFrame | None = None,
) -> SlicedWindow:
    """Build a window partitioned by ``key`` and sorted by ``order_by``, ascending with nulls first.

    An empty key orders the whole table. As in any window, tied rows must have equal values in the columns that
    the window functions read. ``like`` is a proxy table with the same hot keys that is cheaper to sample,
    such as the source of ``df``.
    """
    key, order_by = as_name_list(key), [as_column(column) for column in order_by]
    hot_keys = find_hot_keys(df if like is None else like, key)
    if hot_keys.largest_rows <= hot_keys.partition_rows:
        return SlicedWindow(df, None, key, order_by)

    hot_df = materialize(df.where(hot_keys.contains(*key)))
    tie_breakers = ()
    boundaries = _sample_slice_boundaries(
        hot_df, _to_struct([*key, *order_by]), hot_keys.slice_rows
    )
    if len(set(boundaries)) < len(boundaries):
        # Duplicate boundaries mean tied rows exceed one slice. Splitting them requires a unique sort key per row.
        tie_breakers = xxhash64(*df.columns), col("_copy")
        hot_df = materialize(expand_copies(count_copies(hot_df, "_copy"), "_copy"))
        boundaries = _sample_slice_boundaries(
            hot_df, _to_struct([*key, *order_by, *tie_breakers]), hot_keys.slice_rows
        )
    sliced_df = _with_slice(
        hot_df, _to_struct([*key, *order_by, *tie_breakers]), boundaries
    )
    return SlicedWindow(
        df.where(~hot_keys.contains(*key)), sliced_df, key, order_by, tie_breakers
    )


def _sample_slice_boundaries(
    df: DataFrame, sort_key: Column, rows_per_slice: int
) -> list[str]:
    """Return evenly spaced ``sort_key`` values from a sample sorted by Spark, in order, as JSON strings.

    There is about one boundary per slice, and never more than ``2 * MAX_SLICES``.
    """
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = (
        df.select(sort_key.alias("place"))
        .sample(stride / rows_per_slice, SAMPLE_SEED)
        .orderBy("place")
    )
    boundaries_df = sample_df.withColumn("number", monotonically_increasing_id()).where(
        col("number") % stride == 0
    )
    return [
        boundary
        for (boundary,) in boundaries_df.select(
            to_json("place", LOSSLESS_JSON_OPTIONS)
        ).take(2 * MAX_SLICES)
    ]


def _with_slice(df: DataFrame, sort_key: Column, boundaries: list[str]) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before each row's ``sort_key``.

    Boundaries are embedded as literals, so the result is deterministic across scans and retries. The binary
    search is unrolled into one projection per iteration, because a loop over an array would not use codegen.
    """
    search_df = df.withColumns({"_place": sort_key, "_slice": lit(0)})
    sort_key_type = dict(search_df.dtypes)["_place"]
    search_df = search_df.withColumn("_place", col("_place").cast(sort_key_type))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = boundaries[(1 << bit) - 1 :: 2 << bit]
        midpoint_array = from_json(
            lit(f"[{','.join(midpoints)}]"),
            f"array<{sort_key_type}>",
            LOSSLESS_JSON_OPTIONS,
        )
        in_upper_half = get(midpoint_array, col("_slice")) <= col("_place")
        search_df = search_df.withColumn(
            "_slice", col("_slice") * 2 + when(in_upper_half, 1).otherwise(0)
        )
    return search_df.drop("_place")


def _to_struct(columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *[as_column(column).alias(f"_{index}") for index, column in enumerate(columns)]
    )
