"""Reports on late, duplicate and missing deliveries in the order feed. All functions take the raw orders."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    date_add,
    element_at,
    explode,
    floor,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from martworks.functions.columns import all_not_null
from martworks.functions.times import SECONDS_PER_DAY, day_of, month_of, seconds_between
from martworks.models.orders import filter_valid_orders
from martworks.models.staging import stg_orders
from martworks.operators.calendar import with_lookback_columns
from martworks.operators.ranking import cumulative_counts, quantile
from martworks.operators.sequences import (
    lead,
    preceding_max,
    build_sliced_window,
    position,
    lag,
)
from martworks.operators.skew import lookup_join
from martworks.session import materialize

# When an order has several statuses in one delivery, the one listed last here takes precedence.
STATUS_PRECEDENCE = ("pending", "completed", "cancelled")


def status_periods(raw_orders: DataFrame) -> DataFrame:
    """Build each order's status history by load time. An unchanged status does not start a new period."""
    orders = filter_valid_orders(raw_orders)
    statuses = lit(list(STATUS_PRECEDENCE))
    max_precedence = F.max(array_position(statuses, col("status")).cast("int"))
    status_updates = orders.groupBy(
        "order_id", col("loaded_at").alias("valid_from")
    ).agg(element_at(statuses, max_precedence).alias("status"))
    periods = (
        build_sliced_window(status_updates, "order_id", ["valid_from"], like=orders)
        .annotate(previous_status=lag("status"))
        .where(~col("status").eqNullSafe(col("previous_status")))
        .annotate(period_no=position(), valid_to=lead("valid_from"))
    )
    return periods.to_frame().select(
        "order_id", "period_no", "status", "previous_status", "valid_from", "valid_to"
    )


def arrival_delays(raw_orders: DataFrame) -> DataFrame:
    """Count early and late-arriving orders and compute exact delay percentiles for each load month."""
    delays = raw_orders.where(all_not_null("ordered_at")).select(
        month_of("loaded_at").alias("load_month"),
        floor(seconds_between("ordered_at", "loaded_at")).cast("bigint").alias("delay"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("value_rows")).otherwise(0))

    delay = col("delay")
    return (
        cumulative_counts(delays, "load_month", "delay")
        .groupBy("load_month")
        .agg(
            F.sum("value_rows").alias("order_rows"),
            count_rows_where(delay < 0).alias("early_rows"),
            count_rows_where(delay > SECONDS_PER_DAY).alias("over_day_rows"),
            count_rows_where(delay > 7 * SECONDS_PER_DAY).alias("over_week_rows"),
            quantile("delay", Fraction(50, 100)).alias("p50_seconds"),
            quantile("delay", Fraction(99, 100)).alias("p99_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def missed_by_daily_load(raw_orders: DataFrame) -> DataFrame:
    """Return valid orders that a daily incremental load would skip, with that day's high-water mark and the reason."""
    orders = stg_orders(raw_orders, keep=["loaded_at"]).withColumn(
        "load_date", day_of("loaded_at")
    )
    daily_max = materialize(
        orders.groupBy("load_date").agg(F.max("ordered_at").alias("newest"))
    )
    watermarks = (
        build_sliced_window(daily_max, [], ["load_date"])
        .annotate(high_water_mark=preceding_max("newest"))
        .to_frame()
    )
    ordered_at = col("ordered_at")
    watermark = col("high_water_mark")
    reason = (
        when(ordered_at.isNull(), "no_time")
        .when(ordered_at == watermark, "tie")
        .when(ordered_at < watermark, "late")
    )
    return (
        lookup_join(
            orders, watermarks.where(all_not_null(watermark)), "load_date", "inner"
        )
        .select(
            "order_id",
            "status",
            "amount_dollars",
            ordered_at,
            "loaded_at",
            watermark,
            reason.alias("reason"),
        )
        .where(all_not_null("reason"))
    )


def volume_anomalies(
    raw_orders: DataFrame, lookback_days: int = 28, factor: float = 2.0
) -> DataFrame:
    """Return days whose order count is more than ``factor`` times above or below the median of the preceding days.

    Days without orders are checked too, but gaps are only filled for ``lookback_days`` after a day with orders.
    Beyond that the median is zero, so there is nothing to report.
    """
    daily = (
        filter_valid_orders(raw_orders)
        .where(all_not_null("ordered_at"))
        .groupBy(day_of("ordered_at").alias("day"))
        .count()
    )
    min_date, max_date = (
        daily.select(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    order_date = col("order_date")
    gap_filled = (
        daily.withColumn(
            "order_date", explode(sequence("day", date_add("day", lookback_days)))
        )
        .groupBy(order_date)
        .agg(
            F.sum(when(order_date == col("day"), col("count")).otherwise(0)).alias(
                "order_rows"
            )
        )
    )

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "counts": collect_list("order_rows").over(
                window.rangeBetween(-lookback_days, -1)
            )
        }

    counts_desc = sort_array("counts", asc=False)
    middle_counts = [
        coalesce(get(counts_desc, i), lit(0))
        for i in ((lookback_days - 1) // 2, lookback_days // 2)
    ]
    order_count = col("order_rows")
    baseline = col("usual_rows")
    anomaly_type = when(order_count * factor < baseline, "low").when(
        order_count > baseline * factor, "high"
    )
    return (
        with_lookback_columns(gap_filled, "order_date", build_lookback_columns)
        .select(
            order_date,
            order_count,
            ((middle_counts[0] + middle_counts[1]) / 2).alias("usual_rows"),
        )
        .withColumn("verdict", anomaly_type)
        .where(
            order_date.between(date_add(min_date, lookback_days), max_date)
            & (baseline > 0)
            & all_not_null("verdict")
        )
    )
