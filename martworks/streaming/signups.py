"""Join account and order streams to find the orders placed in the first days after signup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, floor, lit, unix_date

from martworks.functions.columns import all_not_null
from martworks.functions.times import day_of
from martworks.models.staging import stg_orders
from martworks.operators.keys import prune_lookup
from martworks.operators.skew import skew_safe_left_join
from martworks.session import run_concurrently
from martworks.streaming.runner import maintain
from martworks.warehouse import Table, by_batch
from martworks.warehouse.layers import MARTS, STATE, Warehouse
from martworks.warehouse.writes import write_micro_batch

ACCOUNT_COLUMNS = ("customer_id", "created_at")
ORDER_COLUMNS = ("customer_id", "order_id", "ordered_at", "amount_dollars", "status")


def join_signup_orders(accounts: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Join each account row to the staged orders it placed within ``days`` days of signup.

    The range join uses time bins of that length, so an account is compared only with orders in its own or the next bin.
    """

    def time_bin(column: str) -> Column:
        return floor(unix_date(day_of(column)) / days)

    binned = accounts.withColumn(
        "period", explode(array(time_bin("created_at"), time_bin("created_at") + 1))
    )
    joined = skew_safe_left_join(
        orders.withColumn("period", time_bin("ordered_at")),
        binned,
        ["customer_id", "period"],
    )
    time_since_signup = col("ordered_at") - col("created_at")
    signup_orders = joined.where(
        (time_since_signup >= timedelta(0)) & (time_since_signup < timedelta(days))
    )
    return signup_orders.select(*ACCOUNT_COLUMNS, *ORDER_COLUMNS[1:])


def append_signup_orders(
    warehouse: Warehouse,
    customers: DataFrame,
    orders: DataFrame,
    name: str = "signup_orders",
    days: int = 7,
) -> Table:
    """Append the result of ``join_signup_orders`` on two raw streams, allowing either side to arrive arbitrarily late.

    That rules out a watermark, and without one Spark's stream-stream join would hold every order in state.
    Both sides are stored in Parquet tables instead. Each batch joins its new orders to all accounts, and its
    new accounts to previously stored orders in their date range. Each batch has its own partition in every
    table, so a replay only overwrites its own output.
    """
    # Parquet predicate pushdown works on DATE columns, but not on TIMESTAMP_NTZ.
    ordered_on = day_of("ordered_at").alias("ordered_on")
    streams = {
        "accounts": customers.where(all_not_null(*ACCOUNT_COLUMNS)).select(
            *ACCOUNT_COLUMNS
        ),
        "orders": stg_orders(orders)
        .where(all_not_null("customer_id", "ordered_at"))
        .select(*ORDER_COLUMNS, ordered_on),
    }
    tagged_streams = [df.withColumn("side", lit(side)) for side, df in streams.items()]

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        def write_and_read(table_name: str, layer: str, df: DataFrame) -> DataFrame:
            sort_column = "ordered_on" if "ordered_on" in df.columns else "customer_id"
            write_micro_batch(
                warehouse.table(table_name, layer), df, batch_no, sort_column
            )
            return warehouse.read(table_name, layer).where(col("batch_no") <= batch_no)

        def update_state(side: str) -> DataFrame:
            return write_and_read(
                f"{name}_{side}",
                STATE,
                batch_df.where(col("side") == side).select(*streams[side].columns),
            )

        accounts, all_orders = run_concurrently(warehouse.spark, update_state, streams)
        is_new = col("batch_no") == batch_no
        joined = join_signup_orders(
            prune_lookup(accounts, all_orders.where(is_new), "customer_id"),
            all_orders.where(is_new),
            days,
        )
        min_created_at, max_created_at = (
            accounts.where(is_new).agg(F.min("created_at"), F.max("created_at")).first()
        )
        if min_created_at and batch_no > 0:
            in_range = col("ordered_on").between(
                min_created_at.date(), date_add(lit(max_created_at.date()), days)
            )
            joined = joined.unionByName(
                join_signup_orders(
                    accounts.where(is_new), all_orders.where(~is_new & in_range), days
                )
            )
        write_and_read(name, MARTS, joined)

    combined_stream = DataFrame.unionByName(*tagged_streams, allowMissingColumns=True)
    return maintain(
        warehouse.table(name, MARTS, by_batch(0)), combined_stream, process_batch
    )
