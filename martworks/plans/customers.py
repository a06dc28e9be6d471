"""Incrementally update customer lifetime metrics from new order batches, counting each order once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martworks.models.marts import compute_lifetime_metrics
from martworks.models.orders import get_latest_orders, filter_valid_orders
from martworks.models.staging import stg_orders
from martworks.operators.keys import distinct_keys, collect_key_stats
from martworks.session import cached, materialize
from martworks.warehouse import RevisedTable
from martworks.warehouse.layers import MARTS, STATE, Warehouse


def update_customer_figures(
    warehouse: Warehouse, delivery: DataFrame, name: str = "customer_figures"
) -> RevisedTable:
    """Ingest a batch of raw orders, then recompute and write metrics for the affected customers only.

    A correction can change an order's amount, time or customer, and a first or last order time cannot be
    reverted from the aggregates alone, so each order's latest row is kept in ``state.<name>_orders``. That
    table is updated last so that a retry finds the same customers to recompute.
    """
    metrics_table = RevisedTable(warehouse, name, MARTS, "customer_id")
    state_table = RevisedTable(warehouse, f"{name}_orders", STATE, "order_id")
    if not state_table.exists():
        metrics_table.replace(
            _compute_lifetime_metrics(state_table.replace(get_latest_orders(delivery)))
        )
        return metrics_table
    if not metrics_table.exists():
        metrics_table.replace(_compute_lifetime_metrics(state_table.read()))

    with cached(filter_valid_orders(delivery)) as incoming:
        existing = materialize(
            state_table.read(collect_key_stats(incoming, "order_id"))
        )
        candidates = existing.unionByName(incoming)
        # Most orders are new and customers repeat, so these keys can be broadcast even when the batch's keys cannot.
        resent_keys = collect_key_stats(existing, "order_id")
        customer_keys = collect_key_stats(
            materialize(distinct_keys(candidates, "customer_id")), "customer_id"
        )
        with cached(get_latest_orders(candidates)) as latest:
            recomputed = _compute_lifetime_metrics(
                resent_keys.others(
                    customer_keys.narrow(state_table.read())
                ).unionByName(latest)
            )
            if not customer_keys.is_broadcast:
                # Avoid recomputation: the shuffle join path counts and samples its input before joining.
                recomputed = materialize(recomputed)
            metrics_table.rebuild(customer_keys, customer_keys.matching(recomputed))
            state_table.revise(latest)
    return metrics_table


def _compute_lifetime_metrics(raw_orders: DataFrame) -> DataFrame:
    return compute_lifetime_metrics(stg_orders(raw_orders))
