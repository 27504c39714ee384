"""Advance and cancel open orders in bulk.

Each job commits three things together: the updated order lines, the store stock, and the change records consumed by
the warehouse load. Order updates are therefore atomic.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stockloom.functions.text import format_template
from stockloom.operators.dedup import filter_to_overlapping_ranges
from stockloom.operators.frames import union_by_name
from stockloom.operators.joins import lookup, with_group_totals
from stockloom.operators.parallel import run_concurrently
from stockloom.orders.lifecycle import (
    LINE_KEY,
    STATUS_TIMESTAMP_COLUMNS,
    is_local_pickup,
    is_open,
)
from stockloom.orders.lines import ORDER_LINES, merge_changes
from stockloom.settings import COLLECTION_DAYS
from stockloom.sources.operations import STOCK_KEY, Operations, new_rows_table_name
from stockloom.sources.scratch import materialize

FEED = "reservation_changes"

# Marker that tracks which appended change batches have been merged into the order lines table.
MERGED_BATCHES_MARKER = "merged_order_changes"


def _is_ready() -> Column:
    return (col("status") == "arrived") | (
        (col("status") == "held") & is_local_pickup()
    )


def _order_state_aggregates() -> list[Column]:
    return [
        bool_and(_is_ready()).alias("order_ready"),
        when(bool_and(_is_ready()), F.max(coalesce("arrived_at", "reserved_at"))).alias(
            "ready_at"
        ),
        count_if(col("status") == "in_transit").alias("lines_in_transit"),
    ]


def _is_overdue(as_of: datetime, days: int) -> Column:
    return coalesce(col("ready_at") < as_of - timedelta(days=days), lit(False))


def order_readiness(
    lines: DataFrame, as_of: datetime, days: int = COLLECTION_DAYS
) -> DataFrame:
    """Return, per open order, whether all open lines are at the pickup store, since when, and if it is overdue."""
    orders = lines.where(is_open()).groupBy("web_order_ref")
    counts = count("*").alias("open_lines"), count_if(_is_ready()).alias("lines_ready")
    return orders.agg(*counts, *_order_state_aggregates()).withColumn(
        "overdue", _is_overdue(as_of, days)
    )


def _sync_order_lines(operations: Operations) -> DataFrame:
    """Merge the extract, if it has changed, and any newly appended batches, then return the current order lines."""
    tables = operations.tables
    appended_table = new_rows_table_name(FEED)
    if tables.is_new_version(ORDER_LINES, operations.extracts.version(FEED)):
        merge_changes(tables, operations.extracts[FEED])
    if unmerged := [
        folder
        for folder in tables.folders(appended_table)
        if folder not in tables.marks.get(MERGED_BATCHES_MARKER, [])
    ]:
        merge_changes(tables, tables.read(appended_table, unmerged))
    tables.marks[MERGED_BATCHES_MARKER] = tables.folders(appended_table)
    return tables.read(ORDER_LINES)


def _get_open_lines(
    operations: Operations, orders: Sequence[str] | None = None
) -> DataFrame:
    """Sync the order lines and return the open ones with order-level aggregates."""
    lines = _sync_order_lines(operations).where(is_open())
    if orders is not None:
        lines = lines.where(col("web_order_ref").isin(*orders))
    return with_group_totals(lines, ["web_order_ref"], *_order_state_aggregates())


def _apply_status_transitions(
    operations: Operations,
    lines: DataFrame,
    next_status: Column,
    captured_at: datetime,
    event_time: Column | None = None,
) -> DataFrame:
    """Transition lines to `next_status`, commit all resulting changes, and return the lines with their stock deltas.

    Transitions are recorded at `captured_at`, which is also the default for `event_time`.
    """
    event_time = lit(captured_at) if event_time is None else event_time
    is_at_source = col("status") == "held"
    store = when(is_at_source, col("store_no")).otherwise(col("pickup_store_no"))
    has_stock = store.isNotNull() & isnotnull("item_no") & (col("quantity") > 0)
    units = when(has_stock, col("quantity").cast("long")).otherwise(0)
    transition_cols = {
        "next_status": next_status,
        "stock_store_no": store,
        "quantity_change": when(next_status == "cancelled", units).otherwise(0),
        "reserved_change": when(next_status == "arrived", units).otherwise(-units),
    }
    transitions = materialize(
        lines.withColumns(transition_cols).where(isnotnull("next_status"))
    )

    changes = transitions.withColumns(
        {"status": col("next_status"), "captured_at": lit(captured_at)}
    )
    for status, ts_col in STATUS_TIMESTAMP_COLUMNS.items():
        changes = changes.withColumn(
            ts_col, when(col("status") == status, event_time).otherwise(col(ts_col))
        )
    changes = changes.select(operations.extracts[FEED].columns)
    stock_movements = transitions.where(col("reserved_change") != 0).withColumn(
        "store_no", col("stock_store_no")
    )
    run_concurrently(
        operations.tables.spark,
        lambda: operations.tables.upsert(ORDER_LINES, changes, LINE_KEY),
        lambda: operations.append(FEED, changes),
        lambda: operations.move_stock(stock_movements, captured_at),
    )
    operations.tables.marks[MERGED_BATCHES_MARKER] = operations.tables.folders(
        new_rows_table_name(FEED)
    )
    operations.tables.commit()
    return transitions


def advance_orders(
    operations: Operations, as_of: datetime, orders: Sequence[str] | None = None
) -> DataFrame:
    """Advance the open lines of the given orders (all by default) to their next valid status.

    Transfers are dispatched or received. An order is marked collected only when all its open lines are ready.
    """
    next_status = (
        when(col("status") == "in_transit", "arrived")
        .when(~_is_ready(), "in_transit")
        .when(col("order_ready"), "collected")
    )
    return _apply_status_transitions(
        operations, _get_open_lines(operations, orders), next_status, as_of
    ).select(
        *LINE_KEY,
        "status",
        "next_status",
        "item_no",
        "stock_store_no",
        "reserved_change",
        lit(as_of).alias("changed_at"),
    )


def cancel_overdue(
    operations: Operations, as_of: datetime, days: int = COLLECTION_DAYS
) -> DataFrame:
    """Cancel orders that have been ready for collection for more than `days` days and restock their items."""
    if days < 0:
        raise ValueError("The number of days cannot be negative")
    overdue = _get_open_lines(operations).where(_is_overdue(as_of, days))
    return _cancel_lines(
        operations, overdue, f"Not collected within {days} days", as_of
    )


def cancel_orders(
    operations: Operations, orders: Sequence[str], reason: str, as_of: datetime
) -> DataFrame:
    """Cancel the given orders and restock each line at the store that currently holds it.

    Raises ValueError and cancels nothing if any order has no open lines or has a line in transit.
    """
    lines = _get_open_lines(operations, orders)
    cancellable = (
        lines.where(col("lines_in_transit") == 0).select("web_order_ref").distinct()
    )
    if rejected := sorted(
        set(orders) - {row.web_order_ref for row in cancellable.collect()}
    ):
        raise ValueError(
            f"Cannot cancel an order that is closed, unknown or in transit: {', '.join(rejected)}"
        )
    return _cancel_lines(operations, lines, reason, as_of)


def handle_cancellations(
    operations: Operations, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Process requests (`request_no`, `web_order_ref`, `reason`, `requested_at`) individually, in time order.

    An order with no lines in transit is cancelled by its earliest request with a reason. That request returns one row
    per line, with the shelf quantity after the run. Every other request returns one row with its rejection reason.
    """
    order_key = ["web_order_ref"]
    sort_key = struct("requested_at", "request_no")
    requests = materialize(
        requests.select("request_no", *order_key, "reason", "requested_at").distinct()
    )
    lines = filter_to_overlapping_ranges(
        _sync_order_lines(operations), requests, *order_key
    ).where(is_open())
    transit_flags = lines.groupBy(*order_key).agg(
        bool_or(col("status") == "in_transit").alias("is_moving")
    )
    first_requests = (
        requests.where("reason IS NOT NULL")
        .groupBy(*order_key)
        .agg(F.min(sort_key).alias("cancelled_by"))
    )
    result = (
        when(col("is_moving"), "in_transit")
        .when(
            isnull("is_moving") | (sort_key > col("cancelled_by")), "nothing_to_cancel"
        )
        .when(isnull("reason"), "no_reason")
        .otherwise("cancelled")
    )
    orders = transit_flags.join(first_requests, order_key, "left")
    outcomes = lookup(requests, orders, order_key).select(
        *requests.columns, result.alias("result")
    )

    accepted = outcomes.where("result = 'cancelled'").withColumnRenamed(
        "reason", "cancel_reason"
    )
    lines = lookup(
        lines.drop("cancel_reason"),
        accepted,
        order_key,
        "inner",
        spread_by=["web_line_no"],
    )
    transitions = _apply_status_transitions(
        operations, lines, lit("cancelled"), as_of, col("requested_at")
    )
    stock = operations.sources["store_stock"].select(*STOCK_KEY, "in_store_quantity")
    restocked = lookup(
        transitions.withColumn("store_no", col("stock_store_no")),
        stock,
        STOCK_KEY,
        spread_by=LINE_KEY,
    )
    cancelled = restocked.selectExpr(
        "request_no",
        *order_key,
        "result",
        "web_line_no",
        "item_no",
        "quantity",
        "store_no AS restock_store_no",
        "if(quantity_change > 0, bigint(in_store_quantity), NULL) AS shelf_after",
        "requested_at AS closed_at",
        "cancel_reason",
    )
    return union_by_name(
        [
            cancelled,
            outcomes.where("result <> 'cancelled'").select(
                "request_no", *order_key, "result"
            ),
        ]
    )


def _cancel_lines(
    operations: Operations, lines: DataFrame, reason: str, as_of: datetime
) -> DataFrame:
    return _apply_status_transitions(
        operations,
        lines.withColumn("cancel_reason", lit(reason)),
        lit("cancelled"),
        as_of,
    ).select(
        *LINE_KEY,
        "item_no",
        "quantity",
        col("stock_store_no").alias("restock_store_no"),
        "ready_at",
        lit(as_of).alias("closed_at"),
        "cancel_reason",
        format_template(
            "STORE:order {web_order_ref} line {web_line_no} cancelled"
        ).alias("source_ref"),
    )
