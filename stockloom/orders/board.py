"""Open order reports for store staff, derived from warehouse events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    when,
)

from stockloom.functions.clock import MINUTE, micros_between, to_whole_units
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup, with_group_totals
from stockloom.operators.ordering import number_rows_per_key
from stockloom.settings import COLLECTION_DAYS
from stockloom.warehouse.events import ORDER_EVENT_TYPES, is_event_type
from stockloom.warehouse.state import Warehouse

# Status labels for open lines.
TO_SEND = "waiting to be sent"
IN_TRANSIT = "in transit"
READY = "ready for collection"


def _has_line_status(line_status: str) -> Column:
    return col("line_status") == line_status


def open_lines(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the open lines with their status and order-level ready and overdue flags.

    A line with no reservation event is excluded from the output, but still counts when computing order readiness.
    """
    is_reservation = is_event_type("reservation")
    lines = (
        warehouse.events.where(is_event_type(*ORDER_EVENT_TYPES))
        .groupBy("order_ref", "product_code")
        .agg(
            F.max("units").alias("units"),
            F.max("pickup_store_code").alias("pickup_store_code"),
            min_by("store_code", when(is_reservation, warehouse.load_order)).alias(
                "source_store_code"
            ),
            F.min(when(is_reservation, col("event_ts"))).alias("reserved_at"),
            F.max(when(is_event_type("transfer_in"), col("event_ts"))).alias(
                "arrived_at"
            ),
            max_by("event_type", warehouse.load_order).alias("last_step"),
        )
    )
    last_step = col("last_step")
    is_local = col("source_store_code") == col("pickup_store_code")
    line_status = when(last_step == "transfer_out", IN_TRANSIT).when(
        (last_step == "transfer_in") | is_local, READY
    )
    open_df = lines.where(~last_step.isin("collection", "cancellation")).withColumns(
        {
            "is_transfer": ~is_local,
            "line_status": line_status.otherwise(TO_SEND),
            "ready_at": when(is_local, col("reserved_at")).otherwise(col("arrived_at")),
        }
    )
    all_ready = bool_and(_has_line_status(READY))
    order_aggregates = all_ready.alias("order_ready"), when(
        all_ready, F.max("ready_at")
    ).alias("order_ready_at")
    is_overdue = col("order_ready_at") < as_of - timedelta(days=COLLECTION_DAYS)
    return (
        with_group_totals(open_df, ["order_ref"], *order_aggregates)
        .where(isnotnull("reserved_at"))
        .select(
            "order_ref",
            "product_code",
            "units",
            "pickup_store_code",
            "source_store_code",
            "is_transfer",
            "reserved_at",
            "line_status",
            "order_ready",
            "order_ready_at",
            coalesce(is_overdue, lit(False)).alias("overdue"),
        )
    )


def _with_store_name(df: DataFrame, warehouse: Warehouse, prefix: str) -> DataFrame:
    store_names = warehouse.shops.toDF(f"{prefix}_store_code", f"{prefix}_store")
    return lookup(
        df, store_names, [f"{prefix}_store_code"], max_bytes=FIXED_TABLE_BYTES
    )


def _waiting_minutes(as_of: datetime) -> Column:
    return to_whole_units(micros_between("reserved_at", lit(as_of)), MINUTE).alias(
        "waiting_minutes"
    )


def order_board(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the open lines enriched with product names, store names and waiting time."""
    lines = open_lines(warehouse, as_of)
    enriched = lookup(
        lines,
        warehouse.products.select("product_code", "product_name"),
        ["product_code"],
    )
    enriched = _with_store_name(
        _with_store_name(enriched, warehouse, "pickup"), warehouse, "source"
    )
    return enriched.select(
        *lines.columns,
        "product_name",
        "pickup_store",
        "source_store",
        _waiting_minutes(as_of),
    )


def order_queue(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Rank each store's open orders by urgency (overdue, awaiting dispatch, in transit, ready), then oldest first."""
    urgency = (
        when(col("overdue"), 0)
        .when(_has_line_status(TO_SEND), 1)
        .when(_has_line_status(IN_TRANSIT), 2)
        .otherwise(3)
    )
    orders = (
        open_lines(warehouse, as_of)
        .groupBy("order_ref")
        .agg(
            F.max("pickup_store_code").alias("pickup_store_code"),
            count("*").alias("open_lines"),
            F.sum("units").alias("units"),
            F.min("reserved_at").alias("reserved_at"),
            F.min(urgency).alias("urgency"),
        )
    )
    ranked = number_rows_per_key(
        orders,
        ["pickup_store_code"],
        ["urgency", "reserved_at", "order_ref"],
        "queue_position",
    )
    return _with_store_name(ranked, warehouse, "pickup").select(
        "order_ref",
        "pickup_store_code",
        "pickup_store",
        "open_lines",
        "units",
        "reserved_at",
        _waiting_minutes(as_of),
        "urgency",
        "queue_position",
    )


def store_workload(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Count each store's lines to dispatch, inbound lines, and ready and overdue orders."""
    lines = open_lines(warehouse, as_of)
    dispatch_counts = lines.groupBy(col("source_store_code").alias("store_code")).agg(
        count_if(_has_line_status(TO_SEND)).alias("lines_to_send")
    )
    pickup_counts = lines.groupBy(col("pickup_store_code").alias("store_code")).agg(
        count_if(_has_line_status(IN_TRANSIT)).alias("lines_in_transit"),
        count_distinct(when(col("order_ready"), col("order_ref"))).alias(
            "orders_ready"
        ),
        count_distinct(when(col("overdue"), col("order_ref"))).alias("orders_overdue"),
    )
    return (
        warehouse.shops.join(dispatch_counts, "store_code", "left")
        .join(pickup_counts, "store_code", "left")
        .fillna(0)
    )
