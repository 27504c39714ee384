"""Reports on stock movement history, with readable labels, and on ingestion lag."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    row_number,
)

from stockloom.functions.amounts import percentiles
from stockloom.functions.clock import SECOND, micros_between, utc_date
from stockloom.functions.text import translate_code
from stockloom.operators.dedup import first_per_key
from stockloom.operators.frames import union_by_name
from stockloom.operators.joins import lookup
from stockloom.settings import REFRESH_SECONDS
from stockloom.warehouse.events import in_date_range, is_event_type
from stockloom.warehouse.state import Warehouse

# Display label for each event type.
EVENT_LABELS = {
    "store_sale": "In-store sale",
    "supplier_delivery": "Supplier delivery",
    "reservation": "Held for online order",
    "transfer_out": "Sent to pickup store",
    "transfer_in": "Arrived at pickup store",
    "collection": "Collected by customer",
    "cancellation": "Order cancelled",
    "checkout_blocked": "Checkout blocked",
}
MAX_PAGE_ROWS = 200


def _enrich_events(events: DataFrame, all_events: DataFrame) -> DataFrame:
    """Add the label, source document and, for inbound transfers, the sending store. Other events skip the join."""
    join_key = ["order_ref", "product_code"]
    outbound = first_per_key(
        all_events.where(is_event_type("transfer_out")),
        join_key,
        [desc("event_ts"), desc("event_id")],
    )
    sending_stores = outbound.select(
        *join_key, col("store_code").alias("from_store_code")
    )
    inbound = lookup(
        events.where(is_event_type("transfer_in")),
        sending_stores,
        join_key,
        spread_by=["event_id"],
    )
    return union_by_name(
        [events.where(~is_event_type("transfer_in")), inbound]
    ).withColumns(
        {
            "event_label": translate_code("event_type", EVENT_LABELS),
            "source_document": coalesce(
                concat(lit("Receipt "), col("sale_no")), "supplier_order_no"
            ),
        }
    )


def event_history(warehouse: Warehouse) -> DataFrame:
    """Return every movement with its label, source document, supplier and, for inbound transfers, sending store."""
    return _enrich_events(warehouse.numbered_events, warehouse.numbered_events).select(
        "event_id",
        "event_ts",
        "business_date",
        "event_type",
        "event_label",
        "store_code",
        "product_code",
        "quantity_change",
        "reserved_change",
        "order_ref",
        "source_document",
        "supplier_name",
        "from_store_code",
    )


def history_page(
    warehouse: Warehouse,
    store_code: str | None = None,
    product_code: str | None = None,
    event_type: str | None = None,
    first: date | None = None,
    last: date | None = None,
    offset: int = 0,
    limit: int = 50,
) -> DataFrame:
    """Return one page of movements matching the filters, newest first, with the total match count.

    Each task keeps only its newest `offset + limit` rows. To reach much older events, narrow the date range.
    """
    if event_type is not None and event_type not in EVENT_LABELS:
        raise ValueError(
            f"Unknown event type {event_type}; choose from {', '.join(EVENT_LABELS)}"
        )
    if offset < 0:
        raise ValueError("The offset cannot be negative")
    if not 1 <= limit <= MAX_PAGE_ROWS:
        raise ValueError(f"The limit must be from 1 to {MAX_PAGE_ROWS}")

    condition = in_date_range(first, last)
    for column, value in {
        "store_code": store_code,
        "product_code": product_code,
        "event_type": event_type,
    }.items():
        if value is not None:
            condition &= col(column) == value
    events = warehouse.numbered_events
    matches = events.where(condition)
    order_by = [desc("event_ts"), desc("event_id")]
    position = row_number().over(Window.orderBy(*order_by)).cast("long") + offset
    page = (
        matches.orderBy(*order_by)
        .offset(offset)
        .limit(limit)
        .withColumn("list_position", position)
    )
    return _enrich_events(page, events).select(
        "list_position",
        matches.agg(count("*")).scalar().alias("total_rows"),
        "event_id",
        "event_ts",
        "event_type",
        "event_label",
        "product_code",
        "quantity_change",
        "reserved_change",
        "source_document",
        "from_store_code",
    )


def capture_lag(warehouse: Warehouse) -> DataFrame:
    """Return lag percentiles and counts of events exceeding the refresh interval, per UTC capture date and event type."""
    lag_micros = micros_between("event_ts", "captured_at")
    return (
        warehouse.events.withColumn("seconds", lag_micros / SECOND)
        .groupBy(utc_date("captured_at").alias("capture_date"), "event_type")
        .agg(
            count("*").alias("event_count"),
            count_if(lag_micros > REFRESH_SECONDS * SECOND).alias("late_count"),
            *percentiles("seconds", [50, 95, 99]),
        )
    )
