"""Stock events. Each is one movement of a product in a store, with signed changes to shelf and reserved stock."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, col, concat_ws, isnotnull, lit

from stockloom.functions.clock import date_key, month_key
from stockloom.functions.text import translate_code
from stockloom.warehouse.validation import has_status

# Per-unit change to (shelf stock, reserved stock) by event type. Units in transit do not count toward any store.
STOCK_CHANGE_SIGNS = {
    "store_sale": (-1, 0),
    "supplier_delivery": (1, 0),
    "reservation": (-1, 1),
    "transfer_out": (0, -1),
    "transfer_in": (0, 1),
    "collection": (0, -1),
    "cancellation": (1, -1),
    "checkout_blocked": (0, 0),
}
ORDER_EVENT_TYPES = (
    "reservation",
    "transfer_out",
    "transfer_in",
    "collection",
    "cancellation",
)

SHELF_KEY = ["store_code", "product_code"]

# Event IDs are assigned in arrival order, so a late-arriving record gets a higher ID.
ARRIVAL_ORDER = ("captured_at", "event_ts", "source_ref")

# Columns dropped when a validated record is converted to an event.
VALIDATION_COLUMNS = (
    "source_code",
    "pickup_source_code",
    "load_status",
    "reason",
    "note",
)

EVENT_COLUMNS = (
    "source_ref",
    "source_system",
    "event_type",
    "product_code",
    "store_code",
    "pickup_store_code",
    "order_ref",
    "units",
    "quantity_change",
    "reserved_change",
    "event_ts",
    "captured_at",
    "business_date",
)


def is_event_type(*event_types: str) -> Column:
    """Return a predicate matching any of the given event types."""
    return col("event_type").isin(*event_types)


def in_date_range(first: date | None = None, last: date | None = None) -> Column:
    """Return a predicate for an inclusive business date range, with `business_month` bounds for partition pruning."""
    predicate = lit(True)
    if first:
        predicate &= (col("business_date") >= first) & (
            col("business_month") >= month_key(lit(first))
        )
    if last:
        predicate &= (col("business_date") <= last) & (
            col("business_month") <= month_key(lit(last))
        )
    return predicate


@cache
def _signed_changes() -> dict[str, Column]:
    return {
        name: col("units")
        * translate_code(
            "event_type",
            {
                event_type: signs[index]
                for event_type, signs in STOCK_CHANGE_SIGNS.items()
            },
        )
        for index, name in enumerate(("quantity_change", "reserved_change"))
    }


@cache
def _date_keys() -> dict[str, Column]:
    return {
        "date_key": date_key("business_date"),
        "business_month": month_key("business_date"),
    }


def to_events(validated_records: DataFrame) -> DataFrame:
    """Convert validated records with status `loaded` to stock events."""
    return (
        validated_records.where(has_status("loaded"))
        .withColumns(_signed_changes() | _date_keys())
        .withColumnRenamed("item_no", "product_code")
        .drop(*VALIDATION_COLUMNS)
    )


@cache
def follows_event_rules() -> Column:
    """Return a predicate matching valid events.

    A valid event has a source reference, positive units and stock changes that match its type. Order details must
    be set for web events and null for all others.
    """
    is_web_event = ~is_event_type("store_sale", "supplier_delivery")
    is_valid = (
        isnotnull("source_ref")
        & (col("units") > 0)
        & (isnotnull("order_ref") == is_web_event)
    )
    is_valid &= isnotnull("pickup_store_code") == is_web_event
    for name, expected in _signed_changes().items():
        is_valid &= col(name) == expected
    return coalesce(is_valid, lit(False))


def enforce_event_rules(events: DataFrame) -> DataFrame:
    """Return the events unchanged, with a lazily evaluated assertion that fails on the first invalid event."""
    error_message = concat_ws(
        ": ", lit("Event breaks the sign or order rules"), col("source_ref")
    )
    return events.where(assert_true(follows_event_rules(), error_message).isNull())


def compute_shelf_balances(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events into shelf and reserved stock per store and product, along with any `extra_aggs`."""
    return events.groupBy(*SHELF_KEY).agg(
        F.sum("quantity_change").alias("in_store_quantity"),
        F.sum("reserved_change").alias("reserved_quantity"),
        *extra_aggs
    )
