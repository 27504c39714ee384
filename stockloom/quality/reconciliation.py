"""Warehouse completeness: reconcile balances against live store stock and report outstanding rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from stockloom.functions.amounts import zero_if_null, total
from stockloom.functions.text import translate_code
from stockloom.operators.frames import merge_by_key
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.warehouse.events import SHELF_KEY
from stockloom.warehouse.state import Warehouse

# Reconciliation statuses for a shelf (a store and item pair).
UNKNOWN_ITEM = "not in warehouse - unknown item"
UNMAPPED_STORE = "not in warehouse - unmapped store code"
DIFFERS = "quantity differs"
MATCH = "match"

# Maps each rejection reason that can be fixed in master data to the column whose value a data steward must resolve.
OFFENDING_COLUMNS = {
    "unknown_item": "item_no",
    "item_not_in_dimension": "item_no",
    "unmapped_store": "source_code",
    "store_not_in_dimension": "store_code",
    "unmapped_pickup": "pickup_source_code",
}


def reconcile_stock(
    warehouse: Warehouse, balances: DataFrame | None = None
) -> DataFrame:
    """Compare the store system's live stock per store and item with `balances`, which defaults to the warehouse's."""
    sources = warehouse.sources
    balances = warehouse.balances if balances is None else balances
    codes = (
        sources["store_codes"]
        .where("source_system = 'STORE'")
        .selectExpr("source_code AS store_no", "store_code")
    )
    known_items = sources["item_list"].selectExpr("item_no", "item_no AS product_code")
    live_stock = lookup(
        sources["store_stock"], codes, ["store_no"], max_bytes=FIXED_TABLE_BYTES
    )
    # `item_no` is in the join key only to avoid skew from rows with a null product code.
    warehouse_stock = balances.selectExpr(
        *SHELF_KEY,
        "product_code item_no",
        "in_store_quantity warehouse_in_store",
        "reserved_quantity warehouse_reserved",
    )
    in_store_matches = zero_if_null("warehouse_in_store") == col("in_store_quantity")
    reserved_matches = zero_if_null("warehouse_reserved") == col("reserved_quantity")
    status = (
        when(isnull("product_code"), UNKNOWN_ITEM)
        .when(isnull("store_code"), UNMAPPED_STORE)
        .when(in_store_matches & reserved_matches, MATCH)
        .otherwise(DIFFERS)
    )
    return (
        live_stock.join(known_items, "item_no", "left")
        .join(warehouse_stock, [*SHELF_KEY, "item_no"], "left")
        .select(
            "store_no",
            "item_no",
            *SHELF_KEY,
            col("in_store_quantity").cast("long").alias("source_in_store"),
            "warehouse_in_store",
            col("reserved_quantity").cast("long").alias("source_reserved"),
            "warehouse_reserved",
            status.alias("status"),
        )
    )


def summarize_completeness(
    warehouse: Warehouse, balances: DataFrame | None = None
) -> DataFrame:
    """Return one row with counts of rejected records and unreconciled shelves, and an `incomplete` flag.

    Pass `balances` to reuse precomputed shelf balances.
    """
    is_match = col("status") == MATCH
    pair_counts = reconcile_stock(warehouse, balances).agg(
        count("*").alias("compared_pairs"),
        count_if(is_match).alias("matching_pairs"),
        count_if(~is_match).alias("mismatched_pairs"),
    )
    counts = merge_by_key(
        warehouse.rejected.agg(count("*").alias("rejected_rows")), pair_counts
    )
    return counts.withColumn(
        "incomplete", expr("rejected_rows > 0 OR mismatched_pairs > 0")
    )


def rejected_records(warehouse: Warehouse) -> DataFrame:
    """Return each record that is still rejected, with its rejection reason and offending value."""
    offending_value = translate_code(
        "reason", {reason: col(column) for reason, column in OFFENDING_COLUMNS.items()}
    )
    return warehouse.rejected.select(
        "source_ref",
        "source_system",
        "reason",
        offending_value.alias("offending_value"),
        "note",
        "units",
        "captured_at",
    )


def reject_backlog(warehouse: Warehouse) -> DataFrame:
    """Build the data steward's backlog: reject counts and capture times per source, reason and offending value."""
    return (
        rejected_records(warehouse)
        .groupBy("source_system", "reason", "offending_value")
        .agg(
            count("*").alias("records"),
            total("units", where=col("units") > 0).alias("units"),
            F.min("captured_at").alias("first_captured_at"),
            F.max("captured_at").alias("last_captured_at"),
            F.min("source_ref").alias("example_ref"),
        )
    )
