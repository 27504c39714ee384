"""Receive supplier dockets at stores. Each docket is booked atomically, and each order at most once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from stockloom.functions.amounts import zero_if_null
from stockloom.functions.clock import instant_from_utc
from stockloom.functions.text import first_match
from stockloom.operators.dedup import first_per_key, filter_new_records
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import STOCK_KEY
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.warehouse.dimensions import get_current_catalogue

BOOKED_DOCKETS = "booked_dockets"
BOOKED_LINES = "booked_docket_lines"
RECEIVED_STOCK = "received_stock"

SUPPLIER_ORDER_KEY = ["supplier_order_no", "supplier_id"]
DOCKET_KEY = ["supplier_id", "supplier_order_no", "delivery_no"]

# Rejection reasons and their SQL predicates, evaluated in order. The first match is reported.
DOCKET_REJECTION_RULES = {
    "bad_lists": "lines IS NULL",
    "missing_time": "received_at IS NULL",
    "unknown_location": "store_no IS NULL",
    "unknown_item": "lines_with_size < lines",
    "bad_cartons": "lines_with_cartons < lines",
}


def receive(tables: TableSet, sources: Extracts) -> DataFrame:
    """Book the first valid docket for each order not yet received, and return the `result` of every docket.

    The dockets, their lines and the stock updates are committed atomically.
    """
    store_locations = (
        sources["store_codes"]
        .where("source_system = 'SUPPLY'")
        .selectExpr("source_code location_code", "store_no")
    )
    dockets = first_per_key(sources["delivery_dockets"], DOCKET_KEY, ["captured_at"])
    dockets = lookup(
        dockets,
        store_locations,
        ["location_code"],
        spread_by=DOCKET_KEY,
        max_bytes=FIXED_TABLE_BYTES,
    )
    dockets = materialize(
        dockets.withColumn("received_at", instant_from_utc("delivered_at_utc"))
    )
    lines = materialize(_explode_docket_lines(dockets, sources))
    validated = materialize(_validate_dockets(dockets, lines))

    dockets_to_book = first_per_key(
        validated.where("fault IS NULL"),
        SUPPLIER_ORDER_KEY,
        ["captured_at", "delivery_no"],
    ).drop("fault")
    if BOOKED_DOCKETS in tables:
        dockets_to_book = filter_new_records(
            dockets_to_book, tables.read(BOOKED_DOCKETS), SUPPLIER_ORDER_KEY
        )
    new_lines = lines.join(
        tables.append(BOOKED_DOCKETS, dockets_to_book), DOCKET_KEY, "left_semi"
    )
    run_concurrently(
        tables.spark,
        lambda: tables.append(BOOKED_LINES, new_lines),
        lambda: _upsert_received_stock(tables, new_lines),
    )
    tables.commit()

    booked = tables.read(BOOKED_DOCKETS).selectExpr(
        *DOCKET_KEY, "'booked' AS result", "units"
    )
    result = coalesce("result", "fault", lit("duplicate_order")).alias("result")
    return (
        validated.drop("units")
        .join(booked, DOCKET_KEY, "left")
        .select(*DOCKET_KEY, "store_no", "received_at", result, "units")
    )


def _explode_docket_lines(dockets: DataFrame, sources: Extracts) -> DataFrame:
    """Explode dockets into numbered lines, keeping only dockets whose item and carton arrays have equal length."""
    exploded = dockets.where("size(item_nos) = size(cartons)").selectExpr(
        "*", "posexplode(item_nos) AS (place, item_no)"
    )
    lines = exploded.selectExpr(
        *DOCKET_KEY,
        "place + 1 AS line_no",
        *STOCK_KEY,
        "get(cartons, place) AS cartons"
    )
    carton_sizes = get_current_catalogue(sources).select("item_no", "units_per_carton")
    enriched_lines = lookup(
        lines, carton_sizes, ["item_no"], spread_by=[*DOCKET_KEY, "line_no"]
    )
    return enriched_lines.withColumn(
        "units", expr("bigint(cartons) * units_per_carton")
    )


def _validate_dockets(dockets: DataFrame, lines: DataFrame) -> DataFrame:
    docket_totals = lines.groupBy(*DOCKET_KEY).agg(
        count("*").alias("lines"),
        count_if(col("units_per_carton") > 0).alias("lines_with_size"),
        count_if(col("cartons") > 0).alias("lines_with_cartons"),
        F.sum("units").alias("units"),
    )
    rejection_reason = first_match(
        (expr(predicate), reason)
        for reason, predicate in DOCKET_REJECTION_RULES.items()
    ).alias("fault")
    return dockets.join(docket_totals, DOCKET_KEY, "left").select(
        *DOCKET_KEY, "store_no", "received_at", "captured_at", "units", rejection_reason
    )


def _upsert_received_stock(tables: TableSet, lines: DataFrame) -> None:
    stock_totals = lines.groupBy(*STOCK_KEY).agg(
        F.sum("units").alias("in_store_quantity")
    )
    if RECEIVED_STOCK in tables:
        existing_stock = tables.read(RECEIVED_STOCK).withColumnRenamed(
            "in_store_quantity", "before"
        )
        updated_quantity = (col("in_store_quantity") + zero_if_null("before")).alias(
            "in_store_quantity"
        )
        stock_totals = stock_totals.join(existing_stock, STOCK_KEY, "left").select(
            *STOCK_KEY, updated_quantity
        )
    tables.upsert(RECEIVED_STOCK, stock_totals, STOCK_KEY)
