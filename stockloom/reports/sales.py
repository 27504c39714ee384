"""Sales reports by product, store and channel.

A till sale is attributed to its store. A web order is attributed to its pickup store when the stock is reserved, and
is reversed on the day it is cancelled. Values use current prices, except in `price_receipts`.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from stockloom.functions.amounts import MONEY_TYPE, total, line_amount
from stockloom.functions.clock import first_recent_date
from stockloom.functions.text import translate_code
from stockloom.operators.frames import union_by_name
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.operators.ordering import blocks_by_range, running
from stockloom.warehouse.dimensions import day_attributes
from stockloom.warehouse.events import in_date_range, is_event_type
from stockloom.warehouse.state import Warehouse

# Sign applied to the units of each event type when computing net sales.
SALE_SIGNS = {"store_sale": 1, "reservation": 1, "cancellation": -1}

# HyperLogLog sketches with 2^14 registers estimate distinct counts with about 0.8% relative error.
HLL_PRECISION = 14


def units_sold() -> Column:
    """Return the signed units sold for an event, or null for non-sale events."""
    return col("units") * translate_code("event_type", SALE_SIGNS)


def selling_store() -> Column:
    """Return the code of the store that a sale is attributed to."""
    return coalesce("pickup_store_code", "store_code")


def aggregate_daily_sales(events: DataFrame) -> DataFrame:
    """Sum units per business date, store, product and channel. Pre-aggregating reduces skew from best sellers."""
    return (
        events.where(is_event_type(*SALE_SIGNS))
        .groupBy(
            col("business_date").alias("full_date"),
            selling_store().alias("store_code"),
            "product_code",
            when(is_event_type("store_sale"), "in-store")
            .otherwise("online")
            .alias("channel"),
        )
        .agg(F.sum(units_sold()).alias("units_sold"))
    )


def _compute_sales_value(
    warehouse: Warehouse, first: date | None, last: date | None
) -> DataFrame:
    daily_units = aggregate_daily_sales(
        warehouse.events.where(in_date_range(first, last))
    )
    return daily_units.join(warehouse.products, "product_code").withColumn(
        "sales_value", line_amount("units_sold")
    )


def product_sales(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return units sold and sales value per day, store, product and channel."""
    sales = _compute_sales_value(warehouse, first, last)
    return lookup(
        sales, warehouse.shops, ["store_code"], max_bytes=FIXED_TABLE_BYTES
    ).select(
        "full_date",
        "store_code",
        "store_name",
        "product_code",
        "product_name",
        "category",
        "channel",
        "units_sold",
        "sales_value",
    )


def daily_sales(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return units sold and sales value per day, store, channel and category."""
    sales = (
        _compute_sales_value(warehouse, first, last)
        .groupBy("full_date", "store_code", "channel", "category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("sales_value").alias("sales_value"),
        )
    )
    return lookup(
        sales, warehouse.shops, ["store_code"], max_bytes=FIXED_TABLE_BYTES
    ).select(
        "full_date",
        *day_attributes("full_date"),
        "store_code",
        "store_name",
        "channel",
        "category",
        "units_sold",
        "sales_value",
    )


def lost_sales(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return a one-row summary of checkout items blocked in the last seven days and their share of online demand."""
    is_blocked = is_event_type("checkout_blocked")
    per_product = (
        warehouse.events.where(
            in_date_range(first_recent_date(as_of))
            & (is_blocked | is_event_type("reservation", "cancellation"))
        )
        .groupBy("product_code")
        .agg(
            count_if(is_blocked).alias("blocked_items"),
            total("units", where=is_blocked).alias("blocked_units"),
            total(units_sold()).alias("online_units"),
        )
    )
    totals = per_product.join(warehouse.products, "product_code").agg(
        total("blocked_items").alias("blocked_items"),
        total("blocked_units").alias("blocked_units"),
        total(line_amount("blocked_units")).cast(MONEY_TYPE).alias("blocked_value"),
        total("online_units").alias("online_units"),
    )
    share = try_divide(
        col("blocked_units").cast("decimal(19,0)"),
        col("blocked_units") + col("online_units"),
    )
    return totals.withColumn(
        "share_of_online_demand", F.round(share, 4).cast("decimal(18,4)")
    )


def receipts_drawn(warehouse: Warehouse) -> DataFrame:
    """Return till line counts, units and approximate distinct receipts per store and category, with all subtotals.

    Receipts span categories, so distinct counts are not additive. HLL sketches are built in a single pass over the
    sales and merged for the subtotals.
    """
    sales = warehouse.events.where(is_event_type("store_sale"))
    categories = warehouse.products.select("product_code", "category")
    per_store_category = (
        lookup(sales, categories, ["product_code"], spread_by=["source_ref"])
        .groupBy("store_code", "category")
        .agg(
            count("*").alias("line_count"),
            F.sum("units").alias("units"),
            hll_sketch_agg("sale_no", HLL_PRECISION).alias("receipts"),
        )
    )
    return per_store_category.cube("store_code", "category").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        hll_sketch_estimate(hll_union_agg("receipts")).alias("receipts_estimate"),
    )


def price_receipts(till_records: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Price each receipt using the shelf prices in effect at the time of sale.

    The whole receipt is rejected if any line lacks a price or a positive quantity.

    The as-of join unions price changes and receipt lines into one timeline per item and forward-fills the price.
    A range join on validity periods would pair every sale of a popular item with every one of its prices.
    """
    prices = product_changes.select(
        "item_no", col("changed_at").alias("event_ts"), "shelf_price"
    ).distinct()
    timeline = union_by_name(
        [
            prices,
            till_records.select("item_no", "event_ts", "sale_no", "line_no", "units"),
        ]
    )
    # Nulls sort first: a price precedes sales with the same timestamp, and a sale without one precedes all prices.
    order_by = ["event_ts", "sale_no", "line_no"]
    priced_lines = running(
        blocks_by_range(timeline, ["item_no"], order_by),
        ["item_no"],
        order_by,
        latest={"price": col("shelf_price")},
    ).where(isnotnull("sale_no"))

    invalid_line_count = count_if(
        isnull("price") | isnull("units") | (col("units") < 1)
    )
    return priced_lines.groupBy("sale_no").agg(
        count("*").alias("line_count"),
        invalid_line_count.alias("bad_lines"),
        (invalid_line_count == 0).alias("accepted"),
        when(invalid_line_count == 0, F.sum("units")).alias("units"),
        when(invalid_line_count == 0, F.sum(line_amount("units", "price"))).alias(
            "total"
        ),
    )
