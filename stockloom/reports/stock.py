"""Current and historical stock per store and product, reconstructed from events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    row_number,
    when,
)

from stockloom.functions.amounts import total
from stockloom.functions.clock import (
    SECOND,
    first_recent_date,
    micros_between,
    to_whole_units,
)
from stockloom.operators.joins import cross_join_stores, lookup
from stockloom.operators.ordering import (
    blocks_by_range,
    number_rows,
    number_rows_per_key,
    running,
    collect_sorted_lists,
)
from stockloom.reports.sales import selling_store, units_sold
from stockloom.settings import LOW_STOCK_UNITS
from stockloom.warehouse.events import SHELF_KEY, in_date_range, is_event_type
from stockloom.warehouse.state import Warehouse

QUANTITY_COLUMNS = ["in_store_quantity", "reserved_quantity"]


def is_low_stock() -> Column:
    """Return whether the in-store quantity is at or below the low-stock threshold."""
    return col("in_store_quantity") <= LOW_STOCK_UNITS


def fill_missing_shelves(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Join `metrics` onto every combination of product and physical store, filling missing numeric values with 0."""
    shelves = cross_join_stores(warehouse.products, warehouse.shops)
    filled = shelves.join(metrics, SHELF_KEY, "left").fillna(0, metrics.columns)
    return filled.withColumn(
        "total_on_hand", col("in_store_quantity") + col("reserved_quantity")
    )


def stock_by_store(warehouse: Warehouse) -> DataFrame:
    """Return the current in-store and reserved stock for every store and product."""
    return fill_missing_shelves(warehouse, warehouse.balances).select(
        "store_code",
        "store_name",
        "product_code",
        "product_name",
        "category",
        *QUANTITY_COLUMNS,
        "total_on_hand",
        is_low_stock().alias("low_stock"),
        "last_event_at",
    )


def search_stock(
    warehouse: Warehouse,
    text: str = "",
    store_code: str | None = None,
    category: str | None = None,
    low_only: bool = False,
) -> DataFrame:
    """Return stock levels for products whose name or code contains `text` (literal, case-insensitive match)."""
    search_term = lower(lit(text))
    condition = lower("product_name").contains(search_term) | lower(
        "product_code"
    ).contains(search_term)
    if store_code is not None:
        condition &= col("store_code") == store_code
    if category is not None:
        condition &= col("category") == category
    if low_only:
        condition &= col("low_stock")
    return (
        stock_by_store(warehouse)
        .where(condition)
        .select(*SHELF_KEY, "store_name", "product_name", "category", *QUANTITY_COLUMNS)
    )


def low_stock_lists(warehouse: Warehouse) -> DataFrame:
    """Return each store's low-stock product count and sorted, comma-separated codes, ranked by count descending.

    If the concatenated string is too long to be useful, `low_stock_lines` returns the same products as rows.
    """
    product_lists = collect_sorted_lists(
        stock_by_store(warehouse).where("low_stock"), ["store_code"], ["product_code"]
    ).selectExpr(
        "store_code",
        "bigint(size(entries)) AS low_stock_products",
        "array_join(entries.product_code, ', ') products",
    )
    rank_window = Window.orderBy(desc("low_stock_products"), "store_code")
    per_store = (
        warehouse.shops.where(warehouse.products.exists())
        .join(product_lists, "store_code", "left")
        .fillna(0)
    )
    ranks = per_store.select(
        "store_code", row_number().over(rank_window).alias("need_rank")
    )
    return per_store.join(ranks, "store_code")


def low_stock_lines(warehouse: Warehouse) -> DataFrame:
    """Return low-stock rows numbered by product within each store, with the store's `low_stock_products` count."""
    low_stock = (
        stock_by_store(warehouse)
        .where("low_stock")
        .select(*SHELF_KEY, "product_name", "in_store_quantity")
    )
    return number_rows_per_key(
        low_stock,
        ["store_code"],
        ["product_code"],
        "line_no",
        count_name="low_stock_products",
    )


def compute_shelf_activity(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Compute stock and units sold by channel in the last seven days, per store and product, in one scan of events.

    A transfer takes stock from one store and credits the sale to another, so events are first aggregated per pair
    of stores.
    """
    is_recent = in_date_range(first_recent_date(as_of))
    is_store_sale = is_event_type("store_sale")
    metrics = {
        "in_store_quantity": total("quantity_change"),
        "reserved_quantity": total("reserved_change"),
        "in_store_units": total(units_sold(), where=is_recent & is_store_sale),
        "online_units": total(units_sold(), where=is_recent & ~is_store_sale),
    }
    grouped = warehouse.events.groupBy(
        "product_code", col("store_code").alias("stock"), selling_store().alias("sales")
    )
    unpivoted = grouped.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).unpivot(["product_code", *metrics], ["stock", "sales"], "role", "store_code")
    is_stock_role = col("role") == "stock"
    return unpivoted.groupBy(*SHELF_KEY).agg(
        *(
            total(
                name,
                where=is_stock_role if name in QUANTITY_COLUMNS else ~is_stock_role,
            ).alias(name)
            for name in metrics
        )
    )


def stock_with_recent_sales(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the stock status and units sold in the last seven days per store and product."""
    status = (
        when(col("in_store_quantity") == 0, "Out of stock")
        .when(is_low_stock(), "Low stock")
        .otherwise("Available")
    )
    return fill_missing_shelves(
        warehouse, compute_shelf_activity(warehouse, as_of)
    ).select(
        *SHELF_KEY,
        "product_name",
        "category",
        *QUANTITY_COLUMNS,
        "total_on_hand",
        (col("in_store_units") + col("online_units")).alias("sold_7_days"),
        status.alias("stock_status"),
    )


def stock_vs_sold(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Compare each product's chain-wide stock with its units sold in the last seven days, ranked by lowest stock."""
    chain_totals = (
        compute_shelf_activity(warehouse, as_of)
        .groupBy("product_code")
        .agg(
            F.sum("in_store_quantity").alias("available"),
            F.sum("reserved_quantity").alias("reserved"),
            F.sum(col("in_store_units") + col("online_units")).alias("sold"),
        )
    )
    products = warehouse.products.where(warehouse.shops.exists()).select(
        "product_code", "product_name"
    )
    product_totals = products.join(chain_totals, "product_code", "left").fillna(0)
    return number_rows(
        product_totals, ["available", desc("sold"), "product_code"], "list_position"
    )


def stock_as_of(warehouse: Warehouse, moment: datetime) -> DataFrame:
    """Return point-in-time stock levels just before `moment`, by both event time and capture time."""
    occurred_before = col("event_ts") < moment
    captured_before = col("captured_at") < moment
    return (
        warehouse.events.where(occurred_before | captured_before)
        .groupBy(*SHELF_KEY)
        .agg(
            total("quantity_change", where=occurred_before).alias("in_store_quantity"),
            total("reserved_change", where=occurred_before).alias("reserved_quantity"),
            total("quantity_change", where=captured_before).alias("in_store_known"),
            total("reserved_change", where=captured_before).alias("reserved_known"),
        )
        .withColumn(
            "restated",
            expr(
                "in_store_quantity <> in_store_known OR reserved_quantity <> reserved_known"
            ),
        )
    )


def stockout_spells(warehouse: Warehouse) -> DataFrame:
    """Return the stockout periods per store and product, with the number of checkout items blocked during each.

    A period starts when positive stock runs out. Transitions alternate between in stock and out of stock, so each
    period ends at the next transition.
    """
    order_by = ["event_ts", "event_id"]
    blocked_flag = is_event_type("checkout_blocked").cast("long").alias("blocked")
    history = warehouse.narrowed("event_type").numbered_events
    events = blocks_by_range(
        history.select(*SHELF_KEY, *order_by, "quantity_change", blocked_flag),
        SHELF_KEY,
        order_by,
    )
    stock_levels = running(
        events,
        SHELF_KEY,
        order_by,
        totals={"shelf": col("quantity_change"), "so_far": col("blocked")},
    )
    has_stock = col("shelf") > 0
    had_stock = col("shelf") - col("quantity_change") > 0
    transitions = number_rows(
        stock_levels.where(has_stock != had_stock), [*SHELF_KEY, *order_by], "crossing"
    )

    restocks = transitions.where(has_stock).select(
        *SHELF_KEY,
        (col("crossing") - 1).alias("crossing"),
        col("event_ts").alias("ended_at"),
        col("so_far").alias("by_end"),
    )
    stockouts = transitions.where(~has_stock).join(
        restocks, [*SHELF_KEY, "crossing"], "left"
    )
    blocked_totals = (
        events.where("blocked = 1").groupBy(*SHELF_KEY).agg(count("*").alias("ever"))
    )
    return lookup(stockouts, blocked_totals, SHELF_KEY, spread_by=["event_id"]).select(
        col("event_id").alias("start_event_id"),
        *SHELF_KEY,
        col("event_ts").alias("started_at"),
        "ended_at",
        to_whole_units(micros_between("event_ts", "ended_at"), SECOND).alias(
            "duration_seconds"
        ),
        (coalesce("by_end", "ever", lit(0)) - col("so_far")).alias("blocked_items"),
    )
