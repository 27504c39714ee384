"""Chain-wide reports for the owner: key metrics, best sellers and stores that need attention."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    row_number,
)

from stockloom.functions.amounts import MONEY_TYPE, total, line_amount
from stockloom.functions.clock import first_recent_date
from stockloom.operators.frames import merge_by_key
from stockloom.orders.board import open_lines
from stockloom.quality.reconciliation import summarize_completeness
from stockloom.reports.stock import compute_shelf_activity
from stockloom.sources.scratch import materialize
from stockloom.warehouse.events import in_date_range, is_event_type
from stockloom.warehouse.state import Warehouse

BEST_SELLER_LIMIT = 8


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _non_empty_count() -> Column:
    return count_if(col("in_store_quantity") != 0).alias("not_empty")


def _count_empty_shelves(warehouse: Warehouse, balances: DataFrame) -> DataFrame:
    """Count zero-balance shelves per store as all products minus non-zero shelves, which avoids a cross join."""
    stores = warehouse.shops.join(
        balances.groupBy("store_code").agg(_non_empty_count()), "store_code", "left"
    ).fillna(0)
    return stores.withColumn(
        "out_of_stock", _row_count(warehouse.products) - col("not_empty")
    ).drop("not_empty")


def owner_overview(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return one row with the last seven days' sales by channel, empty shelf counts and data completeness."""
    activity = materialize(compute_shelf_activity(warehouse, as_of))
    sales = activity.join(warehouse.products, "product_code").agg(
        total("in_store_units").alias("in_store_units"),
        total(line_amount("in_store_units")).cast(MONEY_TYPE).alias("in_store_value"),
        total("online_units").alias("online_units"),
        total(line_amount("online_units")).cast(MONEY_TYPE).alias("online_value"),
    )
    shelf_counts = _count_empty_shelves(warehouse, activity).agg(
        count("*").alias("store_count"),
        total("out_of_stock").alias("empty_shelves"),
        count_if(col("out_of_stock") > 0).alias("stores_with_empty_shelves"),
    )
    return merge_by_key(
        sales, shelf_counts, summarize_completeness(warehouse, activity)
    )


def best_sellers(
    warehouse: Warehouse, as_of: datetime, top: int = BEST_SELLER_LIMIT
) -> DataFrame:
    """Return the top-selling products of the last seven days, with units by channel and out-of-stock store counts."""
    units_sold = (
        compute_shelf_activity(warehouse, as_of)
        .groupBy("product_code")
        .agg(
            F.sum("in_store_units").alias("in_store_units"),
            F.sum("online_units").alias("online_units"),
            _non_empty_count(),
        )
        .withColumn("units", col("in_store_units") + col("online_units"))
        .where(col("units") > 0)
    )
    order_by = [desc("units"), desc("sales_value"), "product_code"]
    sales = units_sold.join(warehouse.products, "product_code").withColumn(
        "sales_value", line_amount("units")
    )
    return (
        sales.orderBy(*order_by)
        .limit(top)
        .select(
            "product_code",
            "product_name",
            row_number().over(Window.orderBy(*order_by)).alias("seller_rank"),
            "units",
            "in_store_units",
            "online_units",
            "sales_value",
            (_row_count(warehouse.shops) - col("not_empty")).alias(
                "out_of_stock_stores"
            ),
        )
    )


def store_attention(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return stores with blocked checkouts in the last seven days, empty shelves or overdue orders."""
    pickup_store = col("pickup_store_code").alias("store_code")
    blocked_events = warehouse.events.where(
        is_event_type("checkout_blocked") & in_date_range(first_recent_date(as_of))
    )
    blocked_counts = blocked_events.groupBy(pickup_store).agg(
        count("*").alias("blocked")
    )
    overdue_lines = open_lines(warehouse, as_of).where("overdue")
    overdue_counts = overdue_lines.groupBy(pickup_store).agg(
        count_distinct("order_ref").alias("overdue_orders")
    )
    count_cols = ["blocked", "out_of_stock", "overdue_orders"]
    return (
        _count_empty_shelves(warehouse, warehouse.balances)
        .join(blocked_counts, "store_code", "left")
        .join(overdue_counts, "store_code", "left")
        .fillna(0, count_cols)
        .where(greatest(*count_cols) > 0)
        .select("store_code", "store_name", *count_cols)
    )
