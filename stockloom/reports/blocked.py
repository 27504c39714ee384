"""Reports on basket items blocked at checkout because no single store had enough stock: causes and basket outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from stockloom.functions.amounts import total, line_amount
from stockloom.functions.text import translate_code
from stockloom.operators.frames import union_by_name
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup, with_group_totals
from stockloom.operators.ordering import (
    blocks_for_hot_keys,
    number_rows_per_key,
    running,
)
from stockloom.sources.scratch import materialize
from stockloom.warehouse.events import is_event_type
from stockloom.warehouse.staging import first_copies
from stockloom.warehouse.state import Warehouse

# Report description for each blocked checkout reason code.
REASONS = {
    "stale": "stock sold since the last refresh - website number was out of date",
    "split": "enough stock in total but no single store had enough",
}


def _get_stock_at_checkout(warehouse: Warehouse) -> DataFrame:
    """Return the website quantity and the actual stock across all stores just before each blocked event.

    Each refreshed quantity is inserted into its product's timeline right after the last event the refresh covers.
    Adding the cumulative reserved units at that point gives a baseline that can be forward-filled. Subtracting the
    cumulative reserved units at any later point then gives the website quantity at that point.
    """
    is_blocked = is_event_type("checkout_blocked")
    events = warehouse.numbered_events.where(
        is_blocked | (col("quantity_change") != 0)
    ).select(
        "product_code",
        "event_id",
        "quantity_change",
        when(is_event_type("reservation"), col("units")).alias("held_units"),
        is_blocked.alias("blocked"),
    )
    runs = warehouse.refresh_runs.select(
        "sync_no", "sync_id", col("to_event_id").alias("event_id")
    )
    refreshes = lookup(
        warehouse.refresh_lines, runs, ["sync_no"], "inner", max_bytes=FIXED_TABLE_BYTES
    ).select(col("item_no").alias("product_code"), "event_id", "sync_id", "after_qty")
    key = ["product_code"]
    order_by = ["event_id", "sync_id"]
    blocked_products = (
        warehouse.numbered_events.where(is_blocked).select(*key).distinct()
    )
    timeline = lookup(
        union_by_name([events, refreshes]),
        blocked_products,
        key,
        "left_semi",
        spread_by=order_by,
    )
    timeline = blocks_for_hot_keys(materialize(timeline), key, "event_id")
    balances = running(
        timeline,
        key,
        order_by,
        totals={"shelves": col("quantity_change"), "held": col("held_units")},
    )
    snapshots = materialize(balances.where("blocked OR sync_id IS NOT NULL"))
    return (
        running(
            snapshots,
            key,
            order_by,
            latest={"before_holds": col("after_qty") + col("held")},
        )
        .where("blocked")
        .selectExpr(
            "event_id",
            "before_holds - held AS website_showed",
            "shelves AS actual_combined",
        )
    )


def blocked_checkouts(warehouse: Warehouse) -> DataFrame:
    """Return each blocked item with the website quantity and actual stock at checkout, and the reason it was blocked."""
    warehouse = warehouse.narrowed(
        "event_type", "order_ref", "pickup_store_code", "units"
    )
    blocked_events = warehouse.numbered_events.where(is_event_type("checkout_blocked"))
    prices = warehouse.products.select("product_code", "unit_price")
    return (
        lookup(blocked_events, prices, ["product_code"], spread_by=["event_id"])
        .join(_get_stock_at_checkout(warehouse), "event_id")
        .withColumn(
            "reason_code",
            when(col("actual_combined") < col("units"), "stale").otherwise("split"),
        )
        .select(
            "event_id",
            "source_ref",
            "order_ref",
            "event_ts",
            "product_code",
            "pickup_store_code",
            "units",
            line_amount("units").alias("blocked_value"),
            "website_showed",
            "actual_combined",
            translate_code("reason_code", REASONS).alias("reason"),
            "reason_code",
        )
    )


def bag_attempts(checkout_records: DataFrame) -> DataFrame:
    """Return each checkout attempt, numbered within its basket, with counts of requested and unavailable items."""
    is_unavailable = col("item_result") == "unavailable"
    attempts = checkout_records.groupBy("basket_id", "attempt_no").agg(
        F.min("event_ts").alias("attempted_at"),
        count("*").alias("items"),
        count_if(is_unavailable).alias("items_unavailable"),
        (count_if(col("outcome") == "paid") > 0).alias("paid"),
    )
    return number_rows_per_key(
        attempts,
        ["basket_id"],
        ["attempt_no"],
        "attempt_position",
        count_name="basket_attempts",
    )


def attempt_detail(warehouse: Warehouse, attempt_no: int | None = None) -> DataFrame:
    """Return the items of one checkout attempt (all attempts by default) with their stores, order and load outcome."""
    sources = warehouse.sources
    key = ["attempt_no", "item_no"]
    items = all_items = first_copies(sources, "checkout_items")
    if attempt_no is not None:
        items = all_items.where(col("attempt_no") == attempt_no)
        if items.isEmpty():
            raise ValueError(f"There is no checkout attempt {attempt_no}")

    basket_orders = all_items.groupBy("basket_id").agg(
        F.max("order_no").alias("bag_order_no")
    )
    baskets = basket_orders.join(
        sources["baskets"].selectExpr("basket_id", "status AS basket_status"),
        "basket_id",
        "left",
    )
    outcome_cols = ["pickup_store_code", "load_status", "reason", "note", "event_id"]
    records = warehouse.staged("checkout_items").select("source_ref", *key)
    outcomes = records.join(
        warehouse.outcomes_of("ONLINE").select("source_ref", *outcome_cols),
        "source_ref",
    )

    detail = lookup(items, baskets, ["basket_id"], spread_by=key)
    detail = lookup(
        detail,
        sources["web_products"].select("item_no", "title"),
        ["item_no"],
        spread_by=key,
    )
    site_names = (
        sources["store_codes"]
        .where("source_system = 'ONLINE'")
        .select("source_code", "site_name")
    )
    for code_col, name_col in (
        ("pickup_cp_code", "pickup_cp_name"),
        ("source_cp_code", "source_cp_name"),
    ):
        detail = lookup(
            detail,
            site_names.toDF(code_col, name_col),
            [code_col],
            spread_by=key,
            max_bytes=FIXED_TABLE_BYTES,
        )
    return detail.join(outcomes, key, "left").select(
        *key,
        "basket_id",
        "basket_status",
        "attempted_at",
        "outcome",
        "order_no",
        "bag_order_no",
        "pickup_cp_code",
        "pickup_cp_name",
        "pickup_store_code",
        "title",
        "quantity",
        "website_qty_shown",
        "item_result",
        "source_cp_code",
        "source_cp_name",
        *outcome_cols[1:],
    )


def trace_to_source(warehouse: Warehouse) -> DataFrame:
    """Join blocked items to their checkout records and flag where recorded and recomputed website quantities differ."""
    records = warehouse.staged("checkout_items")
    baskets = warehouse.sources["baskets"].select(
        "basket_id", col("status").alias("basket_status")
    )
    blocked_items = records.where(is_event_type("checkout_blocked"))
    blocked_basket_records = lookup(
        records,
        blocked_items.select("basket_id").distinct(),
        ["basket_id"],
        "left_semi",
    )
    attempts = lookup(
        bag_attempts(blocked_basket_records),
        baskets,
        ["basket_id"],
        spread_by=["attempt_no"],
    )
    source_records = lookup(
        blocked_items, attempts, ["basket_id", "attempt_no"], spread_by=["item_no"]
    )
    values_differ = coalesce(
        col("website_showed") != col("website_qty_shown"), lit(False)
    )
    return (
        blocked_checkouts(warehouse)
        .join(source_records, "source_ref")
        .select(
            "event_id",
            "source_ref",
            "product_code",
            "reason_code",
            "attempt_no",
            "basket_id",
            "outcome",
            "website_showed",
            "website_qty_shown",
            values_differ.alias("values_differ"),
            "basket_status",
            "basket_attempts",
            "attempt_position",
        )
    )


def compute_basket_recovery(checkout_records: DataFrame) -> DataFrame:
    """Compare the units in each basket's first blocked attempt with the units paid for in later attempts."""
    is_unavailable = col("item_result") == "unavailable"
    has_units = col("units") > 0
    attempts = checkout_records.groupBy("basket_id", "attempt_no").agg(
        bool_or(is_unavailable).alias("blocked"),
        total("units", where=has_units).alias("bag_units"),
        total("units", where=has_units & is_unavailable).alias("blocked_units"),
        total("units", where=has_units & (col("outcome") == "paid")).alias(
            "paid_units"
        ),
    )
    first_blocked_agg = F.min(when(col("blocked"), col("attempt_no"))).alias(
        "first_blocked_attempt"
    )
    attempt_no = col("attempt_no")
    first_blocked = col("first_blocked_attempt")
    paid_units = col("paid_units")
    recovery_status = (
        when(paid_units == 0, "abandoned")
        .when(paid_units >= col("bag_units"), "recovered")
        .otherwise("reduced")
    )
    return (
        with_group_totals(attempts, ["basket_id"], first_blocked_agg)
        .where(first_blocked.isNotNull())
        .groupBy("basket_id")
        .agg(
            count("*").alias("attempts"),
            first_blocked_agg,
            total("bag_units", where=attempt_no == first_blocked).alias("bag_units"),
            total("blocked_units", where=attempt_no == first_blocked).alias(
                "blocked_units"
            ),
            total("paid_units", where=attempt_no > first_blocked).alias("paid_units"),
        )
        .withColumn("fate", recovery_status)
    )
