"""Website stock accuracy reports and what-if analysis of refresh intervals."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from stockloom.functions.amounts import zero_if_null, total
from stockloom.functions.clock import (
    SECOND,
    micros_between,
    floor_to_interval,
    to_whole_units,
)
from stockloom.operators.dedup import first_per_key
from stockloom.operators.frames import merge_by_key, union_by_name
from stockloom.operators.joins import lookup
from stockloom.operators.ordering import blocks_by_range, number_rows, running
from stockloom.settings import RECENT_DAYS, REFRESH_SECONDS
from stockloom.sources.extracts import Extracts
from stockloom.warehouse.events import ORDER_EVENT_TYPES, is_event_type
from stockloom.warehouse.refreshes import get_finished_lines
from stockloom.warehouse.staging import checkout_records
from stockloom.warehouse.state import Warehouse
from stockloom.website.history import refresh_history

# Status labels for a website quantity compared with actual stock.
OVERSTATED = "overstated - oversell risk"
UNDERSTATED = "understated - lost sales risk"
MATCHES = "matches"

COMPARED_INTERVALS = (REFRESH_SECONDS, 900, 3600, 21600, 86400)


def compare_website_stock(warehouse: Warehouse) -> DataFrame:
    """Compare each known product's website quantity with its shelf total across all stores."""
    website_stock = warehouse.sources["web_products"].withColumnRenamed(
        "item_no", "product_code"
    )
    actual_stock = warehouse.balances.groupBy("product_code").agg(
        F.sum("in_store_quantity").alias("shelf_total")
    )
    discrepancy = col("available_quantity") - zero_if_null("shelf_total")
    status = (
        when(discrepancy > 0, OVERSTATED)
        .when(discrepancy < 0, UNDERSTATED)
        .otherwise(MATCHES)
    )
    return (
        warehouse.products.join(website_stock, "product_code")
        .join(actual_stock, "product_code", "left")
        .select(
            "product_code",
            "product_name",
            "category",
            col("available_quantity").cast("long").alias("online_shown"),
            zero_if_null("shelf_total").alias("actual_in_store"),
            discrepancy.alias("overstated_by"),
            status.alias("status"),
            col("last_synced_at").alias("synced_at"),
        )
    )


def ranked_gaps(warehouse: Warehouse) -> DataFrame:
    """Rank products by absolute website stock discrepancy, largest first."""
    return number_rows(
        compare_website_stock(warehouse),
        [F.abs("overstated_by").desc(), "product_code"],
        "gap_rank",
    )


def staleness(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return one row with the last refresh and counts of pending events, stale products and rejected records."""
    last_refresh = (
        warehouse.refresh_runs.orderBy(desc("sync_id"))
        .limit(1)
        .select(
            col("sync_id").alias("last_sync_id"),
            col("run_at").alias("last_sync_at"),
            col("triggered_by").alias("last_sync_trigger"),
            to_whole_units(micros_between("run_at", lit(as_of)), SECOND).alias(
                "seconds_since_sync"
            ),
        )
    )
    pending_counts = warehouse.events.where(warehouse.since_last_refresh).agg(
        count("*").alias("pending_events"),
        count_if(is_event_type("store_sale")).alias("pending_sales"),
        count_if(is_event_type("supplier_delivery")).alias(
            "pending_supplier_deliveries"
        ),
        count_if(is_event_type(*ORDER_EVENT_TYPES)).alias("pending_order_events"),
        count_if(is_event_type("checkout_blocked")).alias("pending_checkout_blocks"),
    )
    stale_count = compare_website_stock(warehouse).agg(
        count_if(col("overstated_by") != 0).alias("products_out_of_date")
    )
    rejected_count = warehouse.rejected.agg(count("*").alias("source_rows_not_loaded"))
    return merge_by_key(last_refresh, pending_counts, stale_count, rejected_count)


def unlisted_web_items(sources: Extracts) -> DataFrame:
    """Return web items missing from the warehouse product list. No report can validate their quantities."""
    return sources["web_products"].join(sources["item_list"], "item_no", "left_anti")


def accuracy_summary(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return a one-row summary of current website accuracy and refresh corrections over the last seven days."""
    discrepancy = col("overstated_by")
    corrected_count = col("website_numbers_corrected")
    current_stats = compare_website_stock(warehouse).agg(
        count("*").alias("products"),
        count_if(discrepancy != 0).alias("out_of_date"),
        count_if(discrepancy > 0).alias("overstated"),
        count_if(discrepancy < 0).alias("understated"),
    )
    unlisted_count = unlisted_web_items(warehouse.sources).agg(
        count("*").alias("unlisted_online")
    )
    recent_stats = (
        refresh_history(warehouse)
        .where(col("run_at") > as_of - timedelta(days=RECENT_DAYS))
        .agg(
            count("*").alias("refreshes"),
            count_if(corrected_count > 0).alias("with_corrections"),
            zero_if_null(F.max(corrected_count)).alias("most_corrected"),
            total("units_overstated").alias("units_overstated"),
        )
    )
    return merge_by_key(current_stats, unlisted_count, recent_stats)


def audit_numbers(sources: Extracts) -> DataFrame:
    """Reconcile each website quantity against its last refreshed value minus units in web orders paid since."""
    latest_lines = first_per_key(
        get_finished_lines(sources), ["item_no"], [desc("run_at"), desc("sync_no")]
    ).select(
        "item_no",
        col("run_at").alias("synced_at"),
        col("after_qty").alias("synced_qty"),
    )
    paid_checkouts = checkout_records(sources).where(
        "outcome = 'paid' AND units > 0 AND event_ts IS NOT NULL"
    )
    paid_since_refresh = (
        lookup(paid_checkouts, latest_lines, ["item_no"], spread_by=["attempt_no"])
        .where("synced_at IS NULL OR event_ts > synced_at")
        .groupBy("item_no")
        .agg(F.sum("units").alias("paid_units"))
    )
    expected = greatest(col("synced_qty") - col("paid_units"), lit(0))
    return (
        sources["web_products"]
        .join(latest_lines, "item_no", "left")
        .join(paid_since_refresh, "item_no", "left")
        .fillna(0, ["synced_qty", "paid_units"])
        .select(
            "item_no",
            "synced_at",
            "synced_qty",
            "paid_units",
            expected.alias("expected_quantity"),
            col("available_quantity").cast("long"),
            (col("available_quantity") != expected).alias("differs"),
        )
    )


def compare_intervals(
    warehouse: Warehouse, interval_seconds: Sequence[int] = COMPARED_INTERVALS
) -> DataFrame:
    """Count, per refresh interval, the blocked checkout items the website would have shown as short of stock.

    The simulated quantity is the shelf total at the last interval boundary minus the units reserved since. Each
    blocked item adds one probe row per interval to its product's timeline at that boundary, so a single cumulative
    sum covers all intervals.
    """
    is_blocked = is_event_type("checkout_blocked")
    interval = col("interval_seconds")
    is_event = interval.isNull()
    probe_intervals = when(is_blocked, lit([None, *interval_seconds]))
    timeline = warehouse.events.withColumn(
        "interval_seconds", explode_outer(probe_intervals)
    ).select(
        "product_code",
        "interval_seconds",
        coalesce(
            floor_to_interval("captured_at", interval.cast("long") * SECOND),
            "captured_at",
        ).alias("at"),
        is_event.alias("is_event"),
        warehouse.load_order.alias("event"),
        when(is_blocked, col("units")).alias("blocked_units"),
        when(is_event, col("quantity_change")).alias("quantity_change"),
        when(is_event_type("reservation"), col("units")).alias("held_units"),
    )
    order_by = ["at", "is_event", "event"]
    stock_levels = running(
        blocks_by_range(timeline, ["product_code"], order_by),
        ["product_code"],
        order_by,
        totals={"shelf": col("quantity_change"), "held": col("held_units")},
    )
    probe = struct(
        "interval_seconds", (col("shelf") + col("held")).alias("before_holds")
    )
    checkouts = (
        stock_levels.where(isnotnull("blocked_units"))
        .groupBy("event", "blocked_units")
        .agg(
            F.max(when(is_event, col("held"))).alias("held"),
            collect_list(probe).alias("probes"),
        )
        .select("blocked_units", "held", inline("probes"))
        .where(~is_event)
    )
    all_intervals = warehouse.sources.spark.range(1).select(
        explode(lit(list(interval_seconds))).alias("interval_seconds")
    )
    shows_shortage = col("before_holds") - col("held") < col("blocked_units")
    return (
        union_by_name([checkouts, all_intervals])
        .groupBy("interval_seconds")
        .agg(
            count("blocked_units").alias("blocked_items"),
            count_if(shows_shortage).alias("foreseen_items"),
            total("blocked_units", where=shows_shortage).alias("foreseen_units"),
        )
    )
