"""Materialized stock balances, so that readers do not have to aggregate the full event history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from stockloom.functions.amounts import zero_if_null
from stockloom.operators.frames import union_by_name
from stockloom.sources.tables import TableSet
from stockloom.warehouse.events import SHELF_KEY, in_date_range, compute_shelf_balances

BALANCES = "stock_balances"
DAILY_STOCK = "daily_stock"

# Watermark key for the highest event ID applied to the balances.
BALANCES_WATERMARK = "balances_through_event_id"


def add_stored_totals(
    tables: TableSet, table: str, batch: DataFrame, latest: Sequence[str]
) -> DataFrame:
    """Add the stored totals to a batch's per-shelf totals. Columns in `latest` take the greater value instead."""
    if table not in tables:
        return batch
    merge_exprs = (
        (
            f"greatest(new.{name}, old.{name}) {name}"
            if name in latest
            else f"new.{name} + nvl(old.{name}, 0) {name}"
        )
        for name in batch.drop(*SHELF_KEY).columns
    )
    return (
        batch.alias("new")
        .join(tables.read(table).alias("old"), SHELF_KEY, "left")
        .selectExpr(*SHELF_KEY, *merge_exprs)
    )


def _filter_unapplied_events(tables: TableSet, events: DataFrame) -> DataFrame:
    return events.where(col("event_id") > tables.marks.get(BALANCES_WATERMARK, 0))


def apply_events(tables: TableSet, events: DataFrame) -> None:
    """Apply events above the watermark to the stored balances, upserting only the affected shelves.

    Batches must arrive in event ID order. The caller must commit.
    """
    latest_aggs = {
        "last_event_id": F.max("event_id"),
        "last_event_at": F.max("event_ts"),
    }
    batch = compute_shelf_balances(
        _filter_unapplied_events(tables, events),
        *(expr.alias(name) for name, expr in latest_aggs.items()),
    )
    written = tables.upsert(
        BALANCES,
        add_stored_totals(tables, BALANCES, batch, list(latest_aggs)),
        SHELF_KEY,
    )
    if max_event_id := written.agg(F.max("last_event_id")).first()[0]:
        tables.marks[BALANCES_WATERMARK] = max_event_id


def apply_and_compare(tables: TableSet, events: DataFrame) -> DataFrame:
    """Apply and commit a batch, then return every balance with its before and after values and `last_action`."""
    previous_watermark = tables.marks.get(BALANCES_WATERMARK, 0)
    stored = (
        tables.read(BALANCES)
        if BALANCES in tables
        else compute_shelf_balances(events).limit(0)
    )
    previous_balances = stored.selectExpr(
        *SHELF_KEY,
        "in_store_quantity AS in_store_before",
        "reserved_quantity AS reserved_before",
    )
    apply_events(tables, events)
    tables.commit()

    action = when(isnull("in_store_before"), "inserted").when(
        col("last_event_id") > previous_watermark, "updated"
    )
    return (
        tables.read(BALANCES)
        .join(previous_balances, SHELF_KEY, "left")
        .select(
            *SHELF_KEY,
            zero_if_null("in_store_before").alias("in_store_before"),
            zero_if_null("reserved_before").alias("reserved_before"),
            "in_store_quantity",
            "reserved_quantity",
            "last_event_id",
            action.otherwise("kept").alias("last_action"),
        )
    )


def get_current_balances(tables: TableSet, events: DataFrame) -> DataFrame:
    """Return each shelf's stock and last event time, reading only events not yet applied to the stored balances."""
    movements = [_filter_unapplied_events(tables, events)]
    if BALANCES in tables:
        movements.append(balances_to_movements(tables.read(BALANCES)))
    return compute_shelf_balances(
        union_by_name(movements), F.max("event_ts").alias("last_event_at")
    )


def balances_to_movements(balances: DataFrame) -> DataFrame:
    """Convert each balance to a single movement that summarizes the shelf's full history."""
    return balances.selectExpr(
        *SHELF_KEY,
        "in_store_quantity AS quantity_change",
        "reserved_quantity AS reserved_change",
        "last_event_at event_ts",
    )


def compute_closing_stock(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each shelf's daily closing stock over an inclusive date range, from its first event onward.

    Events are pre-aggregated by day, so each window partition has at most one row per day in the range.
    """
    daily_changes = (
        events.where(in_date_range(last=end_date))
        .groupBy(*SHELF_KEY, greatest("business_date", lit(start_date)).alias("day"))
        .agg(
            F.sum("quantity_change").alias("quantity_change"),
            F.sum("reserved_change").alias("reserved_change"),
            count_if(col("business_date") >= start_date).alias("events"),
        )
    )
    shelf_window = Window.partitionBy(*SHELF_KEY).orderBy("day")
    running_totals = daily_changes.withColumns(
        {
            "in_store_quantity": F.sum("quantity_change").over(shelf_window),
            "reserved_quantity": F.sum("reserved_change").over(shelf_window),
            "holds_until": coalesce(
                date_sub(lead("day").over(shelf_window), 1), lit(end_date)
            ),
        }
    )
    return running_totals.withColumn(
        "full_date", explode(sequence("day", "holds_until"))
    ).select(
        "full_date",
        *SHELF_KEY,
        "in_store_quantity",
        "reserved_quantity",
        when(col("full_date") == col("day"), col("events"))
        .otherwise(0)
        .alias("event_count"),
    )


def write_closing_stock(
    tables: TableSet, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Write and return the closing stock for a date range, overwriting only the partitions for those dates."""
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {end_date}, before it starts on {start_date}"
        )
    partition_dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    closing_stock = compute_closing_stock(events, start_date, end_date).hint(
        "rebalance", "full_date"
    )
    tables.replace_partitions(DAILY_STOCK, closing_stock, "full_date", partition_dates)
    tables.commit()
    return tables.read(DAILY_STOCK).where(
        col("full_date").between(start_date, end_date)
    )
