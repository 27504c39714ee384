"""End-to-end scheduled refresh: load the feeds, sync shelf stock to the website, and record it in the warehouse.

Refreshes are due at fixed intervals after the latest logged one. A delayed refresh, for example after downtime, uses
the shelf stock as of its scheduled time, so the log does not depend on batch boundaries.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from stockloom.functions.amounts import zero_if_null, total
from stockloom.functions.clock import SECOND
from stockloom.operators.dedup import filter_to_overlapping_ranges
from stockloom.operators.frames import union_by_name
from stockloom.plans.build import record_refreshes
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.scratch import temporary_scratch
from stockloom.sources.tables import TableSet
from stockloom.streaming.runner import Stream
from stockloom.warehouse import load
from stockloom.warehouse.events import is_event_type
from stockloom.warehouse.state import StoredWarehouse
from stockloom.website.refresh import commit_refreshes, shelf_totals

# Marker key for the `sync_no` of the latest scheduled refresh.
LAST_SCHEDULED_MARKER = "last_scheduled_sync_no"


def run_schedule(
    stream: Stream,
    operations: Operations,
    clock: Callable[[], datetime | None] = lambda: datetime.now(UTC),
) -> None:
    """On every trigger, load new data into the stream's output, then run and record any due refreshes.

    `clock` returns the as-of time of the live store stock, or None while the feeds still lag behind it.
    """

    def reload_operations() -> Operations:
        return Operations(
            TableSet(stream.spark, operations.tables.root), operations.extracts.reread()
        )

    def refresh_website(tables: TableSet) -> None:
        if (now := clock()) is not None:
            run_due_refreshes(
                reload_operations(),
                tables.read(load.FACT_TABLE),
                now,
                stream.interval_seconds,
            )
            record_refreshes(StoredWarehouse(tables, reload_operations().sources))

    def on_trigger(tables: TableSet, sources: Extracts) -> None:
        load.load_pass(tables, sources, "schedule")
        refresh_website(tables)

    stream.run_on_feeds(
        "schedule", lambda: reload_operations().sources, on_trigger, even_if_idle=True
    )

    # An `availableNow` run may finish without processing any batch.
    if stream.once and load.FACT_TABLE in (tables := stream.tables()):
        refresh_website(tables)
        tables.commit()


def run_due_refreshes(
    operations: Operations, events: DataFrame, now: datetime, interval_seconds: int
) -> None:
    """Run all refreshes due since the latest logged one. Does nothing if the log is empty."""
    sources = operations.sources
    interval = interval_seconds * SECOND
    time_bounds = (unix_micros(timestamp) for timestamp in (F.max("run_at"), lit(now)))
    last_sync_no, last_run_micros, now_micros = (
        sources["sync_runs"].agg(F.max("sync_no"), *time_bounds).first()
    )
    due_count = (
        0 if last_sync_no is None else (now_micros - last_run_micros) // interval
    )
    if due_count < 1:
        return

    tick = col("tick")
    sync_no = (tick + last_sync_no).alias("sync_no")
    run_at = timestamp_micros(last_run_micros + tick * interval).alias("run_at")
    runs = sources.spark.range(1, due_count + 1).toDF("tick").select(sync_no, run_at)

    # Between consecutive scheduled refreshes, only paid orders reduce a quantity. Otherwise use the website's value.
    last_was_scheduled = (
        operations.tables.marks.get(LAST_SCHEDULED_MARKER) == last_sync_no
    )
    last_lines = sources["sync_lines"].where(
        (col("sync_no") == last_sync_no) & last_was_scheduled
    )
    logged_quantities = last_lines.selectExpr("item_no", "after_qty AS logged")
    items = (
        sources["web_products"]
        .join(shelf_totals(sources), "item_no", "left")
        .join(logged_quantities, "item_no", "left")
    )

    elapsed_micros = unix_micros("captured_at") - last_run_micros
    event_tick = least(
        call_function("div", elapsed_micros + interval - 1, lit(interval)),
        lit(due_count + 1),
    )
    movements = events.where(
        col("captured_at") > timestamp_micros(lit(last_run_micros))
    ).select(
        col("product_code").alias("item_no"),
        event_tick.alias("tick"),
        "quantity_change",
        when(is_event_type("reservation"), col("units")).alias("ordered"),
    )
    item_ticks = sources["web_products"].select(
        "item_no", explode(sequence(lit(1), lit(due_count))).alias("tick")
    )
    totals = union_by_name([movements, item_ticks]).groupBy("item_no", "tick")
    totals = totals.agg(
        total("quantity_change").alias("change"), total("ordered").alias("ordered")
    ).join(items, "item_no")

    # After aggregation, each item has one row per refresh regardless of its event count.
    latest_first = Window.partitionBy("item_no").orderBy(tick.desc())
    later_changes = zero_if_null(
        F.sum("change").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    )
    stock_levels = totals.withColumn(
        "after_qty", greatest(zero_if_null("shelf_total") - later_changes, lit(0))
    )
    previous_qty = coalesce(lead("after_qty").over(latest_first), "logged")
    remaining_qty = when(
        previous_qty.isNotNull(), greatest(previous_qty - col("ordered"), lit(0))
    )
    lines = stock_levels.withColumn(
        "before_qty", coalesce(remaining_qty, "available_quantity")
    ).where(tick <= due_count)

    operations.tables.marks[LAST_SCHEDULED_MARKER] = last_sync_no + due_count
    with temporary_scratch(sources.spark):
        lines = lines.select(sync_no, "item_no", "before_qty", "after_qty")
        latest_refresh = last_sync_no + due_count, timestamp_micros(
            lit(last_run_micros + due_count * interval)
        )
        commit_refreshes(operations, runs, lines, "scheduled", latest_refresh)


def get_newly_recorded_refreshes(
    warehouse: StoredWarehouse, earlier_runs: DataFrame
) -> DataFrame:
    """Return the recorded refreshes not in `earlier_runs`, with the total website units before and after each."""
    runs = warehouse.refresh_runs.drop("store_mismatches")
    new_runs = runs.join(earlier_runs, "sync_no", "left_anti")
    lines_by_run = filter_to_overlapping_ranges(
        warehouse.refresh_lines, new_runs, "sync_no"
    ).groupBy("sync_no")
    unit_totals = lines_by_run.agg(
        F.sum("before_qty").alias("units_before"),
        F.sum("after_qty").alias("units_after"),
    )
    unit_columns = (
        zero_if_null(name).alias(name) for name in ("units_before", "units_after")
    )
    return new_runs.join(unit_totals, "sync_no", "left").select(
        *runs.columns, *unit_columns
    )
