"""Website refresh history: the events each refresh covers and the quantities it changed.

The warehouse only records refreshes; it never updates website quantities. The number of refreshes grows with time
(480 a day at the usual interval) rather than transaction volume, which bounds the unpartitioned windows used here.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from stockloom.functions.amounts import zero_if_null
from stockloom.functions.text import format_template
from stockloom.operators.dedup import filter_to_overlapping_ranges, filter_new_records
from stockloom.operators.frames import union_by_name
from stockloom.operators.joins import (
    FIXED_TABLE_BYTES,
    catalogue_broadcast_limit,
    join_intervals,
    lookup,
)
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.warehouse.balances import balances_to_movements, get_current_balances
from stockloom.warehouse.dimensions import ONLINE_STORE
from stockloom.warehouse.events import SHELF_KEY
from stockloom.warehouse.validation import UNKNOWN_ITEM_NOTE, has_status

REFRESH_RUNS = "refresh_runs"
REFRESH_LINES = "staged_refresh_lines"
REFRESH_CHANGES = "refresh_changes"
STAGED_REFRESHES = "staged_refreshes"

WEBSITE_MEASURE = "online_available"
RUN_COLUMNS = (
    "sync_id",
    "sync_no",
    "run_at",
    "triggered_by",
    "from_event_id",
    "to_event_id",
    "events_processed",
)
MOVEMENT_COLUMNS = (*SHELF_KEY, "quantity_change", "reserved_change")


@dataclass(frozen=True)
class RefreshCoverage:
    """Refresh runs with their event ID ranges, and stock movements tagged with the refresh that covers them.

    Movements covered by previously recorded refreshes have `sync_id` 0 and a null `sync_no`.
    """

    runs: DataFrame
    movements: DataFrame


def _quantity_changed() -> Column:
    return (col("before_qty") != col("after_qty")).alias("changed")


def get_finished_runs(sources: Extracts) -> DataFrame:
    """Return the refresh runs that finished successfully."""
    return (
        sources["sync_runs"]
        .where(col("status") == "done")
        .select("sync_no", "run_at", "triggered_by")
    )


def get_finished_lines(sources: Extracts) -> DataFrame:
    """Return each item's website quantity before and after each finished refresh."""
    lines = sources["sync_lines"].distinct()
    return lookup(
        lines,
        get_finished_runs(sources),
        ["sync_no"],
        "inner",
        max_bytes=FIXED_TABLE_BYTES,
    ).select(
        "sync_no",
        "item_no",
        "run_at",
        format_template("ONLINE:sync {sync_no} item {item_no}").alias("source_ref"),
        col("before_qty").cast("long"),
        col("after_qty").cast("long"),
        _quantity_changed(),
    )


def validate_refresh_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mark each refresh line `loaded`, or `skipped` with a note if its item is not in the product dimension."""
    known_items = products.select(
        col("product_code").alias("item_no"), lit("loaded").alias("load_status")
    )
    broadcast_limit = catalogue_broadcast_limit(lines.sparkSession)
    return lookup(
        lines,
        known_items,
        ["item_no"],
        spread_by=["sync_no"],
        max_bytes=broadcast_limit,
    ).select(
        *lines.columns,
        coalesce("load_status", lit("skipped")).alias("load_status"),
        when(isnull("load_status"), format_template(UNKNOWN_ITEM_NOTE)).alias("note"),
    )


def to_website_changes(lines: DataFrame) -> DataFrame:
    """Convert loaded refresh lines to the change table schema."""
    return lines.where(has_status("loaded")).select(
        "sync_no",
        lit(ONLINE_STORE).alias("store_code"),
        col("item_no").alias("product_code"),
        lit(WEBSITE_MEASURE).alias("measure"),
        "before_qty",
        "after_qty",
        "changed",
    )


def assign_sync_ids(runs: DataFrame, after: int = 0) -> DataFrame:
    """Assign each refresh a sequential `sync_id` in time order, starting at `after` + 1."""
    return runs.withColumn(
        "sync_id", row_number().over(Window.orderBy("run_at", "sync_no")) + after
    )


def _assign_next_refresh(
    events: DataFrame, timestamp_column: str, runs: DataFrame
) -> DataFrame:
    """Tag each event with the first refresh at or after its `timestamp_column`."""
    run_at = unix_micros("run_at")
    intervals = runs.select(
        "sync_id",
        "sync_no",
        lag(run_at).over(Window.orderBy("sync_id")).alias("above"),
        run_at.alias("up_to"),
    )
    return join_intervals(events, unix_micros(timestamp_column), intervals)


def _with_event_id_ranges(
    runs: DataFrame, to_event_id: Column, start: int = 0
) -> DataFrame:
    return (
        runs.withColumn("to_event_id", greatest(to_event_id, lit(start)))
        .withColumn(
            "from_event_id",
            lag("to_event_id", default=start).over(Window.orderBy("sync_id")),
        )
        .withColumn("events_processed", col("to_event_id") - col("from_event_id"))
        .select(*RUN_COLUMNS)
    )


def compute_initial_coverage(runs: DataFrame, events: DataFrame) -> RefreshCoverage:
    """Compute coverage for a single-pass load. IDs follow capture time, so running counts replace row numbering."""
    runs = assign_sync_ids(runs)
    movements = _assign_next_refresh(
        events.select(*MOVEMENT_COLUMNS, "captured_at"), "captured_at", runs
    )
    run_counts = runs.join(movements.groupBy("sync_id").count(), "sync_id", "left")
    return RefreshCoverage(
        _with_event_id_ranges(
            run_counts, F.sum("count").over(Window.orderBy("sync_id"))
        ),
        movements,
    )


def compute_incremental_coverage(
    tables: TableSet, runs: DataFrame, events: DataFrame, through: int | None = None
) -> RefreshCoverage:
    """Compute coverage for unrecorded refreshes, continuing from the last recorded one.

    Each refresh covers events up to the highest ID loaded by its run time, or up to the ID `through` if given.
    """
    last_sync_id, last_covered_id = 0, 0
    if REFRESH_RUNS in tables:
        recorded_runs = tables.read(REFRESH_RUNS)
        last_sync_id, last_covered_id = recorded_runs.agg(
            zero_if_null(F.max("sync_id")), zero_if_null(F.max("to_event_id"))
        ).first()
        runs = runs.join(recorded_runs, "sync_no", "left_anti")
    runs = assign_sync_ids(runs, after=last_sync_id)
    new_events = events.where(col("event_id") > last_covered_id)

    if through is None:
        assigned_events = _assign_next_refresh(
            new_events.select("event_id", "entered_at"), "entered_at", runs
        )
        runs = runs.join(
            assigned_events.groupBy("sync_id").agg(F.max("event_id").alias("reach")),
            "sync_id",
            "left",
        )
    else:
        runs = runs.withColumn("reach", lit(through).cast("long"))
    runs = materialize(
        _with_event_id_ranges(
            runs, F.max("reach").over(Window.orderBy("sync_id")), last_covered_id
        )
    )

    id_ranges = runs.selectExpr(
        "sync_id", "sync_no", "from_event_id AS above", "to_event_id AS up_to"
    )
    movements = join_intervals(
        new_events.select(*MOVEMENT_COLUMNS, "event_id"), col("event_id"), id_ranges
    )
    if last_covered_id:
        # Derive opening balances by subtracting new events from current balances to avoid scanning the full history.
        reversals = new_events.withColumns(
            {name: -col(name) for name in ("quantity_change", "reserved_change")}
        )
        opening_movements = union_by_name(
            [balances_to_movements(get_current_balances(tables, events)), reversals]
        )
        movements = union_by_name(
            [
                movements,
                opening_movements.select(*MOVEMENT_COLUMNS, lit(0).alias("sync_id")),
            ]
        )
    return RefreshCoverage(runs, movements)


def compute_store_changes(movements: DataFrame) -> DataFrame:
    """Compute in-store and reserved totals before and after each refresh.

    Only store-product pairs with movements since the previous refresh are included. All refreshes are processed
    together: movements are pre-aggregated by store, product and refresh before running totals are computed.
    """
    net_changes = movements.groupBy(*SHELF_KEY, "sync_id", "sync_no").agg(
        F.sum("quantity_change").alias("in_store"),
        F.sum("reserved_change").alias("reserved"),
    )
    running_window = (
        Window.partitionBy(*SHELF_KEY)
        .orderBy("sync_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_level_struct(measure: str) -> Column:
        after = F.sum(measure).over(running_window)
        before = after - col(measure)
        return struct(
            lit(measure).alias("measure"),
            before.alias("before_qty"),
            after.alias("after_qty"),
        )

    return (
        net_changes.withColumn(
            "levels",
            array(build_level_struct("in_store"), build_level_struct("reserved")),
        )
        .where(isnotnull("sync_no"))
        .select("sync_no", *SHELF_KEY, inline("levels"))
        .where("measure = 'in_store' OR before_qty <> 0 OR after_qty <> 0")
        .select("*", _quantity_changed())
    )


def _append_new(
    tables: TableSet, table: str, df: DataFrame, key: list[str]
) -> DataFrame:
    return tables.append(
        table,
        (
            filter_new_records(materialize(df), tables.read(table), key)
            if table in tables
            else df
        ),
    )


def stage_lines(tables: TableSet, sources: Extracts, products: DataFrame) -> DataFrame:
    """Validate, append and return the lines of finished refreshes that have not been staged yet.

    Lines from other refreshes are filtered out at read time.
    """
    if STAGED_REFRESHES in tables:
        unstaged_runs = sources["sync_runs"].join(
            tables.read(STAGED_REFRESHES), "sync_no", "left_anti"
        )
        sources = sources.replacing(sync_runs=unstaged_runs)
        sources = sources.replacing(
            sync_lines=filter_to_overlapping_ranges(
                sources["sync_lines"], get_finished_runs(sources), "sync_no"
            )
        )
    tables.append(STAGED_REFRESHES, get_finished_runs(sources).select("sync_no"))
    lines = validate_refresh_lines(get_finished_lines(sources), products)
    return tables.append(REFRESH_LINES, lines.sortWithinPartitions("sync_no"))


def has_unrecorded_refreshes(tables: TableSet, sources: Extracts) -> bool:
    """Return whether the refresh runs table does not exist or is missing a finished refresh."""
    if REFRESH_RUNS not in tables:
        return True
    return (
        not get_finished_runs(sources)
        .join(tables.read(REFRESH_RUNS), "sync_no", "anti")
        .isEmpty()
    )


def append_changes(tables: TableSet, changes: DataFrame) -> DataFrame:
    """Append and return the rows that are not already in the change table."""
    return _append_new(
        tables, REFRESH_CHANGES, changes, ["sync_no", *SHELF_KEY, "measure"]
    )


def _build_change_indicators(tables: TableSet) -> DataFrame:
    """Return one row per changed refresh line or store quantity, with an indicator for each count it contributes to.

    Website rows in the change table duplicate the loaded refresh lines, so their files can be skipped.
    """
    lines = tables.read(REFRESH_LINES).where("changed")
    indicators = lit(1).alias("products_changed"), when(has_status("loaded"), 1).alias(
        "numbers_changed"
    )
    store_changes = (
        tables.read(REFRESH_CHANGES)
        .where("changed")
        .where(col("measure") != WEBSITE_MEASURE)
    )
    return union_by_name(
        [
            lines.select("sync_no", *indicators),
            store_changes.select("sync_no", lit(1).alias("numbers_changed")),
        ]
    )


def record(
    tables: TableSet,
    sources: Extracts,
    products: DataFrame,
    coverage: RefreshCoverage,
    store_mismatches: int | None = None,
) -> DataFrame:
    """Idempotently append refresh runs with their lines, changes and counts, and return the new runs.

    The reconciliation count `store_mismatches` is only available for a refresh recorded at the time it runs.
    The caller is responsible for committing.
    """
    lines, runs = run_concurrently(
        tables.spark,
        lambda: stage_lines(tables, sources, products),
        lambda: materialize(coverage.runs),
    )
    append_changes(
        tables,
        compute_store_changes(coverage.movements).unionByName(
            to_website_changes(lines)
        ),
    )
    indicators = _build_change_indicators(tables)
    count_columns = ["products_changed", "numbers_changed"]
    counts = (
        filter_to_overlapping_ranges(indicators, runs, "sync_no")
        .groupBy("sync_no")
        .agg(*(count(name).alias(name) for name in count_columns))
    )
    mismatches = lit(store_mismatches).cast("long").alias("store_mismatches")
    summary = (
        runs.join(counts, "sync_no", "left")
        .fillna(0, count_columns)
        .select(*RUN_COLUMNS, *count_columns, mismatches)
    )
    return _append_new(tables, REFRESH_RUNS, summary, ["sync_no"])
