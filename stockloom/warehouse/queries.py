"""Load jobs exposed as named queries over a directory of extracts.

Each job writes to `output_dir`, resuming from any existing state, and returns the stored result. Without an
`output_dir`, it runs in an empty scratch directory.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_sub, isnotnull, lit

from stockloom.functions.clock import business_date, utc_date
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.settings import EXTRACT_TIME
from stockloom.sources.extracts import Extracts
from stockloom.sources.tables import TableSet
from stockloom.warehouse import (
    balances,
    deliveries,
    dimensions,
    load,
    refreshes,
    staging,
)
from stockloom.warehouse.events import EVENT_COLUMNS, SHELF_KEY
from stockloom.warehouse.state import from_extracts

VALIDATED = "validated_records"


def _stage_and_read_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    tables = TableSet.open(spark, output_dir)
    staging.stage_feeds(tables, Extracts(spark, source_dir), [feed])
    tables.commit()
    return tables.read(staging.STAGING_CONFIGS[feed].table)


def stage_till_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each till receipt line exactly once."""
    return _stage_and_read_feed(spark, source_dir, output_dir, "till_lines")


def stage_delivery_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each supplier docket line exactly once, converted to units, and quarantine malformed dockets."""
    return _stage_and_read_feed(spark, source_dir, output_dir, "delivery_dockets")


def stage_reservation_steps(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each status change of a web order line exactly once."""
    return _stage_and_read_feed(spark, source_dir, output_dir, "reservation_changes")


def stage_checkout_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each checkout stock check exactly once."""
    return _stage_and_read_feed(spark, source_dir, output_dir, "checkout_items")


def validate_staged_records(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every record with the load's rules and write the outcomes partitioned by `load_status`."""
    tables = TableSet.open(spark, output_dir)
    outcomes = from_extracts(spark, source_dir).outcomes.select(
        "source_ref",
        "source_system",
        "event_type",
        "item_no",
        "source_code",
        "pickup_source_code",
        "order_ref",
        "units",
        "event_ts",
        "captured_at",
        "store_code",
        "pickup_store_code",
        "business_date",
        "load_status",
        "reason",
        "note",
    )
    written = tables.replace(VALIDATED, outcomes, partition_by=["load_status"])
    tables.commit()
    return written


def load_stock_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one incremental load and return the fact table."""
    tables = TableSet.open(spark, output_dir)
    load.load_pass(tables, Extracts(spark, source_dir))
    tables.commit()
    return tables.read(load.FACT_TABLE).select("event_id", *EVENT_COLUMNS, "date_key")


def staging_status(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one incremental load and return each staged record's status, with its event ID or reason for exclusion."""
    tables = TableSet.open(spark, output_dir)
    load.load_pass(tables, Extracts(spark, source_dir))
    tables.commit()
    return load.get_latest_outcomes(tables)


def load_in_passes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill week by week, retrying rejected records in every run, and return the log of those runs."""
    tables = TableSet.open(spark, output_dir)
    load.backfill_weekly(tables, Extracts(spark, source_dir))
    week_start = date_sub(utc_date("captured_before"), load.WEEK.days).alias(
        "week_start"
    )
    return (
        load.read_run_log(tables)
        .where(isnotnull("captured_before"))
        .select(
            "etl_run_id",
            week_start,
            "rows_read",
            "rows_loaded",
            "rows_rejected",
            "rows_skipped",
            "last_event_id",
        )
    )


def add_items_and_retry(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run a load, add all unlisted catalogue items, and return the retry outcome of each previously rejected record."""
    tables = TableSet.open(spark, output_dir)
    sources = Extracts(spark, source_dir)
    load.load_pass(tables, sources)
    tables.commit()
    rejected = tables.read(load.REJECTED).select(
        "source_ref", col("reason").alias("previous_reason")
    )
    unlisted_items = load.find_unlisted_items(
        load.with_steward_changes(tables, sources)
    )
    retry_run = load.add_items(tables, sources, unlisted_items, "steward", as_of)
    # The retry revalidated every rejected record, so there is no need to read events from earlier runs.
    outcomes = load.get_latest_outcomes(tables).where(
        col("etl_run_id") == lit(retry_run and retry_run.etl_run_id)
    )
    return rejected.join(outcomes.hint("merge"), "source_ref").select(
        "source_ref", "item_no", "previous_reason", "load_status", "reason", "event_id"
    )


def load_dim_product(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert the product dimension, first seeding it from the catalogue as of `first_load_at` if it does not exist."""
    tables = TableSet.open(spark, output_dir)
    sources = Extracts(spark, source_dir)
    if dimensions.DIM_PRODUCT not in tables:
        initial_sources = sources.replacing(
            product_changes=sources["product_changes"].where(
                col("changed_at") < first_load_at
            ),
            item_list=sources["item_list"].where(col("added_at") < first_load_at),
        )
        dimensions.upsert_products(tables, initial_sources)
        tables.commit()
    actions = dimensions.upsert_products(tables, sources).select(
        "product_code", "last_action"
    )
    tables.commit()
    return (
        tables.read(dimensions.DIM_PRODUCT)
        .join(actions, "product_code", "left")
        .fillna("unchanged", "last_action")
    )


def load_dim_store(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the store dimension from the approved store codes."""
    tables = TableSet.open(spark, output_dir)
    dimensions.upsert_stores(tables, Extracts(spark, source_dir))
    tables.commit()
    return tables.read(dimensions.DIM_STORE)


def load_dim_date(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension and return it with the till line count for each business date."""
    tables = TableSet.open(spark, output_dir)
    dim_date = dimensions.write_date_dimension(tables)
    tables.commit()
    lines = staging.till_records(Extracts(spark, source_dir))
    daily_counts = lines.groupBy(business_date("event_ts").alias("full_date")).agg(
        count("*").alias("till_line_count")
    )
    dates_with_counts = dim_date.join(daily_counts, "full_date", "left").fillna(
        0, "till_line_count"
    )
    return dates_with_counts.select(*dim_date.columns, "till_line_count")


def product_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of product name, category and price, so that past sales can be valued correctly."""
    return dimensions.write_product_history(
        TableSet.open(spark, output_dir), Extracts(spark, source_dir)
    )


def maintain_stock_balances(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_from: datetime = datetime(2026, 4, 24, tzinfo=UTC),
) -> DataFrame:
    """Load new events and apply them to the stored balances as one batch.

    If the balances table does not exist, it is first seeded from the events ingested before `batch_from`.
    """
    tables = TableSet.open(spark, output_dir)
    load.load_pass(tables, Extracts(spark, source_dir))
    events = tables.read(load.FACT_TABLE)
    if balances.BALANCES not in tables:
        balances.apply_events(tables, events.where(col("entered_at") < batch_from))
    tables.commit()
    return balances.apply_and_compare(tables, events)


def daily_stock_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = date(2026, 2, 1),
    last: date = date(2026, 4, 30),
) -> DataFrame:
    """Write closing stock per day, store and product for an inclusive date range."""
    events = from_extracts(spark, source_dir).events
    return balances.write_closing_stock(
        TableSet.open(spark, output_dir), events, first, last
    )


def load_refresh_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log lines of finished website refreshes, skipping unknown items."""
    tables = TableSet.open(spark, output_dir)
    sources = Extracts(spark, source_dir)
    new_lines = refreshes.stage_lines(
        tables, sources, dimensions.get_current_products(sources)
    )
    refreshes.append_changes(tables, refreshes.to_website_changes(new_lines))
    tables.commit()
    return tables.read(refreshes.REFRESH_LINES)


def load_refresh_runs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each finished website refresh with the events it covers and the number of quantities it changed."""
    tables = TableSet.open(spark, output_dir)
    warehouse = from_extracts(spark, source_dir)
    refreshes.record(tables, warehouse.sources, warehouse.products, warehouse.coverage)
    tables.commit()
    return tables.read(refreshes.REFRESH_RUNS).drop("store_mismatches")


def refresh_store_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record shelf and reserved totals before and after each refresh, for shelves with events since the previous one."""
    tables = TableSet.open(spark, output_dir)
    warehouse = from_extracts(spark, source_dir)
    refreshes.append_changes(
        tables, refreshes.compute_store_changes(warehouse.coverage.movements)
    )
    tables.commit()
    changes = tables.read(refreshes.REFRESH_CHANGES).where(
        col("measure") != refreshes.WEBSITE_MEASURE
    )
    sync_ids = refreshes.assign_sync_ids(
        refreshes.get_finished_runs(warehouse.sources)
    ).select("sync_no", "sync_id")
    changes_with_ids = lookup(
        changes, sync_ids, ["sync_no"], max_bytes=FIXED_TABLE_BYTES
    )
    return changes_with_ids.select(
        "sync_id", *SHELF_KEY, "measure", "before_qty", "after_qty", "changed"
    )


def receive_supplier_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book supplier dockets into stock in units, rejecting an entire docket if it is invalid or duplicates an order."""
    return deliveries.receive(
        TableSet.open(spark, output_dir), Extracts(spark, source_dir)
    )
