"""Incremental load: validate new and previously rejected records, and load the valid ones as events exactly once.

Each run's writes are committed atomically. If a run is interrupted, its records remain pending.
"""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from stockloom.functions.clock import DAY, floor_to_interval
from stockloom.operators.dedup import first_per_key
from stockloom.operators.frames import empty_df, single_row_df, union_by_name
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.operators.ordering import in_range_sample, number_in_ranges
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import (
    materialize,
    scratch_path,
    temporary_scratch,
    write_compact,
)
from stockloom.sources.tables import TableSet
from stockloom.warehouse import staging
from stockloom.warehouse.dimensions import (
    DIM_PRODUCT,
    DIM_STORE,
    upsert_products,
    upsert_stores,
    write_date_dimension,
)
from stockloom.warehouse.events import (
    VALIDATION_COLUMNS,
    enforce_event_rules,
    to_events,
)
from stockloom.warehouse.validation import has_status, validate

FACT_TABLE = "fact_stock_event"
SKIPPED = "skipped_records"
REJECTED = "rejected_records"
RUN_LOG = "etl_runs"
PRODUCT_LIST = "product_list"
APPROVED_CODES = "approved_store_codes"

# Watermark key for the latest event's ingestion time (`entered_at`), in microseconds since the Unix epoch.
ENTERED_AT_WATERMARK = "entered_through"

OUTCOME_COLUMNS = (
    "source_ref",
    "source_system",
    "item_no",
    "captured_at",
    "load_status",
    "reason",
    "note",
    "event_id",
    "etl_run_id",
)
RUN_SCHEMA = """
    etl_run_id int, triggered_by string, started_at timestamp, captured_before timestamp, rows_read bigint,
    rows_loaded bigint, rows_rejected bigint, rows_skipped bigint, last_event_id bigint"""

WEEK = timedelta(days=7)
FIRST_MONDAY = 4 * DAY


@dataclass(frozen=True)
class LoadRun:
    """A row in the ETL run log."""

    etl_run_id: int
    triggered_by: str
    started_at: datetime
    captured_before: datetime | None
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    rows_skipped: int
    last_event_id: int


def last_event_id(tables: TableSet) -> int:
    """Return the highest event ID in the fact table, or 0 if it is empty."""
    return tables.marks.get("last_event_id", 0)


def read_run_log(tables: TableSet) -> DataFrame:
    """Read the run log, which has one row per run that processed records."""
    return (
        tables.read(RUN_LOG)
        if RUN_LOG in tables
        else empty_df(tables.spark, RUN_SCHEMA)
    )


def get_latest_outcomes(tables: TableSet, *extra_cols: str) -> DataFrame:
    """Return the latest load status of each processed record. The `loaded` status is derived from the fact table."""
    loaded = (
        tables.read(FACT_TABLE)
        .withColumnRenamed("product_code", "item_no")
        .withColumn("load_status", lit("loaded"))
    )
    return union_by_name([tables.read(SKIPPED), tables.read(REJECTED), loaded]).select(
        *OUTCOME_COLUMNS, *extra_cols
    )


def with_steward_changes(tables: TableSet, sources: Extracts) -> Extracts:
    """Return the extracts merged with the items added and store codes approved by this warehouse's data stewards."""
    if PRODUCT_LIST in tables:
        all_items = sources["item_list"].unionByName(tables.read(PRODUCT_LIST))
        sources = sources.replacing(
            item_list=first_per_key(all_items, ["item_no"], ["added_at", "added_by"])
        )
    if APPROVED_CODES in tables:
        codes = sources["store_codes"]
        join_keys = ["source_system", "source_code"]
        approved_codes = tables.read(APPROVED_CODES).select(
            *join_keys, col("store_code").alias("approved_code")
        )
        merged_codes = lookup(
            codes, approved_codes, join_keys, max_bytes=FIXED_TABLE_BYTES
        )
        merged_codes = merged_codes.withColumn(
            "store_code", coalesce("store_code", "approved_code")
        )
        sources = sources.replacing(store_codes=merged_codes.select(codes.columns))
    return sources


def load_pass(
    tables: TableSet, sources: Extracts, triggered_by: str = "manual"
) -> LoadRun | None:
    """Stage new feed records, update the dimensions and load all pending records. The caller must commit.

    Returns the run log entry, or None if no records were pending.
    """
    sources = with_steward_changes(tables, sources)
    _prepare_load(tables, sources)
    return load_pending_records(tables, sources, triggered_by)


def backfill_weekly(tables: TableSet, sources: Extracts) -> None:
    """Backfill history as it would have been loaded: one committed run per capture week, Monday to Monday UTC.

    Each run uses the item list as of the end of its week. A rerun resumes at the first week not yet loaded.
    Records are first written to scratch storage partitioned by week, so each run reads only its own partition.
    """
    sources = with_steward_changes(tables, sources)
    _prepare_load(tables, sources)
    tables.commit()
    capture_week = unix_seconds(
        floor_to_interval("captured_at", WEEK.days * DAY, FIRST_MONDAY)
    )
    records = staging.get_unread_records(tables).withColumn("week", capture_week)
    with temporary_scratch(tables.spark):
        scratch_dir = scratch_path(tables.spark, "weeks")
        write_compact(records, scratch_dir, partition_by=["week"])
        records = tables.spark.read.schema(records.schema).parquet(scratch_dir)
        for (week_start,) in sorted(records.select("week").distinct().collect()):
            week_end = datetime.fromtimestamp(week_start, UTC) + WEEK
            sources_as_of = sources.replacing(
                item_list=sources["item_list"].where(col("added_at") < week_end)
            )
            week_records = records.where(col("week") == week_start).drop("week")
            load_pending_records(
                tables,
                sources_as_of,
                "backfill",
                week_end - WEEK,
                captured_before=week_end,
                unread=week_records,
            )
            tables.commit()


def find_unlisted_items(sources: Extracts) -> DataFrame:
    """Return the catalogue items that are not on the product list."""
    return (
        sources["product_changes"]
        .select("item_no")
        .distinct()
        .join(sources["item_list"], "item_no", "left_anti")
    )


def add_items(
    tables: TableSet,
    sources: Extracts,
    items: DataFrame,
    added_by: str,
    added_at: datetime,
) -> LoadRun | None:
    """Add items to the product list of an already loaded warehouse, then retry the pending records.

    Raises ValueError without adding anything if any item is missing from the catalogue or already listed.
    """
    sources = with_steward_changes(tables, sources)
    items = items.select("item_no").distinct()
    invalid_items = items.join(
        find_unlisted_items(sources), "item_no", "left_anti"
    ).join(sources["item_list"], "item_no", "left")
    if invalid_item := invalid_items.first():
        reason = (
            "is already on the product list"
            if invalid_item.added_at
            else "is not in the store catalogue"
        )
        raise ValueError(f"Item {invalid_item.item_no} {reason}")

    new_items = items.withColumns(
        {"added_by": lit(added_by), "added_at": lit(added_at)}
    )
    sources = sources.replacing(
        item_list=tables.replace(
            PRODUCT_LIST, sources["item_list"].unionByName(new_items)
        )
    )
    upsert_products(tables, sources)
    run = load_pending_records(tables, sources, "new items", starts_at=added_at)
    tables.commit()
    return run


def _prepare_load(tables: TableSet, sources: Extracts) -> None:
    steps = [
        lambda: staging.stage_feeds(tables, sources),
        lambda: write_date_dimension(tables),
    ]
    if tables.is_new_version(
        DIM_PRODUCT, sources.version("product_changes", "item_list")
    ):
        steps.append(lambda: upsert_products(tables, sources))
    if tables.is_new_version(DIM_STORE, sources.version("store_codes")):
        steps.append(lambda: upsert_stores(tables, sources))
    run_concurrently(tables.spark, *steps)


def _get_pending_records(tables: TableSet, unread: DataFrame) -> DataFrame:
    """Union the unread and previously rejected records. Rejected records have a null `entered_at`."""
    retry_dfs = (
        [tables.read(REJECTED).select(unread.columns)] if REJECTED in tables else []
    )
    return union_by_name(
        [unread.withColumn("entered_at", col("captured_at")), *retry_dfs]
    )


def _compute_event_counts(records: DataFrame, excluded: DataFrame) -> DataFrame:
    """Union `records` (weight 1) with `excluded` (weight -1), so summing weights counts events without revalidating."""
    return union_by_name(
        [records.withColumn("weight", lit(1)), excluded.withColumn("weight", lit(-1))]
    )


def _append_events(
    tables: TableSet,
    validated: DataFrame,
    weighted_records: DataFrame,
    sample: DataFrame,
    min_entered_at: Column,
    run_id: int,
) -> int:
    """Assign the next event IDs to the valid records, append them in sort order and return the row count.

    Retried records are treated as arriving at the start of the run, so they sort first, ordered by event time.
    """
    sort_keys = [unix_micros("entered_at"), unix_micros("event_ts"), col("source_ref")]
    valid_records = validated.where(has_status("loaded")).drop(*VALIDATION_COLUMNS)
    numbered, event_count = number_in_ranges(
        valid_records,
        sort_keys,
        "event_id",
        last_event_id(tables),
        weighted_records,
        sample,
    )
    # Re-add the status as a literal to avoid carrying it through the sort.
    audit_cols = {
        "load_status": lit("loaded"),
        "entered_at": greatest("entered_at", min_entered_at),
    }
    events = to_events(numbered.withColumns(audit_cols | {"etl_run_id": lit(run_id)}))
    written = tables.append(
        FACT_TABLE,
        enforce_event_rules(events),
        partition_by=["business_month"],
        dense=True,
    )
    if event_count:
        latest_event = written.where(
            col("event_id") == last_event_id(tables) + event_count
        )
        [tables.marks[ENTERED_AT_WATERMARK]] = latest_event.agg(
            unix_micros(F.max("entered_at"))
        ).first()
    return event_count


def load_pending_records(
    tables: TableSet,
    sources: Extracts,
    triggered_by: str,
    starts_at: datetime | None = None,
    captured_before: datetime | None = None,
    unread: DataFrame | None = None,
) -> LoadRun | None:
    """Validate staged and rejected records against the master data in `sources`, load the valid ones and log the run.

    An event's `entered_at` is the latest of its capture time, `starts_at` and the `entered_at` watermark, so it never
    decreases as event IDs increase, even for retried or late-arriving records.
    A caller that already has exactly the staged records for this run can pass them as `unread`. The caller must commit.
    """
    started_at = datetime.now(UTC)
    run_id = tables.marks.get("last_run_id", 0) + 1
    watermark = timestamp_micros(
        lit(tables.marks.get(ENTERED_AT_WATERMARK)).cast("long")
    )
    with temporary_scratch(tables.spark):
        staged = staging.consume_unread_records(tables, captured_before)
        pending = _get_pending_records(tables, staged if unread is None else unread)
        validated = validate(
            pending,
            sources,
            tables.read(DIM_PRODUCT),
            tables.read(DIM_STORE),
            reused=True,
        )
        # A single scan materializes both the excluded records and the sample used to range-partition the events.
        is_excluded = ~has_status("loaded")
        is_sampled = in_range_sample(tables.spark, "source_ref")
        excluded_or_sampled = materialize(
            validated.where(is_excluded | is_sampled), compact=True
        )
        excluded = excluded_or_sampled.where(is_excluded)
        weighted_records = _compute_event_counts(pending, excluded)
        sample = _compute_event_counts(excluded_or_sampled, excluded).where(is_sampled)
        null_event_cols = {
            "entered_at": lit(None).cast("timestamp"),
            "event_id": lit(None).cast("long"),
        }
        excluded = excluded.withColumns(null_event_cols | {"etl_run_id": lit(run_id)})
        loaded_count, skipped_count, rejected_count = run_concurrently(
            tables.spark,
            lambda: _append_events(
                tables,
                validated,
                weighted_records,
                sample,
                greatest(watermark, lit(starts_at)),
                run_id,
            ),
            lambda: tables.append(
                SKIPPED, excluded.where(has_status("skipped")), dense=True
            ).count(),
            lambda: tables.replace(
                REJECTED, excluded.where(has_status("rejected"))
            ).count(),
        )
    if not loaded_count + skipped_count + rejected_count:
        return None
    run = LoadRun(
        etl_run_id=run_id,
        triggered_by=triggered_by,
        started_at=started_at,
        captured_before=captured_before,
        rows_read=loaded_count + skipped_count + rejected_count,
        rows_loaded=loaded_count,
        rows_rejected=rejected_count,
        rows_skipped=skipped_count,
        last_event_id=last_event_id(tables) + loaded_count,
    )
    tables.append(RUN_LOG, single_row_df(tables.spark, asdict(run), RUN_SCHEMA))
    tables.marks.update(last_run_id=run_id, last_event_id=run.last_event_id)
    return run
