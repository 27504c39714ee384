"""Stage deduplicated source records with their source system codes and a lineage reference.

No cleansing happens here. Only records with missing keys and dockets that cannot be exploded into lines are rejected.
Deduplication keeps the earliest captured copy of each record.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stockloom.functions.clock import instant_from_utc
from stockloom.operators.dedup import deduplicate_arrivals
from stockloom.operators.frames import empty_df, union_by_name
from stockloom.operators.joins import catalogue_broadcast_limit, lookup
from stockloom.operators.parallel import run_concurrently
from stockloom.orders.lifecycle import STATUS_TIMESTAMP_COLUMNS
from stockloom.sources.extracts import Extracts
from stockloom.sources.schemas import FEED_KEYS
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.warehouse.dimensions import get_current_catalogue

REJECTED_DOCKETS = "refused_dockets"
KEYLESS_RECORDS = "keyless_records"

# Key of the marker that tracks staged batches the load has not fully consumed.
UNREAD_BATCHES_MARKER = "unread_batches"

# Common schema for records from all feeds before they are loaded into the fact table.
RECORD_SCHEMA = """
    source_ref string, source_system string, event_type string, item_no string, source_code string,
    pickup_source_code string, order_ref string, units bigint, event_ts timestamp, captured_at timestamp,
    sale_no bigint, supplier_order_no string, supplier_name string"""

# Maps each web order line status to its stock event type.
STATUS_EVENT_TYPES = {
    "held": "reservation",
    "in_transit": "transfer_out",
    "arrived": "transfer_in",
    "collected": "collection",
    "cancelled": "cancellation",
}

# Selects the feed rows to stage, one per key.
FeedSelector = Callable[[Extracts, str], DataFrame]


def has_key(feed: str) -> Column:
    """Return a predicate that checks the feed's key columns and `captured_at` are all non-null."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in (*FEED_KEYS[feed], "captured_at")
        )
    )


def first_copies(
    sources: Extracts, feed: str, seen: DataFrame | None = None
) -> DataFrame:
    """Deduplicate a feed, keeping the earliest captured row per key and excluding keys in `seen`."""
    return deduplicate_arrivals(
        sources[feed].where(has_key(feed)), FEED_KEYS[feed], ["captured_at"], seen
    )


def set_aside_keyless(tables: TableSet, feeds: Mapping[str, DataFrame]) -> None:
    """Quarantine each distinct keyless row once, as JSON with a reason, since it cannot be deduplicated by key."""

    def to_quarantine_records(feed: str, df: DataFrame) -> DataFrame:
        reasons = (
            when(isnull(name), f"missing_{name}")
            for name in (*FEED_KEYS[feed], "captured_at")
        )
        record_json = to_json(
            struct("*"),
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"},
        )
        columns = (
            lit(feed).alias("feed"),
            coalesce(*reasons).alias("reason"),
            record_json.alias("record"),
        )
        return df.where(~has_key(feed)).select(*columns)

    keyless = union_by_name(
        to_quarantine_records(feed, df) for feed, df in feeds.items()
    )
    if keyless.count():
        tables.append(
            KEYLESS_RECORDS,
            (
                keyless.subtract(tables.read(KEYLESS_RECORDS))
                if KEYLESS_RECORDS in tables
                else keyless.distinct()
            ),
        )


def till_records(sources: Extracts, pick: FeedSelector = first_copies) -> DataFrame:
    """Return one record per receipt line."""
    return pick(sources, "till_lines").selectExpr(
        "concat('STORE:receipt ', sale_no, ' line ', line_no) AS source_ref",
        "'STORE' AS source_system",
        "'store_sale' AS event_type",
        "sale_no",
        "line_no",
        "store_no AS source_code",
        "item_no",
        "bigint(quantity) AS units",
        "sold_at AS event_ts",
        "captured_at",
    )


def _validate_dockets(sources: Extracts, pick: FeedSelector) -> DataFrame:
    reason_sql = """
        CASE WHEN item_nos IS NULL OR size(item_nos) = 0 THEN 'no_items'
             WHEN cartons IS NULL OR size(cartons) = 0 THEN 'no_cartons'
             WHEN size(item_nos) <> size(cartons) THEN 'unequal_lists' END"""
    return pick(sources, "delivery_dockets").withColumn("reason", expr(reason_sql))


def refused_dockets(sources: Extracts, pick: FeedSelector = first_copies) -> DataFrame:
    """Return dockets whose item or carton arrays are null, empty or unequal in length, with the rejection reason."""
    return _validate_dockets(sources, pick).where("reason IS NOT NULL")


def delivery_records(sources: Extracts, pick: FeedSelector = first_copies) -> DataFrame:
    """Return one record per docket line, converting cartons to units and the UTC delivery time to a timestamp."""
    dockets = _validate_dockets(sources, pick).where("reason IS NULL")
    lines = dockets.withColumn(
        "event_ts", instant_from_utc("delivered_at_utc")
    ).selectExpr("*", "posexplode(item_nos) AS (place, item_no)")
    lines = lines.withColumn("cartons", expr("get(cartons, place)"))
    carton_sizes = get_current_catalogue(sources).select("item_no", "units_per_carton")
    line_key = [*FEED_KEYS["delivery_dockets"], "place"]
    broadcast_limit = catalogue_broadcast_limit(sources.spark)
    return lookup(
        lines, carton_sizes, ["item_no"], spread_by=line_key, max_bytes=broadcast_limit
    ).selectExpr(
        "concat('SUPPLY:supplier ', supplier_id, ' order ', supplier_order_no, ' line ', place + 1) AS source_ref",
        "'SUPPLY' AS source_system",
        "'supplier_delivery' AS event_type",
        "delivery_no",
        "place + 1 AS line_no",
        "supplier_id",
        "supplier_name",
        "supplier_order_no",
        "location_code AS source_code",
        "item_no",
        "cartons",
        "units_per_carton",
        "bigint(cartons) * units_per_carton AS units",
        "event_ts",
        "captured_at",
    )


def reservation_records(
    sources: Extracts, pick: FeedSelector = first_copies
) -> DataFrame:
    """Return one record per web order line and status, with the store and timestamp of its stock movement."""
    at_pickup_store = "status IN ('arrived', 'collected') OR (status = 'cancelled' AND arrived_at IS NOT NULL)"
    event_type_cases = " ".join(
        f"WHEN '{status}' THEN '{event_type}'"
        for status, event_type in STATUS_EVENT_TYPES.items()
    )
    event_ts_cases = " ".join(
        f"WHEN '{status}' THEN {column}"
        for status, column in STATUS_TIMESTAMP_COLUMNS.items()
    )
    return pick(sources, "reservation_changes").selectExpr(
        "concat('STORE:order ', web_order_ref, ' line ', web_line_no, ' ', status) AS source_ref",
        "'STORE' AS source_system",
        f"CASE status {event_type_cases} END AS event_type",
        "reservation_no",
        "web_order_ref AS order_ref",
        "web_line_no",
        "status",
        f"if({at_pickup_store}, pickup_store_no, store_no) AS source_code",
        "pickup_store_no AS pickup_source_code",
        "item_no",
        "bigint(quantity) AS units",
        f"CASE status {event_ts_cases} END AS event_ts",
        "captured_at",
    )


def checkout_records(sources: Extracts, pick: FeedSelector = first_copies) -> DataFrame:
    """Return one record per checkout stock check.

    Only unavailable items produce events here; paid items are loaded as reservations.
    """
    return pick(sources, "checkout_items").selectExpr(
        "concat('ONLINE:checkout attempt ', attempt_no, ' item ', item_no) AS source_ref",
        "'ONLINE' AS source_system",
        "if(item_result = 'unavailable', 'checkout_blocked', NULL) AS event_type",
        "attempt_no",
        "basket_id",
        "concat('basket ', basket_id) AS order_ref",
        "pickup_cp_code AS source_code",
        "pickup_cp_code AS pickup_source_code",
        "item_no",
        "bigint(quantity) AS units",
        "item_result",
        "outcome",
        "website_qty_shown",
        "attempted_at AS event_ts",
        "captured_at",
    )


@dataclass(frozen=True)
class StagingConfig:
    """A feed's staging table, record transformation and staged key column names."""

    table: str
    records: Callable[..., DataFrame]
    key: tuple[str, ...]


STAGING_CONFIGS = {
    "till_lines": StagingConfig(
        "staged_till_lines", till_records, FEED_KEYS["till_lines"]
    ),
    "delivery_dockets": StagingConfig(
        "staged_delivery_lines", delivery_records, FEED_KEYS["delivery_dockets"]
    ),
    "reservation_changes": StagingConfig(
        "staged_reservation_steps",
        reservation_records,
        ("order_ref", "web_line_no", "status"),
    ),
    "checkout_items": StagingConfig(
        "staged_checkout_items", checkout_records, FEED_KEYS["checkout_items"]
    ),
}


def _union_with_record_schema(
    spark: SparkSession, dfs: Iterable[DataFrame]
) -> DataFrame:
    schema_df = empty_df(spark, RECORD_SCHEMA)
    return union_by_name([schema_df, *dfs]).selectExpr(*schema_df.columns)


def read_all_records(sources: Extracts) -> DataFrame:
    """Return the records from all four feeds in the common schema, without writing to the staging tables."""
    records = run_concurrently(
        sources.spark,
        *(partial(config.records, sources) for config in STAGING_CONFIGS.values()),
    )
    return _union_with_record_schema(sources.spark, records)


def stage_feeds(
    tables: TableSet, sources: Extracts, feeds: Iterable[str] = tuple(STAGING_CONFIGS)
) -> None:
    """Append new records to their staging tables and queue them for the next load.

    Feeds whose files are unchanged since the last run are skipped.
    """
    changed_feeds = {
        feed: sources[feed]
        for feed in feeds
        if tables.is_new_version(feed, sources.version(feed))
    }
    if not changed_feeds:
        return
    staging_tasks = (
        partial(_stage_feed, tables, sources, feed) for feed in changed_feeds
    )
    *batches, _ = run_concurrently(
        tables.spark, *staging_tasks, partial(set_aside_keyless, tables, changed_feeds)
    )
    tables.marks[UNREAD_BATCHES_MARKER] = (
        tables.marks.get(UNREAD_BATCHES_MARKER, []) + batches
    )


def _stage_feed(tables: TableSet, sources: Extracts, feed: str) -> dict:
    config = STAGING_CONFIGS[feed]
    key = FEED_KEYS[feed]
    has_quarantine = feed == "delivery_dockets"
    seen = None
    if config.table in tables:
        seen = tables.read(config.table).select(*config.key).toDF(*key)
        if has_quarantine:
            seen = seen.union(tables.read(REJECTED_DOCKETS).select(*key))
    new_rows = first_copies(sources, feed, seen)
    if has_quarantine and seen is not None:
        # Materialize so the two writes do not each deduplicate the dockets against the history.
        new_rows = materialize(new_rows, compact=True)
    writes = [
        lambda: tables.append(
            config.table, config.records(sources, lambda *_: new_rows), dense=True
        )
    ]
    if has_quarantine:
        writes.append(
            lambda: tables.append(
                REJECTED_DOCKETS, refused_dockets(sources, lambda *_: new_rows)
            )
        )
    run_concurrently(tables.spark, *writes)
    return {
        "table": config.table,
        "folder": tables.folders(config.table)[-1],
        "read_before": None,
    }


def get_unread_records(tables: TableSet) -> DataFrame:
    """Return the staged records that no load has consumed yet, in the common schema."""
    batch_dfs = []
    for batch in tables.marks.get(UNREAD_BATCHES_MARKER, []):
        records = tables.read(batch["table"], [batch["folder"]])
        if batch["read_before"]:
            records = records.where(
                col("captured_at") >= datetime.fromisoformat(batch["read_before"])
            )
        batch_dfs.append(records)
    return _union_with_record_schema(tables.spark, batch_dfs)


def consume_unread_records(
    tables: TableSet, captured_before: datetime | None = None
) -> DataFrame:
    """Return unread records, optionally limited by `captured_before`, and mark them as read on the next commit."""
    records = get_unread_records(tables)
    if captured_before is None:
        tables.marks[UNREAD_BATCHES_MARKER] = []
        return records
    for batch in tables.marks.get(UNREAD_BATCHES_MARKER, []):
        if (
            not batch["read_before"]
            or datetime.fromisoformat(batch["read_before"]) < captured_before
        ):
            batch["read_before"] = captured_before.isoformat()
    return records.where(col("captured_at") < captured_before)
