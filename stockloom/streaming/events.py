"""Streaming jobs that transform the change feeds into stock events and balances."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockloom.operators.dedup import first_per_key, filter_new_records
from stockloom.reports.stock import is_low_stock
from stockloom.sources.extracts import Extracts
from stockloom.sources.schemas import FEED_KEYS
from stockloom.sources.tables import TableSet
from stockloom.streaming.runner import Stream
from stockloom.warehouse import load, staging
from stockloom.warehouse.balances import add_stored_totals
from stockloom.warehouse.dimensions import get_current_products, get_current_stores
from stockloom.warehouse.events import SHELF_KEY, compute_shelf_balances, to_events
from stockloom.warehouse.validation import validate_for_totals

UNIQUE_TILL_LINES = "unique_till_lines"
LIVE_BALANCES = "live_balances"


def load_warehouse(stream: Stream, master_data: Extracts) -> None:
    """Run a load pass on every micro-batch. Can resume from a warehouse built or loaded by a batch job."""
    stream.run_on_feeds(
        "load", master_data.reread, partial(load.load_pass, triggered_by="stream")
    )


def extract_new_events(
    tables: TableSet, sources: Extracts
) -> tuple[DataFrame, DataFrame]:
    """Return the events for a batch's previously unseen records, along with the accepted product codes.

    Records are deduplicated against the staging tables.
    """
    staging.stage_feeds(tables, sources)
    records = staging.consume_unread_records(tables)
    validated, accepted_products = validate_for_totals(
        records, sources, get_current_products(sources), get_current_stores(sources)
    )
    return to_events(validated), accepted_products


def keep_balances(stream: Stream, master_data: Extracts) -> None:
    """Maintain shelf and reserved stock per store and product, upserting only the balances that a batch affects."""

    def upsert_balances(tables: TableSet, sources: Extracts) -> None:
        activity_aggs = count("*").alias("event_count"), F.max("event_ts").alias(
            "last_event_at"
        )
        events, accepted_products = extract_new_events(tables, sources)
        totals = add_stored_totals(
            tables,
            LIVE_BALANCES,
            compute_shelf_balances(events, *activity_aggs),
            latest=["last_event_at"],
        )
        balances = totals.join(accepted_products, "product_code").select(totals.columns)
        tables.upsert(
            LIVE_BALANCES, balances.withColumn("low_stock", is_low_stock()), SHELF_KEY
        )

    stream.run_on_feeds("balances", master_data.reread, upsert_balances)


def pass_on_till_lines(stream: Stream) -> None:
    """Deduplicate till lines, appending only the first occurrence no matter how late a duplicate arrives.

    `dropDuplicates` would keep an arbitrary row within a batch, and a watermark would evict old keys. The query is
    therefore stateless: it deduplicates against its own output's key columns, reading only the batch's key ranges.
    """
    key = FEED_KEYS["till_lines"]

    def deduplicate_batch(tables: TableSet, batch_df: DataFrame) -> None:
        if UNIQUE_TILL_LINES in tables:
            batch_df = filter_new_records(batch_df, tables.read(UNIQUE_TILL_LINES), key)
        staging.set_aside_keyless(tables, {"till_lines": batch_df})
        keyed_lines = batch_df.where(staging.has_key("till_lines"))
        tables.append(
            UNIQUE_TILL_LINES, first_per_key(keyed_lines, key, ["captured_at"])
        )

    stream.run("till_lines", stream.read("till_lines"), deduplicate_batch)
