"""Streaming jobs as named queries: each replays a folder of extracts through a stream and returns its output.

The stream is stopped and restarted from its checkpoint between batches.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockloom.settings import EXTRACT_TIME
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.schemas import FEED_KEYS
from stockloom.sources.scratch import scratch_path
from stockloom.sources.tables import TableSet
from stockloom.streaming import events, orders, refreshes, website
from stockloom.streaming.replay import REPLAY_BATCHES, replay
from stockloom.streaming.runner import Stream
from stockloom.warehouse.events import EVENT_COLUMNS
from stockloom.warehouse.load import FACT_TABLE
from stockloom.warehouse.state import StoredWarehouse

FEEDS = tuple(FEED_KEYS)


def _run_stream_replay(
    job: Callable[[Stream], None],
    sources: Extracts,
    tables: Sequence[str],
    output_dir: str | None,
    batches: int,
) -> TableSet:
    output_dir = output_dir or scratch_path(sources.spark, "stream")
    stream = Stream(sources.spark, f"{output_dir}/replayed", output_dir, once=True)
    replay(sources, tables, stream.inbox, lambda: job(stream), batches)
    return stream.tables()


def stream_load_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stage, validate and load the four feeds as they arrive, exactly once, and return the fact table."""
    sources = Extracts(spark, source_dir)
    tables = _run_stream_replay(
        partial(events.load_warehouse, master_data=sources),
        sources,
        FEEDS,
        output_dir,
        batches,
    )
    return tables.read(FACT_TABLE).select("source_ref", "event_id", *EVENT_COLUMNS[1:])


def stream_dedup_till_lines(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Deduplicate till lines from a stream with at-least-once delivery."""
    tables = _run_stream_replay(
        events.pass_on_till_lines,
        Extracts(spark, source_dir),
        ["till_lines"],
        output_dir,
        batches,
    )
    return tables.read(events.UNIQUE_TILL_LINES)


def stream_stock_balances(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain live shelf and reserved balances per store and product."""
    sources = Extracts(spark, source_dir)
    tables = _run_stream_replay(
        partial(events.keep_balances, master_data=sources),
        sources,
        FEEDS,
        output_dir,
        batches,
    )
    return tables.read(events.LIVE_BALANCES)


def stream_order_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Track the live state of every web order line, counting invalid status transitions."""
    tables = _run_stream_replay(
        orders.track_order_lines,
        Extracts(spark, source_dir),
        ["reservation_changes"],
        output_dir,
        batches,
    )
    return tables.read(orders.ORDER_STATE)


def stream_website_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Refresh the website's stock quantities every 180 seconds and return the refresh log."""
    sources = Extracts(spark, source_dir)
    tables = _run_stream_replay(
        partial(website.run_refreshes, master_data=sources),
        sources,
        FEEDS,
        output_dir,
        batches,
    )
    return website.refresh_log(tables)


def stream_allocate_stock(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Allocate stock to web baskets as they arrive, tracking the remaining stock per store and product."""
    sources = Extracts(spark, source_dir)
    tables = _run_stream_replay(
        partial(orders.allocate_stock, sources=sources),
        sources,
        ["baskets"],
        output_dir,
        batches,
    )
    return tables.read(orders.ALLOCATIONS)


def stream_scheduled_refreshes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    operations_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Load the feeds, refresh the website every 180 seconds up to `as_of`, and return the newly recorded refreshes."""
    operations = Operations.open(spark, source_dir, operations_dir)
    # Store stock is a snapshot at `as_of`, and the feeds only catch up to that time in the last batch.
    clock_times = iter([None] * (batches - 1) + [as_of])

    def run_stream(stream: Stream) -> None:
        clock_time = next(clock_times)
        refreshes.run_schedule(stream, operations, clock=lambda: clock_time)

    tables = _run_stream_replay(
        run_stream, operations.extracts, FEEDS, output_dir, batches
    )
    return refreshes.get_newly_recorded_refreshes(
        StoredWarehouse(tables, operations.extracts), operations.extracts["sync_runs"]
    )
