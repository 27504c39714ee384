"""Refresh the website's stock quantities at a fixed interval from the streaming change feeds.

Refreshes are aligned to multiples of the interval, and each event is assigned to the first one after its capture time.
Using capture time rather than processing time makes the log independent of batch boundaries and delays.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    max_by,
    timestamp_seconds,
    unix_seconds,
)

from stockloom.functions.amounts import zero_if_null
from stockloom.functions.clock import SECOND, floor_to_interval
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.streaming.events import extract_new_events
from stockloom.streaming.runner import Stream

WEBSITE_QUANTITIES = "website_numbers"
FINALIZED_REFRESHES = "closed_refreshes"
LATEST_REFRESH = "latest_refresh"

# Marker key for the time of the latest refresh, in epoch seconds.
LATEST_REFRESH_AT = "latest_refresh_at"


def run_refreshes(stream: Stream, master_data: Extracts) -> None:
    """Refresh the website's stock quantities at the stream's interval, logging each change."""
    stream.run_on_feeds(
        "website",
        master_data.reread,
        partial(_process_refresh_batch, interval_seconds=stream.interval_seconds),
    )


def refresh_log(tables: TableSet) -> DataFrame:
    """Return each web product's quantity before and after every refresh for which it had events."""
    return tables.read(FINALIZED_REFRESHES).unionByName(tables.read(LATEST_REFRESH))


def _process_refresh_batch(
    tables: TableSet, sources: Extracts, interval_seconds: int
) -> None:
    """Compute all refreshes covered by a micro-batch.

    The latest refresh may still receive events from the next batch, so its rows are stored separately and reaggregated
    with them. A late event whose own refresh is already finalized counts toward the latest one.
    """
    due_seconds = (
        unix_seconds(floor_to_interval("captured_at", interval_seconds * SECOND))
        + interval_seconds
    )
    refresh_at = timestamp_seconds(
        greatest(due_seconds, lit(tables.marks.get(LATEST_REFRESH_AT)))
    ).alias("refresh_at")
    events, accepted_products = extract_new_events(tables, sources)
    changes = events.select(
        refresh_at,
        "product_code",
        lit(0).alias("open_count"),
        lit(0).alias("open_change"),
        lit(1).alias("new_count"),
        col("quantity_change").alias("new_change"),
    )
    web_products = sources["web_products"].selectExpr("item_no AS product_code")
    web_products = web_products.join(
        accepted_products.withColumn("is_accepted", lit(True)), "product_code", "left"
    )
    if LATEST_REFRESH in tables:
        open_refresh_exprs = (
            "refresh_at",
            "product_code",
            "event_count",
            "after_qty - previous_qty",
            "0",
            "0",
        )
        changes = changes.union(
            tables.read(LATEST_REFRESH).selectExpr(*open_refresh_exprs)
        )
        web_products = web_products.join(
            tables.read(WEBSITE_QUANTITIES), "product_code", "left"
        )
    else:
        web_products = web_products.withColumn("available_quantity", lit(0))

    # After aggregation, each product has at most one row per interval in the batch, regardless of its event count.
    running_window = (
        Window.partitionBy("product_code")
        .orderBy("refresh_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    log_df = materialize(
        changes.groupBy("refresh_at", "product_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("open_count", "open_change", "new_count", "new_change")
            )
        )
        .join(web_products, "product_code")
        .where("is_accepted OR open_count > 0")
        .withColumns(
            {
                name: expr(f"if(is_accepted, {name}, 0)")
                for name in ("new_count", "new_change")
            }
        )
        .withColumn("change", col("open_change") + col("new_change"))
        .withColumn(
            "after_qty",
            zero_if_null("available_quantity")
            + F.sum("new_change").over(running_window),
        )
        .selectExpr(
            "refresh_at",
            "product_code",
            "open_count + new_count AS event_count",
            "after_qty - change AS previous_qty",
            "after_qty",
            "change <> 0 AS changed",
        )
    )
    [latest_refresh_seconds] = log_df.agg(F.max(unix_seconds("refresh_at"))).first()
    tables.marks[LATEST_REFRESH_AT] = latest_refresh_seconds
    is_latest = unix_seconds("refresh_at") == latest_refresh_seconds
    quantities = log_df.groupBy("product_code").agg(
        max_by("after_qty", "refresh_at").alias("available_quantity"),
        F.max("refresh_at").alias("last_synced_at"),
    )
    run_concurrently(
        tables.spark,
        lambda: tables.append(FINALIZED_REFRESHES, log_df.where(~is_latest)),
        lambda: tables.replace(LATEST_REFRESH, log_df.where(is_latest)),
        lambda: tables.upsert(WEBSITE_QUANTITIES, quantities, ["product_code"]),
    )
