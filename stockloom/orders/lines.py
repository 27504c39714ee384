"""The current state of every web order line, merged from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from stockloom.functions.amounts import percentiles
from stockloom.functions.clock import HOUR, micros_between
from stockloom.operators.dedup import first_per_key, filter_to_overlapping_ranges
from stockloom.operators.parallel import run_concurrently
from stockloom.orders.lifecycle import LINE_KEY, has_known_status, status_rank
from stockloom.sources.tables import TableSet

ORDER_LINES = "order_lines"
UNKNOWN_STATUSES = "unknown_status_changes"


def _precedence() -> Column:
    """Return a sort key that puts the most advanced status first, breaking ties by earliest capture time."""
    return struct((-status_rank()).alias("steps_back"), "captured_at")


def get_current_lines(changes: DataFrame) -> DataFrame:
    """Return the highest-precedence record for each line. Late-arriving changes never regress its status."""
    return first_per_key(changes.where(has_known_status()), LINE_KEY, [_precedence()])


def merge_changes(tables: TableSet, changes: DataFrame) -> None:
    """Upsert a change feed batch into the order lines table, writing only new or changed lines. The caller commits.

    The merge is idempotent and accepts batches in any order. Rows with an unknown status are quarantined.
    """
    updates = get_current_lines(changes)
    quarantined = changes.where(~has_known_status()).distinct()
    if ORDER_LINES in tables:
        existing = filter_to_overlapping_ranges(
            tables.read(ORDER_LINES), changes, "web_order_ref"
        )
        existing = existing.select(*LINE_KEY, _precedence().alias("stored"))
        updates = updates.join(existing, LINE_KEY, "left").where(
            isnull("stored") | (_precedence() < col("stored"))
        )
        quarantined = quarantined.join(
            tables.read(UNKNOWN_STATUSES),
            [*LINE_KEY, "status", "captured_at"],
            "left_anti",
        )
    else:
        # Sort by key to enable data skipping when reading only a few orders.
        updates = updates.orderBy(*LINE_KEY)
    run_concurrently(
        tables.spark,
        lambda: tables.upsert(ORDER_LINES, updates.select(changes.columns), LINE_KEY),
        lambda: tables.append(UNKNOWN_STATUSES, quarantined.select(changes.columns)),
    )


def compute_stage_quantiles(lines: DataFrame) -> DataFrame:
    """Compute p50, p90 and p95 dispatch, transit and collection hours per pickup store, using mergeable sketches."""
    ready_at = when(col("status") == "collected", coalesce("arrived_at", "reserved_at"))
    stages = {
        "to_dispatch": micros_between("reserved_at", "dispatched_at"),
        "in_transit": micros_between("dispatched_at", "arrived_at"),
        "to_collect": micros_between(ready_at, "closed_at"),
    }
    durations = lines.select(
        "pickup_store_no",
        *((micros / HOUR).alias(stage) for stage, micros in stages.items())
    )
    return (
        durations.unpivot("pickup_store_no", list(stages), "stage", "hours")
        .where(col("hours") >= 0)
        .groupBy("pickup_store_no", "stage")
        .agg(count("*").alias("line_count"), *percentiles("hours", [50, 90, 95]))
    )
