"""Order jobs and reports exposed as named queries over a directory of extracts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.orders import actions, board, lifecycle, lines
from stockloom.settings import COLLECTION_DAYS, EXTRACT_TIME
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.tables import TableSet
from stockloom.warehouse.state import from_extracts


def _read_reservation_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return Extracts(spark, source_dir)["reservation_changes"]


def merge_reservations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_from: datetime = datetime(2026, 4, 24, tzinfo=UTC),
) -> DataFrame:
    """Merge changes into the order lines table in two batches: those captured before `batch_from`, then the rest."""
    tables = TableSet.open(spark, output_dir)
    changes = _read_reservation_changes(spark, source_dir)
    is_before_cutoff = col("captured_at") < batch_from
    for batch in (changes.where(is_before_cutoff), changes.where(~is_before_cutoff)):
        lines.merge_changes(tables, batch)
        tables.commit()
    non_key_cols = [name for name in changes.columns if name not in lifecycle.LINE_KEY]
    return tables.read(lines.ORDER_LINES).select(*lifecycle.LINE_KEY, *non_key_cols)


def status_step_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order line status transitions that violate the lifecycle rules."""
    return lifecycle.find_transition_violations(
        _read_reservation_changes(spark, source_dir)
    )


def order_stage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return percentiles of order line dispatch, transit and collection times per pickup store."""
    return lines.compute_stage_quantiles(
        lines.get_current_lines(_read_reservation_changes(spark, source_dir))
    )


def order_readiness(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report which open orders in the store system are ready for collection and which are due for cancellation."""
    return actions.order_readiness(
        lines.get_current_lines(_read_reservation_changes(spark, source_dir)), as_of
    )


def cancel_overdue_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    days: int = COLLECTION_DAYS,
) -> DataFrame:
    """Cancel orders that were not collected in time and restock their items."""
    return actions.cancel_overdue(
        Operations.open(spark, source_dir, output_dir), as_of, days
    )


def advance_open_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    orders: Sequence[str] | None = None,
) -> DataFrame:
    """Advance open lines to their next valid status: dispatch or receive transfers and mark ready orders collected."""
    return actions.advance_orders(
        Operations.open(spark, source_dir, output_dir), as_of, orders
    )


def open_order_lines(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the open order lines with their status and order-level ready and overdue flags."""
    return board.open_lines(from_extracts(spark, source_dir), as_of)


def order_board(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the open order lines enriched with product names, store names and waiting time."""
    return board.order_board(from_extracts(spark, source_dir), as_of)


def order_urgency(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Rank each store's open orders by urgency."""
    return board.order_queue(from_extracts(spark, source_dir), as_of)


def store_workload(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count each store's web order lines to dispatch, inbound lines, and ready and overdue orders."""
    return board.store_workload(from_extracts(spark, source_dir), as_of)


def cancel_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Cancel the requested orders and restock each line at its current store. Reject orders with lines in transit."""
    operations = Operations.open(spark, source_dir, output_dir)
    return actions.handle_cancellations(
        operations, operations.extracts["cancellation_requests"], as_of
    )
