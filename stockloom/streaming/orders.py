"""Streaming jobs for web orders: order line state tracking and stock allocation for new baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    element_at,
    get,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from stockloom.checkout.allocation import DECISION_COLUMNS, allocate
from stockloom.operators.dedup import filter_new_records
from stockloom.operators.parallel import run_concurrently
from stockloom.orders.lifecycle import (
    LINE_KEY,
    STATUSES,
    has_known_status,
    is_valid_transition,
    is_local_pickup,
    is_open,
)
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import STOCK_KEY
from stockloom.sources.tables import TableSet
from stockloom.streaming.runner import Stream

ORDER_STATE = "order_state"
ALLOCATIONS = "allocations"
REMAINING_STOCK = "shelves_left"


def compute_line_states(changes: DataFrame) -> DataFrame:
    """Return each order line's status and invalid transition count. Supports streaming and batch DataFrames.

    For each line and status, the state holds only the first capture time and whether that row was a local pickup.
    Transitions are revalidated from this state, so out-of-order and duplicate records do not affect the result.
    """

    def build_step(position: int, status: str) -> Column:
        captured_at = when(col("status") == status, col("captured_at"))
        first_at = F.min(captured_at)
        is_local = min_by(is_local_pickup(), captured_at)
        fields = (
            first_at.alias("at"),
            lit(position).alias("place"),
            lit(status).alias("status"),
            is_local.alias("local"),
        )
        return when(first_at.isNotNull(), struct(*fields))

    def is_invalid_transition(step: Column, index: Column) -> Column:
        return ~is_valid_transition(
            get("as_captured", index - 1)["status"], step["status"], step["local"]
        )

    steps = array_compact(
        array(
            *(build_step(position, status) for position, status in enumerate(STATUSES))
        )
    )
    return (
        changes.where(has_known_status())
        .groupBy(*LINE_KEY)
        .agg(steps.alias("steps"))
        .withColumns(
            {
                "status": element_at("steps", -1)["status"],
                "as_captured": sort_array("steps"),
            }
        )
        .select(
            *LINE_KEY,
            "status",
            is_open().alias("is_open"),
            size("steps").alias("step_count"),
            size(F.filter("as_captured", is_invalid_transition)).alias("illegal_steps"),
            array_max("steps.at").alias("last_step_at"),
        )
    )


def track_order_lines(stream: Stream) -> None:
    """Maintain the state of every order line, upserting the lines that each batch affects."""
    states = compute_line_states(stream.read("reservation_changes"))
    stream.run(
        "orders",
        states,
        lambda tables, lines: tables.upsert(ORDER_STATE, lines, LINE_KEY),
        "update",
    )


def allocate_stock(stream: Stream, sources: Extracts) -> None:
    """Allocate stock to basket lines as they arrive, starting from the stock in `sources`.

    Allocation decisions and remaining stock are committed atomically. Redelivered baskets are skipped.
    """

    def allocate_batch(tables: TableSet, baskets: DataFrame) -> None:
        if ALLOCATIONS in tables:
            baskets = filter_new_records(
                baskets, tables.read(ALLOCATIONS), ["basket_id"]
            )
        else:
            tables.replace(
                REMAINING_STOCK,
                sources["store_stock"].selectExpr(
                    *STOCK_KEY, "bigint(in_store_quantity)"
                ),
            )
        decisions = allocate(
            sources.replacing(baskets=baskets, store_stock=tables.read(REMAINING_STOCK))
        )
        allocated_lines = decisions.withColumnRenamed("taken_from", "store_no").where(
            "store_no IS NOT NULL"
        )
        remaining_stock = allocated_lines.groupBy(*STOCK_KEY).agg(
            F.min("shelf_left").alias("in_store_quantity")
        )
        run_concurrently(
            stream.spark,
            lambda: tables.append(ALLOCATIONS, decisions.select(*DECISION_COLUMNS)),
            lambda: tables.upsert(REMAINING_STOCK, remaining_stock, STOCK_KEY),
        )

    stream.run("allocation", stream.read("baskets"), allocate_batch)
