"""Define the web order line lifecycle and validate status transitions in the change feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from stockloom.functions.text import translate_code
from stockloom.operators.dedup import first_per_key

LINE_KEY = ["web_order_ref", "web_line_no"]

# Statuses in lifecycle order, each mapped to the column that records when the line reached it.
STATUS_TIMESTAMP_COLUMNS = {
    "held": "reserved_at",
    "in_transit": "dispatched_at",
    "arrived": "arrived_at",
    "collected": "closed_at",
    "cancelled": "closed_at",
}
STATUSES = tuple(STATUS_TIMESTAMP_COLUMNS)
OPEN_STATUSES = ("held", "in_transit", "arrived")


def has_known_status() -> Column:
    """Return whether the status exactly matches a lifecycle status."""
    return col("status").isin(*STATUSES)


def is_open() -> Column:
    """Return whether the line has an open status: held, in transit or arrived."""
    return col("status").isin(*OPEN_STATUSES)


def status_rank() -> Column:
    """Return the zero-based rank of the status in the lifecycle."""
    return translate_code(
        "status", {status: rank for rank, status in enumerate(STATUSES)}
    )


def is_local_pickup() -> Column:
    """Return whether the source store is the pickup store. Anything else, including a null store, is a transfer."""
    return coalesce(col("store_no") == col("pickup_store_no"), lit(False))


def is_valid_transition(
    previous_status: Column, status: Column, is_local: Column
) -> Column:
    """Return whether a line may transition from `previous_status` (null for a new line) to `status`."""
    status_after_hold = when(is_local, "collected").otherwise("in_transit")
    return (
        when(previous_status.isNull(), status == "held")
        .when(
            previous_status == "held",
            (status == status_after_hold) | (status == "cancelled"),
        )
        .when(previous_status == "in_transit", status == "arrived")
        .when(previous_status == "arrived", status.isin("collected", "cancelled"))
        .otherwise(False)
    )


def find_transition_violations(changes: DataFrame) -> DataFrame:
    """Return one row per transition and violated rule. After deduplication, a line has at most five transitions."""
    transitions = first_per_key(
        changes.where(has_known_status()), [*LINE_KEY, "status"], ["captured_at"]
    )
    line_window = Window.partitionBy(*LINE_KEY).orderBy("captured_at", status_rank())
    status = col("status")
    rules = {
        "illegal_step": is_valid_transition(
            col("previous_status"), status, is_local_pickup()
        ),
        "closed_at": isnull("closed_at") == is_open(),
        "cancel_reason": isnotnull("cancel_reason") == (status == "cancelled"),
    }
    violations = array_compact(
        array(*(when(~is_valid, name) for name, is_valid in rules.items()))
    )
    return transitions.withColumn(
        "previous_status", lag("status").over(line_window)
    ).select(
        *LINE_KEY,
        "status",
        explode(violations).alias("violation"),
        "previous_status",
        "captured_at"
    )
