"""Detect sales and reservations that exceed the shelf stock computed from the warehouse's event history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockloom.operators.joins import lookup
from stockloom.operators.ordering import blocks_for_hot_keys, running
from stockloom.sources.scratch import materialize
from stockloom.warehouse.events import SHELF_KEY
from stockloom.warehouse.state import Warehouse


def overdrawn_events(warehouse: Warehouse) -> DataFrame:
    """Return outflows that leave a negative shelf balance, plus the rest of their receipts, which tills reject in full.

    The running total includes every event. `quality.replay` simulates the effect of rejecting these receipts.
    """
    columns = ["event_id", "source_ref", "event_type", "sale_no", *SHELF_KEY, "units"]
    events = warehouse.narrowed("event_type", "sale_no", "units").numbered_events
    movements = blocks_for_hot_keys(
        events.where(col("quantity_change") != 0), SHELF_KEY, "event_id"
    )
    balances = running(
        movements,
        SHELF_KEY,
        ["event_id"],
        totals={"shelf_after": col("quantity_change")},
    )
    outflows = materialize(
        balances.where(col("quantity_change") < 0).select(*columns, "shelf_after"),
        compact=True,
    )

    is_overdrawn = col("shelf_after") < 0
    rejected_receipts = (
        outflows.where(is_overdrawn)
        .select("sale_no", lit(True).alias("refused"))
        .distinct()
    )
    return (
        lookup(outflows, rejected_receipts, ["sale_no"], spread_by=["event_id"])
        .where(is_overdrawn | col("refused"))
        .select(*columns, "shelf_after", is_overdrawn.alias("overdrawn"))
    )
