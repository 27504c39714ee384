"""Replay the event history, simulating tills that reject an entire receipt if any line has insufficient stock.

A receipt's outcome depends on all earlier receipts in its store, but no single task has to scan a store's history.
Rejections can only increase the remaining stock, so a receipt that has enough stock even when all others are
accepted always passes. A running total identifies those receipts. Of the rest, only lines on shelves that go into
deficit at some point can cause a rejection, and only these candidates are replayed sequentially.
"""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    last,
    least,
    lit,
)

from stockloom.functions.amounts import zero_if_null, total
from stockloom.operators.frames import union_by_name
from stockloom.operators.joins import lookup
from stockloom.operators.ordering import (
    BLOCK_COLUMN,
    blocks_for_hot_keys,
    split_into_bounded_blocks,
    running,
)
from stockloom.settings import get_rows_per_group
from stockloom.sources.scratch import materialize
from stockloom.warehouse.events import SHELF_KEY, is_event_type

RECEIPT_KEY = ["store_code", "sale_no"]
SHELF_BLOCK_KEY = [*SHELF_KEY, BLOCK_COLUMN]
REPLAY_ORDER_COLUMN = "first_event_id"

# Blocks are larger here than elsewhere because splitting a store adds replay iterations and candidate rows are small.
GROUPS_PER_BLOCK = 5


def find_rejected_receipts(events: DataFrame) -> DataFrame:
    """Return the receipts rejected by a sequential replay of the numbered events, processing each at its first event."""
    lines = _build_receipt_lines(events)
    deficit_lines = lines.where("deficit > 0")
    candidates = lines.selectExpr(
        *SHELF_KEY,
        REPLAY_ORDER_COLUMN,
        "units",
        "deficit",
        "0L AS spared_before",
        "false AS short_elsewhere",
    )
    for key in (SHELF_KEY, [REPLAY_ORDER_COLUMN]):
        candidates = lookup(
            candidates, deficit_lines.select(*key).distinct(), key, "left_semi"
        )

    max_rows = GROUPS_PER_BLOCK * get_rows_per_group(events.sparkSession)
    blocks, is_split = split_into_bounded_blocks(
        candidates, ["store_code"], [REPLAY_ORDER_COLUMN, "product_code"], max_rows
    )
    replayed = _replay_until_converged(blocks) if is_split else _replay_blocks(blocks)
    rejections = (
        replayed.where("short")
        .groupBy(REPLAY_ORDER_COLUMN)
        .agg(count("*").alias("short_products"))
    )
    return (
        lookup(lines, rejections, [REPLAY_ORDER_COLUMN], "inner")
        .groupBy(*RECEIPT_KEY, REPLAY_ORDER_COLUMN)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            F.max("short_products").alias("short_products"),
        )
    )


def _build_receipt_lines(events: DataFrame) -> DataFrame:
    """Build one row per receipt and product, with its `deficit`: the shortfall if no earlier receipt is rejected."""
    sales = events.where(is_event_type("store_sale"))
    receipts = sales.groupBy(*RECEIPT_KEY).agg(
        F.min("event_id").alias(REPLAY_ORDER_COLUMN)
    )
    lines = (
        lookup(sales, receipts, RECEIPT_KEY, spread_by=["event_id"])
        .groupBy(*RECEIPT_KEY, REPLAY_ORDER_COLUMN, "product_code")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity_change").alias("quantity_change"),
        )
    )
    other_events = events.where(
        ~is_event_type("store_sale") & (col("quantity_change") != 0)
    )
    movements = union_by_name(
        [
            materialize(lines),
            other_events.select(
                *SHELF_KEY,
                col("event_id").alias(REPLAY_ORDER_COLUMN),
                "quantity_change",
            ),
        ]
    )
    balances = running(
        blocks_for_hot_keys(movements, SHELF_KEY, REPLAY_ORDER_COLUMN),
        SHELF_KEY,
        [REPLAY_ORDER_COLUMN],
        totals={"shelf": col("quantity_change")},
    )
    return materialize(
        balances.where("sale_no IS NOT NULL").selectExpr(
            *RECEIPT_KEY,
            REPLAY_ORDER_COLUMN,
            "product_code",
            "line_count",
            "-quantity_change AS units",
            "-shelf AS deficit",
        )
    )


def _replay_blocks(lines: DataFrame) -> DataFrame:
    """Replay each block's receipts in order and flag lines with insufficient stock as `short`.

    Two columns carry state from other blocks: the units that rejections there left on the shelf (`spared_before`),
    and whether a receipt that spans blocks is rejected in another one (`short_elsewhere`).
    """

    def replay_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(REPLAY_ORDER_COLUMN)
        rejected_units, short_flags = defaultdict(int), []
        rows = zip(
            block[REPLAY_ORDER_COLUMN],
            block.product_code,
            block.units,
            block.deficit - block.spared_before,
            strict=True,
        )
        rejected_elsewhere = set(block[REPLAY_ORDER_COLUMN][block.short_elsewhere])
        for first_event_id, receipt in groupby(rows, key=itemgetter(0)):
            receipt = list(receipt)
            is_short = [
                deficit > rejected_units[product] for _, product, _, deficit in receipt
            ]
            if any(is_short) or first_event_id in rejected_elsewhere:
                for _, product, units, _ in receipt:
                    rejected_units[product] += units
            short_flags += is_short
        return block.assign(short=short_flags)

    output_schema = lines.withColumn("short", lit(False)).schema
    return lines.groupBy("store_code", BLOCK_COLUMN).applyInPandas(
        replay_block, output_schema
    )


def _replay_until_converged(lines: DataFrame) -> DataFrame:
    """Replay all blocks in parallel, iterating until the state is consistent across each store's blocks.

    Each iteration corrects the earliest wrong outcome, so the loop converges to the sequential result. The initial
    estimate assumes that rejections left just enough stock on each shelf to cover its largest deficit so far.
    """
    demand = lines.groupBy(*SHELF_BLOCK_KEY).agg(
        F.max("deficit").alias("deficit"), F.sum("units").alias("units")
    )
    max_deficit, prior_demand = (
        zero_if_null(agg.over(_preceding_blocks_window()))
        for agg in (F.max("deficit"), F.sum("units"))
    )
    estimate = demand.select(
        *SHELF_BLOCK_KEY,
        least(greatest(max_deficit, lit(0)), prior_demand).alias("spared_before"),
    )
    lines = materialize(
        _replay_blocks(lines.drop("spared_before").join(estimate, SHELF_BLOCK_KEY))
    )

    converged = []
    while True:
        lines = materialize(_propagate_block_state(lines))
        changed_stores = [
            row.store_code
            for row in lines.where("is_news").select("store_code").distinct().collect()
        ]
        converged.append(lines.where(~col("store_code").isin(changed_stores)))
        if not changed_stores:
            return union_by_name(converged)
        lines = materialize(
            _replay_blocks(lines.where(col("store_code").isin(changed_stores)))
        )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy(*SHELF_KEY)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _propagate_block_state(lines: DataFrame) -> DataFrame:
    """Update each line's cross-block state and set `is_news` where it changed.

    A block that sells out a shelf ends with no stock regardless of its starting estimate. Later blocks therefore
    continue from that block's own value, so a single estimation error is not corrected again in every later block.
    """
    short_blocks = (
        lines.where("short")
        .groupBy(REPLAY_ORDER_COLUMN)
        .agg(F.min(BLOCK_COLUMN).alias("first"), F.max(BLOCK_COLUMN).alias("last"))
    )
    annotated = lookup(
        lines, short_blocks, [REPLAY_ORDER_COLUMN], spread_by=["product_code"]
    )
    blocks = annotated.groupBy(*SHELF_BLOCK_KEY).agg(
        F.max("spared_before").alias("assumed"),
        total("units", where=isnotnull("first")).alias("spared"),
        expr(
            f"min({REPLAY_ORDER_COLUMN}) FILTER (WHERE first IS NULL) < max({REPLAY_ORDER_COLUMN}) FILTER (WHERE short)"
        ).alias("sold_out"),
    )
    blocks = blocks.withColumn(
        "summed", zero_if_null(F.sum("spared").over(_preceding_blocks_window()))
    )
    adjustment = zero_if_null(
        last(expr("if(sold_out, assumed - summed, NULL)"), True).over(
            _preceding_blocks_window()
        )
    )
    updated_state = blocks.select(
        *SHELF_BLOCK_KEY, (col("summed") + adjustment).alias("spared_now")
    )

    short_elsewhere = expr(
        f"coalesce(first <> {BLOCK_COLUMN} OR last <> {BLOCK_COLUMN}, false)"
    )
    has_changed = (col("spared_now") != col("spared_before")) | (
        short_elsewhere != col("short_elsewhere")
    )
    return (
        annotated.join(updated_state, SHELF_BLOCK_KEY)
        .withColumns(
            {
                "is_news": has_changed,
                "spared_before": col("spared_now"),
                "short_elsewhere": short_elsewhere,
            }
        )
        .drop("first", "last", "spared_now")
    )
