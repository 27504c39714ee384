"""Distributed stock allocation in strict FIFO order, without a single global queue.

Requests depend on each other only if they share a bag or an item that may run short. The connected components of
these dependencies are contention groups (the `contest` column), which are processed in parallel. A group that fits in
one task is allocated as a single queue in one pass.

Larger groups are solved iteratively, with one queue per item and the queues of hot items split into blocks. All are
processed in parallel, each using the previous iteration's results for the preceding blocks and for the other lines of
its bags. Bags ahead of a group's first change are final, so they are removed and their allocations deducted from
stock. Only bags and queues whose inputs changed are recomputed. Each iteration resolves at least one more bag, so the
result converges to that of serial execution.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    xxhash64,
)

from stockloom.checkout.counter import StockAllocator
from stockloom.checkout.points import build_point_array, build_point_table
from stockloom.functions.amounts import zero_if_null
from stockloom.operators.frames import union_by_name
from stockloom.operators.graph import find_component_roots
from stockloom.operators.joins import (
    FIXED_TABLE_BYTES,
    catalogue_broadcast_limit,
    lookup,
)
from stockloom.operators.ordering import BLOCK_COLUMN, split_into_bounded_blocks
from stockloom.operators.parallel import run_concurrently
from stockloom.settings import get_rows_per_group
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import materialize, scratch_path, temporary_scratch

QUEUE_ORDER = ["created_at", "basket_id"]
STOCK_KEY = ["item_no", "store_no"]

# Allocation output columns and their initial values. See `counter` for the bitmask encoding of point sets.
ALLOCATION_DEFAULTS = {
    "holders": "'0'",
    "pickup": "int(NULL)",
    "source": "int(NULL)",
    "taken_from": "string(NULL)",
    "shelf_left": "bigint(NULL)",
    "holders_changed": "true",
    "taking_changed": "true",
}


def allocate_in_order(
    sources: Extracts, requests: DataFrame, whole_bags: bool
) -> DataFrame:
    """Allocate stock from `sources` to requests, adding the `ALLOCATION_DEFAULTS` columns and selected point codes.

    Each request has the `QUEUE_ORDER` columns, `item_no`, `quantity`, `candidates` (pickup points, nearest first)
    and `insists` (whether the pickup point must be able to supply at least one of the bag's lines). With
    `whole_bags`, a bag's lines share one pickup point and are allocated all-or-nothing.
    """
    spark = sources.spark
    output_path = scratch_path(sources.spark, "served")
    # Encode the candidates as a string so that each iteration handles one value per line instead of one per point.
    requests = requests.withColumn(
        "candidates", array_join(col("candidates").cast("array<string>"), " ")
    )
    unallocated = _with_default_bag_state(requests).selectExpr(
        "*", *(f"{value} AS {name}" for name, value in ALLOCATION_DEFAULTS.items())
    )
    stores = sources["store_codes"].where("source_system = 'ONLINE'").select("store_no")
    with temporary_scratch(spark):
        points = build_point_table(sources).select("point", "store_no", "position.*")
        points, pending = run_concurrently(
            spark, points.collect, lambda: materialize(unallocated)
        )
        allocator = StockAllocator([point[1:] for point in sorted(points)])
        stock = lookup(
            sources["store_stock"],
            stores,
            ["store_no"],
            "left_semi",
            max_bytes=FIXED_TABLE_BYTES,
        )
        stock = stock.where("in_store_quantity > 0").join(
            pending.select("item_no").distinct(), "item_no", "left_semi"
        )
        opening_stock = materialize(
            stock.selectExpr(*STOCK_KEY, "bigint(in_store_quantity) AS units")
        )
        pending = (
            _with_contention_groups(pending, opening_stock)
            if whole_bags
            else pending.withColumn("contest", col("item_no"))
        )
        allocations = materialize(
            _allocate_until_converged(pending, opening_stock, allocator, whole_bags),
            output_path,
        )
    return allocations.withColumn("points", build_point_array(sources)).selectExpr(
        "* EXCEPT (points)",
        "points[pickup].cp_code AS pickup_cp_code",
        "points[pickup].store_no AS pickup_store_no",
        "points[source].cp_code AS source_cp_code",
    )


def _with_contention_groups(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Assign the same `contest` ID to bags connected by items that may run short in at least one store."""
    demand = requests.groupBy("item_no").agg(
        F.sum("quantity").alias("wanted"), F.min("quantity").alias("least")
    )
    scarce_items = (
        stock.join(demand, "item_no")
        .where("least <= units AND units < wanted")
        .select("item_no")
        .distinct()
    )
    bag_hash = xxhash64("basket_id")
    edges = lookup(
        requests, scarce_items, ["item_no"], "left_semi", spread_by=["basket_id"]
    )
    roots = find_component_roots(
        edges.select(bag_hash.alias("a"), xxhash64("item_no").alias("b"))
    )
    with_roots = requests.withColumn("node", bag_hash).join(roots, "node", "left")
    return materialize(
        with_roots.select(*requests.columns, coalesce("root", "node").alias("contest"))
    )


def _allocate_until_converged(
    pending: DataFrame, stock: DataFrame, counter: StockAllocator, whole_bags: bool
) -> DataFrame:
    max_rows = get_rows_per_group(pending.sparkSession)
    columns = pending.columns
    allocate = partial(
        _allocate_queues,
        counter,
        QUEUE_ORDER if whole_bags else [*QUEUE_ORDER, "item_no"],
    )
    finalized = []
    deductions = []
    remaining_stock = stock
    is_split = None
    while True:
        small_groups, pending = _split_by_group_size(pending, max_rows)
        if small_groups is not None:
            opening = lookup(
                small_groups.select("contest", "item_no").distinct(),
                remaining_stock,
                ["item_no"],
                "inner",
            )
            finalized.append(
                allocate(_with_default_bag_state(small_groups), opening, ["contest"])
            )
        if pending is None:
            return union_by_name(finalized).select(columns)

        if is_split is None:
            pending, is_split = _assign_queue_blocks(pending, max_rows)
        with_bag_state = materialize(
            _propagate_bag_changes(pending, counter) if whole_bags else pending,
            compact=True,
        )
        allocations = materialize(
            _reallocate_changed_queues(
                with_bag_state, remaining_stock, allocate, whole_bags, is_split
            ),
            compact=True,
        )
        changed = allocations.where("holders_changed OR taking_changed")
        first_changes = materialize(
            changed.groupBy("contest").agg(F.min(struct(*QUEUE_ORDER)).alias("front"))
        )
        allocations = lookup(
            allocations, first_changes, ["contest"], spread_by=["basket_id"]
        )
        is_final = coalesce(struct(*QUEUE_ORDER) < col("front"), lit(True))
        finalized.append(allocations.where(is_final))
        pending = allocations.where(~is_final).drop("front")
        deductions.append(
            allocations.where(is_final)
            .selectExpr("item_no", "taken_from AS store_no", "quantity AS gone")
            .dropna()
        )
        deductions = [
            materialize(
                union_by_name(deductions)
                .groupBy(*STOCK_KEY)
                .agg(F.sum("gone").alias("gone"))
            )
        ]
        remaining_stock = stock.join(deductions[0], STOCK_KEY, "left").selectExpr(
            *STOCK_KEY, "units - nvl(gone, 0) AS units"
        )


def _split_by_group_size(
    requests: DataFrame, max_rows: int
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split requests into (small, large) by whether their contention group fits in one task.

    If all requests fall on one side, the other is None.
    """
    group_sizes = requests.groupBy("contest").count()
    min_size, max_size = group_sizes.agg(
        zero_if_null(F.min("count")), zero_if_null(F.max("count"))
    ).first()
    if max_size <= max_rows:
        return requests, None
    if min_size > max_rows:
        return None, requests
    large_groups = materialize(group_sizes.where(col("count") > max_rows))
    return tuple(
        lookup(requests, large_groups, ["contest"], how, spread_by=["basket_id"])
        for how in ("anti", "semi")
    )


def _assign_queue_blocks(requests: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Add each request's `block` within its item's queue, and `is_followed` (whether a later block exists).

    Also returns whether any queue was split.
    """
    blocks, is_split = split_into_bounded_blocks(
        requests, ["item_no"], QUEUE_ORDER, max_rows
    )
    blocks = blocks.withColumnRenamed(BLOCK_COLUMN, "block")
    last_blocks = (
        blocks.where("block > 0")
        .groupBy("item_no")
        .agg(F.max("block").alias("last_block"))
    )
    blocks = lookup(blocks, last_blocks, ["item_no"], spread_by=["basket_id"])
    return (
        blocks.selectExpr(
            "* EXCEPT (last_block)", "block < nvl(last_block, 0) AS is_followed"
        ),
        is_split,
    )


def _with_default_bag_state(requests: DataFrame) -> DataFrame:
    """Set the bag state columns to their values for a bag with no lines in other queues."""
    return requests.withColumns(
        {"other_tiers": lit(""), "others_available": lit(True), "is_due": lit(False)}
    )


def _propagate_bag_changes(requests: DataFrame, counter: StockAllocator) -> DataFrame:
    """Propagate changes in a line's `holders` to the other lines of its bag. Unchanged bags are not shuffled."""
    changed_bags = materialize(
        requests.where("holders_changed").select("basket_id").distinct()
    )
    unaffected, affected = (
        requests.join(changed_bags, "basket_id", how) for how in ("anti", "semi")
    )
    updated = _partition_and_sort(affected, ["basket_id"]).mapInArrow(
        partial(counter.inform_lines, QUEUE_ORDER), affected.schema
    )
    return union_by_name([updated, unaffected])


def _reallocate_changed_queues(
    requests: DataFrame,
    stock: DataFrame,
    allocate: partial,
    whole_bags: bool,
    is_split: bool,
) -> DataFrame:
    """Reallocate the queues of items whose inputs changed. Only changes that affect other requests stay flagged."""
    changed_items = materialize(
        requests.where("is_due OR taking_changed").select("item_no").distinct()
    )
    join_changed_items = partial(
        lookup,
        table=changed_items,
        key=["item_no"],
        max_bytes=catalogue_broadcast_limit(requests.sparkSession),
    )
    unaffected, affected = (
        join_changed_items(requests, how=how, spread_by=["basket_id"])
        for how in ("anti", "semi")
    )
    stock = join_changed_items(stock, how="semi")
    opening = stock.withColumn("block", lit(0).cast("long"))
    if is_split:
        opening = union_by_name(
            [opening, _compute_block_opening_stock(affected, stock)]
        )

    allocations = allocate(affected, opening, ["item_no", "block"])
    change_flags = {
        "holders_changed": col("holders_changed") & whole_bags,
        "taking_changed": col("taking_changed") & col("is_followed"),
        "is_due": lit(False),
    }
    return union_by_name(
        [
            allocations.withColumns(change_flags),
            unaffected.withColumns(dict.fromkeys(change_flags, lit(False))),
        ]
    )


def _compute_block_opening_stock(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute opening stock for each block after an item's first, net of the preceding blocks' latest allocations."""
    key = [*STOCK_KEY, "block"]
    split_requests = requests.where("is_followed OR block > 0")
    deductions = (
        split_requests.withColumnRenamed("taken_from", "store_no")
        .groupBy(*key)
        .agg(F.sum("quantity").alias("taken"))
    )
    preceding_blocks = (
        Window.partitionBy(*STOCK_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening = stock.join(
        split_requests.select("item_no", "block").distinct(), "item_no"
    ).join(deductions, key, "left")
    return opening.withColumn(
        "units", col("units") - zero_if_null(F.sum("taken").over(preceding_blocks))
    ).where("block > 0")


def _allocate_queues(
    counter: StockAllocator,
    bag: list[str],
    requests: DataFrame,
    opening: DataFrame,
    queue: list[str],
) -> DataFrame:
    """Allocate each queue once from its opening stock. A task holds only the current queue's stock in memory."""
    stock_map = map_from_entries(collect_list(struct("store_no", "units"))).alias(
        "shelves"
    )
    stock_rows = opening.groupBy(*dict.fromkeys([*queue, "item_no"])).agg(stock_map)
    # Stock rows have null `QUEUE_ORDER` columns, so they sort before their queue's requests.
    queues = _partition_and_sort(union_by_name([requests, stock_rows]), queue)
    return queues.mapInArrow(
        partial(counter.serve_queues, queue, bag), queues.drop("shelves").schema
    )


def _partition_and_sort(df: DataFrame, key: list[str]) -> DataFrame:
    # Set the partition count explicitly, or AQE would coalesce partitions by size, which understates the work here.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key, *QUEUE_ORDER)
