"""First-come, first-served checkout of all open bags. Whole bags compete for stock, and nothing is oversold."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from stockloom.checkout.bags import get_open_bag_lines
from stockloom.checkout.options import item_result
from stockloom.checkout.points import sort_by_distance, with_candidates
from stockloom.checkout.queues import QUEUE_ORDER, allocate_in_order
from stockloom.functions.amounts import zero_if_null
from stockloom.operators.dedup import first_per_key
from stockloom.operators.frames import union_by_name
from stockloom.operators.joins import lookup
from stockloom.operators.ordering import number_rows
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.scratch import materialize

RESULT_COLUMNS = (
    "basket_id",
    "item_no",
    "quantity",
    "pickup_cp_code",
    "source_cp_code",
    "item_result",
    "outcome",
)


def decide_serial_checkouts(
    sources: Extracts, choices: DataFrame | None = None
) -> DataFrame:
    """Compute the outcome of each open bag line as if checkouts ran strictly serially.

    If `choices` (`basket_id`, `chosen_cp_code`, `chosen_at`) is given, only those bags check out, in `chosen_at` order.
    A bag is `refused` if its chosen point can supply none of its lines when it is processed. A bag with a null
    `chosen_cp_code` falls back to the best point.
    """
    lines = get_open_bag_lines(sources["baskets"])
    if choices is None:
        lines = lines.withColumn("chosen_cp_code", lit(None).cast("string"))
    else:
        lines = lines.join(choices, "basket_id").withColumn(
            "created_at", col("chosen_at")
        )
    has_choice = isnotnull("chosen_cp_code")
    sorted_points = sort_by_distance(col("points"), col("customer"))
    candidates = F.filter(
        sorted_points,
        lambda site: ~has_choice | (site["cp_code"] == col("chosen_cp_code")),
    )["point"]
    lines = with_candidates(lines, sources, candidates, "customer", "chosen_cp_code")
    requests = lines.select(
        *QUEUE_ORDER, "item_no", "quantity", "candidates", has_choice.alias("insists")
    )
    outcome = when(col("insists") & isnull("pickup"), "refused").when(
        isnull("taken_from"), "blocked"
    )
    allocations = allocate_in_order(sources, requests, whole_bags=True)
    return allocations.select(
        "*", item_result(), outcome.otherwise("paid").alias("outcome")
    )


def check_out(operations: Operations, as_of: datetime) -> DataFrame:
    """Check out open bags in order, commit the resulting changes, and return the result for each line.

    An attempt is logged for every bag. A paid bag is closed and becomes an order with held reservations; its units
    move from in-store to reserved stock and are deducted from the website's available quantities. A blocked bag
    stays open and causes no other changes.
    """
    return _apply_decisions(
        operations, decide_serial_checkouts(operations.sources), as_of
    )


def check_out_with_choices(
    operations: Operations, choices: DataFrame, as_of: datetime
) -> DataFrame:
    """Like `check_out`, but for the bags in `choices` (`basket_id`, `cp_code`, `chosen_at`), using their latest choice.

    A bag that is not open, is empty, or whose chosen point is not offered yields one row with the reason in `refusal`.
    No attempt is logged for it.
    """
    sources = operations.sources
    latest_choices = first_per_key(choices, ["basket_id"], [desc("chosen_at")])
    latest_choices = materialize(
        latest_choices.selectExpr("basket_id", "cp_code AS chosen_cp_code", "chosen_at")
    )
    decisions = decide_serial_checkouts(sources, latest_choices)
    results = _apply_decisions(
        operations, decisions.where("outcome <> 'refused'"), as_of
    )

    not_offered = (
        decisions.where("outcome = 'refused'")
        .selectExpr("basket_id", "'not_offered' AS refusal")
        .distinct()
    )
    bags = latest_choices.join(
        sources["baskets"].select("basket_id", "status"), "basket_id", "left"
    )
    no_lines_reason = when(col("status") == "open", "empty_bag").otherwise("not_open")
    return bags.join(union_by_name([results, not_offered]), "basket_id", "left").select(
        *RESULT_COLUMNS[:3],
        "chosen_cp_code",
        *RESULT_COLUMNS[3:-1],
        coalesce("outcome", lit("refused")).alias("outcome"),
        when(isnull("item_no"), coalesce("refusal", no_lines_reason)).alias("refusal"),
    )


def _apply_decisions(
    operations: Operations, decisions: DataFrame, as_of: datetime
) -> DataFrame:
    sources = operations.sources
    decisions = decisions.selectExpr(
        *RESULT_COLUMNS, "created_at", "taken_from AS store_no", "pickup_store_no"
    )
    lines = _with_document_numbers(decisions, sources)
    paid_lines = lines.where("outcome = 'paid'")
    now = lit(as_of)

    web_stock = sources["web_products"].selectExpr(
        "item_no", "int(available_quantity) AS website_qty_shown"
    )
    attempts = lookup(lines, web_stock, ["item_no"], spread_by=["basket_id"])
    attempts = attempts.withColumns({"attempted_at": now, "captured_at": now})
    reservations = paid_lines.withColumns(
        {"web_order_ref": col("order_no").cast("string"), "status": lit("held")}
        | {
            "reserved_at": now,
            "captured_at": now,
            "cancel_reason": lit(None).cast("string"),
        }
        | dict.fromkeys(
            ["dispatched_at", "arrived_at", "closed_at"], lit(None).cast("timestamp")
        )
    )
    movements = paid_lines.selectExpr(
        "store_no",
        "item_no",
        "-quantity AS quantity_change",
        "quantity AS reserved_change",
    )
    closed_bags = sources["baskets"].join(paid_lines, "basket_id", "left_semi")
    closed_bags = closed_bags.withColumns(
        {"status": lit("checked_out"), "checked_out_at": now}
    )
    sold_products = sources["web_products"].join(
        paid_lines.groupBy("item_no").agg(F.sum("quantity").alias("sold")), "item_no"
    )
    product_updates = sold_products.withColumn(
        "available_quantity", expr("greatest(available_quantity - sold, 0)")
    )

    run_concurrently(
        sources.spark,
        lambda: operations.append("checkout_items", attempts),
        lambda: operations.append("reservation_changes", reservations),
        lambda: operations.move_stock(movements, as_of),
        lambda: operations.upsert("baskets", closed_bags, ["basket_id"]),
        lambda: operations.upsert("web_products", product_updates, ["item_no"]),
    )
    operations.tables.commit()
    return lines.select(*RESULT_COLUMNS)


def _with_document_numbers(decisions: DataFrame, sources: Extracts) -> DataFrame:
    """Assign attempt, order and reservation numbers in queue order, above all existing ones. Gaps are allowed."""

    def get_max_number(table: str, column: str) -> Column:
        return (
            sources[table]
            .agg(zero_if_null(F.max(col(column).try_cast("long"))))
            .scalar()
        )

    bag_first_row = F.min("place").over(Window.partitionBy("basket_id"))
    max_order_no = greatest(
        get_max_number("checkout_items", "order_no"),
        get_max_number("reservation_changes", "web_order_ref"),
    )
    return number_rows(decisions, [*QUEUE_ORDER, "item_no"], "place").withColumns(
        {
            "attempt_no": get_max_number("checkout_items", "attempt_no")
            + bag_first_row,
            "order_no": when(col("outcome") == "paid", max_order_no + bag_first_row),
            "reservation_no": get_max_number("reservation_changes", "reservation_no")
            + col("place"),
            "web_line_no": (col("place") - bag_first_row + 1).cast("int"),
        }
    )
