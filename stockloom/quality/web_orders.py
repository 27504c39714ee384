"""Reconcile paid web orders against store reservations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit

from stockloom.functions.text import first_match
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.operators.ordering import number_rows_per_key
from stockloom.orders.lifecycle import LINE_KEY
from stockloom.orders.lines import get_current_lines
from stockloom.sources.extracts import Extracts
from stockloom.warehouse.staging import first_copies

# Columns to compare, in priority order, mapped to the finding reported on a mismatch.
COMPARED_COLUMNS = {
    "item_no": "item_differs",
    "quantity": "quantity_differs",
    "store_no": "source_differs",
    "pickup_store_no": "pickup_differs",
}


def get_paid_lines(sources: Extracts) -> DataFrame:
    """Return paid web order lines, numbered by item within each order, with store codes mapped to the store system's."""
    paid = first_copies(sources, "checkout_items").where(
        "outcome = 'paid' AND order_no IS NOT NULL"
    )
    paid = paid.select(
        "order_no",
        "item_no",
        "attempt_no",
        "basket_id",
        "quantity",
        "source_cp_code",
        "pickup_cp_code",
    )
    lines = number_rows_per_key(paid, ["order_no"], ["item_no", "attempt_no"], "place")
    store_mapping = (
        sources["store_codes"]
        .where("source_system = 'ONLINE'")
        .select("source_code", "store_no")
    )
    for code_col, store_col in (
        ("source_cp_code", "store_no"),
        ("pickup_cp_code", "pickup_store_no"),
    ):
        lines = lookup(
            lines,
            store_mapping.toDF(code_col, store_col),
            [code_col],
            max_bytes=FIXED_TABLE_BYTES,
        )
    return lines.selectExpr(
        "string(order_no) AS web_order_ref",
        "int(place) AS web_line_no",
        "basket_id",
        *COMPARED_COLUMNS,
    )


def reconcile_orders(sources: Extracts) -> DataFrame:
    """Compare paid and reserved order lines and report the first discrepancy for each. Nulls count as mismatches."""

    def prefix_columns(lines: DataFrame, prefix: str, extra_column: str) -> DataFrame:
        prefixed = (f"{column} AS {prefix}_{column}" for column in COMPARED_COLUMNS)
        return lines.selectExpr(
            *LINE_KEY, extra_column, *prefixed, f"true AS is_{prefix}"
        )

    paid = prefix_columns(get_paid_lines(sources), "paid", "basket_id")
    reserved = prefix_columns(
        get_current_lines(sources["reservation_changes"]), "held", "status"
    )
    rules = [(isnull("is_held"), "not_held"), (isnull("is_paid"), "not_paid")]
    rules += [
        (expr(f"(paid_{column} = held_{column}) IS NOT TRUE"), label)
        for column, label in COMPARED_COLUMNS.items()
    ]
    finding = coalesce(first_match(rules), lit("match"))
    return (
        paid.join(reserved, list(LINE_KEY), "full")
        .withColumn("finding", finding)
        .drop("is_paid", "is_held")
    )
