"""End-to-end data quality checks for a stored warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from stockloom.functions.amounts import zero_if_null, total
from stockloom.operators.frames import merge_by_key, union_by_name
from stockloom.quality.reconciliation import MATCH, reconcile_stock
from stockloom.reports.sales import daily_sales, product_sales
from stockloom.sources.schemas import FEED_KEYS
from stockloom.sources.scratch import materialize
from stockloom.warehouse.events import (
    follows_event_rules,
    is_event_type,
    compute_shelf_balances,
)
from stockloom.warehouse.load import get_latest_outcomes
from stockloom.warehouse.state import StoredWarehouse
from stockloom.warehouse.validation import has_status
from stockloom.website.accuracy import compare_website_stock

# Number of references packed into one bitmap. They differ only in the last two digits of their document number.
REFS_PER_BITMAP = 50


def _evaluate_check(
    name: str, df: DataFrame, condition: Column, already_passed: Column | int = 0
) -> DataFrame:
    counts = df.select(
        count("*").alias("checked"), (count("*") - count_if(condition)).alias("failed")
    )
    return counts.select(
        lit(name).alias("check_name"),
        (col("checked") + already_passed).alias("checked"),
        "failed",
        when(col("failed") == 0, "PASS").otherwise("FAIL").alias("verdict"),
    )


def _to_bitmap_positions(references: DataFrame) -> DataFrame:
    """Losslessly encode each `source_ref` as a bitmap key (`stem`, `part`) and a `bit` within that bitmap."""
    prefix = regexp_extract("source_ref", "(?s)^(.*?[0-9])[0-9]{2} ", 1)
    parsed = references.select("source_ref", length(prefix).alias("place"))
    return parsed.withColumn(
        "ending", expr("if(place > 0, int(substr(source_ref, place + 1, 2)), 0)")
    ).selectExpr(
        "source_ref",
        "if(place > 0, overlay(source_ref, '', place + 1, 2), nvl(source_ref, '')) AS stem",
        f"nvl(place * 100L + ending div {REFS_PER_BITMAP}, -1) AS part",
        f"shiftleft(1L, ending % {REFS_PER_BITMAP}) AS bit",
    )


def check_loaded_once(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Check that each staged `source_ref` has exactly one outcome and that there are no orphaned outcomes.

    Adjacent references are packed into bitmaps to reduce the shuffle. If both sides set the same bits exactly once,
    the whole group passes. The remaining references are compared row by row.
    """
    key, records, outcomes = (
        ["stem", "part"],
        _to_bitmap_positions(records),
        _to_bitmap_positions(outcomes),
    )
    bits = union_by_name(
        [
            records.selectExpr(*key, "bit AS staged"),
            outcomes.selectExpr(*key, "bit AS judged"),
        ]
    )
    all_pass = """part >= 0 AND bit_or(staged) <=> bit_or(judged)
        AND count(staged) = count(judged) AND count(staged) = bit_count(bit_or(staged))"""
    groups = bits.groupBy(*key).agg(
        expr(all_pass).alias("all_pass"), count("staged").alias("records")
    )
    recheck_keys = (when(~col("all_pass"), col(name)).alias(name) for name in key)
    summary = materialize(
        groups.groupBy("all_pass", *recheck_keys).agg(F.sum("records").alias("records"))
    )

    records, outcomes = (
        df.join(summary.where("NOT all_pass"), key, "left_semi")
        for df in (records, outcomes)
    )
    compared = records.withColumn("staged", lit(1)).join(
        outcomes.groupBy("source_ref").count(), "source_ref", "full"
    )
    passed_count = summary.where("all_pass").agg(total("records")).scalar()
    return _evaluate_check(
        "loaded_once",
        compared,
        zero_if_null("count") == zero_if_null("staged"),
        passed_count,
    )


def run_checks(warehouse: StoredWarehouse) -> DataFrame:
    """Return one PASS or FAIL row per check. The first four validate the load; the last three depend on the data."""
    events = warehouse.events
    outcomes = get_latest_outcomes(warehouse.tables)
    records = union_by_name(
        warehouse.staged(feed).select("source_ref") for feed in FEED_KEYS
    )

    converted = struct("units", "event_ts")
    staged = warehouse.staged("delivery_dockets").select(
        "source_ref", converted.alias("as_staged")
    )
    deliveries = events.where(is_event_type("supplier_delivery")).join(
        staged.hint("merge"), "source_ref", "left"
    )

    sales = merge_by_key(
        daily_sales(warehouse).agg(total("units_sold").alias("by_category")),
        product_sales(warehouse).agg(total("units_sold").alias("by_product")),
    )
    return union_by_name(
        [
            _evaluate_check("sign_rules", events, follows_event_rules()),
            check_loaded_once(records, outcomes),
            _evaluate_check(
                "delivery_conversion", deliveries, converted == col("as_staged")
            ),
            _evaluate_check(
                "sales_totals", sales, col("by_category") == col("by_product")
            ),
            _evaluate_check("no_rejects", outcomes, ~has_status("rejected")),
            _evaluate_check(
                "stock_reconciles",
                reconcile_stock(warehouse, compute_shelf_balances(events)),
                col("status") == MATCH,
            ),
            _evaluate_check(
                "website_matches",
                compare_website_stock(warehouse),
                col("overstated_by") == 0,
            ),
        ]
    )
