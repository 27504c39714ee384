"""Refresh website stock quantities from the stores' actual shelf totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stockloom.functions.amounts import zero_if_null
from stockloom.operators.frames import single_row_df
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations

QUANTITY_CHANGED_SQL = "before_qty <> after_qty"


def shelf_totals(sources: Extracts) -> DataFrame:
    """Return each item's shelf total, number of stores with stock and largest single-store quantity."""
    return (
        sources["store_stock"]
        .groupBy("item_no")
        .agg(
            F.sum("in_store_quantity").alias("shelf_total"),
            count_if(col("in_store_quantity") > 0).alias("stores_in_stock"),
            F.max("in_store_quantity").alias("largest_shelf"),
        )
    )


def refresh_numbers(
    operations: Operations, as_of: datetime, triggered_by: str = "manual"
) -> DataFrame:
    """Set each web item's quantity to its shelf total, and log and return the before and after values."""
    sources = operations.sources
    [sync_no] = sources["sync_runs"].agg(zero_if_null(F.max("sync_no")) + 1).first()
    run = single_row_df(
        sources.spark,
        {"sync_no": sync_no, "run_at": as_of},
        "sync_no bigint, run_at timestamp",
    )
    lines = (
        sources["web_products"]
        .join(shelf_totals(sources), "item_no", "left")
        .select(
            lit(sync_no).cast("long").alias("sync_no"),
            "item_no",
            col("available_quantity").cast("long").alias("before_qty"),
            zero_if_null("shelf_total").alias("after_qty"),
        )
    )
    run_at = lit(as_of)
    lines = commit_refreshes(
        operations, run, lines, triggered_by, (sync_no, run_at)
    ).withColumn("run_at", run_at)
    return lines.selectExpr(
        "item_no",
        "sync_no",
        "run_at",
        "before_qty",
        "after_qty",
        f"{QUANTITY_CHANGED_SQL} AS changed",
    )


def commit_refreshes(
    operations: Operations,
    runs: DataFrame,
    lines: DataFrame,
    triggered_by: str,
    last_run: tuple[int, Column],
) -> DataFrame:
    """Log refresh runs (`sync_no`, `run_at`) and their lines, and apply the quantities of `last_run` to the website.

    All three tables are committed atomically, so an interrupted job leaves the previous quantities in place. The
    lines are computed only once, when written to the log, and the logged rows are returned.
    """
    web_products, (last_sync_no, last_run_at) = (
        operations.sources["web_products"],
        last_run,
    )
    lines = operations.append("sync_lines", lines)
    updated_products = web_products.join(
        lines.where(col("sync_no") == last_sync_no), "item_no"
    ).withColumns(
        {"available_quantity": col("after_qty"), "last_synced_at": last_run_at}
    )
    change_counts = lines.where(QUANTITY_CHANGED_SQL).groupBy("sync_no").count()
    finished_runs = runs.join(change_counts, "sync_no", "left").withColumns(
        {
            "triggered_by": lit(triggered_by),
            "status": lit("done"),
            "products_changed": zero_if_null("count"),
        }
    )
    run_concurrently(
        runs.sparkSession,
        lambda: operations.append(
            "sync_runs", finished_runs, extra_columns=["products_changed"]
        ),
        lambda: operations.tables.replace(
            "web_products", updated_products.select(web_products.columns)
        ),
    )
    operations.tables.commit()
    return lines
