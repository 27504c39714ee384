"""Publish reports as Parquet tables or CSV files."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stockloom.functions.amounts import zero_if_null
from stockloom.functions.clock import format_business_time
from stockloom.operators.frames import union_by_name
from stockloom.operators.parallel import run_concurrently
from stockloom.orders.board import open_lines
from stockloom.quality.reconciliation import reconcile_stock
from stockloom.reports import blocked, sales, stock
from stockloom.sources.landing import CSV_DIALECT, csv_read_options
from stockloom.sources.publication import Publication
from stockloom.sources.scratch import temporary_scratch
from stockloom.warehouse.state import Warehouse
from stockloom.website import accuracy, history

REPORTS = "reports"
MANIFEST = "manifest"
STOCK_CSV = "stock_csv"

PUBLISHED_REPORTS: dict[str, Callable[[Warehouse, datetime], DataFrame]] = {
    "stock_by_store": lambda warehouse, _: stock.stock_by_store(warehouse),
    "website_vs_actual": lambda warehouse, _: accuracy.ranked_gaps(warehouse),
    "website_staleness": accuracy.staleness,
    "last_refresh_changes": lambda warehouse, _: history.changed_numbers(warehouse),
    "refresh_history": lambda warehouse, _: history.refresh_history(warehouse),
    "blocked_checkouts": lambda warehouse, _: blocked.blocked_checkouts(warehouse),
    "daily_sales": lambda warehouse, _: sales.daily_sales(warehouse),
    "product_sales": lambda warehouse, _: sales.product_sales(warehouse),
    "open_order_lines": open_lines,
    "stock_reconciliation": lambda warehouse, _: reconcile_stock(warehouse),
}


def publish(
    published: str, warehouse: Warehouse, as_of: datetime, report: str = "all"
) -> DataFrame:
    """Publish one or all reports from a single warehouse snapshot and return the manifest.

    The reports and manifest atomically replace the previous release; reports not requested are copied over. Each is
    written as plain Parquet to `<published>/<report>` (see `Publication`).
    """
    if report != "all" and report not in PUBLISHED_REPORTS:
        raise ValueError(
            f"Unknown report {report}; choose all or one of {', '.join(PUBLISHED_REPORTS)}"
        )
    spark = warehouse.sources.spark
    report_names = list(PUBLISHED_REPORTS) if report == "all" else [report]
    publication = Publication(spark, published, REPORTS)
    previous_paths = publication.current()

    def write_report(name: str, last_event_id: int) -> DataFrame:
        PUBLISHED_REPORTS[name](warehouse, as_of).write.parquet(publication.draft(name))
        return spark.read.parquet(publication.draft(name)).select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            lit(last_event_id).cast("long").alias("last_event_id"),
        )

    def copy_previous_report(name: str) -> DataFrame:
        spark.read.parquet(previous_paths[name]).write.parquet(publication.draft(name))
        return spark.read.parquet(previous_paths[MANIFEST]).where(col("report") == name)

    warehouse = warehouse.pinned()
    [last_event_id] = warehouse.numbered_events.agg(
        zero_if_null(F.max("event_id"))
    ).first()
    jobs = {
        name: partial(copy_previous_report, name)
        for name in previous_paths
        if name != MANIFEST
    }
    jobs |= {name: partial(write_report, name, last_event_id) for name in report_names}
    with temporary_scratch(spark):
        manifest_entries = run_concurrently(spark, *jobs.values())
    union_by_name(manifest_entries).hint("rebalance").write.parquet(
        publication.draft(MANIFEST)
    )
    publication.release([*jobs, MANIFEST])
    return spark.read.parquet(publication.current()[MANIFEST])


def export_stock(published: str, warehouse: Warehouse) -> str:
    """Export the stock report as CSV files, globally sorted in file name order, and return their directory.

    Once complete, the export replaces the previous one at `<published>/stock_csv` (see `Publication`).
    """
    report = stock.stock_by_store(warehouse).withColumns(
        {
            "low_stock": when(col("low_stock"), "t").otherwise("f"),
            "last_event_at": format_business_time("last_event_at"),
        }
    )
    publication = Publication(warehouse.sources.spark, published, STOCK_CSV)
    report.orderBy("store_code", "product_code").write.options(**CSV_DIALECT).csv(
        publication.draft(STOCK_CSV)
    )
    publication.release([STOCK_CSV])
    return publication.current()[STOCK_CSV]


def read_stock_export(spark: SparkSession, published: str) -> DataFrame:
    """Read the current CSV export with all columns as strings."""
    return spark.read.options(**csv_read_options()).csv(
        Publication(spark, published, STOCK_CSV).current()[STOCK_CSV]
    )
