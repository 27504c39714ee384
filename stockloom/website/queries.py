"""Named queries that run the website jobs and reports on a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.settings import EXTRACT_TIME
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.warehouse.state import from_extracts
from stockloom.website import accuracy, history, refresh


def shelf_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's current shelf total across all stores and its largest single-store quantity."""
    return refresh.shelf_totals(Extracts(spark, source_dir))


def refresh_website_stock(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Overwrite website quantities with the actual shelf totals and return the before and after values."""
    return refresh.refresh_numbers(
        Operations.open(spark, source_dir, output_dir), as_of
    )


def last_refresh_changes(
    spark: SparkSession, source_dir: str, sync_id: int | None = None
) -> DataFrame:
    """Return the quantities changed by the refresh with the given `sync_id`, or by the latest refresh."""
    return history.changed_numbers(from_extracts(spark, source_dir), sync_id)


def refresh_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the discrepancies each refresh corrected and flag whether scheduled runs were on cadence."""
    return history.refresh_history(from_extracts(spark, source_dir))


def website_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each product's website quantity with its actual shelf total, largest discrepancy first."""
    return accuracy.ranked_gaps(from_extracts(spark, source_dir))


def website_staleness(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report the last refresh and counts of pending events, stale products and rejected records."""
    return accuracy.staleness(from_extracts(spark, source_dir), as_of)


def website_accuracy_summary(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Summarize website stock accuracy now and over the last seven days."""
    return accuracy.accuracy_summary(from_extracts(spark, source_dir), as_of)


def unlisted_web_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return web items missing from the warehouse product list."""
    return accuracy.unlisted_web_items(Extracts(spark, source_dir))


def website_number_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each website quantity against its last refresh and the orders paid since."""
    return accuracy.audit_numbers(Extracts(spark, source_dir))


def refresh_interval_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the blocked checkout items that would have shown as short of stock at each of five refresh intervals."""
    return accuracy.compare_intervals(from_extracts(spark, source_dir))
