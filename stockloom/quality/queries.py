"""Named queries that run the data quality checks on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.quality import checks, overdraw, reconciliation, replay, web_orders
from stockloom.sources.extracts import Extracts
from stockloom.sources.tables import TableSet
from stockloom.warehouse import load
from stockloom.warehouse.state import StoredWarehouse, from_extracts


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the store system's live stock against the warehouse's history, per store and item."""
    return reconciliation.reconcile_stock(from_extracts(spark, source_dir))


def rejected_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each record that failed to load, with its rejection reason and offending value."""
    return reconciliation.rejected_records(from_extracts(spark, source_dir))


def reject_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rejected records per offending item or store code, with their first and last capture times."""
    return reconciliation.reject_backlog(from_extracts(spark, source_dir))


def data_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize data completeness with counts of rejected records and unreconciled shelves."""
    return reconciliation.summarize_completeness(from_extracts(spark, source_dir))


def overdraw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and reservations that leave a negative shelf balance, plus the other lines on their receipts."""
    return overdraw.overdrawn_events(from_extracts(spark, source_dir))


def replay_till_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the receipts tills would reject for insufficient stock, given that rejected receipts consume no stock."""
    warehouse = from_extracts(spark, source_dir).narrowed("event_type", "sale_no")
    return replay.find_rejected_receipts(warehouse.numbered_events)


def warehouse_checks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the PASS or FAIL checks on the warehouse in `output_dir`, loading it first if it is empty."""
    tables = TableSet.open(spark, output_dir)
    sources = Extracts(spark, source_dir)
    if load.FACT_TABLE not in tables:
        load.load_pass(tables, sources)
        tables.commit()
    return checks.run_checks(StoredWarehouse(tables, sources))


def reconcile_web_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile paid web order lines against store reservations to find missing or mismatched reservations."""
    return web_orders.reconcile_orders(Extracts(spark, source_dir))
