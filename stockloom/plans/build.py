"""Run full and incremental warehouse loads, and run and record website refreshes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stockloom.operators.frames import union_by_name
from stockloom.operators.parallel import run_concurrently
from stockloom.quality.reconciliation import MATCH, reconcile_stock
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.scratch import temporary_scratch
from stockloom.sources.tables import TableSet
from stockloom.warehouse import balances, load, refreshes
from stockloom.warehouse.state import StoredWarehouse
from stockloom.website.refresh import refresh_numbers


def _find_unreconciled_stock(warehouse: StoredWarehouse) -> DataFrame:
    return reconcile_stock(warehouse).where(col("status") != MATCH)


def record_refreshes(warehouse: StoredWarehouse) -> None:
    """Record any newly finished refreshes and apply new events to the balances. The caller commits."""
    tables = warehouse.tables
    sources = warehouse.sources
    actions = []
    if tables.marks.get(balances.BALANCES_WATERMARK) != load.last_event_id(tables):
        actions.append(lambda: balances.apply_events(tables, warehouse.events))
    with temporary_scratch(tables.spark):
        if refreshes.has_unrecorded_refreshes(tables, sources):
            coverage = refreshes.compute_incremental_coverage(
                tables, refreshes.get_finished_runs(sources), warehouse.events
            )
            actions.append(
                lambda: refreshes.record(tables, sources, warehouse.products, coverage)
            )
        run_concurrently(tables.spark, *actions)


def update(
    tables: TableSet, sources: Extracts, triggered_by: str = "manual"
) -> StoredWarehouse:
    """Load all pending records, update the balances and record newly finished refreshes in a single commit."""
    load.load_pass(tables, sources, triggered_by)
    warehouse = StoredWarehouse(tables, sources)
    record_refreshes(warehouse)
    tables.commit()
    return warehouse


def build(tables: TableSet, sources: Extracts) -> StoredWarehouse:
    """Fully rebuild the warehouse from the extracts. Readers see the previous version until the rebuild commits."""
    tables.start_over()
    return update(tables, sources, "build")


def summarize(warehouse: StoredWarehouse) -> DataFrame:
    """Return source and warehouse record counts as rows of `measure` and `total`."""
    sources = warehouse.sources
    dfs_by_measure = {
        "stores": sources["store_codes"].where(col("source_system") == "STORE"),
        "items in store catalogue": sources["product_changes"]
        .select("item_no")
        .distinct(),
        "items on warehouse product list": sources["item_list"],
        "source records extracted to staging": load.get_latest_outcomes(
            warehouse.tables
        ),
        "stock events loaded into warehouse": warehouse.events,
        "source records rejected by ETL": warehouse.rejected,
        "website refreshes": warehouse.refresh_runs,
        "events since the last refresh": warehouse.events.where(
            warehouse.since_last_refresh
        ),
        "store/product pairs not reconciled": _find_unreconciled_stock(warehouse),
    }
    return union_by_name(
        df.select(lit(measure).alias("measure"), count("*").alias("total"))
        for measure, df in dfs_by_measure.items()
    )


def refresh_and_record(
    tables: TableSet, operations: Operations, as_of: datetime
) -> DataFrame:
    """Refresh the website, record the run with all events loaded so far and a stock reconciliation, and return it.

    If the job fails after the website is refreshed, the next `update` detects and records the refresh.
    """
    update(tables, operations.sources, "refresh")
    refresh_numbers(operations, as_of)
    warehouse = StoredWarehouse(tables, operations.sources)
    coverage = refreshes.compute_incremental_coverage(
        tables,
        refreshes.get_finished_runs(warehouse.sources),
        warehouse.events,
        through=load.last_event_id(tables),
    )
    run = refreshes.record(
        tables,
        warehouse.sources,
        warehouse.products,
        coverage,
        _find_unreconciled_stock(warehouse).count(),
    )
    tables.commit()
    return run
