"""Jobs exposed on the command line. Each is a plain function whose parameters `cli` turns into options."""

import getpass
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from stockloom.catalog import get_named_queries
from stockloom.checkout import in_turn, options
from stockloom.forecasting import block_risk, demand, replenishment
from stockloom.operators.frames import single_row_df
from stockloom.orders import actions, board
from stockloom.plans import build, onboarding, publish
from stockloom.quality import checks, overdraw, reconciliation, source_rules, web_orders
from stockloom.reports import blocked, directories, movements, overview, sales, stock
from stockloom.sources import landing
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.streaming import events, orders, refreshes, website
from stockloom.streaming.runner import Stream
from stockloom.streaming.schedule import Schedule, ScheduleStatus
from stockloom.warehouse import balances, deliveries, load
from stockloom.warehouse.state import StoredWarehouse, Warehouse
from stockloom.website import accuracy, history, refresh, scheduler


class ChecksFailedError(RuntimeError):
    """Raised when at least one warehouse data quality check fails."""


def build_warehouse(warehouse: TableSet, sources: Extracts) -> DataFrame:
    """Build the warehouse from the extracts, fully replacing any existing one, and show a summary."""
    return build.summarize(build.build(warehouse, sources))


def update_warehouse(warehouse: TableSet, sources: Extracts) -> DataFrame:
    """Load new records, retry rejected ones, record finished refreshes, and show the run log."""
    build.update(warehouse, sources)
    return load.read_run_log(warehouse).orderBy("etl_run_id", ascending=False)


def backfill(warehouse: TableSet, sources: Extracts) -> DataFrame:
    """Load history week by week, resuming where an earlier backfill stopped, and show the run log."""
    load.backfill_weekly(warehouse, sources)
    return load.read_run_log(warehouse).orderBy("etl_run_id", ascending=False)


def add_items(
    warehouse: TableSet, sources: Extracts, items: Sequence[str], as_of: datetime
) -> load.LoadRun | None:
    """Add catalogue items to the product list and load their pending records."""
    items_df = sources.spark.createDataFrame(
        [(item,) for item in items], "item_no string"
    )
    return load.add_items(warehouse, sources, items_df, getpass.getuser(), as_of)


def approve_store(
    warehouse: TableSet,
    sources: Extracts,
    source_system: str,
    source_code: str,
    store_code: str,
    as_of: datetime,
) -> DataFrame:
    """Approve a source-to-warehouse store code mapping and load its pending records."""
    mapping = {
        "source_system": source_system,
        "source_code": source_code,
        "store_code": store_code,
    }
    approval_df = single_row_df(
        sources.spark, mapping, ", ".join(f"{name} string" for name in mapping)
    )
    store_codes_df = load.with_steward_changes(warehouse, sources)["store_codes"]
    if (
        rejection_reason := onboarding.validate_approvals(store_codes_df, approval_df)
        .first()
        .refusal
    ):
        raise ValueError(
            f"Cannot approve {source_system} code {source_code} as {store_code}: {rejection_reason}"
        )
    shelves_df = onboarding.onboard_stores(
        warehouse, sources, approval_df, getpass.getuser(), as_of
    )
    return shelves_df.where("released_events > 0")


def check_out_as_chosen(operations: Operations, as_of: datetime) -> DataFrame:
    """Check out each bag in the `pickup_choices` table at the customer's chosen pickup point."""
    return in_turn.check_out_with_choices(
        operations, operations.sources["pickup_choices"], as_of
    )


def cancel_as_requested(operations: Operations, as_of: datetime) -> DataFrame:
    """Process every request in the `cancellation_requests` table and show the outcomes."""
    return actions.handle_cancellations(
        operations, operations.sources["cancellation_requests"], as_of
    )


def schedule_refreshes(stream: Stream, operations: Operations) -> None:
    """Stream the feeds into a warehouse, running and recording a website refresh at every interval."""
    refreshes.run_schedule(stream, operations)


def update_balances(warehouse: TableSet) -> DataFrame:
    """Apply the events loaded since the last run to the stored balances."""
    return balances.apply_and_compare(warehouse, warehouse.read(load.FACT_TABLE))


def snapshot(warehouse: TableSet, first: date, last: date) -> DataFrame:
    """Write a closing stock snapshot for each day in a date range."""
    return balances.write_closing_stock(
        warehouse, warehouse.read(load.FACT_TABLE), first, last
    )


def compact(warehouse: TableSet, tables: Sequence[str]) -> None:
    """Compact tables fragmented by many small batch writes."""
    for table in tables:
        warehouse.compact(table)
    warehouse.commit()


def check(warehouse: StoredWarehouse) -> None:
    """Run the data quality checks on a stored warehouse, show the results, and fail if any check fails."""
    results_df = materialize(checks.run_checks(warehouse))
    results_df.show(truncate=False)
    if failed_checks := [
        row.check_name for row in results_df.where("verdict = 'FAIL'").collect()
    ]:
        raise ChecksFailedError(f"Failed checks: {', '.join(sorted(failed_checks))}")


def refresh_and_record(
    warehouse: TableSet, operations: Operations, as_of: datetime
) -> DataFrame:
    """Refresh the website and record the refresh, the events it covers and a reconciliation in the warehouse."""
    return build.refresh_and_record(warehouse, operations, as_of)


def ingest(operations: TableSet, landing_dir: str) -> DataFrame:
    """Ingest CSV and JSON feeds from the landing directory into typed tables, quarantining malformed records."""
    return landing.ingest_feeds(operations, landing_dir)


def forecast_demand(
    output: TableSet, warehouse: Warehouse, history_end: date
) -> DataFrame:
    """Train the demand model, write next week's forecast per shelf, and show the forecast and baseline errors."""
    demand.train_and_forecast(output, warehouse.events, history_end)
    return output.read(demand.FORECAST_ERROR_TABLE)


def score_block_risk(
    output: TableSet, warehouse: Warehouse, train_before: datetime
) -> DataFrame:
    """Train the checkout block risk model, write scores for bag items, and show the evaluation metrics."""
    block_risk.train_and_score(output, warehouse.staged("checkout_items"), train_before)
    return output.read(block_risk.SCORE_QUALITY_TABLE)


def stream_status(output: TableSet) -> ScheduleStatus:
    """Show whether a stream is running on an output, with its interval, heartbeat and next due time."""
    return Schedule(output.spark, output.root).status()


def stop_stream(output: TableSet) -> str:
    """Request shutdown of the stream running on an output."""
    return (
        "Stop requested"
        if Schedule(output.spark, output.root).request_stop()
        else "No stream is running"
    )


# Command groups, keyed by (group name, help text).
COMMANDS = {
    ("warehouse", "Build and maintain the warehouse"): {
        "ingest": ingest,
        "build": build_warehouse,
        "load": update_warehouse,
        "backfill": backfill,
        "add-items": add_items,
        "approve-store": approve_store,
        "receive": deliveries.receive,
        "balances": update_balances,
        "snapshot": snapshot,
        "check": check,
        "compact": compact,
    },
    ("website", "Refresh the website's stock numbers"): {
        "refresh": refresh.refresh_numbers,
        "refresh-and-record": refresh_and_record,
    },
    ("orders", "Check out bags, and move or cancel orders"): {
        "checkout": in_turn.check_out,
        "checkout-as-chosen": check_out_as_chosen,
        "advance": actions.advance_orders,
        "cancel": actions.cancel_orders,
        "cancel-requested": cancel_as_requested,
        "cancel-overdue": actions.cancel_overdue,
    },
    ("publish", "Hand reports to their readers"): {
        "reports": publish.publish,
        "stock-csv": publish.export_stock,
    },
    ("learn", "Train and apply the models"): {
        "demand": forecast_demand,
        "replenishment": replenishment.suggest_orders,
        "block-risk": score_block_risk,
    },
    ("stream", "Start, stop and watch the streams"): {
        "load": events.load_warehouse,
        "balances": events.keep_balances,
        "till-lines": events.pass_on_till_lines,
        "order-state": orders.track_order_lines,
        "allocate": orders.allocate_stock,
        "website": website.run_refreshes,
        "schedule": schedule_refreshes,
        "status": stream_status,
        "stop": stop_stream,
    },
    (
        "report",
        "Show a report, from a stored warehouse or straight from the extracts",
    ): {
        "overview": overview.owner_overview,
        "best-sellers": overview.best_sellers,
        "store-attention": overview.store_attention,
        "stock": stock.stock_by_store,
        "stock-search": stock.search_stock,
        "low-stock": stock.low_stock_lists,
        "low-stock-lines": stock.low_stock_lines,
        "stock-and-sales": stock.stock_with_recent_sales,
        "stock-vs-sold": stock.stock_vs_sold,
        "stock-as-of": stock.stock_as_of,
        "stockouts": stock.stockout_spells,
        "movements": movements.history_page,
        "capture-lag": movements.capture_lag,
        "daily-sales": sales.daily_sales,
        "product-sales": sales.product_sales,
        "lost-sales": sales.lost_sales,
        "receipts": sales.receipts_drawn,
        "blocked": blocked.blocked_checkouts,
        "blocked-trace": blocked.trace_to_source,
        "attempt": blocked.attempt_detail,
        "pickup-options": options.pickup_options,
        "open-orders": board.order_board,
        "order-queue": board.order_queue,
        "store-workload": board.store_workload,
        "website": accuracy.ranked_gaps,
        "staleness": accuracy.staleness,
        "scheduler": scheduler.current_status,
        "website-accuracy": accuracy.accuracy_summary,
        "website-audit": accuracy.audit_numbers,
        "refresh-intervals": accuracy.compare_intervals,
        "refresh-history": history.refresh_history,
        "refresh-changes": history.changed_numbers,
        "reconciliation": reconciliation.reconcile_stock,
        "web-orders": web_orders.reconcile_orders,
        "rejected": reconciliation.rejected_records,
        "reject-backlog": reconciliation.reject_backlog,
        "overdrawn": overdraw.overdrawn_events,
        "barcodes": source_rules.check_barcodes,
        "source-rules": source_rules.rule_violations,
        "duplicate-keys": source_rules.duplicate_keys,
        "orphans": source_rules.orphan_references,
        "items": directories.item_directory,
        "store-codes": directories.store_code_directory,
    },
    (
        "query",
        "Run any named query by itself on a folder of extracts",
    ): get_named_queries(),
}
