"""Named queries for the stock, sales and checkout reports, run against a directory of extracts."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.reports import blocked, directories, movements, overview, sales, stock
from stockloom.settings import EXTRACT_TIME
from stockloom.sources.extracts import Extracts
from stockloom.warehouse.staging import checkout_records, till_records
from stockloom.warehouse.state import from_extracts


def stock_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current in-store and reserved stock for every store and product."""
    return stock.stock_by_store(from_extracts(spark, source_dir))


def stock_search(
    spark: SparkSession,
    source_dir: str,
    text: str = "AL",
    store_code: str | None = None,
    category: str | None = None,
    low_only: bool = True,
) -> DataFrame:
    """Return stock levels for products whose name or code contains `text`."""
    return stock.search_stock(
        from_extracts(spark, source_dir), text, store_code, category, low_only
    )


def low_stock_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the list of low-stock products for each store."""
    return stock.low_stock_lists(from_extracts(spark, source_dir))


def stock_with_recent_sales(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the stock status and units sold in the last seven days per store and product."""
    return stock.stock_with_recent_sales(from_extracts(spark, source_dir), as_of)


def stock_vs_sold(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare each product's chain-wide stock with its units sold in the last seven days."""
    return stock.stock_vs_sold(from_extracts(spark, source_dir), as_of)


def stock_as_of(
    spark: SparkSession,
    source_dir: str,
    moment: datetime = datetime(2026, 3, 31, 13, tzinfo=UTC),
) -> DataFrame:
    """Return point-in-time stock levels by both event time and capture time."""
    return stock.stock_as_of(from_extracts(spark, source_dir), moment)


def stockout_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stockout period with its duration and the number of checkout items blocked during it."""
    return stock.stockout_spells(from_extracts(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold and sales value per day, store, channel and category."""
    return sales.daily_sales(from_extracts(spark, source_dir))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold and sales value per day, store, product and channel."""
    return sales.product_sales(from_extracts(spark, source_dir))


def lost_sales(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the online sales potentially lost to blocked checkouts in the last seven days."""
    return sales.lost_sales(from_extracts(spark, source_dir), as_of)


def distinct_receipts_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate distinct count of till receipts per store and category, with subtotals."""
    return sales.receipts_drawn(from_extracts(spark, source_dir))


def price_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price each till receipt using the shelf prices in effect at the time of sale."""
    sources = Extracts(spark, source_dir)
    return sales.price_receipts(till_records(sources), sources["product_changes"])


def blocked_checkouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each blocked checkout item with the website quantity, store stock and failure reason."""
    return blocked.blocked_checkouts(from_extracts(spark, source_dir))


def trace_blocked_checkouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each blocked item back to its checkout record and basket."""
    return blocked.trace_to_source(from_extracts(spark, source_dir))


def bag_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sequence of checkout attempts for each basket."""
    return blocked.bag_attempts(checkout_records(Extracts(spark, source_dir)))


def blocked_bag_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much of each blocked basket was eventually purchased."""
    return blocked.compute_basket_recovery(
        checkout_records(Extracts(spark, source_dir))
    )


def event_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every stock movement with a human-readable label and its source document."""
    return movements.event_history(from_extracts(spark, source_dir))


def event_history_page(
    spark: SparkSession,
    source_dir: str,
    store_code: str | None = "S21",
    product_code: str | None = None,
    event_type: str | None = None,
    first: date | None = date(2026, 4, 1),
    last: date | None = date(2026, 4, 30),
    offset: int = 50,
    limit: int = 50,
) -> DataFrame:
    """Return one page of filtered stock movements, newest first, with the total match count."""
    warehouse = from_extracts(spark, source_dir)
    return movements.history_page(
        warehouse, store_code, product_code, event_type, first, last, offset, limit
    )


def capture_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantiles of the source-to-warehouse capture lag per day and event type."""
    return movements.capture_lag(from_extracts(spark, source_dir))


def owner_overview(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return summary metrics for recent sales, stockouts and data completeness."""
    return overview.owner_overview(from_extracts(spark, source_dir), as_of)


def best_sellers(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the eight best-selling products of the last seven days."""
    return overview.best_sellers(from_extracts(spark, source_dir), as_of)


def store_attention(
    spark: SparkSession, source_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the stores with blocked checkouts, stockouts or overdue orders."""
    return overview.store_attention(from_extracts(spark, source_dir), as_of)


def item_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a cross-reference of each catalogue item across all systems."""
    return directories.item_directory(from_extracts(spark, source_dir))


def store_code_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's code in all three source systems."""
    return directories.store_code_directory(from_extracts(spark, source_dir))


def low_stock_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per store and low-stock product, with no limit per store."""
    return stock.low_stock_lines(from_extracts(spark, source_dir))


def checkout_attempt_detail(
    spark: SparkSession, source_dir: str, attempt_no: int | None = None
) -> DataFrame:
    """Return each checkout item with its warehouse load outcome, optionally filtered to one attempt."""
    return blocked.attempt_detail(from_extracts(spark, source_dir), attempt_no)
