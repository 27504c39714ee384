"""Named queries that train and apply the models on a folder of extracts."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.forecasting import block_risk, demand, replenishment
from stockloom.sources.extracts import Extracts
from stockloom.sources.tables import TableSet
from stockloom.warehouse.staging import checkout_records
from stockloom.warehouse.state import from_extracts


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    history_end: date = date(2026, 4, 22),
) -> DataFrame:
    """Forecast sales per store and product for the week after `history_end`, training on sales up to that date."""
    events_df = from_extracts(spark, source_dir).events
    return demand.train_and_forecast(
        TableSet.open(spark, output_dir), events_df, history_end
    )


def replenishment_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    history_end: date = date(2026, 4, 29),
) -> DataFrame:
    """Suggest the cartons to order per store and product, using sales rates fitted on data up to `history_end`."""
    return replenishment.suggest_orders(
        TableSet.open(spark, output_dir), from_extracts(spark, source_dir), history_end
    )


def checkout_block_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    train_before: datetime = datetime(2026, 4, 10, tzinfo=UTC),
) -> DataFrame:
    """Score the block risk of each bag item checked at or after `train_before`, training on earlier checks."""
    checkout_df = checkout_records(Extracts(spark, source_dir))
    return block_risk.train_and_score(
        TableSet.open(spark, output_dir), checkout_df, train_before
    )
