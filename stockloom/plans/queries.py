"""End-to-end jobs exposed as named queries over a directory of extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.plans import build, publish
from stockloom.settings import EXTRACT_TIME
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.scratch import scratch_path
from stockloom.sources.tables import TableSet
from stockloom.warehouse.state import from_extracts


def build_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the warehouse from the extracts and return summary record counts."""
    return build.summarize(
        build.build(TableSet.open(spark, output_dir), Extracts(spark, source_dir))
    )


def record_new_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    operations_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Refresh the website stock levels in `operations_dir` and record the run in the warehouse in `output_dir`."""
    operations = Operations.open(spark, source_dir, operations_dir)
    return build.refresh_and_record(TableSet.open(spark, output_dir), operations, as_of)


def publish_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    report: str = "all",
) -> DataFrame:
    """Publish one or all reports from a single warehouse snapshot and return the manifest."""
    publish_dir = output_dir or scratch_path(spark, "published")
    return publish.publish(publish_dir, from_extracts(spark, source_dir), as_of, report)


def export_stock_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stock report as CSV and read it back."""
    publish_dir = output_dir or scratch_path(spark, "published")
    publish.export_stock(publish_dir, from_extracts(spark, source_dir))
    return publish.read_stock_export(spark, publish_dir)
