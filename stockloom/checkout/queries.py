"""Checkout jobs exposed as named queries over an extract directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.checkout import allocation, bags, in_turn, options, points
from stockloom.settings import EXTRACT_TIME
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.tables import TableSet


def open_bag_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List open bag lines, flagging those that exceed the website's available quantity."""
    return bags.check_website_availability(Extracts(spark, source_dir))


def pickup_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distance from each customer area to each collection point, ranked nearest first."""
    return points.pickup_distances(Extracts(spark, source_dir))


def stores_with_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the collection points that can supply each open bag line in full."""
    return options.stores_with_stock(Extracts(spark, source_dir))


def pickup_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the pickup stores to offer for each open bag: fewest transfers first, then nearest."""
    return options.pickup_options(Extracts(spark, source_dir))


def checkout_open_bags(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Check each open bag independently against actual stock: select its pickup and source stores, or block it."""
    return options.check_bags(
        TableSet.open(spark, output_dir), Extracts(spark, source_dir), as_of
    )


def checkout_bags_in_turn(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Check out all open bags first come, first served, so that nothing is oversold."""
    return in_turn.check_out(Operations.open(spark, source_dir, output_dir), as_of)


def allocate_first_come(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate scarce stock to single-item requests in time order, each from the nearest store with enough stock."""
    return allocation.allocate(Extracts(spark, source_dir)).select(
        *allocation.DECISION_COLUMNS
    )


def checkout_at_chosen_point(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Check out bags in order at their customers' chosen pickup points, refusing points that are not offered."""
    operations = Operations.open(spark, source_dir, output_dir)
    return in_turn.check_out_with_choices(
        operations, operations.extracts["pickup_choices"], as_of
    )
