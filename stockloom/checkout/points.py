"""Collection points and their ranking by distance from customers and stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, posexplode, sort_array, struct, transform

from stockloom.functions.geo import distance, to_kilometres, position
from stockloom.operators.joins import lookup, store_array
from stockloom.sources.extracts import Extracts
from stockloom.sources.scratch import materialize


def build_point_array(sources: Extracts) -> Column:
    """Return an array of the web shop's collection points that have coordinates, approved or not, sorted by code.

    A point is identified by its index in this array, so breaking ties by index is the same as breaking them by code.
    """
    points = (
        sources["store_codes"]
        .where(col("source_system") == "ONLINE")
        .dropna(subset=["latitude", "longitude"])
    )
    locations = points.select("source_code", "site_name", "store_no", position())
    return store_array(locations.toDF("cp_code", "cp_name", "store_no", "position"))


def build_point_table(sources: Extracts) -> DataFrame:
    """Return one row per collection point, with its index as `point` and the full array as `points`."""
    array_df = sources.spark.range(1, numPartitions=1).select(
        build_point_array(sources).alias("points")
    )
    return array_df.select("points", posexplode("points").alias("point", "own")).select(
        "points", "point", "own.*"
    )


def sort_by_distance(points: Column, origin: Column) -> Column:
    """Return (`distance`, `point`, `cp_code`) structs for all points, sorted by ascending distance from `origin`."""

    def to_distance_struct(site: Column, index: Column) -> Column:
        site_distance = distance(origin, site["position"])
        return struct(
            site_distance.alias("distance"),
            index.alias("point"),
            site["cp_code"].alias("cp_code"),
        )

    return sort_array(transform(points, to_distance_struct))


def with_candidates(
    lines: DataFrame, sources: Extracts, candidates: Column, *input_cols: str
) -> DataFrame:
    """Add `candidates`, computed from `points` and `input_cols` once per distinct combination of input values."""
    keyed_lines = materialize(lines).withColumn("_wish", struct(*input_cols))
    distinct_keys = (
        keyed_lines.select("_wish")
        .distinct()
        .select("_wish", "_wish.*")
        .withColumn("points", build_point_array(sources))
    )
    candidates_by_key = distinct_keys.select("_wish", candidates.alias("candidates"))
    return lookup(
        keyed_lines, materialize(candidates_by_key), ["_wish"], spread_by=["basket_id"]
    ).drop("_wish")


def pickup_distances(sources: Extracts) -> DataFrame:
    """Return the distance from each customer area to each collection point, ranked nearest first."""
    area_cols = ["customer_postcode", "latitude", "longitude"]
    areas = (
        sources["baskets"]
        .groupBy(*area_cols)
        .agg(count("*").alias("bags"))
        .withColumn("points", build_point_array(sources))
    )
    return areas.select(
        "*",
        posexplode(sort_by_distance(col("points"), position())).alias(
            "place", "ranked"
        ),
    ).select(
        *area_cols,
        "ranked.cp_code",
        to_kilometres(col("ranked.distance")).alias("distance_km"),
        (col("place") + 1).alias("nearness"),
        "bags",
    )
