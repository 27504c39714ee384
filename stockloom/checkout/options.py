"""Availability checks for open bags against current stock. Bags are checked independently and do not compete.

A point can supply a line if its store has the full quantity in stock; a line is never split between stores.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stockloom.checkout.bags import BAG_COLUMNS, get_open_bag_lines
from stockloom.checkout.points import build_point_array, build_point_table
from stockloom.functions.geo import distance, to_kilometres
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.sources.extracts import Extracts
from stockloom.sources.tables import TableSet

STOCK_CHECKS_TABLE = "checkout_attempts"


def get_lines_with_stocked_points(sources: Extracts) -> DataFrame:
    """Return open bag lines with the points that can supply them.

    Stock is joined as one array per item, with one element per point.
    """
    points = build_point_table(sources).select("store_no", "point")
    in_stock = sources["store_stock"].where(col("in_store_quantity") > 0)
    stock_by_item = (
        lookup(in_stock, points, ["store_no"], "inner", max_bytes=FIXED_TABLE_BYTES)
        .groupBy("item_no")
        .agg(
            sort_array(collect_list(struct("point", "in_store_quantity"))).alias(
                "shelves"
            )
        )
    )
    sufficient_stock = F.filter(
        "shelves", lambda stock: stock["in_store_quantity"] >= col("quantity")
    )
    return lookup(
        get_open_bag_lines(sources["baskets"]),
        stock_by_item,
        ["item_no"],
        spread_by=["basket_id"],
    ).select(
        *BAG_COLUMNS,
        "item_no",
        "quantity",
        coalesce(sufficient_stock["point"], array()).alias("holders")
    )


def _rank_pickup_options(sources: Extracts) -> DataFrame:
    """Return one row per bag with its `lines` and all points as `options`: fewest missing lines first, then nearest."""
    lines = collect_list(struct("item_no", "quantity", "holders")).alias("lines")
    bags = (
        get_lines_with_stocked_points(sources)
        .groupBy(*BAG_COLUMNS)
        .agg(lines)
        .withColumn("points", build_point_array(sources))
    )

    def build_option(site: Column, index: Column) -> Column:
        missing_lines = F.filter(
            "lines", lambda line: ~array_contains(line["holders"], index)
        )
        site_distance = distance(col("customer"), site["position"]).alias("distance")
        return struct(
            size(missing_lines).alias("lacking"),
            site_distance,
            index.alias("point"),
            site.alias("site"),
        )

    return bags.withColumns(
        {
            "options": sort_array(transform("points", build_option)),
            "items_unavailable": size(
                F.filter("lines", lambda line: size(line["holders"]) == 0)
            ),
        }
    )


def _point_at(point: Column) -> Column:
    return col("points")[point]


def stores_with_stock(sources: Extracts) -> DataFrame:
    """Return each open bag line with the codes of the points that can supply its full quantity."""
    lines = get_lines_with_stocked_points(sources).withColumn(
        "points", build_point_array(sources)
    )
    codes = transform("holders", lambda point: _point_at(point)["cp_code"])
    return lines.select(
        "basket_id",
        "item_no",
        "quantity",
        size("holders").alias("points_holding"),
        codes.alias("cp_codes"),
    )


def pickup_options(sources: Extracts) -> DataFrame:
    """Return each bag's ranked pickup options, limited to points that can supply at least one of its lines."""
    options = _rank_pickup_options(sources).withColumn("line_count", size("lines"))
    options = options.select("*", posexplode("options").alias("place", "option"))
    in_stock_count = col("line_count") - col("option.lacking")
    return options.where(in_stock_count > 0).select(
        "basket_id",
        "option.site.cp_code",
        "option.site.cp_name",
        (col("place") + 1).alias("option_rank"),
        to_kilometres(col("option.distance")).alias("distance_km"),
        in_stock_count.alias("items_here"),
        (col("option.lacking") - col("items_unavailable")).alias("items_transferred"),
        "items_unavailable",
    )


def decide_bags(sources: Extracts) -> DataFrame:
    """Return one row per bag with its best pickup point, its outcome and, in `items`, each line's source point.

    Lines are sourced from the pickup point if possible, otherwise from the point nearest to it with enough stock.
    """
    pickup = col("pickup")

    def source_sort_key(point: Column) -> Column:
        transfer_distance = distance(
            _point_at(pickup)["position"], _point_at(point)["position"]
        )
        return struct(point != pickup, transfer_distance, point.alias("point"))

    def assign_source(line: Column) -> Column:
        source = _point_at(
            array_min(transform(line["holders"], source_sort_key))["point"]
        )
        return struct(
            line["item_no"].alias("item_no"),
            line["quantity"].alias("quantity"),
            source["cp_code"].alias("source_cp_code"),
        )

    return (
        _rank_pickup_options(sources)
        .withColumn("pickup", get("options", 0)["point"])
        .select(
            "basket_id",
            _point_at(pickup)["cp_code"].alias("pickup_cp_code"),
            when(col("items_unavailable") == 0, "paid")
            .otherwise("blocked")
            .alias("outcome"),
            transform("lines", assign_source).alias("items"),
        )
    )


def item_result() -> Column:
    """Return a column marking a line as `available` if it has a source point, otherwise `unavailable`."""
    return (
        when(isnull("source_cp_code"), "unavailable")
        .otherwise("available")
        .alias("item_result")
    )


def check_bags(tables: TableSet, sources: Extracts, as_of: datetime) -> DataFrame:
    """Log one attempt per open bag without reserving stock, and return the result for each line."""
    attempts = tables.append(
        STOCK_CHECKS_TABLE, decide_bags(sources).withColumn("attempted_at", lit(as_of))
    )
    tables.commit()
    return attempts.select("*", inline("items")).select(
        "basket_id",
        "item_no",
        "quantity",
        "pickup_cp_code",
        "source_cp_code",
        item_result(),
        (col("source_cp_code") != col("pickup_cp_code")).alias("is_transfer"),
        "outcome",
    )
