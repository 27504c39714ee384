"""Line items of open shopping bags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, posexplode, when

from stockloom.functions.geo import position
from stockloom.operators.joins import lookup
from stockloom.sources.extracts import Extracts

BAG_COLUMNS = ("basket_id", "created_at", "customer")


def get_open_bag_lines(baskets: DataFrame) -> DataFrame:
    """Return one row per item in each open bag after edits, with the bag's creation time and `customer` position.

    The output is partitioned by bag for downstream steps. A bag cannot be a hot key, as it comes from one source row.
    """
    edits = (
        baskets.where(col("status") == "open")
        .withColumn("customer", position())
        .select(*BAG_COLUMNS, posexplode("bag_edits").alias("place", "edit"))
        .select(*BAG_COLUMNS, "place", "edit.item_no", "edit.quantity")
        .dropna(subset=["item_no", "quantity"])
    )
    edits_by_line = edits.repartition("basket_id").groupBy(*BAG_COLUMNS, "item_no")
    return edits_by_line.agg(max_by("quantity", "place").alias("quantity")).where(
        col("quantity") >= 1
    )


def check_website_availability(sources: Extracts) -> DataFrame:
    """Return open bag lines, flagging those that are not sold online or exceed the website's available quantity."""
    web_stock = sources["web_products"].select("item_no", "available_quantity")
    status = (
        when(isnull("available_quantity"), "not sold online")
        .when(col("quantity") > col("available_quantity"), "above website number")
        .otherwise("ok")
    )
    return lookup(
        get_open_bag_lines(sources["baskets"]),
        web_stock,
        ["item_no"],
        spread_by=["basket_id"],
    ).select(
        "basket_id",
        "item_no",
        "quantity",
        "available_quantity",
        status.alias("website_check"),
    )
