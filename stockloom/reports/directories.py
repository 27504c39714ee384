"""Cross-reference reports showing how each source system identifies items and stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from stockloom.warehouse.dimensions import get_current_catalogue
from stockloom.warehouse.state import Warehouse

# Name of the store code column in each source system.
STORE_CODE_COLUMNS = {
    "STORE": "store_no",
    "SUPPLY": "location_code",
    "ONLINE": "cp_code",
}


def item_directory(warehouse: Warehouse) -> DataFrame:
    """Return each catalogue item with its attributes in every system and whether the warehouse accepts it."""
    return (
        get_current_catalogue(warehouse.sources)
        .join(warehouse.sources["web_products"], "item_no", "left")
        .join(warehouse.sources["item_list"], "item_no", "left")
        .select(
            "item_no",
            "description",
            "category",
            "barcode",
            "supplier_id",
            "units_per_carton",
            col("title").alias("web_title"),
            isnotnull("title").alias("sold_online"),
            isnotnull("added_at").alias("on_product_list"),
            "added_by",
            "added_at",
        )
    )


def store_code_directory(warehouse: Warehouse) -> DataFrame:
    """Return each physical store with its approved code in each of the three source systems."""
    code_aggs = (
        F.max(when(col("source_system") == system, col("source_code"))).alias(name)
        for system, name in STORE_CODE_COLUMNS.items()
    )
    codes_by_store = (
        warehouse.sources["store_codes"].groupBy("store_code").agg(*code_aggs)
    )
    return warehouse.shops.join(codes_by_store, "store_code", "left")
