"""Product, store and date dimensions, plus the SCD Type 2 history of product attributes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    desc,
    lit,
    month,
    quarter,
    struct,
    weekday,
    weekofyear,
    year,
)

from stockloom.functions.amounts import zero_if_null
from stockloom.functions.clock import date_key
from stockloom.operators.dedup import first_per_key
from stockloom.operators.frames import single_row_df, union_by_name
from stockloom.operators.joins import lookup
from stockloom.operators.ordering import number_rows, number_rows_per_key
from stockloom.sources.extracts import Extracts
from stockloom.sources.tables import TableSet

DIM_PRODUCT = "dim_product"
DIM_STORE = "dim_store"
DIM_DATE = "dim_date"
PRODUCT_HISTORY = "product_history"

ONLINE_STORE = "ONLINE"
FIRST_DATE = date(2020, 1, 1)
LAST_DATE = date(2035, 12, 31)
PRODUCT_ATTRIBUTES = ("product_name", "category", "unit_price")
PRODUCT_COLUMN_MAPPING = {
    "item_no": "product_code",
    "description": "product_name",
    "shelf_price": "unit_price",
}


def get_current_catalogue(sources: Extracts) -> DataFrame:
    """Return the latest catalogue record for each item."""
    return first_per_key(sources["product_changes"], ["item_no"], [desc("changed_at")])


def get_current_products(sources: Extracts) -> DataFrame:
    """Return the catalogue items that are on the warehouse's product list."""
    listed_items = get_current_catalogue(sources).join(
        sources["item_list"], "item_no", "left_semi"
    )
    return listed_items.withColumnsRenamed(PRODUCT_COLUMN_MAPPING).select(
        "product_code", *PRODUCT_ATTRIBUTES
    )


def get_current_stores(sources: Extracts) -> DataFrame:
    """Return the stores with an approved code in the store system, plus one row for the online channel."""
    approved_codes = sources["store_codes"].where(
        (col("source_system") == "STORE") & (col("store_code") != ONLINE_STORE)
    )
    physical_stores = first_per_key(
        approved_codes, ["store_code"], ["source_code"]
    ).select(
        "store_code",
        col("site_name").alias("store_name"),
        lit("physical").alias("channel"),
        "suburb",
        "postcode",
    )
    online_store = {
        "store_code": ONLINE_STORE,
        "store_name": "Online",
        "channel": "online",
    }
    return union_by_name(
        [
            physical_stores,
            single_row_df(
                sources.spark,
                online_store,
                "store_code string, store_name string, channel string",
            ),
        ]
    )


def physical(stores: DataFrame) -> DataFrame:
    """Filter to physical stores."""
    return stores.where(col("channel") == "physical")


def day_attributes(date_col: str) -> list[Column]:
    """Return the English weekday name and weekend flag for a date column."""
    return [
        date_format(date_col, "EEEE").alias("day_name"),
        (weekday(date_col) >= 5).alias("is_weekend"),
    ]


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension with one row per supported event date."""
    days = spark.range((LAST_DATE - FIRST_DATE).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(FIRST_DATE), col("id").cast("int")).alias("full_date")
    ).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        dayofmonth("full_date").alias("day_of_month"),
        *day_attributes("full_date"),
        weekofyear("full_date").alias("week_of_year"),
        month("full_date").alias("month_number"),
        date_format("full_date", "MMMM").alias("month_name"),
        quarter("full_date").alias("quarter"),
        year("full_date").alias("year"),
    )


def write_date_dimension(tables: TableSet) -> DataFrame:
    """Write the date dimension if it does not exist, and return it."""
    return (
        tables.read(DIM_DATE)
        if DIM_DATE in tables
        else tables.replace(DIM_DATE, build_date_dimension(tables.spark))
    )


def upsert_products(tables: TableSet, sources: Extracts) -> DataFrame:
    """Upsert the product dimension and return the changed rows with their `last_action`."""
    return _upsert_dimension(
        tables,
        DIM_PRODUCT,
        get_current_products(sources),
        "product_code",
        "product_key",
    )


def upsert_stores(tables: TableSet, sources: Extracts) -> DataFrame:
    """Upsert the store dimension and return the changed rows with their `last_action`."""
    return _upsert_dimension(
        tables, DIM_STORE, get_current_stores(sources), "store_code", "store_key"
    )


def _upsert_dimension(
    tables: TableSet, table: str, source_df: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Update changed rows and insert new ones (SCD Type 1). Existing rows keep their surrogate `key`."""
    attributes = [name for name in source_df.columns if name != natural_key]
    if table not in tables:
        initial_load = number_rows(source_df, [natural_key], key).select(
            natural_key, key, *attributes
        )
        return tables.upsert(table, initial_load, [natural_key]).withColumn(
            "last_action", lit("inserted")
        )

    target_df = tables.read(table)
    changes = (
        source_df.join(
            target_df.select(natural_key, key, struct(*attributes).alias("stored")),
            natural_key,
            "left",
        )
        .where(~struct(*attributes).eqNullSafe(col("stored")))
        .selectExpr(
            natural_key,
            key,
            *attributes,
            "if(stored IS NULL, 'inserted', 'updated') AS last_action",
        )
    )
    if changes.isEmpty():
        return changes
    numbered_changes = number_rows(
        changes, [asc_nulls_first(key), natural_key], "place"
    )
    changes = numbered_changes.withColumn(
        key,
        coalesce(key, target_df.agg(zero_if_null(F.max(key))).scalar() + col("place")),
    )
    tables.upsert(table, changes.select(target_df.columns), [natural_key])
    return changes.drop("place")


def build_product_history(sources: Extracts) -> DataFrame:
    """Build the SCD Type 2 history of each listed product's name, category and price, with validity periods.

    Adjacent rows are self-joined on row number instead of using a window, so this scales to any number of edits
    per product.
    """
    edits = first_per_key(
        sources["product_changes"], ["item_no", "changed_at"], ["changed_at"]
    ).select("item_no", "changed_at", "description", "category", "shelf_price")
    edits = number_rows(edits, ["item_no", "changed_at"], "place")
    join_keys = ["item_no", "place", "description", "category", "shelf_price"]
    version_starts = edits.join(
        edits.withColumn("place", col("place") + 1), join_keys, "left_anti"
    )

    listed_versions = lookup(
        version_starts,
        sources["item_list"].select("item_no"),
        ["item_no"],
        "left_semi",
        spread_by=["place"],
    )
    listed_versions = listed_versions.withColumnsRenamed(
        PRODUCT_COLUMN_MAPPING | {"changed_at": "valid_from"}
    )
    versions = number_rows_per_key(
        listed_versions, ["product_code"], ["valid_from"], "version_no"
    )
    version_ends = versions.select(
        "product_code",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(version_ends, ["product_code", "version_no"], "left").select(
        "product_code",
        col("version_no").cast("int"),
        *PRODUCT_ATTRIBUTES,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def write_product_history(tables: TableSet, sources: Extracts) -> DataFrame:
    """Overwrite the product history table and return it."""
    history = tables.replace(PRODUCT_HISTORY, build_product_history(sources))
    tables.commit()
    return history
