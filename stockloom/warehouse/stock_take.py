"""Convert a stock-take sheet into delivery dockets that set each store's opening stock."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, inline, lit

from stockloom.operators.ordering import number_rows_per_key, collect_sorted_lists

DOCKET_KEY = ["location_code", "supplier_id"]


def _unpivot_stock_counts(sheet: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Unpivot the sheet to one row per positive carton count, for items that have a supplier.

    The first column is the item number. The remaining columns are named by location code and hold carton counts.
    Columns are accessed by position, so a location code can be any string.
    """
    locations = sheet.columns[1:]
    count_columns = [f"cell_{index}" for index in range(len(locations))]
    suppliers = catalogue.where("supplier_id IS NOT NULL").select(
        "item_no", "supplier_id"
    )
    location_codes = lit(locations).cast("array<string>")
    cartons = array(*count_columns).cast("array<int>")
    counts = arrays_zip(location_codes.alias("location_code"), cartons.alias("cartons"))
    lines = (
        sheet.toDF("item_no", *count_columns)
        .join(suppliers, "item_no")
        .select("supplier_id", "item_no", inline(counts))
    )
    return lines.where("cartons > 0").select(*DOCKET_KEY, "item_no", "cartons")


def build_opening_lines(sheet: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per line of `build_opening_dockets`, with its `line_no`. Scales to dockets of any length."""
    return number_rows_per_key(
        _unpivot_stock_counts(sheet, catalogue), DOCKET_KEY, ["item_no"], "line_no"
    )


def build_opening_dockets(sheet: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build one docket per location and supplier, listing the positive carton counts sorted by item number."""
    return collect_sorted_lists(
        _unpivot_stock_counts(sheet, catalogue), DOCKET_KEY, ["item_no", "cartons"]
    ).selectExpr(
        "location_code",
        "supplier_id",
        "entries.item_no AS item_nos",
        "entries.cartons AS cartons",
        "aggregate(entries.cartons, 0L, (sum, cell) -> sum + cell) AS total_cartons",
    )
