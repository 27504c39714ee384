"""Convert the demand forecast into suggested supplier orders, in whole cartons.

Stores order at a fixed interval, so each order must cover demand until the next one is delivered. A shelf's
order-up-to level is the expected demand over that period plus safety stock for demand variability.
"""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, isnull, lit, sqrt, when

from stockloom.forecasting import demand
from stockloom.operators.joins import lookup
from stockloom.sources.tables import TableSet
from stockloom.warehouse.dimensions import get_current_catalogue
from stockloom.warehouse.events import SHELF_KEY
from stockloom.warehouse.state import Warehouse

SUGGESTED_ORDERS_TABLE = "suggested_orders"


def order_lines(
    rates_df: DataFrame,
    balances_df: DataFrame,
    catalogue_df: DataFrame,
    cover_days: int,
    service_level: float,
) -> DataFrame:
    """Build an order line for each shelf in `rates_df` whose stock is below its `target_units`.

    The target covers `cover_days` of demand with a probability of about `service_level`, assuming Poisson demand at
    `weekly_rate`. A negative or missing balance counts as 0, and reserved units are excluded. An item that cannot be
    ordered keeps its line, with null `cartons` and a `problem` code for a buyer to resolve.
    """
    if cover_days < 1 or not 0 < service_level < 1:
        raise ValueError(
            "An order covers at least a day, at a service level between 0 and 1"
        )
    expected_demand = col("weekly_rate") * cover_days / 7
    target_units = F.round(
        expected_demand + NormalDist().inv_cdf(service_level) * sqrt(expected_demand)
    ).cast("long")
    shelf_units = greatest("in_store_quantity", lit(0)).cast("long")
    shelves_df = rates_df.join(balances_df, SHELF_KEY, "left").select(
        *SHELF_KEY,
        "weekly_rate",
        shelf_units.alias("shelf_units"),
        target_units.alias("target_units"),
    )

    supply_df = catalogue_df.select(
        col("item_no").alias("product_code"), "supplier_id", "units_per_carton"
    )
    shortfall = col("target_units") - col("shelf_units")
    carton_size = coalesce("units_per_carton", lit(0))
    problem = when(isnull("supplier_id"), "no_supplier").when(
        carton_size <= 0, "bad_carton_size"
    )
    cartons = when(problem.isNull(), ceil(shortfall / carton_size))
    return lookup(
        shelves_df.where(shortfall > 0),
        supply_df,
        ["product_code"],
        spread_by=SHELF_KEY,
    ).select(
        *SHELF_KEY,
        "supplier_id",
        F.round("weekly_rate", 2).alias("weekly_rate"),
        "shelf_units",
        "target_units",
        cartons.alias("cartons"),
        (cartons * carton_size).alias("order_units"),
        problem.alias("problem"),
    )


def suggest_orders(
    output: TableSet,
    warehouse: Warehouse,
    history_end: date,
    cover_days: int = 10,
    service_level: float = 0.95,
) -> DataFrame:
    """Train the demand model on sales up to `history_end` and write suggested orders based on current stock.

    `cover_days` is the order interval plus the delivery lead time. The previous model and orders are replaced in a
    single commit.
    """
    features_df = demand.build_shelf_features(warehouse.events, history_end)
    demand.train(output, features_df)
    rates_df = demand.predict_weekly_rates(output, features_df)
    catalogue_df = get_current_catalogue(warehouse.sources)
    lines_df = order_lines(
        rates_df, warehouse.balances, catalogue_df, cover_days, service_level
    )
    suggested_orders_df = output.replace(SUGGESTED_ORDERS_TABLE, lines_df)
    output.commit()
    return suggested_orders_df
