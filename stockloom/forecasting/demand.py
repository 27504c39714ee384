"""Forecast unit sales per shelf (store and product) for the week after a given date.

A single regression is trained on all shelves and all weeks of history. It combines a shelf's recent and long-term
sales rates with the product's chain-wide trend, which stabilizes the forecast for the many shelves that sell only a
few units a week.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    explode,
    expr,
    first,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    sort_array,
    try_divide,
)

from stockloom.forecasting.models import load_model, save_model
from stockloom.functions.amounts import total
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup
from stockloom.reports.sales import SALE_SIGNS, selling_store, units_sold
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet
from stockloom.warehouse.events import SHELF_KEY, in_date_range, is_event_type

MODEL_NAME = "demand_model"
FORECAST_TABLE = "demand_forecast"
FORECAST_ERROR_TABLE = "demand_forecast_error"

# Additive smoothing, in units, for a product's trend ratio, so that a few sales are not mistaken for a trend.
TREND_DAMPING = 5

# Sales rate features, with the number of weeks before the current one that each rolling window includes.
RATE_LOOKBACK_WEEKS = {
    "month_rate": 3,
    "season_rate": 7,
    "lifetime_rate": -Window.unboundedPreceding,
}
FEATURES = ["last_week", *RATE_LOOKBACK_WEEKS, "season_median", "rate_with_trend"]


def aggregate_weekly_units(events_df: DataFrame, history_end: date) -> DataFrame:
    """Sum `units` per shelf and `week` from the shelf's first sale onward, filling weeks without sales with 0.

    Only shelves with sales by `history_end` are included. Week 0 ends on that date, earlier weeks are negative, and
    week 1 is the forecast week.
    """
    week = -floor(date_diff(lit(history_end), "business_date") / 7)
    sales_df = events_df.where(
        is_event_type(*SALE_SIGNS) & in_date_range(last=history_end + timedelta(days=7))
    )
    weekly_sales = sales_df.groupBy(
        selling_store().alias("store_code"), "product_code", week.alias("week")
    )
    weekly_sales = weekly_sales.agg(F.sum(units_sold()).alias("units"))

    shelf_window = Window.partitionBy(*SHELF_KEY).orderBy("week")
    span_end = coalesce(lead("week").over(shelf_window) - 1, lit(1))
    spans_df = weekly_sales.select(
        "*", first("week").over(shelf_window).alias("first"), span_end.alias("until")
    )
    filled_df = spans_df.where("first <= 0").withColumn(
        "each", explode(sequence("week", "until"))
    )
    return filled_df.selectExpr(
        *SHELF_KEY, "each AS week", "if(each = week, units, 0) AS units"
    )


def _compute_features(weekly_df: DataFrame) -> DataFrame:
    """Compute each shelf's features as of the end of each historical week, with `next_units` as the label.

    Rates are in units per typical week of chain-wide sales volume, so a partial week, or one containing only a
    misdated sale, is weighted by its actual volume. Window partitions hold one shelf's weeks or one product's stores.
    """
    clipped_units = greatest("units", lit(0))
    chain_volume_df = (
        weekly_df.where("week <= 0")
        .groupBy("week")
        .agg(F.sum(clipped_units).cast("double").alias("trade"))
    )
    typical_volume = try_divide(
        *(F.sum(F.pow("trade", power)).over(Window.partitionBy()) for power in (2, 1))
    )
    chain_window = Window.orderBy("week")
    effective_weeks_df = chain_volume_df.withColumn("usual", typical_volume).select(
        "week",
        *(
            try_divide(
                F.sum("trade").over(chain_window.rowsBetween(-lookback, 0)), "usual"
            ).alias(f"{rate}_weeks")
            for rate, lookback in RATE_LOOKBACK_WEEKS.items()
        ),
    )

    shelf_window = Window.partitionBy(*SHELF_KEY).orderBy("week")
    season_units = sort_array(
        collect_list(clipped_units).over(
            shelf_window.rowsBetween(-RATE_LOOKBACK_WEEKS["season_rate"], 0)
        )
    )
    rolling_df = weekly_df.withColumns(
        {
            rate: F.sum(clipped_units).over(shelf_window.rowsBetween(-lookback, 0))
            for rate, lookback in RATE_LOOKBACK_WEEKS.items()
        }
        | {
            "last_week": clipped_units,
            "season": season_units,
            "next_units": lead("units").over(shelf_window),
        }
    )
    rates_df = lookup(
        rolling_df,
        effective_weeks_df,
        ["week"],
        "inner",
        spread_by=SHELF_KEY,
        max_bytes=FIXED_TABLE_BYTES,
    ).withColumns(
        {
            rate: col(rate) / greatest(f"{rate}_weeks", lit(1.0))
            for rate in RATE_LOOKBACK_WEEKS
        }
        | {
            "season_median": expr(
                "(season[int((size(season) - 1) / 2)] + season[int(size(season) / 2)]) / 2"
            )
        }
    )
    product_window = Window.partitionBy("product_code", "week")
    recent_units, typical_units = (
        F.sum(name).over(product_window) + TREND_DAMPING
        for name in ("last_week", "season_rate")
    )
    return rates_df.withColumn(
        "rate_with_trend", col("season_rate") * recent_units / typical_units
    )


def build_shelf_features(events_df: DataFrame, history_end: date) -> DataFrame:
    """Materialize the features for training and inference, one row per shelf and week up to `history_end`."""
    return materialize(
        _compute_features(materialize(aggregate_weekly_units(events_df, history_end)))
    )


def train(tables: TableSet, features_df: DataFrame) -> None:
    """Fit and save a model that predicts each week's units from the previous week's features.

    Training is skipped if there are no examples. Sales variance grows with volume, so high-volume shelves are
    down-weighted to keep them from dominating the fit.
    """
    train_df = features_df.where("week < 0").selectExpr(
        *FEATURES, "double(next_units) AS label", "1 / (1 + season_rate) AS weight"
    )
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=0.001)
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    )
    if not train_df.isEmpty():
        save_model(tables, MODEL_NAME, pipeline.fit(train_df))


def predict_weekly_rates(tables: TableSet, features_df: DataFrame) -> DataFrame:
    """Add next week's predicted `weekly_rate` to each shelf's latest features, using `season_rate` without a model."""
    model = load_model(tables, MODEL_NAME)
    latest_df = features_df.where("week = 0")
    predictions_df = (
        model.transform(latest_df)
        if model
        else latest_df.withColumn("prediction", col("season_rate"))
    )
    return predictions_df.withColumn("weekly_rate", greatest("prediction", lit(0.0)))


def forecast(tables: TableSet, features_df: DataFrame) -> DataFrame:
    """Return the saved model's forecast per shelf, with the actual units and last week's units as a baseline.

    The model predicts a sales rate. The forecast is the median count at that rate, which minimizes absolute error.
    """
    return predict_weekly_rates(tables, features_df).selectExpr(
        *SHELF_KEY,
        "double(floor(weekly_rate + 1 / 3)) AS forecast_units",
        "units AS baseline_units",
        "next_units AS actual_units",
    )


def train_and_forecast(
    tables: TableSet, events_df: DataFrame, history_end: date
) -> DataFrame:
    """Write a new model, its forecast, and the forecast and baseline errors in one commit; return the forecast."""
    features_df = build_shelf_features(events_df, history_end)
    train(tables, features_df)
    forecast_df = tables.replace(FORECAST_TABLE, forecast(tables, features_df))
    metrics_df = forecast_df.agg(
        count("*").alias("shelves"),
        total(expr("abs(forecast_units - actual_units)")).alias("forecast_error"),
        total(expr("abs(baseline_units - actual_units)")).alias("baseline_error"),
    )
    tables.append(
        FORECAST_ERROR_TABLE, metrics_df.withColumn("history_end", lit(history_end))
    )
    tables.commit()
    return forecast_df
