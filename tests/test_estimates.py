"""Check sketch estimates against their error bounds and evaluate models on held-out data."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from math import ceil, isfinite

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from stockloom.forecasting import block_risk, demand
from stockloom.forecasting.queries import checkout_block_risk, demand_forecast
from stockloom.orders.queries import order_stage_quantiles
from stockloom.reports.queries import capture_lag_quantiles, distinct_receipts_estimate
from stockloom.sources.tables import TableSet
from stockloom.warehouse.state import from_extracts
from tests.chain import sale, make_stock_check
from tests.support import run_sql_definition, rows

HISTORY_END = date(2026, 4, 22)
TRAIN_BEFORE = datetime(2026, 4, 10, tzinfo=UTC)


@pytest.fixture(params=["larger_sample_dir", "messy_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantiles(estimates, values, probabilities, rank_error):
    def exact_quantile(probability):
        return sorted(values)[min(ceil(probability * len(values)), len(values)) - 1]

    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (
            exact_quantile(probability - rank_error) - 1e-6
            <= estimate
            <= exact_quantile(probability + rank_error) + 1e-6
        )


def test_order_stage_quantiles(spark, source_dir):
    stage_hours = defaultdict(list)
    for line in run_sql_definition("merge_reservations", source_dir):
        collected_at = line["closed_at"] if line["status"] == "collected" else None
        intervals = {
            "to_dispatch": (line["reserved_at"], line["dispatched_at"]),
            "in_transit": (line["dispatched_at"], line["arrived_at"]),
            "to_collect": (line["arrived_at"] or line["reserved_at"], collected_at),
        }
        for stage, (start, end) in intervals.items():
            if start and end and start <= end:
                stage_hours[line["pickup_store_no"], stage].append(
                    (end - start).total_seconds() / 3600
                )

    result = rows(order_stage_quantiles(spark, source_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(values) for key, values in stage_hours.items()
    }
    for store, stage, _, *estimates in result:
        assert_near_quantiles(
            estimates, stage_hours[store, stage], (0.5, 0.9, 0.95), rank_error=0.01
        )


def test_capture_lag_quantiles(spark, source_dir):
    lags = defaultdict(list)
    for event in run_sql_definition("load_stock_events", source_dir):
        captured_at = event["captured_at"].astimezone(UTC)
        lags[captured_at.date(), event["event_type"]].append(
            (captured_at - event["event_ts"]).total_seconds()
        )

    result = rows(capture_lag_quantiles(spark, source_dir))
    expected_counts = {
        key: (len(values), sum(lag > 180 for lag in values))
        for key, values in lags.items()
    }
    assert {row[:2]: row[2:4] for row in result} == expected_counts
    for day, event_type, _, _, *estimates in result:
        assert_near_quantiles(
            estimates, lags[day, event_type], (0.5, 0.95, 0.99), rank_error=0.005
        )


def test_distinct_receipts_estimate(spark, source_dir):
    categories = {
        row["product_code"]: row["category"]
        for row in run_sql_definition("listed_products", source_dir)
    }
    sales = defaultdict(list)
    for event in run_sql_definition("load_stock_events", source_dir):
        if event["event_type"] == "store_sale":
            store, category = event["store_code"], categories[event["product_code"]]
            for group_key in (
                (store, category),
                (store, None),
                (None, category),
                (None, None),
            ):
                sales[group_key].append(event)

    result = rows(distinct_receipts_estimate(spark, source_dir))
    expected = {
        group_key: (len(events), sum(event["units"] for event in events))
        for group_key, events in sales.items()
    }
    assert {row[:2]: row[2:4] for row in result} == expected
    for store, category, _, _, estimate in result:
        receipts = {event["source_ref"].split()[1] for event in sales[store, category]}
        assert estimate == pytest.approx(len(receipts), rel=0.05, abs=2)


def test_forecast_reports_baseline_and_actuals_for_every_shelf_with_history(
    spark, messy_dir
):
    keys_with_history = set()
    baseline = Counter()
    actual = Counter()
    for record in run_sql_definition("product_sales", messy_dir):
        key, days_after = (record["store_code"], record["product_code"]), (
            record["full_date"] - date(2026, 4, 23)
        ).days
        if days_after <= 0:
            keys_with_history.add(key)
        baseline[key] += record["units_sold"] * (-7 < days_after <= 0)
        actual[key] += record["units_sold"] * (0 < days_after <= 7)

    result = rows(demand_forecast(spark, messy_dir, history_end=date(2026, 4, 23)))
    assert {row[:2]: row[3:] for row in result} == {
        key: (baseline[key], actual[key]) for key in keys_with_history
    }
    assert all(isfinite(row[2]) and row[2] >= 0 for row in result)


def test_forecast_beats_previous_week_baseline_without_data_leakage(
    spark, larger_sample_dir, reopen
):
    events = from_extracts(spark, larger_sample_dir).numbered_events
    result = rows(demand.train_and_forecast(reopen(), events, HISTORY_END))
    forecast_error = sum(abs(forecast - actual) for *_, forecast, _, actual in result)
    baseline_error = sum(abs(baseline - actual) for *_, baseline, actual in result)
    assert forecast_error < 0.9 * baseline_error
    assert rows(reopen().read(demand.FORECAST_ERROR_TABLE)) == [
        (len(result), forecast_error, baseline_error, HISTORY_END)
    ]

    history_only = events.where(col("business_date") <= HISTORY_END)
    history_only_result = rows(
        demand.train_and_forecast(TableSet.open(spark, None), history_only, HISTORY_END)
    )
    assert [row[:3] for row in history_only_result] == [row[:3] for row in result]


def test_forecast_uses_full_sales_history(spark, extracts):
    """Two shelves have identical sales over the last twelve weeks, so only older sales can distinguish them."""
    weekly_units = {
        "A": [0] * 12 + [40] * 3,
        "B": [0] * 12 + [1] * 3,
        "C": ([40] * 3 + [0] * 12) * 3 + [40] * 3,
    }
    sales = [
        sale(
            100 * weeks_ago + ord(store),
            store,
            item_no,
            units,
            -168 * weeks_ago,
            line_no,
        )
        for store, history in weekly_units.items()
        for weeks_ago, units_sold in enumerate(history)
        for line_no, (item_no, units) in enumerate([("P001", units_sold), ("P002", 1)])
        if units
    ]
    forecasts = rows(
        demand_forecast(spark, extracts(till_lines=sales).folder).where(
            "product_code = 'P001'"
        )
    )
    assert [row[0] for row in forecasts] == ["SA", "SB", "SC"] and forecasts[0][
        2
    ] > forecasts[1][2]


def test_block_risk_ranks_holdout_checks_without_label_leakage(
    spark, larger_sample_dir, reopen
):
    records = from_extracts(spark, larger_sample_dir).staged("checkout_items")
    result = rows(block_risk.train_and_score(reopen(), records, TRAIN_BEFORE))
    blocked_scores, passed_scores = (
        np.array([risk for *_, actual, risk in result if actual == label])
        for label in (True, False)
    )
    roc_auc = (1 + np.sign(blocked_scores[:, None] - passed_scores).mean()) / 2
    assert roc_auc > 0.9
    assert rows(reopen().read(block_risk.SCORE_QUALITY_TABLE), "roc_area") == [
        (pytest.approx(roc_auc, abs=0.01),)
    ]

    masked_label = when(
        col("event_ts") >= TRAIN_BEFORE, regexp_replace("item_result", "^un", "")
    )
    masked_records = records.withColumn(
        "item_result", coalesce(masked_label, "item_result")
    )
    masked_result = rows(
        block_risk.train_and_score(
            TableSet.open(spark, None), masked_records, TRAIN_BEFORE
        )
    )
    assert [row[3] for row in masked_result] == pytest.approx(
        [row[3] for row in result]
    )


def test_block_risk_returns_probability_for_every_valid_holdout_check(spark, messy_dir):
    expected = sorted(
        (check["attempt_no"], check["item_no"], check["item_result"] == "unavailable")
        for check in run_sql_definition("stage_checkout_items", messy_dir)
        if check["event_ts"] and check["event_ts"] >= TRAIN_BEFORE
        if (check["units"] or 0) > 0
        and check["item_result"] in ("available", "unavailable")
    )
    result = rows(checkout_block_risk(spark, messy_dir))
    assert [row[:3] for row in result] == expected
    assert all(0 <= row[3] <= 1 for row in result)


@pytest.mark.parametrize("earlier", [0, 1])
def test_models_handle_empty_or_minimal_training_data(spark, extracts, earlier):
    source_dir = extracts(
        checkout_items=[make_stock_check(1, "A", "P001", 1, -500)] * earlier
        + [make_stock_check(2, "A", "P001", 1, 0)],
        till_lines=[sale(1, "A", "P001", 1, 0)] * earlier,
    ).folder
    [(risk,)] = rows(checkout_block_risk(spark, source_dir), "risk")
    assert 0 <= risk <= 1
    assert [
        units >= 0
        for (units,) in rows(demand_forecast(spark, source_dir), "forecast_units")
    ] == [True] * earlier


def test_distinct_receipts_estimate_omits_grand_total_without_sales(spark, extracts):
    assert rows(distinct_receipts_estimate(spark, extracts().folder)) == []
