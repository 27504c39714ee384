"""Verify that every query expressible in SQL exactly matches the result of its SQL definition."""

import pytest

from stockloom.catalog import get_named_queries
from stockloom.definitions import list_definition_names, build_definition_sql
from stockloom.sources.schemas import SOURCE_SCHEMAS
from tests.chain import write_extracts
from tests.support import assert_equals_sql, assert_matches_schema, get_physical_plan

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if name in list_definition_names()
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_messy_extracts(spark, messy_dir, name):
    result = QUERIES[name](spark, messy_dir)
    assert_matches_schema(result, name)
    assert_equals_sql(result, build_definition_sql(name), messy_dir)
    assert not any(
        node in get_physical_plan(result)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_stock_events",
        "stock_by_store",
        "daily_sales",
        "blocked_checkouts",
        "open_order_lines",
        "pickup_options",
    ],
)
def test_matches_sql_on_sample_extracts(spark, sample_dir, name):
    assert_equals_sql(
        QUERIES[name](spark, sample_dir), build_definition_sql(name), sample_dir
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "blocked_checkouts",
        "checkout_open_bags",
        "low_stock_by_store",
        "price_receipts",
        "product_history",
        "refresh_interval_comparison",
        "stockout_spells",
    ],
)
def test_matches_sql_with_skewed_keys_split_and_broadcast_disabled(
    spark, messy_dir, name
):
    assert_equals_sql(
        QUERIES[name](spark, messy_dir), build_definition_sql(name), messy_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_warehouse",
        "owner_overview",
        "website_staleness",
        "lost_sales",
        "refresh_interval_comparison",
    ],
)
def test_matches_sql_on_empty_extracts(spark, tmp_path, name):
    empty_dir = write_extracts(tmp_path, **{table: [] for table in SOURCE_SCHEMAS})
    assert_equals_sql(
        QUERIES[name](spark, empty_dir), build_definition_sql(name), empty_dir
    )
