"""Suggested supplier orders match hand-calculated expected values."""

from datetime import date

import pytest

from stockloom.forecasting import replenishment
from stockloom.forecasting.queries import replenishment_orders
from tests.chain import make_docket, sale, write_extracts
from tests.support import rows


def test_replenishes_to_target_stock_in_whole_cartons(spark):
    # At 8 units a week, two-week demand has mean 16 and standard deviation 4, so the target is 16 + 1.645 * 4, or 23.
    stock_by_store = {"full": 23, "one_short": 22, "two_cartons": 11, "overdrawn": -5}
    rates = [(store, "P1", 8.0) for store in [*stock_by_store, "new"]] + [
        ("quiet", "P1", 0.01)
    ]
    rates += [("new", item, 8.0) for item in ("P2", "P3", "P4")]
    key_schema = "store_code string, product_code string"
    lines = replenishment.order_lines(
        spark.createDataFrame(rates, f"{key_schema}, weekly_rate double"),
        spark.createDataFrame(
            [(store, "P1", qty) for store, qty in stock_by_store.items()],
            f"{key_schema}, in_store_quantity long",
        ),
        spark.createDataFrame(
            [("P1", "SUP", 6), ("P2", "SUP", 0), ("P3", None, None)],
            "item_no string, supplier_id string, units_per_carton int",
        ),
        cover_days=14,
        service_level=0.95,
    )
    assert rows(lines) == [
        ("new", "P1", "SUP", 8.0, 0, 23, 4, 24, None),
        ("new", "P2", "SUP", 8.0, 0, 23, None, None, "bad_carton_size"),
        ("new", "P3", None, 8.0, 0, 23, None, None, "no_supplier"),
        ("new", "P4", None, 8.0, 0, 23, None, None, "no_supplier"),
        ("one_short", "P1", "SUP", 8.0, 22, 23, 1, 6, None),
        ("overdrawn", "P1", "SUP", 8.0, 0, 23, 4, 24, None),
        ("two_cartons", "P1", "SUP", 8.0, 11, 23, 2, 12, None),
    ]


def test_orders_are_derived_from_sales_and_deliveries_and_persisted(
    spark, tmp_path, output_dir, reopen
):
    # Both stores sold 7 units in their only week of history. The ten-day target is 10 + 1.645 * sqrt(10), or 15.
    # Store A has 1 unit on hand and store B has 33.
    source_dir = write_extracts(
        tmp_path,
        delivery_dockets=[
            make_docket(1, "A", {"P001": 2}, 0),
            make_docket(2, "B", {"P001": 10}, 0),
        ],
        till_lines=[sale(1, "A", "P001", 7, 5), sale(2, "B", "P001", 7, 5)],
    )
    suggested_orders = rows(
        replenishment_orders(
            spark, source_dir, output_dir, history_end=date(2026, 4, 22)
        )
    )
    assert suggested_orders == [("SA", "P001", "SUP-01", 7.0, 1, 15, 4, 16, None)]
    assert rows(reopen().read(replenishment.SUGGESTED_ORDERS_TABLE)) == suggested_orders


@pytest.mark.parametrize("cover_days, service_level", [(0, 0.9), (7, 1.0)])
def test_rejects_invalid_replenishment_policy(cover_days, service_level):
    with pytest.raises(ValueError, match="service level"):
        replenishment.order_lines(None, None, None, cover_days, service_level)
