"""Test report queries on small datasets, with expected rows calculated by hand from each rule's edge cases.

The queries use hour 248 as the current time, so the last seven business days start at hour 86.
"""

from decimal import Decimal

import pytest

from stockloom.catalog import get_named_queries
from tests.chain import (
    MASTER_DATA,
    at,
    make_basket,
    make_docket,
    listed,
    make_order_line,
    product,
    sale,
    shelf,
    make_stock_check,
    make_store_rows,
    make_sync_line,
    make_sync_run,
    make_web_item,
)
from tests.support import rows

PAID_RESULT = {"outcome": "paid", "item_result": "available"}


@pytest.fixture
def given(spark, extracts):
    """Provide a factory that writes extracts and returns a named-query runner with optional column selection."""

    def make_query_runner(**tables):
        extract_dir = extracts(**tables).folder
        return lambda name, *columns, **options: rows(
            get_named_queries()[name](spark, extract_dir, **options), *columns
        )

    return make_query_runner


def test_receipts_use_point_in_time_prices_and_are_rejected_atomically(given):
    query = given(
        product_changes=[product("P001", 0), product("P001", 10, "-1.50")],
        till_lines=[
            sale(1, "A", "P001", 2, 9),
            sale(1, "A", "P001", 1, 10, line_no=2),
            sale(1, "A", "P001", 2, 9),
        ]
        + [
            sale(2, "A", "P001", 1, 5),
            sale(2, "A", "P001", 1, -1, line_no=2),
            sale(2, "A", "P001", 0, 5, line_no=3),
        ],
    )
    assert query("price_receipts") == [
        (1, 2, 0, True, 3, Decimal("18.50")),
        (2, 3, 2, False, None, None),
    ]


def test_stock_as_of_compares_event_time_and_load_time_balances(given):
    query = given(
        delivery_dockets=[make_docket(1, "A", {"P001": 2, "P002": 1}, 0)],
        till_lines=[sale(1, "A", "P001", 3, 9, captured_at=at(11))]
        + [sale(2, "A", "P002", 1, 10), sale(3, "B", "P001", 1, 10)],
    )
    assert query("stock_as_of", moment=at(10)) == [
        ("SA", "P001", 5, 0, 8, 0, True),
        ("SA", "P002", 4, 0, 4, 0, False),
    ]


def test_stockouts_use_event_time_and_overdraws_use_load_order(given):
    query = given(
        delivery_dockets=[
            make_docket(1, "A", {"P001": 1, "P002": 1}, 1),
            make_docket(2, "A", {"P001": 1}, 4, captured_at=at(9)),
        ],
        till_lines=[
            sale(1, "A", "P001", 4, 2),
            sale(2, "A", "P001", 5, 5),
            sale(2, "A", "P002", 1, 5, line_no=2),
        ],
        checkout_items=[
            make_stock_check(1, "A", "P001", 1, 0),
            make_stock_check(2, "A", "P001", 1, 3),
        ],
    )
    stockouts = query("stockout_spells")
    assert stockouts == [
        (4, "SA", "P001", at(2), at(4), 7200, 1),
        (6, "SA", "P001", at(5), None, None, 0),
    ]
    overdraw_events = query(
        "overdraw_events",
        "event_id",
        "sale_no",
        "product_code",
        "shelf_after",
        "overdrawn",
    )
    assert overdraw_events == [(6, 2, "P001", -5, True), (7, 2, "P002", 3, False)]


def test_stock_reports_show_zero_low_and_negative_stock_with_seven_day_sales(given):
    query = given(
        delivery_dockets=[make_docket(1, "A", {"P001": 3, "P002": 1}, 0)],
        till_lines=[
            sale(1, "A", "P001", 4, 85),
            sale(2, "A", "P001", 1, 86),
            sale(3, "B", "P002", 2, 999),
        ]
        + [sale(4, "A", "P003", 1, 90)],
        reservation_changes=make_order_line(1, "A", "A", "P001", 3, held=100),
        checkout_items=[
            make_stock_check(1, "C", "P001", 9, 85),
            make_stock_check(2, "C", "P001", 9, 86),
        ],
        store_stock=[shelf("A", "P001", 4, reserved=3), shelf("A", "P002", 5)],
    )
    assert query(
        "stock_with_recent_sales",
        "store_code",
        "product_code",
        "sold_7_days",
        "stock_status",
    ) == [
        ("SA", "P001", 4, "Available"),
        ("SA", "P002", 0, "Available"),
        ("SB", "P001", 0, "Out of stock"),
        ("SB", "P002", 2, "Low stock"),
        ("SC", "P001", 0, "Out of stock"),
        ("SC", "P002", 0, "Out of stock"),
    ]
    assert query("stock_vs_sold") == [
        ("P001", "Item P001", 4, 3, 4, 2),
        ("P002", "Item P002", 2, 0, 2, 1),
    ]
    assert query("low_stock_by_store") == [
        ("SA", "Store A", 0, None, 3),
        ("SB", "Store B", 2, "P001, P002", 1),
        ("SC", "Store C", 2, "P001, P002", 2),
    ]
    assert query("low_stock_lines")[:2] == [
        ("SB", "P001", "Item P001", 0, 1, 2),
        ("SB", "P002", "Item P002", -2, 2, 2),
    ]
    assert query("owner_overview") == [
        (3, Decimal("15.00"), 3, Decimal("30.00"), 3, 3, 2, 1, 2, 1, 1, True)
    ]
    store_alerts = query("store_attention")
    assert store_alerts == [
        ("SA", "Store A", 0, 0, 1),
        ("SB", "Store B", 0, 1, 0),
        ("SC", "Store C", 1, 2, 0),
    ]


def test_classifies_blocked_baskets_as_reduced_recovered_or_abandoned(given):
    paid_retry = PAID_RESULT | {
        "basket_id": 1,
        "order_no": 50,
        "source_cp_code": "CP-B",
    }
    query = given(
        delivery_dockets=[
            make_docket(1, "A", {"P001": 1}, 0),
            make_docket(2, "B", {"P001": 1}, 0),
        ],
        sync_runs=[make_sync_run(1, 1)],
        sync_lines=[make_sync_line(1, "P001", 0, 8)],
        baskets=[make_basket(1, "A", {}, status="checked_out")],
        checkout_items=[
            make_stock_check(1, "A", "P001", 5, 2, website_qty_shown=8),
            make_stock_check(1, "A", "P002", 1, 2, item_result="available"),
            make_stock_check(2, "A", "P001", 4, 1, **paid_retry),
            make_stock_check(3, "A", "P001", 9, 4, website_qty_shown=10),
            make_stock_check(4, "Z", "P002", 2, 5),
            make_stock_check(5, "A", "P002", 2, 6, basket_id=4, **PAID_RESULT),
        ],
    )
    assert query("blocked_bag_recovery") == [
        (1, 2, 1, 6, 5, 4, "reduced"),
        (3, 1, 3, 9, 9, 0, "abandoned"),
        (4, 2, 4, 2, 2, 2, "recovered"),
    ]
    assert query("bag_attempts")[:2] == [
        (1, 1, at(2), 2, 1, False, 1, 2),
        (1, 2, at(1), 1, 0, True, 2, 2),
    ]
    assert [row[3:] for row in query("trace_blocked_checkouts")] == [
        ("split", 1, 1, "blocked", 8, 8, False, "checked_out", 2, 1),
        ("stale", 3, 3, "blocked", 8, 10, True, None, 1, 1),
    ]
    columns = (
        "attempt_no",
        "item_no",
        "bag_order_no",
        "source_cp_name",
        "load_status",
        "reason",
        "event_id",
    )
    assert query("checkout_attempt_detail", *columns)[:5] == [
        (1, "P001", 50, None, "loaded", None, 3),
        (1, "P002", 50, None, "skipped", None, None),
        (2, "P001", 50, "Store B", "skipped", None, None),
        (3, "P001", None, None, "loaded", None, 4),
        (4, "P002", None, None, "rejected", "unmapped_store", None),
    ]
    assert query(
        "checkout_attempt_detail", "item_no", "bag_order_no", attempt_no=1
    ) == [("P001", 50), ("P002", 50)]
    with pytest.raises(ValueError, match="no checkout attempt 99"):
        query("checkout_attempt_detail", attempt_no=99)


def test_shorter_refresh_interval_predicts_more_blocked_checkouts(given):
    query = given(
        delivery_dockets=[make_docket(1, "A", {"P001": 1}, -1)],
        till_lines=[sale(1, "A", "P001", 2, 7)],
        reservation_changes=make_order_line(1, "A", "A", "P001", 1, held=7.27),
        checkout_items=[make_stock_check(1, "A", "P001", 2, 7.28)],
    )
    expected = [
        (180, 1, 1, 2),
        (900, 1, 1, 2),
        (3600, 1, 0, 0),
        (21600, 1, 0, 0),
        (86400, 1, 0, 0),
    ]
    assert query("refresh_interval_comparison") == expected


def test_order_reports_cover_every_open_order_state(given):
    query = given(
        reservation_changes=make_order_line(1, "A", "A", "P001", 1, held=100)
        + make_order_line(2, "A", "A", "P001", 2, held=200)
        + make_order_line(2, "B", "A", "P002", 3, line_no=2, held=201)
        + make_order_line(3, "C", "A", "P001", 1, held=150, in_transit=151)
        + make_order_line(4, "C", "B", "P001", 1, held=10, in_transit=11, arrived=176)
        + make_order_line(5, "A", "A", "P001", 1, held=0, collected=1)
    )
    assert query("order_readiness") == [
        ("1", 1, 1, True, at(100), 0, True),
        ("2", 2, 1, False, None, 0, False),
        ("3", 1, 0, False, None, 1, False),
        ("4", 1, 1, True, at(176), 0, False),
    ]
    assert query("order_urgency") == [
        ("1", "SA", "Store A", 1, 1, at(100), 148 * 60, 0, 1),
        ("2", "SA", "Store A", 2, 5, at(200), 48 * 60, 1, 2),
        ("3", "SA", "Store A", 1, 1, at(150), 98 * 60, 2, 3),
        ("4", "SB", "Store B", 1, 1, at(10), 238 * 60, 3, 1),
    ]
    assert query("order_board", "order_ref", "product_name", "overdue") == [
        ("1", "Item P001", True),
        ("2", "Item P001", False),
        ("2", "Item P002", False),
        ("3", "Item P001", False),
        ("4", "Item P001", False),
    ]
    expected_workload = [
        ("SA", "Store A", 0, 1, 1, 1),
        ("SB", "Store B", 1, 0, 1, 0),
        ("SC", "Store C", 0, 0, 0, 0),
    ]
    assert query("store_workload") == expected_workload


def test_event_history_resolves_source_documents_and_sender_for_out_of_order_events(
    given,
):
    query = given(
        delivery_dockets=[make_docket(1, "A", {"P001": 1}, 0)],
        till_lines=[sale(7, "A", "P001", 1, 1)],
        reservation_changes=make_order_line(
            1, "A", "B", "P001", 1, held=2, arrived=3, in_transit=4
        ),
    )
    assert query(
        "event_history",
        "event_id",
        "event_label",
        "source_document",
        "supplier_name",
        "from_store_code",
    ) == [
        (1, "Supplier delivery", "PO-1", "Acme", None),
        (2, "In-store sale", "Receipt 7", None, None),
        (3, "Held for online order", None, None, None),
        (4, "Arrived at pickup store", None, None, "SA"),
        (5, "Sent to pickup store", None, None, None),
    ]


def test_out_of_order_transitions_are_flagged_and_do_not_regress_line_status(given):
    query = given(
        reservation_changes=make_order_line(
            1, "A", "B", "P001", 1, held=0, arrived=1, in_transit=2
        )
        + make_order_line(2, "A", "A", "P001", 1, held=0, collected=3) * 2
    )
    violations = [
        row[:5] for row in query("status_step_violations") if row[3] == "illegal_step"
    ]
    assert violations == [
        ("1", 1, "arrived", "illegal_step", "held"),
        ("1", 1, "in_transit", "illegal_step", "arrived"),
    ]
    states = query("stream_order_state")
    assert states == [
        ("1", 1, "arrived", True, 3, 2, at(2)),
        ("2", 1, "collected", False, 2, 0, at(3)),
    ]


def test_reconciles_paid_order_lines_with_reservations(given):
    def make_paid_line(order_no, item_no, quantity, source="CP-A"):
        return make_stock_check(
            order_no,
            "A",
            item_no,
            quantity,
            0,
            order_no=order_no,
            source_cp_code=source,
            **PAID_RESULT,
        )

    held_lines = [
        (1, "A", "A", "P001", 1),
        (2, "B", "A", "P002", 9),
        (3, "B", "A", "P001", 9),
        (4, "A", "A", "P001", 1),
    ]
    held_lines += [(5, "A", "B", "P001", 1), (6, "A", "A", "P001", 1)]
    query = given(
        checkout_items=[
            make_paid_line(1, "P002", 1),
            make_paid_line(4, "P001", 1, source=None),
        ]
        + [make_paid_line(order_no, "P001", 1) for order_no in (1, 2, 3, 5)],
        reservation_changes=[
            change for line in held_lines for change in make_order_line(*line, held=0)
        ],
    )
    assert query("reconcile_web_orders", "web_order_ref", "web_line_no", "finding") == [
        ("1", 1, "match"),
        ("1", 2, "not_held"),
        ("2", 1, "item_differs"),
        ("3", 1, "quantity_differs"),
        ("4", 1, "source_differs"),
        ("5", 1, "pickup_differs"),
        ("6", 1, "not_paid"),
    ]


def test_directories_show_latest_record_and_only_approved_codes(given):
    store, dock, collection_point = make_store_rows("A")
    query = given(
        store_codes=[
            store,
            dock,
            dock | {"source_code": "DOCK-A2"},
            collection_point | {"store_code": None},
        ],
        product_changes=[
            product("P001", 1, supplier_id=None),
            product("P001", 0, barcode="1"),
            product("P003"),
        ],
        web_products=[make_web_item("P003", 1), make_web_item("p001", 1)],
    )
    assert query("store_code_directory") == [("SA", "Store A", "0A", "DOCK-A2", None)]
    assert query("item_directory") == [
        (
            "P001",
            "Item P001",
            "Food",
            None,
            None,
            4,
            None,
            False,
            True,
            "steward",
            at(-2000),
        ),
        (
            "P003",
            "Item P003",
            "Food",
            None,
            "SUP-01",
            4,
            "P003",
            True,
            False,
            None,
            None,
        ),
    ]


def test_reconciles_website_quantities_with_store_stock_syncs_and_paid_orders(given):
    query = given(
        delivery_dockets=[make_docket(1, "A", {"P001": 1, "P002": 1}, 0)],
        store_stock=[
            shelf("A", "P001", 4),
            shelf("B", "P001", -1, reserved=5),
            shelf("C", "P001", 2),
        ],
        web_products=[
            make_web_item("P001", 6),
            make_web_item("P002", 1),
            make_web_item("P003", 0),
        ],
        sync_runs=[
            make_sync_run(1, 80),
            make_sync_run(2, 81),
            make_sync_run(3, 90),
            make_sync_run(4, 95, status="running"),
        ],
        sync_lines=[
            make_sync_line(1, "P001", 50, 9),
            make_sync_line(2, "P001", 11, 8),
            make_sync_line(2, "P002", 0, 4),
        ]
        + [make_sync_line(3, "P001", 8, 8), make_sync_line(4, "P001", 8, 0)],
        checkout_items=[
            make_stock_check(1, "A", "P001", 5, 90, **PAID_RESULT),
            make_stock_check(2, "A", "P001", 2, 91, **PAID_RESULT),
        ]
        + [
            make_stock_check(3, "A", "P002", 7, 91, **PAID_RESULT),
            make_stock_check(4, "A", "P001", 1, 92),
        ],
    )
    assert query("shelf_totals") == [("P001", 5, 2, 4)]
    assert query("unlisted_web_items", "item_no") == [("P003",)]
    assert query("website_accuracy_summary") == [(2, 2, 1, 1, 1, 2, 1, 2, 3)]
    assert query("website_number_audit") == [
        ("P001", at(90), 8, 2, 6, 6, False),
        ("P002", at(81), 4, 7, 0, 1, True),
        ("P003", None, 0, 0, 0, 0, False),
    ]


def test_open_basket_lines_pickup_options_and_checkout_outcomes(given):
    edits = [
        ("P001", 9),
        ("P002", 1),
        ("P003", 1),
        ("P001", 2),
        ("P003", 0),
        ("P002", None),
    ]
    query = given(
        baskets=[
            make_basket(
                1,
                "A",
                {},
                bag_edits=[
                    {"item_no": item_no, "quantity": units} for item_no, units in edits
                ],
            ),
            make_basket(2, "A", {"P001": 3, "p002": 1}),
            make_basket(3, "A", {"P001": 4}),
            make_basket(4, "A", {"P001": 1}, status="checked_out"),
        ],
        web_products=[make_web_item("P001", 3), make_web_item("P002", 0)],
        store_stock=[shelf("A", "P001", 2, reserved=9), shelf("B", "P002", 1)]
        + [shelf("C", "P001", 3), shelf("C", "P002", 1)],
    )
    assert query("open_bag_lines") == [
        (1, "P001", 2, 3, "ok"),
        (1, "P002", 1, 0, "above website number"),
        (2, "P001", 3, 3, "ok"),
        (2, "p002", 1, None, "not sold online"),
        (3, "P001", 4, 3, "above website number"),
    ]
    km_to_a = Decimal("0.00")
    km_to_b = Decimal("5.56")
    km_to_c = Decimal("44.48")
    distances = query("pickup_distances", "cp_code", "distance_km", "nearness", "bags")
    assert distances == [
        ("CP-A", km_to_a, 1, 4),
        ("CP-B", km_to_b, 2, 4),
        ("CP-C", km_to_c, 3, 4),
    ]
    assert [row[-1] for row in query("stores_with_stock")] == [
        ("CP-A", "CP-C"),
        ("CP-B", "CP-C"),
        ("CP-C",),
        (),
        (),
    ]
    assert query("pickup_options") == [
        (1, "CP-A", "Store A", 2, km_to_a, 1, 1, 0),
        (1, "CP-B", "Store B", 3, km_to_b, 1, 1, 0),
        (1, "CP-C", "Store C", 1, km_to_c, 2, 0, 0),
        (2, "CP-C", "Store C", 1, km_to_c, 1, 0, 1),
    ]
    assert query("checkout_open_bags") == [
        (1, "P001", 2, "CP-C", "CP-C", "available", False, "paid"),
        (1, "P002", 1, "CP-C", "CP-C", "available", False, "paid"),
        (2, "P001", 3, "CP-C", "CP-C", "available", False, "blocked"),
        (2, "p002", 1, "CP-C", None, "unavailable", None, "blocked"),
        (3, "P001", 4, "CP-A", None, "unavailable", None, "blocked"),
    ]


def test_reject_reason_is_first_failed_validation_rule(given):
    """Each order has all the invalid fields of the previous order, plus one that is validated earlier."""
    invalid_cases = [
        ("date_out_of_range", {"reserved_at": at(10**6)}),
        ("missing_time", {"reserved_at": None}),
        ("bad_quantity", {"quantity": 0}),
        ("unmapped_pickup", {"pickup_store_no": "0Y"}),
        ("store_not_in_dimension", {"store_no": "0W"}),
        ("item_not_in_dimension", {"item_no": "P404"}),
        ("unmapped_store", {"store_no": "0Z"}),
        ("unknown_item", {"item_no": "P003"}),
    ]
    changes = make_order_line(0, "A", "A", "P001", 2, held=0)
    for reason, overrides in invalid_cases:
        changes.append(changes[-1] | overrides | {"web_order_ref": reason})
    query = given(
        reservation_changes=changes,
        till_lines=[sale(1, "A", "P003", 5, 7)],
        item_list=[listed("P001"), listed("P404")],
        store_codes=MASTER_DATA["store_codes"]
        + make_store_rows("W", Decimal(1), store_code="ONLINE"),
    )
    rejected = query("rejected_records", "source_ref", "reason")
    assert rejected[:-1] == sorted(
        (f"STORE:order {reason} line 1 held", reason) for reason, _ in invalid_cases
    )
    assert query(
        "reject_backlog",
        "reason",
        "offending_value",
        "records",
        "units",
        "last_captured_at",
    ) == [
        ("bad_quantity", None, 1, 0, at(0)),
        ("date_out_of_range", None, 1, 2, at(0)),
        ("item_not_in_dimension", "P404", 1, 0, at(0)),
        ("missing_time", None, 1, 2, at(0)),
        ("store_not_in_dimension", "ONLINE", 1, 0, at(0)),
        ("unknown_item", "P003", 2, 5, at(7)),
        ("unmapped_pickup", "0Y", 1, 0, at(0)),
        ("unmapped_store", "0Z", 1, 0, at(0)),
    ]
