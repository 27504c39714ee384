"""Advancing or cancelling orders atomically updates order lines, stock and the warehouse feed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stockloom.orders import actions, lines
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.warehouse.events import compute_shelf_balances
from stockloom.warehouse.state import DerivedWarehouse
from tests.chain import at, cancellation, make_docket, make_order_line, shelf
from tests.support import Stop, rows


@pytest.fixture
def operations(extracts, reopen):
    """Return an `Operations` factory seeded with two orders.

    Order 1 is ready at store A. Order 2 has one line ready at store B and one awaiting transfer there.
    """
    sources = extracts(
        delivery_dockets=[
            make_docket(1, "A", {"P001": 2}, 0),
            make_docket(2, "B", {"P002": 1}, 0),
        ],
        reservation_changes=make_order_line(1, "A", "A", "P001", 1, held=1)
        + make_order_line(2, "B", "B", "P002", 1, held=1)
        + make_order_line(2, "A", "B", "P001", 2, line_no=2, held=1),
        store_stock=[
            shelf("A", "P001", 5, reserved=3),
            shelf("B", "P002", 3, reserved=1),
        ],
    )
    return lambda: Operations(reopen(), sources)


def read_live_stock(operations):
    return rows(
        operations.sources["store_stock"],
        "store_no",
        "item_no",
        "in_store_quantity",
        "reserved_quantity",
    )


def test_order_is_collected_only_after_all_lines_arrive(operations):
    def advance_order(hours):
        return rows(
            actions.advance_orders(operations(), at(hours), orders=["2"]),
            "web_line_no",
            "next_status",
        )

    assert advance_order(2) == [(2, "in_transit")]
    with pytest.raises(ValueError, match="in transit: 2"):
        actions.cancel_orders(operations(), ["1", "2"], "Changed mind", at(2.5))
    assert advance_order(3) == [(2, "arrived")]
    assert read_live_stock(operations()) == [
        ("0A", "P001", 5, 1),
        ("0B", "P001", 0, 2),
        ("0B", "P002", 3, 1),
    ]
    assert advance_order(4) == [(1, "collected"), (2, "collected")]

    assert read_live_stock(operations()) == [
        ("0A", "P001", 5, 1),
        ("0B", "P001", 0, 0),
        ("0B", "P002", 3, 0),
    ]
    rebuilt_balances = compute_shelf_balances(
        DerivedWarehouse(operations().sources).events
    )
    assert rows(rebuilt_balances) == [
        ("SA", "P001", 5, 1),
        ("SB", "P001", 0, 0),
        ("SB", "P002", 3, 0),
    ]


def test_cancelled_line_is_restocked_at_its_current_store(operations):
    cancelled_lines = actions.cancel_orders(operations(), ["2"], "Changed mind", at(2))
    assert rows(cancelled_lines, "web_line_no", "restock_store_no") == [
        (1, "0B"),
        (2, "0A"),
    ]
    assert read_live_stock(operations()) == [("0A", "P001", 7, 1), ("0B", "P002", 4, 0)]


def test_cancel_overdue_is_atomic_and_idempotent(operations, stop_at_commit):
    assert actions.cancel_overdue(operations(), at(73)).isEmpty()
    stock_before = read_live_stock(operations())
    stop_at_commit()
    with pytest.raises(Stop):
        actions.cancel_overdue(operations(), at(74))
    assert read_live_stock(operations()) == stock_before

    assert rows(
        actions.cancel_overdue(operations(), at(74)), "web_order_ref", "ready_at"
    ) == [("1", at(1))]
    assert actions.cancel_overdue(operations(), at(999)).isEmpty()
    assert read_live_stock(operations()) == [("0A", "P001", 6, 2), ("0B", "P002", 3, 1)]


def test_merge_is_independent_of_batch_boundaries_and_replays(spark, messy_dir, reopen):
    changes = Extracts(spark, messy_dir)["reservation_changes"]
    tables = reopen()
    for bucket in (2, 0, 2, 1):
        lines.merge_changes(
            tables,
            changes.where(pmod(F.hash("status", "captured_at"), lit(3)) == bucket),
        )
    assert rows(tables.read(lines.ORDER_LINES)) == rows(
        lines.get_current_lines(changes)
    )
    assert rows(tables.read(lines.UNKNOWN_STATUSES)) == rows(
        changes.where("status = 'HELD'").distinct()
    )


def test_cancellation_requests_are_applied_sequentially(extracts, reopen):
    sources = extracts(
        reservation_changes=make_order_line(1, "A", "B", "P001", 2, held=0)
        + make_order_line(
            1, "C", "B", "P001", 1, line_no=2, held=0, in_transit=1, arrived=2
        )
        + make_order_line(1, "A", "B", None, 1, line_no=3, held=0)
        + make_order_line(2, "A", "B", "P001", 1, held=0, in_transit=1)
        + make_order_line(3, "A", "A", "P001", 4, held=0),
        store_stock=[shelf("A", "P001", 10, reserved=6)],
        cancellation_requests=[
            cancellation(9, 1, 3, reason=None),
            cancellation(5, 1, 4, ""),
            cancellation(6, 1, 4),
        ]
        + [
            cancellation(1, 2, 5, reason=None),
            cancellation(2, 3, 6),
            cancellation(2, 3, 6),
            cancellation(3, None, 7),
        ],
    )

    def process_requests():
        return actions.handle_cancellations(
            Operations(reopen(), sources), sources["cancellation_requests"], at(8)
        )

    null_fields = (None,) * 7
    assert rows(process_requests()) == [
        (1, "2", "in_transit", *null_fields),
        (2, "3", "cancelled", 1, "P001", 4, "0A", 16, at(6), "Changed mind"),
        (3, None, "nothing_to_cancel", *null_fields),
        (5, "1", "cancelled", 1, "P001", 2, "0A", 16, at(4), ""),
        (5, "1", "cancelled", 2, "P001", 1, "0B", 1, at(4), ""),
        (5, "1", "cancelled", 3, None, 1, "0A", None, at(4), ""),
        (6, "1", "nothing_to_cancel", *null_fields),
        (9, "1", "no_reason", *null_fields),
    ]
    assert process_requests().where("result = 'cancelled'").isEmpty()
    assert read_live_stock(Operations(reopen(), sources)) == [
        ("0A", "P001", 16, 0),
        ("0B", "P001", 1, -1),
    ]
