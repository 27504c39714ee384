"""Tests that order-dependent jobs match a serial reference, including when their queues are split into blocks."""

import pytest

from stockloom.checkout import in_turn, queries
from stockloom.quality.queries import replay_till_receipts
from stockloom.settings import ROWS_PER_GROUP_CONF
from stockloom.sources.operations import Operations
from tests import serial
from tests.chain import (
    at,
    make_basket,
    choice,
    make_docket,
    make_order_line,
    sale,
    shelf,
    make_stock_check,
    make_web_item,
)
from tests.support import Stop, assert_matches_schema, rows, settings

JOBS = {
    "allocation": (queries.allocate_first_come, serial.allocations),
    "checkout": (queries.checkout_bags_in_turn, serial.checkouts),
    "chosen": (queries.checkout_at_chosen_point, serial.chosen_checkouts),
    "tills": (replay_till_receipts, serial.refused_receipts),
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_matches_serial_reference(spark, request, job, data):
    query, reference_impl = JOBS[job]
    source_dir = request.getfixturevalue(data)
    result_df = query(spark, source_dir)
    assert_matches_schema(result_df, query.__name__)
    assert rows(result_df) == reference_impl(source_dir) != []


@pytest.mark.parametrize("job", JOBS)
def test_matches_serial_reference_when_large_queues_are_split(spark, messy_dir, job):
    query, reference_impl = JOBS[job]
    with settings(spark, {ROWS_PER_GROUP_CONF: "3"}):
        assert rows(query(spark, messy_dir)) == reference_impl(messy_dir)


def test_rejected_receipt_leaves_stock_for_later_receipt(spark, extracts):
    sources = extracts(
        delivery_dockets=[make_docket(1, "A", {"P001": 1}, 0)],
        till_lines=[
            sale(1, "A", "P001", 4, 1),
            sale(1, "A", "P002", 1, 3, line_no=2),
            sale(2, "A", "P001", 4, 2),
        ],
    )
    assert rows(replay_till_receipts(spark, sources.folder)) == [("SA", 1, 2, 2, 5, 1)]


def test_allocation_skips_oversized_request_and_fills_later_smaller_request(
    spark, extracts
):
    sources = extracts(
        store_stock=[
            shelf("A", "P001", 1),
            shelf("B", "P001", 2),
            shelf("C", "P001", 2),
        ],
        baskets=[
            make_basket(1, "A", {"P001": 2}),
            make_basket(2, "A", {"P001": 3}),
            make_basket(3, "B", {"P001": 1}),
        ],
    )
    allocations = rows(
        queries.allocate_first_come(spark, sources.folder),
        "basket_id",
        "source_cp_code",
        "shelf_left",
    )
    assert allocations == [(1, "CP-B", 0), (2, None, None), (3, "CP-A", 0)]


@pytest.mark.parametrize("length", [6, 500])
def test_basket_dependency_chain_alternates_paid_and_blocked(extracts, length):
    sources = extracts(
        store_stock=[shelf("A", f"P{i}", 1) for i in range(length + 1)],
        baskets=[
            make_basket(i, "A", {f"P{i}": 1, f"P{i + 1}": 1}) for i in range(length)
        ],
    )
    outcomes = rows(
        in_turn.decide_serial_checkouts(sources)
        .select("basket_id", "outcome")
        .distinct()
    )
    assert outcomes == list(enumerate(["paid", "blocked"] * (length // 2)))


def test_matches_serial_reference_when_large_contention_group_shrinks_to_one_queue(
    spark, messy_dir
):
    with settings(spark, {ROWS_PER_GROUP_CONF: "15"}):
        assert rows(
            queries.checkout_bags_in_turn(spark, messy_dir)
        ) == serial.checkouts(messy_dir)


def test_long_chains_sharing_only_uncontended_item_are_resolved_independently(
    spark, extracts
):
    basket_ids = [
        100 * chain_id + position for chain_id in range(30) for position in range(40)
    ]
    sources = extracts(
        store_stock=[
            shelf("A", "plenty", 5000),
            *(shelf("A", f"P{i}", 1) for i in range(3000)),
        ],
        baskets=[
            make_basket(i, "A", {"plenty": 1, f"P{i}": 1, f"P{i + 1}": 1})
            for i in basket_ids
        ],
    )
    with settings(spark, {ROWS_PER_GROUP_CONF: "120"}):
        outcomes = rows(
            in_turn.decide_serial_checkouts(sources)
            .select("basket_id", "outcome", "contest")
            .distinct()
        )
    assert [row[:2] for row in outcomes] == [
        (i, "blocked" if i % 2 else "paid") for i in basket_ids
    ]
    assert len({group_id for *_, group_id in outcomes}) == 30


def test_chosen_pickup_point_must_still_stock_part_of_basket_at_checkout(
    extracts, reopen, stop_at_commit
):
    sources = extracts(
        store_stock=[
            shelf("A", "P001", 5),
            shelf("C", "P001", 1),
            shelf("B", "P002", 1),
        ],
        baskets=[
            make_basket(1, "A", {"P001": 1}),
            make_basket(2, "A", {"P001": 1, "P002": 1}),
            make_basket(3, "A", {"P001": 1, "P002": 1}),
        ]
        + [
            make_basket(4, "A", {"P001": 0}),
            make_basket(5, "A", {"P001": 1}, status="checked_out"),
            make_basket(6, "A", {"P001": 1}),
        ],
        pickup_choices=[
            choice(1, "A", 0),
            choice(1, "C", 2),
            choice(2, "C", 1),
            choice(3, None, 3),
        ]
        + [choice(4, "A", 0), choice(5, "A", 0)],
    )

    def run_checkout():
        return rows(
            in_turn.check_out_with_choices(
                Operations(reopen(), sources), sources["pickup_choices"], at(9)
            )
        )

    stop_at_commit()
    with pytest.raises(Stop):
        run_checkout()
    assert run_checkout() == [
        (1, None, None, "CP-C", None, None, None, "refused", "not_offered"),
        (2, "P001", 1, "CP-C", "CP-C", "CP-C", "available", "paid", None),
        (2, "P002", 1, "CP-C", "CP-C", "CP-B", "available", "paid", None),
        (3, "P001", 1, None, "CP-A", "CP-A", "available", "blocked", None),
        (3, "P002", 1, None, "CP-A", None, "unavailable", "blocked", None),
        (4, None, None, "CP-A", None, None, None, "refused", "empty_bag"),
        (5, None, None, "CP-A", None, None, None, "refused", "not_open"),
    ]
    updated_sources = Operations(reopen(), sources).sources
    assert rows(updated_sources["baskets"].where("status = 'open'"), "basket_id") == [
        (1,),
        (3,),
        (4,),
        (6,),
    ]
    assert rows(
        updated_sources["checkout_items"].select("basket_id", "outcome").distinct()
    ) == [(2, "paid"), (3, "blocked")]


@pytest.mark.parametrize("job", ["allocation", "checkout"])
def test_no_stock_is_allocated_without_collection_points(spark, extracts, job):
    sources = extracts(
        store_codes=[],
        store_stock=[shelf("A", "P001", 5)],
        baskets=[make_basket(1, "A", {"P001": 1})],
    )
    query, _ = JOBS[job]
    assert rows(
        query(spark, sources.folder), "basket_id", "pickup_cp_code", "source_cp_code"
    ) == [(1, None, None)]


def test_checkout_creates_orders_and_reserves_stock_only_for_paid_baskets(
    extracts, reopen
):
    sources = extracts(
        store_stock=[shelf("A", "P001", 3), shelf("B", "P002", 1)],
        web_products=[make_web_item("P001", 1), make_web_item("P002", 6)],
        baskets=[
            make_basket(1, "A", {"P001": 2, "P002": 1}),
            make_basket(2, "A", {"P001": 1, "P002": 1}),
        ],
        reservation_changes=make_order_line(40, "C", "C", "P002", 1, held=0),
        checkout_items=[make_stock_check(70, "A", "P001", 9, 0)],
    )
    in_turn.check_out(Operations(reopen(), sources), at(5))

    updated_sources = Operations(reopen(), sources).sources
    assert rows(updated_sources["baskets"], "basket_id", "status") == [
        (1, "checked_out"),
        (2, "open"),
    ]
    assert rows(
        updated_sources["store_stock"], "in_store_quantity", "reserved_quantity"
    ) == [(0, 1), (1, 2)]
    assert rows(updated_sources["web_products"], "item_no", "available_quantity") == [
        ("P001", 0),
        ("P002", 5),
    ]
    attempts_df = (
        updated_sources["checkout_items"]
        .select("attempt_no", "outcome", "order_no")
        .distinct()
    )
    assert rows(attempts_df) == [
        (70, "blocked", None),
        (71, "paid", 41),
        (73, "blocked", None),
    ]
    reservations = rows(
        updated_sources["reservation_changes"],
        "web_order_ref",
        "web_line_no",
        "status",
        "store_no",
        "pickup_store_no",
    )
    assert reservations[1:] == [
        ("41", 1, "held", "0A", "0A"),
        ("41", 2, "held", "0B", "0A"),
    ]
