"""Tests for jobs that resume from an earlier run's stored state after routine data steward changes."""

import pytest
from pyspark.sql.functions import get_json_object

from stockloom.plans import build, onboarding
from stockloom.warehouse import balances, deliveries, load, queries, staging
from stockloom.warehouse.events import compute_shelf_balances
from tests.chain import (
    MASTER_DATA,
    at,
    make_docket,
    listed,
    make_order_line,
    sale,
    shelf,
    make_store_rows,
    make_sync_run,
)
from tests.support import Stop, rows


def read_stored_balances(tables):
    return rows(
        tables.read(balances.BALANCES),
        "store_code",
        "product_code",
        "in_store_quantity",
        "reserved_quantity",
    )


def test_balances_stay_correct_when_old_record_becomes_valid(
    spark, extracts, output_dir
):
    sales = [
        sale(1, "A", "P002", 7, 0),
        sale(2, "A", "P001", 1, 5),
        sale(3, "A", "P001", 10, 200),
    ]
    queries.maintain_stock_balances(
        spark, extracts(till_lines=sales, item_list=[listed("P001")]).folder, output_dir
    )
    result = queries.maintain_stock_balances(
        spark, extracts(till_lines=sales).folder, output_dir
    )
    assert rows(result, "product_code", "in_store_quantity", "last_action") == [
        ("P001", -11, "kept"),
        ("P002", -7, "inserted"),
    ]


def test_refresh_after_backfill_counts_only_events_entered_by_refresh_time(
    extracts, reopen
):
    sources = extracts(
        item_list=[listed("P001"), listed("P002", 168)],
        till_lines=[sale(1, "A", "P002", 1, 0), sale(5, "A", "P003", 1, 2)]
        + [
            sale(sale_no, "A", "P001", 1, hours)
            for sale_no, hours in [(2, 5), (3, 30), (4, 170)]
        ],
        sync_runs=[
            make_sync_run(sync_no, hours)
            for sync_no, hours in enumerate([1, 10, 40, 180, 200])
        ],
    )
    load.backfill_weekly(reopen(), sources)
    load.add_items(
        reopen(), sources, load.find_unlisted_items(sources), "steward", at(190)
    )
    warehouse = build.update(reopen(), sources)
    assert rows(warehouse.refresh_runs, "sync_no", "events_processed") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
    ]
    assert read_stored_balances(reopen()) == rows(
        compute_shelf_balances(warehouse.events)
    )


def test_record_with_null_key_is_quarantined_once(extracts, reopen):
    null_key_sale = sale(2, "A", "P001", 1, 1, line_no=None)
    sources = extracts(
        till_lines=[sale(1, "A", "P001", 1, 0), null_key_sale, null_key_sale]
    )
    tables = reopen()
    load.load_pass(tables, sources)
    load.load_pass(tables, sources)
    assert rows(tables.read(load.FACT_TABLE), "source_ref") == [
        ("STORE:receipt 1 line 1",)
    ]
    quarantined = rows(
        tables.read(staging.KEYLESS_RECORDS),
        "feed",
        "reason",
        get_json_object("record", "$.sale_no"),
    )
    assert quarantined == [("till_lines", "missing_line_no", "2")]


def test_store_onboarding_loads_pending_history_exactly_once(
    spark, extracts, reopen, stop_at_commit
):
    sources = extracts(
        store_codes=MASTER_DATA["store_codes"][3:]
        + [row | {"store_code": None} for row in make_store_rows("A")],
        delivery_dockets=[
            make_docket(1, "A", {"P001": 2}, 0),
            make_docket(2, "B", {"P001": 1}, 0),
        ],
        till_lines=[sale(1, "A", "P001", 3, 1)],
        reservation_changes=make_order_line(1, "B", "A", "P001", 1, held=2),
        store_stock=[shelf("A", "P001", 5), shelf("B", "P001", 3, reserved=1)],
    )
    mappings = [
        ("STORE", "0A", "SA"),
        ("SUPPLY", "DOCK-A", "SA"),
        ("ONLINE", "CP-A", "SB"),
        ("STORE", "0Z", "SZ"),
    ]
    approvals = spark.createDataFrame(
        mappings, "source_system string, source_code string, store_code string"
    )
    build.build(reopen(), sources)

    def run_onboarding():
        return rows(
            onboarding.onboard_stores(reopen(), sources, approvals, "steward", at(5))
        )

    stop_at_commit()
    with pytest.raises(Stop):
        run_onboarding()
    assert run_onboarding() == [
        (
            "0A",
            "P001",
            "SA",
            2,
            5,
            0,
            "not in warehouse - unmapped store code",
            "match",
        ),
        ("0B", "P001", "SB", 1, 3, 1, "quantity differs", "match"),
    ]
    rejected = rows(
        reopen().read(onboarding.REJECTED_APPROVALS), "source_code", "refusal"
    )
    assert rejected == [("0Z", "unknown_code"), ("CP-A", "store_code_in_use")]
    assert [row[3] for row in run_onboarding()] == [0, 0]
    assert read_stored_balances(reopen()) == [
        ("SA", "P001", 5, 0),
        ("SB", "P001", 3, 1),
    ]
    store_keys = rows(reopen().read("dim_store"), "store_key", "store_code")
    assert store_keys == [(1, "ONLINE"), (2, "SB"), (3, "SC"), (4, "SA")]


def test_rejected_docket_does_not_block_its_order_and_booking_is_idempotent(
    extracts, reopen
):
    same_order = {"supplier_order_no": "PO-1"}
    sources = extracts(
        delivery_dockets=[
            make_docket(1, "A", {"P001": 1, "P002": 0}, 0),
            make_docket(
                2, "A", {}, 1, item_nos=["P001", "P001"], cartons=[1, 2], **same_order
            ),
            make_docket(3, "A", {"P001": 9}, 2, **same_order),
            make_docket(4, "A", {"P001": 1}, 3, cartons=[1, 1]),
            make_docket(5, "Z", {"P001": 1}, 4, delivered_at_utc=None),
            make_docket(6, "Z", {"P404": 1}, 5),
            make_docket(7, "B", {"P404": 0, "P001": 1}, 6),
        ]
    )
    for _ in range(2):
        assert rows(
            deliveries.receive(reopen(), sources), "delivery_no", "result", "units"
        ) == [
            (1, "bad_cartons", None),
            (2, "booked", 12),
            (3, "duplicate_order", None),
            (4, "bad_lists", None),
            (5, "missing_time", None),
            (6, "unknown_location", None),
            (7, "unknown_item", None),
        ]
    assert rows(reopen().read(deliveries.BOOKED_LINES), "line_no", "units") == [
        (1, 4),
        (2, 8),
    ]
    deliveries.receive(
        reopen(),
        extracts(delivery_dockets=[make_docket(8, "A", {"P001": 1, "P002": 1}, 9)]),
    )
    assert rows(reopen().read(deliveries.RECEIVED_STOCK)) == [
        ("0A", "P001", 16),
        ("0A", "P002", 4),
    ]
