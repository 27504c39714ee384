"""Records are loaded as events exactly once, despite duplicates, late or invalid data, and interrupted runs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, day, when

from stockloom.warehouse import balances, dimensions, load, queries, refreshes, staging
from stockloom.warehouse.events import in_date_range, enforce_event_rules
from stockloom.warehouse.state import DerivedWarehouse
from stockloom.warehouse.stock_take import build_opening_dockets
from tests.chain import (
    at,
    make_docket,
    listed,
    make_order_line,
    product,
    sale,
    make_stock_check,
    make_store_rows,
    make_sync_line,
    make_sync_run,
)
from tests.support import Stop, get_physical_plan, rows, settings


def load_and_commit(tables, sources):
    run = load.load_pass(tables, sources)
    tables.commit()
    return run


def test_each_record_type_maps_to_expected_shelf_and_reserved_changes(extracts):
    sources = extracts(
        delivery_dockets=[make_docket(1, "A", {"P001": 5}, 0)],
        till_lines=[sale(1, "A", "P001", 3, 1)],
        reservation_changes=make_order_line(
            1, "A", "B", "P001", 2, held=2, in_transit=3, arrived=4, cancelled=5
        )
        + make_order_line(2, "A", "A", "P001", 1, held=6, collected=7),
        checkout_items=[
            make_stock_check(1, "C", "P001", 99, 8),
            make_stock_check(2, "C", "P001", 1, 9, item_result="available"),
        ],
    )
    events = DerivedWarehouse(sources).numbered_events
    assert rows(
        events,
        "event_id",
        "event_type",
        "store_code",
        "quantity_change",
        "reserved_change",
    ) == [
        (1, "supplier_delivery", "SA", 20, 0),
        (2, "store_sale", "SA", -3, 0),
        (3, "reservation", "SA", -2, 2),
        (4, "transfer_out", "SA", 0, -2),
        (5, "transfer_in", "SB", 0, 2),
        (6, "cancellation", "SB", 2, -2),
        (7, "reservation", "SA", -1, 1),
        (8, "collection", "SA", 0, -1),
        (9, "checkout_blocked", "SC", 0, 0),
    ]
    with pytest.raises(
        PySparkException, match="breaks the sign or order rules: STORE:receipt 1 line 1"
    ):
        enforce_event_rules(
            events.withColumn("units", when(col("units") != 3, col("units")))
        ).collect()


def test_incremental_load_skips_duplicates_and_assigns_higher_ids_to_late_records(
    extracts, reopen
):
    first_batch = extracts(
        till_lines=[sale(1, "A", "P001", 1, 5)],
        delivery_dockets=[make_docket(1, "A", {"P001": 1}, 0, cartons=[])],
    )
    second_batch = extracts(
        till_lines=[
            sale(1, "A", "P001", 9, 6),
            sale(2, "A", "P001", 2, 1, captured_at=at(7)),
        ],
        delivery_dockets=[make_docket(1, "A", {"P001": 1}, 8)],
    )
    load_and_commit(reopen(), first_batch)
    load_and_commit(reopen(), second_batch)
    assert load_and_commit(reopen(), second_batch) is None

    tables = reopen()
    assert rows(
        tables.read(load.FACT_TABLE), "event_id", "sale_no", "units", "etl_run_id"
    ) == [(1, 1, 1, 1), (2, 2, 2, 2)]
    assert rows(
        tables.read(staging.REJECTED_DOCKETS), "supplier_order_no", "reason"
    ) == [("PO-1", "no_cartons")]
    assert rows(
        load.read_run_log(tables), "etl_run_id", "rows_read", "last_event_id"
    ) == [(1, 1, 1), (2, 1, 2)]


def test_facts_have_dimension_keys_and_support_date_partition_pruning(
    spark, extracts, reopen
):
    tables = reopen()
    load_and_commit(
        tables,
        extracts(
            reservation_changes=make_order_line(1, "A", "C", "P002", 1, held=15.5)
        ),
    )
    product_keys = dict(
        rows(tables.read(dimensions.DIM_PRODUCT), "product_code", "product_key")
    )
    store_keys = dict(
        rows(tables.read(dimensions.DIM_STORE), "store_code", "store_key")
    )
    fact_keys = rows(
        tables.read(load.FACT_TABLE),
        "product_key",
        "store_key",
        "pickup_store_key",
        "date_key",
    )
    assert fact_keys == [
        (product_keys["P002"], store_keys["SA"], store_keys["SC"], 20260421)
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            tables.read(load.FACT_TABLE).where(in_date_range(date(2026, 5, 1)))
        )
    assert (
        ">= 202605"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_unknown_item_records_are_rejected_then_loaded_once_item_is_added(
    spark, extracts, reopen
):
    sources = extracts(
        delivery_dockets=[make_docket(1, "A", {"P003": 2}, 1, captured_at=at(9))],
        till_lines=[
            sale(1, "A", "P003", 1, 2),
            sale(2, "A", "P001", 1, 3),
            sale(3, "Z", "P003", 1, 4),
        ],
    )

    def add_items(*item_nos):
        items = spark.createDataFrame(
            [(item_no,) for item_no in item_nos], "item_no string"
        )
        return load.add_items(reopen(), sources, items, "steward", at(10))

    assert load_and_commit(reopen(), sources).rows_rejected == 3
    assert (
        rows(reopen().read(load.REJECTED), "note")
        == [("Unknown item P003: not on the warehouse product list",)] * 3
    )
    with pytest.raises(ValueError, match="P777 is not in the store catalogue"):
        add_items("P003", "P777")
    assert add_items("P003").rows_loaded == 2
    with pytest.raises(ValueError, match="P003 is already on the product list"):
        add_items("P003")
    assert load_and_commit(reopen(), sources).rows_loaded == 0

    assert rows(reopen().read(load.FACT_TABLE), "event_id", "quantity_change") == [
        (1, -1),
        (2, 8),
        (3, -1),
    ]
    assert rows(
        load.get_latest_outcomes(reopen()), "event_id", "load_status", "reason"
    )[-2:] == [
        (3, "loaded", None),
        (None, "rejected", "unmapped_store"),
    ]


def test_interrupted_backfill_resumes_at_first_incomplete_week(
    extracts, reopen, stop_at_commit
):
    sources = extracts(
        till_lines=[
            sale(1, "A", "P001", 1, 0),
            sale(2, "A", "P002", 1, 167.9),
            sale(3, "A", "P001", 1, 168),
        ],
        item_list=[listed("P001"), listed("P002", hours=168)],
    )
    stop_at_commit(3)
    with pytest.raises(Stop):
        load.backfill_weekly(reopen(), sources)
    assert rows(reopen().read(load.FACT_TABLE), "sale_no") == [(1,)]

    load.backfill_weekly(reopen(), sources)
    assert rows(
        reopen().read(load.FACT_TABLE), "event_id", "sale_no", "etl_run_id"
    ) == [(1, 1, 1), (2, 2, 2), (3, 3, 2)]
    assert rows(
        load.read_run_log(reopen()), "etl_run_id", "rows_read", "rows_rejected"
    ) == [(1, 2, 1), (2, 2, 0)]


def test_dimension_upsert_preserves_surrogate_keys_and_writes_only_changes(
    extracts, reopen
):
    tables = reopen()
    dimensions.upsert_stores(
        tables, extracts(store_codes=make_store_rows("B") + make_store_rows("C"))
    )
    renamed_rows = [
        row | {"site_name": "New name", "suburb": None} for row in make_store_rows("C")
    ]
    updated_sources = extracts(
        store_codes=make_store_rows("A") + make_store_rows("B") + renamed_rows
    )

    changes = dimensions.upsert_stores(tables, updated_sources)
    assert rows(changes, "store_code", "last_action") == [
        ("SA", "inserted"),
        ("SC", "updated"),
    ]
    folders_before = tables.folders(dimensions.DIM_STORE)
    assert dimensions.upsert_stores(tables, updated_sources).isEmpty()
    assert tables.folders(dimensions.DIM_STORE) == folders_before
    stored_rows = rows(tables.read(dimensions.DIM_STORE), "store_key", "store_name")
    assert stored_rows == [
        (1, "Online"),
        (2, "Store B"),
        (3, "New name"),
        (4, "Store A"),
    ]


def test_reverting_to_earlier_price_creates_new_version(spark, extracts, output_dir):
    changes = [
        product("P001", 0),
        product("P001", 1, barcode="1"),
        product("P001", 2, "8.00"),
        product("P001", 3),
    ]
    source_dir = extracts(product_changes=changes).folder
    queries.product_history(spark, source_dir, output_dir)
    assert rows(
        queries.product_history(spark, source_dir, output_dir),
        "version_no",
        "unit_price",
        "valid_to",
    ) == [
        (1, Decimal("10.00"), at(2)),
        (2, Decimal("8.00"), at(3)),
        (3, Decimal("10.00"), None),
    ]


def test_applying_batch_to_balances_is_idempotent(extracts, reopen):
    sources = extracts(
        till_lines=[
            sale(1, "A", "P001", 1, 0),
            sale(2, "B", "P001", 1, 1),
            sale(3, "A", "P001", 4, 2),
        ]
    )
    events = DerivedWarehouse(sources).numbered_events
    columns = "store_code", "in_store_before", "in_store_quantity", "last_action"
    balances.apply_and_compare(reopen(), events.where("event_id <= 2"))
    current_balances = balances.get_current_balances(reopen(), events)
    assert rows(current_balances, "in_store_quantity", "last_event_at") == [
        (-5, at(2)),
        (-1, at(1)),
    ]
    first_run, second_run = (
        rows(balances.apply_and_compare(reopen(), events), *columns) for _ in range(2)
    )
    assert first_run == [("SA", -1, -5, "updated"), ("SB", -1, -1, "kept")]
    assert second_run == [("SA", -5, -5, "kept"), ("SB", -1, -1, "kept")]


def test_snapshot_overwrites_only_its_date_range(extracts, reopen):
    def write_snapshot(till_lines, start_day, end_day):
        events = DerivedWarehouse(extracts(till_lines=till_lines)).events
        balances.write_closing_stock(
            reopen(), events, date(2026, 4, start_day), date(2026, 4, end_day)
        )

    write_snapshot([sale(1, "A", "P001", 1, 0)], 20, 23)
    tables = reopen()
    tables.compact(balances.DAILY_STOCK)
    tables.commit()
    write_snapshot([sale(1, "A", "P001", 7, 48)], 21, 22)
    daily_stock = reopen().read(balances.DAILY_STOCK)
    assert rows(daily_stock, day("full_date"), "in_store_quantity") == [
        (20, -1),
        (22, -7),
        (23, -1),
    ]


def test_refreshes_are_recorded_once_across_partial_and_repeated_loads(
    spark, extracts, output_dir, reopen
):
    source_dir = extracts(
        till_lines=[sale(1, "A", "P001", 1, 1)],
        sync_runs=[make_sync_run(7, 2), make_sync_run(8, 3, status="running")],
        sync_lines=[
            make_sync_line(7, "P001", 1, 0),
            make_sync_line(7, "P003", 1, 2),
            make_sync_line(8, "P001", 0, 5),
        ],
    ).folder
    queries.load_refresh_lines(spark, source_dir, output_dir)
    for _ in range(2):
        runs = queries.load_refresh_runs(spark, source_dir, output_dir)
        assert rows(
            runs, "sync_no", "events_processed", "products_changed", "numbers_changed"
        ) == [(7, 1, 2, 2)]
    assert rows(reopen().read(refreshes.REFRESH_LINES), "load_status") == [
        ("loaded",),
        ("skipped",),
    ]
    assert rows(reopen().read(refreshes.REFRESH_CHANGES), "measure") == [
        ("in_store",),
        ("online_available",),
    ]


def test_opening_dockets_group_positive_quantities_by_store_and_supplier(spark):
    sheet_rows = [("P2", 3, None), ("P1", 1, 2), ("P3", 0, 5), ("unknown", 9, 9)]
    stock_sheet = spark.createDataFrame(
        sheet_rows, "item string, `DOCK.1` int, `dock.1` int"
    )
    suppliers = spark.createDataFrame(
        [("P1", "X"), ("P2", "X"), ("P3", "Y")], "item_no string, supplier_id string"
    )
    assert rows(build_opening_dockets(stock_sheet, suppliers)) == [
        ("DOCK.1", "X", ("P1", "P2"), (1, 3), 4),
        ("dock.1", "X", ("P1",), (2,), 2),
        ("dock.1", "Y", ("P3",), (5,), 5),
    ]
