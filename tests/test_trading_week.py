"""End-to-end tests of the stored warehouse and its reports against hand-calculated results for one trading week."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from stockloom.orders import board
from stockloom.plans import build, publish
from stockloom.quality import checks, reconciliation
from stockloom.reports import blocked, movements, overview, sales, stock
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.publication import Publication
from stockloom.sources.tables import TableSet
from stockloom.warehouse import load
from stockloom.warehouse.state import StoredWarehouse
from stockloom.website import accuracy, history
from tests import chain
from tests.chain import (
    at,
    make_docket,
    make_order_line,
    sale,
    shelf,
    make_stock_check,
    make_sync_line,
    make_sync_run,
    make_web_item,
)
from tests.support import Stop, get_physical_plan, rows

NOW = at(150)
WEEK_SOURCE_ROWS = {
    "delivery_dockets": [
        make_docket(1, "A", {"P001": 1, "P002": 5}, 0),
        make_docket(2, "B", {"P001": 1}, 0.5),
    ],
    "sync_runs": [make_sync_run(11, 1), make_sync_run(12, 40)],
    "sync_lines": [
        make_sync_line(11, "P001", 0, 8),
        make_sync_line(11, "P002", 0, 20),
        make_sync_line(12, "P001", 7, 2),
    ],
    "till_lines": [
        sale(1, "A", "P001", 4, 4),
        sale(2, "B", "P001", 1, 5),
        sale(3, "A", "P002", 2, 60),
    ],
    "checkout_items": [
        make_stock_check(1, "A", "P001", 5, 2),
        make_stock_check(2, "A", "P001", 3, 6),
    ],
    "reservation_changes": make_order_line(1, "B", "B", "P001", 1, held=3)
    + make_order_line(2, "A", "C", "P002", 3, held=50, in_transit=51),
    "web_products": [make_web_item("P001", 2), make_web_item("P002", 17)],
    "store_stock": [
        shelf("A", "P001", 0),
        shelf("B", "P001", 2, reserved=1),
        shelf("A", "P002", 15),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    sources = Extracts(
        spark, chain.write_extracts(tmp_path_factory.mktemp("week"), **WEEK_SOURCE_ROWS)
    )
    return build.build(
        TableSet(spark, str(tmp_path_factory.mktemp("warehouse"))), sources
    )


def test_stock_report_covers_all_store_products_and_excludes_in_transit_units(
    warehouse,
):
    report_df = stock.stock_by_store(warehouse)
    assert rows(
        report_df,
        "store_code",
        "product_code",
        "in_store_quantity",
        "reserved_quantity",
        "low_stock",
    ) == [
        ("SA", "P001", 0, 0, True),
        ("SA", "P002", 15, 0, False),
        ("SB", "P001", 2, 1, True),
        ("SB", "P002", 0, 0, True),
        ("SC", "P001", 0, 0, True),
        ("SC", "P002", 0, 0, True),
    ]
    assert rows(reconciliation.summarize_completeness(warehouse)) == [
        (0, 3, 3, 0, False)
    ]


def test_stock_search_is_literal_and_case_insensitive(warehouse):
    assert rows(
        stock.search_stock(warehouse, "iTEM p002", "SA", "Food"), "in_store_quantity"
    ) == [(15,)]
    assert stock.search_stock(warehouse, "P00.").isEmpty()
    assert stock.search_stock(warehouse, low_only=True).count() == 5


def test_online_sales_are_attributed_to_pickup_store(warehouse):
    online_sales_df = sales.daily_sales(warehouse).where("channel = 'online'")
    assert rows(online_sales_df, "store_code", "units_sold", "sales_value") == [
        ("SB", 1, 10),
        ("SC", 3, Decimal("7.50")),
    ]
    assert rows(sales.lost_sales(warehouse, NOW)) == [(2, 8, 80, 4, Decimal("0.6667"))]
    best_sellers_df = overview.best_sellers(warehouse, NOW)
    assert rows(
        best_sellers_df, "seller_rank", "units", "online_units", "out_of_stock_stores"
    ) == [(1, 6, 1, 2), (2, 5, 3, 2)]


def test_blocked_checkouts_are_classified_as_split_or_stale(warehouse):
    report_df = blocked.blocked_checkouts(warehouse)
    assert rows(
        report_df, "reason_code", "units", "website_showed", "actual_combined"
    ) == [
        ("split", 5, 8, 8),
        ("stale", 3, 7, 2),
    ]


def test_only_ready_orders_can_be_overdue(warehouse):
    lines_df = board.open_lines(warehouse, NOW)
    assert rows(lines_df, "order_ref", "line_status", "overdue") == [
        ("1", board.READY, True),
        ("2", "in transit", False),
    ]


def test_reports_website_staleness_and_refresh_corrections(warehouse):
    assert rows(accuracy.staleness(warehouse, NOW)) == [
        (2, at(40), "manual", 110 * 3600, 3, 1, 0, 2, 0, 1, 0)
    ]
    corrections = rows(
        history.refresh_history(warehouse),
        "sync_id",
        "units_overstated",
        "units_understated",
    )
    assert corrections == [(1, 0, 28), (2, 5, 0)]


def test_changed_numbers_returns_earlier_refresh_and_rejects_unknown_sync_id(warehouse):
    changes_df = history.changed_numbers(warehouse, sync_id=1)
    assert rows(changes_df, "list_position", "store_code", "difference") == [
        (1, "ONLINE", 20),
        (2, "ONLINE", 8),
        (3, "SA", 20),
        (4, "SA", 4),
        (5, "SB", 4),
    ]
    with pytest.raises(ValueError, match="sync_id 3"):
        history.changed_numbers(warehouse, sync_id=3)


def test_history_pagination_has_no_overlaps_or_gaps(warehouse):
    pages = [
        movements.history_page(warehouse, product_code="P001", offset=offset, limit=4)
        for offset in (0, 4, 8)
    ]
    actual = [
        row
        for page_df in pages
        for row in rows(page_df, "list_position", "event_id", "total_rows")
    ]
    assert actual == [
        (position, event_id, 7)
        for position, event_id in enumerate([8, 7, 6, 5, 4, 3, 1], 1)
    ]


@pytest.mark.parametrize(
    "wrong", [{"event_type": "theft"}, {"offset": -1}, {"limit": 0}, {"limit": 201}]
)
def test_history_page_rejects_invalid_parameters(warehouse, wrong):
    with pytest.raises(ValueError):
        movements.history_page(warehouse, **wrong)


def test_quality_checks_detect_stale_website_and_corrupted_fact_table(spark, warehouse):
    def get_failed_checks(target_warehouse):
        return {
            name
            for (name,) in rows(
                checks.run_checks(target_warehouse).where("verdict = 'FAIL'"),
                "check_name",
            )
        }

    assert get_failed_checks(warehouse) == {"website_matches"}

    corrupted_tables = TableSet(spark, warehouse.tables.root)
    duplicate_df = warehouse.events.where("event_id = 1")
    corrupted_tables.append(
        load.FACT_TABLE,
        duplicate_df.withColumn("units", duplicate_df.units + 1),
        partition_by=["business_month"],
    )
    expected = {
        "website_matches",
        "sign_rules",
        "loaded_once",
        "delivery_conversion",
        "stock_reconciles",
    }
    assert (
        get_failed_checks(StoredWarehouse(corrupted_tables, warehouse.sources))
        == expected
    )


def test_publish_overwrites_parquet_reports_unless_interrupted(
    spark, warehouse, output_dir, monkeypatch
):
    def read_report(name):
        return spark.read.parquet(f"{output_dir}/{name}")

    def simulate_failure(*_):
        raise Stop

    manifest = rows(publish.publish(output_dir, warehouse, NOW))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Publication, "release", simulate_failure)
        publish.publish(output_dir, warehouse, at(41), "website_staleness")
    assert rows(read_report("website_staleness"), "seconds_since_sync") == [
        (110 * 3600,)
    ]

    assert (
        rows(publish.publish(output_dir, warehouse, at(41), "website_staleness"))
        == manifest
    )
    assert rows(read_report("manifest")) == manifest
    assert rows(read_report("website_staleness"), "seconds_since_sync") == [(3600,)]
    assert [
        (name, read_report(name).count(), 11)
        for name in sorted(publish.PUBLISHED_REPORTS)
    ] == manifest
    assert (
        read_report("stock_by_store").dtypes == stock.stock_by_store(warehouse).dtypes
    )


def test_csv_export_overwrites_previous_export(spark, warehouse, output_dir):
    publish.export_stock(output_dir, warehouse)
    publish.export_stock(output_dir, warehouse)
    exported_df = spark.read.csv(f"{output_dir}/stock_csv", header=True)
    assert (exported_df.count(), exported_df.columns) == (
        6,
        stock.stock_by_store(warehouse).columns,
    )


def test_history_page_avoids_global_sort(warehouse):
    plan = get_physical_plan(movements.history_page(warehouse, offset=2, limit=3))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_csv_export_is_sorted_across_part_files(warehouse, output_dir):
    records = []
    for path in sorted(Path(publish.export_stock(output_dir, warehouse)).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    assert [
        (row["store_code"], row["product_code"], row["low_stock"], row["last_event_at"])
        for row in records
    ] == [
        ("SA", "P001", "t", "2026-04-20 16:00:00+10"),
        ("SA", "P002", "f", "2026-04-22 22:00:00+10"),
        ("SB", "P001", "t", "2026-04-20 15:00:00+10"),
        ("SB", "P002", "t", ""),
        ("SC", "P001", "t", ""),
        ("SC", "P002", "t", ""),
    ]


def test_refresh_is_recorded_exactly_once_when_job_fails_after_website_update(
    spark, warehouse, tmp_path, reopen, stop_at_commit
):
    def open_operations():
        return Operations(
            TableSet(spark, str(tmp_path / "operations")), warehouse.sources
        )

    stop_at_commit(3)
    with pytest.raises(Stop):
        build.refresh_and_record(reopen(), open_operations(), at(100))
    run_df = build.refresh_and_record(reopen(), open_operations(), at(101))
    assert rows(run_df, "sync_no", "products_changed", "store_mismatches") == [
        (14, 0, 0)
    ]

    updated_warehouse = StoredWarehouse(reopen(), open_operations().sources)
    recorded_runs = rows(
        updated_warehouse.refresh_runs,
        "sync_id",
        "sync_no",
        "from_event_id",
        "to_event_id",
        "numbers_changed",
    )
    assert recorded_runs == [
        (1, 11, 0, 3, 5),
        (2, 12, 3, 8, 4),
        (3, 13, 8, 11, 2),
        (4, 14, 11, 11, 0),
    ]
    assert (
        rows(accuracy.compare_website_stock(updated_warehouse), "status")
        == [("matches",)] * 2
    )


def test_rebuild_replaces_warehouse_atomically(spark, extracts, reopen, stop_at_commit):
    existing_tables = reopen()
    existing_tables.append(load.FACT_TABLE, spark.range(3))
    existing_tables.marks["last_event_id"] = 3
    existing_tables.commit()
    sources = extracts(till_lines=[sale(9, "A", "P001", 1, 0)])

    stop_at_commit()
    with pytest.raises(Stop):
        build.build(reopen(), sources)
    assert reopen().read(load.FACT_TABLE).count() == 3
    assert rows(build.build(reopen(), sources).events, "event_id", "sale_no") == [
        (1, 9)
    ]
