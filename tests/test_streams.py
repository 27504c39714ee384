"""Streams produce the same results regardless of micro-batch boundaries and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockloom.definitions import build_definition_sql
from stockloom.sources.operations import Operations
from stockloom.sources.schemas import FEED_KEYS
from stockloom.sources.tables import TableSet
from stockloom.streaming import events, orders, queries, refreshes, website
from stockloom.streaming.runner import LostCheckpointError, Stream
from stockloom.streaming.schedule import SILENCE_SECONDS, AlreadyRunningError, Schedule
from stockloom.warehouse import load
from stockloom.warehouse.state import StoredWarehouse
from stockloom.website import scheduler
from tests import serial
from tests.chain import (
    at,
    make_docket,
    listed,
    make_order_line,
    sale,
    shelf,
    make_sync_run,
    make_web_item,
    write_table,
)
from tests.support import assert_equals_sql, rows


@pytest.fixture
def restart_after_stop(monkeypatch):
    """Patch `Stream.run` to restart once from its checkpoint on failure, and return the list of caught exceptions."""
    original_run, failures = Stream.run, []

    def run_with_retry(stream, *args):
        try:
            original_run(stream, *args)
        except StreamingQueryException as exc:
            failures.append(exc)
            original_run(stream, *args)

    monkeypatch.setattr(Stream, "run", run_with_retry)
    return failures


@pytest.fixture
def stream(spark, tmp_path, output_dir):
    for feed in FEED_KEYS:
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    return Stream(spark, str(tmp_path / "inbox"), output_dir, once=True)


def deliver(stream, table, *records):
    feed_dir = Path(stream.inbox, table)
    write_table(feed_dir / f"{len(os.listdir(feed_dir))}.parquet", table, list(records))


def wait_until(condition):
    deadline = time.monotonic() + 60
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize(
    ("name", "after_commit"),
    [
        ("stream_dedup_till_lines", False),
        ("stream_dedup_till_lines", True),
        ("stream_order_state", True),
        ("stream_stock_balances", True),
        ("stream_website_refresh", False),
    ],
)
def test_processes_exactly_once_despite_failure_before_or_after_commit(
    spark, messy_dir, stop_at_commit, restart_after_stop, name, after_commit
):
    stop_at_commit(after=after_commit)
    assert_equals_sql(
        getattr(queries, name)(spark, messy_dir, batches=2),
        build_definition_sql(name),
        messy_dir,
    )
    assert len(restart_after_stop) == 1


def test_streaming_allocation_matches_serial_run_after_restart_and_redelivery(
    spark, messy_dir, output_dir, stop_at_commit, restart_after_stop
):
    stop_at_commit(2, after=True)
    queries.stream_allocate_stock(spark, messy_dir, output_dir)
    assert len(restart_after_stop) == 1
    assert rows(
        queries.stream_allocate_stock(spark, messy_dir, output_dir, batches=2)
    ) == serial.allocations(messy_dir)


def test_streaming_load_resumes_from_batch_load_and_retries_rejected_records(
    stream, extracts, reopen, stop_at_commit, restart_after_stop
):
    tables = reopen()
    load.load_pass(
        tables,
        extracts(till_lines=[sale(1, "A", "P001", 1, 0), sale(2, "A", "P003", 1, 1)]),
    )
    tables.commit()
    deliver(
        stream, "till_lines", sale(1, "A", "P001", 5, 2), sale(3, "A", "P001", 1, 3)
    )
    stop_at_commit()
    events.load_warehouse(stream, extracts(item_list=[listed("P001"), listed("P003")]))
    assert len(restart_after_stop) == 1
    assert rows(reopen().read(load.FACT_TABLE), "event_id", "sale_no", "units") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
    ]


def test_refresh_spanning_batches_is_logged_once_and_includes_late_event(
    stream, extracts
):
    master_data = extracts(web_products=[make_web_item("P001", 0)])
    deliver(stream, "delivery_dockets", make_docket(1, "A", {"P001": 5}, 0))
    deliver(stream, "till_lines", sale(1, "A", "P001", 1, 1))
    website.run_refreshes(stream, master_data)
    deliver(
        stream,
        "till_lines",
        sale(2, "B", "P001", 2, 1.01),
        sale(3, "B", "P001", 4, 0.5),
    )
    website.run_refreshes(stream, master_data)

    log_rows = rows(
        website.refresh_log(stream.tables()),
        "refresh_at",
        "event_count",
        "previous_qty",
        "after_qty",
    )
    assert log_rows == [(at(0.05), 1, 0, 20), (at(1.05), 3, 20, 13)]
    assert rows(stream.tables().read(website.WEBSITE_QUANTITIES)) == [
        ("P001", 13, at(1.05))
    ]


def test_stream_recovers_from_concurrent_commit(stream, monkeypatch):
    original_commit = TableSet.commit

    def commit_with_conflict(tables):
        monkeypatch.undo()
        original_commit(stream.tables())
        original_commit(tables)

    monkeypatch.setattr(TableSet, "commit", commit_with_conflict)
    deliver(stream, "till_lines", sale(1, "A", "P001", 1, 0))
    events.pass_on_till_lines(stream)
    deliver(
        stream, "till_lines", sale(1, "A", "P001", 9, 1), sale(2, "A", "P001", 2, 1)
    )
    events.pass_on_till_lines(stream)
    assert rows(
        stream.tables().read(events.UNIQUE_TILL_LINES), "sale_no", "quantity"
    ) == [(1, 1), (2, 2)]


def test_running_stream_reports_status_rejects_second_instance_and_stops_on_request(
    spark, stream
):
    schedule = Schedule(spark, stream.output_dir)
    live_stream = Stream(spark, stream.inbox, stream.output_dir, 1)
    assert (schedule.status().state, schedule.request_stop()) == (
        "never started",
        False,
    )
    deliver(stream, "till_lines", sale(1, "A", "P001", 1, 0))

    with ThreadPoolExecutor() as pool:
        future = pool.submit(events.pass_on_till_lines, live_stream)
        try:
            wait_until(lambda: events.UNIQUE_TILL_LINES in live_stream.tables())
            status = schedule.status()
            assert (status.state, status.interval_seconds) == ("running", 1)
            assert status.next_due_at > status.heartbeat_at
            with pytest.raises(AlreadyRunningError):
                events.pass_on_till_lines(stream)
        finally:
            schedule.request_stop()
    future.result()
    assert schedule.status().state == "stopped"


def test_instance_with_expired_heartbeat_is_replaced_and_signalled_to_stop(
    spark, output_dir
):
    schedule = Schedule(spark, output_dir)
    with schedule.registered(180) as stale_heartbeat:
        expired_time = time.time() - SILENCE_SECONDS - 1
        for path in Path(output_dir).rglob("*.json"):
            os.utime(path, (expired_time, expired_time))
        assert schedule.status().state == "not running"
        with schedule.registered(60) as heartbeat:
            assert (heartbeat(), stale_heartbeat()) == (True, False)


def test_trigger_interval_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        Stream(spark, "inbox", "output", interval_seconds=0)


def with_output_dir(stream, target_dir):
    shutil.copytree(
        stream.output_dir, target_dir, ignore=shutil.ignore_patterns("_checkpoints")
    )
    return replace(stream, output_dir=str(target_dir))


def test_new_checkpoint_on_existing_output_causes_no_data_loss_or_duplicates(
    stream, tmp_path
):
    deliver(stream, "till_lines", sale(1, "A", "P001", 1, 0))
    events.pass_on_till_lines(stream)
    moved_stream = with_output_dir(stream, tmp_path / "moved")
    deliver(moved_stream, "till_lines", sale(2, "A", "P001", 1, 1))
    events.pass_on_till_lines(moved_stream)
    assert rows(moved_stream.tables().read(events.UNIQUE_TILL_LINES), "sale_no") == [
        (1,),
        (2,),
    ]


def test_stateful_stream_raises_when_checkpoint_is_lost(stream, tmp_path):
    deliver(
        stream, "reservation_changes", *make_order_line(1, "A", "A", "P001", 1, held=0)
    )
    orders.track_order_lines(stream)
    with pytest.raises(LostCheckpointError):
        orders.track_order_lines(with_output_dir(stream, tmp_path / "moved"))


def test_scheduled_refreshes_update_website_and_warehouse_exactly_once_across_restart(
    spark, stream, extracts, tmp_path, stop_at_commit
):
    sources = extracts(
        sync_runs=[make_sync_run(7, 0)],
        web_products=[make_web_item("P001", 12)],
        store_stock=[shelf("A", "P001", 5)],
    )

    def open_operations():
        return Operations(TableSet(spark, str(tmp_path / "operations")), sources)

    def run_until(minutes):
        refreshes.run_schedule(
            stream, open_operations(), clock=lambda: at(minutes / 60)
        )

    deliver(
        stream,
        "till_lines",
        sale(1, "A", "P001", 1, 3 / 60),
        sale(2, "A", "P001", 2, 8 / 60),
    )
    deliver(
        stream,
        "reservation_changes",
        *make_order_line(1, "A", "A", "P001", 3, held=4 / 60),
    )
    stop_at_commit(after=True)
    with pytest.raises(StreamingQueryException):
        run_until(4)
    run_until(10)
    run_until(11)

    recorded_refreshes = refreshes.get_newly_recorded_refreshes(
        StoredWarehouse(stream.tables(), sources), sources["sync_runs"]
    )
    assert rows(recorded_refreshes) == [
        (2, 8, at(3 / 60), "scheduled", 0, 1, 1, 1, 2, 12, 10),
        (3, 9, at(6 / 60), "scheduled", 1, 2, 1, 0, 2, 7, 7),
        (4, 10, at(9 / 60), "scheduled", 2, 3, 1, 1, 2, 7, 5),
    ]
    assert rows(
        open_operations().sources["web_products"],
        "available_quantity",
        "last_synced_at",
    ) == [(5, at(9 / 60))]
    status = scheduler.current_status(
        open_operations().sources, stream.output_dir, at(1)
    )
    assert rows(status) == [(at(1), "stopped", 180, None, at(9 / 60), "scheduled")]


def test_running_schedule_refreshes_without_new_input(
    spark, stream, extracts, tmp_path
):
    started_at = datetime.now(UTC)
    sources = extracts(
        sync_runs=[make_sync_run(1, 0, run_at=started_at)],
        web_products=[make_web_item("P001", 3)],
    )
    operations_dir, stream = str(tmp_path / "operations"), replace(
        stream, once=False, interval_seconds=1
    )

    def get_status():
        return scheduler.current_status(
            sources, stream.output_dir, datetime.now(UTC)
        ).first()

    assert get_status().scheduler_status == "never started"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            refreshes.run_schedule,
            stream,
            Operations(TableSet(spark, operations_dir), sources),
        )
        try:
            while stream.tables().version < 2 and not future.done():
                time.sleep(0.5)
            status = get_status()
        finally:
            Schedule(spark, stream.output_dir).request_stop()
    future.result()
    assert (status.scheduler_status, status.interval_seconds) == (
        "running",
        1,
    ) and status.next_sync_at
    run_times = [
        run_at for (run_at,) in rows(stream.tables().read("refresh_runs"), "run_at")
    ]
    assert len(run_times) > 2 and run_times == [
        started_at + timedelta(seconds=offset) for offset in range(len(run_times))
    ]


def test_streaming_totals_count_only_records_with_item_listed_at_arrival(
    stream, extracts, tmp_path
):
    balances_stream = replace(stream, output_dir=str(tmp_path / "balances"))
    items = ["P001", "P002", "P003", "P004"]
    for batch, item_list in enumerate([["P001", "P004"], ["P002", "P004"]]):
        sources = extracts(
            item_list=list(map(listed, item_list)),
            web_products=[make_web_item(item, 0) for item in items],
        )
        deliver(
            stream,
            "till_lines",
            *(
                sale(batch, "A", item, batch + 1, 0, line_no)
                for line_no, item in enumerate(items)
            ),
        )
        events.keep_balances(balances_stream, sources)
        website.run_refreshes(stream, sources)
    expected = [("P001", 1, -1), ("P002", 1, -2)]
    live_balances = balances_stream.tables().read(events.LIVE_BALANCES)
    assert (
        rows(live_balances, "product_code", "event_count", "in_store_quantity")
        == expected
    )
    assert (
        rows(
            website.refresh_log(stream.tables()),
            "product_code",
            "event_count",
            "after_qty",
        )
        == expected
    )
