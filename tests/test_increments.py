"""Incremental jobs read a similar number of rows regardless of history size, as measured by Spark's event log."""

import json
from contextlib import contextmanager

from pyspark.sql.functions import count

from stockloom.operators.frames import empty_df
from stockloom.orders import actions
from stockloom.plans import build
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.schemas import FEED_KEYS, SOURCE_SCHEMAS
from stockloom.sources.tables import TableSet
from stockloom.warehouse import load
from tests.chain import (
    at,
    make_order_line,
    sale,
    shelf,
    make_sync_line,
    make_sync_run,
    make_web_item,
    write_extracts,
)


@contextmanager
def rows_read(spark, folder):
    """Yield a list that is populated on exit with the input record count of each task run in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    counts = []
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield counts
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "log").read_text(encoding="utf-8").splitlines())
    counts += [
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    ]


def measure_rows_read(spark, make_temp_dir, history_size):
    """Return the number of rows read to process one sale, one refresh and one order.

    The existing history holds `history_size` each of sales, orders and refresh lines.
    """
    sync_nos = range(history_size // 1000)
    source_dir = write_extracts(
        make_temp_dir(),
        till_lines=[
            sale(i, "A", "P001", 1, i / history_size) for i in range(history_size)
        ],
        reservation_changes=[
            make_order_line(i, "A", "B", "P002", 1, held=i / history_size)[0]
            for i in range(history_size)
        ],
        sync_runs=[make_sync_run(sync_no, 2) for sync_no in sync_nos],
        sync_lines=[
            make_sync_line(sync_no, f"P{item:03d}", 0, 1)
            for sync_no in sync_nos
            for item in range(1000)
        ],
        web_products=[make_web_item("P001", 1)],
        store_stock=[shelf("A", "P001", 5)],
    )
    sources = Extracts(spark, source_dir)
    tables = TableSet.open(spark, None)
    website_ops, order_ops = (
        Operations.open(spark, source_dir, None) for _ in range(2)
    )
    build.build(tables, sources)
    actions.advance_orders(order_ops, at(3), ["7"])

    feeds = {feed: empty_df(spark, SOURCE_SCHEMAS[feed]) for feed in FEED_KEYS}
    feeds["till_lines"] = spark.createDataFrame(
        [sale(history_size, "A", "P001", 1, 5)], SOURCE_SCHEMAS["till_lines"]
    )
    jobs = {
        "refresh": lambda: build.refresh_and_record(tables, website_ops, at(4)),
        "sale": lambda: load.load_pass(tables, sources.replacing(**feeds)),
        "order": lambda: actions.advance_orders(order_ops, at(4), ["12345"]),
    }
    totals = {}
    for name, job in jobs.items():
        with rows_read(spark, make_temp_dir()) as counts:
            job()
        totals[name] = sum(counts)
    assert (
        tables.read(load.FACT_TABLE).agg(count("*")).first()[0] == 2 * history_size + 1
    )
    return totals


def test_incremental_jobs_do_not_rescan_history(spark, tmp_path_factory):
    small_counts, large_counts = (
        measure_rows_read(spark, lambda: tmp_path_factory.mktemp("history"), size)
        for size in (20_000, 200_000)
    )
    assert all(
        large_counts[job] < 1.5 * small_counts[job] + 10_000 for job in small_counts
    ), (small_counts, large_counts)
