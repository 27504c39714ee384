"""Use the Spark event log to verify that large jobs avoid unnecessary shuffles, writes and scans."""

import json
from collections import Counter
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
    udf,
    unix_seconds,
)

from stockloom.checkout import counter, queues
from stockloom.checkout.points import with_candidates
from stockloom.operators import dedup, ordering
from stockloom.operators.shuffle import repartition_packed
from stockloom.plans import build
from stockloom.quality.checks import check_loaded_once
from stockloom.quality.overdraw import overdrawn_events
from stockloom.quality.replay import _build_receipt_lines
from stockloom.reports.stock import stockout_spells
from stockloom.settings import ROWS_PER_GROUP_CONF
from stockloom.sources.operations import Operations
from stockloom.sources.schemas import FEED_KEYS
from stockloom.sources.scratch import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_CONF,
    TIMESTAMP_TYPE_CONF,
)
from stockloom.streaming.events import LIVE_BALANCES, keep_balances
from stockloom.streaming.refreshes import run_due_refreshes
from stockloom.streaming.replay import replay
from stockloom.streaming.runner import Stream
from stockloom.streaming.website import refresh_log, run_refreshes
from stockloom.warehouse import load, queries, staging, state
from stockloom.warehouse.balances import BALANCES
from stockloom.warehouse.refreshes import validate_refresh_lines
from stockloom.warehouse.state import DerivedWarehouse, StoredWarehouse
from tests.chain import (
    at,
    make_docket,
    listed,
    product,
    sale,
    shelf,
    make_stock_check,
    make_sync_line,
    make_sync_run,
    make_web_item,
)
from tests.support import rows, settings
from tests.test_increments import rows_read

NUM_SALES = 60_000


@pytest.fixture
def work(spark, tmp_path_factory):
    """Return a context manager that sums the input, shuffle, output and memory metrics of tasks run inside it."""

    @contextmanager
    def collect_metrics():
        log_dir = tmp_path_factory.mktemp("log")
        metrics = Counter()
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}
        ), rows_read(spark, log_dir):
            yield metrics
        for event in map(
            json.loads, (log_dir / "log").read_text(encoding="utf-8").splitlines()
        ):
            if task_metrics := event.get("Task Metrics"):
                metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["rows_written"] += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics["bytes_written"] += task_metrics["Output Metrics"][
                    "Bytes Written"
                ]
                metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["bytes_held"] += task_metrics["Peak Execution Memory"]

    return collect_metrics


@pytest.fixture
def trade(spark, extracts, tmp_path):
    """Return extracts with one sale per minute for six weeks."""
    sold_at = timestamp_seconds(unix_seconds(lit(at(0))) + col("id") * 60)
    spark.range(NUM_SALES, numPartitions=2).withColumn("sold_at", sold_at).selectExpr(
        "id AS sale_no",
        "1 AS line_no",
        "element_at(array('0A', '0B', '0C'), int(id % 3) + 1) AS store_no",
        "1 AS till_no",
        "concat('P00', id % 2 + 1) AS item_no",
        "int(id % 5) + 1 AS quantity",
        "sold_at",
        "sold_at AS captured_at",
    ).write.parquet(str(tmp_path / "sales"))
    return extracts().replacing(till_lines=spark.read.parquet(str(tmp_path / "sales")))


def test_staging_shuffles_only_keys_for_unique_records(trade, reopen, work):
    tables = reopen()
    with work() as metrics:
        staging.stage_feeds(tables, trade, ["till_lines"])
    assert tables.read("staged_till_lines").count() == NUM_SALES
    assert metrics["bytes_shuffled"] < 15 * NUM_SALES


@pytest.mark.parametrize("room_for_hashes", [0, 1 << 20])
def test_deduplication_is_exact_for_any_number_of_duplicate_keys(
    spark, as_if_large, monkeypatch, room_for_hashes
):
    monkeypatch.setattr(dedup, "BUSY_KEYS_BYTES", room_for_hashes)
    incoming = spark.range(130).selectExpr("id AS time", "int(id % 100) AS key")
    history = spark.range(40).selectExpr("id % 20 + 20 AS key")
    deduplicated = dedup.deduplicate_arrivals(incoming, ["key"], ["time"], history)
    assert rows(deduplicated) == [
        (key, key) for key in range(100) if not 20 <= key < 40
    ]


def test_load_writes_records_only_to_staging_and_fact_tables(trade, reopen, work):
    tables = reopen()
    with work() as metrics:
        load.load_pass(tables, trade)
    assert (
        tables.read(load.FACT_TABLE).where("event_id = sale_no + 1").count()
        == NUM_SALES
    )
    assert metrics["rows_written"] < 2.2 * NUM_SALES


def test_range_numbering_is_contiguous_and_splits_skewed_timestamps(spark, as_if_large):
    records = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN -id END AS time", "string(id) AS ref"
    )
    numbered, count = ordering.number_in_ranges(
        records, [col("time"), col("ref")], "n", after=2**40
    )
    sorted_rows = sorted(rows(records), key=lambda row: (row[0] is not None, row))
    assert count == 900
    assert rows(numbered, "n", "time", "ref") == [
        (n, *row) for n, row in enumerate(sorted_rows, 2**40 + 1)
    ]
    assert max(Counter(rows(numbered, spark_partition_id())).values()) < 200


def test_event_ids_are_contiguous_with_rejected_records_in_every_range(
    spark, trade, reopen
):
    sales = trade["till_lines"].withColumn(
        "item_no", expr("if(sale_no % 2 = 0, item_no, 'P003')")
    )
    tables = reopen()
    with settings(spark, {ROWS_PER_GROUP_CONF: "2000"}):
        run = load.load_pass(tables, trade.replacing(till_lines=sales))
    assert (run.rows_loaded, run.rows_rejected) == (NUM_SALES // 2, NUM_SALES // 2)
    assert (
        tables.read(load.FACT_TABLE).where("event_id = sale_no div 2 + 1").count()
        == NUM_SALES // 2
    )


def test_stream_stores_micro_batches_compactly(spark, trade, output_dir, work):
    stream = Stream(spark, f"{output_dir}/inbox", output_dir, once=True)
    batch_sizes = []

    def process_available():
        stream.run_on_feeds(
            "count",
            trade.reread,
            lambda _, batch: batch_sizes.append(batch["till_lines"].count()),
        )

    with work() as metrics:
        replay(trade, list(FEED_KEYS), stream.inbox, process_available, batches=2)
    assert sum(batch_sizes) == NUM_SALES
    assert metrics["bytes_written"] < 30 * NUM_SALES


def test_sequential_ids_and_references_are_stored_compactly(spark, reopen, work):
    events = spark.range(NUM_SALES, numPartitions=1).selectExpr(
        "id", "concat('STORE:receipt ', id, ' line 1') AS ref"
    )
    with work() as metrics:
        stored = reopen().append("events", events, dense=True)
    assert rows(stored) == rows(events)
    assert metrics["bytes_written"] < 2 * NUM_SALES


def test_retry_outcomes_do_not_scan_earlier_events(spark, extracts, work):
    sales = [
        sale(sale_no, "A", "P001" if sale_no else "P003", 1, 0)
        for sale_no in range(2000)
    ]
    retried = queries.add_items_and_retry(spark, extracts(till_lines=sales).folder)
    with work() as metrics:
        assert rows(retried, "item_no", "load_status", "event_id") == [
            ("P003", "loaded", 2000)
        ]
    assert metrics["rows_read"] < 100


def test_weekly_backfill_reads_one_week_per_pass(trade, extracts, reopen, work):
    tables = reopen()
    staging.stage_feeds(tables, trade)
    with work() as metrics:
        load.backfill_weekly(tables, extracts())
    has_expected_ids = (
        "event_id = sale_no + 1 AND etl_run_id = sale_no div (7 * 24 * 60) + 1"
    )
    assert tables.read(load.FACT_TABLE).where(has_expected_ids).count() == NUM_SALES
    assert metrics["rows_read"] < 8 * NUM_SALES


def test_event_history_shared_by_reports_is_stored_compactly(trade, work):
    with work() as metrics:
        events = DerivedWarehouse(trade).numbered_events
    assert events.where("event_id = sale_no + 1").count() == NUM_SALES
    assert metrics["bytes_written"] < 20 * NUM_SALES


@pytest.fixture
def quiet_shelves(spark):
    """Yield numbered sales for 1,000 shelves with no stock, with at most one sale per shelf in each event ID block."""
    with settings(spark, {ROWS_PER_GROUP_CONF: "1000"}):
        yield spark.range(NUM_SALES, numPartitions=2).selectExpr(
            "id + 1 AS event_id",
            "string(id) AS source_ref",
            "'store_sale' AS event_type",
            "id div 500 AS sale_no",
            "'SA' AS store_code",
            "string(id % 1000) AS product_code",
            "1L AS units",
            "-1L AS quantity_change",
        )


def test_deficits_shuffle_no_summary_rows_for_low_volume_shelves(quiet_shelves, work):
    with work() as metrics:
        lines = _build_receipt_lines(quiet_shelves)
    assert lines.where("deficit = sale_no div 2 + 1").count() == NUM_SALES
    assert metrics["rows_shuffled"] < 2.5 * NUM_SALES


def test_overdraws_shuffle_no_summary_rows_for_low_volume_shelves(
    quiet_shelves, extracts, reopen, work
):
    tables = reopen()
    tables.append(load.FACT_TABLE, quiet_shelves)
    with work() as metrics:
        overdrawn = overdrawn_events(StoredWarehouse(tables, extracts()))
    assert overdrawn.where("shelf_after = -(sale_no div 2 + 1)").count() == NUM_SALES
    assert metrics["rows_shuffled"] < 1.5 * NUM_SALES


def test_stockout_spells_prunes_document_columns_before_sorting(extracts, monkeypatch):
    sorted_columns = []

    def spy_number_rows(events, *args, **kwargs):
        sorted_columns.extend(events.columns)
        return ordering.number_rows(events, *args, **kwargs)

    monkeypatch.setattr(state, "number_rows", spy_number_rows)
    sources = extracts(
        delivery_dockets=[make_docket(1, "A", {"P001": 1}, 0)],
        till_lines=[sale(1, "A", "P001", 4, 1)],
    )
    assert rows(
        stockout_spells(DerivedWarehouse(sources)), "start_event_id", "started_at"
    ) == [(2, at(1))]
    assert "event_ts" in sorted_columns
    assert not {"supplier_name", "order_ref", "sale_no"}.intersection(sorted_columns)


def test_check_loaded_once_shuffles_far_fewer_rows_than_input(spark, work):
    source_refs = spark.range(NUM_SALES).selectExpr(
        "concat('STORE:receipt ', id, ' line 1') AS source_ref"
    )
    with work() as metrics:
        assert rows(check_loaded_once(source_refs, source_refs)) == [
            ("loaded_once", NUM_SALES, 0, "PASS")
        ]
    assert metrics["rows_shuffled"] < NUM_SALES / 10


def test_check_loaded_once_counts_missing_duplicate_and_orphan_outcomes_for_adjacent_refs(
    spark,
):
    def make_source_refs(*values):
        refs = [
            f"receipt {value} line 1" if isinstance(value, int) else value
            for value in values
        ]
        return spark.createDataFrame([(ref,) for ref in refs], "source_ref string")

    staged = make_source_refs(100, 101, 200, 200, 300, 400, 401, 500, 7, "", None)
    outcomes = make_source_refs(
        100, 100, 200, 200, 350, 400, 401, "receipt 5 line 1", 7, "", None
    )
    assert rows(check_loaded_once(staged, outcomes)) == [
        ("loaded_once", 14, 10, "FAIL")
    ]
    assert rows(check_loaded_once(make_source_refs(), make_source_refs())) == [
        ("loaded_once", 0, 0, "PASS")
    ]


def test_refresh_lines_are_not_shuffled_when_catalogue_exceeds_broadcast_threshold(
    spark, work
):
    products = spark.range(15_000, numPartitions=1).selectExpr(
        "concat('P', id) AS product_code"
    )
    lines = spark.range(NUM_SALES).selectExpr(
        "id div 20000 AS sync_no", "concat('P', id % 20000) AS item_no"
    )
    with work() as metrics:
        status_counts = rows(
            validate_refresh_lines(lines, products).groupBy("load_status").count()
        )
    assert status_counts == [("loaded", 45_000), ("skipped", 15_000)]
    assert metrics["rows_shuffled"] < 1000


@pytest.mark.parametrize("partitions", [3, 12])
def test_repartition_packed_routes_packed_and_unpacked_rows_to_target_partition(
    spark, partitions
):
    records = spark.range(2400, numPartitions=2).selectExpr(
        "id",
        "if(id % 7 = 0, NULL, concat('é', id)) AS text",
        "if(id % 5 = 0, NULL, xxhash64(id)) AS number",
        "timestamp_micros(id * 1000003) AS time",
        f"int(if(id % 2 = 0, 0, id % {partitions})) AS target",
    )
    repartitioned = repartition_packed(records, partitions, "target")
    assert rows(repartitioned, "*", spark_partition_id()) == [
        (*row, row[-1]) for row in rows(records)
    ]


def test_large_load_shuffles_few_bytes_per_event(spark, trade, extracts, reopen, work):
    tables = reopen()
    staging.stage_feeds(tables, trade, ["till_lines"])
    with settings(spark, {ROWS_PER_GROUP_CONF: "4000"}), work() as metrics:
        load.load_pass(tables, extracts())
    assert (
        tables.read(load.FACT_TABLE).where("event_id = sale_no + 1").count()
        == NUM_SALES
    )
    assert metrics["bytes_shuffled"] < 10 * NUM_SALES


def test_dense_append_stores_timestamps_compactly_and_restores_session_conf(
    spark, reopen, work
):
    events = spark.range(NUM_SALES, numPartitions=1).selectExpr(
        "timestamp_micros(id * 1000003) AS entered_at"
    )
    with settings(spark, {TIMESTAMP_TYPE_CONF: "INT96"}):
        reopen().append("as_configured", events, dense=True)
        assert spark.conf.get(TIMESTAMP_TYPE_CONF, None) == "INT96"
        spark.conf.unset(TIMESTAMP_TYPE_CONF)
        with work() as metrics:
            stored = reopen().append("events", events, dense=True)
        assert spark.conf.get(TIMESTAMP_TYPE_CONF, None) is None
    assert rows(stored) == rows(events)
    assert metrics["bytes_written"] < NUM_SALES


def test_docket_lines_are_not_shuffled_when_catalogue_exceeds_broadcast_threshold(
    extracts, work
):
    items = [f"P{i}" for i in range(15_000)]
    sources = extracts(
        product_changes=[product(item_no) for item_no in items],
        delivery_dockets=[
            make_docket(i, "A", dict.fromkeys(items[:300], 1), 0)
            for i in range(NUM_SALES // 300)
        ],
    )
    with work() as metrics:
        assert rows(staging.delivery_records(sources).agg(F.sum("units"))) == [
            (4 * NUM_SALES,)
        ]
    assert metrics["rows_shuffled"] < NUM_SALES / 2


def test_change_propagation_shuffles_only_bags_with_changed_lines(spark, work):
    lines = spark.range(NUM_SALES).selectExpr(
        "timestamp_seconds(0) AS created_at",
        "id div 2 AS basket_id",
        "string(id) AS item_no",
        "'1 0' AS candidates",
        "if(id = 10, '0', '3') AS holders",
        "id = 10 AS holders_changed",
        "'3 3' AS other_tiers",
        "true AS others_available",
        "false AS is_due",
    )
    with work() as metrics:
        updated_lines = queues._propagate_bag_changes(
            lines, counter.StockAllocator([("0A", 0, 0), ("0B", 0, 1)])
        )
        result = rows(updated_lines, "is_due", "others_available", "item_no")
    assert len(result) == NUM_SALES
    assert [line for line in result if line[0]] == [(True, False, "11")]
    assert metrics["rows_shuffled"] < 10


def test_stream_passes_only_new_rows_without_materializing_them(
    spark, trade, output_dir, work
):
    stream = Stream(spark, f"{output_dir}/in box 100%+", output_dir, once=True)
    batches = []
    for feed in FEED_KEYS:
        trade[feed].limit(0).write.parquet(f"{stream.inbox}/{feed}")
    input_batches = [
        trade["till_lines"].where(f"sale_no < 100 AND sale_no % 2 = {parity}")
        for parity in range(2)
    ]
    for input_batch in input_batches:
        input_batch.write.mode("append").parquet(f"{stream.inbox}/till_lines")
        with work() as metrics:
            stream.run_on_feeds(
                "copy",
                trade.reread,
                lambda _, batch: batches.append(rows(batch["till_lines"])),
            )
        assert metrics["rows_written"] == 0
    assert batches == [rows(input_batch) for input_batch in input_batches]


def test_pickup_points_are_ranked_once_per_distinct_preference(spark, extracts):
    udf_calls = spark.sparkContext.accumulator(0)
    rank_udf = udf(lambda area, code: udf_calls.add(1) or f"{area} {code}", "string")
    lines = spark.range(600).selectExpr(
        "id AS basket_id", "id % 3 AS area", "if(id % 2 = 0, NULL, 'CP-A') AS code"
    )
    result = rows(
        with_candidates(lines, extracts(), rank_udf("area", "code"), "area", "code")
    )
    assert result == [
        (basket_id, area, code, f"{area} {code}")
        for basket_id, area, code in rows(lines)
    ]
    assert udf_calls.value == 6


def test_live_balances_write_each_record_only_to_staging(
    spark, trade, output_dir, work
):
    stream = Stream(spark, f"{output_dir}/inbox", output_dir, once=True)
    for feed in FEED_KEYS:
        trade[feed].write.parquet(f"{stream.inbox}/{feed}")
    with work() as metrics:
        keep_balances(stream, trade)
    assert (
        rows(stream.tables().read(LIVE_BALANCES), "event_count")
        == [(NUM_SALES // 6,)] * 6
    )
    assert metrics["rows_written"] < 1.1 * NUM_SALES


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (keep_balances, lambda tables: tables.read(LIVE_BALANCES)),
        (run_refreshes, refresh_log),
    ],
)
def test_streaming_totals_shuffle_no_records_when_catalogue_exceeds_broadcast_threshold(
    spark, trade, extracts, output_dir, work, job, output
):
    master_data = extracts(
        web_products=[make_web_item("P001", 0), make_web_item("P002", 0)]
    )
    extra_items = spark.range(12_000).selectExpr("md5(string(id)) AS item_no")
    item_list = master_data["item_list"].unionByName(
        extra_items, allowMissingColumns=True
    )
    pq.write_table(item_list.toArrow(), f"{master_data.folder}/item_list.parquet")
    incoming = trade.replacing(
        till_lines=trade["till_lines"].withColumn("captured_at", lit(at(0)))
    )
    stream = Stream(spark, f"{output_dir}/inbox", output_dir, once=True)
    for feed in FEED_KEYS:
        incoming[feed].write.parquet(f"{stream.inbox}/{feed}")
    with work() as metrics:
        job(stream, master_data)
    assert rows(output(stream.tables()).agg(F.sum("event_count"))) == [(NUM_SALES,)]
    assert metrics["rows_shuffled"] < NUM_SALES / 2


@pytest.mark.parametrize("document", ["number", "concat('PO-', number)"])
def test_deduplication_shuffles_far_fewer_rows_than_keys(spark, work, document):
    numbers = spark.range(NUM_SALES + 100).selectExpr(
        "id AS time", f"id % {NUM_SALES} AS number"
    )
    incoming = numbers.selectExpr("time", f"{document} AS document")
    with work() as metrics:
        deduplicated = rows(
            dedup.deduplicate_arrivals(
                incoming, ["document"], ["time"], incoming.where("time < 50")
            ),
            "time",
        )
    assert deduplicated == [(time,) for time in range(50, NUM_SALES)]
    assert metrics["rows_shuffled"] < NUM_SALES / 10


@pytest.mark.parametrize(
    ("kind", "documents"),
    [
        ("bigint", [None, -(2**63), 2**63 - 1, *range(-70, 200)]),
        (
            "string",
            [
                None,
                "",
                "7",
                "07",
                "007",
                " 7",
                "12\n",
                "-1",
                "é",
                "PO-abc",
                *map(str, range(900, 1150)),
            ],
        ),
    ],
)
@pytest.mark.parametrize("most_copies", [2, 3, 5])
def test_deduplication_is_exact_for_any_duplicate_count_among_adjacent_keys(
    spark, as_if_large, kind, documents, most_copies
):
    keys = [(document, line) for line in (1, 2) for document in documents]
    records = [
        (*key, time)
        for index, key in enumerate(keys)
        for time in range(1 if index % 3 else most_copies)
    ]
    existing_keys = [key for key in keys[::7] if key[0] is not None]
    incoming = spark.createDataFrame(records, f"document {kind}, line int, time int")
    history = spark.createDataFrame(existing_keys, f"document {kind}, line int")
    deduplicated = dedup.deduplicate_arrivals(
        incoming, ["document", "line"], ["time"], history
    )
    assert Counter(rows(deduplicated)) == Counter(
        (*key, 0) for key in keys if key not in existing_keys
    )


def test_history_is_pruned_despite_one_late_duplicate_in_large_batch(spark):
    history = spark.range(NUM_SALES)
    incoming = spark.range(NUM_SALES, 2 * NUM_SALES).union(spark.range(1))
    assert (
        dedup.filter_to_overlapping_ranges(history, incoming, "id").count()
        < NUM_SALES / 10
    )
    assert rows(dedup.filter_new_records(incoming, history, ["id"])) == [
        (i,) for i in range(NUM_SALES, 2 * NUM_SALES)
    ]


def test_key_ranges_of_large_batch_are_computed_in_one_scan(spark, trade, work):
    history = spark.range(NUM_SALES - 10, NUM_SALES + 10).toDF("sale_no")
    with work() as metrics:
        overlapping = rows(
            dedup.filter_to_overlapping_ranges(history, trade["till_lines"], "sale_no")
        )
    assert overlapping == [(sale_no,) for sale_no in range(NUM_SALES - 10, NUM_SALES)]
    assert metrics["rows_read"] < 1.1 * NUM_SALES


def test_due_refreshes_write_lines_only_to_log(spark, extracts, reopen, work):
    items = [make_web_item(f"P{i:03d}", 9) for i in range(100)]
    sources = extracts(
        sync_runs=[make_sync_run(1, 0)],
        web_products=items,
        store_stock=[shelf("A", "P001", 5)],
    )
    operations = Operations(reopen(), sources)
    schema = "product_code string, event_type string, units bigint, quantity_change bigint, captured_at timestamp"
    with work() as metrics:
        run_due_refreshes(operations, spark.createDataFrame([], schema), at(5), 180)
    assert operations.sources["sync_lines"].count() == 10_000
    assert rows(
        operations.sources["web_products"].where("available_quantity > 0"), "item_no"
    ) == [("P001",)]
    assert metrics["rows_written"] < 11_000


def test_record_refreshes_does_not_reread_written_website_quantities(
    extracts, reopen, work
):
    items = [f"P{i:04d}" for i in range(1000)]
    lines = [
        make_sync_line(sync_no, item_no, 0, index % 2)
        for sync_no in range(20)
        for index, item_no in enumerate(items)
    ]
    tables = reopen()
    sources = extracts(
        product_changes=list(map(product, items)),
        item_list=list(map(listed, items)),
        sync_runs=[make_sync_run(sync_no, sync_no) for sync_no in range(20)],
        sync_lines=lines,
    )
    load.load_pass(tables, sources)
    warehouse = StoredWarehouse(tables, sources)
    with work() as metrics:
        build.record_refreshes(warehouse)
    assert (
        rows(warehouse.refresh_runs, "products_changed", "numbers_changed")
        == [(500, 500)] * 20
    )
    assert metrics["rows_read"] < 3.5 * len(lines)


def test_refresh_counts_match_change_table_for_duplicate_unknown_and_incomplete_lines(
    extracts, reopen
):
    lines = [make_sync_line(1, "P001", 4, 3)] * 2 + [
        make_sync_line(1, "P002", None, 3),
        make_sync_line(1, "P003", 0, 1),
    ]
    lines += [
        make_sync_line(1, None, 0, 1),
        make_sync_line(None, "P001", 0, 1),
        make_sync_line(2, "P002", 3, 3),
    ]
    runs = [make_sync_run(sync_no, sync_no) for sync_no in (1, 2, 3)]
    sources = extracts(
        till_lines=[sale(1, "A", "P001", 1, 0)], sync_runs=runs, sync_lines=lines
    )
    warehouse = build.update(reopen(), sources)
    counts = rows(
        warehouse.refresh_runs, "sync_no", "products_changed", "numbers_changed"
    )
    assert counts == [(1, 3, 2), (2, 0, 0), (3, 0, 0)]
    assert warehouse.refresh_changes(1).where("changed").count() == 2


def test_balances_are_not_rewritten_without_new_events(extracts, reopen):
    tables = reopen()
    warehouse = build.update(tables, extracts(till_lines=[sale(1, "A", "P001", 1, 0)]))
    build.record_refreshes(warehouse)
    assert len(tables.folders(BALANCES)) == 1
    build.update(tables, extracts(till_lines=[sale(2, "A", "P001", 2, 1)]))
    assert rows(tables.read(BALANCES), "in_store_quantity") == [(-3,)]


def test_partitioned_write_does_not_buffer_rows_for_sorting(spark, trade, reopen, work):
    sales = trade["till_lines"].withColumn("week", expr("sale_no % 6"))
    with work() as metrics:
        stored = reopen().append("sales", sales, partition_by=["week"], dense=True)
    assert rows(stored) == rows(sales)
    assert metrics["bytes_held"] == 0
    assert spark.conf.get(MAX_OPEN_FILES_CONF, None) is None


@pytest.mark.parametrize("weeks", [0, 3, MAX_OPEN_FILES + 5])
def test_partitioned_write_preserves_duplicates_and_null_keys_for_any_partition_count(
    spark, reopen, weeks
):
    unique_records = spark.range(4 * weeks).selectExpr(
        "nullif(string(id), '1') AS ref", f"nullif(id % {weeks}, 0) AS week"
    )
    records = unique_records.union(unique_records).coalesce(1)
    assert rows(
        reopen().append("records", records, partition_by=["week"], dense=True)
    ) == rows(records)


def test_load_pass_scans_records_only_to_validate_count_and_sort(
    trade, extracts, reopen, work
):
    tables = reopen()
    staging.stage_feeds(tables, trade, ["till_lines"])
    with work() as metrics:
        load.load_pass(tables, extracts())
    assert (
        tables.read(load.FACT_TABLE).where("event_id = sale_no + 1").count()
        == NUM_SALES
    )
    assert metrics["rows_read"] < 3.7 * NUM_SALES


def test_staging_new_dockets_scans_history_once(extracts, reopen, work):
    items = dict.fromkeys((f"P{i}" for i in range(100)), 1)
    tables = reopen()
    existing_dockets = [make_docket(i, "A", items, 0) for i in range(100)]
    staging.stage_feeds(
        tables, extracts(delivery_dockets=existing_dockets), ["delivery_dockets"]
    )
    new_dockets = [
        make_docket(100, "A", {"P001": 1, None: None}, 1),
        make_docket(101, "A", {}, 1),
    ]
    with work() as metrics:
        staging.stage_feeds(
            tables,
            extracts(delivery_dockets=existing_dockets + 2 * new_dockets),
            ["delivery_dockets"],
        )
    assert tables.read("staged_delivery_lines").count() == 10_002
    assert rows(tables.read(staging.REJECTED_DOCKETS), "delivery_no", "reason") == [
        (101, "no_items")
    ]
    assert metrics["rows_read"] < 15_000


def test_records_used_for_range_boundaries_keep_their_load_status(
    spark, extracts, reopen
):
    sales = [sale(sale_no, "A", "P001", 1, 0) for sale_no in (1, 1, 2)]
    sales += [
        sale(3, "A", None, 1, 0),
        sale(4, "A", "P001", 1, 0, sold_at=None),
        sale(None, "A", "P001", 1, 0),
    ]
    checks = [make_stock_check(1, "A", "P001", 1, 0, item_result=None)]
    tables = reopen()
    batches = [
        extracts(),
        extracts(till_lines=sales, checkout_items=checks),
        extracts(),
    ]
    with settings(spark, {ROWS_PER_GROUP_CONF: "2"}):
        for batch in batches:
            load.load_pass(tables, batch)
    counts = rows(
        load.read_run_log(tables),
        "etl_run_id",
        "rows_loaded",
        "rows_rejected",
        "rows_skipped",
    )
    assert counts == [(1, 2, 2, 1), (2, 0, 2, 0)]
    assert rows(tables.read(load.FACT_TABLE), "event_id", "sale_no") == [(1, 1), (2, 2)]
