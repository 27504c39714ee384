"""Skew-safe operators return the same results as the equivalent plain window or join."""

from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    last,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stockloom.operators import joins, ordering
from stockloom.operators.dedup import (
    first_per_key,
    filter_to_overlapping_ranges,
    filter_new_records,
)
from stockloom.operators.frames import merge_by_key
from stockloom.operators.graph import find_component_roots
from stockloom.operators.parallel import run_concurrently
from stockloom.sources.scratch import materialize
from tests.support import Stop, get_physical_plan, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 600 rows, about half sharing one hot key, with many ties in `time` and many null values."""
    rng = Random(7)
    data = [
        (
            row_id,
            rng.choice(["hot", f"k{rng.randrange(40)}"]),
            rng.randrange(9),
            rng.choice([None, -2, 5]),
        )
        for row_id in range(600)
    ]
    return materialize(
        spark.createDataFrame(data, "id bigint, key string, time int, value int")
    )


def get_max_group_fraction(df, *group_cols):
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] / df.count()


@pytest.mark.usefixtures("as_if_large")
class TestWithBusyKeys:
    def test_row_numbers_match_global_window(self, skewed):
        order = [desc("time"), "id"]
        expected = skewed.withColumn(
            "n", row_number().over(Window.orderBy(*order)) + 2**40
        )
        assert rows(ordering.number_rows(skewed, order, "n", after=2**40)) == rows(
            expected
        )

    def test_row_numbers_per_key_match_partitioned_window(self, skewed):
        window = Window.partitionBy("key")
        expected = skewed.select(
            "id",
            row_number().over(window.orderBy("time", "id")),
            F.count("*").over(window),
        )
        numbered = ordering.number_rows_per_key(
            skewed, ["key"], ["time", "id"], "n", count_name="of"
        )
        assert rows(numbered, "id", "n", "of") == rows(expected)

    @pytest.mark.parametrize("order", [["id"], ["time", "id"]])
    def test_running_aggregates_carry_across_blocks(self, skewed, order):
        by_id = order == ["id"]
        blocks = (
            ordering.blocks_by_number(skewed, "id")
            if by_id
            else ordering.blocks_by_range(skewed, ["key"], order)
        )
        value = col("value")
        sparse_id = when(col("id") % 97 == 5, col("id"))
        window = Window.partitionBy("key").orderBy(*order)
        expected = skewed.select(
            "id",
            coalesce(F.sum(value).over(window), lit(0)),
            last(sparse_id, True).over(window),
        )
        actual = ordering.running(
            blocks, ["key"], order, totals={"sum": value}, latest={"last": sparse_id}
        )
        assert rows(actual, "id", "sum", "last") == rows(expected)
        assert get_max_group_fraction(blocks, "key", ordering.BLOCK_COLUMN) < 0.2

    def test_lookup_supports_computed_struct_join_key(self, skewed):
        keyed_df = skewed.select(
            "id", "key", struct(xxhash64("key").alias("hash")).alias("digest")
        )
        lookup_df = keyed_df.select("digest", col("key").alias("found")).distinct()
        assert rows(
            joins.lookup(keyed_df, lookup_df, ["digest"]), "id", "found"
        ) == rows(skewed, "id", "key")

    def test_blocks_do_not_exceed_row_limit(self, skewed):
        blocks, is_split = ordering.split_into_bounded_blocks(
            skewed, ["key"], ["time", "id"], limit=20
        )
        assert is_split
        assert get_max_group_fraction(blocks, "key", ordering.BLOCK_COLUMN) == 20 / 600

    def test_collected_lists_are_sorted_across_chunks(self, skewed):
        sorted_lists = ordering.collect_sorted_lists(skewed, ["key"], ["id"])
        assert rows(sorted_lists, "key", "entries.id") == rows(
            skewed.groupBy("key").agg(sort_array(collect_list("id")))
        )

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_salted_lookup_matches_plain_join(self, skewed, how):
        with_nulls = skewed.withColumn("key", when(col("time") > 0, col("key")))
        lookup_df = (
            skewed.where("key < 'k3'").groupBy("key").agg(F.max("id").alias("last_id"))
        )
        assert rows(joins.lookup(with_nulls, lookup_df, ["key"], how)) == rows(
            with_nulls.join(lookup_df, ["key"], how)
        )

    def test_salted_lookup_distributes_hot_key_across_partitions(self, skewed):
        joined = joins.lookup(
            skewed, skewed.groupBy("key").count(), ["key"], spread_by=["id"]
        )
        with_partition_id = materialize(joined.withColumn("task", spark_partition_id()))
        assert (
            get_max_group_fraction(with_partition_id.where("key = 'hot'"), "task") < 0.5
        )


def test_fits_broadcast_respects_size_limit(skewed):
    assert joins.fits_broadcast(skewed)
    assert not joins.fits_broadcast(skewed, max_bytes=100)


def test_duplicates_are_dropped_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        first_per_key(skewed, ["key"], ["id"])
    )


def test_filter_new_records_keeps_new_keys_inside_and_outside_existing_range(spark):
    assert rows(
        filter_new_records(spark.range(3, 9), spark.range(0, 8, 2), ["id"])
    ) == [(3,), (5,), (7,), (8,)]


def test_interval_join_includes_upper_bound_and_excludes_lower_bound(spark):
    bounds = [("a", None, 0), ("empty", 0, 0), ("b", 0, 1), ("c", 1, 500)]
    intervals = spark.createDataFrame(bounds, "name string, above bigint, up_to bigint")
    points = spark.createDataFrame(
        [(point,) for point in (-99, 0, 1, 2, 500, 501)], "point bigint"
    )
    joined = joins.join_intervals(points, col("point"), intervals)
    assert rows(joined) == [(-99, "a"), (0, "a"), (1, "b"), (2, "c"), (500, "c")]


@pytest.mark.parametrize("stores", [3, 10])
def test_cross_join_returns_all_pairs_regardless_of_store_count(
    spark, monkeypatch, stores
):
    monkeypatch.setattr(joins, "STORES_PER_BLOCK", 3)
    joined = joins.cross_join_stores(spark.range(2), spark.range(stores).toDF("store"))
    assert rows(joined) == [(row, store) for row in range(2) for store in range(stores)]


def test_store_array_raises_instead_of_truncating_above_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_STORES", 3)
    with pytest.raises(Py4JJavaError, match="more than 3 rows"):
        spark.range(1).select(joins.store_array(spark.range(4))).collect()


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_salted_when_key_list_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BUSY_KEYS_BYTES", 0)
    skewed_df = spark.range(1200).selectExpr("id", "if(id < 800, 0, id % 10) AS key")
    joined = joins.lookup(
        skewed_df, spark.range(9).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert rows(joined, "id", "value") == list(
        enumerate([0] * 800 + [*range(0, -9, -1), None] * 40)
    )
    assert "Broadcast" not in get_physical_plan(joined)
    assert (
        max(count for _, count in rows(joined.groupBy(spark_partition_id()).count()))
        < 400
    )


def test_range_filter_uses_separate_range_for_late_arriving_key(spark):
    ids = spark.range(10_000, 90_000)
    in_batch = col("id").isin(10_007, 89_990, 89_992)
    assert rows(filter_to_overlapping_ranges(ids, ids.where(in_batch), "id")) == [
        (10_007,),
        (89_990,),
        (89_991,),
        (89_992,),
    ]
    codes = ids.withColumn("code", concat(lit("PO-"), "id"))
    assert (
        filter_to_overlapping_ranges(codes, codes.where(in_batch), "code").count() == 4
    )
    assert (
        filter_to_overlapping_ranges(ids, ids.where("id % 1000 = 0"), "id").count()
        == 79_001
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_finds_connected_components_of_chain_star_and_pair(spark, edges_per_task):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(1000, 1300).selectExpr("id AS a", "1150 AS b")
    edges = chain.union(star).union(spark.range(2).selectExpr("-5 AS a", "-6 AS b"))
    components = (
        find_component_roots(edges, edges_per_task)
        .groupBy("root")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert rows(components.drop("root")) == [
        (-6, -5, 2),
        (0, 300, 301),
        (1000, 1299, 300),
    ]


def test_merge_by_key_returns_one_row_when_an_input_is_empty(spark):
    assert rows(
        merge_by_key(spark.range(0).toDF("a"), spark.range(5, 6).toDF("b"))
    ) == [(None, 5)]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []

    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]
