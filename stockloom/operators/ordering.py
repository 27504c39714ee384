"""Row numbering and running aggregates that avoid a single window over an entire table or hot key."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stockloom.functions.amounts import zero_if_null
from stockloom.operators.joins import lookup
from stockloom.operators.shuffle import repartition_packed
from stockloom.settings import get_rows_per_group
from stockloom.sources.scratch import materialize

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id in the high bits.
POSITION_BITS = 33

BLOCK_COLUMN = "_block"

# Target size of the range each task sorts, as a multiple of the rows per group, and the keys sampled per range.
GROUPS_PER_RANGE = 5
SAMPLES_PER_RANGE = 50
MIN_SAMPLES_PER_RANGE = 5


def _materialize_sort_positions(
    df: DataFrame, order: Sequence[Column | str], name: str, compact: bool = False
) -> DataFrame:
    """Range-sort the rows, add an increasing id and materialize the result so retries cannot change the ids."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumn(name, monotonically_increasing_id()), compact=compact
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    after: int = 0,
    compact: bool = False,
) -> DataFrame:
    """Assign consecutive row numbers starting at `after + 1`. The sort order must have no ties.

    The sort is distributed. Only one count per partition is collected, to compute the partition offsets.
    The sorted rows are materialized, with `compact` passed to `materialize`.
    """
    sorted_df = _materialize_sort_positions(df, order, name, compact)
    partition = shiftright(name, POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    return sorted_df.withColumn(
        name,
        lit(list(starts))[partition] + col(name).bitwiseAND((1 << POSITION_BITS) - 1),
    )


def number_in_ranges(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    after: int = 0,
    key_counts: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Number rows like `number_rows` without materializing them, and also return the row count.

    Intended for rows that are cheap to compute and used once. The sort is ascending, over integer and string columns.
    Rows are split into bounded ranges at precomputed boundaries, so the ranges can be counted without shuffling the
    rows and a retried task produces the same numbers.

    `key_counts` is an optional cheaper DataFrame to count instead; its `weight` must sum to each key's row count.
    Passing rows already selected with `in_range_sample` as `sample` saves a scan and only affects the boundaries.
    Inputs larger than one range are shuffled with all their columns packed, so drop unneeded columns first.
    """
    key_counts = df.withColumn("weight", lit(1)) if key_counts is None else key_counts
    key = struct(*(part.alias(f"part_{index}") for index, part in enumerate(order)))
    range_id = col("_range")
    bounds = _compute_range_bounds(
        (
            key_counts.sample(_sample_fraction(df.sparkSession), seed=0)
            if sample is None
            else sample
        ),
        key,
    )
    bounds_array = from_json(
        lit(json.dumps(bounds)), df.select(array(key)).schema[0].dataType
    )

    def with_range_id(frame: DataFrame) -> DataFrame:
        """Add `_range`, the number of boundaries at or below each key, using binary search."""
        frame = frame.withColumns({"_key": key, "_range": lit(0)})
        for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
            reaches_bound = get(bounds_array, range_id + (step - 1)) <= col("_key")
            frame = frame.withColumn(
                "_range", when(reaches_bound, range_id + step).otherwise(range_id)
            )
        return frame.drop("_key")

    sizes = dict(with_range_id(key_counts).groupBy("_range").sum("weight").collect())
    starts = list(
        accumulate(
            (sizes.get(index, 0) for index in range(len(bounds))), initial=after + 1
        )
    )
    count = sum(sizes.values())
    if count > GROUPS_PER_RANGE * get_rows_per_group(df.sparkSession):
        partitioned = repartition_packed(with_range_id(df), len(starts), "_range")
    else:
        partitioned = with_range_id(df).repartitionById(len(starts), range_id)
    offset = monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)
    return (
        partitioned.sortWithinPartitions(*order)
        .withColumn(name, lit(starts)[range_id] + offset)
        .drop("_range"),
        count,
    )


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, SAMPLES_PER_RANGE / (GROUPS_PER_RANGE * get_rows_per_group(spark)))


def in_range_sample(spark: SparkSession, id_col: str) -> Column:
    """Return a predicate that selects a `sample` for `number_in_ranges` by hashing a unique id column."""
    return xxhash64(id_col) % round(1 / _sample_fraction(spark)) == 0


def _compute_range_bounds(sample_df: DataFrame, key: Column) -> list[dict]:
    """Pick evenly spaced keys from a small sample: enough to bound range sizes and, given the rows, use all cores."""
    spark = sample_df.sparkSession
    [sample] = sample_df.agg(sort_array(collect_list(key))).first()
    parallelism = min(
        spark.sparkContext.defaultParallelism, len(sample) // MIN_SAMPLES_PER_RANGE
    )
    n_ranges = max(ceil(len(sample) / SAMPLES_PER_RANGE), parallelism)
    return [
        sample[index * len(sample) // n_ranges].asDict() for index in range(1, n_ranges)
    ]


def number_rows_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    count_name: str | None = None,
) -> DataFrame:
    """Number the rows of each non-null key from 1, and add the key's row count if `count_name` is given.

    A hot key can span multiple partitions.
    """
    numbered = number_rows(df, [*key, *order], name)
    count = [F.count("*").alias(count_name)] if count_name else []
    groups = numbered.groupBy(*key).agg(F.min(name).alias("_start"), *count)
    with_start = lookup(numbered, groups, key, spread_by=[name])
    return with_start.withColumn(name, col(name) - col("_start") + 1).drop("_start")


def split_into_bounded_blocks(
    df: DataFrame, key: Sequence[str], order: Sequence[str], limit: int
) -> tuple[DataFrame, bool]:
    """Split each key's rows, in order, into blocks of at most `limit` rows. Also return whether any key was split."""
    df = materialize(df)
    if df.groupBy(*key).count().where(col("count") > limit).isEmpty():
        return df.withColumn(BLOCK_COLUMN, lit(0).cast("long")), False
    return (
        number_rows_per_key(df, key, order, BLOCK_COLUMN).withColumn(
            BLOCK_COLUMN, expr(f"({BLOCK_COLUMN} - 1) div {limit}")
        ),
        True,
    )


def blocks_by_number(df: DataFrame, seq_col: str) -> DataFrame:
    """Assign blocks for `running` from a sequence number, such as the event id. This needs no shuffle or sort."""
    return df.withColumn(
        BLOCK_COLUMN,
        call_function("div", col(seq_col), lit(get_rows_per_group(df.sparkSession))),
    )


def blocks_for_hot_keys(df: DataFrame, key: Sequence[str], seq_col: str) -> DataFrame:
    """Like `blocks_by_number`, but split only hot keys. Other keys get a null block and need no summary rows."""
    hot_keys = (
        df.groupBy(*key)
        .count()
        .where(col("count") > get_rows_per_group(df.sparkSession))
    )
    flagged = lookup(
        df, hot_keys.select(*key, lit(True).alias("_busy")), key, spread_by=[seq_col]
    )
    return (
        blocks_by_number(flagged, seq_col)
        .withColumn(BLOCK_COLUMN, when(col("_busy"), col(BLOCK_COLUMN)))
        .drop("_busy")
    )


def blocks_by_range(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Assign blocks for `running` in any sort order, at the cost of one distributed sort."""
    return blocks_by_number(
        _materialize_sort_positions(df, [*key, *order], BLOCK_COLUMN), BLOCK_COLUMN
    )


def collect_sorted_lists(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each key's rows into `entries`, a sorted array of structs. Use only when the output requires arrays.

    Rows are sorted within blocks, so the final task for a key only has to concatenate the sorted chunks.
    """
    blocks = blocks_by_range(df.select(*key, *columns), key, columns)
    chunks = blocks.groupBy(*key, BLOCK_COLUMN).agg(
        sort_array(collect_list(struct(*columns))).alias("piece")
    )
    sorted_chunks = sort_array(collect_list(struct(BLOCK_COLUMN, "piece")))
    return chunks.groupBy(*key).agg(flatten(sorted_chunks["piece"]).alias("entries"))


def running(
    blocks: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per non-null key, in ascending order, up to and including the current row.

    `totals` are cumulative sums that default to 0, and `latest` are forward-filled last non-null values. The input
    must come from one of the `blocks_` functions. Row-level windows cover only one block of a key; values carried
    over from the key's earlier blocks are computed from one summary row per block.
    """
    totals, latest = totals or {}, latest or {}
    block_window = (
        Window.partitionBy(*key, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    summaries = (
        blocks.where(isnotnull(BLOCK_COLUMN))
        .groupBy(*key, BLOCK_COLUMN)
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
                for name, value in latest.items()
            ),
        )
    )
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in latest
        ),
    )
    block_values = struct(
        *(
            F.sum(value).over(block_window).alias(name)
            for name, value in totals.items()
        ),
        *(
            last(value, ignorenulls=True).over(block_window).alias(name)
            for name, value in latest.items()
        ),
    )
    return (
        blocks.withColumn("_own", block_values)
        .join(
            summaries.select(*key, BLOCK_COLUMN, carryover.alias("_earlier")),
            [*key, BLOCK_COLUMN],
            "left",
        )
        .withColumns(
            {
                name: zero_if_null(f"_earlier.{name}") + zero_if_null(f"_own.{name}")
                for name in totals
            }
            | {name: coalesce(f"_own.{name}", f"_earlier.{name}") for name in latest}
        )
        .drop("_own", "_earlier")
    )
