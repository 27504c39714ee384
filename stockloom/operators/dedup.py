"""Deduplication by key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    left,
    length,
    lit,
    right,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from stockloom.operators.joins import BUSY_KEYS_BYTES, fits_broadcast
from stockloom.sources.scratch import materialize

MAX_RANGES = 48


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this filter as a group limit on both sides of the shuffle, so each map task emits one row per key,
    however many duplicates it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def filter_to_overlapping_ranges(
    history: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Filter `history` to the ranges of `column` that occur in `incoming`.

    The column holds an integer or a string with a numeric suffix. For an increasing document number, Parquet
    statistics skip all history files except recent ones and those that overlap a late-arriving duplicate. If there
    are more than `MAX_RANGES` ranges, a single enclosing range is read instead, then pruned with a semi join if the
    list of ranges can be broadcast.
    """
    value = col(column)
    is_string = isinstance(incoming.schema[column].dataType, StringType)
    bucket = left(value, length(value) - 3) if is_string else shiftright(value, 10)
    buckets = incoming.groupBy(bucket.alias("_thousands")).agg(
        F.min(value).alias("lowest"), F.max(value).alias("highest")
    )
    # The ranges may be used three times, so materialize them unless the batch is small enough to rescan cheaply.
    is_small = fits_broadcast(incoming)
    buckets = buckets if is_small else materialize(buckets)
    ranges = buckets.select("lowest", "highest").orderBy("lowest").take(MAX_RANGES + 1)
    if len(ranges) > MAX_RANGES:
        buckets = materialize(buckets) if is_small else buckets
        ranges = buckets.agg(F.min("lowest"), F.max("highest")).collect()
        if fits_broadcast(buckets, BUSY_KEYS_BYTES):
            history = history.join(
                broadcast(buckets.select("_thousands")),
                bucket == col("_thousands"),
                "semi",
            )
    return history.where(
        reduce(or_, (value.between(*bounds) for bounds in ranges), lit(False))
    )


def filter_new_records(
    incoming: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in `history`. The first key column should be an increasing number."""
    return incoming.join(
        filter_to_overlapping_ranges(history, incoming, key[0]), list(key), "left_anti"
    ).select(incoming.columns)


def _block_and_bit(df: DataFrame, key: Sequence[str]) -> tuple[list[Column], Column]:
    """Map each key to a bitmap block and a bit mask within that block.

    Keys that differ only by nearby values in the first column share a block. Equal keys map to the same bit. Distinct
    keys occasionally collide, such as the strings 7 and 07.
    """
    number, *rest = (col(name).try_cast(df.schema[name].dataType) for name in key)
    data_type = df.schema[key[0]].dataType
    if isinstance(data_type, StringType):
        rest.append(left(number, length(number) - 3))
        suffix = right(number, lit(3))
        number = when(suffix.rlike(r"\A[0-9]+\z"), suffix.try_cast("bigint")).otherwise(
            xxhash64(suffix)
        )
    elif not isinstance(data_type, IntegralType):
        number = xxhash64(number)
    number = coalesce(number.cast("bigint"), lit(0))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
    return [shiftright(number, 6), *rest], bit


def deduplicate_arrivals(
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the first row for each key not in `history`. Optimized for large tables with mostly unique keys.

    Only key bitmaps are shuffled to find candidate duplicates. Those rows are deduplicated exactly, and all others
    pass through without a shuffle. If the candidates are too large to broadcast, all rows are deduplicated exactly.
    """
    seen_keys = (
        None
        if history is None
        else filter_to_overlapping_ranges(history, incoming, key[0]).select(*key)
    )

    def deduplicate_exact(df: DataFrame, existing_keys: DataFrame | None) -> DataFrame:
        deduped = first_per_key(df, key, order)
        if existing_keys is None:
            return deduped
        # Force a sort-merge join: keys compress so well in Parquet that Spark would broadcast millions of them.
        return deduped.join(existing_keys.hint("merge"), list(key), "left_anti").select(
            incoming.columns
        )

    if fits_broadcast(incoming):
        return deduplicate_exact(incoming, seen_keys)

    block, bit = _block_and_bit(incoming, key)
    block_cols = {f"_part_{index}": part for index, part in enumerate(block)}
    key_bits = incoming.withColumns(block_cols).select(
        *block_cols, bit.alias("_new"), lit(0).alias("_old")
    )
    if seen_keys is not None:
        key_bits = key_bits.union(
            seen_keys.withColumns(block_cols).select(*block_cols, lit(0), bit)
        )
    # If one extra row per even-count bit explains the row count, only those bits repeat. Otherwise any bit might.
    even_bits = "bit_or(_new) & ~bit_xor(_new)"
    count_matches = (
        f"count_if(_new <> 0) = bit_count(bit_or(_new)) + bit_count({even_bits})"
    )
    candidate_bits = expr(
        f"if({count_matches}, ({even_bits}) | (bit_or(_new) & bit_or(_old)), bit_or(_new))"
    )
    bitmaps = (
        key_bits.groupBy(*block_cols)
        .agg(candidate_bits.alias("_again"))
        .where("_again <> 0")
    )
    candidates = materialize(
        bitmaps.select(xxhash64(*block_cols).alias("_block_hash"), "_again")
    )
    if not fits_broadcast(candidates, BUSY_KEYS_BYTES):
        return deduplicate_exact(incoming, seen_keys)

    def join_candidates(df: DataFrame, how: str) -> DataFrame:
        is_candidate = (xxhash64(*block) == col("_block_hash")) & (
            bit.bitwiseAND(col("_again")) != 0
        )
        return df.join(broadcast(candidates), is_candidate, how)

    deduped = deduplicate_exact(
        join_candidates(incoming, "left_semi"),
        None if seen_keys is None else join_candidates(seen_keys, "left_semi"),
    )
    return join_candidates(incoming, "left_anti").unionByName(deduped)
