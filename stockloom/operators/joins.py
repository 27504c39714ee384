"""Large-to-small table joins: a broadcast join if the smaller table fits, otherwise a salted join."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockloom.settings import get_rows_per_group
from stockloom.sources.scratch import materialize

# The hot key list is broadcast up to this size. Above it, the join to that list is itself salted HOT_KEY_COPIES ways.
BUSY_KEYS_BYTES = 32 << 20
HOT_KEY_COPIES = 256

# Store and refresh tables do not grow with transaction volume, but are still only sent to every task up to these limits.
MAX_STORES = 250_000
FIXED_TABLE_BYTES = 8 << 20

# An item table may exceed the broadcast threshold by this factor when that avoids shuffling the full history.
CATALOGUE_THRESHOLD_MULTIPLIER = 4

STORES_PER_BLOCK = 5_000
MIN_ROW_BYTES = 8
BINS_PER_INTERVAL = 4


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def catalogue_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit for joining feed records to a table with one narrow row per item."""
    return CATALOGUE_THRESHOLD_MULTIPLIER * _broadcast_threshold(spark)


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether Spark's size estimate is within `max_bytes`, by default the session's broadcast threshold."""
    if max_bytes is None:
        max_bytes = _broadcast_threshold(table.sparkSession)
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join rows with a possibly skewed join key to a lookup table with few rows per key.

    The table is broadcast if it passes `fits_broadcast`. Spark greatly overestimates the size of joins and aggregates,
    so a table that fails the check is materialized and checked again. If it is still too large, a shuffle join is
    used, with hot keys salted by a hash of `spread_by` (all columns by default).
    """
    if not fits_broadcast(table, max_bytes):
        table = materialize(table)
        if not fits_broadcast(table, max_bytes):
            return _salted_join(rows, table, key, how, spread_by or rows.columns)
    return rows.join(broadcast(table), list(key), how)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup rows once per salt.

    Hot keys are identified by hash, which keeps their list fixed-width and also handles null keys. The salt is a hash
    rather than a random number, so a retried task sends every row to the same partition.
    """
    key_hash = xxhash64(*key)
    salts_needed = F.ceil(F.count("*") / get_rows_per_group(rows.sparkSession))
    salt_counts = rows.groupBy(key_hash.alias("_key_hash")).agg(
        salts_needed.alias("_salts")
    )
    hot_keys = materialize(salt_counts.where("_salts > 1"))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, row_hash: Column, salt: Column) -> DataFrame:
        typed = df.withColumns(
            {name: col(name).cast(dict(rows.dtypes)[name]) for name in key}
        )
        hashed = typed.withColumn("_key_hash", key_hash)
        if fits_broadcast(hot_keys, BUSY_KEYS_BYTES):
            joined = hashed.join(broadcast(hot_keys), "_key_hash", "left")
        else:
            replicas = hot_keys.withColumn(
                "_copy", explode(sequence(lit(0), lit(HOT_KEY_COPIES - 1)))
            )
            hashed = hashed.withColumn("_copy", pmod(row_hash, lit(HOT_KEY_COPIES)))
            joined = hashed.join(replicas, ["_key_hash", "_copy"], "left")
        return joined.withColumn("_salt", salt).drop("_key_hash", "_copy", "_salts")

    salted_rows = add_salt(
        rows, xxhash64(*spread_by), pmod(xxhash64(*spread_by), n_salts)
    )
    replicated_table = add_salt(table, key_hash, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [*key, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not move a whole group into one task."""
    rows = materialize(rows)
    return lookup(rows, rows.groupBy(*key).agg(*aggregates), key)


def join_intervals(rows: DataFrame, point: Column, intervals: DataFrame) -> DataFrame:
    """Join each row to the interval that contains its `point`, dropping unmatched rows.

    Intervals must not overlap, and have integer bounds `above` (exclusive, null if unbounded) and `up_to`
    (inclusive). Both sides are bucketed into equal-width bins, which turns the range join into an equi-join.
    """
    low, high, count = intervals.agg(
        F.min("up_to"), F.max("up_to"), F.count("*")
    ).first()
    low, width = (
        (low, (high - low) // (count * BINS_PER_INTERVAL) + 1) if count else (0, 1)
    )

    def to_bin(value: Column) -> Column:
        return call_function("div", greatest(value, lit(low)) - low, lit(width))

    lower, upper = col("above"), col("up_to")
    binned = intervals.where(lower.isNull() | (lower < upper)).withColumn(
        "_bin", explode(sequence(to_bin(lower), to_bin(upper)))
    )
    candidates = lookup(
        rows.withColumn("_bin", to_bin(point)),
        binned,
        ["_bin"],
        "inner",
        max_bytes=FIXED_TABLE_BYTES,
    )
    return candidates.where((lower.isNull() | (point > lower)) & (point <= upper)).drop(
        "_bin", "above", "up_to"
    )


def store_array(stores: DataFrame) -> Column:
    """Return all stores as one sorted array of structs. The query fails if there are more than `MAX_STORES` rows."""
    sorted_stores = array_sort(collect_list(struct(*stores.columns)))
    error = raise_error(lit(f"A table of stores has more than {MAX_STORES} rows"))
    return (
        stores.limit(MAX_STORES + 1)
        .agg(when(F.count("*") <= MAX_STORES, sorted_stores).otherwise(error))
        .scalar()
    )


def cross_join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Repeat each row once per store, with the store's columns added.

    If the stores fit in one block, a scalar subquery avoids shuffling the rows. Otherwise they are joined by block.
    """
    is_tiny = fits_broadcast(stores, STORES_PER_BLOCK * MIN_ROW_BYTES)
    n_blocks = 1 if is_tiny else ceil(stores.count() / STORES_PER_BLOCK)
    if n_blocks <= 1:
        return rows.withColumn("_stores", store_array(stores)).select(
            *rows.columns, inline("_stores")
        )
    store_blocks = stores.withColumn(
        "_stores", pmod(xxhash64(*stores.columns), lit(n_blocks)).cast("int")
    )
    replicated = rows.withColumn(
        "_stores", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    return lookup(replicated, store_blocks, ["_stores"], "inner").drop("_stores")
