"""Shared helpers for corpus operators: read text, materialize intermediate results and drop rejected rows."""

import json
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from stockloom.llm.arrays import BATCH_BYTES
from stockloom.operators.joins import fits_broadcast
from stockloom.sources.scratch import materialize

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of each Arrow batch are held during the transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

# A table this small may be a single Parquet row group, which would be read by a single task.
SMALL_TABLE_BYTES = 24 << 20
SMALL_TASK_BYTES = 256 << 10

FINDINGS_BROADCAST_BYTES = 8 << 20
LONG_TASK_BYTES = 64 << 20
MAX_PARTITIONS = 1 << 30

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, this needs no Python worker."""
    row_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(row_array))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, dropping null ids and replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows that share a `doc_id`."""
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_key")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, UPPER_CASE, UPPER_CASE.lower())


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for Parquet is based on the size on disk."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table across the cores. Large tables already have many splits and are not shuffled."""
    size = estimate_size_bytes(rows)
    if not SMALL_TASK_BYTES < size <= SMALL_TABLE_BYTES:
        return rows
    return rows.repartition(
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            ceil(size / SMALL_TASK_BYTES),
        )
    )


def resize_partitions(rows: DataFrame) -> DataFrame:
    """Apply `repartition_if_small`, then coalesce small splits without a shuffle.

    Intended for work whose per-row cost falls as a task processes more rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = min(
        max(1, estimate_size_bytes(rows) // (cores * LONG_TASK_BYTES)),
        MAX_PARTITIONS // cores,
    )
    return repartition_if_small(rows).coalesce(tasks_per_core * cores)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the rows to the shared checkpoint folder under `STEP_SETTINGS` and return the materialized copy."""
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for name, value in STEP_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(rows, path)


def join_by_document(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id` and `text_key`.

    `findings` is materialized first, then broadcast if it is small enough, to avoid shuffling the document text.
    """
    findings = stored(findings)
    can_broadcast = fits_broadcast(findings, FINDINGS_BROADCAST_BYTES)
    return docs.join(
        broadcast(findings) if can_broadcast else findings, ["doc_id", "text_key"], how
    )


def exclude_keyed_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `rejected` on `doc_id` and `text_key`, returning both keys and the full row as a `document` struct."""
    keyed_docs = select_texts(docs, text_key(), struct("*").alias("document")).drop(
        "text"
    )
    return join_by_document(
        keyed_docs, rejected.select("doc_id", "text_key"), "left_anti"
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` and `text_key` appear in `rejected`, preserving all columns."""
    return exclude_keyed_rows(docs, rejected).select("document.*")
