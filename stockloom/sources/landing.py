"""Ingestion of CSV and JSON change feed files from the landing directory into typed tables."""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from stockloom.functions.amounts import total
from stockloom.operators.frames import empty_df, union_by_name
from stockloom.operators.joins import lookup
from stockloom.operators.parallel import run_concurrently
from stockloom.settings import MAX_FILE_AGE
from stockloom.sources.operations import new_rows_table_name
from stockloom.sources.schemas import SOURCE_SCHEMAS
from stockloom.sources.scratch import materialize, temporary_scratch
from stockloom.sources.tables import TableSet

# File format of each feed. Files arrive in `<landing_dir>/<feed>`, either uncompressed or gzipped.
FEED_FORMATS = {
    "till_lines": "csv",
    "delivery_dockets": "json",
    "reservation_changes": "json",
    "checkout_items": "json",
}

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved in fields.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_read_options() -> dict[str, object]:
    """Return CSV options that read empty fields as null and `""` as an empty string, and allow multiline fields.

    Spark reads any value equal to `nullValue` as null, so it is set to a random sentinel that no file contains.
    """
    return CSV_DIALECT | {
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid4().hex,
    }


def read_landed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read a feed's landed files as a stream with a `file_name` column. `raw_text` is set for malformed records."""
    file_format = FEED_FORMATS[feed]
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "raw_text",
        "timeZone": "UTC",
    }
    if file_format == "csv":
        options |= csv_read_options()
    reader = (
        spark.readStream.format(file_format)
        .schema(_landing_schema(feed))
        .option("maxFileAge", MAX_FILE_AGE)
    )
    return (
        reader.options(**options)
        .load(f"{landing_dir}/{feed}")
        .withColumn("file_name", col("_metadata.file_path"))
    )


def ingest_feeds(tables: TableSet, landing_dir: str) -> DataFrame:
    """Append records from new files to `new_<feed>`, quarantining malformed ones as raw text in `unreadable_<feed>`.

    `Operations` overlays `new_<feed>` on the extracts, making the records available to the warehouse load. Spark's
    file source discovers new files; if it replays one after a restart, the file log prevents duplicate ingestion.
    Returns the total, accepted and quarantined record counts per feed for the new files.
    """
    spark, ingest_stats = tables.spark, []

    def ingest_batch(batch: DataFrame, batch_id: int | None = None) -> None:
        with temporary_scratch(spark):
            # Spark only parses the columns a query reads, so materialize to parse every field before validation.
            # Multiline CSV files are not splittable, but the materialized copy is.
            batch = materialize(batch, compact=True)
            feeds = {
                feed: batch.where(col("feed") == feed).select(f"{feed}.*")
                for feed in FEED_FORMATS
            }
            ingest_stats.extend(
                run_concurrently(
                    spark,
                    *(partial(_ingest_feed, tables, *feed) for feed in feeds.items()),
                )
            )
        tables.commit()

    def union_feeds(read_feed: Callable[[str], DataFrame]) -> DataFrame:
        return union_by_name(
            read_feed(feed).select(lit(feed).alias("feed"), struct("*").alias(feed))
            for feed in FEED_FORMATS
        )

    writer = union_feeds(
        partial(read_landed, spark, landing_dir)
    ).writeStream.foreachBatch(ingest_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tables.root}/_checkpoints/ingest"
    ).awaitTermination()
    if not ingest_stats:
        ingest_batch(
            union_feeds(
                lambda feed: empty_df(
                    spark, f"{_landing_schema(feed)}, file_name string"
                )
            )
        )
    return union_by_name(ingest_stats).groupBy("feed").agg(*_ingest_aggregates())


def _landing_schema(feed: str) -> str:
    return f"{SOURCE_SCHEMAS[feed]}, raw_text string"


def _ingest_aggregates() -> list[Column]:
    counts = (
        total(name).alias(name) for name in ("records", "accepted", "quarantined")
    )
    return [*counts, F.max("last_captured_at").alias("last_captured_at")]


def _ingest_feed(tables: TableSet, feed: str, records: DataFrame) -> DataFrame:
    file_log = f"files_of_{feed}"
    if file_log in tables:
        replayed_files = (
            tables.read(file_log)
            .join(records.select("file_name").distinct(), "file_name")
            .select("file_name")
        )
        records = lookup(records, replayed_files, ["file_name"], "left_anti")
    is_valid = isnull("raw_text")
    file_stats = records.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(is_valid).alias("accepted"),
        count_if(~is_valid).alias("quarantined"),
        F.max(when(is_valid, col("captured_at"))).alias("last_captured_at"),
    )
    tables.append(
        new_rows_table_name(feed), records.where(is_valid).drop("raw_text", "file_name")
    )
    tables.append(
        f"unreadable_{feed}", records.where(~is_valid).select("file_name", "raw_text")
    )
    return tables.append(file_log, file_stats).select(
        lit(feed).alias("feed"), *_ingest_aggregates()
    )
