"""Read the feeds as streams and apply each micro-batch to a set of tables exactly once."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit

from stockloom.operators.frames import empty_df, union_by_name
from stockloom.settings import MAX_FILE_AGE, REFRESH_SECONDS
from stockloom.sources import files
from stockloom.sources.extracts import Extracts
from stockloom.sources.schemas import FEED_KEYS, SOURCE_SCHEMAS
from stockloom.sources.scratch import temporary_scratch
from stockloom.sources.tables import ConcurrentWriteError, TableSet
from stockloom.streaming.schedule import HEARTBEAT_SECONDS, Schedule

GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class LostCheckpointError(RuntimeError):
    """The output was written by a stateful stream whose checkpoint no longer exists."""


@dataclass(frozen=True)
class Stream:
    """A stream's input, output and trigger interval. With `once`, it processes all available data and stops."""

    spark: SparkSession
    inbox: str
    output_dir: str
    interval_seconds: int = REFRESH_SECONDS
    once: bool = False

    def __post_init__(self):
        if self.interval_seconds <= 0:
            raise ValueError("The interval must be positive")

    def read(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
            "maxFileAge", MAX_FILE_AGE
        )
        return reader.parquet(f"{self.inbox}/{table}")

    def _read_files(self, table: str, urls: Sequence[str]) -> DataFrame:
        """Batch-read the given files of a table, returning the same rows as `read` would for them."""
        if not urls:
            return empty_df(self.spark, SOURCE_SCHEMAS[table])
        options = (
            {}
            if GLOB_METACHAR_PATTERN.search(self.inbox)
            else {"basePath": f"{self.inbox}/{table}"}
        )
        paths = (
            GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(url)) for url in sorted(urls)
        )
        return (
            self.spark.read.schema(SOURCE_SCHEMAS[table])
            .options(**options)
            .parquet(*paths)
        )

    def tables(self) -> TableSet:
        """Return the output tables as of the latest commit."""
        return TableSet(self.spark, self.output_dir)

    def run(
        self,
        name: str,
        df: DataFrame,
        apply_batch: Callable[[TableSet, DataFrame], object],
        output_mode: str = "append",
    ) -> None:
        """Call `apply_batch` on every micro-batch until a stop is requested. Only one instance may run per output.

        Writes are committed atomically with the checkpoint id and batch id, so a batch that Spark replays after a
        restart is recognized as already applied. A new checkpoint reprocesses the whole inbox. This is safe for
        append-mode streams, which must deduplicate against their output. Streams that keep state in the checkpoint
        raise `LostCheckpointError` instead.
        """
        progress_key = f"progress_of_{name}"
        checkpoint = f"{self.output_dir}/_checkpoints/{name}"

        def read_checkpoint_id() -> str | None:
            metadata_path = f"{checkpoint}/metadata"
            return (
                files.read_json(self.spark, metadata_path)["id"]
                if files.exists(self.spark, metadata_path)
                else None
            )

        def get_last_batch_id(tables: TableSet) -> int | None:
            progress = tables.marks.get(progress_key)
            return (
                progress["batch"]
                if progress and progress["checkpoint"] == read_checkpoint_id()
                else None
            )

        if (
            output_mode != "append"
            and progress_key in (snapshot := self.tables()).marks
            and get_last_batch_id(snapshot) is None
        ):
            raise LostCheckpointError(
                f"{checkpoint} is not the one that made this output; restore it or start anew"
            )

        def apply_once(batch_df: DataFrame, batch_id: int) -> None:
            tables = self.tables()
            if (
                last_batch_id := get_last_batch_id(tables)
            ) is not None and batch_id <= last_batch_id:
                # A stateful stream must still evaluate the batch to update its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            with temporary_scratch(self.spark):
                apply_batch(tables, batch_df)
            tables.marks[progress_key] = {
                "checkpoint": read_checkpoint_id(),
                "batch": batch_id,
            }
            tables.commit()

        def apply_with_retry(batch_df: DataFrame, batch_id: int) -> None:
            try:
                apply_once(batch_df, batch_id)
            except ConcurrentWriteError:
                # A batch job, such as a data steward adding items, committed first. Retry on the new version.
                apply_once(batch_df, batch_id)

        trigger = (
            {"availableNow": True}
            if self.once
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(apply_with_retry)
            .trigger(**trigger)
        )
        with Schedule(self.spark, self.output_dir).registered(
            self.interval_seconds
        ) as send_heartbeat:
            query = writer.option("checkpointLocation", checkpoint).start()
            try:
                while send_heartbeat() and not query.awaitTermination(
                    HEARTBEAT_SECONDS
                ):
                    continue
            finally:
                query.stop()

    def run_on_feeds(
        self,
        name: str,
        master_data: Callable[[], Extracts],
        apply_batch: Callable[[TableSet, Extracts], object],
        even_if_idle: bool = False,
    ) -> None:
        """Like `run`, but for all four feeds. `apply_batch` receives the current master data and the batch's feeds.

        Jobs scan a batch several times, usually for only a few columns. The feeds are therefore read directly from the
        micro-batch's source files, which avoids materializing a copy.
        With `even_if_idle`, a running stream processes a batch on every trigger, even if there is no new data.
        """

        def apply_to_feeds(tables: TableSet, batch_df: DataFrame) -> None:
            files_by_feed = dict(
                batch_df.distinct()
                .groupBy("feed")
                .agg(collect_list("file_path"))
                .collect()
            )
            feeds = {
                feed: self._read_files(feed, files_by_feed.get(feed, ()))
                for feed in FEED_KEYS
            }
            apply_batch(tables, master_data().replacing(**feeds))

        feed_streams = [
            self.read(feed).select(lit(feed).alias("feed"), "_metadata.file_path")
            for feed in FEED_KEYS
        ]
        if even_if_idle:
            feed_streams.append(
                self.spark.readStream.format("rate")
                .load()
                .select(lit("clock").alias("feed"))
            )
        self.run(name, union_by_name(feed_streams), apply_to_feeds)
