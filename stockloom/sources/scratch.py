"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stockloom.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file holds buffers that cannot spill. A task that reaches this limit sorts its remaining rows instead.
MAX_OPEN_FILES = 32

# Delta encodings work well for increasing numbers and references that share a long prefix.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Disabling dictionary encoding speeds up writes and keeps the on-disk size closer to the in-memory size.
PLAIN_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = spark.sparkContext.applicationId, get_checkpoint_dir(spark)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.create_temp_folder(spark, cache_key[1])
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing `temporary_scratch` block (or else the application) exits."""
    return (
        f"{_step_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in a long-running job."""
    with files.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Apply a default to an unset session config, and unset it when the last block using it exits."""
    ref_key = spark, setting
    with _conf_ref_counts_lock:
        if (
            is_managed := ref_key in _conf_ref_counts
            or spark.conf.get(setting, None) is None
        ):
            spark.conf.set(setting, value)
            _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _conf_ref_counts_lock:
                _conf_ref_counts[ref_key] -= 1
                if not _conf_ref_counts[ref_key]:
                    del _conf_ref_counts[ref_key]
                    spark.conf.unset(setting)


def _default_to_micros_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as microseconds unless the session configures a Parquet timestamp type.

    Spark's default, INT96, supports neither delta encoding nor statistics, and no per-write option overrides it.
    """
    return _temporary_conf_default(spark, TIMESTAMP_TYPE_CONF, "TIMESTAMP_MICROS")


def write_compact(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write a large history table as size-optimized Parquet.

    Each task keeps one file open per output partition. By default it would first sort all its rows by partition, which
    takes many times more space than the written files.
    """
    spark = df.sparkSession
    with _default_to_micros_timestamps(spark), _temporary_conf_default(
        spark, MAX_OPEN_FILES_CONF, str(MAX_OPEN_FILES)
    ):
        df.write.mode(mode).options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *partition_by
        ).parquet(path)


def materialize(
    df: DataFrame, path: str | None = None, compact: bool = False
) -> DataFrame:
    """Write the DataFrame to a `scratch_path` (a new one by default) and read it back, so it is computed only once.

    This truncates the lineage like `checkpoint()`. The Parquet copy also has a known size and supports column pruning
    and row group skipping. Use `compact` for full history tables; the resulting file size is too poor an estimate of
    memory use to base a broadcast decision on.
    """
    path = path or scratch_path(df.sparkSession, "rows")
    if compact:
        write_compact(df, path)
    else:
        df.write.options(**PLAIN_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
