"""A folder of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder, `<root>/<table>/batch=<id>`. A folder becomes visible only when a versioned
manifest in `<root>/_commits` lists it. An interrupted job therefore leaves the last commit readable, readers get
snapshot isolation, and if two writers start from the same version, only the first can commit.
Nothing is overwritten or deleted.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from stockloom.operators.dedup import first_per_key
from stockloom.sources import files
from stockloom.sources.scratch import scratch_path, write_compact

BATCHES_BEFORE_COMPACTION = 16
SMALL_FOLDER_BYTES = 256 << 20


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's changes took effect, so it is safe to retry."""


class MissingTableError(LookupError):
    """The table does not exist because the job that writes it has not run on this folder."""


@dataclass
class _TableEntry:
    """A table's manifest entry. If `key` is set, rows in later folders supersede earlier rows with the same key."""

    schema: dict
    folders: list[str]
    key: list[str]
    partition_by: list[str]
    loose_batches: int


class TableSet:
    """A snapshot of the committed tables under `root`, plus the changes made through this object.

    `marks` holds small JSON metadata values, such as the last event id, that are committed along with the tables.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/_commits"
        self._writes = count(1)
        self._is_dense: dict[str, bool] = {}
        self.version = files.find_last_file_number(spark, self._commits)
        manifest = (
            files.read_json(
                spark, files.numbered_file_path(self._commits, self.version)
            )
            if self.version
            else {}
        )
        self._tables = {
            name: _TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.marks: dict = manifest.get("marks", {})

    @classmethod
    def open(cls, spark: SparkSession, root: str | None) -> Self:
        """Open the tables under `root`, or an empty table set in a scratch folder if no root is given."""
        return cls(spark, root or scratch_path(spark, "tables"))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, oldest first and relative to the root."""
        return list(self._tables[table].folders) if table in self else []

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        entry = self._entry(table)
        folders = entry.folders if folders is None else folders
        columns = StructType.fromJson(entry.schema).names
        if not entry.key or len(folders) < 2:
            return self._scan(table, folders).select(columns)
        latest_upserts = first_per_key(
            self._scan(table, folders[1:]), entry.key, [desc("batch")]
        )
        unchanged_rows = self._scan(table, folders[:1]).join(
            latest_upserts, entry.key, "left_anti"
        )
        return unchanged_rows.unionByName(latest_upserts).select(columns)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dense: bool = False,
    ) -> DataFrame:
        """Append rows and return them as written. Set `dense` to use compact encodings for a large history table."""
        self._is_dense[table] = dense
        return self._add_batch(table, df, (), partition_by)

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows using merge-on-read and return them as written. Keys in `df` must be unique and non-null."""
        return self._add_batch(table, df, key, ())

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's entire contents and return the rows as written."""
        return self._write(table, df, [], (), partition_by)

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Sequence[object]
    ) -> None:
        """Replace the partitions with the given values of `column`, including those with no rows in `df`."""
        replaced = {f"{column}={value}" for value in values}
        retained = [
            folder
            for folder in self._partition_folders(table)
            if folder.rpartition("/")[2] not in replaced
        ]
        self.replace(table, df, partition_by=[column])
        self._tables[table].folders = retained + self._partition_folders(table)

    def compact(self, table: str) -> None:
        """Merge a table's upserts into its base data, or combine its small appends. Also runs automatically."""
        entry = self._entry(table)
        retained = [
            folder
            for folder in entry.folders
            if not entry.key
            and files.size(self.spark, f"{self.root}/{folder}") >= SMALL_FOLDER_BYTES
        ]
        merged = self.read(
            table, [folder for folder in entry.folders if folder not in retained]
        )
        self._write(table, merged, retained, entry.key, entry.partition_by)

    def is_new_version(self, name: str, version: str | None) -> bool:
        """Record the named input's version as ingested and return whether it has changed or is unknown (None)."""
        previous, self.marks[f"version_of_{name}"] = (
            self.marks.get(f"version_of_{name}"),
            version,
        )
        return version is None or version != previous

    def start_over(self) -> None:
        """Clear all tables and markers, so that the next commit replaces the entire table set."""
        self._tables, self.marks = {}, {}

    def new_folder(self, table: str) -> str:
        """Return a unique batch folder for a table, relative to the root. Folder names sort in creation order."""
        return f"{table}/batch={self.version + 1:010d}-{next(self._writes):06d}-{uuid4().hex[:12]}"

    def commit(self) -> None:
        """Atomically publish all changes since the last commit."""
        manifest = {
            "tables": {name: asdict(entry) for name, entry in self._tables.items()},
            "marks": self.marks,
        }
        if not files.create_json_if_absent(
            self.spark,
            files.numbered_file_path(self._commits, self.version + 1),
            manifest,
        ):
            raise ConcurrentWriteError(
                f"Another job changed {self.root} after version {self.version}"
            )
        self.version += 1

    def _entry(self, table: str) -> _TableEntry:
        if table not in self:
            raise MissingTableError(f"There is no table {table} in {self.root}")
        return self._tables[table]

    def _partition_folders(self, table: str) -> list[str]:
        paths = []
        for folder in self.folders(table):
            if folder.rpartition("/")[2].startswith("batch="):
                paths += [
                    f"{folder}/{name}"
                    for name in files.list_subfolders(
                        self.spark, f"{self.root}/{folder}"
                    )
                ]
            else:
                paths.append(folder)
        return paths

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[table].schema).add("batch", "string")
        )
        return reader.option("basePath", f"{self.root}/{table}").parquet(
            *(f"{self.root}/{name}" for name in folders)
        )

    def _add_batch(
        self, table: str, df: DataFrame, key: Sequence[str], partition_by: Sequence[str]
    ) -> DataFrame:
        if (
            table in self
            and self._tables[table].loose_batches >= BATCHES_BEFORE_COMPACTION
        ):
            self.compact(table)
        uncompacted_batches = (
            self._tables[table].loose_batches + 1 if table in self else 0
        )
        return self._write(
            table, df, self.folders(table), key, partition_by, uncompacted_batches
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        kept: list[str],
        key: Sequence[str],
        partition_by: Sequence[str],
        uncompacted_batches: int = 0,
    ) -> DataFrame:
        folder = self.new_folder(table)
        if self._is_dense.get(table):
            write_compact(df, f"{self.root}/{folder}", partition_by)
        else:
            df.write.partitionBy(*partition_by).parquet(f"{self.root}/{folder}")
        self._tables[table] = _TableEntry(
            df.schema.jsonValue(),
            [*kept, folder],
            [*key],
            [*partition_by],
            uncompacted_batches,
        )
        return self.read(table, [folder])
