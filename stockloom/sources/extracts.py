"""Access to source system tables extracted to a single directory."""

from dataclasses import dataclass, field, replace
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stockloom.sources import files
from stockloom.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Extracts:
    """Lazy table reader: `extracts["till_lines"]` reads the Parquet file or directory `<folder>/till_lines.parquet`.

    A table's file listing is cached on first access, so files that arrive later do not affect a running job.
    """

    spark: SparkSession
    folder: str
    _tables: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _changed_at: dict[str, object] = field(default_factory=dict, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            path = f"{self.folder}/{table}.parquet"
            self._changed_at.setdefault(
                table, files.get_modification_time(self.spark, path)
            )
            self._tables.setdefault(
                table, self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path)
            )
        return self._tables[table]

    def version(self, *tables: str) -> str | None:
        """Return a fingerprint of the tables' files, or None if any table is overridden by a DataFrame.

        Files may be added to or removed from a table directory, but must not be overwritten in place.
        """
        listings = [
            (sorted(self[table].inputFiles()), self._changed_at.get(table))
            for table in tables
        ]
        return (
            sha256(repr(listings).encode()).hexdigest()
            if self._changed_at.keys() >= set(tables)
            else None
        )

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the named tables overridden by the given DataFrames."""
        modification_times = {
            table: mtime
            for table, mtime in self._changed_at.copy().items()
            if table not in tables
        }
        return replace(
            self, _tables=self._tables | tables, _changed_at=modification_times
        )

    def reread(self) -> Self:
        """Return a copy with no cached or overridden tables, so it reads the directory's current contents."""
        return replace(self, _tables={}, _changed_at={})
