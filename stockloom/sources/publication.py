"""Atomic, versioned publishing of datasets as plain directories for external consumers."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

from stockloom.sources import files
from stockloom.sources.tables import ConcurrentWriteError


class Publication:
    """A versioned group of datasets in `<root>/<series>.versions`. Each version has one subdirectory per dataset.

    The highest-numbered JSON manifest identifies the current version. On a mounted file system, `<root>/<dataset>`
    also resolves to it through a single `current` symlink, so readers can open that path directly. Superseded
    versions are retained for readers that are still using them.
    """

    def __init__(self, spark: SparkSession, root: str, series: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = f"{series}.versions"
        self._folder = f"{self.root}/{self._versions}"
        self._number = files.find_last_file_number(spark, self._folder)
        self._next = f"{self._number + 1:010d}-{uuid4().hex[:12]}"

    def current(self) -> dict[str, str]:
        """Return the path of each dataset in the current version, or an empty dict if nothing is published."""
        if not self._number:
            return {}
        manifest = files.read_json(
            self.spark, files.numbered_file_path(self._folder, self._number)
        )
        return {
            dataset: f"{self._folder}/{manifest['version']}/{dataset}"
            for dataset in manifest["members"]
        }

    def draft(self, dataset: str) -> str:
        """Return the output path for a dataset in the next version."""
        return f"{self._folder}/{self._next}/{dataset}"

    def release(self, datasets: Iterable[str]) -> None:
        """Publish the next version. Raise `ConcurrentWriteError` if another job published one first."""
        manifest = {"version": self._next, "members": sorted(datasets)}
        supports_symlinks = files.is_mounted(self.spark, self.root)
        for dataset in manifest["members"] if supports_symlinks else ():
            files.create_symlink(
                self.spark,
                f"{self.root}/{dataset}",
                f"{self._versions}/current/{dataset}",
            )
        if not files.create_json_if_absent(
            self.spark,
            files.numbered_file_path(self._folder, self._number + 1),
            manifest,
        ):
            raise ConcurrentWriteError(
                f"Another job published to {self._folder} after version {self._number}"
            )
        self._number += 1
        if supports_symlinks:
            files.replace_symlink(self.spark, f"{self._folder}/current", self._next)
