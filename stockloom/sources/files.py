"""Utilities for small metadata files on any file system Spark supports: local, HDFS or an object store."""

import json
import os
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> datetime | None:
    """Return the last modification time of `path`, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes, including subdirectories."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under `parent` that is deleted recursively when the application exits."""
    path = f"{parent}/stockloom-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under `parent` that is deleted recursively when the context exits."""
    path = f"{parent}/step-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file in place."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def create_json_if_absent(spark: SparkSession, path: str, content: dict) -> bool:
    """Atomically create a JSON file. Return False if `path` already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    (file_system, hadoop_path), (_, temp_hadoop_path) = _resolve_path(
        spark, path
    ), _resolve_path(spark, temp_path)
    try:
        if file_system.getUri().getScheme() != "file":
            return not file_system.exists(hadoop_path) and file_system.rename(
                temp_hadoop_path, hadoop_path
            )
        # On a mounted file system, a rename would overwrite a concurrent writer's file. A hard link fails instead.
        os.link(temp_hadoop_path.toUri().getPath(), hadoop_path.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        file_system.delete(temp_hadoop_path, False)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a locally mounted file system, as opposed to HDFS or an object store."""
    return _resolve_path(spark, path)[0].getUri().getScheme() == "file"


def create_symlink(spark: SparkSession, path: str, target: str) -> None:
    """Create a symlink on a mounted file system if absent. Raise ValueError if anything else exists at `path`."""
    link = _resolve_path(spark, path)[1].toUri().getPath()
    if not os.path.lexists(link):
        os.symlink(target, link)
    elif not os.path.islink(link) or os.readlink(link) != target:
        raise ValueError(f"{path} is taken by something other than a link to {target}")


def replace_symlink(spark: SparkSession, path: str, target: str) -> None:
    """Atomically point a symlink to a new target on a mounted file system."""
    link = _resolve_path(spark, path)[1].toUri().getPath()
    temp_link = f"{link}.{uuid4().hex}.draft"
    os.symlink(target, temp_link)
    os.replace(temp_link, link)


def numbered_file_path(folder: str, number: int) -> str:
    """Return the path of a JSON file in a sequence numbered consecutively from 1."""
    return f"{folder}/{number:010d}.json"


def find_last_file_number(spark: SparkSession, folder: str) -> int:
    """Return the last file number in a sequence, or 0 if empty. Binary search avoids listing a large directory."""

    def is_missing(number: int) -> bool:
        return not exists(spark, numbered_file_path(folder, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
