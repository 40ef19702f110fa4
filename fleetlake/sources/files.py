"""Utilities for small metadata files on any Hadoop file system configured in Spark."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to `folder`."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, glob = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def publish(spark: SparkSession, staging: str, pattern: str, target: str) -> None:
    """Move staged files to `target`, preserving relative paths. A retry moves any that remain."""
    file_system, source = _get_fs_and_path(spark, staging)
    _, destination = _get_fs_and_path(spark, target)
    for relative_path in glob_paths(spark, staging, pattern):
        target_path = destination.suffix(f"/{relative_path}")
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(source.suffix(f"/{relative_path}"), target_path):
            raise OSError(f"could not move {staging}/{relative_path} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file written by `create_json`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


class ManagedFolder:
    """A directory with a unique random name, and therefore the only kind the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._location)


class Journal:
    """A single-writer log of numbered JSON files, where the latest entry is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._length = 0

    def _entry_path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

    def _catch_up(self) -> None:
        """Find the latest entry in O(log n) existence checks, without listing the directory."""
        stride = 1
        while stride:
            if exists(self._spark, self._entry_path(self._length + stride)):
                self._length += stride
                stride *= 2
            else:
                stride //= 2

    def last(self, count: int) -> list[Any]:
        """Return up to `count` of the latest entries, newest first."""
        self._catch_up()
        entry_numbers = range(self._length, 0, -1)[:count]
        return [
            read_json(self._spark, self._entry_path(number)) for number in entry_numbers
        ]

    def latest(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        return next(iter(self.last(1)), None)

    def add(self, entry: Any) -> None:
        """Append `entry` atomically."""
        self._catch_up()
        create_json(self._spark, self._entry_path(self._length + 1), entry)
