"""A versioned Parquet table with atomic batch merges."""

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.sources import files
from fleetlake.sources.literal import create_empty_table
from fleetlake.sources.parquet import write_partitioned

# Takes the existing rows and the incoming changes, and returns the merged result.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# Maps each segment to its folders: the base data first, then any uncompacted deltas.
Segments = dict[str, list[str]]

# Number of versions kept readable for queries that started before the latest merges.
RETAINED_VERSIONS = 3

# A segment is compacted once it has this many pending deltas, regardless of their size.
MAX_PENDING_SEGMENTS = 16

# Minimum base size used for the slack threshold, so tiny segments are not compacted on every merge.
MIN_SEGMENT_BYTES = 16 * 2**20


class VersionedTable:
    """A single-writer table whose merges write new folders and then commit them to a journal.

    The table can be partitioned into segments by an integer expression, such as the day, so a
    merge touches only the affected segments. Setting `slack` enables merge-on-read, which avoids
    rewriting a segment for a few late rows: deltas accumulate until they exceed that fraction of
    the base size, and `read` combines them in no particular order. Without `slack`, readers need
    only the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: CombineFn | None = None,
        segment: Column | None = None,
        slack: float = 0.0,
    ):
        self._spark = spark
        self._path = path
        self._combine = combine
        self._segment = segment
        self._slack = slack
        self._journal = files.Journal(spark, f"{path}/_versions")
        self._own_folders: list[files.ManagedFolder] = []
        self._recent_versions: deque[Segments] = deque(maxlen=RETAINED_VERSIONS)

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._journal.add(
                {"schema": schema.jsonValue(), "segments": {}, "position": None}
            )
        return self

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._journal.latest() is not None

    @property
    def position(self) -> Any:
        """The last committed input offset, in whatever format the writer passed to `merge`."""
        return self._version()["position"]

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        version = self._version()
        segments = version["segments"].values()
        compacted_df = self._scan(
            version, [folders[0] for folders in segments if len(folders) == 1]
        )
        uncompacted = [folders for folders in segments if len(folders) > 1]
        return (
            compacted_df.unionByName(self._fold(version, uncompacted))
            if uncompacted
            else compacted_df
        )

    def merge(self, changes_df: DataFrame, position: Any = None) -> None:
        """Merge `changes_df` into the table and record the new `position`, if given.

        New segments are written as is, so changes to a segmented table must be deduplicated by key.
        """
        version = self._version()
        if self._segment is None:
            folder = self._new_folder()
            self._combine(self.read(), changes_df).write.parquet(folder.path)
            segments = {"all": [folder.name]}
        else:
            segments = dict(version["segments"])
            deltas = self._write_segments(changes_df)
            segments |= {name: segments.get(name, []) + deltas[name] for name in deltas}
            to_compact = [
                segments.pop(name) for name in deltas if self._is_due(segments[name])
            ]
            if to_compact:
                segments |= self._write_segments(self._fold(version, to_compact))
        position = version["position"] if position is None else position
        self._journal.add({**version, "segments": segments, "position": position})
        self._recent_versions.append(segments)
        self._remove_superseded()

    def superseded_folders(self) -> list[str]:
        """List data folders that no retained version references, for the storage's cleanup job.

        A writer deletes only the folders it created, so earlier runs leave their last versions.
        """
        referenced = _get_referenced_folders(
            version["segments"] for version in self._journal.last(RETAINED_VERSIONS)
        )
        data_folders = [
            n
            for n in files.list_names(self._spark, self._path)
            if n.startswith("rows-")
        ]
        return [
            f"{self._path}/{name}" for name in data_folders if name not in referenced
        ]

    def _version(self) -> dict:
        version = self._journal.latest()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self._path}")
        return version

    def _scan(self, version: dict, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        paths = [f"{self._path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _fold(self, version: dict, segments: Sequence[list[str]]) -> DataFrame:
        base_df = self._scan(version, [folders[0] for folders in segments])
        delta_df = self._scan(
            version, [folder for folders in segments for folder in folders[1:]]
        )
        return self._combine(base_df, delta_df)

    def _is_due(self, folders: list[str]) -> bool:
        if len(folders) == 1 or not self._slack:
            return len(folders) > 1
        base_size, *delta_sizes = [
            files.size(self._spark, f"{self._path}/{name}") for name in folders
        ]
        max_delta_size = self._slack * max(base_size, MIN_SEGMENT_BYTES)
        return (
            len(delta_sizes) >= MAX_PENDING_SEGMENTS
            or sum(delta_sizes) > max_delta_size
        )

    def _new_folder(self) -> files.ManagedFolder:
        self._own_folders.append(files.ManagedFolder(self._spark, self._path, "rows"))
        return self._own_folders[-1]

    def _write_segments(self, df: DataFrame) -> Segments:
        folder = self._new_folder()
        segmented_df = df.withColumn("segment", self._segment).hint(
            "rebalance", "segment"
        )
        write_partitioned(segmented_df, folder.path, ["segment"], "append")
        names = files.list_names(self._spark, folder.path)
        return {
            name: [f"{folder.name}/{name}"]
            for name in names
            if name.startswith("segment=")
        }

    def _remove_superseded(self) -> None:
        referenced = _get_referenced_folders(self._recent_versions)
        for folder in self._own_folders:
            if folder.name not in referenced:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in referenced
        ]


def _get_referenced_folders(versions: Iterable[Segments]) -> set[str]:
    return {
        folder.partition("/")[0]
        for segments in versions
        for folders in segments.values()
        for folder in folders
    }
