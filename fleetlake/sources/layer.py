"""A data lake layer: a Parquet directory partitioned by message date and hour (UTC)."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import Literal
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from fleetlake.schemas import PARTITION_COLUMNS
from fleetlake.session import STAGING_WRITE_SETTINGS, preferring
from fleetlake.sources import files
from fleetlake.sources.literal import create_empty_table
from fleetlake.sources.parquet import write_partitioned
from fleetlake.sources.scope import (
    FULL_SCOPE,
    Scope,
    build_partition_filter,
    collect_partitions,
)

_DATA_FILES = "date=*/hour=*/*.parquet"


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split skewed hours."""
    return df.hint("rebalance", *PARTITION_COLUMNS)


@dataclass(frozen=True)
class Layer:
    """Reads and writes `path/date=YYYY-MM-DD/hour=H/`. Concurrent writers are not supported.

    Writes do not shuffle, because data read from a layer is already clustered by partition. Pass
    any other DataFrame through `rebalance_partitions` first.

    Changes that must not be left partially applied are staged and journalled before the layer is
    modified. If the job is interrupted after that, `recover` or the next write completes them.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def exists(self) -> bool:
        """Whether the layer's path exists."""
        return files.exists(self.spark, self.path)

    def required(self) -> "Layer":
        """Return this layer, or raise if it is missing so a mistyped path is not read as empty."""
        if not self.exists:
            raise FileNotFoundError(f"there is no layer at {self.path}")
        return self

    def widened(self, fields: Iterable[StructField]) -> "Layer":
        """Return a copy of this layer with any missing `fields` appended to its schema."""
        new_fields = [field for field in fields if field.name not in self.schema.names]
        return Layer(self.spark, self.path, StructType([*self.schema, *new_fields]))

    def with_stored_columns(self, scopes: Collection[Scope] = (FULL_SCOPE,)) -> "Layer":
        """Return this layer with any extra columns found in the files for the scopes' dates."""
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        folders = self._folders(set(scopes))
        try:
            return self.widened(reader.parquet(*folders).schema) if folders else self
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self

    def read(self, scopes: Scope | Collection[Scope] = FULL_SCOPE) -> DataFrame:
        """Read the given scopes, listing only their dates. Overlaps do not duplicate rows."""
        if (self._journal.latest() or {}).get("partitions"):
            raise RuntimeError(
                f"{self.path} is partly rewritten; its next write will complete it"
            )
        scopes = {scopes} if isinstance(scopes, Scope) else set(scopes)
        return self._scan(self._folders(scopes)).where(build_partition_filter(scopes))

    def read_files(self, file_uris: Iterable[str]) -> DataFrame:
        """Read specific files by URL-encoded path, as returned by `input_file_name`."""
        return self._scan([unquote(uri) for uri in file_uris])

    def file_sizes(self) -> DataFrame:
        """Return the file count and total bytes per partition, using only the file listing."""
        files_df = (
            self.spark.read.format("binaryFile").load(self.path)
            if self.exists
            else None
        )
        if files_df is None or "hour" not in files_df.columns:
            files_df = self._scan([]).withColumn("length", lit(0).cast("long"))
        return files_df.groupBy(
            col("date").cast("date").alias("date"),
            col("hour").cast("int").alias("hour"),
        ).agg(count("*").alias("files"), F.sum("length").alias("bytes"))

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files without modifying existing ones."""
        self.recover()
        self._write(df, "append")

    def has_batch(self, stream_id: str, batch_id: int) -> bool:
        """Return whether `append_once` has already committed this micro-batch."""
        return batch_id <= self._batches.get(stream_id, -1)

    def append_once(
        self,
        df: DataFrame,
        stream_id: str,
        batch_id: int,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> list[str]:
        """Append a micro-batch idempotently, skipping it if the journal already records it.

        Batches are tracked separately from the data files, so a replay is detected even after the
        files are rewritten. `validate` receives the staged data and can raise to abort the append.
        Returns the files added by this call, in the form that `read_files` expects.
        """
        self.recover()
        if self.has_batch(stream_id, batch_id):
            return []
        staging_folder, staged_layer = self._stage(df)
        if validate:
            validate(staged_layer.read())
        new_files = files.glob_paths(self.spark, staging_folder.path, _DATA_FILES)
        self._carry_out(
            {"publish": [staging_folder.path, self.path]},
            self._batches | {stream_id: batch_id},
        )
        staging_folder.remove()
        return [quote(f"{self.path}/{name}") for name in new_files]

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self.recover()
        self._write(df, "replace")

    def rewrite(
        self,
        partitions: Collection[Scope],
        df: DataFrame,
        file_no: Column | None = None,
    ) -> None:
        """Overwrite partitions with data derived from those same partitions.

        `read` raises until the rewrite completes. Listed partitions with no rows in `df` are
        truncated. Rows with the same partition and `file_no` are written to the same file.
        """
        self.recover()
        staging_folder = files.ManagedFolder(
            self.spark, f"{self.path}/_staged", "rewrite"
        )
        file_no_columns = [] if file_no is None else [file_no.alias("file_no")]
        df = df.select(*self._columns, *file_no_columns)
        with preferring(df.sparkSession, STAGING_WRITE_SETTINGS):
            write_partitioned(df, staging_folder.path, (), "append")
        change = {"staged": staging_folder.name, "schema": df.schema.jsonValue()}
        self._carry_out(
            change | {"partitions": _serialize_scopes(partitions)}, self._batches
        )
        staging_folder.remove()

    def expire(self, dates: Collection[Scope], archive: "Layer | None" = None) -> None:
        """Truncate these dates. With an `archive`, move all their columns there exactly once."""
        self.recover()
        change = {"partitions": _serialize_scopes(dates)}
        if archive is None:
            self._carry_out(change, self._batches)
            return
        archive.recover()
        source_layer = self.with_stored_columns(dates)
        staging_folder, _ = archive.widened(source_layer.schema)._stage(
            source_layer.read(dates)
        )
        self._carry_out(
            change | {"publish": [staging_folder.path, archive.path]}, self._batches
        )
        staging_folder.remove()

    def recover(self) -> None:
        """Apply the pending change in the journal, if there is one."""
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise RuntimeError(
                f"{self.path} has a file sink's log, which would hide any new file"
            )
        journal = self._journal
        pending = journal.latest() or {}
        batches = pending.pop("batches", {})
        if not pending:
            return
        if "publish" in pending:
            staging_path, target_path = pending["publish"]
            files.publish(self.spark, staging_path, _DATA_FILES, target_path)
        scopes_to_truncate = {
            Scope.of_partition(*partition)
            for partition in pending.get("partitions", [])
        }
        if "staged" in pending:
            reader = self.spark.read.schema(StructType.fromJson(pending["schema"]))
            staged_df = reader.parquet(f"{self.path}/_staged/{pending['staged']}")
            scopes_to_truncate -= set(collect_partitions(staged_df))
            if "file_no" in staged_df.columns:
                staged_df = staged_df.repartition(*PARTITION_COLUMNS, "file_no").drop(
                    "file_no"
                )
            self.widened(staged_df.schema)._write(staged_df, "replace")
        for scope in scopes_to_truncate:
            subpartition_columns = PARTITION_COLUMNS[len(scope.folder.split("/")) :]
            empty_df = self._scan([]).drop(
                *set(PARTITION_COLUMNS).difference(subpartition_columns)
            )
            write_partitioned(
                empty_df,
                f"{self.path}/{scope.folder}",
                subpartition_columns,
                "overwrite",
            )
        journal.add({"batches": batches})

    @property
    def _journal(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/_rewrites")

    @property
    def _batches(self) -> dict[str, int]:
        """The last committed batch ID for each stream."""
        return (self._journal.latest() or {}).get("batches", {})

    @property
    def _columns(self) -> list[Column | str]:
        """The schema's columns, with field metadata attached so that it is persisted on write."""
        return [
            col(f.name).alias(f.name, metadata=f.metadata) if f.metadata else f.name
            for f in self.schema
        ]

    def _carry_out(self, change: dict, batches: dict[str, int]) -> None:
        self._journal.add(change | {"batches": batches})
        self.recover()

    def _stage(self, df: DataFrame) -> tuple[files.ManagedFolder, "Layer"]:
        staging_folder = files.ManagedFolder(
            self.spark, f"{self.path}/_staged", "append"
        )
        staged_layer = Layer(self.spark, staging_folder.path, self.schema)
        staged_layer._write(df, "append")
        return staging_folder, staged_layer

    def _folders(self, scopes: set[Scope]) -> list[str]:
        if FULL_SCOPE in scopes:
            candidates = [self.path]
        else:
            candidates = sorted(
                {f"{self.path}/{scope.date_folder}" for scope in scopes}
            )
        return [folder for folder in candidates if files.exists(self.spark, folder)]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_table(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame, mode: Literal["append", "replace"]) -> None:
        write_partitioned(df.select(*self._columns), self.path, PARTITION_COLUMNS, mode)


def _serialize_scopes(scopes: Collection[Scope]) -> list[list]:
    return [[scope.date and scope.date.isoformat(), scope.hour] for scope in scopes]
