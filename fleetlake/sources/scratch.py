"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import atexit
import functools
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import JOB_SETTINGS, is_local, preferring
from fleetlake.sources.files import ManagedFolder

# Materializes a DataFrame under a purpose label and returns a DataFrame that reads the result.
StageFn = Callable[[DataFrame, str], DataFrame]


@functools.cache
def _local_root() -> str:
    root = tempfile.mkdtemp(prefix="fleetlake-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return _local_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new, empty scratch folder for one job's files."""
    return ManagedFolder(spark, f"{get_shared_root(spark)}/fleetlake", purpose)


def _materialize(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    with preferring(rows.sparkSession, JOB_SETTINGS):
        rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so the result survives executor loss.

    This avoids recomputation, truncates the lineage and gives Spark accurate size statistics.
    The table is deleted when the application exits.
    """
    folder = create_scratch_folder(rows.sparkSession, purpose)
    materialized_df = _materialize(rows, folder)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[StageFn]:
    """Yield a `materialize` variant for long-running jobs that deletes its tables on block exit."""
    with ExitStack() as cleanup:

        def stage(rows: DataFrame, purpose: str) -> DataFrame:
            folder = create_scratch_folder(rows.sparkSession, purpose)
            cleanup.callback(folder.remove)
            return _materialize(rows, folder)

        yield stage
