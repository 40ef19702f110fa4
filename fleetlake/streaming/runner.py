"""Helpers for starting, awaiting and stopping streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlake.plans.lake import Lake
from fleetlake.session import preferring, stream_settings


@dataclass(frozen=True)
class StreamJob:
    """A handle to running queries, with a `read` function that returns their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    on_stop: Callable[[], None] = lambda: None

    def wait(self) -> DataFrame:
        """Await termination and return the output. Queries without an interval stop on their own."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job on the same lake resumes from their checkpoints."""
        for query in self.queries:
            query.stop()
        self.on_stop()


def start(
    lake: Lake, name: str, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    """Start a query that is checkpointed in the lake under `name`.

    With an `interval` such as "1 minute", it runs until stopped. Otherwise, it processes all
    available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", lake.folder("progress", name)).trigger(
        **trigger
    )
    # A query copies the session's settings when it starts, so they are needed only until then.
    with preferring(lake.spark, stream_settings(lake.spark)):
        return writer.start()


def parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet writer that appends each batch exactly once, using Spark's commit log."""
    return df.hint("rebalance").writeStream.format("parquet").option("path", path)
