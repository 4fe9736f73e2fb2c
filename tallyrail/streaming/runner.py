"""Run streaming queries in micro-batches.

A job stores its checkpoint and state tables together in one *state directory*. After a restart,
Spark replays the unfinished micro-batch with the same input and batch ID. Every sink in this
library is idempotent and ignores writes that it has already committed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrail.session import is_local
from tallyrail.sources.state import StateTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream."""

    stream_id: str
    number: int

    @property
    def load(self) -> str:
        """A load name that is unique across micro-batches and streams."""
        return f"stream-{self.stream_id}-{self.number:08d}"


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its output so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def start_micro_batches(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    Without ``poll_seconds``, the query processes all available input and terminates. Otherwise,
    it triggers at that interval until stopped.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, MicroBatch(stream_id, batch_id))

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _state_partitions(stream.sparkSession):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def start_upserts(
    aggregate_df: DataFrame,
    keys: list[str],
    folder: str,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Keep a table in sync with a streaming aggregate by upserting changed rows."""
    table = StateTable(
        aggregate_df.sparkSession, f"{folder}/table", aggregate_df.schema, keys
    )
    query = start_micro_batches(
        aggregate_df,
        folder,
        lambda df, batch: table.upsert(df, batch.number),
        poll_seconds,
    )
    return RunningJob(query, table.read)


def with_optional_watermark(
    stream: DataFrame, time_column: str, lateness: int | None
) -> DataFrame:
    """Add a watermark of ``lateness`` seconds, so Spark can evict old windows and drop late rows.

    If ``lateness`` is None, late rows are never dropped and the state keeps one entry per window.
    """
    return (
        stream
        if lateness is None
        else stream.withWatermark(time_column, f"{lateness} seconds")
    )


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core in local mode, unless shuffle partitions are configured.

    Each partition writes files in every micro-batch, and Spark's default is sized for a cluster.
    """
    should_override = (
        is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    )
    if should_override:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
