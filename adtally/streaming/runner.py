"""Helpers for starting, awaiting and stopping streaming queries.

Each job in this package takes a trigger interval, ``every``. With a value such as ``"30 seconds"``
it runs until stopped; with ``None`` it processes all available data and terminates. Both modes
share a checkpoint (``progress``), so a job can switch between long-running and scheduled execution.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.session import defaulting, is_local, overriding
from adtally.sources import files

# Keep state on executor disks instead of the heap, and checkpoint only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each of a query's hundreds of state stores preallocates megabytes, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# On a mounted file system, Hadoop maintains its own checksums and renames are atomic. Spark's
# default checkpoint file manager would spawn several processes for each committed file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def start_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame], object],
    progress: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_fn``, which must tolerate replays."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but rebalanced writes need it.
        with overriding(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            write_fn(batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return _start(stream_df.sparkSession, writer, progress, every)


def start_parquet_append(
    stream_df: DataFrame, path: str, progress: str, every: str | None
) -> StreamingQuery:
    """Append ``stream_df`` to the Parquet table at ``path``, exactly once across restarts."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start(stream_df.sparkSession, writer, progress, every)


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[tuple[StreamingQuery, ...]]:
    """Stop ``queries`` when the context exits, even if an exception is raised."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    with running(*queries) as active_queries:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _start(
    spark: SparkSession, writer: DataStreamWriter, progress: str, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    settings = dict(_STATE_SETTINGS)
    if files.is_mounted(spark, progress):
        settings |= _MOUNTED_CHECKPOINT_SETTINGS
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is sized for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with defaulting(spark, settings):
        return writer.option("checkpointLocation", progress).trigger(**trigger).start()
