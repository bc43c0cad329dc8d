"""Start, drain and restart streaming queries.

Every query runs with its own checkpoint folder below the shared work root.
The checkpoint records each micro-batch's source range before it runs and
commits it after the sink returns, so a restarted query re-runs an
uncommitted batch and skips committed ones; the sinks in
:mod:`rivulet.streaming.sinks` make that re-run overwrite, not add.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

# The least number of partitions for a stream's state, so that it can spread over a cluster that grows.
LEAST_STATE_PARTITIONS = 16


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a stream's state: two for each core, unless the session asks for fewer.

    A micro-batch saves every partition of every stateful step in files of its own,
    however few rows it holds, so more of them take longer and gain nothing.
    """
    wanted = max(2 * spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)
    return min(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def start(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
    sink_format: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``handler`` (``foreachBatch``) or a file sink at ``sink_path``.

    ``available_now`` drains what is available (respecting rate limits) and
    stops; otherwise the query triggers every ``processing_time``. A new stream
    shuffles into ``partitions``, or as many as the session says, and keeps that
    number for as long as its checkpoint is used.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    elif sink_path is not None:
        writer = writer.format(sink_format).option("path", sink_path)
    else:
        raise ValueError("give a batch handler or a sink path")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if partitions is None:
        return writer.start()
    # The query copies the session's settings when it starts.
    conf = stream.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def drain(stream: DataFrame, checkpoint: str, handler: BatchHandler | None = None,
          output_mode: str = "append", sink_path: str | None = None,
          timeout_seconds: float | None = None, partitions: int | None = None) -> StreamingQuery:
    """Run ``stream`` until everything available has been processed, then stop.

    Raises the query's own error if it failed, and TimeoutError if
    ``timeout_seconds`` end first; a restart goes on from the checkpoint.
    """
    query = start(stream, checkpoint, handler, output_mode, sink_path, partitions=partitions)
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"the stream was not drained within {timeout_seconds} seconds")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def to_console(stream: DataFrame, checkpoint: str, output_mode: str = "append",
               rows: int = 20, available_now: bool = True) -> StreamingQuery:
    """Print each micro-batch's first ``rows`` rows (append, update or complete mode)."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .format("console")
        .option("numRows", rows)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
