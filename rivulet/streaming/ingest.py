"""Replay-safe, rate-capped ingestion of a partitioned log.

Draining a log with at most ``cap`` messages per partition and batch puts message k
of a partition, counted in offset order from where the drain starts, into the k /
``cap``-th of its batches. All unread messages are numbered at once on the cluster, and
one Spark job handles any number of batches, with ``batch_no`` as a column.

The ledger is the only state between runs: a group's positions move to the end of the
last batch once the outputs are written, in one small file. A restart numbers what lies
at or after the positions, so it sees messages that arrived in between, and starts a new
batch for them. Outputs of batches that never got committed are overwritten.

With a topic reader the same cap is ``maxOffsetsPerTrigger`` (cap x partitions)
and the commit is the query checkpoint; this form keeps the exact
per-partition cap and makes the batches checkable.
"""

from __future__ import annotations

import datetime as dt
import signal
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import cut_lineage, new_work_dir, path_exists
from rivulet.operators.clicks import parse_click_log
from rivulet.operators.offsets import MESSAGE_KEY, capped_batches, group_positions, offset_ranges, unconsumed
from rivulet.operators.windows import window_end
from rivulet.sources.tables import LEDGER_SCHEMA, read_table
from rivulet.streaming.sinks import preview, write_batch

RANGES_SCHEMA = "batch_no bigint, topic string, partition int, from_offset bigint, until_offset bigint, records bigint"


def _ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def last_committed(spark: SparkSession, ledger_dir: str) -> int:
    """The last batch the ledger holds, or -1."""
    value = _ledger(spark, ledger_dir).agg(F.max("batch_id")).first()[0]
    return -1 if value is None else int(value)


def plan_unread(log: DataFrame, ledger: DataFrame, group_id: str, cap: int, first_batch: int) -> DataFrame:
    """The parsed messages that ``group_id`` has not read, with the ``batch_no`` of each."""
    parsed = parse_click_log(unconsumed(log, group_positions(ledger, group_id)), dedupe=False)
    messages = parsed.select(*MESSAGE_KEY, "timestamp", "is_object", "uid", "click_count").distinct()
    numbered = capped_batches(messages, cap).withColumn("batch_no", F.col("batch_no") + F.lit(first_batch))
    # In batch order, a job that handles some batches reads their files only.
    return cut_lineage(numbered.repartitionByRange("batch_no", *MESSAGE_KEY), "capped_ingest_plan")


def drain_capped(spark: SparkSession, log: DataFrame, out_dir: str, cap: int = 5000,
                 group_id: str = "capped_ingest", interval="5 seconds",
                 stop_after: int | None = None, preview_rows: int = 10,
                 stop_event: threading.Event | None = None, batches_per_job: int | None = None) -> int:
    """Process the unread log in capped batches, committing them after their outputs.

    Each Spark job handles ``batches_per_job`` batches: by default all of them, or one
    where a ``stop_event`` may ask for an early end (for example from a SIGTERM handler,
    see :func:`stop_on_signal`). A stop lets the job in progress finish and commit.
    ``stop_after`` ends the drain after that many batches. Returns the number of
    batches processed by this call.
    """
    ledger_dir = f"{out_dir}/ledger"
    first = last_committed(spark, ledger_dir) + 1
    plan = plan_unread(log, _ledger(spark, ledger_dir), group_id, cap, first)
    last = plan.agg(F.max("batch_no")).first()[0]
    if last is None:
        return 0
    end = last + 1 if stop_after is None else min(last + 1, first + stop_after)
    step = batches_per_job or (end - first if stop_event is None else 1)
    for start in range(first, end, step):
        stop = min(start + step, end)
        _handle(plan.where(F.col("batch_no").between(start, stop - 1)), out_dir, start, stop - 1,
                group_id, interval, preview_rows)
        if stop_event is not None and stop_event.is_set():
            return stop - first
    return end - first


def _handle(batches: DataFrame, out_dir: str, first: int, last: int, group_id: str, interval,
            preview_rows: int) -> None:
    """Write the outputs of the batches ``first`` to ``last``, then commit their ends."""
    spark = batches.sparkSession
    write_batch(offset_ranges(batches, ["batch_no"]), f"{out_dir}/ranges", first, part_name="first_batch")
    totals = batches.where("is_object").groupBy(
        "batch_no", window_end("timestamp", interval).alias("batch_end"), "uid"
    ).agg(F.sum("click_count").cast("bigint").alias("clicks"))
    write_batch(totals, f"{out_dir}/totals", first, part_name="first_batch")
    ranges = spark.read.schema(RANGES_SCHEMA).parquet(f"{out_dir}/ranges/first_batch={first}")
    preview(ranges.orderBy("batch_no", "topic", "partition"), preview_rows, f"batches {first} to {last}: offset ranges")
    ends = ranges.groupBy("topic", "partition").agg(F.max("until_offset").alias("offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "offset",
        F.lit(last).cast("bigint").alias("batch_id"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("committed_at"),
    )
    # One row per partition of the log, in one file, so that the commit happens whole or not at all.
    write_batch(ends.repartition(1), f"{out_dir}/ledger", first, part_name="first_batch")


def stop_on_signal(signum: int = signal.SIGTERM) -> threading.Event:
    """An event set when the process receives ``signum``; pass it to
    :func:`drain_capped` to finish the current batch and stop on shutdown."""
    event = threading.Event()
    signal.signal(signum, lambda *_: event.set())
    return event


def read_ranges(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_no, topic, partition, from_offset, until_offset, records`` of the
    committed batches."""
    if not path_exists(spark, f"{out_dir}/ranges"):
        return spark.createDataFrame([], RANGES_SCHEMA)
    ranges = spark.read.schema(RANGES_SCHEMA).parquet(f"{out_dir}/ranges")
    return ranges.where(F.col("batch_no") <= last_committed(spark, f"{out_dir}/ledger")).select(
        "batch_no", "topic", "partition", "from_offset", "until_offset", "records"
    )


def replay_safe_click_ingest(spark: SparkSession, data_dir: str, cap: int = 5000,
                             out_dir: str | None = None, stop_after: int | None = None,
                             preview_rows: int = 10) -> DataFrame:
    """Drain the click log in capped batches, committing offsets after each batch;
    returns each committed batch's offset ranges and record counts.

    With ``stop_after`` the job stops after that many batches; calling it again
    with the same ``out_dir`` resumes after the last committed batch.
    """
    out_dir = out_dir or new_work_dir(spark, "replay_safe_click_ingest")
    drain_capped(spark, read_table(spark, data_dir, "click_log"), out_dir, cap,
                 stop_after=stop_after, preview_rows=preview_rows)
    return read_ranges(spark, out_dir)


# DuckDB statement of the ranges of a full drain.
REPLAY_SAFE_CLICK_INGEST_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM click_log),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 5000
              AS batch_no
    FROM m
)
SELECT CAST(batch_no AS BIGINT) AS batch_no, topic, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(*) AS records
FROM numbered GROUP BY ALL
"""
