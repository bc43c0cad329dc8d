"""Landed Parquet tables, read as batches or replayed as streams.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files). Batch reads are plain ``spark.read.parquet`` so that Catalyst pushes
filters and prunes columns at the scan. Stream reads replay the same files
through the file source under a fixed schema, which stands in for a socket or
topic feed and, unlike those, can be replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rivulet.config import is_file

# Envelope of a message read from a partitioned log.
CLICK_LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
LEDGER_SCHEMA = (
    "group_id string, topic string, partition int, offset bigint, batch_id bigint, "
    "committed_at timestamp"
)
FEED_SCHEMA = "seq bigint, ts timestamp, source string, line string"
LINES_SCHEMA = "seq bigint, ts timestamp, line string"
DENY_LIST_SCHEMA = "name string, flag boolean"
GATEWAY_SCHEMA = (
    "app_no string, id_card string, send_time string, dt string, call_name string, "
    "gate_way string"
)


# New files a micro-batch takes in at most, so that a backlog is worked off in steps.
MICRO_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def limited(reader: DataStreamReader, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """``reader`` with micro-batches of ``MICRO_BATCH_BYTES``, or of ``max_files_per_trigger`` files."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay one landed table, a file or a folder of part files, as a stream.

    A micro-batch takes in new files up to ``MICRO_BATCH_BYTES``, or up to
    ``max_files_per_trigger`` of them. The file source reads folders, so a table in
    one file is picked out of its folder by name.
    """
    path = table_path(data_dir, name)
    reader = limited(spark.readStream.schema(schema), max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
