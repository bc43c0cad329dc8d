"""The latest message of each key, kept current by a stream.

Every micro-batch stores the latest message of each key it holds, sorted by key, and
reads nothing. As these parts add up, ``MERGED`` of them are merged into one, ``MERGED`` of
those into the next, and so on: a message is rewritten once a step, and a reader finds a
handful of parts however long the stream has run. A part's folder follows from the numbers
of its micro-batches, so a replayed micro-batch writes the same parts again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import new_work_dir, paths_like
from rivulet.streaming.clicks import click_log_stream
from rivulet.streaming.runner import drain

KEYED_SCHEMA = "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp"
# Parts merged into one.
MERGED = 8


def latest_per_key(messages: DataFrame) -> DataFrame:
    """The latest message of each topic and key: by log time, then partition, then offset."""
    order = F.struct("timestamp", "partition", "offset")
    return messages.groupBy("topic", "key").agg(
        F.max_by(F.struct("value", "partition", "offset", "timestamp"), order).alias("_last")
    ).select("topic", "key", "_last.*")


def _path(store: str, size: int, first: int) -> str:
    return f"{store}/batches={size}/first={first}"


class LatestMessages:
    """``foreachBatch`` handler that keeps the latest message of each key in ``store``."""

    def __init__(self, store: str):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.where("key IS NOT NULL"), 1, batch_id)
        spark, size = batch.sparkSession, 1
        while (batch_id + 1) % (size * MERGED) == 0:
            first = batch_id + 1 - size * MERGED
            parts = [_path(self.store, size, first + i * size) for i in range(MERGED)]
            size *= MERGED
            self._write(spark.read.schema(KEYED_SCHEMA).parquet(*parts), size, first)

    def _write(self, messages: DataFrame, size: int, first: int) -> None:
        latest_per_key(messages).sortWithinPartitions("topic", "key").write.mode("overwrite").parquet(
            _path(self.store, size, first))


def parts_in_use(spark: SparkSession, store: str) -> list[str]:
    """The finished parts that are not merged into a larger one yet."""
    done = paths_like(spark, f"{store}/batches=*/first=*/_SUCCESS")
    found = {tuple(map(int, re.search(r"batches=(\d+)/first=(\d+)/_SUCCESS$", path).groups())) for path in done}
    return [_path(store, size, first) for size, first in sorted(found)
            if (size * MERGED, first - first % (size * MERGED)) not in found]


def current_messages(spark: SparkSession, store: str) -> DataFrame:
    """The table in ``store``: one row per topic and key whose latest message has a value."""
    parts = parts_in_use(spark, store)
    if not parts:
        return spark.createDataFrame([], KEYED_SCHEMA)
    return latest_per_key(spark.read.schema(KEYED_SCHEMA).parquet(*parts)).where("value IS NOT NULL")


def compacted_click_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the keyed click messages into a table of each key's latest message.

    A message without a value deletes its key until a later one brings it back. Which message is
    the latest depends on the messages alone, so copies, replays and the order of arrival change
    nothing. A run with an earlier one's ``out_dir`` goes on where that one stopped.
    """
    out_dir = out_dir or new_work_dir(spark, "compacted_click_topic")
    log = click_log_stream(spark, data_dir, max_files_per_trigger)
    keyed = log.select("topic", "key", "value", "partition", "offset", "timestamp")
    drain(keyed, f"{out_dir}/_checkpoint", LatestMessages(f"{out_dir}/latest"))
    return current_messages(spark, f"{out_dir}/latest")


# DuckDB statement of the same table.
COMPACTED_CLICK_TOPIC_SQL = """
SELECT topic, key, value, "partition", "offset", "timestamp" FROM (
    SELECT * FROM click_log WHERE key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
) WHERE value IS NOT NULL
"""
