"""Offset ranges, stored positions, lag and capped batches over a partitioned log.

Messages are identified by ``(topic, partition, offset)``. Positions are
exclusive: a stored offset is the next message to read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage
from rivulet.operators.prefix import row_number_within

MESSAGE_KEY = ["topic", "partition", "offset"]

# Offsets per bucket when numbering the messages of one partition; a bucket is
# the unit of work of one task, whatever the size of the partition.
OFFSET_BUCKET_SPAN = 1_000_000


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message; copies of a message (a batch landed twice) collapse."""
    return log.distinct()


def offset_ranges(messages: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Per batch and partition: ``from_offset`` (smallest), ``until_offset``
    (largest + 1, exclusive) and ``records`` (number of distinct messages)."""
    return messages.groupBy(*batch_cols, "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def ledger_positions(ledger: DataFrame) -> DataFrame:
    """Stored position per ``(group_id, topic, partition)``: the offset of the
    latest batch (the largest offset if that batch committed several)."""
    latest = F.max(F.struct("batch_id", "offset"))
    return (
        ledger.groupBy("group_id", "topic", "partition")
        .agg(latest.alias("_latest"))
        .select(
            "group_id", "topic", "partition",
            F.col("_latest.offset").alias("offset"),
            F.col("_latest.batch_id").alias("batch_id"),
        )
    )


def group_positions(ledger: DataFrame, group: str) -> DataFrame:
    """Positions of one consumer group: ``topic, partition, position``."""
    return (
        ledger_positions(ledger.where(F.col("group_id") == F.lit(group)))
        .select("topic", "partition", F.col("offset").alias("position"))
    )


def unconsumed(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position; partitions without a
    position are read from their earliest offset."""
    pos = positions.select("topic", "partition", "position")
    joined = messages.join(pos, ["topic", "partition"], "left")
    return joined.where(
        F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    ).drop("position")


def starting_offsets_json(positions_rows: list[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON for the topic reader; ``-2`` means earliest."""
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions_rows:
        spec.setdefault(topic, {})[str(partition)] = -2 if offset is None else int(offset)
    return json.dumps(spec)


def consumer_lag(keys: DataFrame, ledger: DataFrame,
                 bucket_span: int = OFFSET_BUCKET_SPAN) -> DataFrame:
    """Per consumer group and log partition: position, end offset and lag (the
    number of distinct messages at or after the position; all of them when the
    group never committed the partition).

    ``keys`` holds ``topic, partition, offset`` of the log, copies allowed.
    Exact without copying the log per group: distinct offsets are counted per
    offset bucket once (a small table, written once and reused); a group's lag
    adds the counts of the buckets wholly after its position to the distinct
    messages of the one bucket its position falls in, which are picked out of
    the log before they are de-duplicated.
    """
    def bucket_of(c):
        return F.floor(F.col(c) / F.lit(bucket_span)).cast("bigint")

    per_bucket = cut_lineage(
        keys.select("topic", "partition", "offset").distinct()
        .groupBy("topic", "partition", bucket_of("offset").alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("offset").alias("_max")),
        "consumer_lag_buckets",
    )
    per_partition = per_bucket.groupBy("topic", "partition").agg(
        F.sum("_n").alias("_total"), (F.max("_max") + F.lit(1)).alias("end_offset")
    )
    # The result has a row for every group and partition, so this product is its size.
    grid = per_partition.crossJoin(ledger.select("group_id").distinct())

    positions = ledger_positions(ledger).select(
        "group_id", "topic", "partition", F.col("offset").alias("position")
    ).withColumn("_pbucket", bucket_of("position"))

    later_buckets = (
        per_bucket.join(positions, ["topic", "partition"])
        .where(F.col("_bucket") > F.col("_pbucket"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.sum("_n").alias("_later"))
    )
    in_position_bucket = keys.select(
        "topic", "partition", "offset", bucket_of("offset").alias("_pbucket")
    ).join(positions, ["topic", "partition", "_pbucket"])
    same_bucket = (
        in_position_bucket.where(F.col("offset") >= F.col("position"))
        .select("group_id", "topic", "partition", "offset")
        .distinct()
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("_within"))
    )
    return (
        grid.join(positions.drop("_pbucket"), ["group_id", "topic", "partition"], "left")
        .join(later_buckets, ["group_id", "topic", "partition"], "left")
        .join(same_bucket, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id", "topic", "partition", "position", "end_offset",
            F.when(F.col("position").isNull(), F.col("_total"))
            .otherwise(F.coalesce("_later", F.lit(0)) + F.coalesce("_within", F.lit(0)))
            .cast("bigint")
            .alias("lag"),
        )
    )


def capped_batches(messages: DataFrame, cap: int,
                   bucket_span: int = OFFSET_BUCKET_SPAN) -> DataFrame:
    """Add ``batch_no``: message k (0-based, in offset order within its
    partition) goes to batch ``floor(k / cap)``, as when a log is drained from
    the start taking at most ``cap`` messages per partition and batch."""
    numbered = row_number_within(
        messages,
        ["topic", "partition"],
        ["offset"],
        F.floor(F.col("offset") / F.lit(bucket_span)).cast("bigint"),
        out="_k",
    )
    return numbered.withColumn("batch_no", F.floor(F.col("_k") / F.lit(cap)).cast("bigint")).drop("_k")
