"""Click messages: parsing with a quarantine, per-user totals and records.

``parse_click_log`` is the shared first step of every click job. It projects
the log down to the message key, the log time and the parsed fields *before*
removing copies, so the de-duplication shuffle moves a few narrow columns per
message instead of whole payloads. Copies are exact, so parsing before or
after de-duplicating gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.records import (
    click_count_value,
    click_fields,
    event_time_millis,
    message_text,
    with_object,
)
from rivulet.operators.offsets import MESSAGE_KEY
from rivulet.operators.windows import sliding_sum, window_end

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "uid", "click_count"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def parse_click_log(log: DataFrame, dedupe: bool = True, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: key, ``timestamp``, ``is_object`` and the parsed
    ``uid``, ``click_count`` and ``event_time`` (null unless the value is a JSON
    object), plus ``value_text`` for the messages that are not. ``extra_fields``
    adds more payload fields, as text. A job that needs only some rows or columns
    parses without ``dedupe``, picks them, and removes copies afterwards.

    The text is decoded and parsed once; all fields share that parse.
    """
    decoded = log.select(*MESSAGE_KEY, "timestamp", message_text("value").alias("_text"))
    with_json = with_object(decoded, "_text", click_fields(extra_fields), "_json")
    ok = F.col("_json").isNotNull()
    parsed = with_json.select(
        *MESSAGE_KEY,
        "timestamp",
        ok.alias("is_object"),
        F.when(ok, F.col("_json.uid")).alias("uid"),
        F.when(ok, click_count_value(F.col("_json.click_count"))).alias("click_count"),
        event_time_millis(F.col("_json.event_time")).alias("event_time"),
        F.when(~ok, F.col("_text")).alias("value_text"),
        *[F.when(ok, F.col("_json")[name]).alias(name) for name in extra_fields],
    )
    return parsed.distinct() if dedupe else parsed


def click_records(parsed: DataFrame) -> DataFrame:
    """The messages that are JSON objects: ``topic, partition, offset, timestamp,
    uid, click_count``."""
    return parsed.where("is_object").select(*RECORD_COLUMNS)


def malformed_messages(parsed: DataFrame) -> DataFrame:
    """The quarantine: tombstones and values that are not JSON objects, with their
    log position and text."""
    return parsed.where(~F.col("is_object")).select(
        *QUARANTINE_COLUMNS[:-1], F.col("value_text").alias("value")
    )


def with_user(rows: DataFrame) -> DataFrame:
    """The rows that name a user: ``uid`` is neither null nor empty."""
    return rows.where(F.col("uid") != "")


def utc_day(ts: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def clicks_per_user(records: DataFrame, interval="5 seconds", ts: str = "timestamp",
                    end_col: str = "batch_end") -> DataFrame:
    """Sum of ``click_count`` per tumbling window of ``ts`` and exact ``uid``."""
    return records.groupBy(window_end(ts, interval).alias(end_col), "uid").agg(
        F.sum("click_count").cast("bigint").alias("clicks")
    )


def event_time_column(parsed: DataFrame) -> Column:
    return F.timestamp_millis(F.col("event_time"))


def clicks_per_user_event_window(parsed: DataFrame, interval="1 day") -> DataFrame:
    """Sum of clicks per user and tumbling window of the message's own event time;
    messages without an integer event time are left out."""
    with_time = parsed.where("is_object AND event_time IS NOT NULL").withColumn(
        "_event_ts", event_time_column(parsed)
    )
    return clicks_per_user(with_time, interval, ts="_event_ts", end_col="window_end")


def sliding_clicks_per_user(records: DataFrame, length="60 seconds", slide="10 seconds") -> DataFrame:
    """Sum of clicks per user over sliding windows of log time."""
    return sliding_sum(records, "timestamp", ["uid"], length, slide,
                       value=F.col("click_count"), out="clicks")


# Clicks one task expands at a time.
EXPAND_CHUNK = 100_000


def expand_clicks(records: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per click: a message with n >= 1 clicks gives ``click_no`` 1..n.

    Every message is cut into chunks of ``chunk`` clicks, which are spread by
    message and chunk before they are expanded, so a message of a million clicks
    is shared out. The same shuffle removes copies of messages, so ``records``
    may hold some. Messages without clicks give no rows. Ranges are never empty
    here, so the outer explode is exact and spares the ``size > 0`` filter Spark
    infers for a plain explode (which would build each range twice).
    """
    n = F.col("click_count")
    keys = ["topic", "partition", "offset", "uid"]
    last_chunk = F.floor((n - F.lit(1)) / F.lit(chunk)).cast("int")
    chunks = records.where(n >= 1).select(
        *keys, "click_count", F.explode_outer(F.sequence(F.lit(0), last_chunk)).alias("_chunk")
    )
    first = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    last = F.least(n, (F.col("_chunk") + F.lit(1)) * F.lit(chunk))
    return chunks.distinct().select(
        *keys, F.explode_outer(F.sequence(first, last)).alias("click_no")
    )


def scale_clicks(records: DataFrame, factor: int = 3) -> DataFrame:
    """``click_count * factor`` as BIGINT; the factor is one literal for all rows."""
    return records.select(
        "topic", "partition", "offset",
        (F.col("click_count").cast("bigint") * F.lit(int(factor)).cast("bigint")).alias("scaled"),
    )


def click_total_records(per_user: DataFrame, topic: str = "click_totals",
                        partitions: int | None = None) -> DataFrame:
    """Per-user batch totals as string key/value records for an output topic.

    The value is JSON ``{"uid", "batch_end" (epoch ms), "clicks"}``. With
    ``partitions``, records of one uid always go to the same partition.
    """
    rows = with_user(per_user)
    value = F.to_json(
        F.struct(
            F.col("uid"),
            F.unix_millis("batch_end").alias("batch_end"),
            F.col("clicks"),
        )
    )
    partition = (
        F.pmod(F.xxhash64("uid"), F.lit(int(partitions))).cast("int")
        if partitions
        else F.lit(None).cast("int")
    )
    return rows.select(
        F.lit(topic).alias("topic"), F.col("uid").alias("key"), value.alias("value"),
        partition.alias("partition"),
    )


def sessions_per_user(records: DataFrame, gap="30 minutes") -> DataFrame:
    """Clicks per user and session of log time: a session ends once a user is
    silent for ``gap``; it spans ``[first message, last message + gap)``.

    Messages are first compacted per user into buckets ``gap`` wide (first and
    last time, message and click counts, with map-side partial aggregation).
    Two neighbouring messages in one bucket are less than ``gap`` apart, so a
    session can only break between buckets, and the sessions are found on the
    compacted rows: a user contributes at most one row per ``gap`` of time,
    however many messages it sends.
    """
    from rivulet.config import to_micros

    gap_us = to_micros(gap)
    us = F.unix_micros("timestamp")
    compact = records.groupBy("uid", F.floor(us / F.lit(gap_us)).cast("bigint").alias("_bucket")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"),
        F.count(F.lit(1)).alias("_messages"), F.sum("click_count").cast("bigint").alias("_clicks"),
    )
    by_user = Window.partitionBy("uid").orderBy("_bucket")
    starts = compact.withColumn(
        "_new", F.when(F.col("_first") - F.lag("_last").over(by_user) < F.lit(gap_us), 0).otherwise(1)
    ).withColumn("_session", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("uid", "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last") + F.lit(gap_us)).alias("session_end"),
        F.sum("_messages").cast("bigint").alias("messages"),
        F.sum("_clicks").cast("bigint").alias("clicks"),
    ).drop("_session")
