"""Streaming click jobs: the message log replayed as a stream, parsed, totalled
per user and batch window, and delivered to idempotent per-batch sinks.

One ``foreachBatch`` handler serves all click streams. For each micro-batch it
writes, each to the micro-batch's own folder (so a replayed micro-batch
overwrites its earlier attempt):

* ``quarantine``     - messages that are not JSON objects, with their log position;
* ``totals``         - clicks so far per (window of log time, uid) seen in the micro-batch,
  by day of the window;
* ``cells``          - for jobs that keep a cell store, each such user's latest total as 4 bytes;
* ``offset_ranges``  - per partition the offsets read and the message count;
* the ledger         - only after the outputs above are complete, the end
  offset per partition, so positions never run ahead of the output.

A window of log time can span micro-batches; a micro-batch adds what it holds to what
earlier ones stored for the window, so every stored total is whole and the latest one
counts (a user's cell is replaced by a later window, never added to). It looks only at the
days it holds messages of, so its work does not grow with the history. Spark's
checkpoint commits the micro-batch after the handler returns.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import new_work_dir, path_exists, paths_like, to_interval_string, to_micros
from rivulet.operators.clicks import (
    click_records,
    clicks_per_user,
    malformed_messages,
    parse_click_log,
    utc_day,
    with_user,
)
from rivulet.operators.offsets import MESSAGE_KEY, group_positions, ledger_positions, offset_ranges
from rivulet.sources.tables import CLICK_LOG_SCHEMA, LEDGER_SCHEMA, read_table, stream_table
from rivulet.streaming.runner import drain
from rivulet.streaming.seen import SeenOffsets
from rivulet.streaming.sinks import (
    CELL_FAMILY,
    CELL_QUALIFIER,
    preview,
    read_batches,
    write_batch,
    write_day_parts,
)
from rivulet.functions.records import cell_bytes_to_int, int_to_cell_bytes, message_text
from rivulet.plans import clicks as click_plans

TOTALS_SCHEMA = "batch_end timestamp, uid string, clicks bigint"
OFFSET_RANGES_SCHEMA = "topic string, partition int, from_offset bigint, until_offset bigint, records bigint"
CELLS_SCHEMA = "row_key string, family string, qualifier string, cell binary, batch_end timestamp"

SESSIONS_SCHEMA = "uid string, session_start timestamp, session_end timestamp, messages bigint, clicks bigint"


def click_log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The click log as a stream, read from its earliest record."""
    return stream_table(spark, data_dir, "click_log", CLICK_LOG_SCHEMA, max_files_per_trigger)


def parsed_click_stream(log: DataFrame, dedupe: str = "exact", watermark="1 hour") -> DataFrame:
    """Parse a log stream; remove copies of a message across micro-batches.

    ``dedupe``: ``exact`` leaves it to the batch handler, which remembers the ranges of
    offsets read; ``watermark`` forgets messages older than ``watermark`` of
    log time (Spark drops rows older than the watermark), and
    ``none`` relies on the source never repeating an offset, as a topic reader
    does within one run. Copies inside one micro-batch are always removed by
    the batch handler.
    """
    parsed = parse_click_log(log, dedupe=False)
    if dedupe == "watermark":
        return parsed.withWatermark("timestamp", to_interval_string(watermark)).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    if dedupe in ("exact", "none"):
        return parsed
    raise ValueError(f"unknown dedupe mode {dedupe!r}")


class ClickBatchSink:
    """``foreachBatch`` handler that writes one micro-batch of parsed messages."""

    def __init__(self, out_dir: str, interval="5 seconds", group_id: str | None = None,
                 ledger_dir: str | None = None, batch_id_base: int = 0, preview_rows: int = 10,
                 users_only: bool = False, keep_cells: bool = False):
        self.out_dir = out_dir
        self.interval = interval
        self.group_id = group_id
        self.ledger_dir = ledger_dir
        self.batch_id_base = batch_id_base
        self.preview_rows = preview_rows
        self.users_only = users_only
        self.keep_cells = keep_cells
        self.seen: SeenOffsets | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.seen is not None:
            try:
                self._deliver(self.seen.unseen(batch, batch_id), batch_id)
            finally:
                self.seen.release()
            return
        messages = batch.dropDuplicates(MESSAGE_KEY).persist()
        try:
            self._deliver(messages, batch_id)
        finally:
            messages.unpersist()

    def _deliver(self, parsed: DataFrame, batch_id: int) -> None:
        """Write the outputs of the messages ``parsed``, which are cached."""
        write_batch(malformed_messages(parsed), f"{self.out_dir}/quarantine", batch_id)
        records = parsed.where("is_object")
        shares = clicks_per_user(with_user(records) if self.users_only else records, self.interval).persist()
        try:
            totals = self._store_totals(shares, batch_id)
            if self.keep_cells:
                write_batch(cells_of(totals), f"{self.out_dir}/cells", batch_id)
            preview(totals, self.preview_rows, f"micro-batch {batch_id}: clicks per user")
        finally:
            shares.unpersist()
        write_batch(offset_ranges(parsed, []), f"{self.out_dir}/offset_ranges", batch_id)
        ranges = parsed.sparkSession.read.schema(OFFSET_RANGES_SCHEMA).parquet(
            f"{self.out_dir}/offset_ranges/batch_id={batch_id}")
        preview(ranges.orderBy("topic", "partition"), self.preview_rows,
                f"micro-batch {batch_id}: offset ranges")
        if self.ledger_dir is not None and self.group_id is not None:
            committed = self._furthest(ranges, batch_id).select(
                F.lit(self.group_id).alias("group_id"), "topic", "partition",
                F.col("until_offset").alias("offset"),
                F.lit(self.batch_id_base + batch_id).cast("bigint").alias("batch_id"),
                F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("committed_at"),
            )
            write_batch(committed, self.ledger_dir, batch_id, part_name="micro_batch")

    def _store_totals(self, shares: DataFrame, batch_id: int) -> DataFrame:
        """Store the whole totals of the windows and users in ``shares``, and return them."""
        dated = shares.withColumn("day", utc_day("batch_end"))
        days = [f"{self.out_dir}/totals/day={r['day']}" for r in dated.select("day").distinct().collect()]
        totals = self._with_earlier(dated, days, batch_id)
        write_day_parts(totals, f"{self.out_dir}/totals", batch_id)
        if totals is dated:  # nothing was added to the shares
            return shares
        written = [f"{day}/batch_id={batch_id}" for day in days]
        return shares.sparkSession.read.schema(TOTALS_SCHEMA).parquet(*written)

    def _with_earlier(self, shares: DataFrame, days: list[str], batch_id: int) -> DataFrame:
        """``shares`` plus what earlier micro-batches stored for the same window and user."""
        spark = shares.sparkSession
        days = [day for day in days if path_exists(spark, day)]
        if not days:
            return shares
        stored = spark.read.schema(TOTALS_SCHEMA + ", day date, batch_id bigint").option(
            "basePath", f"{self.out_dir}/totals").parquet(*days)
        before = _latest_totals(stored.where(F.col("batch_id") < batch_id).join(
            shares.select("batch_end").distinct(), "batch_end", "left_semi"))
        same = (F.col("s.batch_end") == F.col("b.batch_end")) & F.col("s.uid").eqNullSafe(F.col("b.uid"))
        return shares.alias("s").join(before.alias("b"), same, "left").select(
            "s.batch_end", "s.day", "s.uid", (F.col("s.clicks") + F.coalesce("b.clicks", F.lit(0))).alias("clicks"))

    def _furthest(self, ranges: DataFrame, batch_id: int) -> DataFrame:
        """``ranges`` with the largest end offset so far: files may arrive out of offset order."""
        spark = ranges.sparkSession
        if not path_exists(spark, self.ledger_dir):
            return ranges
        earlier = (
            read_batches(spark, self.ledger_dir, LEDGER_SCHEMA + ", micro_batch bigint")
            .where(F.col("micro_batch") < batch_id)
            .groupBy("topic", "partition").agg(F.max("offset").alias("_before"))
        )
        return ranges.join(earlier, ["topic", "partition"], "left").withColumn(
            "until_offset", F.greatest("until_offset", "_before"))


def _latest_totals(stored: DataFrame) -> DataFrame:
    return stored.groupBy("batch_end", "uid").agg(F.max_by("clicks", "batch_id").alias("clicks"))


def window_totals(out_dir: str, spark: SparkSession) -> DataFrame:
    """Clicks per window and uid, as the last micro-batch that holds them stored them."""
    if not path_exists(spark, f"{out_dir}/totals"):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    stored = read_batches(spark, f"{out_dir}/totals", TOTALS_SCHEMA + ", day date, batch_id bigint")
    # A micro-batch holds each window and user once, so only days that several wrote have versions to choose from.
    writes = Counter(path.rsplit("/", 2)[1] for path in paths_like(spark, f"{out_dir}/totals/day=*/batch_id=*"))
    rewritten = [day.removeprefix("day=") for day, times in writes.items() if times > 1]
    if not rewritten:
        return stored.drop("day", "batch_id")
    has_versions = F.coalesce(F.col("day").cast("string").isin(*rewritten), F.lit(True))
    return stored.where(~has_versions).drop("day", "batch_id").unionByName(_latest_totals(stored.where(has_versions)))


def cells_of(totals: DataFrame) -> DataFrame:
    """Each user's cell, ``clicks`` of the latest window as a 4-byte big-endian integer."""
    return totals.groupBy("uid").agg(
        F.max_by("clicks", "batch_end").alias("_clicks"), F.max("batch_end").alias("batch_end")
    ).select(
        F.col("uid").alias("row_key"), F.lit(CELL_FAMILY).alias("family"), F.lit(CELL_QUALIFIER).alias("qualifier"),
        int_to_cell_bytes("_clicks").alias("cell"), "batch_end",
    )


def stored_cells(out_dir: str, spark: SparkSession) -> DataFrame:
    """The cell store: per row key the cell of the latest window, as last written."""
    versions = read_batches(spark, f"{out_dir}/cells", CELLS_SCHEMA + ", batch_id bigint")
    return versions.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("cell", F.struct("batch_end", "batch_id")).alias("cell"), F.max("batch_end").alias("batch_end")
    )


def _run(log: DataFrame, sink: ClickBatchSink, dedupe: str = "exact") -> None:
    sink.seen = SeenOffsets(f"{sink.out_dir}/seen") if dedupe == "exact" else None
    messages = parsed_click_stream(log, dedupe).drop("event_time")  # the sink goes by log time
    drain(messages, f"{sink.out_dir}/_checkpoint", sink)


def click_totals_to_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          interval="5 seconds", dedupe: str = "exact",
                          preview_rows: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log and keep one cell per user holding its latest batch total."""
    out_dir = out_dir or new_work_dir(spark, "click_totals_to_cells")
    sink = ClickBatchSink(out_dir, interval, preview_rows=preview_rows, users_only=True, keep_cells=True)
    log = click_log_stream(spark, data_dir, max_files_per_trigger)
    _run(log, sink, dedupe)
    return stored_cells(out_dir, spark).select(
        "row_key", "family", "qualifier", cell_bytes_to_int("cell").cast("bigint").alias("value"), "batch_end")


def click_totals_to_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              interval="5 seconds", dedupe: str = "exact",
                              group_id: str = "clicks_to_docs", preview_rows: int = 10,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log and keep one ``{uid, clicks}`` document per user and batch.

    Documents are keyed by ``(batch_end, uid)``: delivering a micro-batch again
    rewrites the same documents, and offsets reach the ledger only after the
    documents are written.
    """
    out_dir = out_dir or new_work_dir(spark, "click_totals_to_documents")
    sink = ClickBatchSink(out_dir, interval, group_id=group_id, ledger_dir=f"{out_dir}/ledger",
                          preview_rows=preview_rows, users_only=True)
    log = click_log_stream(spark, data_dir, max_files_per_trigger)
    _run(log, sink, dedupe)
    return window_totals(out_dir, spark)


def click_store_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user, the cell as stored and its number beside the count and sum of the
    user's documents.

    The log is streamed into both stores; the report reads nothing but them.
    """
    out_dir = out_dir or new_work_dir(spark, "click_store_report")
    sink = ClickBatchSink(out_dir, preview_rows=0, users_only=True, keep_cells=True)
    _run(click_log_stream(spark, data_dir), sink)
    documents = window_totals(out_dir, spark).groupBy("uid").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("clicks").alias("total_clicks"))
    cells = stored_cells(out_dir, spark).select(F.col("row_key").alias("uid"), "cell")
    return cells.join(documents, "uid").select(
        "uid", "cell", cell_bytes_to_int("cell").alias("latest_clicks"), "batches", "total_clicks")


def resume_click_totals(spark: SparkSession, data_dir: str, group: str = "clicks_to_kv",
                        out_dir: str | None = None, interval="5 seconds", dedupe: str = "exact",
                        preview_rows: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Resume the log at a consumer group's stored positions and total clicks per
    user and batch; end offsets are appended to the group's ledger after each
    micro-batch's output.

    The positions at the first start are kept beside the checkpoint. A restart with
    the same ``out_dir`` uses them again: the checkpoint knows what was read since, and
    a micro-batch that is replayed gives the same output even if its end offsets had
    reached the ledger. The stream is cut at the positions by a join; a topic reader would
    take them as ``startingOffsets`` (see
    :func:`rivulet.operators.offsets.starting_offsets_json`).
    """
    out_dir = out_dir or new_work_dir(spark, "resume_click_totals")
    starts = _start_positions(spark, data_dir, group, out_dir)
    positions = starts.select("topic", "partition", "position")
    base = starts.agg(F.max("last_batch")).first()[0]
    log = click_log_stream(spark, data_dir, max_files_per_trigger)
    unread = log.join(positions, ["topic", "partition"], "left").where(
        F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    ).drop("position")
    sink = ClickBatchSink(out_dir, interval, group_id=group, ledger_dir=f"{out_dir}/ledger",
                          batch_id_base=(base + 1) if base is not None else 0,
                          preview_rows=preview_rows)
    _run(unread, sink, dedupe)
    return window_totals(out_dir, spark)


def _start_positions(spark: SparkSession, data_dir: str, group: str, out_dir: str) -> DataFrame:
    """``topic, partition, position`` where the run in ``out_dir`` first started, and the group's last batch then."""
    path = f"{out_dir}/starts"
    # Without a checkpoint no micro-batch has run yet, so the start may still be fixed.
    if not path_exists(spark, f"{out_dir}/_checkpoint"):
        ledger = read_table(spark, data_dir, "offset_ledger").where(F.col("group_id") == group)
        last = ledger.agg(F.max("batch_id")).first()[0]
        write_batch(group_positions(ledger, group).withColumn("last_batch", F.lit(last).cast("bigint")), path, 0)
    return spark.read.schema("topic string, partition int, position bigint, last_batch bigint").parquet(f"{path}/batch_id=0")


def stored_positions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Positions after a run: the landed ledger plus the rows the run appended."""
    return ledger_positions(whole_ledger(spark, data_dir, out_dir))


def whole_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The landed ledger and the rows that runs in ``out_dir`` appended."""
    landed = read_table(spark, data_dir, "offset_ledger")
    if not path_exists(spark, f"{out_dir}/ledger"):
        return landed
    appended = read_batches(spark, f"{out_dir}/ledger", LEDGER_SCHEMA + ", micro_batch bigint")
    return landed.unionByName(appended.select(*landed.columns))


def message_log_as_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        dedupe: str = "exact") -> DataFrame:
    """Stream the topics, cast key and value to text and output topic and value
    through a SQL view, appended per micro-batch."""
    out_dir = out_dir or new_work_dir(spark, "message_log_as_text")
    log = click_log_stream(spark, data_dir)
    if dedupe == "exact":
        log = log.dropDuplicates(MESSAGE_KEY)
    texts = log.select(
        message_text("key").alias("key"), message_text("value").alias("value"), "topic",
    )
    texts.createOrReplaceTempView("click_messages")
    selected = spark.sql("SELECT topic, value FROM click_messages")
    drain(selected, f"{out_dir}/_checkpoint", sink_path=f"{out_dir}/messages")
    return spark.read.schema("topic string, value string").parquet(f"{out_dir}/messages")


def event_time_clicks_watermarked(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  window="1 minute", watermark="10 minutes", ahead="10 minutes",
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks per user in event-time windows, with state bounded by a watermark.

    Messages whose event time is older than the watermark (the largest event
    time seen, minus ``watermark``) when they arrive are dropped by Spark; the
    rest update their window's total, written per micro-batch and keyed by
    ``(window_end, uid)``. A clock that runs ahead would move the watermark past the
    messages of everyone else, so messages with an event time more than ``ahead`` after their
    log time are set aside, in the folder ``ahead`` of ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "event_time_clicks_watermarked")
    parsed = parse_click_log(click_log_stream(spark, data_dir, max_files_per_trigger), dedupe=False)
    dated = parsed.where("is_object AND event_time IS NOT NULL").withColumn("event_ts", F.timestamp_millis("event_time"))
    early = F.unix_micros("event_ts") - F.unix_micros("timestamp") > to_micros(ahead)
    timed = (
        dated.where(~early)
        .withWatermark("event_ts", to_interval_string(watermark))
        .dropDuplicatesWithinWatermark(MESSAGE_KEY)
    )
    per_window = timed.groupBy(F.window("event_ts", to_interval_string(window)), "uid").agg(
        F.sum("click_count").cast("bigint").alias("clicks")
    ).select(F.col("window.end").alias("window_end"), "uid", "clicks")

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    drain(per_window, f"{out_dir}/_checkpoint", handler, output_mode="update")
    drain(dated.where(early), f"{out_dir}/_ahead_checkpoint", sink_path=f"{out_dir}/ahead")
    updates = read_batches(spark, f"{out_dir}/updates", "window_end timestamp, uid string, clicks bigint, batch_id bigint")
    latest = F.max_by(F.col("clicks"), F.col("batch_id"))
    return updates.groupBy("window_end", "uid").agg(latest.alias("clicks"))


def closed_user_sessions(spark: SparkSession, data_dir: str, gap="30 minutes", delay="1 hour",
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's sessions of log time, appended once when they are closed.

    A session ends after ``gap`` without messages. It is closed, and leaves the state, when the log has
    moved on by ``delay`` after its end; messages that come later than that are dropped. Sessions still open when
    the stream stops are closed by a later run with the same ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "closed_user_sessions")
    records = with_user(click_records(parse_click_log(click_log_stream(spark, data_dir, max_files_per_trigger), dedupe=False)))
    once = records.withWatermark("timestamp", to_interval_string(delay)).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    sessions = once.groupBy("uid", F.session_window("timestamp", to_interval_string(gap)).alias("_session")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("click_count").cast("bigint").alias("clicks")
    ).select("uid", F.col("_session.start").alias("session_start"), F.col("_session.end").alias("session_end"),
             "messages", "clicks")
    drain(sessions, f"{out_dir}/_checkpoint", sink_path=f"{out_dir}/sessions")
    return spark.read.schema(SESSIONS_SCHEMA).parquet(f"{out_dir}/sessions")


# --- DuckDB statements of the same results ---------------------------------

# The stream's clock stands at the log's last message; it counts milliseconds.
CLOSED_USER_SESSIONS_SQL = "SELECT * FROM (" + click_plans.SESSION_CLICKS_PER_USER_SQL + """)
WHERE uid <> '' AND session_end <= (SELECT date_trunc('milliseconds', max("timestamp")) - INTERVAL 1 HOUR FROM click_log)
"""

CLICK_TOTALS_TO_DOCUMENTS_SQL = (
    "SELECT * FROM (" + click_plans.CLICKS_PER_USER_SQL + ") WHERE uid IS NOT NULL AND uid <> ''"
)

CLICK_TOTALS_TO_CELLS_SQL = """
SELECT uid AS row_key, 'stat' AS family, 'clickStat' AS qualifier,
       arg_max(clicks, batch_end) AS value, max(batch_end) AS batch_end
FROM (""" + CLICK_TOTALS_TO_DOCUMENTS_SQL + """) GROUP BY uid
"""

CLICK_STORE_REPORT_SQL = """
SELECT uid, unhex(printf('%08X', arg_max(clicks, batch_end))) AS cell,
       CAST(arg_max(clicks, batch_end) AS INTEGER) AS latest_clicks,
       count(*) AS batches, CAST(sum(clicks) AS BIGINT) AS total_clicks
FROM (""" + CLICK_TOTALS_TO_DOCUMENTS_SQL + """) GROUP BY uid
"""

RESUME_CLICK_TOTALS_SQL = "WITH " + click_plans.MESSAGES_SQL.replace(
    "FROM click_log\n",
    """FROM click_log LEFT JOIN (
        SELECT topic, "partition", arg_max("offset", (batch_id, "offset")) AS position
        FROM offset_ledger WHERE group_id = 'clicks_to_kv' GROUP BY ALL
    ) pos USING (topic, "partition")
    WHERE pos.position IS NULL OR "offset" >= pos.position
""",
) + """
SELECT make_timestamp((epoch_us("timestamp") // 5000000 + 1) * 5000000) AS batch_end,
       uid, CAST(sum(click_count) AS BIGINT) AS clicks
FROM records GROUP BY ALL
"""

MESSAGE_LOG_AS_TEXT_SQL = """
SELECT topic, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value
FROM click_log
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""
