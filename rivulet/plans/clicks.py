"""Click-log jobs over the landed message log and the offset ledger.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. The ``*_SQL`` constants state
the same results in DuckDB SQL over views named like the tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.config import new_work_dir
from rivulet.operators import clicks as ops
from rivulet.operators import offsets as offs
from rivulet.operators.prefix import running_max, running_sum
from rivulet.sources.log_index import file_offsets, files_from
from rivulet.sources.tables import CLICK_LOG_SCHEMA, read_table, table_path


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed log, copies of messages still in it."""
    return ops.parse_click_log(read_table(spark, data_dir, "click_log"), dedupe=False)


def click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed click messages: one row per distinct message that is a JSON object."""
    return ops.click_records(parsed_log(spark, data_dir)).distinct()


def malformed_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine beside ``click_records``: tombstones and non-object values."""
    return ops.malformed_messages(parsed_log(spark, data_dir)).distinct()


def clicks_per_user(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """Clicks per user in each epoch-aligned batch of log time."""
    return ops.clicks_per_user(click_records(spark, data_dir), interval)


def clicks_per_user_event_day(spark: SparkSession, data_dir: str, interval="1 day") -> DataFrame:
    """Clicks per user and UTC day of the message's own event time, late ones included."""
    timed = parsed_log(spark, data_dir).select(*offs.MESSAGE_KEY, "is_object", "event_time", "uid", "click_count")
    return ops.clicks_per_user_event_window(timed.distinct(), interval)


def sliding_clicks_per_user(spark: SparkSession, data_dir: str, length="60 seconds",
                            slide="10 seconds") -> DataFrame:
    """Clicks per user over sliding windows of log time."""
    return ops.sliding_clicks_per_user(click_records(spark, data_dir), length, slide)


def sliding_distinct_users(spark: SparkSession, data_dir: str, length="24 hours", slide="1 hour") -> DataFrame:
    """How many different users were active in each sliding window of log time, estimated, and their messages."""
    from rivulet.operators.windows import sliding_distinct

    known = ops.with_user(parsed_log(spark, data_dir).where("is_object"))
    messages = known.select(*offs.MESSAGE_KEY, "timestamp", "uid").distinct()
    return sliding_distinct(messages, "timestamp", "uid", length, slide, "users").withColumnRenamed("rows", "messages")


def click_running_total_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with its user's running click total in log order."""
    totals = running_sum(
        click_records(spark, data_dir), ["uid"], ["timestamp", *offs.MESSAGE_KEY], value=F.col("click_count"),
    )
    return totals.select("topic", "partition", "offset", "uid", "total")


def click_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a day are active ``day_no`` days later.

    A user is active on each UTC day of log time with a message of theirs, and counts
    once a day. Messages without a user are left out.
    """
    active = ops.with_user(ops.click_records(parsed_log(spark, data_dir))).select(
        "uid", ops.utc_day("timestamp").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("uid"))
    return active.withColumn("first_day", first).groupBy(
        "first_day", F.date_diff("day", "first_day").alias("day_no")
    ).agg(F.count(F.lit(1)).alias("users"))


def web_clicks_with_last_app_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web click message with the same user's latest app click message at or before it.

    Both topics are put in one order per user, in which the latest app message so far
    is a running maximum; app messages come before web messages of the same moment.
    Web messages without a user, or without an earlier app message, have no match.
    """
    records = click_records(spark, data_dir)
    from_web = F.col("topic") == "web_clicks"
    position = F.struct("timestamp", "partition", "offset")
    known = ops.with_user(records.where(F.col("topic").isin("web_clicks", "app_clicks"))).withColumn("_web", from_web)
    matched = running_max(
        known, ["uid"], ["timestamp", "_web", "partition", "offset"], F.when(~F.col("_web"), position), "_app"
    ).where("_web")
    without_user = records.where(from_web & ~F.coalesce(F.col("uid") != "", F.lit(False)))
    return matched.unionByName(without_user, allowMissingColumns=True).select(
        "partition", "offset", "timestamp", "uid",
        F.col("_app.partition").alias("app_partition"),
        F.col("_app.offset").alias("app_offset"),
        F.col("_app.timestamp").alias("app_timestamp"),
    )


def expand_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click of each parsed message."""
    return ops.expand_clicks(ops.click_records(parsed_log(spark, data_dir)))


def scale_clicks(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Every parsed click count times one shared factor."""
    return ops.scale_clicks(click_records(spark, data_dir), factor)


def observed_click_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed messages and total their clicks in the same pass.

    The total is gathered by an ``Observation`` on the write itself, so the
    data is read once; observed metrics come from the tasks of the finished
    job, so a retried task is not counted twice.
    """
    out_dir = new_work_dir(spark, "observed_click_sum")
    observation = Observation("click_sum")
    records = click_records(spark, data_dir).observe(
        observation, F.coalesce(F.sum("click_count"), F.lit(0)).cast("bigint").alias("total")
    )
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    total = observation.get["total"]
    return spark.createDataFrame([(int(total),)], "total bigint")


def dedupe_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed log with copies of a message removed."""
    return offs.distinct_messages(read_table(spark, data_dir, "click_log"))


def topic_offset_report(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """Offset range and message count per batch of log time and partition."""
    from rivulet.operators.windows import window_end

    keys = read_table(spark, data_dir, "click_log").select("topic", "partition", "offset", "timestamp")
    msgs = offs.distinct_messages(keys).withColumn("batch_end", window_end("timestamp", interval))
    return offs.offset_ranges(msgs, ["batch_end"])


def capped_batch_plan(spark: SparkSession, data_dir: str, cap: int = 5000) -> DataFrame:
    """The batch each message falls in when the log is drained with a per-partition cap."""
    keys = read_table(spark, data_dir, "click_log").select("topic", "partition", "offset")
    return offs.capped_batches(keys.distinct(), cap).select("topic", "partition", "offset", "batch_no")


def ledger_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's stored position per topic partition."""
    return offs.ledger_positions(read_table(spark, data_dir, "offset_ledger"))


def resume_from_offsets(spark: SparkSession, data_dir: str, group: str = "clicks_to_kv") -> DataFrame:
    """The log messages a consumer group has not consumed yet."""
    positions = offs.group_positions(read_table(spark, data_dir, "offset_ledger"), group)
    # Only unread messages are shuffled, to remove their copies.
    unread = offs.unconsumed(read_table(spark, data_dir, "click_log"), positions)
    return offs.distinct_messages(unread).select("key", "value", "topic", "partition", "offset", "timestamp")


def resume_from_indexed_files(spark: SparkSession, data_dir: str, group: str = "clicks_to_kv",
                              index_dir: str | None = None) -> DataFrame:
    """As ``resume_from_offsets``, opening only files that can hold unread messages.

    ``index_dir`` keeps the index of the files' offsets for later runs, which then read
    files landed since and those with unread messages, however long the log has grown.
    """
    log = spark.read.schema(CLICK_LOG_SCHEMA).parquet(table_path(data_dir, "click_log"))
    positions = offs.group_positions(read_table(spark, data_dir, "offset_ledger"), group)
    index = file_offsets(log, index_dir or new_work_dir(spark, "click_log_index"))
    unread = offs.unconsumed(files_from(log, index, positions), positions)
    return offs.distinct_messages(unread).select("key", "value", "topic", "partition", "offset", "timestamp")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group's position is behind the end of each partition."""
    keys = read_table(spark, data_dir, "click_log").select("topic", "partition", "offset")
    return offs.consumer_lag(keys, read_table(spark, data_dir, "offset_ledger"))


def publish_click_totals(spark: SparkSession, data_dir: str, topic: str = "click_totals",
                         partitions: int | None = None, servers: str | None = None) -> DataFrame:
    """Publish per-user batch totals as key/value records and return what was published.

    Without a broker the records land in a Parquet stand-in of the topic; the
    same frame can be written with ``format("kafka")``.
    """
    from rivulet.streaming.sinks import write_topic_records

    records = ops.click_total_records(clicks_per_user(spark, data_dir), topic, partitions)
    return write_topic_records(records, new_work_dir(spark, "publish_click_totals"), servers)


def quarantine_summary(spark: SparkSession, data_dir: str, interval="1 day") -> DataFrame:
    """Quarantined messages per topic, partition, window of log time and kind of
    fault: ``tombstone`` (no value), ``broken`` (not valid JSON, e.g. truncated),
    ``array`` or ``other_value`` (valid JSON that is not an object)."""
    from rivulet.functions.json_paths import is_valid_json
    from rivulet.operators.windows import window_end

    bad = malformed_click_messages(spark, data_dir)
    kind = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~is_valid_json("value"), F.lit("broken"))
        .when(F.ltrim(F.col("value")).startswith("["), F.lit("array"))
        .otherwise(F.lit("other_value"))
    )
    return bad.groupBy(
        "topic", "partition", window_end("timestamp", interval).alias("window_end"), kind.alias("fault")
    ).agg(F.count(F.lit(1)).alias("messages"))


def click_totals_per_os(spark: SparkSession, data_dir: str, interval="1 day") -> DataFrame:
    """Messages and clicks per case-folded operating system and UTC day of event
    time; a missing or null os_type is its own group (null)."""
    from rivulet.operators.windows import window_end

    parsed = ops.parse_click_log(read_table(spark, data_dir, "click_log"), False, ("os_type",))
    columns = [*offs.MESSAGE_KEY, "is_object", "event_time", "os_type", "click_count"]
    timed = parsed.select(*columns).distinct().where("is_object AND event_time IS NOT NULL").select(
        window_end(F.timestamp_millis("event_time"), interval).alias("window_end"),
        F.lower(F.trim("os_type")).alias("os_type"),
        "click_count",
    )
    return timed.groupBy("window_end", "os_type").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("click_count").cast("bigint").alias("clicks")
    )


def late_message_report(spark: SparkSession, data_dir: str, delay="10 minutes",
                        interval="1 day") -> DataFrame:
    """Per topic and window of log time, how many parsed messages carry an event
    time more than ``delay`` behind their log time (``late``), more than
    ``delay`` ahead of it (``early``), within it (``on_time``), or none
    (``no_event_time``); for sizing watermarks."""
    from rivulet.config import to_micros
    from rivulet.operators.windows import window_end

    parsed = parsed_log(spark, data_dir).where("is_object")
    records = parsed.select(*offs.MESSAGE_KEY, "timestamp", "event_time").distinct()
    lag_us = F.unix_micros("timestamp") - F.col("event_time") * F.lit(1000)
    bound = F.lit(to_micros(delay))
    has_time = F.col("event_time").isNotNull()

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return records.groupBy(window_end("timestamp", interval).alias("window_end"), "topic").agg(
        flag(has_time & (lag_us > bound)).alias("late"),
        flag(has_time & (lag_us < -bound)).alias("early"),
        flag(has_time & (F.abs(lag_us) <= bound)).alias("on_time"),
        flag(~has_time).alias("no_event_time"),
    )


def session_clicks_per_user(spark: SparkSession, data_dir: str, gap="30 minutes") -> DataFrame:
    """Clicks per user and session of log time separated by ``gap`` of silence."""
    return ops.sessions_per_user(click_records(spark, data_dir), gap)


# --- DuckDB statements of the same results ---------------------------------

# Distinct messages of the log with their value as text.
MESSAGES_SQL = """
messages AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
    FROM click_log
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
checked AS (
    SELECT *, coalesce(json_valid(v), false) AS valid FROM messages
),
parsed AS (
    SELECT *, valid AND json_type(CASE WHEN valid THEN v END) = 'OBJECT' AS is_object,
           CASE WHEN valid AND json_type(CASE WHEN valid THEN v END) = 'OBJECT' THEN v END AS ov
    FROM checked
),
records AS (
    SELECT topic, "partition", "offset", "timestamp",
           json_extract_string(ov, '$.uid') AS uid,
           coalesce(try_cast(trunc(try_cast(trim(json_extract_string(ov, '$.click_count'))
                    AS DECIMAL(38, 18))) AS INTEGER), 0) AS click_count,
           json_extract(ov, '$.event_time') AS event_time_json
    FROM parsed WHERE is_object
)
"""

CLICK_RECORDS_SQL = "WITH " + MESSAGES_SQL + """
SELECT topic, "partition", "offset", "timestamp", uid, click_count FROM records
"""

MALFORMED_CLICK_MESSAGES_SQL = "WITH " + MESSAGES_SQL + """
SELECT topic, "partition", "offset", "timestamp", v AS value FROM parsed WHERE NOT is_object
"""

CLICKS_PER_USER_SQL = "WITH " + MESSAGES_SQL + """
SELECT make_timestamp((epoch_us("timestamp") // 5000000 + 1) * 5000000) AS batch_end,
       uid, CAST(sum(click_count) AS BIGINT) AS clicks
FROM records GROUP BY ALL
"""

CLICKS_PER_USER_EVENT_DAY_SQL = "WITH " + MESSAGES_SQL + """,
timed AS (
    SELECT uid, click_count, try_cast(json_extract_string(event_time_json, '$') AS BIGINT) AS et
    FROM records
    WHERE json_type(event_time_json) IN ('BIGINT', 'UBIGINT')
)
SELECT make_timestamp((et * 1000 // 86400000000 + 1) * 86400000000) AS window_end,
       uid, CAST(sum(click_count) AS BIGINT) AS clicks
FROM timed GROUP BY ALL
"""

SLIDING_CLICKS_PER_USER_SQL = "WITH " + MESSAGES_SQL + """,
ends AS (
    SELECT r.uid, r.click_count,
           (epoch_us(r."timestamp") // 10000000 + 1 + k.k) * 10000000 AS end_us
    FROM records r, range(0, 6) k(k)
)
SELECT make_timestamp(end_us) AS window_end, uid, CAST(sum(click_count) AS BIGINT) AS clicks
FROM ends GROUP BY ALL
"""

# With exact numbers of users.
SLIDING_DISTINCT_USERS_SQL = "WITH " + MESSAGES_SQL + """,
ends AS (
    SELECT r.uid, (epoch_us(r."timestamp") // 3600000000 + 1 + k.k) * 3600000000 AS end_us
    FROM records r, range(0, 24) k(k) WHERE r.uid <> ''
)
SELECT make_timestamp(end_us) AS window_end, CAST(count(DISTINCT uid) AS DOUBLE) AS users, count(*) AS messages
FROM ends GROUP BY ALL
"""

CLICK_RUNNING_TOTAL_PER_USER_SQL = "WITH " + MESSAGES_SQL + """
SELECT topic, "partition", "offset", uid,
       CAST(sum(click_count) OVER (PARTITION BY uid ORDER BY "timestamp", topic, "partition", "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM records
"""

CLICK_USER_RETENTION_SQL = "WITH " + MESSAGES_SQL + """,
active AS (
    SELECT DISTINCT uid, CAST("timestamp" AS DATE) AS day FROM records WHERE uid <> ''
),
firsts AS (SELECT uid, min(day) AS first_day FROM active GROUP BY uid)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, count(*) AS users
FROM active JOIN firsts USING (uid) GROUP BY ALL
"""

WEB_CLICKS_WITH_LAST_APP_CLICK_SQL = "WITH " + MESSAGES_SQL + """,
matches AS (
    SELECT w."partition", w."offset",
           max(row(a."timestamp", a."partition", a."offset")) AS app
    FROM records w JOIN records a ON w.uid = a.uid AND a."timestamp" <= w."timestamp"
    WHERE w.topic = 'web_clicks' AND a.topic = 'app_clicks' AND w.uid <> ''
    GROUP BY ALL
)
SELECT w."partition", w."offset", w."timestamp", w.uid, m.app[2] AS app_partition,
       m.app[3] AS app_offset, m.app[1] AS app_timestamp
FROM records w LEFT JOIN matches m USING ("partition", "offset")
WHERE w.topic = 'web_clicks'
"""

EXPAND_CLICKS_SQL = "WITH " + MESSAGES_SQL + """
SELECT topic, "partition", "offset", uid, CAST(n.click_no AS INTEGER) AS click_no
FROM records, LATERAL (SELECT unnest(range(1, click_count + 1)) AS click_no) n
WHERE click_count >= 1
"""

SCALE_CLICKS_SQL = "WITH " + MESSAGES_SQL + """
SELECT topic, "partition", "offset", CAST(click_count AS BIGINT) * 3 AS scaled FROM records
"""

OBSERVED_CLICK_SUM_SQL = "WITH " + MESSAGES_SQL + """
SELECT CAST(coalesce(sum(click_count), 0) AS BIGINT) AS total FROM records
"""

DEDUPE_MESSAGE_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM click_log
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

TOPIC_OFFSET_REPORT_SQL = """
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM click_log
)
SELECT make_timestamp((epoch_us("timestamp") // 5000000 + 1) * 5000000) AS batch_end,
       topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS records
FROM m GROUP BY ALL
"""

CAPPED_BATCH_PLAN_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM click_log)
SELECT topic, "partition", "offset",
       CAST((row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 5000
            AS BIGINT) AS batch_no
FROM m
"""

LEDGER_POSITIONS_SQL = """
SELECT group_id, topic, "partition",
       arg_max("offset", (batch_id, "offset")) AS "offset", max(batch_id) AS batch_id
FROM offset_ledger GROUP BY ALL
"""

RESUME_FROM_OFFSETS_SQL = """
WITH pos AS (
    SELECT topic, "partition", arg_max("offset", (batch_id, "offset")) AS position
    FROM offset_ledger WHERE group_id = 'clicks_to_kv' GROUP BY ALL
),
m AS (
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM click_log
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)
SELECT m.* FROM m LEFT JOIN pos USING (topic, "partition")
WHERE pos.position IS NULL OR m."offset" >= pos.position
"""

CONSUMER_LAG_SQL = """
WITH pos AS (
    SELECT group_id, topic, "partition", arg_max("offset", (batch_id, "offset")) AS position
    FROM offset_ledger GROUP BY ALL
),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM click_log),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY ALL),
grid AS (SELECT g.group_id, p.* FROM (SELECT DISTINCT group_id FROM offset_ledger) g, parts p)
SELECT grid.group_id, grid.topic, grid."partition", pos.position, grid.end_offset,
       (SELECT count(*) FROM m
         WHERE m.topic = grid.topic AND m."partition" = grid."partition"
           AND (pos.position IS NULL OR m."offset" >= pos.position)) AS lag
FROM grid LEFT JOIN pos USING (group_id, topic, "partition")
"""

PUBLISH_CLICK_TOTALS_SQL = "WITH " + MESSAGES_SQL + """,
per_user AS (
    SELECT (epoch_us("timestamp") // 5000000 + 1) * 5000 AS batch_end_ms,
           uid, CAST(sum(click_count) AS BIGINT) AS clicks
    FROM records GROUP BY ALL
)
SELECT 'click_totals' AS topic, uid AS key,
       json_object('uid', uid, 'batch_end', batch_end_ms, 'clicks', clicks)::VARCHAR AS value,
       CAST(NULL AS INTEGER) AS "partition"
FROM per_user WHERE uid IS NOT NULL AND uid <> ''
"""

QUARANTINE_SUMMARY_SQL = "WITH " + MESSAGES_SQL + """
SELECT topic, "partition",
       make_timestamp((epoch_us("timestamp") // 86400000000 + 1) * 86400000000) AS window_end,
       CASE WHEN v IS NULL THEN 'tombstone'
            WHEN NOT valid THEN 'broken'
            WHEN ltrim(v) LIKE '[%' THEN 'array'
            ELSE 'other_value' END AS fault,
       count(*) AS messages
FROM parsed WHERE NOT is_object GROUP BY ALL
"""

CLICK_TOTALS_PER_OS_SQL = "WITH " + MESSAGES_SQL + """,
timed AS (
    SELECT lower(trim(json_extract_string(ov, '$.os_type'))) AS os_type,
           coalesce(try_cast(trunc(try_cast(trim(json_extract_string(ov, '$.click_count'))
                    AS DECIMAL(38, 18))) AS INTEGER), 0) AS click_count,
           try_cast(json_extract_string(ov, '$.event_time') AS BIGINT) AS et
    FROM parsed
    WHERE is_object AND json_type(json_extract(ov, '$.event_time')) IN ('BIGINT', 'UBIGINT')
)
SELECT make_timestamp((et * 1000 // 86400000000 + 1) * 86400000000) AS window_end, os_type,
       count(*) AS messages, CAST(sum(click_count) AS BIGINT) AS clicks
FROM timed GROUP BY ALL
"""

LATE_MESSAGE_REPORT_SQL = "WITH " + MESSAGES_SQL + """,
timed AS (
    SELECT "timestamp", topic,
           CASE WHEN json_type(json_extract(ov, '$.event_time')) IN ('BIGINT', 'UBIGINT')
                THEN epoch_us("timestamp") - CAST(json_extract_string(ov, '$.event_time') AS BIGINT) * 1000
           END AS lag_us
    FROM parsed WHERE is_object
)
SELECT make_timestamp((epoch_us("timestamp") // 86400000000 + 1) * 86400000000) AS window_end, topic,
       CAST(sum(CASE WHEN lag_us > 600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(sum(CASE WHEN lag_us < -600000000 THEN 1 ELSE 0 END) AS BIGINT) AS early,
       CAST(sum(CASE WHEN abs(lag_us) <= 600000000 THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
       CAST(sum(CASE WHEN lag_us IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_event_time
FROM timed GROUP BY ALL
"""

SESSION_CLICKS_PER_USER_SQL = "WITH " + MESSAGES_SQL + """,
flagged AS (
    SELECT uid, "timestamp", topic, "partition", "offset", click_count,
           CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) < 1800000000
                THEN 0 ELSE 1 END AS new_session
    FROM records
    WINDOW w AS (PARTITION BY uid ORDER BY "timestamp", topic, "partition", "offset")
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY uid ORDER BY "timestamp", topic, "partition", "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT uid, min("timestamp") AS session_start,
       make_timestamp(epoch_us(max("timestamp")) + 1800000000) AS session_end,
       count(*) AS messages, CAST(sum(click_count) AS BIGINT) AS clicks
FROM numbered GROUP BY uid, session
"""
