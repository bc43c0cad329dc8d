"""Two click streams joined by user and time, exact in any order of arrival.

A stream join with watermarks drops what comes too late, and holds back rows without a
match until later messages arrive. Here both streams are stored by day of log time. A micro-batch
joins anew only the days it can change: those it holds messages of, and those that follow within
the span. The last result of a day counts.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import new_work_dir, path_exists, paths_like, to_micros
from rivulet.operators.clicks import click_records, parse_click_log, utc_day, with_user
from rivulet.operators.ranges import sums_in_ranges
from rivulet.plans.clicks import MESSAGES_SQL
from rivulet.streaming.clicks import click_log_stream
from rivulet.streaming.runner import drain
from rivulet.streaming.sinks import write_day_parts

RECORDS_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, uid string, click_count int"
MATCHES_SCHEMA = "partition int, offset bigint, timestamp timestamp, uid string, app_messages bigint, app_clicks bigint"


def recent_activity(asking: DataFrame, active: DataFrame, span="10 minutes") -> DataFrame:
    """``asking`` with ``app_messages`` and ``app_clicks``: the same user's rows of ``active`` in the ``span`` up to each row.

    Both ends count. Rows without a user match nothing. A user's rows are never paired, and may
    be spread over many tasks.
    """
    at = F.unix_micros("timestamp")
    return sums_in_ranges(asking, with_user(active), ["uid"], at, at - to_micros(span), at + 1,
                          {"app_messages": F.lit(1), "app_clicks": F.col("click_count")})


class RecentActivity:
    """``foreachBatch`` handler that stores both topics' records and joins the days they change."""

    def __init__(self, out_dir: str, span):
        self.out_dir = out_dir
        self.span = span

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, records = batch.sparkSession, f"{self.out_dir}/records"
        write_day_parts(batch.withColumn("day", utc_day("timestamp")), records, batch_id)
        held = [_day_of(path) for path in paths_like(spark, f"{records}/day=*/batch_id={batch_id}")]
        reach = -(-to_micros(self.span) // to_micros("1 day"))
        changed = {day + dt.timedelta(n) for day in held for n in range(reach + 1)}
        needed = {day - dt.timedelta(n) for day in changed for n in range(reach + 1)}
        folders = [folder for day in sorted(needed) if path_exists(spark, folder := f"{records}/day={day}")]
        if not folders:
            return
        stored = spark.read.schema(RECORDS_SCHEMA + ", day date, batch_id bigint").option(
            "basePath", records).parquet(*folders).drop("batch_id").distinct()
        web = stored.where((F.col("topic") == "web_clicks") & F.col("day").isin(*changed)).select(
            "partition", "offset", "timestamp", "uid")
        matched = recent_activity(web, stored.where(F.col("topic") == "app_clicks"), self.span)
        write_day_parts(matched.withColumn("day", utc_day("timestamp")), f"{self.out_dir}/matches", batch_id)


def _day_of(path: str) -> dt.date:
    return dt.date.fromisoformat(re.search(r"/day=([0-9-]+)", path)[1])


def matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every web message with its user's app activity, as last joined."""
    last: dict[dt.date, tuple[int, str]] = {}
    for path in paths_like(spark, f"{out_dir}/matches/day=*/batch_id=*"):
        day = _day_of(path)
        last[day] = max(last.get(day, (-1, "")), (int(path.rsplit("=", 1)[1]), path))
    if not last:
        return spark.createDataFrame([], MATCHES_SCHEMA)
    return spark.read.schema(MATCHES_SCHEMA).parquet(*[path for _, path in last.values()])


def web_clicks_with_recent_app_clicks(spark: SparkSession, data_dir: str, span="10 minutes",
                                      out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Join the two click topics as streams: each web message with its user's app activity in the ``span`` before it."""
    out_dir = out_dir or new_work_dir(spark, "web_clicks_with_recent_app_clicks")

    def records(topic: str) -> DataFrame:
        log = click_log_stream(spark, data_dir, max_files_per_trigger).where(F.col("topic") == topic)
        return click_records(parse_click_log(log, dedupe=False))

    drain(records("web_clicks").unionByName(records("app_clicks")), f"{out_dir}/_checkpoint", RecentActivity(out_dir, span))
    return matches(spark, out_dir)


# DuckDB statement of the same result.
WEB_CLICKS_WITH_RECENT_APP_CLICKS_SQL = "WITH " + MESSAGES_SQL + """
SELECT w."partition", w."offset", w."timestamp", w.uid, count(a."offset") AS app_messages,
       CAST(coalesce(sum(a.click_count), 0) AS BIGINT) AS app_clicks
FROM (SELECT * FROM records WHERE topic = 'web_clicks') w
LEFT JOIN (SELECT * FROM records WHERE topic = 'app_clicks' AND uid <> '') a
  ON a.uid = w.uid AND a."timestamp" BETWEEN w."timestamp" - INTERVAL 10 MINUTE AND w."timestamp"
GROUP BY ALL
"""
