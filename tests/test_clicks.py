"""Click-log jobs against their DuckDB statements, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from rivulet.plans import clicks
from tests.oracle import assert_same

CASES = [
    (clicks.click_records, clicks.CLICK_RECORDS_SQL),
    (clicks.malformed_click_messages, clicks.MALFORMED_CLICK_MESSAGES_SQL),
    (clicks.clicks_per_user, clicks.CLICKS_PER_USER_SQL),
    (clicks.clicks_per_user_event_day, clicks.CLICKS_PER_USER_EVENT_DAY_SQL),
    (clicks.sliding_clicks_per_user, clicks.SLIDING_CLICKS_PER_USER_SQL),
    (clicks.click_running_total_per_user, clicks.CLICK_RUNNING_TOTAL_PER_USER_SQL),
    (clicks.click_user_retention, clicks.CLICK_USER_RETENTION_SQL),
    (clicks.web_clicks_with_last_app_click, clicks.WEB_CLICKS_WITH_LAST_APP_CLICK_SQL),
    (clicks.expand_clicks, clicks.EXPAND_CLICKS_SQL),
    (clicks.scale_clicks, clicks.SCALE_CLICKS_SQL),
    (clicks.observed_click_sum, clicks.OBSERVED_CLICK_SUM_SQL),
    (clicks.dedupe_message_log, clicks.DEDUPE_MESSAGE_LOG_SQL),
    (clicks.topic_offset_report, clicks.TOPIC_OFFSET_REPORT_SQL),
    (clicks.capped_batch_plan, clicks.CAPPED_BATCH_PLAN_SQL),
    (clicks.ledger_positions, clicks.LEDGER_POSITIONS_SQL),
    (clicks.resume_from_offsets, clicks.RESUME_FROM_OFFSETS_SQL),
    (clicks.consumer_lag, clicks.CONSUMER_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", [
    (clicks.quarantine_summary, clicks.QUARANTINE_SUMMARY_SQL),
    (clicks.click_totals_per_os, clicks.CLICK_TOTALS_PER_OS_SQL),
    (clicks.late_message_report, clicks.LATE_MESSAGE_REPORT_SQL),
    (clicks.session_clicks_per_user, clicks.SESSION_CLICKS_PER_USER_SQL),
], ids=["quarantine_summary", "click_totals_per_os", "late_message_report", "session_clicks_per_user"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_summaries_match_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_lag_does_not_depend_on_bucket_width(spark, sf001):
    from rivulet.operators.offsets import consumer_lag

    keys = spark.read.parquet(f"{sf001}/click_log.parquet").select("topic", "partition", "offset")
    ledger = spark.read.parquet(f"{sf001}/offset_ledger.parquet")
    wide = sorted(consumer_lag(keys, ledger, bucket_span=10**12).collect())
    narrow = sorted(consumer_lag(keys, ledger, bucket_span=97).collect())
    assert wide == narrow


def test_capped_batches_do_not_depend_on_bucket_width(spark, sf001):
    from rivulet.operators.offsets import capped_batches

    keys = spark.read.parquet(f"{sf001}/click_log.parquet").select("topic", "partition", "offset").distinct()
    wide = sorted(capped_batches(keys, 300, bucket_span=10**12).collect())
    narrow = sorted(capped_batches(keys, 300, bucket_span=101).collect())
    assert wide == narrow


def test_sessions_break_only_at_a_full_gap(spark):
    import datetime as dt

    from rivulet.operators.clicks import sessions_per_user

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up clicks of one user: 0 s, 59 s, 118 s (each < 60 s apart), then 178 s (exactly 60 s later).
    rows = [("u", t0 + dt.timedelta(seconds=s), 1) for s in (0, 59, 118, 178)] + [(None, t0, 2)]
    records = spark.createDataFrame(rows, "uid string, timestamp timestamp, click_count int")
    got = sorted((r.uid or "", r.messages, r.clicks) for r in sessions_per_user(records, 60).collect())
    assert got == [("", 1, 2), ("u", 1, 1), ("u", 3, 3)]


def test_large_messages_expand_in_chunks_to_the_same_rows(spark):
    from rivulet.operators.clicks import expand_clicks

    # Made-up parsed messages: no clicks, a few, exactly a chunk, and several chunks.
    counts = [0, -2, 1, 3, 4, 5, 11]
    records = spark.createDataFrame(
        [("t", 0, i, f"u{i}", c) for i, c in enumerate(counts)],
        "topic string, partition int, offset bigint, uid string, click_count int",
    )
    got = sorted((r.offset, r.click_no) for r in expand_clicks(records, chunk=4).collect())
    expected = sorted((i, k) for i, c in enumerate(counts) for k in range(1, c + 1))
    assert got == expected
