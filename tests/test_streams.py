"""Streaming jobs: their final results equal the batch statements, restarts
continue from saved state, and a replayed micro-batch leaves the sinks unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.config import new_work_dir
from rivulet.streaming import clicks as sclicks
from rivulet.streaming import feed as sfeed
from tests.oracle import assert_same


def test_capped_ingest_matches_sql(spark, sf001):
    from rivulet.streaming import ingest

    assert_same(ingest.replay_safe_click_ingest(spark, sf001, preview_rows=0), sf001,
                ingest.REPLAY_SAFE_CLICK_INGEST_SQL)


def test_capped_ingest_resumes_after_the_last_committed_batch(spark, sf001):
    from rivulet.streaming import ingest

    out_dir = new_work_dir(spark, "test_capped_ingest")
    first = ingest.drain_capped(spark, spark.read.parquet(f"{sf001}/click_log.parquet"), out_dir,
                                cap=500, stop_after=2, preview_rows=0)
    assert first == 2
    assert ingest.last_committed(spark, f"{out_dir}/ledger") == 1
    rest = ingest.drain_capped(spark, spark.read.parquet(f"{sf001}/click_log.parquet"), out_dir,
                               cap=500, preview_rows=0)
    assert rest >= 1
    ranges = ingest.read_ranges(spark, out_dir)
    per_partition = ranges.groupBy("topic", "partition").agg(
        F.sum("records").alias("n"), F.max("records").alias("biggest")
    ).collect()
    distinct = spark.read.parquet(f"{sf001}/click_log.parquet").select(
        "topic", "partition", "offset").distinct().groupBy("topic", "partition").count().collect()
    assert {(r.topic, r.partition, r.n) for r in per_partition} == {
        (r.topic, r.partition, r["count"]) for r in distinct
    }
    assert max(r.biggest for r in per_partition) <= 500


def test_streamed_running_totals_equal_the_batch_form(spark, sf0001):
    from rivulet.plans import feed

    streamed = sfeed.word_running_total_stream(spark, sf0001)
    batch = feed.word_running_total(spark, sf0001)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_streamed_running_totals_continue_across_micro_batches(spark, tmp_path):
    import datetime as dt

    source = str(tmp_path / "feed")
    out_dir = str(tmp_path / "job")
    schema = "seq bigint, ts timestamp, source string, line string"
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    parts = [[(0, t0, "s", "a a b")], [(1, t0, "s", "a")], [(2, t0, "s", "b a")]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part{i}")
        out = sfeed.word_running_total_stream(spark, "", out_dir=out_dir, source_dir=f"{source}/*")
    got = sorted((r.seq, r.pos, r.word, r.total) for r in out.collect())
    assert got == [(0, 0, "a", 1), (0, 1, "a", 2), (0, 2, "b", 1), (1, 0, "a", 3), (2, 0, "b", 2), (2, 1, "a", 4)]


def test_streamed_self_join_matches_within_micro_batches(spark, sf0001):
    joined = sfeed.batch_word_self_join_stream(spark, sf0001)
    rows = joined.collect()
    assert rows and all(r.left_count == r.right_count for r in rows)
    assert len({(r.micro_batch, r.word) for r in rows}) == len(rows)


def test_streamed_snapshots_emit_every_word_seen_so_far(spark, tmp_path):
    import datetime as dt

    source = str(tmp_path / "feed")
    out_dir = str(tmp_path / "job")
    schema = "seq bigint, ts timestamp, source string, line string"
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    parts = [[(0, t0, "s", "a a b")], [(1, t0, "s", "a")], [(2, t0, "s", "c")]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part{i}")
        out = sfeed.word_state_snapshot_stream(spark, "", out_dir=out_dir, source_dir=f"{source}/*")
    snaps: dict[int, dict[str, int]] = {}
    for r in out.collect():
        snaps.setdefault(r.micro_batch, {})[r.word] = r.total
    assert [snaps[k] for k in sorted(snaps)] == [{"a": 2, "b": 1}, {"a": 3, "b": 1}, {"a": 3, "b": 1, "c": 1}]


def test_capped_ingest_stops_after_the_current_batch_on_request(spark, sf0001):
    import threading

    from rivulet.streaming import ingest

    stop = threading.Event()
    stop.set()
    out_dir = new_work_dir(spark, "test_capped_stop")
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    assert ingest.drain_capped(spark, log, out_dir, cap=20, preview_rows=0, stop_event=stop) == 1
    assert ingest.last_committed(spark, f"{out_dir}/ledger") == 0
    assert ingest.drain_capped(spark, log, out_dir, cap=20, preview_rows=0) >= 1


def test_streams_over_many_micro_batches_equal_the_batch_jobs(spark, sf0001, tmp_path):
    """The log split over several files, one per micro-batch, with copies of a
    message in different files: windows span micro-batches and copies cross
    them, and the results still equal the batch jobs."""
    from rivulet.plans import clicks as batch_clicks

    data_dir = str(tmp_path / "tables")
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    log.repartition(4).write.parquet(f"{data_dir}/click_log.parquet")
    spark.read.parquet(f"{sf0001}/offset_ledger.parquet").write.parquet(f"{data_dir}/offset_ledger.parquet")

    docs = sclicks.click_totals_to_documents(spark, data_dir, preview_rows=0, max_files_per_trigger=1)
    expected = batch_clicks.clicks_per_user(spark, sf0001).where("uid IS NOT NULL AND uid <> ''")
    assert sorted(docs.collect()) == sorted(expected.collect())

    cells = sclicks.click_totals_to_cells(spark, data_dir, preview_rows=0, max_files_per_trigger=1)
    assert_same(cells, sf0001, sclicks.CLICK_TOTALS_TO_CELLS_SQL)

    resumed = sclicks.resume_click_totals(spark, data_dir, preview_rows=0, max_files_per_trigger=1)
    assert_same(resumed, sf0001, sclicks.RESUME_CLICK_TOTALS_SQL)


def test_watermark_dedupe_gives_the_same_result_on_in_order_replays(spark, sf0001):
    exact = sfeed.blacklist_filter(spark, sf0001, preview_rows=0)
    bounded = sfeed.blacklist_filter(spark, sf0001, preview_rows=0, dedupe="watermark")
    assert sorted(exact.collect()) == sorted(bounded.collect())


def test_capped_ingest_rewrites_a_batch_that_crashed_before_its_commit(spark, sf0001):
    from rivulet.streaming import ingest

    out_dir = new_work_dir(spark, "test_capped_crash")
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    assert ingest.drain_capped(spark, log, out_dir, cap=40, stop_after=1, preview_rows=0) == 1
    # Made-up partial output of batch 1, as if the job died after writing it and before committing.
    bogus = spark.createDataFrame([(1, "t", 0, 0, 1, 999)], ingest.RANGES_SCHEMA)
    bogus.write.mode("overwrite").parquet(f"{out_dir}/ranges/first_batch=1")
    assert ingest.last_committed(spark, f"{out_dir}/ledger") == 0
    ingest.drain_capped(spark, log, out_dir, cap=40, preview_rows=0)
    ranges = ingest.read_ranges(spark, out_dir)
    assert ranges.where("records = 999").count() == 0
    fresh_dir = new_work_dir(spark, "test_capped_clean")
    ingest.drain_capped(spark, log, fresh_dir, cap=40, preview_rows=0)
    assert sorted(ranges.collect()) == sorted(ingest.read_ranges(spark, fresh_dir).collect())


def test_capped_ingest_reads_messages_that_arrive_between_runs(spark, sf0001):
    from rivulet.streaming import ingest

    out_dir = new_work_dir(spark, "test_capped_growth")
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    middle = log.groupBy("topic", "partition").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)").alias("m"))
    early = log.join(middle, ["topic", "partition"]).where("offset <= m").select(log.columns)
    assert ingest.drain_capped(spark, early, out_dir, cap=40, preview_rows=0) >= 1
    assert ingest.drain_capped(spark, early, out_dir, cap=40, preview_rows=0) == 0
    before = ingest.read_ranges(spark, out_dir).collect()
    assert ingest.drain_capped(spark, log, out_dir, cap=60, preview_rows=0, batches_per_job=2) >= 1
    ranges = ingest.read_ranges(spark, out_dir)
    assert set(before) < set(ranges.collect())
    assert ranges.agg(F.sum("records")).first()[0] == log.select("topic", "partition", "offset").distinct().count()


def test_capped_ingest_runs_as_many_jobs_for_many_batches_as_for_few(spark, sf0001):
    from rivulet.streaming import ingest

    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    tracker = spark.sparkContext.statusTracker()

    def jobs(cap):
        group = f"capped-{cap}"
        spark.sparkContext.setJobGroup(group, group)
        batches = ingest.drain_capped(spark, log, new_work_dir(spark, "test_capped_jobs"), cap=cap, preview_rows=0)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return batches, len(tracker.getJobIdsForGroup(group))

    few, many = jobs(1000), jobs(5)
    assert many[0] > 10 * few[0]
    assert many[1] <= few[1] + 3  # the adaptive planner may split a job's stages differently


def test_cell_stream_restarts_on_a_growing_log(spark, sf0001, tmp_path):
    """Stop after the first files, add more, restart on the same folder: no
    micro-batch is lost or counted twice."""
    data_dir = str(tmp_path / "tables")
    out_dir = str(tmp_path / "job")
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    first, second = log.where("offset % 2 = 0"), log.where("offset % 2 = 1")
    first.coalesce(1).write.parquet(f"{data_dir}/click_log.parquet/part=a")
    sclicks.click_totals_to_cells(spark, data_dir, out_dir=out_dir, preview_rows=0)
    second.coalesce(1).write.parquet(f"{data_dir}/click_log.parquet/part=b")
    cells = sclicks.click_totals_to_cells(spark, data_dir, out_dir=out_dir, preview_rows=0)
    assert_same(cells, sf0001, sclicks.CLICK_TOTALS_TO_CELLS_SQL)


def test_watermarked_windows_equal_the_batch_form_when_nothing_is_late(spark, sf0001):
    from rivulet.operators.clicks import clicks_per_user_event_window, parse_click_log

    streamed = sclicks.event_time_clicks_watermarked(spark, sf0001, window="1 minute",
                                                     watermark="3650 days", ahead="3650 days")
    batch = clicks_per_user_event_window(
        parse_click_log(spark.read.parquet(f"{sf0001}/click_log.parquet")), "1 minute")

    def key(r):
        return (r.window_end, r.uid is None, r.uid or "", r.clicks)

    assert sorted(streamed.collect(), key=key) == sorted(batch.collect(), key=key)


def _one_message_a_file(spark, folder, messages):
    """Made-up messages (uid, minute of event time, minute of log time), one file and micro-batch each."""
    import datetime as dt

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for offset, (uid, minute, logged) in enumerate(messages):
        event_time = int((start + dt.timedelta(minutes=minute)).timestamp() * 1000)
        value = f'{{"uid":"{uid}","event_time":{event_time},"click_count":1}}'.encode()
        rows = [(None, value, "t", 0, offset, start + dt.timedelta(minutes=logged), 0)]
        spark.createDataFrame(rows, sclicks.CLICK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/click_log.parquet")


def test_messages_behind_the_watermark_are_dropped(spark, tmp_path):
    # An hour passes, then one comes an hour late. Spark drops by the watermark of the
    # micro-batch before, so "c" lets that of "b" take effect.
    _one_message_a_file(spark, tmp_path, [("a", 0, 0), ("b", 60, 60), ("c", 60, 60), ("late", 0, 60), ("in_time", 55, 60)])
    counted = sclicks.event_time_clicks_watermarked(spark, str(tmp_path), max_files_per_trigger=1)
    assert {r.uid for r in counted.collect()} == {"a", "b", "c", "in_time"}


def test_a_clock_that_runs_ahead_drops_no_other_messages(spark, tmp_path):
    _one_message_a_file(spark, tmp_path / "log", [("a", 0, 0), ("ahead", 100_000, 1), ("b", 2, 2), ("c", 3, 3), ("d", 4, 4)])
    counted = sclicks.event_time_clicks_watermarked(
        spark, str(tmp_path / "log"), out_dir=str(tmp_path / "job"), max_files_per_trigger=1)
    assert {r.uid for r in counted.collect()} == {"a", "b", "c", "d"}
    assert [r.uid for r in spark.read.parquet(str(tmp_path / "job/ahead")).collect()] == ["ahead"]


def test_a_resumed_run_that_crashed_before_its_commit_keeps_its_output(spark, sf0001, tmp_path):
    """The end offsets reach the ledger before Spark commits the micro-batch; after a crash
    in between, the micro-batch runs again and must give the same totals."""
    out_dir = str(tmp_path / "job")
    key = lambda r: (r.batch_end, str(r.uid), r.clicks)
    first = sorted(sclicks.resume_click_totals(spark, sf0001, out_dir=out_dir, preview_rows=0).collect(), key=key)
    positions = lambda: sorted(tuple(r) for r in sclicks.stored_positions(spark, sf0001, out_dir).collect())
    before = positions()
    commits = sorted((tmp_path / "job/_checkpoint/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    again = sclicks.resume_click_totals(spark, sf0001, out_dir=out_dir, preview_rows=0)
    assert first and sorted(again.collect(), key=key) == first
    assert positions() == before
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    ends = {(r[0], r[1]): r[2] + 1 for r in log.groupBy("topic", "partition").agg(F.max("offset")).collect()}
    assert {(t, p): offset for group, t, p, offset, _ in before if group == "clicks_to_kv"} == ends


def test_a_micro_batch_reads_stored_totals_of_its_own_days_only(spark, tmp_path):
    import datetime as dt

    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    shares = lambda days: spark.createDataFrame(
        [(start + dt.timedelta(days=d), "u", 1) for d in days], sclicks.TOTALS_SCHEMA)
    sink = sclicks.ClickBatchSink(str(tmp_path))
    sink._store_totals(shares(range(10)), 0)
    totals = sink._store_totals(shares([3]), 1)
    assert [r.clicks for r in totals.collect()] == [2]
    day = shares([3]).withColumn("day", F.to_date("batch_end"))
    merged = sink._with_earlier(day, [f"{tmp_path}/totals/day=2026-03-05"], 2)
    assert all("day=2026-03-05" in path for path in merged.inputFiles())
    assert [r.clicks for r in merged.collect()] == [3]
    assert sorted(r.clicks for r in sclicks.window_totals(str(tmp_path), spark).collect()) == [1] * 9 + [2]


def test_stored_totals_are_read_back_only_to_add_to_them(spark, tmp_path):
    import datetime as dt

    shares = spark.createDataFrame([(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), "u", 1)], sclicks.TOTALS_SCHEMA)
    sink = sclicks.ClickBatchSink(str(tmp_path))
    assert sink._store_totals(shares, 0).inputFiles() == []
    assert all("batch_id=1" in path for path in sink._store_totals(shares, 1).inputFiles())
    assert [tuple(r)[1:] for r in sclicks.window_totals(str(tmp_path), spark).collect()] == [("u", 2)]


def test_only_days_that_several_micro_batches_wrote_are_merged(spark, tmp_path):
    import datetime as dt

    # Made-up clicks: two users' days, one window without a user, and one without a time.
    at = lambda day: dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    shares = lambda *rows: spark.createDataFrame(rows, sclicks.TOTALS_SCHEMA)
    sink = sclicks.ClickBatchSink(str(tmp_path))
    stored = lambda: sclicks.window_totals(str(tmp_path), spark)
    found = lambda: sorted((r.batch_end is None, r.batch_end and r.batch_end.day, str(r.uid), r.clicks) for r in stored().collect())
    sink._store_totals(shares((at(2), "u", 1), (at(3), "u", 2), (at(3), None, 3), (None, "v", 4)), 0)
    assert "Exchange" not in stored()._jdf.queryExecution().executedPlan().toString()
    assert found() == [(False, 2, "u", 1), (False, 3, "None", 3), (False, 3, "u", 2), (True, None, "v", 4)]
    sink._store_totals(shares((at(3), "u", 5), (at(4), "u", 6)), 1)
    assert found() == [(False, 2, "u", 1), (False, 3, "None", 3), (False, 3, "u", 7), (False, 4, "u", 6), (True, None, "v", 4)]


def test_feed_streams_over_many_micro_batches_equal_the_batch_statements(spark, sf0001, tmp_path):
    """Feed tables split over several files, one per micro-batch, with redelivered
    lines in different files."""
    data_dir = str(tmp_path / "tables")
    for name in ("request_lines", "goods_lines", "sentence_feed"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{data_dir}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/deny_list.parquet").write.parquet(f"{data_dir}/deny_list.parquet")
    assert_same(sfeed.blacklist_filter(spark, data_dir, preview_rows=0, max_files_per_trigger=1),
                sf0001, sfeed.BLACKLIST_FILTER_SQL)
    assert_same(sfeed.goods_attention_score(spark, data_dir, preview_rows=0, max_files_per_trigger=1),
                sf0001, sfeed.GOODS_ATTENTION_SCORE_SQL)
    assert_same(sfeed.running_word_count(spark, data_dir, preview_rows=0, max_files_per_trigger=1),
                sf0001, sfeed.RUNNING_WORD_COUNT_SQL)
