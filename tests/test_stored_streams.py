"""Streams that keep tables: any order of arrival, copies, replays and restarts give the same."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rivulet.config import paths_like, work_root
from rivulet.sources.tables import CLICK_LOG_SCHEMA, FEED_SCHEMA
from rivulet.streaming import clicks, feed, latest
from rivulet.streaming.runner import LEAST_STATE_PARTITIONS
from rivulet.streaming.seen import SeenOffsets

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _shuffled_log(spark, folder, files, seed=5):
    """Made-up messages of few users around midnight, in ``files`` files without any order, some landed twice."""
    rng = random.Random(seed)
    rows = []
    for offset in range(files * 6):
        topic, uid = rng.choice(["web_clicks", "app_clicks"]), rng.choice(["a", "b", "", "A"])
        value = rng.choice([None, b"", f'{{"uid":"{uid}","click_count":{offset % 5}}}'.encode()])
        at = START + dt.timedelta(minutes=rng.randrange(-30, 30))
        rows.append((rng.choice([None, b"", uid.encode(), b"k"]), value, topic, offset % 2, offset, at, 0))
    rows += rng.sample(rows, len(rows) // 4)
    rng.shuffle(rows)
    for i in range(files):
        spark.createDataFrame(rows[i::files], CLICK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/click_log.parquet")
    # One file, for the statement.
    spark.createDataFrame(rows, CLICK_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/one")
    next((folder / "one").glob("part-*.parquet")).rename(folder / "one" / "click_log.parquet")
    return str(folder / "one")


def _forget_last_commit(checkpoint):
    last = max((checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)


def test_sessions_are_closed_once_across_a_restart(spark, tmp_path):
    # Made-up messages, one file each: "a" is silent for long before the stream stops.
    def land(uid, offset, minute):
        row = (None, f'{{"uid":"{uid}","click_count":1}}'.encode(), "t", 0, offset, START + dt.timedelta(minutes=minute), 0)
        spark.createDataFrame([row], CLICK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/click_log.parquet")

    def closed():
        rows = clicks.closed_user_sessions(spark, str(tmp_path), out_dir=str(tmp_path / "job"), max_files_per_trigger=1).collect()
        return sorted((r.uid, r.messages) for r in rows)

    for offset, (uid, minute) in enumerate([("a", 0), ("a", 20), ("b", 200)]):
        land(uid, offset, minute)
    assert closed() == [("a", 2)]
    land("b", 3, 210)
    land("a", 4, 400)
    assert closed() == [("a", 2), ("b", 2)]


def test_merged_parts_replace_those_they_hold(spark, tmp_path):
    store = latest.LatestMessages(str(tmp_path))
    row = lambda n: spark.createDataFrame([("t", b"k", b"%d" % n, 0, n, START)], latest.KEYED_SCHEMA)
    for n in range(latest.MERGED + 2):
        store(row(n), n)
    parts = latest.parts_in_use(spark, str(tmp_path))
    assert [part.split("batches=")[1] for part in parts] == ["1/first=8", "1/first=9", "8/first=0"]
    assert [r.value for r in latest.current_messages(spark, str(tmp_path)).collect()] == [b"9"]


def test_offsets_are_passed_on_once_and_kept_as_ranges(spark, tmp_path):
    seen = SeenOffsets(str(tmp_path), span=10)
    keys = lambda offsets, p=0: spark.createDataFrame([("t", p, o, "x") for o in offsets], "topic string, partition int, offset bigint, v string")
    take = lambda df, n: sorted(r.offset for r in seen.unseen(df, n).collect())
    assert take(keys([0, 1, 2, 2, 5, 12]), 0) == [0, 1, 2, 5, 12]
    assert take(keys([3, 2, 4, 5, 11]), 1) == [3, 4, 11]
    assert take(keys([3, 2, 4, 5, 11]), 1) == [3, 4, 11], "a replay passes on the same"
    assert take(keys([0, 1, 30], p=1), 2) == [0, 1, 30]
    assert take(keys([0, 5, 6, 12, 30]), 3) == [6, 30]
    assert take(keys([]), 4) == []
    ranges = seen._stored(spark, [0, 1, 3], 9).select("partition", "from_offset", "until_offset").collect()
    assert sorted(map(tuple, ranges)) == [(0, 0, 7), (0, 11, 13), (0, 30, 31), (1, 0, 2), (1, 30, 31)]


def test_messages_are_sorted_and_cached_once(spark, tmp_path):
    keys = lambda offsets: spark.createDataFrame([("t", 0, o, "x") for o in offsets], "topic string, partition int, offset bigint, v string")
    seen = SeenOffsets(str(tmp_path), span=10)
    for batch_id, (offsets, fresh) in enumerate([([0, 1, 1, 5], [0, 1, 5]), ([1, 2], [2])]):
        batch = keys(offsets)
        messages = seen.unseen(batch, batch_id)
        plan = messages._jdf.queryExecution().withCachedData().toString()
        assert "InMemoryRelation" in plan and not batch.is_cached
        assert sorted(r.offset for r in messages.collect()) == fresh
        seen.release()
        assert "InMemoryRelation" not in messages.select("*")._jdf.queryExecution().withCachedData().toString()


def test_odd_messages_are_passed_on_as_before(spark, tmp_path):
    # Made-up keys: one without a topic and one without an offset, which cannot be told from others.
    rows = [(None, 0, 3, "a"), (None, 0, 3, "a"), ("t", None, 1, "b"), ("t", 0, None, "c")]
    batch = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string")
    seen = SeenOffsets(str(tmp_path), span=10)
    take = lambda n: sorted(r.v for r in seen.unseen(batch, n).collect())
    assert take(0) == ["a", "b"]
    assert take(1) == []


@pytest.mark.parametrize("job", [feed.restartable_word_totals, feed.saved_word_totals], ids=lambda job: job.__name__)
def test_small_files_share_a_micro_batch(spark, tmp_path, job):
    # A made-up feed that landed in five files, one line in two of them.
    lines = [(i % 4, START + dt.timedelta(seconds=i % 4), "s", f"a w{i % 4}") for i in range(5)]
    for row in lines:
        spark.createDataFrame([row], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/sentence_feed.parquet")
    before = set(paths_like(spark, f"{work_root(spark)}/rivulet/{job.__name__}/*"))
    totals = {r.word: r.total for r in job(spark, str(tmp_path)).collect()}
    assert totals == {"a": 4, "w0": 1, "w1": 1, "w2": 1, "w3": 1}
    out_dir, = set(paths_like(spark, f"{work_root(spark)}/rivulet/{job.__name__}/*")) - before
    assert len(paths_like(spark, f"{out_dir}/updates/batch_id=*")) == 1


@pytest.mark.parametrize("job", [feed.restartable_word_totals, feed.running_word_count], ids=lambda job: job.__name__)
def test_state_is_kept_in_as_many_parts_as_the_cores_can_use(spark, tmp_path, job):
    # A made-up feed of two lines, one of them landed twice.
    lines = [(i, START, "s", f"a w{i}") for i in (0, 1, 1)]
    spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/sentence_feed.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        totals = dict(map(tuple, job(spark, str(tmp_path), out_dir=f"{tmp_path}/job").collect()))
        if job is feed.restartable_word_totals:
            assert dict(map(tuple, feed.saved_word_totals(spark, "", f"{tmp_path}/job").collect())) == totals
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert totals == {"a": 2, "w0": 1, "w1": 1}
    parts = max(2 * spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)
    for step in "01":
        assert len(list((tmp_path / "job/_checkpoint/state" / step).glob("[0-9]*"))) == parts < 50
