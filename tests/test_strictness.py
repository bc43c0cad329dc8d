"""Malformed messages, documents and lines, and jobs that run again. All values are made up."""

from __future__ import annotations

import datetime

import pytest
from rivulet.functions.records import goods_columns
from rivulet.operators import offsets
from rivulet.operators.clicks import clicks_per_user, clicks_per_user_event_window, parse_click_log
from rivulet.plans import city, clicks, feed
from rivulet.streaming import clicks as stream_clicks
from rivulet.streaming import feed as stream_feed

NOT_ONE_OBJECT = ['{"uid":"a"} tail', '{"uid":"a"} {"uid":"b"}', "{'uid':'a'}", '{"click_count":NaN}', '[{"uid":"a"}]',
                  "null", "", "  ", None, '{"uid":"a"', '{"uid":"a"}}', '{"uid":"a"},{"_end":"1"}', "7"]


def _log(spark, values):
    rows = [("t", 0, i, datetime.datetime(2026, 3, 2), None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def test_only_whole_objects_are_click_messages(spark):
    good = ['{"uid":"a","click_count":3.99999999999}', ' {"uid":"b","click_count":"4"}\n', "{}"]
    found = parse_click_log(_log(spark, NOT_ONE_OBJECT + good)).orderBy("offset").collect()
    assert [r["is_object"] for r in found] == [False] * len(NOT_ONE_OBJECT) + [True] * 3
    assert [(r["uid"], r["click_count"]) for r in found[-3:]] == [("a", 3), ("b", 4), (None, 0)]


def test_no_event_time_fails_a_job(spark):
    times = [1772409600000, 1772409600000000000, -(2**63), 2**63, '"1772409600000"', 1.5]
    parsed = parse_click_log(_log(spark, ['{"uid":"a","click_count":1,"event_time":%s}' % t for t in times]))
    assert [r["event_time"] for r in parsed.orderBy("offset").collect()] == [times[0]] + [None] * 5
    assert [r["clicks"] for r in clicks_per_user_event_window(parsed).collect()] == [1]


def test_city_documents(spark):
    bodies = ['{"id":007,"cityId":1,"cityName":"A","address":null}', '{"id":1,"cityId":"x","cityName":12,"address":["a"]}',
              '{\n"id": 2\n}', '{"id":1} xyz', '{"id":1} {"id":2}', "{'id':1}", None]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, body string")
    found = [tuple(r)[1:] for r in city.parse_city_documents(docs).orderBy("doc_id").collect()]
    assert found == [(7, 1, "A", None), (1, None, None, None), (2, None, None, None)] + [(None,) * 4] * 4


def test_goods_lines_are_cut_from_the_left(spark):
    lines = ["gd-1:::", "g1::3:::", "::", "", "g2::1::2::0::1::9"]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    found = [tuple(r)[:3] for r in df.orderBy("i").select(*goods_columns("line")).collect()]
    assert found == [("gd-1", None, None), ("g1", 3.0, None), (None, None, None), ("", None, None), ("g2", 1.0, 2.0)]


def test_lag_of_many_consumer_groups(spark):
    ledger = spark.sql("select concat('g', id) group_id, 't' topic, 0 partition, 1L offset, 1L batch_id from range(10500)")
    keys = spark.sql("select 't' topic, 0 partition, id offset from range(3)")
    lag = offsets.consumer_lag(keys, ledger)
    assert lag.count() == 10500 and lag.where("lag = 2").count() == 10500


def test_positions_never_move_back(spark, tmp_path):
    sink = stream_clicks.ClickBatchSink(str(tmp_path), group_id="g", ledger_dir=f"{tmp_path}/ledger", preview_rows=0)
    parsed = parse_click_log(_log(spark, ['{"uid":"a"}'] * 9), dedupe=False)
    for batch_id, part in enumerate(("offset >= 5", "offset < 5")):
        sink(parsed.where(part), batch_id)
    rows = spark.read.parquet(f"{tmp_path}/ledger").orderBy("micro_batch").collect()
    assert [r["offset"] for r in rows] == [9, 9]


def test_sql_over_a_raw_stream(spark, sf0001):
    rows = stream_feed.stream_sql_view(spark, sf0001, sql="SELECT seq, line FROM feed_lines", output_mode="append")
    assert sorted(rows.collect()) == sorted(feed.lines(spark, sf0001).select("seq", "line").collect())
