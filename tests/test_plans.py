"""Physical plans: column pruning, filter and partition pushdown, broadcast
joins, and no Python evaluation in the batch jobs."""

from __future__ import annotations

import pytest

from rivulet.plans import access, clicks, feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_jobs_read_only_the_columns_they_use(spark, sf0001):
    text = plan_text(clicks.clicks_per_user(spark, sf0001))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text
    assert "timestampType" not in text


def test_offset_jobs_never_read_payloads(spark, sf0001):
    for job in (clicks.topic_offset_report, clicks.capped_batch_plan, clicks.consumer_lag):
        text = plan_text(job(spark, sf0001))
        assert "value:binary" not in text


def test_deny_list_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_text(access.lookup_left_join(spark, sf0001))
    assert "BroadcastHashJoin" in plan_text(access.blocked_line_counts(spark, sf0001))


def test_line_filter_runs_before_the_dedupe_shuffle(spark, sf0001):
    text = plan_text(feed.contains_filter(spark, sf0001))
    exchange_at = text.index("Exchange")
    filter_at = text.rindex("Filter")
    assert filter_at > exchange_at  # printed below it: runs before it


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_line_is_tokenized_once(spark, sf0001):
    for job in (feed.tokenize, feed.batch_word_count, feed.sliding_token_concat):
        text = optimized_text(job(spark, sf0001))
        assert text.count("split(") == 1, job.__name__


def test_sliding_sums_copy_no_pane_before_a_shuffle(spark, sf0001):
    for job in (clicks.sliding_clicks_per_user, feed.sliding_word_count):
        text = plan_text(job(spark, sf0001))
        # Printed above it: the rows of the windows are made last.
        assert text.index("Generate") < text.index("Exchange"), job.__name__


def test_copies_and_large_messages_share_one_shuffle(spark, sf0001):
    assert plan_text(clicks.expand_clicks(spark, sf0001)).count("Exchange") == 1
