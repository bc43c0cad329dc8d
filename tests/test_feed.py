"""Text-feed jobs against their DuckDB statements, and the tokenizer rules."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from rivulet.plans import feed
from tests.oracle import assert_same, assert_same_via_files

CASES = [
    (feed.tokenize, feed.TOKENIZE_SQL),
    (feed.tokenize_whitespace, feed.TOKENIZE_WHITESPACE_SQL),
    (feed.batch_word_count, feed.BATCH_WORD_COUNT_SQL),
    (feed.batch_word_self_join, feed.BATCH_WORD_SELF_JOIN_SQL),
    (feed.word_running_total, feed.WORD_RUNNING_TOTAL_SQL),
    (feed.matching_line_count, feed.MATCHING_LINE_COUNT_SQL),
    (feed.contains_filter, feed.CONTAINS_FILTER_SQL),
    (feed.tumbling_batches, feed.TUMBLING_BATCHES_SQL),
    (feed.sliding_rows, feed.SLIDING_ROWS_SQL),
    (feed.sliding_line_count, feed.SLIDING_LINE_COUNT_SQL),
    (feed.sliding_line_count_with_empty, feed.SLIDING_LINE_COUNT_WITH_EMPTY_SQL),
    (feed.sliding_token_concat, feed.SLIDING_TOKEN_CONCAT_SQL),
    (feed.sliding_word_count, feed.SLIDING_WORD_COUNT_SQL),
    (feed.append_suffix, feed.APPEND_SUFFIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_state_snapshot_matches_sql_on_small_tables(spark, sf0001):
    assert_same(feed.word_state_snapshot(spark, sf0001), sf0001, feed.WORD_STATE_SNAPSHOT_SQL)


def test_state_snapshot_matches_sql_on_odd_tables(spark, odd, tmp_path):
    assert_same_via_files(feed.word_state_snapshot(spark, odd), odd, feed.WORD_STATE_SNAPSHOT_SQL,
                          str(tmp_path))


def test_running_total_buckets_do_not_change_the_result(spark, sf0001):
    one = feed.word_running_total(spark, sf0001, bucket_span=10**12)
    many = feed.word_running_total(spark, sf0001, bucket_span=7)
    assert sorted(one.collect()) == sorted(many.collect())


def test_totals_after_every_batch_follow_from_the_history(spark, sf0001):
    history = feed.word_total_history(spark, sf0001)
    assert_same(history, sf0001, feed.WORD_TOTAL_HISTORY_SQL)
    ends = history.select(F.col("batch_end").alias("after")).distinct()
    held = ends.join(history, F.expr("batch_end <= after and (until is null or after < until)"))
    snapshots = feed.word_state_snapshot(spark, sf0001)
    assert sorted(held.select("after", "word", "total").collect()) == sorted(snapshots.collect())
