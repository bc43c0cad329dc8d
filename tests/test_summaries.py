"""Estimates of fixed size against exact numbers, and names found in lines."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.operators.frequent import most_frequent
from rivulet.operators.mentions import mentions
from rivulet.operators.windows import sliding_distinct
from rivulet.plans import clicks, feed
from tests.oracle import assert_same, duckdb_frame

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_users_are_within_five_per_cent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {e.to_pydatetime(): (u, m) for e, u, m in duckdb_frame(
        data_dir, clicks.SLIDING_DISTINCT_USERS_SQL).itertuples(index=False)}
    found = {r.window_end: (r.users, r.messages) for r in clicks.sliding_distinct_users(spark, data_dir).collect()}
    assert found.keys() == exact.keys() and found
    for end, (users, messages) in found.items():
        assert messages == exact[end][1]
        assert abs(users - exact[end][0]) <= 0.05 * exact[end][0]


def test_distinct_items_of_windows_that_are_no_multiple_of_the_slide(spark):
    at = [0, 10, 19, 20, 31, 59]
    rows = [(START + dt.timedelta(seconds=s), str(s % 3)) for s in at]
    out = sliding_distinct(spark.createDataFrame(rows, "ts timestamp, item string"), "ts", "item", "30 seconds", "20 seconds")
    expected = set()
    for end in range(20, 100, 20):
        inside = [s for s in at if end - 30 <= s < end]
        if inside:
            expected.add((end, len({s % 3 for s in inside}), len(inside)))
    seconds = lambda t: int(t.timestamp() - START.replace(tzinfo=None).timestamp())
    assert {(seconds(r.window_end), r["items"], r["rows"]) for r in out.collect()} == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_frequent_words_keep_their_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = duckdb_frame(data_dir, feed.FREQUENT_WORDS_SQL.replace("<= 100", ">= 1"))
    counts = {(d.date(), w): (n, t) for d, w, n, t in exact.itertuples(index=False)}
    found = feed.frequent_words(spark, data_dir).collect()
    for day in {d for d, _ in counts}:
        true = {w: n for (d, w), (n, _) in counts.items() if d == day}
        listed = {r.word: r for r in found if r.day == day}
        error = 0.0001 * sum(true.values())
        assert len(listed) == min(100, len(true))
        assert all(abs(r["count"] - true[w]) <= error and r.tokens == sum(true.values()) for w, r in listed.items())
        left_out = max((n for w, n in true.items() if w not in listed), default=0)
        assert left_out - min(true[w] for w in listed) <= error


def test_evenly_frequent_items_are_counted_exactly(spark):
    # A summary of 16 items cannot tell 300 equally frequent ones apart.
    rows = [("even", str(i)) for i in range(300)] * 2 + [("hot", "x")] * 500 + [("hot", str(i)) for i in range(3)]
    found = most_frequent(spark.createDataFrame(rows, "g string, item string"), "g", "item", 4, tracked=16).collect()
    assert sorted((r.g, r["item"], r["count"], r.total) for r in found) == [
        ("even", "0", 2, 600), ("even", "1", 2, 600), ("even", "10", 2, 600), ("even", "100", 2, 600),
        ("hot", "0", 1, 503), ("hot", "1", 1, 503), ("hot", "2", 1, 503), ("hot", "x", 500, 503)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_names_in_lines_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same(feed.names_in_lines(spark, data_dir), data_dir, feed.NAMES_IN_LINES_SQL)


def test_names_of_any_length_are_found(spark):
    texts = ["", "a", "ab", "😀ab ab", "paraven para", "Para", None, "x" * 20_000 + "para ", "aXYZb"]
    names = ["a", "ab", "para", "para ", "paraven", "aven", "😀", "", None, "XYZ", "zz", "para"]
    lines = spark.createDataFrame(list(enumerate(texts)) * 2, "seq int, line string")
    expected = {(i, n, t.index(n) + 1) for i, t in enumerate(texts) if t for n in names if n and n in t}
    for listed in (names, ["paraven", "XYZ"], [None, ""]):
        found = [tuple(r) for r in mentions(lines, spark.createDataFrame([(n,) for n in listed], "name string")).collect()]
        assert sorted(found) == sorted(e for e in expected if e[1] in listed)
