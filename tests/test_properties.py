"""Properties over generated inputs, checked against brute-force forms."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions.text import field, token_array
from rivulet.operators import feed as feed_ops
from rivulet.operators import joins
from rivulet.operators.windows import assign_sliding, sliding_sum

WS = " \t\n\x0b\x0c\r"
COMMA_RULE = re.compile(r",|，|[ \t\n\x0b\x0c\r]+")
WS_RULE = re.compile(r"[ \t\n\x0b\x0c\r]")

# Lines drawn from a small alphabet so separators, runs and edge cases are common.
line_text = st.text(alphabet=list("ab，,é流") + list(WS), max_size=12)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def jvm_split(rule: re.Pattern, line: str) -> list[str]:
    """The JVM String.split rule: trailing empty tokens dropped, "" gives [""]."""
    if line == "":
        return [""]
    parts = rule.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=40))
def test_tokenizers_equal_the_split_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", token_array("line").alias("c"), token_array("line", "whitespace").alias("w")).collect()
    for r in rows:
        assert r.c == jvm_split(COMMA_RULE, lines[r.i])
        assert r.w == jvm_split(WS_RULE, lines[r.i])


@SETTINGS
@given(st.lists(st.text(alphabet=list("ab1 \t"), max_size=10), min_size=1, max_size=30))
def test_key_field_equals_the_split_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    for r in df.select("i", field("line", 1, " ").alias("k")).collect():
        parts = jvm_split(re.compile(" "), lines[r.i])
        assert r.k == (parts[1] if len(parts) > 1 else None)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=600_000_000), min_size=1, max_size=40),
       st.sampled_from([(3, 1), (60, 10), (10, 5), (7, 2)]))
def test_sliding_copies_and_pane_sums(spark, millis, shape):
    length, slide = shape
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(milliseconds=m)) for i, m in enumerate(millis)]
    df = spark.createDataFrame(rows, "seq int, ts timestamp")
    copies = assign_sliding(df, "ts", length, slide).groupBy("seq").count().collect()
    if length % slide == 0:
        assert all(r["count"] == length // slide for r in copies)
    counts = {r.window_end: r["count"] for r in sliding_sum(df, "ts", [], length, slide).collect()}
    for end, n in counts.items():
        end = end.replace(tzinfo=dt.timezone.utc)  # collected in the session's UTC zone
        brute = sum(1 for _, t in rows if end - dt.timedelta(seconds=length) <= t < end)
        assert n == brute


@SETTINGS
@given(st.lists(st.sampled_from(["u1", "u2", "U1", "", "u3 ", "x"]), min_size=1, max_size=30),
       st.lists(st.tuples(st.sampled_from(["u1", "u2", "U1", "u3", ""]), st.sampled_from([True, False, None])),
                max_size=8))
def test_blocked_and_passed_add_up(spark, users, deny_rows):
    lines = spark.createDataFrame([(i, f"{i} {u}") for i, u in enumerate(users)], "seq bigint, line string")
    keyed = lines.select("seq", field("line", 1, " ").alias("key"), "line")
    deny = spark.createDataFrame(deny_rows or [("nobody", False)], "name string, flag boolean")
    passed = joins.blacklist_filter(keyed, deny).count()
    marked = joins.mark_blocked(keyed, deny)
    assert marked.count() == len(users)
    assert passed + marked.where("blocked").count() == len(users)
    blocked_names = {n for n, f in deny_rows if f}
    for r in marked.collect():
        assert r.blocked == (r.key in blocked_names)


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", ""]), min_size=0, max_size=5), min_size=1, max_size=25))
def test_last_running_total_equals_the_word_count(spark, lines):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(seconds=i), " ".join(words)) for i, words in enumerate(lines)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, line string")
    toks = feed_ops.tokens(df, "whitespace", keep=("seq",))
    running = feed_ops.word_running_total(toks, bucket_span=3)
    last = running.groupBy("word").agg(F.max("total").alias("t")).collect()
    counts = toks.groupBy("word").count().collect()
    assert sorted((r.word, r.t) for r in last) == sorted((r.word, r["count"]) for r in counts)
