"""Repeated messages and audited batches of the click log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators.ranges import sums_in_ranges
from rivulet.sources.tables import CLICK_LOG_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _log(spark, folder, values):
    """Made-up messages of one partition, their offsets two apart, each landed twice."""
    rows = [(None, v, "t", 0, 2 * i, START, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows * 2, CLICK_LOG_SCHEMA).write.parquet(f"{folder}/click_log.parquet")


def test_sums_in_ranges_equal_a_plain_count(spark):
    points = [(k, at % 17, at) for at in range(60) for k in ("a", "b") if at % 3 or k == "a"]
    ranges = [(k, low, high) for k in ("a", "c") for low in range(-1, 18, 3) for high in (low, low + 1, low + 9)]
    out = sums_in_ranges(
        spark.createDataFrame(ranges, "k string, low int, high int"), spark.createDataFrame(points, "k string, at int, v int"),
        ["k"], F.col("at"), F.col("low"), F.col("high"), {"n": F.lit(1), "total": F.col("v")})
    expected = {
        (k, low, high, len(hit), sum(hit)) for k, low, high in ranges
        for hit in [[v for key, at, v in points if key == k and low <= at < high]]}
    assert {tuple(r) for r in out.collect()} == expected
