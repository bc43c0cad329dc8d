"""Resuming a log that lies in many files opens only those with unread messages."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rivulet.plans.clicks import RESUME_FROM_OFFSETS_SQL, resume_from_indexed_files, resume_from_offsets
from rivulet.sources.tables import LEDGER_SCHEMA
from tests.oracle import assert_same

MESSAGES = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32()),
])


@pytest.fixture
def landed(spark, tmp_path):
    """A function that adds a file of messages (topic, partition, offset), and the tables' folder."""
    # A folder name that a URL would spell differently.
    folder = tmp_path / "landed files%20"
    log = folder / "click_log.parquet"

    def land(name, messages):
        rows = [{"value": f"{t}{p}{o}".encode(), "topic": t, "partition": p, "offset": o} for t, p, o in messages]
        os.makedirs(log, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, MESSAGES), log / f"{name}.parquet")
        return log / f"{name}.parquet"

    def commit(positions):
        rows = [("g", t, p, o, 1, None) for t, p, o in positions]
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("overwrite").parquet(str(folder / "offset_ledger.parquet"))

    return str(folder), land, commit


def _spoil(path):
    """Makes a file unreadable without changing its name or time."""
    times = os.stat(path)
    path.write_bytes(b"not Parquet")
    os.utime(path, ns=(times.st_atime_ns, times.st_mtime_ns))


def _found(df):
    return sorted((r["topic"], r["partition"], r["offset"]) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert assert_same(resume_from_indexed_files(spark, data_dir), data_dir, RESUME_FROM_OFFSETS_SQL) > 0


def test_read_files_are_not_opened_again(spark, landed, tmp_path):
    data_dir, land, commit = landed
    index = str(tmp_path / "index")
    old = land("0", [("a", 0, o) for o in range(10)] + [("a", 1, 3)])
    land("1", [("a", 0, o) for o in range(8, 20)])
    commit([("a", 0, 5), ("a", 1, 4)])
    first = resume_from_indexed_files(spark, data_dir, "g", index)
    assert _found(first) == [("a", 0, o) for o in range(5, 20)]

    commit([("a", 0, 12), ("a", 1, 4)])
    _spoil(old)
    land("2", [("a", 1, 4), ("b", 0, 0)])
    again = resume_from_indexed_files(spark, data_dir, "g", index)
    assert _found(again) == [("a", 0, o) for o in range(12, 20)] + [("a", 1, 4), ("b", 0, 0)]


def test_a_file_landed_anew_is_indexed_anew(spark, landed, tmp_path):
    data_dir, land, commit = landed
    index = str(tmp_path / "index")
    path = land("0", [("a", 0, 1)])
    commit([("a", 0, 2)])
    assert _found(resume_from_indexed_files(spark, data_dir, "g", index)) == []
    written = os.stat(path).st_mtime_ns
    land("0", [("a", 0, 1), ("a", 0, 2)])
    os.utime(path, ns=(written + 10**9, written + 10**9))
    result = resume_from_indexed_files(spark, data_dir, "g", index)
    assert _found(result) == _found(resume_from_offsets(spark, data_dir, "g")) == [("a", 0, 2)]
