"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    rows.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return cols, rows


def assert_same(df, data_dir: str, sql: str) -> int:
    """Assert the Spark frame and the DuckDB statement hold the same multiset of rows."""
    cols, got = spark_rows(df)
    expected_frame = duckdb_frame(data_dir, sql)
    assert list(expected_frame.columns) == cols, (list(expected_frame.columns), cols)
    expected = rows_of(expected_frame, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        diff_a = [r for r in got if r not in set(expected)][:5]
        diff_b = [r for r in expected if r not in set(got)][:5]
        raise AssertionError(f"rows differ; spark only: {diff_a}; duckdb only: {diff_b}")
    return len(got)


def assert_same_via_files(df, data_dir: str, sql: str, scratch_dir: str) -> int:
    """Like :func:`assert_same` for results too large to collect: the Spark rows
    are written to Parquet and DuckDB compares both multisets with EXCEPT ALL."""
    out = os.path.join(scratch_dir, "spark_result")
    df.write.mode("overwrite").parquet(out)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW spark_result AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE expected AS {sql}")
    cols = ", ".join(f'"{c}"' for c in df.columns)
    got_n = con.execute("SELECT count(*) FROM spark_result").fetchone()[0]
    exp_n = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    assert got_n == exp_n, (got_n, exp_n)
    extra = con.execute(
        f"SELECT count(*) FROM (SELECT {cols} FROM spark_result EXCEPT ALL SELECT {cols} FROM expected)"
    ).fetchone()[0]
    missing = con.execute(
        f"SELECT count(*) FROM (SELECT {cols} FROM expected EXCEPT ALL SELECT {cols} FROM spark_result)"
    ).fetchone()[0]
    assert extra == 0 and missing == 0, (extra, missing)
    return got_n
