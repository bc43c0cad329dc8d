"""Session-level settings shared by the jobs: the shared work folder and durations."""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession

_UNIT_SECONDS = {
    "microsecond": 1e-6,
    "millisecond": 1e-3,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
}


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their outputs, stream checkpoints and lineage cuts below it, so
    that any executor (and a restarted driver) can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work root."""
    return f"{work_root(spark)}/rivulet/{job}/{uuid.uuid4().hex}"


def to_micros(duration) -> int:
    """Convert ``5``, ``5.0``, ``timedelta(seconds=5)`` or ``"5 seconds"`` to microseconds."""
    if isinstance(duration, _dt.timedelta):
        return int(round(duration.total_seconds() * 1_000_000))
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", str(duration).lower())
    if not m or m.group(2) not in _UNIT_SECONDS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(round(float(m.group(1)) * _UNIT_SECONDS[m.group(2)] * 1_000_000))


def to_interval_string(duration) -> str:
    """A Spark interval string (``"5 seconds"``) for streaming APIs such as watermarks."""
    micros = to_micros(duration)
    if micros % 1_000_000 == 0:
        return f"{micros // 1_000_000} seconds"
    return f"{micros / 1_000_000} seconds"


def _located(spark: SparkSession, path: str):
    """The cluster's file system that holds ``path``, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the cluster's file system."""
    fs, hpath = _located(spark, path)
    return bool(fs.isFile(hpath))


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, with ``*`` for any name, in order."""
    fs, hpath = _located(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def cut_lineage(df, job: str):
    """Write ``df`` to a fresh folder below the shared work root and read it back.

    Later stages start from the written table: it is computed once however
    often it is used, and a lost executor does not recompute its lineage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
