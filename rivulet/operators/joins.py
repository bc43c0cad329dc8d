"""Joins of keyed lines with a flag list, and the per-batch self join.

No join carries a hint: Spark broadcasts a side when its size in bytes is below
its own threshold, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_left_join(keyed: DataFrame, dim: DataFrame, key: str, dim_key: str,
                     dim_cols: list[str]) -> DataFrame:
    """Each row of ``keyed`` with the matching rows of ``dim`` (exact key
    equality); rows without a match, or with a null key, keep one row with null
    ``dim_cols``. A key listed n times gives n rows."""
    side = dim.select(F.col(dim_key).alias("_dim_key"), *dim_cols)
    return keyed.join(side, keyed[key] == side["_dim_key"], "left").drop("_dim_key")


def blocked_keys(dim: DataFrame, name: str = "name", flag: str = "flag") -> DataFrame:
    """The distinct names that at least one list row flags true."""
    return dim.where(F.col(flag)).select(F.col(name).alias("_blocked")).distinct()


def blacklist_filter(lines: DataFrame, dim: DataFrame, key: str = "key") -> DataFrame:
    """Drop the rows whose ``key`` is flagged true at least once in ``dim``;
    all other rows (absent, false or null flags, null keys) pass once each."""
    blocked = blocked_keys(dim)
    return lines.join(blocked, lines[key] == blocked["_blocked"], "left_anti")


def mark_blocked(lines: DataFrame, dim: DataFrame, key: str = "key") -> DataFrame:
    """Add a boolean ``blocked``; rows never multiply."""
    blocked = blocked_keys(dim)
    joined = lines.join(blocked, lines[key] == blocked["_blocked"], "left")
    return joined.withColumn("blocked", F.col("_blocked").isNotNull()).drop("_blocked")


def batch_self_join(counts: DataFrame, batch: str, key: str, value: str) -> DataFrame:
    """Join per-batch counts with themselves on ``key`` within the same ``batch``."""
    left = counts.select(batch, key, F.col(value).alias("left_count"))
    right = counts.select(batch, key, F.col(value).alias("right_count"))
    return left.join(right, [batch, key], "inner")
