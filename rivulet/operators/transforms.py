"""Row selections, limits and SQL over named views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, cols: list[str], equals: dict[str, object],
                 aliases: dict[str, str] | None = None) -> DataFrame:
    """Rows where every ``col = value`` holds (nulls never match), projected to
    ``cols`` and renamed by ``aliases``. On a table partitioned by those
    columns the predicates prune partitions; otherwise they reach the scan."""
    cond: Column | None = None
    for c, v in equals.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    picked = df.where(cond) if cond is not None else df
    aliases = aliases or {}
    return picked.select(*[F.col(c).alias(aliases.get(c, c)) for c in cols])


def sql_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def limit_rows(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; the first ``n`` in ``order_by`` when given (a top-k,
    computed per task and merged), otherwise any ``n``."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
