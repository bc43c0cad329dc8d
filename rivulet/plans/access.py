"""Access-log jobs: key each request line by its user and check it against the
deny list.

The deny list is a small dimension; it is broadcast after its size is
checked, so the log is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import field
from rivulet.operators import joins
from rivulet.operators.feed import distinct_lines
from rivulet.operators.windows import window_end
from rivulet.sources.tables import read_table


def keyed_lines(lines: DataFrame) -> DataFrame:
    """``seq, key, line`` with the key the second single-space-separated field."""
    return lines.select("seq", field("line", 1, " ").alias("key"), "line")


def key_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request line keyed by its user name."""
    return keyed_lines(distinct_lines(read_table(spark, data_dir, "request_lines")))


def lookup_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed line with the flag of every deny-list row of its user."""
    keyed = key_by_field(spark, data_dir)
    deny = read_table(spark, data_dir, "deny_list")
    return joins.lookup_left_join(keyed, deny, "key", "name", ["flag"]).select(
        "seq", "key", "line", "flag"
    )


def blocked_line_counts(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """Lines passed and blocked by the deny list per batch of arrival time."""
    lines = distinct_lines(read_table(spark, data_dir, "request_lines"))
    keyed = lines.select("seq", "ts", field("line", 1, " ").alias("key"))
    marked = joins.mark_blocked(keyed, read_table(spark, data_dir, "deny_list"))
    blocked = F.col("blocked").cast("bigint")
    return marked.groupBy(window_end("ts", interval).alias("batch_end")).agg(
        F.sum(F.lit(1) - blocked).alias("passed"), F.sum(blocked).alias("blocked")
    )


def blacklist_filter_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch form of the deny-list filter: the passing lines, unchanged."""
    keyed = key_by_field(spark, data_dir)
    return joins.blacklist_filter(keyed, read_table(spark, data_dir, "deny_list")).select("seq", "line")


# --- DuckDB statements of the same results ---------------------------------

_KEYED_SQL = r"""
lines AS (SELECT * FROM request_lines QUALIFY row_number() OVER (PARTITION BY seq) = 1),
parts AS (
    SELECT seq, ts, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS p FROM lines
),
keyed AS (SELECT seq, ts, line, CASE WHEN len(p) >= 2 THEN p[2] END AS key FROM parts),
blocked AS (SELECT DISTINCT name FROM deny_list WHERE flag)"""

KEY_BY_FIELD_SQL = "WITH " + _KEYED_SQL + "\nSELECT seq, key, line FROM keyed"

LOOKUP_LEFT_JOIN_SQL = "WITH " + _KEYED_SQL + """
SELECT k.seq, k.key, k.line, d.flag FROM keyed k LEFT JOIN deny_list d ON k.key = d.name
"""

BLACKLIST_FILTER_SQL = "WITH " + _KEYED_SQL + """
SELECT seq, line FROM keyed k WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.name = k.key)
"""

BLOCKED_LINE_COUNTS_SQL = "WITH " + _KEYED_SQL + """,
judged AS (
    SELECT ts, EXISTS (SELECT 1 FROM blocked b WHERE b.name = k.key) AS is_blocked FROM keyed k
)
SELECT make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS batch_end,
       CAST(sum(CASE WHEN is_blocked THEN 0 ELSE 1 END) AS BIGINT) AS passed,
       CAST(sum(CASE WHEN is_blocked THEN 1 ELSE 0 END) AS BIGINT) AS blocked
FROM judged GROUP BY ALL
"""
