"""Goods attention jobs over ``::``-delimited product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.records import attention_score, goods_columns_of, goods_parts, two_decimals
from rivulet.operators.clicks import utc_day
from rivulet.operators.feed import distinct_lines
from rivulet.sources.tables import read_table

NUMERIC_FIELDS = ["views", "stay", "favorite", "bought"]


def goods_record_rows(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """``seq, goods_id, views, stay, favorite, bought`` (and ``line`` on request).

    The line is split once, in a projection of its own, and the five fields
    are read from the parts.
    """
    extra = ["line"] if keep_line else []
    split = lines.select("seq", goods_parts("line").alias("_parts"), *extra)
    return split.select("seq", *goods_columns_of(F.col("_parts")), *extra)


def unusable(records: DataFrame) -> F.Column:
    """True when any numeric field of a goods record is null."""
    cond = None
    for c in NUMERIC_FIELDS:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond


def scored(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``seq, goods_id, score`` (and ``keep``): the attention score as a two-decimal string."""
    return records.select(
        *keep, "seq", "goods_id",
        two_decimals(attention_score("views", "stay", "favorite", "bought")).alias("score"),
    )


def goods_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct goods line as an id and four numeric fields."""
    return goods_record_rows(distinct_lines(read_table(spark, data_dir, "goods_lines")))


def goods_attention_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch form of the attention score, one row per distinct line."""
    return scored(goods_records(spark, data_dir))


def malformed_goods_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be scored because a numeric field is missing or not a number."""
    records = goods_record_rows(distinct_lines(read_table(spark, data_dir, "goods_lines")), True)
    return records.where(unusable(records)).select("seq", "line")


def goods_attention_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` goods with the highest summed attention score of each UTC day,
    ties by goods id: ``day, rank, goods_id, total_score``.

    Scores are summed as written, with two decimals; lines that cannot be scored
    do not count. Spark keeps only the first ``k`` of a day in each task before
    it ranks them together.
    """
    lines = distinct_lines(read_table(spark, data_dir, "goods_lines").select("seq", "ts", "line"))
    parts = lines.select("ts", "seq", goods_parts("line").alias("_parts"))
    scores = scored(parts.select("ts", "seq", *goods_columns_of(F.col("_parts"))), keep=("ts",))
    totals = (
        scores.select(utc_day("ts").alias("day"), "goods_id", F.col("score").try_cast("decimal(22,2)").alias("score"))
        .where("score is not null")
        .groupBy("day", "goods_id").agg(F.sum("score").cast("decimal(38,2)").alias("total_score"))
    )
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("total_score"), "goods_id")))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "goods_id", "total_score")


# --- DuckDB statements of the same results ---------------------------------

_GOODS_SQL = r"""
lines AS (SELECT * FROM goods_lines QUALIFY row_number() OVER (PARTITION BY seq) = 1),
cut AS (SELECT seq, line, string_split(line, '::') AS c FROM lines),
parts AS (
    SELECT seq, line, CASE WHEN line = '' THEN [''] ELSE
           c[1:coalesce(list_max(list_transform(c, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)] END AS p
    FROM cut
),
num AS (
    SELECT seq, line, p[1] AS goods_id,
           list_transform(p[2:5], lambda x: CASE WHEN regexp_full_match(x,
               '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(x) AS DOUBLE) END) AS v
    FROM parts
),
records AS (
    SELECT seq, line, goods_id, v[1] AS views, v[2] AS stay, v[3] AS favorite, v[4] AS bought FROM num
)"""

GOODS_RECORDS_SQL = "WITH " + _GOODS_SQL + """
SELECT seq, goods_id, views, stay, favorite, bought FROM records
"""

MALFORMED_GOODS_LINES_SQL = "WITH " + _GOODS_SQL + """
SELECT seq, line FROM records
WHERE views IS NULL OR stay IS NULL OR favorite IS NULL OR bought IS NULL
"""

GOODS_ATTENTION_SCORE_SQL = "WITH " + _GOODS_SQL + """
SELECT seq, goods_id,
       CAST(round(CAST(CAST(((0.8 * views + 0.6 * stay) + favorite) + bought AS VARCHAR)
                  AS DECIMAL(38, 18)), 2) AS VARCHAR) AS score
FROM records
"""

GOODS_ATTENTION_TOP_K_SQL = "WITH " + _GOODS_SQL + """,
scores AS (
    SELECT CAST(lines.ts AS DATE) AS day, goods_id,
           round(CAST(CAST(((0.8 * views + 0.6 * stay) + favorite) + bought AS VARCHAR) AS DECIMAL(38, 18)), 2) AS score
    FROM records JOIN lines USING (seq)
),
totals AS (
    SELECT day, goods_id, CAST(sum(score) AS DECIMAL(38, 2)) AS total_score
    FROM scores WHERE score IS NOT NULL GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY total_score DESC, goods_id) AS rank, goods_id, total_score
FROM totals QUALIFY rank <= 10
"""
