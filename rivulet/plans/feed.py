"""Text-feed jobs over ``sentence_feed``: tokens, word counts per batch and
sliding window, running totals, snapshots, line filters and window texts.

Every job first reduces the feed to one row per ``seq`` (a redelivered line
counts once). Filters that only drop lines run before that de-duplication, so
its shuffle carries only the lines that survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import cut_lineage
from rivulet.operators import feed as ops
from rivulet.operators.clicks import utc_day
from rivulet.operators.frequent import most_frequent
from rivulet.operators.joins import batch_self_join
from rivulet.operators.mentions import mentions
from rivulet.operators.windows import assign_sliding, fill_empty_windows, sliding_sum, window_end
from rivulet.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_lines(read_table(spark, data_dir, "sentence_feed").select("seq", "ts", "line"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line split at commas, full-width commas and whitespace runs."""
    return ops.tokens(lines(spark, data_dir), "comma_or_space", keep=("seq",))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line split at every single whitespace character."""
    return ops.tokens(lines(spark, data_dir), "whitespace", keep=("seq",))


def batch_word_count(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """Tokens per word in each batch of arrival time, nothing carried over."""
    return ops.batch_counts(ops.tokens(lines(spark, data_dir)), interval)


def batch_word_self_join(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """Each batch's word counts joined with themselves within the batch.

    The counts are written once and both sides of the join read them, so the
    feed is scanned, de-duplicated and tokenized a single time.
    """
    counts = cut_lineage(batch_word_count(spark, data_dir, interval), "batch_word_counts")
    return batch_self_join(counts, "batch_end", "word", "count")


def word_state_snapshot(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """After each batch, every word seen so far with its running total."""
    return ops.state_snapshots(ops.tokens(lines(spark, data_dir), "whitespace"), interval)


def word_total_history(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """Each word's total after every batch it occurs in, and until when it holds."""
    return ops.total_history(ops.tokens(lines(spark, data_dir), "whitespace"), interval)


def word_running_total(spark: SparkSession, data_dir: str,
                       bucket_span: int = ops.SEQ_BUCKET_SPAN) -> DataFrame:
    """Each word occurrence with its word's running total in delivery order."""
    toks = ops.tokens(lines(spark, data_dir), "whitespace", keep=("seq",))
    return ops.word_running_total(toks, bucket_span).select("seq", "pos", "word", "total")


def frequent_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of each UTC day, their counts within 0.01 % of the day's tokens."""
    toks = ops.tokens(lines(spark, data_dir), keep=("ts",)).select(utc_day("ts").alias("day"), "word")
    return most_frequent(toks, "day", "word", k).select("day", "word", "count", F.col("total").alias("tokens"))


def names_in_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention of a listed name inside a feed line, all names at once, flagged or not."""
    return mentions(read_table(spark, data_dir, "sentence_feed"), read_table(spark, data_dir, "deny_list"))


def matching_line_count(spark: SparkSession, data_dir: str, needle: str = "Spark") -> DataFrame:
    """Number of lines holding ``needle`` (case-sensitive substring)."""
    hits = ops.lines_containing(read_table(spark, data_dir, "sentence_feed"), needle)
    return hits.agg(F.count_distinct("seq").alias("count"))


def contains_filter(spark: SparkSession, data_dir: str, needle: str = "Spark") -> DataFrame:
    """The lines holding ``needle`` (case-sensitive substring), unchanged."""
    hits = ops.lines_containing(read_table(spark, data_dir, "sentence_feed"), needle)
    return ops.distinct_lines(hits).select("seq", "ts", "source", "line")


def tumbling_batches(spark: SparkSession, data_dir: str, interval="5 seconds") -> DataFrame:
    """Each line with the end of its batch interval of arrival time."""
    return lines(spark, data_dir).select(
        "seq", "ts", "line", window_end("ts", interval).alias("batch_end")
    )


def sliding_rows(spark: SparkSession, data_dir: str, length="3 seconds", slide="1 second") -> DataFrame:
    """Each line once per sliding window that covers its arrival time."""
    return assign_sliding(lines(spark, data_dir), "ts", length, slide).select(
        "window_end", "seq", "line"
    )


def sliding_line_count(spark: SparkSession, data_dir: str, length="3 seconds",
                       slide="1 second") -> DataFrame:
    """Lines per sliding window holding at least one line."""
    return sliding_sum(lines(spark, data_dir), "ts", [], length, slide, out="count")


def sliding_line_count_with_empty(spark: SparkSession, data_dir: str, length="3 seconds",
                                  slide="1 second") -> DataFrame:
    """Lines per sliding window, with zero rows for the empty windows in between."""
    counts = sliding_line_count(spark, data_dir, length, slide)
    return fill_empty_windows(counts, slide)


def sliding_token_concat(spark: SparkSession, data_dir: str, length="3 seconds", slide="1 second",
                         group_cols: list[str] | None = None,
                         max_tokens: int | None = None) -> DataFrame:
    """All tokens of each sliding window joined by ``*`` in delivery order."""
    return ops.window_texts(lines(spark, data_dir), length, slide, group_cols, max_tokens)


def sliding_token_parts(spark: SparkSession, data_dir: str, span: int = 1000, length="3 seconds",
                        slide="1 second") -> DataFrame:
    """The tokens of each sliding window joined by ``*``, one text for each ``span`` of delivery numbers.

    Part ``n`` holds the lines with ``seq`` from ``n * span``; a window's parts in order are its whole
    text. However many lines a window holds, a row has those of one span.
    """
    parts = lines(spark, data_dir).withColumn("part", F.floor(F.col("seq") / F.lit(span)).cast("bigint"))
    return ops.window_texts(parts, length, slide, ["part"])


def sliding_word_count(spark: SparkSession, data_dir: str, length="60 seconds",
                       slide="10 seconds") -> DataFrame:
    """Tokens per word over sliding windows."""
    return sliding_sum(ops.tokens(lines(spark, data_dir)), "ts", ["word"], length, slide, out="count")


def append_suffix(spark: SparkSession, data_dir: str, suffix: str = " realtime") -> DataFrame:
    """Each line with a constant suffix appended, byte for byte."""
    return lines(spark, data_dir).select("seq", F.concat("line", F.lit(suffix)).alias("value"))


# --- DuckDB statements of the same results ---------------------------------

LINES_SQL = r"""
lines AS (
    SELECT * FROM sentence_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1
)"""

TOKENS_SQL = LINES_SQL + r""",
stripped AS (
    SELECT seq, ts, line, regexp_replace(line, '(,|，|[ \t\n\x0B\f\r])+$', '') AS s FROM lines
),
arr AS (
    SELECT seq, ts,
           CASE WHEN line = '' THEN ['']
                WHEN s = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(s, ',|，|[ \t\n\x0B\f\r]+') END AS toks
    FROM stripped
),
tokens AS (
    SELECT seq, ts, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS word FROM arr
)"""

WS_TOKENS_SQL = LINES_SQL + r""",
stripped AS (
    SELECT seq, ts, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM lines
),
arr AS (
    SELECT seq, ts,
           CASE WHEN line = '' THEN ['']
                WHEN s = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END AS toks
    FROM stripped
),
tokens AS (
    SELECT seq, ts, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS word FROM arr
)"""

TOKENIZE_SQL = "WITH " + TOKENS_SQL + "\nSELECT seq, pos, word FROM tokens"

TOKENIZE_WHITESPACE_SQL = "WITH " + WS_TOKENS_SQL + "\nSELECT seq, pos, word FROM tokens"

BATCH_WORD_COUNT_SQL = "WITH " + TOKENS_SQL + """
SELECT make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS batch_end, word, count(*) AS count
FROM tokens GROUP BY ALL
"""

BATCH_WORD_SELF_JOIN_SQL = "WITH " + TOKENS_SQL + """,
c AS (
    SELECT make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS batch_end, word,
           count(*) AS count
    FROM tokens GROUP BY ALL
)
SELECT a.batch_end, a.word, a.count AS left_count, b.count AS right_count
FROM c a JOIN c b ON a.batch_end = b.batch_end AND a.word = b.word
"""

# With exact counts; of equally frequent words the first in code-point order.
FREQUENT_WORDS_SQL = "WITH " + TOKENS_SQL + """,
counts AS (SELECT CAST(ts AS DATE) AS day, word, count(*) AS count FROM tokens GROUP BY ALL)
SELECT day, word, count, CAST(sum(count) OVER (PARTITION BY day) AS BIGINT) AS tokens FROM counts
QUALIFY row_number() OVER (PARTITION BY day ORDER BY count DESC, word) <= 100
"""

NAMES_IN_LINES_SQL = """
SELECT DISTINCT seq, name, CAST(instr(line, name) AS INTEGER) AS pos
FROM sentence_feed JOIN (SELECT DISTINCT name FROM deny_list WHERE name <> '') ON contains(line, name)
"""

WORD_STATE_SNAPSHOT_SQL = "WITH " + WS_TOKENS_SQL + """,
per AS (
    SELECT (epoch_us(ts) // 5000000 + 1) * 5000000 AS b, word, count(*) AS n FROM tokens GROUP BY ALL
),
batches AS (SELECT DISTINCT b FROM per)
SELECT make_timestamp(batches.b) AS batch_end, per.word, CAST(sum(per.n) AS BIGINT) AS total
FROM batches JOIN per ON per.b <= batches.b
GROUP BY ALL
"""

WORD_TOTAL_HISTORY_SQL = "WITH " + WS_TOKENS_SQL + """,
per AS (
    SELECT (epoch_us(ts) // 5000000 + 1) * 5000000 AS b, word, count(*) AS n FROM tokens GROUP BY ALL
)
SELECT word, make_timestamp(b) AS batch_end,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY b) AS BIGINT) AS total,
       make_timestamp(lead(b) OVER (PARTITION BY word ORDER BY b)) AS until
FROM per
"""

WORD_RUNNING_TOTAL_SQL = "WITH " + WS_TOKENS_SQL + """
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM tokens
"""

MATCHING_LINE_COUNT_SQL = "WITH " + LINES_SQL + """
SELECT count(*) AS count FROM lines WHERE contains(line, 'Spark')
"""

CONTAINS_FILTER_SQL = "WITH " + LINES_SQL + """
SELECT seq, ts, source, line FROM lines WHERE contains(line, 'Spark')
"""

TUMBLING_BATCHES_SQL = "WITH " + LINES_SQL + """
SELECT seq, ts, line, make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS batch_end
FROM lines
"""

SLIDING_ROWS_SQL = "WITH " + LINES_SQL + """
SELECT make_timestamp((epoch_us(ts) // 1000000 + 1 + k) * 1000000) AS window_end, seq, line
FROM lines, range(0, 3) r(k)
"""

SLIDING_LINE_COUNT_SQL = "WITH " + LINES_SQL + """
SELECT make_timestamp((epoch_us(ts) // 1000000 + 1 + k) * 1000000) AS window_end, count(*) AS count
FROM lines, range(0, 3) r(k) GROUP BY ALL
"""

SLIDING_LINE_COUNT_WITH_EMPTY_SQL = "WITH " + LINES_SQL + """,
c AS (
    SELECT (epoch_us(ts) // 1000000 + 1 + k) * 1000000 AS e, count(*) AS n
    FROM lines, range(0, 3) r(k) GROUP BY ALL
),
grid AS (
    SELECT unnest(range((SELECT min(e) FROM c), (SELECT max(e) FROM c) + 1, 1000000)) AS e
)
SELECT make_timestamp(grid.e) AS window_end, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c USING (e)
"""

SLIDING_TOKEN_CONCAT_SQL = "WITH " + TOKENS_SQL + """
SELECT make_timestamp((epoch_us(ts) // 1000000 + 1 + k) * 1000000) AS window_end,
       string_agg(word, '*' ORDER BY seq, pos) AS text
FROM tokens, range(0, 3) r(k) GROUP BY ALL
"""

SLIDING_TOKEN_PARTS_SQL = "WITH " + TOKENS_SQL + """
SELECT make_timestamp((epoch_us(ts) // 1000000 + 1 + k) * 1000000) AS window_end,
       CAST(floor(seq / 1000) AS BIGINT) AS part, string_agg(word, '*' ORDER BY seq, pos) AS text
FROM tokens, range(0, 3) r(k) GROUP BY ALL
"""

SLIDING_WORD_COUNT_SQL = "WITH " + TOKENS_SQL + """
SELECT make_timestamp((epoch_us(ts) // 10000000 + 1 + k) * 10000000) AS window_end, word,
       count(*) AS count
FROM tokens, range(0, 6) r(k) GROUP BY ALL
"""

APPEND_SUFFIX_SQL = "WITH " + LINES_SQL + """
SELECT seq, line || ' realtime' AS value FROM lines
"""
