"""Text-feed operators: distinct lines, tokens, word counts, snapshots and
window concatenation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.config import cut_lineage
from rivulet.functions.text import contains_literal, token_array
from rivulet.operators.prefix import running_sum
from rivulet.operators.windows import assign_sliding, window_end

# Sequence numbers per bucket when splitting one word's running total across
# tasks; a bucket is the unit of work of one task.
SEQ_BUCKET_SPAN = 100_000

# Width of the time buckets used to number batches across tasks.
BATCH_INDEX_BUCKET_SECONDS = 86_400

# Batches over which one row's total is written out at a time.
SNAPSHOT_BLOCK = 250

# Parts into which the words of such a block are dealt, so that tasks get equal shares.
SNAPSHOT_SHARES = 8


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line; a redelivery (same ``seq``) counts once."""
    return feed.distinct()


def tokens(lines: DataFrame, rule: str = "comma_or_space", keep: tuple[str, ...] = ("seq", "ts")) -> DataFrame:
    """One row per token: ``*keep, pos, word`` (``pos`` is 0-based in its line).

    Each line is tokenized once, in a projection of its own. The outer explode
    keeps Spark from adding an inferred ``size(tokens) > 0`` filter below that
    projection (which would tokenize every line a second time); the one row it
    yields for a line without tokens has a null position and is dropped after.
    """
    split = lines.select(*keep, token_array("line", rule).alias("_tokens"))
    exploded = split.select(*keep, F.posexplode_outer("_tokens").alias("pos", "word"))
    return exploded.where(F.col("pos").isNotNull())


def lines_containing(lines: DataFrame, needle: str) -> DataFrame:
    return lines.where(contains_literal("line", needle))


def batch_counts(toks: DataFrame, interval="5 seconds") -> DataFrame:
    """Tokens per tumbling batch and word: ``batch_end, word, count``."""
    return toks.groupBy(window_end("ts", interval).alias("batch_end"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def word_running_total(toks: DataFrame, bucket_span: int = SEQ_BUCKET_SPAN) -> DataFrame:
    """Each token with the number of tokens of the same word at or before it in
    ``(seq, pos)`` order."""
    bucket = F.floor(F.col("seq") / F.lit(bucket_span)).cast("bigint")
    return running_sum(toks, ["word"], ["seq", "pos"], bucket, None, "total")


def batch_index(batch_ends: DataFrame, bucket_seconds: int = BATCH_INDEX_BUCKET_SECONDS) -> DataFrame:
    """Number the distinct batch ends 0, 1, 2, ... in time order, and give each
    row the last index: ``batch_end, idx, last_idx``."""
    distinct = batch_ends.select("batch_end").distinct()
    bucket = F.floor(F.unix_micros("batch_end") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    numbered = running_sum(distinct, [], ["batch_end"], bucket, None, "_n")
    with_idx = numbered.select("batch_end", (F.col("_n") - 1).alias("idx"))
    last_idx = with_idx.select(F.max("idx")).scalar()
    return with_idx.withColumn("last_idx", last_idx)


def total_history(toks: DataFrame, interval="5 seconds") -> DataFrame:
    """Each word's total after every batch it occurs in: ``word, batch_end, total``
    and ``until``, the end of the batch that changes the total next (null for the
    latest). A word's total after any batch is that of the row whose span holds it."""
    counts = toks.groupBy("word", window_end("ts", interval).alias("batch_end")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    by_word = Window.partitionBy("word").orderBy("batch_end")
    return counts.select(
        "word", "batch_end",
        F.sum("_n").over(by_word.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("total"),
        F.lead("batch_end").over(by_word).alias("until"),
    )


def state_snapshots(toks: DataFrame, interval="5 seconds", block: int = SNAPSHOT_BLOCK) -> DataFrame:
    """After each non-empty batch, every word seen so far with its total.

    The rows of :func:`total_history` are spread over the batches in their
    spans. The result has words times batches rows; the history holds the same
    and grows with the feed only. So the spans are cut at every ``block``
    batches, and each piece meets the ends of its block's batches before it is
    written out: the rows of the result are never shuffled. Neither a span nor a
    piece is ever empty, so both are exploded with the outer form, which spares
    the ``size > 0`` filter Spark infers for a plain explode (and with it
    building every array twice).
    """
    history = cut_lineage(total_history(toks, interval), "total_history")
    index = cut_lineage(batch_index(history), "state_snapshot_batches")
    ends = index.select(F.col("batch_end").alias("until"), F.col("idx").alias("_next"))
    spans = history.join(index, "batch_end").join(ends, "until", "left").select(
        "word", "total", F.col("idx").alias("_first"),
        F.coalesce(F.col("_next") - F.lit(1), F.col("last_idx")).alias("_last"),
    )

    def block_of(idx: str) -> Column:
        return F.floor(F.col(idx) / F.lit(block)).cast("bigint")

    pieces = spans.select(
        "*", F.explode_outer(F.sequence(block_of("_first"), block_of("_last"))).alias("_block"),
        F.pmod(F.hash("word"), F.lit(SNAPSHOT_SHARES)).alias("_share"),
    )
    blocks = index.groupBy(block_of("idx").alias("_block")).agg(
        F.array_sort(F.collect_list("batch_end")).alias("_ends"))
    shared = blocks.select("*", F.explode_outer(F.sequence(F.lit(0), F.lit(SNAPSHOT_SHARES - 1))).alias("_share"))
    # A fixed number: merged by their own small size, the pieces would be written out by a few tasks.
    tasks = int(toks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = F.col("_block") * F.lit(block)
    first = F.greatest(F.col("_first") - start, F.lit(0)).cast("int")
    last = F.least(F.col("_last") - start, F.lit(block - 1)).cast("int")
    return pieces.repartition(tasks, "_block", "_share").join(shared, ["_block", "_share"]).select(
        F.explode_outer(F.slice("_ends", first + F.lit(1), last - first + F.lit(1))).alias("batch_end"),
        "word", "total",
    )


def window_texts(lines: DataFrame, length="3 seconds", slide="1 second",
                 group_cols: list[str] | None = None, max_tokens: int | None = None,
                 separator: str = "*") -> DataFrame:
    """Per sliding window (and ``group_cols``), all tokens joined by ``separator``
    in ``(seq, pos)`` order.

    Each line is joined into one text first, so a window collects one value
    per line, not per token. ``max_tokens`` keeps only the first tokens of a
    window; by default nothing is dropped.
    """
    group_cols = group_cols or []
    split = lines.select(*group_cols, "seq", "ts", token_array("line").alias("_tokens"))
    toks = F.col("_tokens")
    # A line without tokens gives a null piece, which the collection skips; no
    # filter here, as one would be pushed below the tokenizing projection.
    piece = F.when(F.size(toks) > 0, toks if max_tokens else F.array_join(toks, separator))
    per_line = split.select(*group_cols, "seq", "ts", piece.alias("_piece"))
    windowed = assign_sliding(per_line, "ts", length, slide)
    grouped = windowed.groupBy("window_end", *group_cols).agg(
        F.array_sort(F.collect_list(F.when(F.col("_piece").isNotNull(), F.struct("seq", "_piece"))))
        .alias("_pieces")
    ).where(F.size("_pieces") > 0)
    pieces = F.transform("_pieces", lambda p: p["_piece"])
    if max_tokens:
        text = F.array_join(F.slice(F.flatten(pieces), 1, int(max_tokens)), separator)
    else:
        text = F.array_join(pieces, separator)
    return grouped.select("window_end", *group_cols, text.alias("text"))
