"""Streaming jobs over the text, access-log and goods feeds.

Each feed is replayed from its landed table as a stream. A redelivered line
(same ``seq``) is dropped by streaming de-duplication on ``seq``; with
``dedupe="exact"`` every ``seq`` seen stays in state, ``"watermark"`` bounds
that state by arrival time, and with ``"none"`` the source is trusted not to
repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import new_work_dir, to_interval_string
from rivulet.operators import joins
from rivulet.operators.feed import tokens
from rivulet.sources.tables import FEED_SCHEMA, LINES_SCHEMA, limited, read_table, stream_table
from rivulet.streaming.runner import BatchHandler, drain, state_partitions
from rivulet.plans import access as access_plans
from rivulet.plans import feed as feed_plans
from rivulet.plans import goods as goods_plans
from rivulet.streaming.sinks import preview, read_batches, write_batch


def _distinct(stream: DataFrame, dedupe: str, watermark="1 hour") -> DataFrame:
    """Drop redelivered lines: ``exact`` keeps every seq in state, ``watermark``
    forgets seqs older than ``watermark`` of arrival time (bounded state; Spark
    drops rows older than the watermark), ``none`` trusts the source."""
    if dedupe == "exact":
        return stream.dropDuplicates(["seq"])
    if dedupe == "watermark":
        return stream.withWatermark("ts", to_interval_string(watermark)).dropDuplicatesWithinWatermark(["seq"])
    if dedupe == "none":
        return stream
    raise ValueError(f"unknown dedupe mode {dedupe!r}")


def _drain(stream: DataFrame, checkpoint: str, handler: BatchHandler, output_mode: str = "append") -> None:
    """Work off what is available of a stream that keeps state, in as many parts as the cores can use."""
    drain(stream, checkpoint, handler, output_mode, partitions=state_partitions(stream.sparkSession))


def feed_stream(spark: SparkSession, data_dir: str, table: str = "sentence_feed",
                max_files_per_trigger: int | None = None) -> DataFrame:
    schema = FEED_SCHEMA if table == "sentence_feed" else LINES_SCHEMA
    return stream_table(spark, data_dir, table, schema, max_files_per_trigger)


def blacklist_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     dedupe: str = "exact", preview_rows: int = 20,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the access log and drop the lines of users the deny list flags
    true; each micro-batch's passing lines are shown and written."""
    out_dir = out_dir or new_work_dir(spark, "blacklist_filter")
    lines = _distinct(feed_stream(spark, data_dir, "request_lines", max_files_per_trigger), dedupe)
    deny = read_table(spark, data_dir, "deny_list")
    passing = joins.blacklist_filter(access_plans.keyed_lines(lines), deny).select("seq", "line")

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/passed", batch_id)
        written = spark.read.schema("seq bigint, line string").parquet(f"{out_dir}/passed/batch_id={batch_id}")
        preview(written, preview_rows, f"micro-batch {batch_id}: passing lines")

    _drain(passing, f"{out_dir}/_checkpoint", handler)
    return read_batches(spark, f"{out_dir}/passed", "seq bigint, line string, batch_id bigint").select(
        "seq", "line"
    )


def goods_attention_score(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          dedupe: str = "exact", preview_rows: int = 20,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream goods lines and score each one; lines with an unusable field get a
    null score and are also set aside in a quarantine folder."""
    out_dir = out_dir or new_work_dir(spark, "goods_attention_score")
    lines = _distinct(feed_stream(spark, data_dir, "goods_lines", max_files_per_trigger), dedupe)
    records = goods_plans.goods_record_rows(lines, keep_line=True)

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(goods_plans.unusable(batch)).select("seq", "line"),
                        f"{out_dir}/unusable", batch_id)
            scores = goods_plans.scored(batch)
            preview(scores, preview_rows, f"micro-batch {batch_id}: scores")
            write_batch(scores, f"{out_dir}/scores", batch_id)
        finally:
            batch.unpersist()

    _drain(records, f"{out_dir}/_checkpoint", handler)
    return read_batches(
        spark, f"{out_dir}/scores", "seq bigint, goods_id string, score string, batch_id bigint"
    ).select("seq", "goods_id", "score")


def running_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       dedupe: str = "exact", preview_rows: int = 20,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and keep a count of every word since the start, queried
    through a SQL view; each trigger replaces the output with the whole table."""
    out_dir = out_dir or new_work_dir(spark, "running_word_count")
    lines = _distinct(feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), dedupe)
    tokens(lines, "comma_or_space", keep=()).createOrReplaceTempView("feed_words")
    counts = spark.sql("SELECT word AS value, count(*) AS count FROM feed_words GROUP BY word")

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")
        written = spark.read.schema("value string, count bigint").parquet(f"{out_dir}/counts")
        preview(written.orderBy(F.desc("count")), preview_rows, f"trigger {batch_id}: word counts")

    _drain(counts, f"{out_dir}/_checkpoint", handler, output_mode="complete")
    return spark.read.schema("value string, count bigint").parquet(f"{out_dir}/counts")


def restartable_word_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source_dir: str | None = None, runs: int = 2, dedupe: str = "exact",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Word totals kept in checkpointed state across stops and restarts.

    The job is started ``runs`` times on the same checkpoint; each run restores
    the saved totals and progress and reads only lines not yet processed.
    Each micro-batch writes the totals it changed; the current totals are the
    latest write per word. Saving state costs the same however few lines a
    micro-batch holds, so micro-batches are cut by size, not by file, unless
    ``max_files_per_trigger`` is given.
    """
    out_dir = out_dir or new_work_dir(spark, "restartable_word_totals")
    checkpoint = f"{out_dir}/_checkpoint"

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    for _ in range(max(1, runs)):
        if source_dir is None:
            lines = feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
        else:
            lines = limited(spark.readStream.schema(FEED_SCHEMA), max_files_per_trigger).parquet(source_dir)
        totals = (
            tokens(_distinct(lines, dedupe), "whitespace", keep=())
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("total"))
        )
        _drain(totals, checkpoint, handler, output_mode="update")
    return latest_totals(spark, out_dir)


def saved_word_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word totals a stopped stream has saved, read from its checkpoint's state.

    They tell where a restart goes on, whatever became of the stream's output. ``out_dir`` is that of
    a :func:`restartable_word_totals` job; without it, the job is run first.
    """
    if out_dir is None:
        out_dir = new_work_dir(spark, "saved_word_totals")
        restartable_word_totals(spark, data_dir, out_dir, runs=1)
    checkpoint = f"{out_dir}/_checkpoint"
    operators = spark.read.format("state-metadata").load(checkpoint)
    totals = operators.where("operatorName = 'stateStoreSave'").select("operatorId").first()[0]
    return spark.read.format("statestore").option("operatorId", totals).load(checkpoint).select(
        "key.word", F.col("value.count").alias("total"))


def latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_batches(spark, f"{out_dir}/updates", "word string, total bigint, batch_id bigint")
    return updates.groupBy("word").agg(F.max_by("total", "batch_id").alias("total"))


def stream_sql_view(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    sql: str | None = None, dedupe: str = "exact",
                    output_mode: str = "complete") -> DataFrame:
    """Register the feed stream as a view and run SQL over it; by default the
    number of lines and tokens per feeder, emitted as a complete table.

    SQL that does not aggregate needs ``output_mode="append"``: every micro-batch
    then adds its rows.
    """
    out_dir = out_dir or new_work_dir(spark, "stream_sql_view")
    lines = _distinct(feed_stream(spark, data_dir), dedupe)
    lines.createOrReplaceTempView("feed_lines")
    result = spark.sql(sql or FEED_PER_SOURCE_QUERY)

    def handler(batch: DataFrame, batch_id: int) -> None:
        # A complete table replaces the one before it; appended rows have a folder a batch.
        write_batch(batch, f"{out_dir}/result", batch_id if output_mode == "append" else 0)

    _drain(result, f"{out_dir}/_checkpoint", handler, output_mode=output_mode)
    return read_batches(spark, f"{out_dir}/result").drop("batch_id")


# Lines and whitespace-separated tokens per feeder over the feed view.
FEED_PER_SOURCE_QUERY = """
SELECT source, count(*) AS lines,
       sum(size(filter(split(line, '[ \\t\\n\\x0B\\f\\r]+'), t -> t != ''))) AS words
FROM feed_lines
GROUP BY source
"""


# --- DuckDB statements of the same results ---------------------------------

BLACKLIST_FILTER_SQL = access_plans.BLACKLIST_FILTER_SQL

GOODS_ATTENTION_SCORE_SQL = goods_plans.GOODS_ATTENTION_SCORE_SQL

RUNNING_WORD_COUNT_SQL = "WITH " + feed_plans.TOKENS_SQL + """
SELECT word AS value, count(*) AS count FROM tokens GROUP BY word
"""

RESTARTABLE_WORD_TOTALS_SQL = "WITH " + feed_plans.WS_TOKENS_SQL + """
SELECT word, count(*) AS total FROM tokens GROUP BY word
"""


def batch_word_self_join_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                dedupe: str = "exact") -> DataFrame:
    """Per micro-batch, the word counts joined with themselves on the word; words
    never match across micro-batches. Rows carry the micro-batch id."""
    from rivulet.operators.joins import batch_self_join

    out_dir = out_dir or new_work_dir(spark, "batch_word_self_join_stream")
    words = tokens(_distinct(feed_stream(spark, data_dir), dedupe), "comma_or_space", keep=())

    def handler(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("count")).withColumn(
            "micro_batch", F.lit(batch_id).cast("bigint")
        )
        write_batch(batch_self_join(counts, "micro_batch", "word", "count"), f"{out_dir}/joined", batch_id)

    _drain(words, f"{out_dir}/_checkpoint", handler)
    return spark.read.schema(
        "micro_batch bigint, word string, left_count bigint, right_count bigint"
    ).parquet(f"{out_dir}/joined/*")


def _running_totals_per_word(key, frames, state):
    """Running totals of one word's occurrences in this micro-batch, continuing
    from the total kept in state; occurrences are taken in (seq, pos) order."""
    import numpy as np
    import pandas as pd

    start = state.get[0] if state.exists else 0
    batch = pd.concat(list(frames), ignore_index=True).sort_values(["seq", "pos"], kind="stable")
    totals = start + np.arange(1, len(batch) + 1, dtype="int64")
    if len(totals):
        state.update((int(totals[-1]),))
    yield pd.DataFrame({
        "seq": batch["seq"].to_numpy(), "pos": batch["pos"].to_numpy(),
        "word": key[0], "total": totals,
    })


def word_running_total_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              dedupe: str = "exact", max_files_per_trigger: int | None = None,
                              source_dir: str | None = None) -> DataFrame:
    """Stream the feed and emit one row per word occurrence with the word's total
    so far, keeping each word's total in state across micro-batches.

    State holds one number per word. Within a micro-batch a word's occurrences
    are ordered by ``(seq, pos)``; across micro-batches, in arrival order.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    out_dir = out_dir or new_work_dir(spark, "word_running_total_stream")
    if source_dir is None:
        lines = feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    else:
        lines = spark.readStream.schema(FEED_SCHEMA).parquet(source_dir)
    toks = tokens(_distinct(lines, dedupe), "whitespace", keep=("seq",))
    totals = toks.groupBy("word").applyInPandasWithState(
        _running_totals_per_word,
        outputStructType="seq long, pos int, word string, total long",
        stateStructType="total long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/totals", batch_id)

    _drain(totals, f"{out_dir}/_checkpoint", handler)
    return read_batches(
        spark, f"{out_dir}/totals", "seq bigint, pos int, word string, total bigint, batch_id bigint"
    ).select("seq", "pos", "word", "total")


def word_state_snapshot_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               dedupe: str = "exact", source_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and, after every micro-batch, emit every word seen so far
    with its total (complete mode); each emission is kept under its micro-batch
    id: ``micro_batch, word, total``."""
    out_dir = out_dir or new_work_dir(spark, "word_state_snapshot_stream")
    if source_dir is None:
        lines = feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    else:
        lines = spark.readStream.schema(FEED_SCHEMA).parquet(source_dir)
    totals = (
        tokens(_distinct(lines, dedupe), "whitespace", keep=())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("total"))
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/snapshots", batch_id, part_name="micro_batch")

    _drain(totals, f"{out_dir}/_checkpoint", handler, output_mode="complete")
    return spark.read.schema("word string, total bigint, micro_batch bigint").parquet(
        f"{out_dir}/snapshots"
    ).select("micro_batch", "word", "total")
