"""Preparing the landed documents for training: filter, clean, de-duplicate, tokenise.

``run`` applies ``STAGES`` in order. A stage is a function of ``(spark, docs,
data_dir)``; its result is written as Parquet below ``spark.checkpoint.dir`` and
read again as the next stage's documents, so a failed run repeats one stage at
most. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import cut_lineage
from rivulet.llm import decontaminate, language, lines, simhash, tokens
from rivulet.sources.tables import read_table


def _aside(docs: DataFrame, *replaced: str) -> dict[str, str]:
    """Other names for columns of ``docs`` that an operator would replace."""
    return {name: f"_own_{name}" for name in docs.columns if name in replaced}


def _restored(docs: DataFrame, columns: list[str], aside: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(aside.get(name, name)).alias(name) for name in columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents whose language is clear; all of them if none is labelled with its language."""
    dictionaries = language.fit(docs)
    if not dictionaries:
        warnings.warn("no document has a language label: languages are not checked")
        return docs
    aside = _aside(docs, "lang_pred", "lang_score", "lang_accepted")
    judged = language.identify(docs.withColumnsRenamed(aside), dictionaries)
    return _restored(judged.where("lang_accepted"), docs.columns, aside)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; a document left without text goes."""
    aside = _aside(docs, "lines_removed")
    cleaned = lines.remove_repeated_lines(docs.withColumnsRenamed(aside)).where("lines_removed = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        counted = F.when(F.col("lines_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", counted)
    return _restored(cleaned, docs.columns, aside)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_first(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, token ids (4 little-endian bytes each), their number, and whether they
    decode to the document's own bytes."""
    pieces = tokens.load_ranks(spark, tokens.default_vocabulary())
    coded = docs.select("doc_id", "text", tokens.encode(F.col("text"), pieces).alias("ids"))
    decoded = coded.withColumn("decoded", tokens.decode(F.col("ids"), pieces))
    return decoded.select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
