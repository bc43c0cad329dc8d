"""The operators applied to whole landed tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import new_work_dir
from rivulet.llm import (
    centroids, decontaminate, language, lines, pseudonyms, quality, simhash, token_counts, tokens, toxicity, urls,
    vectors,
)
from rivulet.sources.tables import read_table


# Rules of the page filter; a page without one is judged by its host.
PAGE_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)
# Stands for the secret that a deployment passes to the operator.
SAMPLE_KEY = "sample-key"


def _remainder(parts: int) -> Column:
    """A stable part number of a document, for holding rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder(3) == 1
    dictionaries = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        "lang_accepted",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    pieces = tokens.load_ranks(spark, tokens.default_vocabulary())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", tokens.encode(F.col("text"), pieces).alias("ids"))
    return coded.select("doc_id", "ids", tokens.decode(F.col("ids"), pieces).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document, or line, already holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, one row per document and item."""
    return decontaminate.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def _scored(spark: SparkSession, data_dir: str, operator, threshold: float) -> DataFrame:
    """Scores of ``operator``, fitted to labels of four fifths of the documents, for all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = operator.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return operator.score(docs, model, into="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the labels is held out."""
    return _scored(spark, data_dir, toxicity, 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the labels is held out."""
    return _scored(spark, data_dir, quality, 0.3)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by rules or by its host's links."""
    return urls.judge(read_table(spark, data_dir, "pages"), PAGE_RULES)


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, SAMPLE_KEY)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with its distance to the centroid."""
    return centroids.cluster(read_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``cache`` keeps the counts for later runs."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), token_counts.default_tokenizer(),
        cache or new_work_dir(spark, "token_cache"),
    )
