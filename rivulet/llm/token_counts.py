"""Token counts of texts, kept in a cache under digests of text and tokenizer.

A text that was counted once, in this table or in an earlier one, is not encoded
again. The cache is a folder of Parquet files for each tokenizer version; runs
append to it what they had to encode.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import cut_lineage, path_exists
from rivulet.llm.common import per_text

CACHE_SCHEMA = "digest binary, n_tokens bigint"
# Places where a byte-level tokenizer always starts a new token: before a word's
# space, and between a word and the punctuation after it.
_WORD_STARTS = re.compile(r"(?= \w)|(?<=[A-Za-z0-9])(?=[,.;:!?])")
# Counts of such pieces that a task remembers, and the longest piece it remembers.
REMEMBERED = 200_000
REMEMBERED_CHARS = 40


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _library(path: str):
    return sentencepiece if path.endswith(".model") else tokenizers


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """The content of a tokenizer file, local or in a store that Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])
    with open(path, "rb") as file:
        return file.read()


def version_digest(path: str, content: bytes) -> str:
    """A digest that changes with the tokenizer's file or with the version of its library."""
    library = _library(path)
    return hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + content).hexdigest()


class _PieceCounts(dict):
    """Token counts of the pieces of texts, computed when first asked for."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__()
        self._encode = tokenizer.encode_batch_fast

    def __missing__(self, piece: str) -> int:
        count = len(self._encode([piece], add_special_tokens=False)[0])
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count


def _can_be_cut(settings: dict) -> bool:
    """Whether a text's tokens are those of its pieces: true of plain byte-level tokenizers."""
    split = settings["pre_tokenizer"] or {}
    whole = all(
        len(_WORD_STARTS.split(f"a{t['content']} a")) == 2 and not (t["lstrip"] or t["rstrip"] or t["single_word"])
        for t in settings["added_tokens"]
    )
    return (whole and settings["normalizer"] is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split["add_prefix_space"])


def _counter(path: str, content: bytes) -> Callable[[], Callable[[str], int]]:
    def prepare():
        if _library(path) is sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            return lambda text: len(model.encode(text))
        # Spark already runs one task a core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counts = _PieceCounts(tokenizer)
        if _can_be_cut(json.loads(content)):
            return lambda text: sum(map(counts.__getitem__, _WORD_STARTS.split(text)))
        return counts.__missing__

    return prepare


def _normalised(text: Column) -> Column:
    """What is digested and encoded: the text as it is, a null one as empty."""
    return F.coalesce(text, F.lit(""))


def count_tokens(
    df: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``df``.

    ``tokenizer`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece. No begin or end tokens are added, nothing is cut off or padded; the names of
    special tokens inside a text are read as the library does by default. ``n_bytes`` is the length
    in UTF-8, and ``over_limit`` tells whether there are more than ``limit`` tokens. Null texts count
    as empty ones and have no tokens; rows with a null id and repeated rows are returned as they occur.

    ``cache`` is a folder in a shared store. Several runs may use it at the same time: at worst both
    encode the same text and store the same count.
    """
    spark = df.sparkSession
    content = read_tokenizer(spark, tokenizer)
    stored = f"{cache.rstrip('/')}/{version_digest(tokenizer, content)}"
    known = spark.createDataFrame([], CACHE_SCHEMA)
    if path_exists(spark, stored):
        known = spark.read.schema(CACHE_SCHEMA).parquet(stored).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = _normalised(F.col(text_col))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    rows = cut_lineage(
        df.select(F.col(id_col).alias("id"), F.octet_length(text).cast("bigint").alias("n_bytes"), digest.alias("digest")),
        "token_counts",
    )
    # One row for each different text, with a row that holds it.
    wanted = rows.groupBy("digest").agg(F.min("id").alias("id"))
    looked_up = cut_lineage(wanted.join(known, "digest", "left"), "token_counts")
    misses = looked_up.where("n_tokens is null").select(F.col("id").alias("at"), F.col("digest").alias("missed"))
    texts = df.select(F.col(id_col).alias("id"), digest.alias("digest"), text.alias("text"))
    # By id and digest, so that copies of one text are spread out; with few misses no text is moved.
    missed = texts.join(misses, F.expr("digest = missed and id <=> at"), "left_semi")
    fresh = cut_lineage(
        missed.select("digest", per_text(_counter(tokenizer, content), "bigint")(F.col("text")).alias("n_tokens")).distinct(),
        "token_counts",
    )
    fresh.write.mode("append").parquet(stored)
    counts = looked_up.where("n_tokens is not null").select("digest", "n_tokens").union(fresh)
    return rows.join(counts, "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
