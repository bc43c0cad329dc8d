"""Samples that fit models stay bounded and repeatable; nothing depends on how data are cut."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import common, decontaminate, language, toxicity
from tests.llm.helpers import documents


def test_rows_without_an_id_are_not_drawn(spark):
    docs = spark.range(5000).select(F.lit(None).cast("bigint").alias("doc_id"), F.lit("a").alias("label"),
                                    F.concat(F.lit("text "), "id").alias("text"))
    assert common.class_sample(docs, "doc_id", "label", "text", 100, 1000) == []
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert common.labelled_sample(docs, labels, "doc_id", "toxic", "text", 100, 1000) == ([], [])


def test_a_repeated_row_is_drawn_once(spark):
    docs = spark.range(5000).select(F.lit(7).alias("doc_id"), F.lit("a").alias("label"), F.lit("same").alias("text"))
    assert len(common.class_sample(docs, "doc_id", "label", "text", 10_000, 1000)) == 1


def test_near_copies_are_told_apart_alike_in_every_process():
    """Python hashes strings anew in each process; the sample must not follow it."""
    script = (
        "from rivulet.llm.common import without_near_copies\n"
        "import random\n"
        "rng = random.Random(1)\n"
        "texts = [{'text': ' '.join(rng.choice('abcdef') for _ in range(40))} for _ in range(300)]\n"
        "print([texts.index(t) for t in without_near_copies(texts)])\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    kept = {
        subprocess.run([sys.executable, "-c", script], env=os.environ | {"PYTHONHASHSEED": seed, "PYTHONPATH": root},
                       capture_output=True, text=True, check=True).stdout
        for seed in ("1", "2", "3")
    }
    assert len(kept) == 1


@pytest.mark.parametrize("text", ["½", "② 3", "12 %", "", None, "_"])
def test_texts_without_letters_have_no_language(spark, text):
    dictionaries = {"de": language.Dictionary(b"der die das und"), "en": language.Dictionary(b"the and of")}
    found = language.identify(documents(spark, [text]), dictionaries).first()
    assert (found["lang_pred"], found["lang_score"], found["lang_accepted"]) == ("und", 0.0, False)


def test_short_words_can_be_terms():
    # Made-up labels: the toxic texts share a word of three letters.
    texts = [f"you zog number{i} went home" for i in range(20)] + [f"you zogged number{i} went home" for i in range(40)]
    weights = toxicity._terms(texts, [1] * 20 + [0] * 40, min_texts=8, min_ratio=6.0)
    assert list(weights) == ["zog "]
    density = toxicity._matcher(toxicity.Lexicon(weights))
    assert density("A ZOG!") > 0 and density("zogging") == 0


def test_scores_do_not_depend_on_the_shards(spark):
    items = [(i, f"Which of the {w} harbours lies north of the {w} bridge in winter? The {w} one by the mill number {i}.")
             for i, w in enumerate(["old", "new", "old", "red", "blue", "red", "tall"] * 3)]
    docs = documents(spark, [f"Some words before. {text} And after." for _, text in items])
    listed = spark.createDataFrame(items, "item_id int, text string")

    def found(shard_chars):
        rows = decontaminate.benchmark_matches(docs, listed, threshold=0.3, min_overlap=0.3, shard_chars=shard_chars)
        return {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in rows.collect()}

    whole = found(10**6)
    assert len(whole) > len(items) and found(400) == whole


def test_documents_without_language_labels_are_kept(spark):
    docs = documents(spark, ["some text", None]).withColumn("lang", F.lit(None).cast("string"))
    with pytest.warns(UserWarning, match="no document has a language label"):
        assert corpus_pipeline.known_language(spark, docs, "").count() == 2


def test_stages_keep_columns_that_share_a_name_with_theirs(spark):
    text = "the cat and the dog went to the old house by the river\nsecond line here\nthird line here"
    docs = documents(spark, [text, text]).withColumns({"lang_pred": F.lit("own"), "lines_removed": F.lit("mine")})
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_repeated_lines):
        rows = stage(spark, docs, "")
        assert rows.dtypes == docs.dtypes
        assert {(r["lang_pred"], r["lines_removed"]) for r in rows.collect()} == {("own", "mine")}
