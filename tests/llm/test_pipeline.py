from __future__ import annotations

import corpus_pipeline
from rivulet.llm import queries


def test_every_stage_keeps_the_columns_and_takes_effect(spark, sf0001):
    first = docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        if name != "tokens":
            assert docs.dtypes == first.dtypes, name
        docs = docs.cache()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0.7 * sizes[0] < sizes[-1] < sizes[0]
    assert docs.where("not round_trip").count() == 0


def test_pipeline_and_queries_on_tables_with_nulls_and_repeats(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0 < corpus_pipeline.run(spark, odd).count() <= docs.count()
    for query in (queries.document_languages, queries.document_tokens, queries.near_duplicate_documents,
                  queries.document_toxicity, queries.document_quality,
                  queries.documents_without_repeated_lines, queries.documents_with_pseudonyms):
        assert query(spark, odd).count() == docs.count(), query.__name__
    assert queries.page_verdicts(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert queries.benchmark_leaks(spark, odd).count() >= 0
    assert queries.near_duplicate_embeddings(spark, odd).count() > 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    for query, label in ((queries.document_toxicity, "toxic"), (queries.document_quality, "quality")):
        scored = query(spark, sf001).where("held_out").join(labels, "doc_id")
        assert scored.where(f"predicted = {label}").count() > 0.9 * scored.count(), label
