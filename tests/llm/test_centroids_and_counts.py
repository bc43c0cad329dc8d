"""Clusters against plain k-means on whole numbers; token counts against the tokenizers themselves."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from rivulet.llm import centroids, token_counts
from tests.llm.helpers import documents

VECTORS = "vec_id bigint, embedding array<double>, cluster string, id string"


def _plain(rows, clusters, rounds, scale=1024):
    """Compares every vector with every centroid."""
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    points = np.array([[math.floor(scale * x) for x in r[1]] for r in rows])
    middle = points[:clusters].copy()
    for _ in range(rounds + 1):
        apart = np.square(points[:, None] - middle).sum(axis=2)
        nearest, last = apart.argmin(axis=1), middle.copy()
        for number in np.unique(nearest):
            mine = points[nearest == number]
            middle[number] = mine.sum(axis=0) // len(mine)
    inertia = np.bincount(nearest, apart.min(axis=1), clusters).astype(int)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last.tolist()]
    return {
        r[0]: (int(n), int(d), int(inertia[n]), int(inertia.sum()), digests[n])
        for r, n, d in zip(rows, nearest, apart.min(axis=1))
    }


def _clustered(df, **settings):
    return {r["vec_id"]: tuple(r)[1:] for r in centroids.cluster(df, **settings).collect()}


@pytest.mark.parametrize("grid", [1, 64])
def test_clusters_match_plain_k_means(spark, grid):
    """On a coarse grid many vectors are equally far from several centroids."""
    rng = random.Random(grid)
    rows = [(i, [round(rng.gauss(0, 1) * grid) / grid for _ in range(6)], "x", "y") for i in range(700)]
    found = _clustered(spark.createDataFrame(rows, VECTORS), dimensions=6, clusters=5, rounds=4)
    assert found == _plain(rows, clusters=5, rounds=4)


def test_unusable_vectors_are_left_out(spark):
    good = [(i, [float(i), -1.0], "x", "y") for i in range(3)]
    bad = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")], [1e300, 1.0]]
    rows = good + [(10 + i, v, None, None) for i, v in enumerate(bad)] + [(None, [1.0, 1.0], None, None)]
    found = _clustered(spark.createDataFrame(rows, VECTORS), dimensions=2)
    assert sorted(found) == [0, 1, 2]
    assert {cluster for cluster, *_ in found.values()} == {0, 1, 2}
    assert _clustered(spark.createDataFrame(rows[3:], VECTORS), dimensions=2) == {}


def test_repeated_vectors_count_as_often_as_they_occur(spark):
    rows = [(1, [0.0], "", "")] * 3 + [(2, [1.0], "", "")]
    found = centroids.cluster(spark.createDataFrame(rows, VECTORS), dimensions=1, clusters=1).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in found) == [(1, 256 ** 2)] * 3 + [(2, 768 ** 2)]


# Made-up texts: white space, punctuation, other scripts and the name of a special token.
TEXTS = [
    None, "", " ", "a  b \n c", "It's  here,now. And_there!", "naïve café, 東京 12,345.6", "x<|endoftext|>, y",
    "tab\tand space\u0085 next", "é ½ ① ١٢", "word, " * 30_000, "It's  here,now. And_there!",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(model.encode(t or "")) for t in TEXTS]
    else:
        model = tokenizers.Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        expected = [len(model.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    found = token_counts.count_tokens(documents(spark, TEXTS), path, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == expected
    assert [r["n_bytes"] for r in found] == [len((t or "").encode()) for t in TEXTS]
    assert [r["over_limit"] for r in found] == [n > 512 for n in expected]


def test_only_new_texts_are_encoded(spark, tmp_path):
    path, cache = token_counts.default_tokenizer(), str(tmp_path)

    def stored():
        return spark.read.parquet(f"{cache}/*").count()

    def counted(texts):
        return sorted(r["n_tokens"] for r in token_counts.count_tokens(documents(spark, texts), path, cache).collect())

    assert counted(["one", "one two", "one", None]) == [0, 1, 1, 2]
    assert stored() == 3
    # A wrong count in the cache shows that known texts are not encoded again.
    folder = f"{cache}/{token_counts.version_digest(path, token_counts.read_tokenizer(spark, path))}"
    digest = bytearray(hashlib.sha256(b"stored before").digest())
    spark.createDataFrame([(digest, 99)], token_counts.CACHE_SCHEMA).write.mode("append").parquet(folder)
    assert counted(["stored before", "one two", "new text"]) == [2, 2, 99]
    assert stored() == 5


def test_rows_without_an_id_and_empty_tables(spark, tmp_path):
    rows = [(None, "a b"), (None, "a b"), (None, "c"), (7, "c"), (7, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as digest", "1 as n_tokens")
    found = token_counts.count_tokens(docs, token_counts.default_tokenizer(), str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in found) == [
        ("7", 1), ("7", 1), ("None", 1), ("None", 2), ("None", 2)]
    assert token_counts.count_tokens(docs.limit(0), token_counts.default_tokenizer(), str(tmp_path)).collect() == []
