"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from itertools import product

import pytest

from rivulet.llm import spelling
from tests.llm.helpers import documents


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def _expected(counts: dict[str, int], times: int = 5) -> dict[str, tuple]:
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    return {w: (n, len(near[w]), forms[w], counts.get(forms[w]), root(w)) for w, n in counts.items()}


def _grouped(spark, counts: dict[str, int]) -> dict[str, tuple]:
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    rows = spelling.group_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(counts)
    return {r[0]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("batch_rows", [10_000, 40])
def test_words_of_few_letters_match_a_plain_comparison(spark, batch_rows):
    """Small batches cut every range, so its words are compared in blocks."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abéz") for _ in range(rng.choice([1, 2, 4, 5, 6, 7, 9]))) for _ in range(900)}
    counts = {w: rng.choice([5, 6, 30, 30, 200, 1000]) for w in sorted(words)}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        assert _grouped(spark, counts) == _expected(counts)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_a_range_with_most_of_the_words(spark):
    """Every word shares its first half, so that all fall into one range."""
    counts = {"inter" + "".join(end): 5 + i for i, end in enumerate(product("abcdefghijklmn", repeat=3))}
    found = _grouped(spark, counts)
    assert all(n_near == 3 * 13 for _, n_near, *_ in found.values())


def test_forms_are_followed_to_the_most_frequent_word(spark):
    counts = {"receive": 1000, "recieve": 6, "receeve": 150, "receeves": 20, "zebra": 9, "long" * 3000: 5}
    assert _grouped(spark, counts) == _expected(counts)
    assert _grouped(spark, counts)["receeves"][2:] == ("receeve", 150, "receive")


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "42 !?", "Éclair éclair ÉCLAIR eclair_eclair", "planet " * 70_000, "short planEt×planet"]
    docs = documents(spark, texts)
    counted = {r["word"]: r["n"] for r in spelling.count_words(docs, min_count=1).collect()}
    # Only A-Z are lower-cased, and the multiplication sign lies among the letters.
    assert counted == {"Éclair": 2, "éclair": 1, "eclair": 2, "planet": 70_000, "planet×planet": 1}


def test_an_empty_table_has_no_variants(spark):
    assert spelling.group_variants(spelling.count_words(documents(spark, [None, ""]))).collect() == []
