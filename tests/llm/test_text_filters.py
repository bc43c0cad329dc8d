from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import decontaminate, lines, quality, toxicity
from tests.llm.helpers import documents

PASSAGE = "first repeated line\nsecond repeated line\nthird repeated line\nfourth repeated line"


def test_repeated_lines(spark):
    texts = [f"head\n{PASSAGE}", f"{PASSAGE}\nown end", f"a\n  first repeated line \n\nsecond repeated line\nb",
             "short\ntext", "short\ntext", None, "", "x\nx\nx\nx\nx", "1\n2\n3\n1\n2\n3", "\n".join(map(str, range(9000)))]
    df = documents(spark, texts).withColumn("lines_removed", F.lit("old"))
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in lines.remove_repeated_lines(df).collect()}
    assert found[0] == (texts[0], 0)
    assert found[1] == ("own end", 4)
    assert found[2] == (texts[2], 0)  # two common lines are not a window
    assert [found[i] for i in (3, 4, 5, 6)] == [(texts[i], 0) for i in (3, 4, 5, 6)]
    assert found[7] == ("x", 4)
    assert found[8] == ("1\n2\n3", 3)
    assert found[9][1] == 3 and found[9][0].startswith("0\n4\n5")  # 1, 2, 3 stand in text 8
    assert lines.remove_repeated_lines(documents(spark, [])).count() == 0


ITEMS = [
    (0, "What colour does the old lighthouse keeper paint his small boat? He paints it bright green every spring."),
    (1, "Name the river that runs past the mill. The Ember."),
    (2, "One sentence alone about seven silver spoons in a drawer"),
    (3, None), (4, ""), (5, "..."), (6, "One sentence alone about seven silver spoons in a drawer"),
]


def test_benchmark_items_in_documents(spark):
    filler = " ".join("word%d" % (i % 97) for i in range(900))
    texts = [
        f"{filler} {ITEMS[0][1].upper()}!! {filler}", f"{filler}\n{ITEMS[2][1]}", ITEMS[1][1],
        "What colour does the old lighthouse keeper paint his small boat? Nobody knows.", filler, None, "", "spoons",
    ]
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    docs = documents(spark, texts)
    for shard_chars in (10**6, 50):
        found = decontaminate.benchmark_matches(docs, items, shard_chars=shard_chars)
        assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 0), (1, 2), (1, 6), (2, 1)]
    clean = decontaminate.drop_contaminated(docs.withColumn("score", F.lit(1)), items)
    assert sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5, 6, 7]
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


def test_items_with_a_changed_word_in_the_shorter_part():
    filler = " ".join("word%d" % (i % 97) for i in range(300))
    short_question = "Who mends the nets now? " + "After the storm the two sisters from the harbour mend all of the nets by hand."
    index = decontaminate.ItemIndex([ITEMS[0], (9, short_question)])
    held = lambda text: [m["item"] for m in index.matches(f"{filler} {text} {filler}", 0.6, 0.8)]
    assert held(ITEMS[0][1].replace("bright", "dark")) == [0]
    assert held(short_question.replace("mends", "repairs")) == [9]
    assert held(ITEMS[0][1].replace("He paints it bright green", "Nobody there has ever known")) == []


def test_search_finds_what_scoring_every_item_finds():
    rng = random.Random(4)
    words = ["t%d" % i for i in range(12)]
    index = decontaminate.ItemIndex([(i, " ".join(rng.choices(words, k=rng.randrange(2, 9)))) for i in range(600)])
    for _ in range(200):
        _, terms = index.terms(rng.choices(words, k=rng.randrange(2, 40)))
        terms = [t for t in set(terms.tolist()) if t in index.postings]
        scores = Counter()
        for t in terms:
            for number, impact in zip(*index.postings[t][:2]):
                scores[int(number)] += impact
        found = dict(index.search(terms, 0.5))
        assert found.keys() == {n for n, s in scores.items() if s >= 0.5 - 1e-9}
        assert all(abs(found[n] - scores[n]) < 1e-9 for n in found)


def test_toxicity_learns_a_lexicon(spark):
    # Invented insults ("blorgfish", "snarkle") among invented harmless words.
    rng = random.Random(9)
    plain = ["%s%s" % (a, b) for a in ("lom", "tir", "ves", "qua") for b in ("ando", "ible", "ette", "orum")]
    texts = [" ".join(rng.choices(plain, k=40) + rng.choices(["blorgfish", "snarkle"], k=3) * (i % 3 == 0))
             for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(1, None)], "doc_id bigint, toxic int")
    lexicon = toxicity.fit(documents(spark, texts), labels, exceptions=("snarkle soup",))
    assert {t[:4] for t in lexicon.weights} == {"blor", "snar"}
    new = ["Tirando lomible, you BL0RGFI5H! snаrkle", "tirando snarkle soup lomible", "tirando lomible", None, ""]
    scored = toxicity.score(documents(spark, new).withColumn("toxicity", F.lit("old")), lexicon)
    found = [r["toxicity"] for r in scored.orderBy("doc_id").collect()]
    assert found[0] > 0.5 and max(found[1:]) < 0.5 and found[1] == found[2] == found[3] == found[4]
    empty = toxicity.fit(documents(spark, []), labels.limit(0))
    assert toxicity.score(documents(spark, ["x"]), empty).first()["toxicity"] < 0.5


def test_quality_gradients_are_right():
    rng = np.random.default_rng(2)
    values = [rng.normal(size=s) for s in ((quality.FEATURES, 5), 5, (5, 3), (5, 3), 3, 5, 1)]
    x, starts = rng.normal(size=(9, quality.FEATURES)), np.array([0, 2, 3])
    y, weight = np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 0.5])

    def loss():
        p, _ = quality.Model(*values).forward(x, starts)
        return -(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).mean()

    for value, gradient in zip(values, quality.Model(*values).gradients(x, starts, y, weight)):
        for at in list(np.ndindex(value.shape))[:12]:
            old, step = value[at], 1e-6
            value[at] = old + step
            up = loss()
            value[at] = old - step
            down = loss()
            value[at] = old
            assert abs((up - down) / (2 * step) - gradient[at]) < 1e-5


def test_quality_finds_one_bad_passage(spark):
    rng = random.Random(3)
    words = ["stone%d" % i for i in range(3000)]
    good = lambda n: " ".join(rng.choices(words, k=n)) + "."
    texts = [good(300) if i % 2 else good(120) + " ### | ***" * 60 + good(120) for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    docs = documents(spark, [*texts, None, "", "漢字" * 100_000])
    scored = quality.score(docs, quality.fit(docs, labels))
    found = {r["doc_id"]: r["quality"] for r in scored.collect()}
    assert np.mean([(found[i] > 0.5) == i % 2 for i in range(200, 240)]) > 0.9
    assert found[240] == found[241] and all(0 <= v <= 1 for v in found.values())
    assert quality.score(docs, quality.fit(docs, labels.limit(0))).first()["quality"] == 0.5


def test_quality_tells_words_apart(spark):
    # Made-up texts whose marks, digits and word lengths are alike; only their words differ.
    rng = np.random.default_rng(4)
    good, bad = ["river", "stone", "light", "cloud", "grass"], ["cheap", "pills", "prize", "lotto", "deals"]
    texts = [" ".join(rng.choice(good if i % 2 else bad, 60)) for i in range(300)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    scored = quality.score(docs, quality.fit(docs, labels)).where("doc_id >= 200").collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored)


def test_a_question_mark_is_no_letter():
    assert (quality.passages("??") != quality.passages("aa")).any()
    assert (quality.passages("中")[0, :quality.FEATURES - quality.WORD_GROUPS]
            == quality.passages("a")[0, :quality.FEATURES - quality.WORD_GROUPS]).all()
