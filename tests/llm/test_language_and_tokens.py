from __future__ import annotations

import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from rivulet.llm import language, tokens
from tests.llm.helpers import SCHEMA, documents

NORTH = "the with under river stone bright house over morning and winter".split()
SOUTH = "della sotto fiume pietra chiaro casa sopra mattina e inverno quando".split()


def _text(words, rng, n=60):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


def _labelled(spark):
    # Texts made up of random words of two small vocabularies.
    rng = random.Random(1)
    rows = [(i, _text(w, rng), lang, "", 0) for i, (lang, w) in enumerate([("n", NORTH), ("s", SOUTH)] * 30)]
    return spark.createDataFrame(rows + [(90, None, "n", "", 0), (91, "stone", None, "", 0)], SCHEMA)


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    texts = [_text(NORTH, rng), _text(SOUTH, rng).upper(), _text(SOUTH, rng, 40_000), None, "", "12 !? \n", "x"]
    found = language.identify(documents(spark, texts).withColumn("lang_pred", F.lit("old")),
                              language.fit(_labelled(spark)))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.columns.count("lang_pred") == 1
    assert [rows[i]["lang_pred"] for i in range(3)] == ["n", "s", "s"]
    assert all(rows[i]["lang_accepted"] and 0.5 < rows[i]["lang_score"] <= 1 for i in range(3))
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["lang_score"] == 0 for i in (3, 4, 5))
    assert not rows[6]["lang_accepted"] and rows[6]["lang_pred"] in ("n", "s")


def test_rare_languages_and_labels_without_letters_leave_the_others_whole(spark):
    # Texts made up of random syllables: three vocabularies, the rare one seen in one short text.
    rng = random.Random(5)
    vocabularies = {lang: ["".join(rng.choices(parts, k=3)) for _ in range(n)] for lang, parts, n in (
        ("a", "ka lo mi ren tu sol".split(), 150), ("b", "ze vor pli gna hu dask".split(), 150),
        ("rare", "oxy fej wub qir nys cav".split(), 12))}
    rows = [(_text(vocabularies[lang], rng), lang) for lang in "ab" * 60]
    rows += [(" ".join(vocabularies["rare"]), "rare"), ("12 + 30 = 42", "signs")]
    labelled = spark.createDataFrame([(i, t, lang, "", 0) for i, (t, lang) in enumerate(rows)], SCHEMA)
    dictionaries = language.fit(labelled)
    assert set(dictionaries) == {"a", "b", "rare"}
    wanted = ["a", "b"] * 40 + ["rare"] * 20
    texts = [_text(vocabularies[lang], rng, 8) for lang in wanted]
    found = language.identify(documents(spark, [*texts, "x"]), dictionaries).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:-1]] == wanted
    assert all(r["lang_accepted"] for r in found[:-1]) and not found[-1]["lang_accepted"]


def test_language_without_labels_or_texts(spark):
    none = documents(spark, [])
    assert language.fit(none) == {}
    assert language.identify(none, {}).count() == 0
    assert language.identify(documents(spark, ["stone"]), {}).first()["lang_pred"] == "und"


def test_tokens_equal_the_reference_encoder_and_decode_back(spark):
    pieces = tokens.load_ranks(spark, tokens.default_vocabulary())
    reference = tiktoken.Encoding("same", pat_str=tokens.SPLIT, special_tokens={},
                                  mergeable_ranks={p: i for i, p in enumerate(pieces)})
    rng = random.Random(3)
    letters = "abc 'll  \n\t\x1c\x85019éß漢字🙂\u2581<|endoftext|>.,"
    texts = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(200)]
    texts += ["", "same", "same", "ab" * 50_000, " " * 5000]
    docs = documents(spark, [*texts, None])
    coded = docs.select("doc_id", tokens.encode(F.col("text"), pieces).alias("ids"))
    rows = coded.select("*", tokens.decode(F.col("ids"), pieces).alias("back")).orderBy("doc_id").collect()
    for text, row in zip([*texts, ""], rows, strict=True):
        assert bytes(row["ids"]) == np.array(reference.encode_ordinary(text), "<u4").tobytes()
        assert bytes(row["back"]).decode() == text
