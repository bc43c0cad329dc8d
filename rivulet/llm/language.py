"""Language identification by compression.

Text compresses best with a dictionary of its own language. One zstandard
raw-content dictionary is made per language from the words most of its labelled
texts use; a text is cut into passages, every passage is compressed with every
dictionary, and the language with the smallest total wins. A text whose two
smallest totals are nearly equal is not accepted. Only letters are compressed,
in lower case, so that symbols and headings in capitals do not blur the totals.

A language with few labelled texts has a short dictionary. What longer ones save
on any text, by their length alone, is measured and added to their totals.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import class_sample, per_text

UNKNOWN = "und"
# Compressed apart, so that a long text is judged on all of its passages
# rather than on the first one the dictionary helps with.
PASSAGE_BYTES = 2048
# Matches of four bytes already count: short word parts tell languages apart.
SETTINGS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY, min_match=4, search_log=2, target_length=32,
    window_log=17, chain_log=16, hash_log=16, write_content_size=False,
)
# Put before each passage: a run that always compresses, so that zstandard does not
# store a short text as it is, and the dictionary's matches show in its size.
LEAD = b"~" * 64
# Passages, over all languages, on which the dictionaries' lengths are compared.
COMPARED = 200
_NO_LETTERS = regex.compile(r"\P{L}+")


class Dictionary(NamedTuple):
    """The words of one language, and the bytes its length saves per byte of a foreign text."""

    content: bytes
    advantage: float = 0.0


def _letters(text: str) -> str:
    return _NO_LETTERS.sub(" ", text.lower())


def _coder(content: bytes = b"") -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(compression_params=SETTINGS)
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=SETTINGS)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=SETTINGS)


def _total(coder: zstandard.ZstdCompressor, passages: list[bytes]) -> int:
    return sum(len(coder.compress(p)) for p in passages)


def _content(ranked: str) -> bytes:
    return " ".join(reversed(ranked.split())).encode()


def fit(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 300,
    max_chars: int = 10_000,
    dictionary_bytes: int = 30_000,
) -> dict[str, Dictionary]:
    """One dictionary per language of ``labelled``, from a bounded sample of its texts.

    The words that most texts of the sample hold stand at the end, where a
    match costs least. Texts with a null language are not used, nor are languages
    whose texts hold no letters; a table without any other gives no dictionaries,
    and then every text is ``und``.
    """
    words: dict[str, Counter] = {}
    passages: dict[str, list[bytes]] = {}
    for row in class_sample(labelled, id_col, lang_col, text_col, texts_per_language, max_chars):
        text = _letters(row["text"])
        if not text.isspace():
            words.setdefault(row["label"], Counter()).update(set(text.split()))
            passages.setdefault(row["label"], []).append(LEAD + text.encode()[:PASSAGE_BYTES])
    ranked = {}
    for lang, counts in words.items():
        ranked[lang] = " ".join(sorted(counts, key=lambda word: (-counts[word], word)))[:dictionary_bytes]
    shortest = min(map(len, ranked.values()), default=0)
    each = math.ceil(COMPARED / max(1, len(ranked)))
    dictionaries = {}
    for lang, content in ranked.items():
        advantage = 0.0
        if len(content) > shortest:
            foreign = [p for other in passages if other != lang for p in passages[other][:each]]
            saved = _total(_coder(_content(content[:shortest])), foreign) - _total(_coder(_content(content)), foreign)
            advantage = max(0.0, saved / sum(len(p) - len(LEAD) for p in foreign))
        dictionaries[lang] = Dictionary(_content(content), advantage)
    return dictionaries


def _classifier(dictionaries: dict[str, Dictionary]):
    """A function of one text giving (language, score, margin)."""
    coders = [(lang, _coder(content), advantage) for lang, (content, advantage) in sorted(dictionaries.items())]
    plain = _coder() if any(advantage for _, _, advantage in coders) else None

    def classify(text: str | None):
        raw = _letters(f" {text or ''} ").encode()
        if not coders or raw.isspace():
            return UNKNOWN, 0.0, 0.0
        passages = [LEAD + raw[i:i + PASSAGE_BYTES] for i in range(0, len(raw), PASSAGE_BYTES)]
        sizes = [(_total(coder, passages), lang) for lang, coder, _ in coders]
        if plain:
            # A dictionary that saved less than its length does by itself has saved nothing.
            most = _total(plain, passages)
            sizes = [(max(size, min(most, size + advantage * len(raw))), lang)
                     for (size, lang), (_, _, advantage) in zip(sizes, coders)]
        sizes.sort()
        best = sizes[0][0]
        score = 1.0 / sum(math.exp(max(-60.0, (best - size) / 4.0)) for size, _ in sizes)
        margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
        return sizes[0][1], score, margin

    return classify


def identify(
    df: DataFrame, dictionaries: dict[str, Dictionary], text_col: str = "text", min_margin: float = 0.002
) -> DataFrame:
    """``df`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    Of languages that compress a text equally well, the first in the alphabet is
    given. ``lang_accepted`` is false where the runner-up's total is within
    ``min_margin`` of the winner's, as a share of it. A text that is null or
    has no letter is ``und`` with score 0 and not accepted. Columns of ``df``
    with these three names are replaced.
    """
    found = per_text(lambda: _classifier(dictionaries), "lang string, score double, margin double")
    judged = df.withColumn("_language", found(F.col(text_col)))
    return judged.withColumns({
        "lang_pred": F.col("_language.lang"),
        "lang_score": F.col("_language.score"),
        "lang_accepted": (F.col("_language.lang") != UNKNOWN)
        & (F.col("_language.margin") >= min_margin),
    }).drop("_language")
