"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Terms are beginnings of words that labelled toxic texts use far more often than
others. Texts are folded before matching: lower case, look-alike letters of
other scripts and digits written for letters become the plain letter, and all
else becomes a space. The summed weights of a text's matches, per word, give
its score. Phrases in which a term is harmless take its weight back.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import labelled_sample, per_text

# Characters that are read as another letter: digits and signs, then Cyrillic and Greek.
LOOK_ALIKES = dict(zip("0134578@$" "авеікмнорстухѕј" "αβεικνορτυχ", "oieastbas" "abeikmhopctyxsj" "abeikvoptux"))
# Harmless phrases that hold a word often used as an insult.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown",
    "idiot proof", "pond scum", "soap scum", "sore loser",
)
# Terms are beginnings of words, of these lengths; shorter words count whole.
PREFIX_CHARS = range(4, 11)
# Texts with fewer words count as this long, so that one chance match does not decide.
SHORT_WORDS = 20
# A word that one text repeats counts this often at most when the lexicon is made.
REPEATS = 5


class _Folding(dict):
    """Character to folded character, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char) or (char if char.isalpha() else " ")
        return self[code]


def fold(text: str, table: _Folding | None = None) -> str:
    return f" {text.lower().translate(_Folding() if table is None else table)} "


@dataclass(frozen=True)
class Lexicon:
    """Term weights, harmless phrases, and the line that turns a weight per word into odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 2.0


def _matcher(lexicon: Lexicon):
    """A function of one text giving its weight per thousand words."""
    table, automaton = _Folding(), ahocorasick.Automaton()
    entries = {f" {term}": weight for term, weight in lexicon.weights.items()}
    for phrase in lexicon.exceptions:
        folded = fold(phrase, table).rstrip()
        inside = sum(weight for term, weight in entries.items() if term in folded)
        if inside and folded not in entries:
            entries[folded] = -inside
    for term, weight in entries.items():
        automaton.add_word(term, weight)
    if entries:
        automaton.make_automaton()

    def density(text: str | None) -> float:
        folded = fold(text or "", table)
        if not entries:
            return 0.0
        total = sum(weight for _, weight in automaton.iter(folded))
        return 1000.0 * max(0.0, total) / max(SHORT_WORDS, len(folded.split()))

    return density


def _terms(texts: list[str], toxic: np.ndarray, min_texts: int, min_ratio: float) -> dict[str, float]:
    table = _Folding()
    uses, spread, words = (Counter(), Counter()), Counter(), [1.0, 1.0]
    for text, label in zip(texts, toxic):
        counts = Counter()
        folded = fold(text, table).split()
        for word, n in Counter(folded).items():
            if len(word) < PREFIX_CHARS.start:
                counts[f"{word} "] += n
            for size in PREFIX_CHARS:
                if size > len(word):
                    break
                counts[word[:size]] += n
        for prefix, n in counts.items():
            uses[label][prefix] += min(n, REPEATS)
        if label:
            spread.update(counts.keys())
        words[label] += len(folded)
    # How strongly a term speaks for toxic texts: its uses there, times its log ratio of rates.
    ratio = {
        term: math.log((uses[1][term] + 0.5) / words[1] * words[0] / (uses[0][term] + 0.5))
        for term, n in spread.items() if n >= min_texts
    }
    ranked = sorted((t for t in ratio if ratio[t] >= math.log(min_ratio)),
                    key=lambda t: (-uses[1][t] * ratio[t], -len(t), t))
    chosen: dict[str, float] = {}
    taken: set[str] = set()
    for term in ranked:
        beginnings = {term[:size] for size in PREFIX_CHARS if size <= len(term)}
        if term not in taken and not any(b in chosen for b in beginnings):
            chosen[term] = ratio[term]
            taken |= beginnings
    return chosen


def _fit_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, slightly regularised."""
    features = np.c_[np.ones(len(x)), x]
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weight * (p - y)) + [0, 0.1 * beta[1]]
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + np.diag([1e-6, 0.1])
        step = np.linalg.solve(curve, slope)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_class: int = 2000,
    max_chars: int = 20_000,
    min_texts: int = 8,
    min_ratio: float = 6.0,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """A lexicon from labelled texts (1 toxic, 0 not), at most about ``texts_per_class`` of each.

    A term must occur in ``min_texts`` toxic texts and be ``min_ratio`` times as
    frequent there. Without labels of both classes the lexicon is empty, and
    every text gets the same low score.
    """
    rows, weights = labelled_sample(docs, labels, id_col, label_col, text_col, texts_per_class, max_chars)
    toxic = np.array([r["label"] for r in rows], int)
    if len(set(toxic.tolist())) < 2:
        return Lexicon({}, exceptions)
    texts = [r["text"] for r in rows]
    lexicon = Lexicon(_terms(texts, toxic, min_texts, min_ratio), exceptions)
    x = np.log1p(list(map(_matcher(lexicon), texts)))
    intercept, slope = _fit_line(x, toxic, np.array(weights) / np.mean(weights))
    return Lexicon(lexicon.weights, exceptions, intercept, slope)


def score(df: DataFrame, lexicon: Lexicon, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with the probability (0 to 1) that a text is toxic in the column ``into``.

    Null and empty texts score as a text without matches. A column of that
    name is replaced.
    """

    def prepare():
        density = _matcher(lexicon)
        return lambda text: 1 / (1 + math.exp(
            -max(-30.0, min(30.0, lexicon.intercept + lexicon.slope * math.log1p(density(text))))
        ))

    return df.withColumn(into, per_text(prepare, "double")(F.col(text_col)))
