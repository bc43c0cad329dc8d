"""Benchmark items in training text, by a BM25 index of the items and block-max WAND.

The index holds the test items; every passage of the training text is a query.
Its terms are pairs of adjacent words, so that common words alone lift nothing.
Impacts are BM25 weights divided by the item's own total: a score is the share
of an item's weight that a passage holds, and one threshold suits all items.
What scores above it counts only if the words of the item's question and of its
answer are found in the passage too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage
from rivulet.llm.common import per_text

# BM25's saturation of repeated terms and its normalisation by length.
K1, B = 1.2, 0.75
# Consecutive postings that share one upper bound.
BLOCK = 64
OVERLAP_WORDS = 5
_WORDS = re.compile(r"\w+").findall
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's last sentence as its answer, those before it as its question.

    An item of one sentence is all question.
    """
    sentences = [s for s in _SENTENCE_END.split(text.strip()) if _WORDS(s)]
    question = " ".join(sentences[:-1] or sentences)
    answer = sentences[-1] if len(sentences) > 1 else ""
    return _WORDS(question.lower()), _WORDS(answer.lower())


def _runs(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def overlap(part: list[str], passage: list[str]) -> float:
    """The share of the word runs of ``part`` that ``passage`` holds; 1 if there are none."""
    width = min(OVERLAP_WORDS, len(part))
    runs = _runs(part, width) if width else set()
    return len(runs & _runs(passage, width)) / len(runs) if runs else 1.0


def follows(part: list[str], other: list[str], passage: list[str]) -> float:
    """The share of the words of ``part`` that stand in order right after ``other`` in ``passage``."""
    width = min(OVERLAP_WORDS, len(other))
    ends = {tuple(other[i:i + width]): i + width for i in range(len(other) - width + 1)}
    found = [(ends.get(tuple(passage[i:i + width]), 0), i + width) for i in range(len(passage) - width + 1)]
    reached = max((end for end, _ in found), default=0)
    best = 0
    for start in (at for end, at in found if reached and end == reached):
        # The end of ``other`` may be changed, and words may be added to ``part``.
        near = passage[start:start + len(other) - reached + len(part) + len(part) // 4 + 1]
        common = [0] * (len(near) + 1)
        for word in part:
            before = 0
            for k, there in enumerate(near, 1):
                before, common[k] = common[k], before + 1 if there == word else max(common[k], common[k - 1])
        best = max(best, common[-1])
    return best / len(part)


def overlaps(question: list[str], answer: list[str], passage: list[str]) -> tuple[float, float]:
    """The shares of an item's two parts that ``passage`` holds.

    The longer part is compared by word runs. In the shorter one a single changed
    word can break all runs, so its words may also stand in order beside the other.
    """
    shares = overlap(question, passage), overlap(answer, passage)
    if not answer or min(shares) == 1:
        return shares
    if len(answer) <= len(question):
        return shares[0], max(shares[1], follows(answer, question, passage))
    return max(shares[0], follows(question[::-1], answer[::-1], passage[::-1])), shares[1]


def item_terms(text: str) -> list[str]:
    """The distinct terms of an item: its pairs of adjacent words, or its only word."""
    question, answer = question_and_answer(text)
    words = question + answer
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])} if len(words) > 1 else {f" {w}" for w in words})


class Spread(NamedTuple):
    """How terms are spread over all items: the items' number, their mean number of terms, and each term's items."""

    items: int
    mean_terms: float
    items_with: dict[str, int]


class ItemIndex:
    """An inverted index of test items with block maxima.

    ``spread`` describes the whole set that ``items`` are a part of; by default they are all.
    """

    def __init__(self, items: list[tuple[object, str]], spread: Spread | None = None):
        parts = [(item, *question_and_answer(text)) for item, text in items]
        parts = [(item, q, a) for item, q, a in parts if q]
        if spread is None:
            terms = [item_terms(text) for _, text in items]
            with_words = sum(map(bool, terms))
            spread = Spread(with_words, sum(map(len, terms)) / max(1, with_words), Counter(t for each in terms for t in each))
        self.items = [item for item, _, _ in parts]
        self.parts = [(q, a) for _, q, a in parts]
        self.passage_words = 2 * max((len(q) + len(a) for q, a in self.parts), default=1)
        words = dict.fromkeys(w for q, a in self.parts for w in q + a)
        self.word_ids = {w: i + 1 for i, w in enumerate(words)}
        self.base = len(self.word_ids) + 1
        found = [Counter(self.terms(q + a)[1].tolist()) for q, a in self.parts]
        names = ["", *words]

        def rarity(term: int) -> float:
            holding = spread.items_with[f"{names[term // self.base]} {names[term % self.base]}"]
            return math.log(1 + (spread.items - holding + 0.5) / (holding + 0.5))

        lists: dict[int, list[tuple[int, float]]] = {}
        for number, counts in enumerate(found):
            size = K1 * (1 - B + B * sum(counts.values()) / max(1.0, spread.mean_terms))
            weights = {t: rarity(t) * n * (K1 + 1) / (n + size) for t, n in counts.items()}
            total = sum(weights.values())
            for t, weight in weights.items():
                lists.setdefault(t, []).append((number, weight / total))
        self.postings = {}
        for t, entries in lists.items():
            numbers, impacts = map(np.array, zip(*entries))
            starts = range(0, len(numbers), BLOCK)
            self.postings[t] = (
                numbers, impacts, [int(numbers[min(s + BLOCK, len(numbers)) - 1]) for s in starts],
                [float(impacts[s:s + BLOCK].max()) for s in starts],
            )
        self.terms_sorted = np.array(sorted(self.postings), np.int64)
        self.bounds = np.array([max(self.postings[t][3]) for t in self.terms_sorted.tolist()])

    def terms(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and term numbers of the adjacent word pairs that items may hold.

        A single word is a term of its own.
        """
        ids = np.fromiter((self.word_ids.get(w, 0) for w in words), np.int64, len(words))
        if len(ids) == 1:
            ids = np.r_[0, ids]
            at = np.flatnonzero(ids[1:])
        else:
            at = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
        return at, ids[at] * self.base + ids[at + 1]

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Items whose score for the distinct ``terms`` is at least ``threshold``: block-max WAND.

        Lists are kept in the order of their current items. The first list at
        which the summed maxima reach the threshold gives the next item that can
        qualify; it is scored only if the maxima of the blocks it lies in still do.
        """
        found = []
        # Per list: next posting, postings, impacts, block ends, block maxima, list maximum.
        open_lists = [[0, *self.postings[t], max(self.postings[t][3])] for t in terms]
        slack = threshold - 1e-9
        while open_lists:
            open_lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, -1
            for place, entry in enumerate(open_lists):
                bound += entry[5]
                if bound >= slack:
                    pivot = place
                    break
            if pivot < 0:
                break
            item = int(open_lists[pivot][1][open_lists[pivot][0]])
            sharing = [x for x in open_lists if x[1][x[0]] <= item]
            if sum(x[4][self._block(x, item)] for x in sharing if x[3][-1] >= item) >= slack:
                score = 0.0
                for x in sharing:
                    at = int(np.searchsorted(x[1], item))
                    if at < len(x[1]) and x[1][at] == item:
                        score += float(x[2][at])
                if score >= slack:
                    found.append((item, score))
            for x in sharing:
                x[0] = int(np.searchsorted(x[1], item + 1))
            open_lists = [x for x in open_lists if x[0] < len(x[1])]
        return found

    @staticmethod
    def _block(entry: list, item: int) -> int:
        return int(np.searchsorted(entry[3], item))

    def matches(self, text: str | None, threshold: float, min_overlap: float) -> list[dict]:
        """The items that passages of ``text`` hold, each with its best score and overlaps."""
        words = _WORDS((text or "").lower())
        if not words or not self.items:
            return []
        at, terms = self.terms(words)
        place = np.searchsorted(self.terms_sorted, terms)
        place[place == len(self.terms_sorted)] = 0
        known = self.terms_sorted[place] == terms
        at, terms, place = at[known], terms[known], place[known]
        if not len(at):
            return []
        # Passages overlap by half, so that an item lies whole in one of them.
        # Summed maxima of a passage's terms bound every item's score in it.
        half = self.passage_words // 2
        sums = np.bincount(at // half, self.bounds[place], minlength=len(words) // half + 2)
        best: dict[int, dict] = {}
        for k in np.flatnonzero(sums[:-1] + sums[1:] >= threshold - 1e-9).tolist():
            inside = (at >= k * half) & (at < (k + 2) * half)
            passage = None
            for number, score in self.search(np.unique(terms[inside]).tolist(), threshold):
                passage = passage or words[k * half:(k + 2) * half]
                question, answer = self.parts[number]
                shares = overlaps(question, answer, passage)
                if min(shares) >= min_overlap and score > best.get(number, {"score": 0})["score"]:
                    best[number] = {"item": self.items[number], "score": score,
                                    "question_overlap": shares[0], "answer_overlap": shares[1]}
        return list(best.values())


def _shards(items: DataFrame, id_col: str, text_col: str, shard_chars: int) -> Iterator[tuple[list[tuple], Spread]]:
    """The items in groups of about ``shard_chars`` characters, one fetched at a time.

    Each comes with the spread of its terms over the items of all groups, so that an item
    is indexed alike whichever group it is in.
    """
    listed = cut_lineage(
        items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
        .withColumn("terms", per_text(lambda: item_terms, "array<string>")(F.col("text"))).where(F.size("terms") > 0),
        "benchmark",
    )
    number, mean_terms, chars = listed.agg(F.count("*"), F.avg(F.size("terms")), F.sum(F.length("text"))).first()
    each = listed.select(F.explode("terms").alias("term"))
    items_with = cut_lineage(each.groupBy("term").agg(F.count("*").alias("items")), "benchmark")
    count = (chars or 0) // shard_chars + 1
    for k in range(count):
        shard = listed.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k)
        terms = shard.select(F.explode("terms").alias("term")).distinct()
        known = {r["term"]: r["items"] for r in items_with.join(terms, "term", "left_semi").collect()}
        yield ([(r["id"], r["text"]) for r in shard.select("id", "text").collect()],
               Spread(number, mean_terms or 0.0, known))


def benchmark_matches(
    df: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.6,
    min_overlap: float = 0.8,
    shard_chars: int = 20_000_000,
) -> DataFrame:
    """One row per document and test item that the document holds.

    Columns: ``id_col``, ``item_id_col``, ``score`` and the two overlaps (0 to
    1). Case and punctuation are not compared. Items are indexed in shards of
    ``shard_chars`` characters, each searched by every passage, so an index
    always fits a task; an item's score does not depend on its shard. Null and empty texts and items match nothing.
    """
    item_type = dict(items.dtypes)[item_id_col]
    found_type = (
        f"array<struct<item:{item_type},score:double,question_overlap:double,answer_overlap:double>>"
    )
    texts, found = df.select(id_col, text_col), None
    for listed, spread in _shards(items, item_id_col, item_text_col, shard_chars):

        def prepare(listed=listed, spread=spread):
            index = ItemIndex(listed, spread)
            return lambda text: index.matches(text, threshold, min_overlap)

        matches = texts.select(F.col(id_col), F.explode(per_text(prepare, found_type)(F.col(text_col))).alias("_match"))
        # Written before the next shard is fetched, so that the driver holds one at a time.
        part = cut_lineage(matches, "benchmark")
        found = part if found is None else found.union(part)
    return found.select(
        id_col, F.col("_match.item").alias(item_id_col), "_match.score",
        "_match.question_overlap", "_match.answer_overlap",
    )


def drop_contaminated(df: DataFrame, items: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``df`` that hold no item, with the settings of :func:`benchmark_matches`."""
    found = benchmark_matches(df, items, id_col, **settings).select(id_col).distinct()
    return df.join(found, id_col, "left_anti").select(df.columns)
