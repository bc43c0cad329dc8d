"""Spelling variants: words one edit apart, and the common form each rare one stands for.

The sorted vocabulary is scanned with an edit matrix of which only the three
diagonals that one edit can reach are kept. A row of the matrix belongs to a
prefix: words that share it, as neighbours in the list do up to their longest
common prefix, share its row. A range of words is left out as soon as its shared
prefix is more than one edit away.

Two words one edit apart agree on their first half or on their last. So the list
is read twice, forwards and with every word reversed, and only words that share
a half meet. That cuts the list into ranges that Spark spreads over its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of one range that are compared at a time; larger ranges go by pairs of blocks.
BLOCK_WORDS = 2048
_FAR = 2


def count_words(df: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``df``, for words that are long and frequent enough.

    A word is a maximal run of the letters A-Z and those from U+00C0 to U+00FF; only
    A-Z are lower-cased. Null and empty texts hold no words.
    """
    letters = rf"[A-Za-zÀ-ÿ]{{{min_length},}}"
    found = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(letters), F.lit(0))
    return (
        df.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _shared(a: str, b: str) -> int:
    """The length of the longest common prefix."""
    length = 0
    for x, y in zip(a, b):
        if x != y:
            break
        length += 1
    return length


class _SortedWords:
    """A stretch of the sorted list: its letters, lengths and where neighbours part."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        parts = np.fromiter(map(_shared, words, words[1:]), np.int64, max(len(words) - 1, 0))
        order = np.argsort(parts, kind="stable")
        self._order, self._parts = order + 1, parts[order]

    def letter(self, word: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """The letter at position ``at`` of each ``word``; 0 outside of it."""
        inside = (at >= 0) & (at < self.lengths[word])
        return np.where(inside, self.letters[np.where(inside, self.starts[word] + at, 0)], 0)

    def parting(self, depth: int) -> np.ndarray:
        """The positions of words whose common prefix with the one before has exactly ``depth`` letters."""
        low, high = np.searchsorted(self._parts, [depth, depth + 1])
        return self._order[low:high]


def _one_edit_apart(asked: _SortedWords, listed: _SortedWords, query, first, last, depth):
    """Pairs (query, word) one edit apart, between queries and ranges of the list.

    ``query[i]`` is compared with the words ``first[i]`` to ``last[i] - 1``, all of which
    share its first ``depth`` letters (the same for all).
    """
    found_query, found_word = [], []
    # Edits between the prefix and the query's first depth - 1, depth and depth + 1 letters.
    row = np.tile(np.array([1, 0, 1], np.int8), (len(query), 1))
    row[asked.lengths[query] <= depth, 2] = _FAR
    while len(query):
        # A word that ends here stands first in its range.
        ends = listed.lengths[first] == depth
        over = asked.lengths[query] - depth + 1
        near = ends & (over >= 0) & (over <= 2)
        hit = np.flatnonzero(near)
        hit = hit[row[hit, over[hit]] == 1]
        found_query.append(query[hit])
        found_word.append(first[hit])
        # The rest of each range falls apart by its next letter.
        cuts = listed.parting(depth)
        low, high = np.searchsorted(cuts, first, "right"), np.searchsorted(cuts, last, "left")
        pieces = high - low + 1
        owner = np.repeat(np.arange(len(query)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = low[owner] + place
        padded = np.r_[cuts, 0]
        begin = np.where(place == 0, first[owner], padded[at - 1])
        end = np.where(place == pieces[owner] - 1, last[owner], padded[np.minimum(at, len(cuts))])
        going = ~(ends[owner] & (place == 0))
        owner, begin, end = owner[going], begin[going], end[going]
        letter, query, old = listed.letter(begin, depth), query[owner], row[owner]
        size = asked.lengths[query]
        new = np.empty_like(old)
        new[:, 0] = np.minimum(old[:, 0] + (asked.letter(query, depth - 1) != letter), old[:, 1] + 1)
        new[:, 1] = np.minimum(old[:, 1] + (asked.letter(query, depth) != letter), np.minimum(old[:, 2], new[:, 0]) + 1)
        new[:, 2] = np.minimum(old[:, 2] + (asked.letter(query, depth + 1) != letter), new[:, 1] + 1)
        for column in range(3):
            new[size < depth + column, column] = _FAR
        np.minimum(new, _FAR, out=new)
        alive = new.min(axis=1) < _FAR
        query, first, last, row = query[alive], begin[alive], end[alive], new[alive]
        depth += 1
    if not found_query:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_query), np.concatenate(found_word)


def _pairs(asked, listed, asked_n, listed_n, query, first, last, half: int, backward: bool) -> list[tuple]:
    """Rows (word, near, near_n) that this half is the one to report."""
    rows = []
    for q, w in zip(*(x.tolist() for x in _one_edit_apart(asked, listed, query, first, last, half))):
        a, b = asked.words[q], listed.words[w]
        if min(len(a), len(b)) // 2 != half:
            continue
        if backward:
            a, b = a[::-1], b[::-1]
            if a[:half] == b[:half]:
                continue
        rows.append((a, b, int(listed_n[w])))
    return rows


_FOUND = ("word string, near string, near_n bigint, backward boolean, half int, shared string, "
          "block string, words array<string>, counts array<bigint>")
_TYPES = [pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.int32(), pa.string(),
          pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
_NAMES = [part.split()[0] for part in _FOUND.split(", ")]


def _within_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares words of each range that lies whole in a batch; hands on the others in blocks."""
    for batch in batches:
        size = batch.num_rows
        if not size:
            continue
        words, counts = batch["spelled"].to_pylist(), batch["n"].to_numpy(zero_copy_only=False)
        halves, backward = batch["half"].to_pylist(), batch["backward"].to_pylist()
        keys = [(b, h, w[:h]) for b, h, w in zip(backward, halves, words)]
        cuts = [0, *(i for i in range(1, size) if keys[i] != keys[i - 1]), size]
        rows, whole = [], {}
        for start, end in zip(cuts, cuts[1:]):
            open_ended = start == 0 or end == size
            if not open_ended and end - start <= BLOCK_WORDS:
                if end - start > 1:
                    whole.setdefault(keys[start][:2], []).append((start, end))
                continue
            for at in range(start, end, BLOCK_WORDS):
                part = slice(at, min(end, at + BLOCK_WORDS))
                rows.append((None, None, None, *keys[start], words[at], words[part], counts[part].tolist()))
        for (reverse, half), ranges in whole.items():
            low, high = ranges[0][0], ranges[-1][1]
            listed = _SortedWords(words[low:high])
            first, last = np.array(ranges).T - low
            sizes = last - first
            query = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found = _pairs(listed, listed, counts[low:high], counts[low:high], query,
                           np.repeat(first, sizes), np.repeat(last, sizes), half, reverse)
            rows += [(*row, None, None, None, None, None, None) for row in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * len(_NAMES), _TYPES)],
            names=_NAMES,
        )


def _between_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            pair = {name: batch[name][i].as_py() for name in batch.schema.names}
            asked, listed = _SortedWords(pair["asked"]), _SortedWords(pair["listed"])
            query = np.arange(len(asked.words))
            rows = _pairs(asked, listed, None, pair["counts"], query, np.zeros_like(query),
                          np.full_like(query, len(listed.words)), pair["half"], pair["backward"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 3, _TYPES)],
                names=_NAMES[:3],
            )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``words`` that are one edit apart.

    ``words`` holds distinct, non-null ``word`` and its count ``n``. An edit inserts, deletes or
    replaces one code point. Each pair is returned in both directions.
    """
    length = F.length("word")
    halves = F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int")))
    filed = (
        words.select("word", "n", F.explode(halves).alias("half"))
        .select("n", "half", F.explode(F.array(
            F.struct(F.lit(False).alias("backward"), F.col("word").alias("spelled")),
            F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("spelled")),
        )).alias("way"))
        .select("way.backward", "half", "way.spelled", "n")
    )
    order = ["backward", "half", "spelled"]
    met = cut_lineage(
        filed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_within_ranges, _FOUND), "spelling"
    )
    # Ranges that are large, or that a batch cut: every block asks for its words in every block.
    blocks = met.where("block is not null")
    same = F.expr("x.backward = y.backward and x.half = y.half and x.shared = y.shared")
    pairs = blocks.alias("x").join(blocks.alias("y"), same).select(
        "x.backward", "x.half", F.col("x.words").alias("asked"), F.col("y.words").alias("listed"), "y.counts"
    )
    found = pairs.mapInArrow(_between_blocks, "word string, near string, near_n bigint")
    return met.where("word is not null").select("word", "near", "near_n").union(found)


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms reached from it, for every row (word, form)."""
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        # Each round doubles the forms followed, so a few are enough.
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(
            steps.join(ahead, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ), "spelling",
        )
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word's near words and the form it is a variant of.

    ``words`` is a table as :func:`count_words` gives it. Returns ``word``, ``n``, ``n_near`` (how
    many words are one edit apart), ``form``, ``form_n`` and ``root``. The form is the near word that
    occurs most often (of equally frequent ones the first in code-point order), if it occurs at least
    ``times`` times as often as the word; else it is null. The root is the last form reached from the
    word, or the word itself. An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that forms lead to ever more frequent words")
    words = cut_lineage(words.select("word", "n"), "spelling")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    fits = -F.col("best.less") >= times * F.col("n")
    judged = cut_lineage(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"),
        ), "spelling",
    )
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
