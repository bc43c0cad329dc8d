"""Small tables of documents with the rows that operators must not trip over."""

from __future__ import annotations

from itertools import combinations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def documents(spark, texts, first_id=0):
    """A documents table of ``texts``, numbered from ``first_id``."""
    rows = [(first_id + i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def groups(nodes, linked):
    """The smallest node reachable from each of ``nodes`` over pairs for which ``linked`` holds."""
    lowest = {n: n for n in nodes}

    def root(n):
        while lowest[n] != n:
            n = lowest[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            x, y = sorted((root(a), root(b)))
            lowest[y] = x
    return {n: root(n) for n in nodes}
