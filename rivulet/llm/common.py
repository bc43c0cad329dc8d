"""Helpers shared by the operators: text functions in batches and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

# Texts turned into Python strings, and results handed back, at a time: a batch of
# long documents is never held more than once.
SLICE_ROWS = 256


def per_text(prepare: Callable[[], Callable], returns: str) -> Callable[[Column], Column]:
    """A column function that maps each text (or binary) value through Python in Arrow batches.

    ``prepare`` runs once per task and returns the function of one value; a
    result is a tuple of the fields when ``returns`` is a struct. Other columns
    of the row never leave the JVM.
    """
    kind: DataType = _parse_datatype_string(returns)
    names = kind.names if isinstance(kind, StructType) else None

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow = to_arrow_type(kind)
        value_of = prepare()
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                values = map(value_of, batch.slice(start, SLICE_ROWS).to_pylist())
                yield pa.array([dict(zip(names, v, strict=True)) for v in values] if names else list(values), arrow)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=kind)


def _chosen(rows: DataFrame, per_class: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` different rows (id, label, ...) of each class, and the classes' sizes.

    A row is drawn by a hash of all its columns; rows without an id are left out.
    """
    rows = rows.where("label is not null and id is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    spot = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = F.lit(False)
    for label, size in sizes.items():
        chosen = chosen | ((F.col("label") == F.lit(label)) & (spot < F.lit(per_class / size)))
    # Repeated rows are drawn together, and count once.
    return rows.where(chosen).distinct(), sizes


def _fetched(rows: DataFrame, max_chars: int) -> list[Row]:
    texts = rows.where(F.length("text").between(1, max_chars))
    return sorted(texts.select("label", "text", F.xxhash64("id").alias("at")).collect(),
                  key=lambda r: (str(r["label"]), r["at"], r["text"]))


def class_sample(
    df: DataFrame, id_col: str, class_col: str, text_col: str, per_class: int, max_chars: int
) -> list[Row]:
    """About ``per_class`` rows ``(label, text)`` of each class, for fitting a model.

    Rows are chosen by a hash of their id, class and text, so the same table always
    gives the same sample and its size does not grow with the table. Rows whose id,
    class or text is null, empty texts and texts above ``max_chars`` characters are left out.
    """
    rows, _ = _chosen(df.select(
        F.col(id_col).alias("id"), F.col(class_col).alias("label"), F.col(text_col).alias("text")
    ), per_class)
    return _fetched(rows, max_chars)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, text_col: str,
    per_class: int, max_chars: int,
) -> tuple[list[Row], list[float]]:
    """As :func:`class_sample`, for 0/1 labels in a table of their own; near-copies are left out.

    Also gives each row's weight: how many labelled rows of its class it stands for.
    """
    picked, sizes = _chosen(
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), per_class
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The picked ids number about per_class a class, however many labels there are.
    rows = without_near_copies(_fetched(texts.join(F.broadcast(picked), "id"), max_chars))
    drawn = {label: sum(r["label"] == label for r in rows) for label in sizes}
    return rows, [sizes[r["label"]] / drawn[r["label"]] for r in rows]


def without_near_copies(rows: list[Row], width: int = 5, samples: int = 8) -> list[Row]:
    """``rows`` without those that share a sampled run of ``width`` words with an earlier one.

    Keeps one much-copied text from weighing on a model as many. The sampled
    runs are the ``samples`` with the smallest hashes.
    """
    seen: set[int] = set()
    kept = []
    for row in rows:
        words = row["text"].lower().split()
        runs = {xxhash.xxh64_intdigest(" ".join(words[i:i + width])) for i in range(max(1, len(words) - width + 1))}
        lowest = sorted(runs)[:samples]
        if seen.isdisjoint(lowest):
            kept.append(row)
        seen.update(lowest)
    return kept
