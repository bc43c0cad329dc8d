"""An inventory of the fields in JSON documents of any shape."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", type(None): "null"}
# Fields a task counts before it hands them on; documents may use data as keys.
HELD_FIELDS = 100_000


def _no_number(text: str):
    raise ValueError(text)


def fields_of(text: str | None) -> Counter:
    """How often each (path, type) occurs in a document; nothing if it is not valid JSON."""
    try:
        # Only the type of a number counts.
        document = json.loads(text or "", parse_int=len, parse_float=len, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return Counter()
    found, open_values = Counter(), [("$", document)]
    while open_values:
        path, value = open_values.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_values += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", element) for element in value]
    return found


def _count(held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(documents: Counter, values: Counter) -> pa.RecordBatch:
        keys = list(values)
        columns = [*zip(*keys)] or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.string()) for c in columns),
             pa.array([documents[k] for k in keys], pa.int64()), pa.array([values[k] for k in keys], pa.int64())],
            names=["group", "path", "type", "documents", "occurrences"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, values = Counter(), Counter()
        for batch in batches:
            for i in range(batch.num_rows):
                group = batch["group"][i].as_py()
                for (path, kind), times in fields_of(batch["text"][i].as_py()).items():
                    documents[group, path, kind] += 1
                    values[group, path, kind] += times
                if len(values) >= held:
                    yield rows(documents, values)
                    documents.clear(), values.clear()
        yield rows(documents, values)

    return run


def field_inventory(df: DataFrame, group_col: str, text_col: str, held: int = HELD_FIELDS) -> DataFrame:
    """``group_col, path, type, documents, occurrences`` of every value in the JSON documents of ``text_col``.

    The document itself has the path ``$``, a member that of its object, a point and its key, and an
    element that of its array and ``[]``. ``documents`` counts the rows with such a value,
    ``occurrences`` the values. Of a key repeated in one object the last value counts. Texts that are
    null or not valid JSON, or nested too deeply to be read, are left out.

    Nesting of unknown depth is beyond Spark's own functions, so documents are walked in Python; each task
    adds up its documents first, and only the different fields are shuffled.
    """
    found = df.select(F.col(group_col).alias("group"), F.col(text_col).alias("text")).mapInArrow(
        _count(held), "group string, path string, type string, documents bigint, occurrences bigint")
    return found.groupBy(F.col("group").alias(group_col), "path", "type").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
