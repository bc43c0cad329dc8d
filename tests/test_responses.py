"""Payment histories and the field inventory of gateway responses."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from rivulet.operators.json_fields import field_inventory


def test_inventory_counts_values_and_documents(spark):
    texts = ['{"a": [1, 2.5, "x", {"b.c": null}], "": true}', '{"a": {}}', "[[], []]", "7", "{", "", None, "NaN",
             "[" * 100_000, "1" * 5000]
    df = spark.createDataFrame([("k", t) for t in texts], "k string, t string")
    expected = {
        ("$", "object"): (2, 2), ("$", "array"): (1, 1), ("$", "number"): (2, 2), ("$.a", "array"): (1, 1),
        ("$.a", "object"): (1, 1), ("$.a[]", "number"): (1, 2), ("$.a[]", "string"): (1, 1), ("$.a[]", "object"): (1, 1),
        ("$.a[].b.c", "null"): (1, 1), ("$.", "boolean"): (1, 1), ("$[]", "array"): (1, 2)}
    for held in (1, 1000):
        found = field_inventory(df, "k", "t", held).collect()
        assert {(r.path, r.type): (r.documents, r.occurrences) for r in found} == expected
    assert field_inventory(df.limit(0), "k", "t").count() == 0
