"""Readers: multi-line JSON with padded numbers, text lines, document
collections and the JDBC argument checks."""

from __future__ import annotations

import json

import pytest

from rivulet.plans.city import load_document_collection

# A made-up city document spread over six lines, with a zero-padded id.
CITY_DOC = '{\n  "id": 0001,\n  "cityId": 110,\n  "cityName": "北京",\n  "address": "东城区"\n}\n'


def test_document_collection_infers_a_schema(spark, tmp_path):
    docs = [
        {"c_custkey": 1, "c_name": "Customer#1", "c_nationkey": 3, "c_acctbal": 10.5, "c_mktsegment": "AUTO"},
        {"c_custkey": 2, "c_name": "Customer#2", "c_acctbal": -1.25, "c_mktsegment": "HOUSEHOLD"},
    ]
    (tmp_path / "docs.json").write_text("\n".join(json.dumps(d) for d in docs), encoding="utf-8")
    loaded = load_document_collection(spark, str(tmp_path / "docs.json"), preview_rows=0)
    assert loaded.dtypes == [("c_custkey", "bigint"), ("c_name", "string"), ("c_nationkey", "bigint"),
                             ("c_acctbal", "double"), ("c_mktsegment", "string")]
    assert sorted(tuple(r) for r in loaded.collect()) == [
        (1, "Customer#1", 3, 10.5, "AUTO"), (2, "Customer#2", None, -1.25, "HOUSEHOLD")]
