"""Access-log, goods, gateway and city jobs against their DuckDB statements."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from rivulet.plans import city, goods
from tests.oracle import assert_same


def _as_number(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def test_city_load_keeps_good_fields_and_nulls_bad_documents(spark, sf001):
    loaded = city.city_json_load(spark, sf001, preview_rows=0)
    rejects = {r.doc_id for r in city.city_docs_rejects(spark, sf001).collect()}
    rows = loaded.collect()
    assert len(rows) == len({r.doc_id for r in rows})
    for r in rows:
        if r.doc_id in rejects:
            assert (r.id, r.cityId, r.cityName, r.address) == (None, None, None, None)
    assert any(r.id is not None for r in rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_city_load_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same(city.city_json_load(spark, data_dir, preview_rows=0), data_dir, city.CITY_JSON_LOAD_SQL)
