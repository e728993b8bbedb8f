"""Document normalisation against plain json parsing of every document line."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from furrow import jobs


def as_list(v):
    if v is None:
        return None
    return [v] if isinstance(v, str) else [str(x) for x in v]


def num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if kind is int:
        return int(v) if isinstance(v, int) or (isinstance(v, float) and v.is_integer()) else None
    return float(v) if isinstance(v, (int, float)) else None


def expected(doc):
    _id = doc.get("_id")
    limits = doc.get("limits")
    tariffs = doc.get("additional_tarriffs")
    return (
        _id["$oid"] if isinstance(_id, dict) else _id,
        doc.get("name"), as_list(doc.get("type")), as_list(doc.get("for")), doc.get("brand"), doc.get("color"),
        num(doc.get("price"), float), num(doc.get("monthly_price"), float),
        num(doc.get("warranty_years"), int), num(doc.get("term_years"), int), num(doc.get("cancel_penalty"), int),
        doc.get("available"), doc.get("sales_tax"),
        None if limits is None else {
            k: (v.get("units"), None if v.get("n") == "unlimited" else num(v.get("n"), int),
                v.get("n") == "unlimited", num(v.get("over_rate"), float))
            for k, v in limits.items()},
        None if tariffs is None else [
            (t.get("kind"),
             num(t.get("amount"), float) if not isinstance(t.get("amount"), dict) else None,
             num(t["amount"].get("percent_of_service"), float) if isinstance(t.get("amount"), dict) else None)
            for t in tariffs],
    )


def actual(r):
    return (r.id, r.name, r.types, r.for_ids, r.brand, r.color, r.price, r.monthly_price, r.warranty_years,
            r.term_years, r.cancel_penalty, r.available, r.sales_tax,
            None if r.limits is None else {k: tuple(v) for k, v in r.limits.items()},
            None if r.tariffs is None else [tuple(t) for t in r.tariffs])


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_documents_match_json_parsing(spark, request, which):
    folder = request.getfixturevalue(which)
    files = pd.read_parquet(f"{folder}/landing_files.parquet")
    docs = [json.loads(line) for body in files[files.path.str.startswith("docs/")].body
            for line in body.replace("\r", "").split("\n") if line.strip()]
    want = sorted((expected(d) for d in docs), key=repr)
    got = sorted((actual(r) for r in jobs.normalize_product_documents(spark, folder).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w
