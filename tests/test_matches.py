"""Normal form, similar addresses and nearest readings against searches over all pairs."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from furrow import jobs
from furrow.plans.enrich import retry_queue
from furrow.plans.similar import similar_texts


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_normal_form_keeps_every_entry_once(spark, folder):
    texts = ["id", "created_on", "addressline", "city", "state", "country"]
    got, silver = jobs.addresses_normalized(spark, folder), jobs._silver(spark, folder).addresses.select(*texts)
    assert got.select(*texts).exceptAll(silver).isEmpty() and silver.exceptAll(got.select(*texts)).isEmpty()
    rows = got.collect()
    for level, key in {"line": texts[2:], "city": texts[3:], "state": texts[4:], "country": texts[5:]}.items():
        names, ids = defaultdict(set), defaultdict(set)
        for r in rows:
            name, number = tuple(r[c] for c in key), r[f"{level}_id"]
            names[number].add(name)
            ids[name].add(number)
        assert all(len(x) == 1 for x in [*names.values(), *ids.values()])
        assert spark.table(f"silver_normal_{level}").count() == len(ids)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_are_all_found(spark):
    draw = random.Random(3)

    def changed(text: str) -> str:
        for _ in range(draw.randrange(8)):
            at = draw.randrange(2, len(text) + 1)
            text = text[:at] + draw.choice(["", "a", "é", "日"]) + text[at + draw.randrange(2):]
        return text

    known = ["1 " + "".join(draw.choices("ab ", k=draw.randrange(25))) for _ in range(60)] + ["1", "2 ab", "", "1 aaaaaaaaaaaaaaaaaaaaa"]
    asked = [changed(draw.choice(known[:60]) + " ") for _ in range(60)] + ["1", "2", ""]
    frames = [spark.createDataFrame([(t,) for t in texts], "text string") for texts in (asked, known)]
    got = [tuple(r) for r in similar_texts(*frames, 5).collect()]
    want = {(a, k, edits(a, k)) for a in asked for k in known if a.split(" ")[0] == k.split(" ")[0] and edits(a, k) <= 5}
    assert len(got) == len(want) > 100 and set(got) == want


def test_fuzzy_matches(spark, folder):
    gazetteer = spark.read.parquet(f"{folder}/gazetteer.parquet")
    known = {r["query"]: (r.lat, r.lng, r.completed_address) for r in gazetteer.filter("hit_rank = 1").collect()}
    by_number = defaultdict(list)
    for query, answer in known.items():
        if None not in answer:
            by_number[query.split(" ")[0]].append(query)
    want = set()
    for r in retry_queue(jobs._silver(spark, folder).addresses, gazetteer).collect():
        tried = (r.first_query, r.fallback_query)
        for query in by_number[tried[0].split(" ")[0]]:
            distance = min(edits(t, query) for t in tried)
            if distance <= 5 and query not in tried:
                want.add((r.full_address, query, distance, *known[query]))
    assert {tuple(r) for r in jobs.address_fuzzy_matches(spark, folder).collect()} == want and want


def test_restaurants_have_one_reading_a_day(spark, small):
    got = jobs.restaurant_nearest_weather(spark, small)
    assert got.count() == got.select("id", "year", "month", "day").distinct().count() > 0
    assert got.filter("distance_km > 50 or avg_tmpr_f is null").isEmpty()
