"""Ranked search against scores computed term by term; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from furrow.llm import lexical_search
from furrow.llm.lexical_search import build_index, search
from furrow.llm.tables import stored

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall


def terms(text: str | None) -> Counter:
    return Counter(TERMS(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))


def best(docs, queries, k):
    held = [(d, c) for d, t in docs if d is not None and (c := terms(t))]
    total = sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, counts in held:
            length = 25 + 75 * sum(counts.values()) * len(held) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * length)) for t, n in terms(text).items() if t in counts)
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)] + ["Été", "ÉTÉ", "日本", "x-y", "A_b", "Z9"]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 30, 300]))) for _ in range(400)]
    texts += [texts[7]] * 60 + ["", None, " -- ", "w1 " * 50_000, "only Été"]
    return [*enumerate(texts), (None, texts[3])]


def frames(spark, docs, queries):
    rows = [(d, t, "x", 1) for d, t in docs]  # with names that the search uses inside
    return (spark.createDataFrame(rows, "doc_id long, text string, items string, score int").repartition(5),
            spark.createDataFrame(queries, "item_id long, text string"))


@pytest.mark.parametrize("query_terms, most", [(500_000, 500_000), (40, 0)])
def test_best_documents(spark, docs, monkeypatch, query_terms, most):
    monkeypatch.setattr(lexical_search, "MAX_BROADCAST", most)
    queries = [(1, docs[7][1]), (2, "w1 W2 w2, été"), (3, "nowhere"), (4, None), (5, "日本 w1 w1"), (6, docs[20][1])]
    table, asked = frames(spark, docs, [*queries, queries[1], (None, "w1")])
    got = search(stored(build_index(table), "index"), table, asked, 5, query_terms).collect()
    assert sorted(map(tuple, got)) == best(docs, queries, 5)


def test_empty_tables(spark, docs):
    for held, queries in (([], [(1, "w1")]), (docs[:5], []), ([(1, None)], [(1, "w1")])):
        table, asked = frames(spark, held, queries)
        assert search(stored(build_index(table), "index"), table, asked, 5).count() == 0
