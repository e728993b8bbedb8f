"""Every corpus operator against a plain version of its rule, on small texts with odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furrow.llm import decontamination, quality
from furrow.llm.line_dedup import drop_repeated_lines
from furrow.llm.packing import pack, token_pieces
from furrow.llm.sharding import shard_documents
from furrow.llm.simhash import near_duplicate_groups
from furrow.llm.substring_dedup import drop_repeated_passages
from furrow.llm.suffix_dedup import drop_repeated_bytes
from furrow.llm.token_files import read_token_files, write_token_files
from furrow.llm.tokens import tokenizer_path
from furrow.llm.top_k import top_k
from furrow.session import fresh_dir

# Columns that the operators use inside, to see that they do not clash.
SCHEMA = "doc_id long, text string, bits string, shard string, kept string, n_lines string, h1 string"


def corpus() -> list[tuple[int | None, str | None]]:
    draw = random.Random(7)
    words = ["the", "of", "Été", "naïve", "x1", "don't", "«à»", "long-ish", "Zürich,", "…", "日本", "end."]
    words += [f"w{i}" for i in range(300)]

    def prose(n: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\n", " \t"]) for _ in range(n))

    shared, texts = prose(60), [prose(draw.randrange(1, 400)) for _ in range(25)]
    texts += [texts[3], texts[3], texts[4] + " tail", prose(30) + shared + prose(9), shared, "a" * 900, "Shti " * 300,
              "", "  \n ", None, None, "one", "a\xa0\n b\x85c", "This line is shared\nx", "  THIS line is shared \ny"]
    return [*enumerate(texts), (None, texts[5]), (None, None), (7, texts[7])]


def frame(spark, rows):
    return spark.createDataFrame([(d, t, "a", "b", "c", "d", "e") for d, t in rows], SCHEMA)


def plain_removal(rows, split, window, earlier):
    """(number of elements, what stays) of every row, by looking up every window."""
    parts = [split((t or "").encode()) for _, t in rows]
    places: dict = {}
    for (doc, _), p in zip(rows, parts):
        if doc is not None or not earlier:
            for i in range(len(p) - window + 1):
                places.setdefault(tuple(p[i:i + window]), []).append(doc)
    out = []
    for (doc, _), p in zip(rows, parts):
        gone = np.zeros(len(p), bool)
        for i in range(len(p) - window + 1):
            found = places.get(tuple(p[i:i + window]), [])
            if (doc is not None and min(found) < doc) if earlier else len(found) > 1:
                gone[i:i + window] = True
        out.append((doc, len(p), [x for x, g in zip(p, gone) if not g]))
    return out


def test_repeated_passages_and_bytes(spark):
    docs = frame(spark, corpus())
    got = [(r.doc_id, r.n_elements, bytes(r.kept)) for r in drop_repeated_passages(docs).collect()]
    assert Counter(got) == Counter((d, n, b" ".join(k)) for d, n, k in plain_removal(corpus(), bytes.split, 13, True))
    got = [(r.doc_id, r.n_elements, bytes(r.kept)) for r in drop_repeated_bytes(docs).collect()]
    assert Counter(got) == Counter((d, n, bytes(k)) for d, n, k in plain_removal(corpus(), list, 200, False))


def plain_line_dedup(rows, min_chars=10):
    """(doc_id, lines, dropped lines, text) of every row, line by line."""
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    first: dict[str, int] = {}
    for doc, text in rows:
        for line in (text or "").split("\n") if doc is not None else []:
            first[key(line)] = min(first.get(key(line), doc), doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < min_chars or first[key(x)] == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


def test_repeated_lines(spark):
    draw = random.Random(8)
    lines = ["This line is shared", "  THIS line is shared\t", "\xa0this line is shared", "short", "", "Éine längere Zeile", "éine längere Zeile"]
    lines += [f"line number {i}" for i in range(20)]
    rows = [*corpus(), *((i, "\n".join(draw.choices(lines, k=draw.randrange(9)))) for i in range(50, 90))]
    rows += [(60, "line number 3\nonly here in this row"), (60, "only there in that row\nline number 3")]  # two texts of one doc_id
    got = drop_repeated_lines(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got) == plain_line_dedup(rows)


def test_a_text_of_very_many_lines_takes_seconds(spark):
    many = "\n".join(f"line number {i}" for i in range(100_000))
    docs = frame(spark, [(1, "line number 7"), (2, many)]).withColumn("dropped_at", F.lit("x"))
    started = time.monotonic()
    row = drop_repeated_lines(docs).filter("doc_id = 2").first()
    assert row.text == many.replace("line number 7\n", "", 1) and row.dropped_at == "x"
    assert time.monotonic() - started < 60


def test_near_duplicates(spark):
    def simhash(text: str) -> int:
        w = text.encode().lower().split()
        shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = [(d, t) for d, t in corpus() if d is not None]
    bits = {d: simhash(t or "") for d, t in rows}
    root = {d: d for d in bits}
    for _ in bits:
        for a in bits:
            root[a] = min(root[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 4)
    got = near_duplicate_groups(frame(spark, corpus()), 4, 4).collect()
    assert len(got) == len(corpus())
    assert {r.doc_id: (r.bits % 2 ** 64, r.component_id) for r in got if r.doc_id is not None} == {
        d: (bits[d], root[d]) for d in bits}
    assert all(r.component_id is None for r in got if r.doc_id is None)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_the_tokenizers_ids(spark, name):
    tokenizer, path = Tokenizer.from_file(tokenizer_path(name)), fresh_dir(spark, "ids")
    rows = [(d, t) for d, t in corpus() if d is not None] + [(90, "hello <|endoftext|> world"), (91, "<|EndOfText|>")]
    write_token_files(frame(spark, rows), path, tokenizer_path(name), end_id=2)
    start = 0
    got = sorted((r.doc_id, r.start, r.n_tokens, r.tokens) for r in read_token_files(spark, path).collect())
    for (doc, text), row in zip(sorted(rows, key=lambda r: (r[0], r[1] or "")), got):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (doc, start, len(ids), ids)
        start += len(ids)


def test_packing_places_every_piece_once(spark):
    pieces = token_pieces(frame(spark, corpus()), tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=64)
    packed = pack(pieces, 64, items_per_group=20, slack=2).toPandas()
    assert len(packed) == pieces.count() and packed.length.sum() == pieces.agg(F.sum("length")).first()[0]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]] and rows.length.sum() <= 64
    assert packed.sequence_id.nunique() <= 1.1 * packed.length.sum() / 64 + 1


def test_top_k_with_ties_and_missing_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.integers(-3, 4, 4).tolist()) for i in range(60)] + [(60, None), (None, [1, 1, 1, 1])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = top_k(df.filter("vec_id % 7 = 0"), df, k=5, query_rows=4, candidate_rows=9, fan_in=2).collect()
    rows = dict(vectors[:60])
    for q in range(0, 60, 7):
        best = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [
            (n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_shards_are_even_and_hold_equal_texts_together(spark):
    rows = [(i, f"text {i % 70 if i < 140 else i}") for i in range(400)] + [(400 + i, "hot") for i in range(200)]
    got = shard_documents(frame(spark, rows), 6).toPandas()
    assert set(got["shard"].value_counts()) == {100}
    assert all(sorted(g.slot) == list(range(100)) for _, g in got.groupby("shard"))
    texts = dict(rows)
    split = got.groupby(got.doc_id.map(texts))["shard"].nunique()
    assert (split.drop("hot") > 1).sum() <= 7 and got.text_crc32.iloc[0] == zlib.crc32(texts[got.doc_id.iloc[0]].encode())


def test_shards_split_no_more_than_they_must(spark):
    rows = [(i, f"pair {i // 2}") for i in range(340)] + [(340 + i, "hot" if i < 250 else f"one {i}") for i in range(260)]
    got = shard_documents(frame(spark, rows), 6).toPandas()
    assert set(got["shard"].value_counts()) == {100}
    split = got.groupby(got.doc_id.map(dict(rows)))["shard"].nunique()
    assert split["hot"] == 3 and (split.drop("hot") == 1).all()


def test_benchmark_questions_with_other_values(spark):
    question = "If Anna buys 12 apples for 3.50 euros and Anna eats 5 of them how many apples does Anna have left"
    docs = [(1, f"Before it. {question} after"), (2, question.replace("Anna", "Omar").replace("12", "40")),
            (3, "If Anna buys 12 apples for 3.50 euros and Omar eats 5 of them how many apples does Eve have left"),
            (4, "Nothing of the kind is in this text, only 12 apples."), (5, None), (None, question), (6, ""),
            (7, "If Zoe buys 7 apples for 2 dollars she smiles. " + "and so on " * 20 + question)]
    items = spark.createDataFrame([(9, question), (10, "too short"), (11, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.same_values) for r in decontamination.benchmark_leaks(frame(spark, docs), items).collect()}
    assert got == {(1, 9, True), (2, 9, False), (7, 9, True)}


def leaks(spark, docs, items):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_leaks(frame(spark, list(enumerate(docs))), items).collect()
    return {(r.doc_id, r.item_id, r.same_values) for r in found}


def test_benchmark_questions_behind_long_runs_of_names_and_numbers(spark):
    question = "How many apples are left of 12 after the boy and the girl eat 5 of them"
    docs = [run * 20_000 + " . " + question for run in ("Ab ", "12,", "A")]  # made-up runs, longer than any list of names
    assert leaks(spark, docs, [question]) == {(0, 0, True), (1, 0, True), (2, 0, True)}


def test_benchmark_questions_that_repeat_a_pattern(spark):
    question = "Tom has {} apples and Ann has {} apples and Bob has {} apples"
    docs = ["so it is " * n + question.format(*values) for n in range(8) for values in ((3, 5, 7), (4, 6, 9))]
    assert leaks(spark, docs, [question.format(3, 5, 7)]) == {(i, 0, i % 2 == 0) for i in range(16)}


def test_benchmark_questions_with_names_of_other_lengths(spark):
    question = "Every day on the way to school {} buys two red apples and then gives one of them to a friend"
    docs = [question.format(name) for name in ("Anna", "Mary Ann", "Mary Ann Lee")]
    assert leaks(spark, docs, [question.format("Anna")]) == {(0, 0, True), (1, 0, False), (2, 0, False)}


def test_benchmark_questions_with_one_unit_or_several(spark):
    question = "A train leaves the station and after {} it is far from where all of the people got on"
    docs = [question.format(time) for time in ("5 hours", "1 hour", "3 days")]
    assert leaks(spark, docs, [question.format("5 hours")]) == {(0, 0, True), (1, 0, False), (2, 0, False)}


def test_benchmark_questions_in_other_case(spark):
    question = "When Anna met Omar in Paris they took the train to Rome. There Eve and Omar saw 12 boats"
    assert leaks(spark, [question.lower(), question.upper()], [question]) == {(0, 0, True), (1, 0, True)}


def test_quality_on_held_out_rows(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    weights = quality.train(docs, labels.filter("doc_id % 3 > 0"))
    held = quality.score(docs, weights).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    right = held.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    none = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(frame(spark, [(1, None), (2, "")]), none).collect()} == {0.5}


def test_quality_tells_texts_apart_by_their_words(spark):
    draw = random.Random(5)
    kinds = [[f"{a}{b}" for a in start for b in ("an", "or", "el", "um")] for start in ("bdfgk", "lmnpr")]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=40)).capitalize() + ".") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = quality.score(frame(spark, rows), quality.train(frame(spark, rows), labels)).filter("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == r.doc_id % 2 for r in scores)


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert not any(df.take(1) for df in (
        drop_repeated_passages(docs), drop_repeated_bytes(docs), drop_repeated_lines(docs),
        near_duplicate_groups(docs, 4, 4), shard_documents(docs, 3),
        pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), 0, 64), 64)))
