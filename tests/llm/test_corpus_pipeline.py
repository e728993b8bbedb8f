"""The stages from raw documents to packed sequences, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, dropped_at string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts are prose, bad ones digits; some hold a question, a shared line, or are copies."""
    draw, folder = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    words = [a + b for a in "bdfglmnprst" for b in ("an", "or", "el", "um", "it")]

    def prose(n: int) -> str:
        return " ".join(draw.choices(words, k=n)).capitalize() + "."

    texts = [prose(80) if i % 2 else " ".join(str(draw.randrange(9999)) for _ in range(80)) for i in range(400)]
    question = "How many days does Anna need for 12 of the long walks from Rome to Paris"
    texts[11], texts[13] = prose(60) + " " + question, texts[15] + " x"
    texts[17], texts[19] = "Read all our terms here\n" + prose(60), prose(60) + "\nread all our terms HERE"
    rows = [(i, t, "en", "web", len(t), "a", "b") for i, t in enumerate(texts)]
    rows += [(401, None, None, None, None, None, None), (402, "", "en", "web", 0, "a", "b"), (None, prose(50), "en", "web", 9, "a", "b"), rows[21]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, 400, 3)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        if name != "best-fit packing":
            assert docs.columns == columns
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good = kept["quality classifier"]
    assert {i for i in good if i is not None and i < 400} == set(range(1, 400, 2)) and None in good
    lines = kept["line dedup"]
    assert lines[17] == good[17] and lines[19] == good[19].split("\n")[0]
    assert set(lines) - set(kept["near duplicates"]) - {401, 402} == {15}
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {11}
    assert {r.doc_id for r in docs.collect()} == set(kept["benchmark decontamination"])
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).agg({"sum(length)": "max"}).first()[0] <= 2048


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
    assert docs.count() == 0
