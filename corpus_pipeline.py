"""Prepare a document table for training: from raw texts to packed sequences.

Each stage takes the documents that the stage before kept. ``run`` writes
every stage's result as Parquet under ``spark.checkpoint.dir`` and reads it
back, so that a stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.decontamination import benchmark_leaks
from furrow.llm.line_dedup import drop_repeated_lines
from furrow.llm.packing import pack, token_pieces
from furrow.llm.quality import score, train
from furrow.llm.queries import SEQUENCE_TOKENS
from furrow.llm.simhash import near_duplicate_groups
from furrow.llm.tables import stored
from furrow.llm.tokens import tokenizer_path
from furrow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects.

    A NULL text counts as empty; repeated rows and rows without doc_id are judged like any other.
    """
    weights = train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    name = max(docs.columns, key=len) + "_score"  # longer than any column, so it clashes with none
    return score(docs, weights, name).filter(F.col(name) >= 0.5).select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller doc_id holds; ``n_chars`` follows the text.

    A NULL text becomes an empty one. Rows that share a doc_id, and rows without one, keep their lines.
    """
    return (drop_repeated_lines(docs, counts=False)
            .withColumn("n_chars", F.char_length("text").cast("long")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates, and rows without doc_id.

    Texts without words are near duplicates of each other. Repeated rows share a doc_id and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also one with other values in it.

    NULL and empty texts hold none; rows without doc_id stay.
    """
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of equal length.

    A NULL or empty text is one piece that holds the end token only; so every row has a piece.
    """
    pieces = token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
