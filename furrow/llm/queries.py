"""The corpus operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.decontamination import benchmark_leaks
from furrow.llm.lexical_search import build_index, search
from furrow.llm.line_dedup import drop_repeated_lines
from furrow.llm.packing import pack, token_pieces
from furrow.llm.personal_data import KINDS, find_personal_data
from furrow.llm.quality import score, train
from furrow.llm.sharding import shard_documents
from furrow.llm.simhash import hex_digits, near_duplicate_groups
from furrow.llm.substring_dedup import drop_repeated_passages
from furrow.llm.suffix_dedup import drop_repeated_bytes
from furrow.llm.tables import stored
from furrow.llm.token_files import read_token_files, token_checksums, write_token_files
from furrow.llm.tokens import tokenizer_path
from furrow.llm.top_k import top_k, whole_numbers
from furrow.session import fresh_dir
from furrow.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document and how many lie in 13-word passages of smaller doc_ids, with the rest's digest."""
    kept = drop_repeated_passages(read_table(spark, sf_dir, "documents"), window=13)
    return kept.select("doc_id", F.col("n_elements").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document and how many lie in 200-byte strings found elsewhere too, with the rest's digest."""
    kept = drop_repeated_bytes(read_table(spark, sf_dir, "documents"), window=200)
    return kept.select("doc_id", F.col("n_elements").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others.

    Components count as floor(64 * x), so that scores are whole numbers.
    """
    vectors = (read_table(spark, sf_dir, "embeddings")
               .select("vec_id", whole_numbers(F.col("embedding"), 64).alias("vector")))
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids in document order; offset, length and checksum of each as read back."""
    path = fresh_dir(spark, "token-ids")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_checksums(read_token_files(spark, path))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", hex_digits(F.col("bits")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document and how many of them a smaller doc_id already holds, with the rest's digest."""
    kept = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                          end_id=0, capacity=SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """24 shards of the documents with row counts at most one apart, equal texts together."""
    return (shard_documents(read_table(spark, sf_dir, "documents"), shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def leaked_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers, names and units."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; the others are held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    weights = train(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return (score(docs, weights).select("doc_id", held_out.alias("held_out"), "score",
                                        (F.col("score") >= 0.5).cast("int").alias("predicted")))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emails, addresses, numbers and credentials in every document, by kind and place."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = KINDS[:4]
    return (find_personal_data(read_table(spark, sf_dir, "documents"))
            .select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                    F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark question best."""
    docs = read_table(spark, sf_dir, "documents")
    return search(stored(build_index(docs), "word-index"), docs, read_table(spark, sf_dir, "benchmark"), k=10)
