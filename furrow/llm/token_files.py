"""Token-id files: Parquet with one list of ids per document, in document order.

Ids repeat, so their column is dictionary encoded; document numbers and
offsets rise, so theirs are delta encoded. Rows lie in small row groups with
page indexes, so a reader can fetch the ids of a few documents, or only the
lengths, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.tokens import encoder

_FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      row_group_bytes: int = 16 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode ``text`` of every row of ``docs`` and write the ids to ``path``.

    Each file holds a range of ``doc_id`` in ascending order (NULL first,
    rows sharing a doc_id by text); ``shard`` numbers the ranges and
    ``shard_start`` counts the ids before the document in its range. Every
    document ends with ``end_id``; a NULL text counts as empty. Other columns
    are ignored. An empty table gives a folder without rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, ids_of = TaskContext.get().partitionId(), 0, encoder(definition.value).ids
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [ids_of(text) + end for text in rows.column("text").to_pylist()]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(lengths)
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                tokens = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), shard, np.int32)),
                     pa.array(start + ends - lengths), pa.array(lengths), tokens],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "tokens"])
                start += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _FILE_SCHEMA)
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#shard_start", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of :func:`write_token_files` with ``start``, the ids of all documents before each.

    Selecting no ``tokens`` reads only lengths and offsets; a filter on
    ``doc_id`` skips files, row groups and pages.
    """
    files = spark.read.schema(_FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file range, not per document.
    offsets = (files.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
               .select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")))
    return (files.join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"))


def token_checksums(files: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ends = tokens.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), np.int32)).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            lengths = pa.array(np.diff(ends).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), lengths, pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(checksums, schema)
