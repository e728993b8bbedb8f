"""Ranked search for the words of a query over whole documents, with exact scores.

An index holds documents in blocks. A block has one bitmap over its documents
for every bit of a Bloom signature, so a few bitmaps tell which documents may
hold a term, and how often at least. From these follows an upper bound for
every document's score. Documents whose bound can't reach the best scores
found so far are excluded; all others are read and scored exactly.

A term is a run of letters and digits, where all signs beyond ASCII count as
letters and A-Z are lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.tables import stored
from furrow.llm.tokens import Memory

#: A document's signature tells for each of its terms whether it occurs at least so often.
LEVELS = (1, 2, 3, 5, 9)
#: Bits of a signature per entry, and how many of them an entry sets: 0.1% of absent entries seem present.
BITS, HASHES = 16, 5
#: Documents of a block, and bytes of its bitmaps, at most (a single document may need more).
BLOCK_DOCS, BLOCK_BYTES = 512, 1 << 22
#: Document ids that are broadcast at most; more are joined by shuffling.
MAX_BROADCAST = 500_000
#: Terms of queries whose bounds are computed together.
_CHUNK = 8192

_SPLIT = bytes(c if chr(c).isdigit() or chr(c).islower() or c > 127 else c + 32 if chr(c).isupper() else 32
               for c in range(128)) + bytes(range(128, 256))
_BLOCK = ("docs int, total long, doc_ids array<long>, lengths array<int>, width long, bitmaps binary, "
          "terms array<long>, holders array<int>")


class _Hashes(Memory):
    def make(self, term: bytes) -> int:
        return xxhash.xxh64_intdigest(term)


@lru_cache(maxsize=1)
def _hashes() -> _Hashes:
    """The worker's hashes of terms; they outlive single tasks."""
    return _Hashes()


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit names of a text's terms and how often each occurs."""
    counts = Counter((text or "").encode("utf-8", "surrogatepass").translate(_SPLIT).split())
    names = np.fromiter(map(_hashes().__getitem__, counts), np.uint64, len(counts))
    return names, np.fromiter(counts.values(), np.int64, len(counts))


def _entry(names: np.ndarray, level: int) -> np.ndarray:
    """The signature entry that says that a term occurs at least ``LEVELS[level]`` times."""
    return names * np.uint64(2 * level + 1)


def _bits(entries: np.ndarray, width: int) -> np.ndarray:
    """The signature bits of every entry, one row each."""
    mixed = (entries ^ (entries >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    first, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def build_index(docs: DataFrame) -> DataFrame:
    """Signature blocks of every row of ``docs`` (``doc_id``, ``text``) that has a term and a doc_id.

    Store the result to search it more than once. Documents of like length
    share a block, so that a long text doesn't widen the signatures of short ones.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                names, counts = term_counts(text.as_py())
                if len(names):
                    entries = np.concatenate([_entry(names[counts >= least], i) for i, least in enumerate(LEVELS)])
                    found.append((len(entries), doc_id, int(counts.sum()), entries, names))
            if found:
                yield pa.RecordBatch.from_pylist(list(_blocks(found)), _block_schema())

    return (docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
            .select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, _BLOCK))


def _block_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _BLOCK.split(", ")])


def _blocks(found: list[tuple]) -> Iterator[dict]:
    """Blocks of documents of like length; the first also counts the holders of every term in all of them."""
    terms, holders = np.unique(np.concatenate([f[4] for f in found]), return_counts=True)
    found.sort(key=lambda f: f[:2])
    start = 0
    while start < len(found):
        stop, smallest = start + 1, found[start][0]
        while (stop < len(found) and stop - start < BLOCK_DOCS and found[stop][0] <= 2 * smallest + 64
               and found[stop][0] * BITS * (stop - start + 8) <= 8 * BLOCK_BYTES):
            stop += 1
        block = sorted(found[start:stop], key=lambda f: f[1])
        width = BITS * max(f[0] for f in block)
        bitmaps = np.zeros((width, -(-len(block) // 8)), np.uint8)
        for i, (_, _, _, entries, _) in enumerate(block):
            bitmaps[_bits(entries, width).ravel(), i // 8] |= np.uint8(1 << i % 8)
        yield {"docs": len(block), "total": sum(f[2] for f in block), "doc_ids": [f[1] for f in block],
               "lengths": [f[2] for f in block], "width": width, "bitmaps": bitmaps.tobytes(),
               "terms": terms.view(np.int64), "holders": holders.astype(np.int32)}
        terms, holders, start = terms[:0], holders[:0], stop


class Asked(NamedTuple):
    """A group of queries: the terms of query i are those from ``starts[i]`` to ``starts[i + 1]``."""

    item_ids: np.ndarray
    starts: np.ndarray
    names: np.ndarray
    weights: np.ndarray
    docs: int
    total: int

    def lengths(self, n_terms: np.ndarray) -> np.ndarray:
        """How much a document's length counts against its terms: 100 at the mean length."""
        return 25 + 75 * n_terms * self.docs // self.total

    def chunks(self) -> Iterator[tuple[int, int]]:
        """Runs of queries with about ``_CHUNK`` terms together."""
        first = 0
        while first < len(self.item_ids):
            last = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + _CHUNK, "right")) - 1)
            yield first, last
            first = last

    def bounds(self, block: dict, first: int, last: int) -> np.ndarray:
        """Upper bounds of the scores of queries ``first`` to ``last`` (excluded) for a block's documents."""
        n, a, b = block["docs"], self.starts[first], self.starts[last]
        bitmaps = np.frombuffer(block["bitmaps"], np.uint8).reshape(block["width"], -1)
        held, level = np.uint8(255), np.zeros((b - a, n), np.uint8)
        for i in range(len(LEVELS)):
            bits = _bits(_entry(self.names[a:b], i), block["width"])
            held = held & np.bitwise_and.reduce(bitmaps[bits], axis=1)
            level += np.unpackbits(held, axis=1, count=n, bitorder="little")
        length = self.lengths(np.array(block["lengths"], np.int64))
        worth = np.stack([np.zeros(n, np.int64)] + [term_worth(more - 1, length) for more in LEVELS[1:]]
                         + [np.full(n, 1_000_000)])
        values = worth[level, np.arange(n)] * self.weights[a:b, None]
        return np.add.reduceat(values, self.starts[first:last] - a, axis=0)


def term_worth(occurrences: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """What a term counts in a document, from 0 to a million; it rises ever less with its occurrences."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * length)


def _best_bounds(index: DataFrame, asked: Asked, k: int) -> DataFrame:
    """(``item_id``, ``doc_id``): the ``k`` documents with the highest bounds per query and task."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)  # query, bound with its sign turned, doc_id
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.array(block["doc_ids"])
                for first, last in asked.chunks():
                    bounds = -asked.bounds(block, first, last)
                    top = np.argsort(bounds, axis=1, kind="stable")[:, :k]
                    query = np.repeat(np.arange(first, last), top.shape[1])
                    held = np.concatenate([held, np.column_stack([query, np.take_along_axis(bounds, top, 1).ravel(), ids[top.ravel()]])])
                held = held[np.lexsort((held[:, 2], held[:, 1], held[:, 0]))]
                first_row = np.searchsorted(held[:, 0], held[:, 0])
                held = held[np.arange(len(held)) - first_row < k]
        yield pa.RecordBatch.from_arrays([pa.array(asked.item_ids[held[:, 0]]), pa.array(-held[:, 1]), pa.array(held[:, 2])],
                                         names=["item_id", "bound", "doc_id"])

    order = Window.partitionBy("item_id").orderBy(F.desc("bound"), "doc_id")
    return (_signatures(index).mapInArrow(best, "item_id long, bound long, doc_id long")
            .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k).select("item_id", "doc_id"))


def _signatures(index: DataFrame) -> DataFrame:
    return index.select("docs", "doc_ids", "lengths", "width", "bitmaps")


def _not_excluded(index: DataFrame, asked: Asked, least: dict[int, tuple[int, int]]) -> DataFrame:
    """(``item_id``, ``doc_id``) of all documents that may still reach the score and place in ``least``."""
    never = np.iinfo(np.int64).max
    score, place = np.array([least.get(i, (1, never)) for i in asked.item_ids.tolist()], np.int64).reshape(-1, 2).T

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.array(block["doc_ids"])
                for first, last in asked.chunks():
                    bounds, s, p = asked.bounds(block, first, last), score[first:last, None], place[first:last, None]
                    query, doc = np.nonzero((bounds > s) | (bounds == s) & (ids <= p))
                    yield pa.RecordBatch.from_arrays([pa.array(asked.item_ids[first + query]), pa.array(ids[doc])],
                                                     names=["item_id", "doc_id"])

    return _signatures(index).mapInArrow(kept, "item_id long, doc_id long")


def _scored(docs: DataFrame, pairs: DataFrame, asked: Asked) -> DataFrame:
    """(``item_id``, ``doc_id``, ``score``) of ``pairs``, by the documents' own terms."""
    row_of = {item: i for i, item in enumerate(asked.item_ids.tolist())}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for doc_id, text, items in zip(*(batch.column(c) for c in ("doc_id", "text", "items"))):
                names, counts = term_counts(text.as_py())
                order = np.argsort(names)
                names, worth = names[order], term_worth(counts[order], int(asked.lengths(counts.sum())))
                for item in items.as_py():
                    terms = slice(asked.starts[row_of[item]], asked.starts[row_of[item] + 1])
                    at = np.minimum(np.searchsorted(names, asked.names[terms]), len(names) - 1)
                    held = names[at] == asked.names[terms]
                    out.append((item, doc_id.as_py(), int((worth[at] * asked.weights[terms])[held].sum())))
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    wanted = stored(pairs.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "candidates")
    if wanted.count() <= MAX_BROADCAST and wanted.agg(F.sum(F.size("items"))).first()[0] in range(4 * MAX_BROADCAST):
        wanted = F.broadcast(wanted)
    texts = docs.filter(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return texts.join(wanted, "doc_id").mapInArrow(score, "item_id long, doc_id long, score long")


def _query_terms(queries: DataFrame) -> DataFrame:
    """(``item_id``, ``term``, ``repeats``) of all queries; texts that share an item_id are one query, rows that repeat count once."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column("item_id"), batch.column("text")):
                names, counts = term_counts(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id.as_py()] * len(names), pa.int64()), pa.array(names.view(np.int64)), pa.array(counts)],
                    names=["item_id", "term", "repeats"])

    texts = queries.filter(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    return (texts.mapInArrow(split, "item_id long, term long, repeats long")
            .groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")))


def search(index: DataFrame, docs: DataFrame, queries: DataFrame, k: int, query_terms: int = 500_000) -> DataFrame:
    """The ``k`` best documents of every query: (``item_id``, ``rank``, ``doc_id``, ``score``).

    ``index`` is the stored :func:`build_index` of ``docs``. A term weighs more
    the fewer documents hold it. Only scores above 0 count; equal ones go by
    smaller doc_id. Queries (``item_id``, ``text``) are taken in groups of about
    ``query_terms`` terms, each against all documents. NULL texts match nothing,
    rows without an id take no part, rows that repeat a doc_id are documents of
    their own, and other columns are ignored.
    """
    docs_found, total = index.agg(F.sum("docs"), F.sum("total")).first()
    terms = stored(_query_terms(queries), "query-terms")
    held = (index.filter(F.size("terms") > 0).select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
            .select(F.col("t.terms").alias("term"), F.col("t.holders").alias("holders"))
            .join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("holders").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (docs_found or 0) + 2) / (2 * F.col("df") + 1)))
    groups = max(1, math.ceil(terms.count() / query_terms))
    weighted = stored(terms.join(held, "term").select(
        "item_id", "term", (weight * F.col("repeats")).alias("weight"),
        F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group")), "weighted-terms")
    results = [_search_group(index, docs, weighted.filter(F.col("group") == g), k, docs_found, total) for g in range(groups)]
    return reduce(DataFrame.unionByName, results)


def _search_group(index: DataFrame, docs: DataFrame, weighted: DataFrame, k: int, n_docs: int, total: int) -> DataFrame:
    rows = weighted.orderBy("item_id", "term").toPandas()  # one group of queries, bounded by query_terms
    items, starts = np.unique(rows["item_id"].to_numpy(np.int64), return_index=True)
    asked = Asked(items, np.append(starts, len(rows)), rows["term"].to_numpy(np.int64).view(np.uint64),
                  rows["weight"].to_numpy(np.int64), n_docs, total)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")

    def ranked(pairs: DataFrame) -> DataFrame:
        return (_scored(docs, pairs, asked).filter(F.col("score") > 0)
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))

    # The kth best of some documents is a score that the kth best of all reaches.
    likely = ranked(_best_bounds(index, asked, 4 * k))
    least = {r.item_id: (r.score, r.doc_id) for r in likely.filter(F.col("rank") == k).collect()}
    return ranked(_not_excluded(index, asked, least)).select("item_id", "rank", "doc_id", "score")
