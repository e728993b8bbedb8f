"""Quality scores by logistic regression over hashed word n-grams.

Words enter in lower case. Their forms enter beside them: runs of lower-case
letters, of capitals and of digits count as one sign each, other signs as they
are, and a word equal to the one before is marked. Words tell what a text is
made of; forms recur where words are rare, so a few thousand labelled
documents suffice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored
from furrow.llm.tokens import Memory

_BITS = 20


class _Signs(Memory):
    """Hashes of each word in lower case and of its form, 8 bytes each."""

    def make(self, word: str) -> bytes:
        form = re.sub(r"\d+", "0", word)
        form = re.sub(r"[^\W\d_]+", lambda m: "a" if m[0].islower() else "A" if m[0].isupper() else "Aa", form)
        return b"".join(xxhash.xxh64_intdigest(sign.encode("utf-8", "surrogatepass"), seed).to_bytes(8, "little")
                        for seed, sign in enumerate((form, word.lower())))


_signs = _Signs()


def features(text: str, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Index and weight of every hashed n-gram of 1 to ``longest`` words, and of as many forms.

    Weights are root counts, scaled to length 1 for words and for forms. Index
    0 has weight 1 in every text, also in one without words.
    """
    forms, words = np.frombuffer(b"".join([_signs[w] for w in text.split()]), "<u8").reshape(-1, 2).T.copy()
    forms[1:][words[1:] == words[:-1]] ^= np.uint64(0x9E3779B97F4A7C15)
    index, weights = [np.zeros(1, np.int32)], [np.ones(1, np.float32)]
    for signs in (words, forms) if len(words) else ():
        found, counts = np.unique(_grams(signs, longest), return_counts=True)
        index.append(found.astype(np.int32))
        weights.append(np.sqrt(counts / counts.sum()).astype(np.float32))
    return np.concatenate(index), np.concatenate(weights)


def _grams(signs: np.ndarray, longest: int) -> np.ndarray:
    """Hashes, ``_BITS`` wide, of every run of 1 to ``longest`` signs."""
    grams, gram = [], np.zeros(len(signs) + 1, np.uint64)
    for n in range(1, min(longest, len(signs)) + 1):
        gram = gram[:-1][:len(signs) - n + 1] * np.uint64(0x9DDFEA08EB382D69) + signs[n - 1:]
        mixed = gram ^ (gram >> np.uint64(29))
        grams.append(mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - _BITS))
    return np.concatenate(grams)


def follow_the_leader(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], rate: float = 0.5,
                      l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over ``rows`` (indexes, values, 0 or 1), one at a time."""
    pull, squares = np.zeros(1 << _BITS), np.zeros(1 << _BITS)

    def weights(at) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2))

    for at, values, label in rows:
        w = weights(at)
        gradient = (1 / (1 + np.exp(-(w @ values))) - label) * values
        grown = squares[at] + gradient ** 2
        pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
        squares[at] = grown
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, passes: int = 4) -> np.ndarray:
    """Fit weights to ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents in ``docs``.

    At most ``max_rows`` labelled documents are used, drawn by a hash of
    their doc_id. One task reads them ``passes`` times as a stream, so its memory
    doesn't depend on their number or length. Labels that are NULL or
    without a document are left out; without any label all weights are 0 and
    every score is 0.5. A NULL text counts as empty.
    """
    drawn = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array([i for i, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))],
                names=["doc_id", "quality", "at", "weights"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = follow_the_leader((at.values.to_numpy(), values.values.to_numpy(), label.as_py()) for batch in batches
                                   for at, values, label in zip(*(batch.column(c) for c in ("at", "weights", "quality"))))
        used = np.flatnonzero(fitted)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(fitted[used])], names=["at", "weight"])

    extracted = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
                 .select(F.col("doc_id").cast("long"), "text", "quality")
                 .mapInArrow(extract, "doc_id long, quality int, at array<int>, weights array<float>"))
    # In an order that tells nothing about the labels.
    rows = stored(extracted.repartition("doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "quality"), "features")
    repeated = reduce(DataFrame.unionByName, [rows] * passes).coalesce(1)
    weights = np.zeros(1 << _BITS)
    fitted = repeated.mapInArrow(fit, "at int, weight double").toArrow()  # at most 2^20 rows
    weights[fitted["at"].to_numpy()] = fitted["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add ``name``, the probability of good quality, to every row of ``docs``.

    A column of that name is replaced. A NULL text counts as empty; an empty
    text has the score that all texts start from.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            sums = np.array([w[at] @ values for at, values in
                             (features(text.as_py() or "") for text in batch.column("text"))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-sums)), pa.float64())],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(scored, f"{_ddl(docs)}, `{name}` double")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
