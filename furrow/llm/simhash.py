"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of
the hashes of a text's word shingles. To find fingerprints with few differing
bits, the 64 bits are a ring of segments. If two fingerprints differ in at
most k bits over m segments, then from some segment on every chain of l
segments differs in at most l*k/m bits. The first segments of such a chain
leave few ways in which they can differ, so fingerprints are joined on the
segments that must agree, pairs must pass the chain's growing budgets, and
only then all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.components import connected_components
from furrow.llm.tables import stored

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text: A-Z lower-cased, words between ASCII white space, XXH64 of each shingle.

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), seed)
                       for s in zip(*(words[i:] for i in range(shingle_words)))], np.uint64)
    # Eight one-byte counters per number: 255 hashes can be added before one overflows.
    rows = np.concatenate([hashes, np.zeros(-len(hashes) % 255, np.uint64)]).reshape(-1, 255)
    counts = np.empty((8, 8), np.int64)  # by bit in its byte, by byte
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    majority = 2 * counts > len(hashes)
    return sum(1 << (8 * byte + bit) for bit, byte in zip(*np.nonzero(majority)))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(``doc_id``, ``bits``) for every row of ``docs``; a NULL text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py() or "", shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))],
                names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


class Ring:
    """Chains of segments on the ring of 64 bits, for at most ``max_bits`` differing bits."""

    def __init__(self, max_bits: int, chain: int = 5):
        self.max_bits, self.segments = max_bits, max_bits + 3
        m = self.segments
        edges = [64 * i // m for i in range(m + 1)]
        masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(m)]
        self.budgets = [length * max_bits // m for length in range(m + 1)]
        #: chains[start][l]: the bits of the l + 1 segments from ``start`` on.
        self.chains = [[sum(masks[(start + j) % m] for j in range(length)) for length in range(1, m + 1)]
                       for start in range(m)]
        # Which segments of a chain's head may differ, as far as its budgets allow.
        spots = range(min(chain, m))
        allowed = [set(c) for n in range(len(spots)) for c in combinations(spots, n)
                   if all(sum(s < length for s in c) <= self.budgets[length] for length in range(1, len(spots) + 1))]
        most = [c for c in allowed if not any(c < other for other in allowed)]
        #: (start, bits that agree) of every key that fingerprints are joined on.
        self.keys = [(start, sum(masks[(start + s) % m] for s in spots if s not in c))
                     for start in range(m) for c in most]

    def near(self, start: int, one: np.uint64, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` pass the budgets of the chain from ``start`` and differ in few bits."""
        at, differing = np.arange(len(others)), others ^ one
        for bits, budget in zip(self.chains[start], self.budgets[1:]):
            passed = np.bitwise_count(differing & np.uint64(bits)) <= budget
            at, differing = at[passed], differing[passed]
        return at  # the last chain has all bits and the full budget


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(distinct_bits: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints with at most ``max_bits`` differing bits.

    ``distinct_bits`` has each fingerprint (``bits``) once. Not every pair is
    returned, but linked fingerprints are always connected: among those that
    agree on a key, each is compared only with fingerprints that no other has
    reached yet, so thousands of near copies cost little more than their number.
    """
    ring = Ring(max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("key"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("agreed"))
                     for i, (_, mask) in enumerate(ring.keys)])
    groups = (distinct_bits.select("bits", F.inline(keys))
              .groupBy("key", "agreed").agg(F.collect_list("bits").alias("group"))
              .filter(F.size("group") > 1).select("key", "group"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for key, group in zip(batch.column("key").to_pylist(), batch.column("group")):
                left, start = group.values.to_numpy().view(np.uint64), ring.keys[key][0]
                while len(left) > 1:
                    reached, left = [left[0]], left[1:]
                    while reached and len(left):
                        one = reached.pop()
                        near = ring.near(start, one, left)
                        a += [one] * len(near)
                        b += left[near].tolist()
                        reached += list(left[near])
                        left = np.delete(left, near)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)],
                                             names=["a", "b"])

    return groups.mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(``doc_id``, ``bits``, ``component_id``) for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that links lead to, itself
    included. Texts without words have fingerprint 0 and are linked like any
    other. A row without doc_id links nothing and has no component. Other
    columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    # Documents with one fingerprint enter once, however many they are.
    distinct = stored(marked.filter(F.col("doc_id").isNotNull())
                      .groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(near_links(distinct, max_bits)) if max_bits else None
    if roots is None:
        firsts = distinct.select("bits", F.col("first").alias("component_id"))
    else:
        rooted = (distinct.join(roots, distinct["bits"] == roots["node"], "left")
                  .select("bits", "first", F.coalesce("root", "bits").alias("root")))
        smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
        firsts = rooted.join(smallest, "root").select("bits", "component_id")
    return (marked.join(firsts, "bits", "left")
            .select("doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def hex_digits(bits: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")
