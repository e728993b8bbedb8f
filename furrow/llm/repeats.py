"""Find every window of a fixed length that other places of a corpus repeat.

A text is a sequence of elements (words or bytes). Of the short seeds in a
window, the one with the smallest hash is its anchor, so equal windows have
equal anchors, and neighbouring windows mostly share theirs. A run of windows
on one anchor is sent out as three numbers: the anchor's hash, a hash of all
the run covers, and where it is.

Runs are joined on their anchors. Runs that cover the same elements repeat
each other as a whole. Where runs on one anchor differ, a match reaches only
so far to either side: one run of each kind then sends the hashes of its
single windows, which gives the exact ends of the match.

Texts lie in compressed blocks of a few hundred documents. Each block sends
an equal run once, however often it holds it, and gets one answer for it, so
passages that a third of all documents share cost one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored

_BASE = 0x9E3779B97F4A7C15 | 5
_TEXTS, _RUNS, _WINDOWS = 0, 1, 2
_LETTER = "block long, kind int, bucket int, names binary, first binary, more binary"


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat.

    ``elements`` turns texts into one 64-bit number per element and the number
    of elements of each text. ``earlier_only``: a window is a repeat only if
    a document with a smaller doc_id holds it; otherwise if it starts
    anywhere else, in the same document too.
    """

    elements: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    window: int
    seed: int
    earlier_only: bool


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers_up_to(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return tuple(out)


class Spans:
    """Hashes of any span of a sequence, from sums over its beginning."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers_up_to(max(20, (len(values) + 1).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def every(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length]


class Block:
    """The documents of one block and the runs of windows in them."""

    def __init__(self, number: int, data: bytes, rule: Rule):
        table = pa.ipc.open_stream(data).read_all()
        self.rule, self.doc_ids, self.texts = rule, table["doc_id"], table["text"].to_pylist()
        #: Places of other blocks compare by doc_id, or else by the number of the block.
        self.number = None if rule.earlier_only else number
        values, counts = rule.elements(self.texts)
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        self.spans, window = Spans(values), rule.window
        # Windows lie inside one document; rows without doc_id have none if doc_ids are compared.
        windows = np.maximum(counts - window + 1, 0)
        if rule.earlier_only:
            windows[self.doc_ids.is_null().to_numpy()] = 0
        owner = np.repeat(np.arange(len(counts)), windows)
        at = np.arange(len(owner)) + (self.bounds[:-1] - np.cumsum(windows) + windows)[owner]
        anchors, anchor_hashes = self._anchors(len(values))
        anchor = anchors[at] if len(at) else at
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
        heads = np.flatnonzero(new)
        self.start, self.doc = at[heads], owner[heads]
        self.count = np.diff(np.append(heads, len(at)))
        anchor = anchor[heads]
        self.anchor = mixed(anchor_hashes[anchor]) if len(heads) else np.empty(0, np.uint64)
        covered = self.spans.of(self.start, self.count + window - 1)
        self.name = mixed(covered ^ mixed((self.count.astype(np.uint64) << np.uint64(32))
                                          + (anchor - self.start).astype(np.uint64)))
        if rule.earlier_only:
            self.place = self.doc_ids.fill_null(0).to_numpy()[self.doc]
        else:
            self.place = self.start

    def _anchors(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Position of the anchor of the window that starts at each element, and the seeds' hashes."""
        window, seed = self.rule.window, self.rule.seed
        if n < window:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        seeds = self.spans.every(seed)
        low = np.uint64((1 << int(n).bit_length()) - 1)
        least = (mixed(seeds) & ~low) | np.arange(len(seeds), dtype=np.uint64)
        width, reach = window - seed + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        return (least & low).astype(np.int64), seeds

    def judged(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are repeats as a whole, and which must be looked at window by window."""
        first, several, is_open = _verdicts(self.name, self.place, replies, self.number)
        repeats = (self.place > first) | (several & (not self.rule.earlier_only))
        return repeats, is_open & (self.place == first)

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and place of every window of the chosen runs, and the run's anchor within the hash."""
        count = self.count[runs]
        at = np.repeat(self.start[runs] - np.cumsum(count) + count, count) + np.arange(count.sum())
        anchor = np.repeat(self.anchor[runs], count)
        place = np.repeat(self.place[runs], count)
        return at, mixed(self.spans.of(at, self.rule.window)) ^ anchor, place


def _verdicts(names: np.ndarray, places: np.ndarray, replies: pa.Table,
              number: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, whether there are several, and whether others on the anchor differ, of each name.

    Names without a reply occur in this block only. With the block's
    ``number``, replies name the first block; places in it are known here.
    """
    known, first, last, inverse = _summary(names, places)
    several, is_open = first < last, np.zeros(len(known), bool)
    got = np.concatenate([np.frombuffer(x, np.uint64) for x in replies["names"].to_pylist()] or [np.empty(0, np.uint64)])
    at = np.searchsorted(known, got)
    told = np.concatenate([np.frombuffer(x, np.int64) for x in replies["first"].to_pylist()] or [np.empty(0, np.int64)])
    first[at] = told if number is None else np.where(told == number, first[at], -1)
    more = np.concatenate([np.frombuffer(x, np.uint8) for x in replies["more"].to_pylist()] or [np.empty(0, np.uint8)])
    several[at], is_open[at] = more & 1 > 0, more & 2 > 0
    return first[inverse], several[inverse], is_open[inverse]


def _summary(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct names with their smallest and largest place, and where each row's name is."""
    known, inverse = np.unique(names, return_inverse=True)
    first, last = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), np.iinfo(np.int64).min)
    np.minimum.at(first, inverse, places)
    np.maximum.at(last, inverse, places)
    return known, first, last, inverse


def _letters(number: int, kind: int, buckets: int, anchors: np.ndarray | None, names: np.ndarray,
             places: np.ndarray, by_block: bool) -> pa.RecordBatch:
    """What a block holds, once per name, one row for each bucket of anchors."""
    known, first, last, inverse = _summary(names, places)
    several = (first < last).astype(np.uint8)
    if by_block:
        first[:] = number
    if anchors is None:
        group = known
    else:
        group = np.empty(len(known), np.uint64)
        group[inverse] = anchors
    bucket = ((group >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, known, first, several, group = (x[order] for x in (bucket, known, first, several, group))
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)) if len(bucket) else np.zeros(1, int)
    parts = list(zip(cuts[:-1], cuts[1:]))

    def packed(a: int, b: int) -> bytes:
        """Low half of the anchors, then whether a name has several places."""
        return (b"" if anchors is None else group[a:b].astype(np.uint32).tobytes()) + several[a:b].tobytes()

    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(parts), number)), pa.array(np.full(len(parts), kind, np.int32)),
        pa.array([int(bucket[a]) for a, _ in parts], pa.int32()),
        pa.array([known[a:b].tobytes() for a, b in parts], pa.binary()),
        pa.array([pa.compress(first[a:b].tobytes(), "zstd", asbytes=True) for a, b in parts], pa.binary()),
        pa.array([packed(a, b) for a, b in parts], pa.binary()),
    ], names=[c.split()[0] for c in _LETTER.split(", ")])


def _answer(letters: pa.Table) -> pa.Table:
    """Tell every block what the blocks together hold of its names in this bucket."""
    kind = letters["kind"][0].as_py()
    blobs = letters["names"].to_pylist()
    sizes = np.array([len(x) // 8 for x in blobs])
    names = np.frombuffer(b"".join(blobs), np.uint64)
    first = np.frombuffer(b"".join(pa.decompress(x, 8 * int(n), "zstd", asbytes=True)
                                   for x, n in zip(letters["first"].to_pylist(), sizes)), np.int64)
    more = letters["more"].to_pylist()
    several = np.frombuffer(b"".join(x[-n:] for x, n in zip(more, sizes)), np.uint8)
    anchors = (np.frombuffer(b"".join(x[:-n] for x, n in zip(more, sizes)), np.uint32) if kind == _RUNS
               else np.zeros(len(names), np.uint32))
    source = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((first, names, anchors)) if kind == _RUNS else np.lexsort((first, names))
    names, first, several, anchors, source = (x[order] for x in (names, first, several, anchors, source))
    new_anchor = np.diff(anchors, prepend=anchors[:1] ^ np.uint32(1)) != 0 if kind == _RUNS else np.zeros(len(names), bool)
    new = new_anchor | (np.diff(names, prepend=names[:1] ^ np.uint64(1)) != 0)
    heads, group = np.flatnonzero(new), np.cumsum(new) - 1
    in_blocks = np.diff(np.append(heads, len(names)))
    lowest, highest = first[heads], first[np.append(heads[1:], len(names)) - 1]
    many = (np.maximum.reduceat(several, heads) > 0) | (lowest < highest)
    if kind == _RUNS:
        anchor_of = np.cumsum(new_anchor[heads]) - 1
        is_open = np.bincount(anchor_of)[anchor_of] > 1
    else:
        is_open = np.zeros(len(heads), bool)
    tell = np.flatnonzero((is_open | (in_blocks > 1))[group])
    tell = tell[np.argsort(source[tell], kind="stable")]
    cuts = np.append(np.flatnonzero(np.diff(source[tell], prepend=-1)), len(tell)) if len(tell) else np.zeros(1, int)
    parts = [tell[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    blocks = letters["block"].to_numpy()
    flags = many.astype(np.uint8) | (is_open.astype(np.uint8) << 1)
    return pa.table({
        "block": pa.array(np.array([blocks[source[p[0]]] for p in parts], np.int64)),
        "kind": pa.array([kind] * len(parts), pa.int32()), "bucket": pa.array([0] * len(parts), pa.int32()),
        "names": pa.array([names[p].tobytes() for p in parts], pa.binary()),
        "first": pa.array([lowest[group[p]].tobytes() for p in parts], pa.binary()),
        "more": pa.array([flags[group[p]].tobytes() for p in parts], pa.binary())})


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Documents in compressed blocks of about ``block_bytes``, each with a number of its own."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ends = np.cumsum(batch.column("size").to_numpy())
            start = 0
            while start < batch.num_rows:
                before = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes - size, "right")))
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
                start = stop
                if size >= block_bytes or start < batch.num_rows:
                    yield _shelved(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield _shelved(number, held)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.withColumn("size", F.octet_length("text").cast("long")).mapInArrow(packed, _LETTER)


def _shelved(number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_batches(batches).select(["doc_id", "text"]).combine_chunks()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([_TEXTS], pa.int32()), pa.array([0], pa.int32()),
         pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([b""], pa.binary()), pa.array([b""], pa.binary())],
        names=[c.split()[0] for c in _LETTER.split(", ")])


def remove_repeats(docs: DataFrame, rule: Rule, kept: Callable[[bytes, np.ndarray], bytes],
                   block_bytes: int = 1 << 20) -> DataFrame:
    """(``doc_id``, ``n_elements``, ``n_removed``, ``n_spans``, ``kept``) for every row of ``docs``.

    Every element covered by a repeated window goes; windows are judged on
    the texts as given. ``kept`` makes the remaining text of a document from
    its bytes and a mask of the elements that stay.
    """
    blocks = stored(_blocks(docs, block_bytes), "blocks")
    buckets = max(1, blocks.count() // 16)

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["block"].to_pylist(), batch["names"]):
                block = Block(number, data.as_py(), rule)
                yield _letters(number, _RUNS, buckets, block.anchor, block.name, block.place,
                               not rule.earlier_only)

    def opened(rows: pa.Table) -> tuple[Block, np.ndarray, np.ndarray]:
        kinds = rows["kind"].to_numpy()
        text = rows.take(np.flatnonzero(kinds == _TEXTS))
        block = Block(text["block"][0].as_py(), text["names"][0].as_py(), rule)
        return block, *block.judged(rows.take(np.flatnonzero(kinds == _RUNS)))

    def send_windows(rows: pa.Table) -> pa.Table:
        block, _, unclear = opened(rows)
        _, names, places = block.windows(np.flatnonzero(unclear))
        return pa.Table.from_batches([_letters(rows["block"][0].as_py(), _WINDOWS, buckets, None, names, places,
                                                not rule.earlier_only)])

    def finish(rows: pa.Table) -> pa.Table:
        block, repeats, unclear = opened(rows)
        edges = np.zeros(block.bounds[-1] + 1, np.int64)  # +1 where a removed span starts, -1 where it ends
        whole = np.flatnonzero(repeats)
        np.add.at(edges, block.start[whole], 1)
        np.add.at(edges, block.start[whole] + block.count[whole] + rule.window - 1, -1)
        at, names, places = block.windows(np.flatnonzero(unclear & ~repeats))
        answers = rows.take(np.flatnonzero(rows["kind"].to_numpy() == _WINDOWS))
        every = block.windows(np.flatnonzero(unclear))
        first, several, _ = _verdicts(every[1], every[2], answers, block.number)
        gone = every[0][(every[2] > first) | (several & (not rule.earlier_only))]
        np.add.at(edges, gone, 1)
        np.add.at(edges, gone + rule.window, -1)
        stays = np.cumsum(edges[:-1]) == 0
        out = []
        for text, a, b in zip(block.texts, block.bounds[:-1], block.bounds[1:]):
            mask = stays[a:b]
            n_spans = int(np.count_nonzero(~mask[1:] & mask[:-1])) + int(b > a and not mask[0])
            out.append((int(b - a), int(b - a - np.count_nonzero(mask)), n_spans, kept(text, mask)))
        columns = list(zip(*out))
        return pa.table({"doc_id": block.doc_ids, **{
            name: pa.array(column, pa.int64()) for name, column in zip(("n_elements", "n_removed", "n_spans"), columns)},
            "kept": pa.array(columns[3], pa.binary())})

    def answers(letters: DataFrame, name: str) -> DataFrame:
        return stored(letters.groupBy("bucket").applyInArrow(_answer, _LETTER), name)

    run_answers = answers(blocks.mapInArrow(send_runs, _LETTER), "runs")
    # Only blocks with unclear runs look at single windows.
    window_answers = answers(blocks.unionByName(run_answers).groupBy("block").applyInArrow(send_windows, _LETTER), "windows")
    return (blocks.unionByName(run_answers).unionByName(window_answers).groupBy("block")
            .applyInArrow(finish, "doc_id long, n_elements long, n_removed long, n_spans long, kept binary"))
