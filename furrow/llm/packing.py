"""Best-fit packing of tokenised documents into sequences of a fixed length.

Groups of pieces are packed where they are, largest first, each piece into
the fullest sequence with room. Nearly full sequences are final; the others
go on as single items to the next round, where fewer groups pack them again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored
from furrow.llm.tokens import encoder

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "sequence_id long, offset long, filled long")


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every ``text`` (NULL: empty), append ``end_id`` and cut what exceeds ``capacity``.

    Only the first piece of a document may be shorter than ``capacity``. One
    row per piece, each in a sequence of its own so far.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, ids_of = TaskContext.get().partitionId() << 33, encoder(definition.value).ids
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(ids_of(text.as_py()) + end)
                n = len(ids) // 4
                stops = range(n % capacity or capacity, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]),
                                 next_id, 0, stop - start))
                    next_id += 1
            yield _batch(list(zip(*rows))) if rows else _batch([[]] * 8)

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, _PIECES))


def _batch(columns: list) -> pa.RecordBatch:
    names = [c.split()[0] for c in _PIECES.split(", ")]
    kinds = [pa.int32() if c.endswith(" int") else pa.int64() for c in _PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, items taken from the largest to the smallest."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    free_sizes, opened = 0, 0  # free_sizes: bit f is set if a bin has f free
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fits = free_sizes >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            chosen = with_room[free].pop()
            if not with_room[free]:
                free_sizes ^= 1 << free
        else:
            free, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - free
        if free > size:
            with_room[free - size].append(chosen)
            free_sizes |= 1 << (free - size)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, items_per_group: int = 50_000, slack: int = 8) -> DataFrame:
    """Put ``pieces`` into as few sequences of ``capacity`` ids as rounds of best-fit find.

    A sequence with at most ``slack`` free ids is final. Rounds end when one
    group has taken all open sequences, or when a round saves under one in a
    hundred of them: open sequences that are all more than half full cannot
    be joined, however they are grouped.
    """
    def pack_group(table: pa.Table) -> pa.Table:
        sequence = table.column("sequence_id").to_numpy()
        _, first, item_of = np.unique(sequence, return_index=True, return_inverse=True)
        sizes = table.column("filled").to_numpy()[first]
        bins, offsets = best_fit(sizes, capacity)
        filled = np.bincount(bins, sizes).astype(np.int64)
        names = np.zeros(len(filled), np.int64)
        names[bins[::-1]] = sequence[first][::-1]  # a bin takes the id of one of its items
        new = {"sequence_id": names[bins][item_of], "offset": table.column("offset").to_numpy() + offsets[item_of],
               "filled": filled[bins][item_of]}
        return pa.table([pa.array(new[c]) if c in new else table.column(c) for c in table.schema.names],
                        names=table.schema.names)

    pieces = stored(pieces, "pieces")
    full = F.col("filled") >= capacity - slack
    done, still_open = [pieces.filter(full)], pieces.filter(~full)
    items = still_open.select("sequence_id").distinct().count()
    while items:
        groups = -(-items // items_per_group)
        packed = stored(still_open.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("part"))
                        .applyInArrow(lambda key, table: pack_group(table), still_open.schema), "packed")
        left = packed.filter(~full).select("sequence_id").distinct().count()
        if groups == 1 or left > 0.99 * items:
            done.append(packed)
            break
        done.append(packed.filter(full))
        still_open, items = packed.filter(~full), left
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("filled")
