"""Exact search for the vectors with the largest inner products.

Queries and candidates are dealt into groups; each task multiplies one group
of queries with one group of candidates, keeps the best per query, and the
short lists are merged as a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id long, tile int, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; NULL if one is NULL or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int, query_rows: int = 16384,
          candidate_rows: int = 16384, fan_in: int = 32) -> DataFrame:
    """The ``k`` best candidates of every query: (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both tables hold ``vec_id`` and ``vector`` (array of longs). The score is
    the inner product, exact while it fits 63 bits; a shorter vector counts
    as ending in zeros. Equal scores go by smaller vec_id, ranks start at 1.
    A candidate with the query's own vec_id is left out; queries with fewer
    candidates get all. Rows with a NULL vector or vec_id take no part. Rows
    that repeat a vec_id are candidates of their own; queries that share one
    share one list. A query without any candidate has no rows.
    """
    def dealt(df: DataFrame, part: str, parts: int, other: str, copies: int) -> DataFrame:
        return (df.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                .select("vec_id", "vector", F.lit(part == "block").alias("asks"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(part),
                        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)))

    q_parts = max(1, -(-queries.count() // query_rows))
    tiles = max(1, -(-candidates.count() // candidate_rows))
    dealt_out = (dealt(queries, "block", q_parts, "tile", tiles)
                 .unionByName(dealt(candidates, "tile", tiles, "block", q_parts)))
    found = (dealt_out.groupBy("block", "tile")
             .applyInArrow(lambda key, rows: _best_of_tile(key[1].as_py(), rows, k), _FOUND))
    while True:
        tiles = -(-tiles // fan_in)
        found = found.withColumn("tile", F.floor(F.col("tile") / fan_in).cast("int"))
        order = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        if tiles == 1:
            return found.select("query_id", "rank", "vec_id", "score")
        found = found.drop("rank")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as rows, shorter ones filled with zeros."""
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    ends = vectors.offsets.to_numpy()
    lengths = np.diff(ends)
    rows = np.zeros((len(ids), int(lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.values.to_numpy()[ends[0]:ends[-1]]
    order = np.argsort(ids, kind="stable")
    return ids[order], rows[order]


def _best_of_tile(tile: int, rows: pa.Table, k: int) -> pa.Table:
    queries, candidates = rows.filter(rows["asks"]), rows.filter(pc.invert(rows["asks"]))
    out: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and candidates.num_rows:
        (q_ids, q), (c_ids, c) = _matrix(queries), _matrix(candidates)
        width = min(q.shape[1], c.shape[1])
        q, c = q[:, :width], c[:, :width]
        largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * width
        kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
        columns, n = c.T.astype(kind), len(c_ids)
        keep = min(k + np.unique(c_ids, return_counts=True)[1].max(), n)  # the query itself may be among them
        for at in range(0, len(q_ids), 128):
            scores = (q[at:at + 128].astype(kind) @ columns).astype(np.int64)
            if largest * n < 2 ** 62:
                # One number orders by score, then by smaller id.
                best = np.argpartition(np.arange(n) - scores * n, keep - 1, axis=1)[:, :keep]
            else:
                best = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
            query = np.repeat(q_ids[at:at + 128], keep)
            found, value = c_ids[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()
            other = found != query
            out.append((query[other], found[other], value[other]))
    query, found, value = (np.concatenate([x[i] for x in out]) if out else np.empty(0, np.int64) for i in range(3))
    return pa.table([pa.array(query), pa.array(np.full(len(query), tile, np.int32)), pa.array(found), pa.array(value)],
                    names=["query_id", "tile", "vec_id", "score"])
