"""Sorted id lists per group, built in two phases, and one-row combinations.

Phase one sorts and de-duplicates ids within (group, id range) buckets in
parallel, so a hot group's sort is spread over many tasks; phase two only
concatenates the already-sorted buckets in bucket order. The final list of one
group is a single value and must fit in one task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16


def sorted_id_lists(df: DataFrame, keys: Sequence[str], id_col: str, out: str,
                    bucket_width: int = BUCKET_WIDTH, only: dict[str, Column] | None = None) -> DataFrame:
    """One row per group of ``keys`` with ``out`` = its distinct non-NULL ids ascending.

    ``only`` adds lists by name that hold just the ids whose rows pass a condition.
    """
    keys = list(keys)
    lists = {out: F.col(id_col)} | {n: F.when(c, F.col(id_col)) for n, c in (only or {}).items()}

    def joined(name: str) -> Column:
        return F.flatten(F.transform("__parts", lambda part: part[name])).alias(name)

    bucket = F.floor(F.col(id_col) / F.lit(bucket_width))
    parts = (df.filter(F.col(id_col).isNotNull())
             .groupBy(*keys, bucket.alias("__bucket"))
             .agg(*[F.sort_array(F.collect_set(ids)).alias(name) for name, ids in lists.items()]))
    return (parts.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("__bucket", *lists))).alias("__parts"))
            .select(*keys, *[joined(name) for name in lists]))


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into a single row.

    The rows are stacked (missing columns NULL) and folded with ``max``, which
    ignores the NULLs; no join between the aggregates is needed.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
