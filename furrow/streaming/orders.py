"""Streaming bronze load of order snapshots.

Each micro-batch is merged into the bronze table with the change-only
upsert. The table is kept in id-range buckets (ids ``[b * width, (b + 1) *
width)``; see :mod:`furrow.streaming.buckets`), so a batch reads and rewrites
only the buckets its rows fall in. Orders arrive roughly in id order, so a
batch touches few buckets and its cost follows the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.merge import upsert_changed
from furrow.streaming.buckets import merge_batch, read_table
from furrow.streaming.runner import run_available


def upsert_stream(stream: DataFrame, table: str, checkpoint: str, keys: list[str],
                  width: int = 1 << 20) -> DataFrame | None:
    """Merge every micro-batch of ``stream`` into ``table``; returns the final state.

    ``keys[0]`` must be a numeric id (it places rows in buckets); rows with a
    NULL id share one bucket and are never matched.
    """
    bucket = F.floor(F.col(keys[0]) / F.lit(width)).cast("long")

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table, keys, bucket, upsert_changed)

    run_available(stream.writeStream.foreachBatch(each), checkpoint)
    return read_table(stream.sparkSession, table, stream.schema)
