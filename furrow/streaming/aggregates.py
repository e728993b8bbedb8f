"""Streaming aggregates kept in a result table.

The running aggregate lives in the checkpointed state store. Each
micro-batch emits only the groups it changed (update mode) and they replace
their previous rows in a bucketed result table (see
:mod:`furrow.streaming.buckets`), bucketed by month so late rows rewrite only
their month. A batch re-run after a failure rewrites the same rows, so
nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.merge import upsert_always
from furrow.plans.weather import cell_daily_stats
from furrow.streaming.buckets import merge_batch, read_table
from furrow.streaming.runner import run_available


def updates_to_table(aggregate: DataFrame, table: str, checkpoint: str, keys: Sequence[str],
                     bucket: Column) -> DataFrame:
    """Run a streaming aggregation; changed groups replace their rows in ``table``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table, keys, bucket, upsert_always)

    run_available(aggregate.writeStream.outputMode("update").foreachBatch(each), checkpoint)
    return read_table(aggregate.sparkSession, table, aggregate.schema)


def weather_cell_daily(stream: DataFrame, table: str, checkpoint: str,
                       precision: int = 4) -> DataFrame:
    """Running readings count and mean temperatures per (geohash, date)."""
    return updates_to_table(cell_daily_stats(stream, precision), table, checkpoint,
                            ["geohash", "wthr_date"], F.substring("wthr_date", 1, 7))


def daily_revenue_running(lines: DataFrame, orders: DataFrame, items: DataFrame, table: str,
                          checkpoint: str) -> DataFrame:
    """Running revenue per delivery day of raw order lines joined to static
    silver orders and items (stream-static joins; repeated lines count each time)."""
    joined = (lines.join(orders.select(F.col("id").alias("OrderId"), "delivered_on"), "OrderId")
              .join(items.select(F.col("id").alias("ItemId"), "price"), "ItemId"))
    agg = joined.groupBy("delivered_on").agg(
        F.sum(F.col("Quantity") * F.col("price")).cast("decimal(38,2)").alias("revenue"))
    return updates_to_table(agg, table, checkpoint, ["delivered_on"],
                            F.date_format("delivered_on", "yyyy-MM"))
