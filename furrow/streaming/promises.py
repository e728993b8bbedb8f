"""Alerts for orders whose promised delivery day ended without a delivery.

Placed orders and deliveries arrive as two streams, in any order. What is
known of an order lives in the checkpointed state store. A batch writes the
orders that it brought news of to the table of broken promises, or removes
them from it if they arrived in time. An order whose day ends without any
news is in the table already, so it turns into an alert by the clock alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.plans.silver import EARLIEST
from furrow.streaming.buckets import merge_batch, read_table
from furrow.streaming.runner import run_available


def _replace_unkept(held: DataFrame | None, news: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``held`` without the orders in ``news``, and those of them that were not delivered by the promised day."""
    late = news.filter(F.col("delivery_date").isNotNull()
                       & (F.col("delivered_on").isNull() | (F.col("delivered_on") > F.col("delivery_date"))))
    return late if held is None else held.join(news.select(*keys), list(keys), "left_anti").unionByName(late)


def overdue_alerts(placed: DataFrame, deliveries: DataFrame, table: str, checkpoint: str, as_of: dt.datetime,
                   width: int = 1 << 20) -> DataFrame:
    """order_id, customer_id, address_id, delivery_date, overdue_at of every order overdue at ``as_of``.

    ``placed`` has id, customerId, addressId and deliveryDate, ``deliveries`` id
    and deliveredOn; both are streams. An order delivered after its day keeps its
    alert; one whose delivery in time becomes known late loses it. A run resumes
    from its checkpoint; the table is written in ranges of ``width`` ids.
    """
    order = F.struct(F.col("deliveryDate").alias("delivery_date"), F.col("customerId").alias("customer_id"),
                     F.col("addressId").alias("address_id"))
    events = placed.select(F.col("id").alias("order_id"), order.alias("placed")).unionByName(
        deliveries.select(F.col("id").alias("order_id"), F.col("deliveredOn").alias("delivered_on")), allowMissingColumns=True)
    known = (events.filter(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.max("placed").alias("placed"), F.min("delivered_on").alias("delivered_on"))
             .select("order_id", "placed.*", "delivered_on"))

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table, ["order_id"], F.floor(F.col("order_id") / width), _replace_unkept)

    run_available(known.writeStream.outputMode("update").foreachBatch(each), checkpoint)
    ended = F.col("delivery_date").between(EARLIEST.date(), (as_of - dt.timedelta(days=1)).date())
    return (read_table(placed.sparkSession, table, known.schema).filter(ended)
            .select("order_id", "customer_id", "address_id", "delivery_date",
                    F.date_add("delivery_date", 1).cast("timestamp").alias("overdue_at")))
