"""What is known about items from the orders that hold them: pairs bought together and expected demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import week_start


def bought_together(o: DataFrame, od: DataFrame) -> DataFrame:
    """item_a, item_b, orders_both, orders_a, orders_b, similarity for each pair
    of items (item_a < item_b) that at least one order holds together.

    similarity is the cosine: orders with both, divided by the root of the
    product of each item's orders. Only items of the same order are paired, and
    pairs are counted before the shuffle.
    """
    held = (od.filter(F.col("item_id").isNotNull())
            .join(o.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .select("order_id", "item_id").distinct())
    pairs = (held.withColumnRenamed("item_id", "item_a")
             .join(held.withColumnRenamed("item_id", "item_b"), "order_id")
             .filter(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both")))
    orders = held.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"))
    # The root of each factor would round; one root keeps pairs always bought together at exactly 1.
    both = F.sqrt(F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(orders.toDF("item_a", "orders_a"), "item_a")
            .join(orders.toDF("item_b", "orders_b"), "item_b")
            .select("item_a", "item_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") / both).alias("similarity")))


def demand_forecast(o: DataFrame, od: DataFrame, first_week: dt.date, weeks: int = 4,
                    history_weeks: int = 26) -> DataFrame:
    """item_id, week_start, forecast_units for ``weeks`` weeks from the Monday ``first_week``.

    The forecast is the median of the item's weekly units over the last
    ``history_weeks`` weeks, weeks without sales counting as 0: weekly sales
    swing widely, and the median has the least absolute error. Orders created
    from ``first_week`` on are not used. Every item sold before has a forecast.
    """
    start = F.lit(first_week)
    sold = (o.filter(F.to_date("created_on") < start)
            .select(F.col("id").alias("order_id"), week_start("created_on").alias("week"))
            .join(od.filter(F.col("item_id").isNotNull()), "order_id")
            .groupBy("item_id", "week").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    recent = F.col("week") >= F.date_sub(start, 7 * history_weeks)
    units = F.col("units")
    padded = F.sort_array(F.concat(units, F.array_repeat(F.lit(0).cast("long"), F.lit(history_weeks) - F.size(units))))
    low, high = F.get(padded, F.lit((history_weeks - 1) // 2)), F.get(padded, F.lit(history_weeks // 2))
    return (sold.groupBy("item_id").agg(F.collect_list(F.when(recent, units)).alias("units"))
            .select("item_id", F.explode(F.array(*[F.date_add(start, 7 * k) for k in range(weeks)])).alias("week_start"),
                    F.greatest((low + high) / 2, F.lit(0.0)).alias("forecast_units")))
