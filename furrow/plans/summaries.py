"""Distinct VIP customers of any period, from daily summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_vip_summaries(addresses: DataFrame, orders: DataFrame, customers: DataFrame, precision: int = 14) -> DataFrame:
    """city, order_day, customers: a sketch of the VIP customers who ordered to a city on a day.

    A sketch lists few customers exactly; for many it is an estimate with a
    standard error of about 1 / sqrt(2 ** ``precision``), of bounded size.
    """
    places = addresses.select(F.col("id").alias("address_id"), "city")
    vips = customers.filter(F.col("status") == "VIP").select(F.col("id").alias("customer_id"))
    ordered = orders.select("address_id", "customer_id", F.to_date("created_on").alias("order_day")).distinct()
    return (ordered.join(vips, "customer_id", "left_semi").join(places, "address_id").groupBy("city", "order_day")
            .agg(F.hll_sketch_agg("customer_id", precision).alias("customers")))


def calendar_periods(day: Column) -> Column:
    """The month, the quarter and the year of a day, as first and last days."""
    return F.array(*[F.struct(F.trunc(day, unit).alias("period_start"),
                              F.date_sub(F.add_months(F.trunc(day, unit), months), 1).alias("period_end"))
                     for unit, months in (("month", 1), ("quarter", 3), ("year", 12))])


def vip_customers_by_period(summaries: DataFrame, periods: Column | None = None) -> DataFrame:
    """city, period_start, period_end, approx_vip_customers from the stored daily ``summaries`` alone.

    ``periods`` are the periods that ``order_day`` belongs to, by default those of the calendar.
    """
    within = calendar_periods(F.col("order_day")) if periods is None else periods
    return (summaries.select("city", "customers", F.inline(within)).groupBy("city", "period_start", "period_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_vip_customers")))
