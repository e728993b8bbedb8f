"""Marts and dashboard feeds built from silver tables and gold reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.dates import week_start
from furrow.plans.reports import place_orders


def city_centroids(enriched: DataFrame) -> DataFrame:
    """state, city, lat, lng: mean of located rows, rounded half up to 10 places."""
    located = enriched.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return located.groupBy("state", "city").agg(F.round(F.avg("lat"), 10).alias("lat"),
                                                 F.round(F.avg("lng"), 10).alias("lng"))


def vip_city_points(vip_by_city: DataFrame, centroids: DataFrame) -> DataFrame:
    """lat, lng, city, total_vip_customers: centroids joined on city name alone."""
    return vip_by_city.join(centroids, "city").select("lat", "lng", "city", "total_vip_customers")


def vip_map_feed(points: DataFrame, min_count: int = 250,
                 exclude: Sequence[str] = ("Hamilton",)) -> DataFrame:
    """Points above ``min_count`` outside ``exclude`` with radius = 10 x count and
    the unweighted centre of all kept points on every row."""
    kept = points.filter((F.col("total_vip_customers") > min_count)
                         & ~F.col("city").isin(*exclude))
    # The kept points are a few cities (one row each), so one window over all
    # of them gives the centre on every row.
    everything = Window.partitionBy()
    return kept.select("city", "lat", "lng", "total_vip_customers",
                       (F.col("total_vip_customers") * 10).cast("long").alias("radius"),
                       F.avg("lat").over(everything).alias("center_lat"),
                       F.avg("lng").over(everything).alias("center_lng"))


def revenue_by_segment(o: DataFrame, a: DataFrame, c: DataFrame, od: DataFrame, i: DataFrame,
                       enriched: DataFrame, mc: DataFrame, cap: DataFrame) -> DataFrame:
    """Distinct orders (cnt), priced line count (total_revenue) and revenue by
    state, state code, status, type, metropolitan flag and capital flag.

    The capital lookup joins on state only; its flag is NULL for a state
    without a capital row.
    """
    addr = a.select(F.col("id").alias("a_id"), "city", "state", "country", "addressline")
    cust = c.select(F.col("id").alias("c_id"), "status", "type")
    lines = od.select("order_id", "item_id", "quantity")
    items = i.select(F.col("id").alias("i_id"), "price")
    ae = enriched.select("addressline", "country", "state", "city").withColumn("__ae", F.lit(1))
    metro = mc.select("city", "state", F.lit(True).alias("__mc"))
    capitals = cap.select("state", F.col("city").alias("cap_city"),
                          F.col("abbreviation").alias("state_code"))
    # Lookups and enriched addresses join the addresses, a far smaller table than the order lines.
    places = (addr.join(ae, ["addressline", "country", "state", "city"])
              .join(metro, ["state", "city"], "left")
              .join(capitals, "state", "left")
              .select("a_id", "state", "state_code", F.col("__mc").isNotNull().alias("is_metropolitan"),
                      (F.col("cap_city") == F.col("city")).alias("is_state_capital_city")))
    rows = (o.select("id", "customer_id", "address_id")
            .join(places, F.col("address_id") == F.col("a_id"))
            .join(cust, F.col("customer_id") == F.col("c_id"))
            .join(lines, F.col("id") == F.col("order_id"))
            .join(items, F.col("item_id") == F.col("i_id"))
            .withColumn("amount", F.col("quantity") * F.col("price")))
    return (rows.groupBy("state", "state_code", "status", "type", "is_metropolitan",
                         "is_state_capital_city")
            .agg(F.count_distinct("id").alias("cnt"),
                 F.count("amount").alias("total_revenue"),
                 F.sum("amount").cast("decimal(38,2)").alias("revenue")))


def revenue_by_state_metro(segments: DataFrame) -> DataFrame:
    """state, is_metropolitan, cnt, total_revenue, revenue summed with NULL as 0."""
    return (segments.groupBy("state", "is_metropolitan")
            .agg(F.sum(F.coalesce("cnt", F.lit(0))).cast("long").alias("cnt"),
                 F.sum(F.coalesce("total_revenue", F.lit(0))).cast("long").alias("total_revenue"),
                 F.sum(F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")))
                 .cast("decimal(38,2)").alias("revenue")))


def daily_revenue(o: DataFrame, od: DataFrame, i: DataFrame) -> DataFrame:
    """delivered_on, total_orders (joined lines), distinct_orders, revenue."""
    rows = (o.select("id", "delivered_on")
            .join(od.select("order_id", "item_id", "quantity"), F.col("id") == F.col("order_id"))
            .join(i.select(F.col("id").alias("i_id"), "price"), F.col("item_id") == F.col("i_id")))
    return (rows.groupBy("delivered_on")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_distinct("id").alias("distinct_orders"),
                 F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("revenue")))


def revenue_series(daily: DataFrame) -> DataFrame:
    """delivered_on, val = revenue."""
    return daily.select("delivered_on", F.col("revenue").alias("val"))


def customer_city_activity(a: DataFrame, o: DataFrame, c: DataFrame, threshold: int = 5) -> DataFrame:
    """city, state, customer_id, reached_at_least_5_orders_all_weeks — true when
    NO Monday-based week of the customer in that city reached ``threshold``
    orders (the name says the opposite of the value)."""
    weekly = (place_orders(a, o)
              .select("customer_id", F.col("a_city").alias("city"), F.col("a_state").alias("state"), week_start("created_on").alias("week"))
              .groupBy("customer_id", "city", "state", "week").agg(F.count(F.lit(1)).alias("orders")))
    active = (weekly.groupBy("city", "state", "customer_id").agg(F.max("orders").alias("peak"))
              .join(c.select(F.col("id").alias("c_id")), F.col("customer_id") == F.col("c_id")))
    return active.select("city", "state", "customer_id",
                         (F.col("peak") < threshold).alias("reached_at_least_5_orders_all_weeks"))


def inactivity_by_city(activity: DataFrame) -> DataFrame:
    """state, city, total_inactive_customers (flag false, the dashboard's
    negated reading), never_reached_customers (flag true), total_customers."""
    flag = F.col("reached_at_least_5_orders_all_weeks")
    return (activity.groupBy("state", "city")
            .agg(F.count_if(~flag).alias("total_inactive_customers"),
                 F.count_if(flag).alias("never_reached_customers"),
                 F.count(F.lit(1)).alias("total_customers")))
