"""Customers of any period from daily summaries, and alerts for overdue orders while they stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans.summaries import calendar_periods, vip_customers_by_period
from furrow.session import fresh_dir
from furrow.streaming.promises import overdue_alerts

AS_OF = dt.datetime(2024, 5, 17)


def test_periods_count_every_vip_once(spark, medium):
    got = {tuple(r)[:3]: r.approx_vip_customers for r in jobs.vip_customers_any_period(spark, medium).collect()}
    s = jobs._silver(spark, medium)
    exact = (s.orders.join(s.customers.filter("status = 'VIP'").select(F.col("id").alias("customer_id")), "customer_id")
             .join(s.addresses.select(F.col("id").alias("address_id"), "city"), "address_id")
             .select("city", "customer_id", F.inline(calendar_periods(F.to_date("created_on"))))
             .groupBy("city", "period_start", "period_end").agg(F.count_distinct("customer_id")))
    want = {tuple(r)[:3]: r[3] for r in exact.collect()}
    errors = [abs(got[k] - n) / n for k, n in want.items()]
    assert got.keys() == want.keys() and max(errors) < 0.1 and sum(errors) / len(errors) < 0.02
    summaries = spark.table("gold_daily_vip_summaries")
    week = F.array(F.struct(F.lit(dt.date(2023, 3, 1)).alias("period_start"), F.lit(dt.date(2023, 3, 7)).alias("period_end")))
    few = vip_customers_by_period(summaries.filter("order_day between '2023-03-01' and '2023-03-07'"), week)
    assert few.count() == summaries.filter("order_day between '2023-03-01' and '2023-03-07'").select("city").distinct().count()


def test_alerts_equal_the_rule_over_the_snapshot(spark, small, odd):
    for folder in (small, odd):
        late = (spark.read.parquet(f"{folder}/store_orders.parquet").distinct()
                .filter("deliveryDate between '2000-01-01' and '2024-05-16' and (deliveredOn is null or deliveredOn > deliveryDate)")
                .selectExpr("id", "customerId", "addressId", "deliveryDate", "cast(deliveryDate + interval 1 day as timestamp)"))
        got = jobs.overdue_order_alerts(spark, folder)
        assert got.exceptAll(late).isEmpty() and late.exceptAll(got).isEmpty() and not got.isEmpty()


def test_alerts_follow_the_news_and_the_clock(spark):
    root = fresh_dir(spark, "promises-test")
    orders, deliveries = "id long, customerId long, addressId long, deliveryDate date", "id long, deliveredOn date"

    def arrive(placed, delivered, as_of=AS_OF):
        for name, rows, schema in (("placed", placed, orders), ("delivered", delivered, deliveries)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        streams = [spark.readStream.schema(s).parquet(f"{root}/{n}") for n, s in (("placed", orders), ("delivered", deliveries))]
        return sorted(r.order_id for r in overdue_alerts(*streams, f"{root}/t", f"{root}/c", as_of, width=2).collect())

    day = dt.date(2024, 5, 10)
    assert arrive([(i, 1, 1, day) for i in range(4)] + [(9, 1, 1, dt.date(2024, 5, 17))], [(0, day)]) == [1, 2, 3]
    # 1 came late, 2 was in time after all; a delivery may be known before its order.
    assert arrive([], [(1, dt.date(2024, 5, 12)), (2, day), (5, day), (6, dt.date(2024, 5, 11))]) == [1, 3]
    assert arrive([(5, 1, 1, day), (6, 1, 1, day), (7, 1, 1, None)], []) == [1, 3, 6]
    assert arrive([], [], AS_OF + dt.timedelta(days=1)) == [1, 3, 6, 9]
