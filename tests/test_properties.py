"""Properties: the validation split loses nothing, and results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans.addresses import first_check, rename_addresses
from tests.compare import bag


def test_valid_plus_rejected_is_the_input(spark, odd):
    checked = first_check(rename_addresses(spark.read.parquet(f"{odd}/addresses.parquet")))
    valid = checked.filter("ok").drop("ok")
    rejected = checked.filter(~F.col("ok")).drop("ok")
    assert bag(valid.unionByName(rejected).collect()) == bag(checked.drop("ok").collect())
    assert valid.count() > 0 and rejected.count() > 0


def test_results_do_not_depend_on_partitioning(spark, small):
    names = ["vip_customers_by_city", "customer_deliveries", "address_lines_enrich", "recent_logs",
             "weather_cell_day_dedup", "cells_snapshot", "monthly_order_ids_by_state"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append({name: bag(getattr(jobs, name)(spark, small).collect()) for name in names})
        for name in names:
            assert results[0][name] == results[1][name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_vip_map_feed_filters_and_centres(spark):
    from furrow.plans.marts import vip_map_feed
    # Made-up map points.
    points = spark.createDataFrame(
        [(10.0, 20.0, "Alpha", 300), (30.0, 40.0, "Beta", 251), (50.0, 60.0, "Hamilton", 900),
         (70.0, 80.0, "Gamma", 250)], "lat double, lng double, city string, total_vip_customers bigint")
    got = {r.city: r for r in vip_map_feed(points).collect()}
    assert set(got) == {"Alpha", "Beta"}
    assert got["Alpha"].radius == 3000 and got["Beta"].radius == 2510
    assert all((r.center_lat, r.center_lng) == (20.0, 30.0) for r in got.values())
    assert vip_map_feed(points, min_count=1000).count() == 0
