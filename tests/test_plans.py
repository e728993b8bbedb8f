"""Physical plans: native expressions only, filters and columns reach the scans,
partition filters prune folders, and no large cartesian products."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans.reports import order_detail
from furrow.plans.sales import sales_totals, split_sales
from furrow.plans.similar import similar_texts
from furrow.session import fresh_dir
from furrow.sources.files import read_partitioned, write_partitioned


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_evaluation(spark, small):
    for name in ["vip_customers_by_city", "order_lines_full", "revenue_by_segment",
                 "weather_restaurant_enrichment", "address_geocode_fallback", "recent_logs",
                 "normalize_product_documents", "customer_city_activity"]:
        p = plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name
        assert "CartesianProduct" not in p, name


def test_filters_and_columns_reach_the_scan(spark, small):
    df = jobs.order_detail_lookup.rows(spark, small, order_id=5000001)
    p = plan(df)
    assert "EqualTo(OrderId,5000001)" in p and "EqualTo(id,5000001)" in p
    vip = plan(jobs.vip_customers_by_city.rows(spark, small))
    # Only the columns the report needs are read from the wide snapshots.
    assert "ReadSchema: struct<id:bigint,status:string>" in vip
    assert "ReadSchema: struct<city:string,state:string,country:string,id:bigint,addressline:string>" in vip


def test_cells_are_looked_up_without_texts_of_bits(spark, small):
    """Binary texts took about 50 microseconds for a row, more than reading and grouping it."""
    for job in [jobs.restaurant_geohash, jobs.weather_cell_day_dedup]:
        p = plan(job(spark, small))
        assert "lpad(" not in p and "conv(" not in p


def test_partitioned_write_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(i: int) -> tuple:
        computed.add(1)
        return i, 2022, 1, i % 3

    rows = spark.createDataFrame(spark.sparkContext.range(100).map(counted), "id long, year int, month int, day int")
    path = fresh_dir(spark, "counted-parts")
    write_partitioned(rows, path)
    assert computed.value == 100 and read_partitioned(spark, path).select("id").distinct().count() == 100


def test_first_order_is_found_without_later_lines(spark):
    """Lines after the range of ids that holds the first order with lines fail when they are read."""
    moment = "timestamp'2022-01-01 00:00:00'"
    orders = spark.range(1, 30_000, 100).selectExpr(
        "id", "1L customer_id", f"{moment} created_on", "1L address_id", "date'2022-01-02' delivery_date", "date'2022-01-02' delivered_on")
    late = F.when(F.col("id") > 20_000, F.raise_error(F.lit("read too far"))).otherwise(F.lit(1)).cast("long")
    lines = spark.range(5001, 30_000, 100).select(F.col("id").alias("order_id"), late.alias("item_id"), F.lit(2).cast("long").alias("quantity"))
    items = spark.range(1, 2).selectExpr("id", "'seeds' descriptions", "cast(3 as decimal(10,2)) price")
    customers = spark.range(1, 2).selectExpr("id", "'Individual' type", "'VIP' status", f"{moment} created_on")
    places = spark.range(1, 2).selectExpr("id", f"{moment} created_on", "'Elm' city", "'Ohio' state", "'US' country", "'1 A St' addressline")
    cities = spark.createDataFrame([], "city string, state string")
    got = order_detail(orders, lines, items, customers, places, cities, cities).collect()
    assert [(r.order_id, r.total_order_price) for r in got] == [(5001, 6)]


def test_partition_filters_prune_folders(spark, small):
    path = fresh_dir(spark, "weather-parts")
    write_partitioned(spark.read.parquet(f"{small}/weather.parquet"), path)
    df = read_partitioned(spark, path).filter((F.col("year") == 2022) & (F.col("month") == 3))
    p = plan(df)
    assert "PartitionFilters: [isnotnull(year" in p and "(month" in p
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert files and all("year=2022/month=3/" in f for f in files)
    counts = read_partitioned(spark, path).groupBy(F.spark_partition_id()).count()
    assert counts.count() >= 1


def test_no_single_partition_exchange_over_fact_rows(spark, small):
    names = ["vip_customers_by_city", "orders_by_address", "customer_ids_by_segment",
             "low_activity_affiliates", "city_delivery_stats", "order_lines_full",
             "monthly_order_ids_by_state", "customer_deliveries", "daily_orders_by_city_totals",
             "revenue_by_segment", "daily_revenue", "customer_city_activity", "cells_versions",
             "weather_cell_day_dedup", "address_geocode_fallback"]
    for name in names:
        df = getattr(jobs, name)(spark, small)
        df.write.format("noop").mode("overwrite").save()
        assert "SinglePartition" not in plan(df), name


def test_top_ranks_are_cut_before_the_single_ranking_task(spark, small):
    p = plan(jobs.top_vip_cities(spark, small))
    single = p.index("Exchange SinglePartition")
    assert "WindowGroupLimit" in p[single:] and "Partial" in p[single:]


def test_orders_are_counted_before_they_join_customers(spark, small):
    """A customer with a large share of all orders joins as few rows, not as all of its orders."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.affiliate_order_counts, jobs.customer_deliveries, jobs.low_activity_affiliates,
                    jobs.vip_coupons, jobs.customer_city_activity):
            text = plan(job.rows(spark, small))
            join = next(part for part in text.split("SortMergeJoin ")[1:] if "customer_id" in part.split("]")[0])
            assert "HashAggregate" in join, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_similar_texts_are_compared_before_pairs_are_grouped(spark):
    """Pairs that only share marks are far too many to be kept, and so are the pieces of all texts."""
    texts = spark.sql("select * from values ('1 Elm St, Dayton, Ohio, US'), ('1 Oak St, Dayton, Ohio, US') as t(text)")
    p = plan(similar_texts(texts, texts, 5))
    grouped = [line for line in p.splitlines() if "HashAggregate(keys=[asked" in line]
    assert grouped and all("distance" in line for line in grouped) and "Window" not in p
    # Few texts have many marks, which no task may hold all at once.
    assert "SortMergeJoin [number" in p and "BroadcastHashJoin [number" not in p


def test_sales_totals_count_customers_without_distinct_rows_for_every_subset(spark, small):
    s = jobs._silver(spark, small)
    totals = sales_totals(split_sales(s.orders, s.order_details, s.items, s.customers, s.addresses, lambda df, name: df))
    assert "distinct" not in plan(totals)
    whole = totals.filter("order_month is null and state is null and customer_type is null and customer_status is null").first()
    buyers = (s.orders.join(s.order_details.select("order_id", "item_id"), s.orders["id"] == F.col("order_id"))
              .join(s.items.select(F.col("id").alias("item_id")), "item_id")
              .join(s.addresses.select(F.col("id").alias("address_id")), "address_id")
              .join(s.customers.select(F.col("id").alias("customer_id")), "customer_id"))
    assert whole["customers"] == buyers.select("customer_id").distinct().count() > 100
