"""Streams resume from their checkpoints; the daily load restarts cleanly; the
address queue settles after repeated cycles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow import jobs
from furrow.operators.merge import upsert_changed
from furrow.plans import addresses as addr
from furrow.plans.daily_load import DailyLoad, StopRequested
from furrow.session import fresh_dir
from furrow.sources.tables import ORDERS
from furrow.streaming.buckets import merge_batch, read_table
from furrow.streaming.orders import upsert_stream
from tests.compare import bag


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files under ``folder``."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def _files(spark, table) -> dict[str, set[str]]:
    """The files of every bucket of a streamed table."""
    paths = spark.read.parquet(table).select(F.input_file_name()).distinct().collect()
    out: dict[str, set[str]] = {}
    for (path,) in paths:
        folder, name = path.rsplit("/", 1)
        out.setdefault(folder.rsplit("=", 1)[1], set()).add(name)
    return out


def test_orders_stream_resumes_without_reapplying(spark, small):
    root = fresh_dir(spark, "orders-stream-test")
    orders = spark.read.parquet(f"{small}/store_orders.parquet")
    src = f"{root}/src"
    _split_into_files(spark, orders.filter(F.col("id") % 2 == 0), f"{src}/a", 3)
    stream = spark.readStream.schema(ORDERS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    first = upsert_stream(stream, f"{root}/bronze", f"{root}/ck", ["id"], width=300)
    assert first.count() == orders.filter(F.col("id") % 2 == 0).count()
    _split_into_files(spark, orders.filter(F.col("id") % 2 == 1), f"{src}/b", 2)
    stream = spark.readStream.schema(ORDERS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    final = upsert_stream(stream, f"{root}/bronze", f"{root}/ck", ["id"], width=300)
    assert bag(final.collect()) == bag(orders.collect())
    # A restart with nothing new leaves the state as it is.
    again = upsert_stream(stream, f"{root}/bronze", f"{root}/ck", ["id"], width=300)
    assert bag(again.collect()) == bag(orders.collect())


def test_orders_stream_updates_only_touched_buckets(spark):
    root = fresh_dir(spark, "orders-buckets-test")
    base = spark.createDataFrame([(1, None, 1, None, None, i) for i in range(0, 1000)],
                                 "customerId bigint, createdOn timestamp, addressId bigint, deliveryDate date, deliveredOn date, id bigint")
    base.repartition(1).write.parquet(f"{root}/src/a")
    stream = spark.readStream.schema(ORDERS).parquet(f"{root}/src/*")
    upsert_stream(stream, f"{root}/t", f"{root}/ck", ["id"], width=100)
    before = _files(spark, f"{root}/t")
    change = spark.createDataFrame([(2, None, 1, None, None, 5), (3, None, 1, None, None, None)], base.schema)
    change.repartition(1).write.parquet(f"{root}/src/b")
    stream = spark.readStream.schema(ORDERS).parquet(f"{root}/src/*")
    state = upsert_stream(stream, f"{root}/t", f"{root}/ck", ["id"], width=100)
    rows = {r.id: r.customerId for r in state.collect() if r.id is not None}
    assert len(rows) == 1000 and rows[5] == 2 and rows[6] == 1
    assert state.filter(F.col("id").isNull()).count() == 1
    after = _files(spark, f"{root}/t")
    assert set(after) - set(before) == {"null"} and {b for b in before if before[b] != after[b]} == {"0"}


def test_a_batch_that_stopped_while_it_replaced_its_buckets_is_completed(spark):
    """The rows of a bucket are lost midway; the batch's second run takes them from the staging folder."""
    table = f"{fresh_dir(spark, 'half-written')}/t"
    first, second = spark.range(0, 10).withColumn("v", F.lit(1)), spark.range(5, 6).withColumn("v", F.lit(2))
    bucket = F.floor(F.col("id") / 100)
    merge_batch(first, 0, table, ["id"], bucket, upsert_changed)
    merge_batch(second, 1, table, ["id"], bucket, upsert_changed)
    spark.range(0).withColumn("v", F.lit(1)).withColumn("__bucket", F.lit("0")).write.mode("overwrite").parquet(table)
    merge_batch(second, 1, table, ["id"], bucket, upsert_changed)
    assert {r.id: r.v for r in read_table(spark, table, first.schema).collect()} == {i: 1 + (i == 5) for i in range(10)}


def test_daily_load_restart_equals_uninterrupted(spark, small):
    full = {r.table: r.rows for r in DailyLoad(spark, small, fresh_dir(spark, "dl-full")).run().collect()}
    root = fresh_dir(spark, "dl-restart")
    try:
        DailyLoad(spark, small, root).run(stop_after="silver")
    except StopRequested:
        pass
    resumed = DailyLoad(spark, small, root)
    assert resumed.done("bronze") and resumed.done("silver") and not resumed.done("gold")
    summary = {r.table: r.rows for r in resumed.run().collect()}
    assert summary == full
    assert "bronze/customers" not in resumed.written


def test_second_daily_run_changes_nothing(spark, small):
    first_root = fresh_dir(spark, "dl-day1")
    DailyLoad(spark, small, first_root).run()
    second = DailyLoad(spark, small, fresh_dir(spark, "dl-day2"), previous=first_root)
    second.run()
    for t in ["bronze/customers", "bronze/orders", "silver/addresses", "silver/addresses_dlq",
              "silver/addressline_enriched", "ops/logs", "ops/kpis"]:
        a = spark.read.parquet(f"{first_root}/{t}").collect()
        b = second.table(t).collect()
        assert bag(a) == bag(b), t
    # Order lines with a NULL in a key column never match, so each run inserts them again.
    lines = spark.read.parquet(f"{first_root}/bronze/order_details")
    null_key = lines.filter(F.col("OrderId").isNull() | F.col("ItemId").isNull() | F.col("Quantity").isNull())
    assert bag(second.table("bronze/order_details").collect()) == bag(
        lines.unionByName(null_key).collect())


def test_repeated_cycles_keep_first_timestamps(spark, small):
    bronze = spark.read.parquet(f"{small}/addresses.parquet")
    s1, q1 = addr.address_dlq_cycle(bronze, None, None, dt.datetime(2024, 5, 17))
    s1, q1 = s1.checkpoint(), q1.checkpoint()
    s3 = jobs.address_dlq_repeated_cycles(spark, small)
    assert bag(s3.collect()) == bag(q1.collect())
    assert {r.dlq_timestamp for r in s3.collect()} == {dt.datetime(2024, 5, 17)}


def test_first_cycle_equals_general_cycle(spark, small, odd):
    for folder in [small, odd]:
        bronze = spark.read.parquet(f"{folder}/addresses.parquet")
        fast_s, fast_q = addr.address_dlq_cycle(bronze, None, None)
        slow_s, slow_q = addr.address_dlq_cycle(bronze, None, None, shortcut=False)
        assert bag(fast_s.collect()) == bag(slow_s.collect())
        assert bag(fast_q.collect()) == bag(slow_q.collect())


def test_daily_load_records_merge_counts(spark, small):
    load = DailyLoad(spark, small, fresh_dir(spark, "dl-metrics"))
    load.bronze()
    m = {r.tablename: r for r in load.table("ops/load_metrics").collect()}
    n = spark.read.parquet(f"{small}/store_orders.parquet").count()
    orders = m["bronze.orders"]
    assert (orders.num_source_rows, orders.num_inserted, orders.num_updated, orders.num_output_rows) == (n, n, 0, n)
    lines = spark.read.parquet(f"{small}/order_details.parquet").count()
    assert m["bronze.order_details"].num_output_rows == lines


def test_first_daily_load_only_renames_accepted_orders(spark, small, capsys):
    """A first run has no stored orders to merge with, so silver orders take no shuffle."""
    from furrow.plans.daily_load import DailyLoad
    from furrow.session import fresh_dir
    load = DailyLoad(spark, small, fresh_dir(spark, "first-load"))
    load._silver_orders(load.snapshot("store_orders")).explain()
    assert "Exchange" not in capsys.readouterr().out
