"""Nothing disappears: tables of many files, grown log files, wrong folders, odd text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow import jobs
from furrow.functions.text import PLACE_NAME
from furrow.plans.daily_load import DailyLoad
from furrow.session import fresh_dir
from furrow.sources.tables import read_if_exists, read_table
from tests.compare import bag


@pytest.mark.parametrize("job", ["orders_stream_bronze", "log_stream_ingest"])
def test_streams_read_tables_of_one_or_many_files(spark, small, job):
    many = fresh_dir(spark, "many-files")
    for name in ("store_orders", "landing_files"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{many}/{name}.parquet")
    read_table(spark, small, "store_orders").limit(5).write.parquet(f"{many}/store_orders.parquet2")
    run = getattr(jobs, job)
    assert bag(run(spark, many).collect()) == bag(run(spark, small).collect())


class _Logs(DailyLoad):
    """A load that has only log files to read."""

    def __init__(self, spark, files, root, previous=None):
        super().__init__(spark, "", root, previous=previous)
        self.files = files

    def snapshot(self, name):
        return self.spark.createDataFrame(self.files, "path string, body string, modified_at timestamp")


def test_a_grown_log_file_is_read_again(spark):
    # Log records made up for this test.
    one, two = "01/02/2024 10:00:00↭load↭INFO↭start\n", "01/02/2024 10:05:00↭load↭INFO↭end\n"
    first, second = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    day1, day2 = fresh_dir(spark, "logs-1"), fresh_dir(spark, "logs-2")
    _Logs(spark, [("logs/a.log", one, first), ("logs/b.log", one, first)], day1).logs()
    later = _Logs(spark, [("logs/a.log", one + two, second), ("logs/b.log", one, first)], day2, previous=day1)
    later.logs()
    rows = later.table("ops/logs").groupBy("log_file").count().collect()
    assert {r["log_file"]: r["count"] for r in rows} == {"logs/a.log": 2, "logs/b.log": 1}


def test_a_wrong_previous_folder_or_damaged_table_fails(spark, small):
    with pytest.raises(ValueError, match="no finished run"):
        DailyLoad(spark, small, fresh_dir(spark, "day"), previous=fresh_dir(spark, "mistyped")).run()
    damaged = fresh_dir(spark, "damaged")
    spark.createDataFrame([("x",)], "a string").write.text(damaged)
    assert read_if_exists(spark, damaged + "-missing") is None
    with pytest.raises(Exception):
        read_if_exists(spark, damaged).collect()


def test_place_names_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("Austin",), ("Austin\n",)], "city string")
    assert [r[0] for r in df.select(F.col("city").rlike(PLACE_NAME)).collect()] == [True, False]


def test_a_gold_job_returns_what_it_wrote(spark, small):
    written, plain = jobs.affiliate_order_counts(spark, small), jobs.affiliate_order_counts.rows(spark, small)
    assert written.inputFiles() and "affiliate_order_counts" in written.inputFiles()[0]
    assert bag(written.collect()) == bag(plain.collect())
