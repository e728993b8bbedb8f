"""Demand forecast: held-out error against repeating the last week, and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from furrow.plans.items import demand_forecast
from furrow.plans.silver import load_silver


def test_forecast_is_the_median_of_recent_weeks(spark):
    """Made-up orders: item 1 sells in three of four weeks, item 2 only long ago, item 3 only later."""
    days = {1: "2024-01-01", 2: "2024-01-08", 3: "2024-01-28", 4: "2020-01-01", 5: "2024-01-29"}
    orders = spark.createDataFrame(list(days.items()), "id long, day string").select(
        "id", F.col("day").cast("timestamp").alias("created_on"))
    lines = spark.createDataFrame([(1, 1, 4), (2, 1, 6), (3, 1, 9), (4, 2, 50), (5, 1, 99), (5, 3, 1), (1, None, 7)],
                                  "order_id long, item_id long, quantity long")
    got = demand_forecast(orders, lines, dt.date(2024, 1, 29), weeks=1, history_weeks=4).collect()
    assert {tuple(r) for r in got} == {(1, dt.date(2024, 1, 29), 5.0), (2, dt.date(2024, 1, 29), 0.0)}
