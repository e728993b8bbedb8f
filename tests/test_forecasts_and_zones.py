"""Forecasts, filled weather series and delivery zones against what they promise: errors on later or hidden
data, sizes of zones, and distances, all computed here by plain loops or pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans import silver
from furrow.plans.forecasts import returning_customers
from furrow.plans.weather_series import complete_series, daily_values
from furrow.plans.zones import delivery_zones


@pytest.fixture(params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def squared(forecast: pd.Series, happened: pd.Series) -> float:
    return float(((forecast - happened) ** 2).sum())


def test_late_deliveries_beat_the_share_of_each_state(spark, folder):
    got = jobs.late_delivery_forecast(spark, folder).toPandas().set_index("order_id").late_probability
    orders = pd.read_parquet(f"{folder}/store_orders.parquet").set_index("id")
    states = jobs._silver(spark, folder).addresses.select("id", "state").toPandas().set_index("id").state
    promised, delivered = pd.to_datetime(orders.deliveryDate), pd.to_datetime(orders.deliveredOn)
    created = pd.to_datetime(orders.createdOn, utc=True).dt.tz_localize(None)
    orders["late"] = (~(delivered <= promised)).astype(float)
    orders["state"] = orders.addressId.map(states).fillna("unknown")
    since, until = pd.Timestamp("2024-01-01"), pd.Timestamp("2024-05-17")
    new = orders[(created >= since) & (created < until) & (promised >= since) & (promised < until)]
    assert got.index.is_unique and set(got.index) == set(new.index) and got.between(0, 1).all()
    shares = orders[promised < since].groupby("state").late.mean()
    error = squared(got.reindex(new.index), new.late)
    assert error < squared(new.state.map(shares).fillna(orders.late.mean()), new.late)
    assert error < squared(pd.Series(new.late.mean(), new.index), new.late)


def test_returning_customers_beat_a_constant(spark, folder):
    got = jobs.customer_return_forecast(spark, folder).toPandas().set_index("customer_id").return_probability
    s = jobs._silver(spark, folder)
    orders = s.orders.join(s.customers.select(F.col("id").alias("customer_id")), "customer_id").toPandas()
    before = orders[orders.created_on < "2024-04-01"]
    after = orders[(orders.created_on >= "2024-04-01") & (orders.created_on < "2024-04-29")]
    assert got.index.is_unique and set(got.index) == set(before.customer_id) and got.between(0, 1).all()
    returned = pd.Series(got.index.isin(after.customer_id).astype(float), got.index)
    assert squared(got, returned) <= 0.95 * squared(pd.Series(returned.mean(), got.index), returned)


def test_forecasts_in_a_session_that_observed_metrics(spark, small):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    assert jobs.late_delivery_forecast(spark, small).filter("late_probability between 0 and 1").count() > 0
    assert jobs.customer_return_forecast(spark, small).filter("return_probability between 0 and 1").count() > 0


def test_later_orders_change_no_forecast(spark, small):
    s, since = jobs._silver(spark, small), dt.datetime(2024, 4, 1)
    known = s.orders.filter(F.col("created_on") < silver.ts(since))
    first, second = (returning_customers(o, s.customers, since).toPandas().set_index("customer_id").return_probability
                     for o in (s.orders, known))
    assert np.allclose(first.sort_index(), second.sort_index(), atol=1e-6)
    assert returning_customers(s.orders.limit(0), s.customers, since).count() == 0


def test_weather_series_has_every_day_and_good_estimates(spark, folder):
    values = daily_values(spark.read.parquet(f"{folder}/weather.parquet")).toPandas()
    values["reading_date"] = pd.to_datetime(values.reading_date)
    got = jobs.weather_series_complete(spark, folder).toPandas()
    got["reading_date"] = pd.to_datetime(got.reading_date)
    hidden = values[values.reading_date.dt.day == 15]
    used = values[values.reading_date.dt.day != 15]
    days = (used.reading_date.max() - used.reading_date.min()).days + 1
    assert len(got) == days * used.geohash.nunique() == len(got.drop_duplicates(["geohash", "reading_date"]))
    both = got.merge(used, on=["geohash", "reading_date"], how="left", suffixes=("", "_used"))
    assert (both.is_estimated == both.avg_tmpr_f_used.isna()).all() and both.avg_tmpr_f.notna().all()
    assert np.allclose(both.avg_tmpr_f[~both.is_estimated], both.avg_tmpr_f_used.dropna())
    last = pd.merge_asof(hidden.sort_values("reading_date"), used.sort_values("reading_date"), on="reading_date",
                         by="geohash", suffixes=("", "_last")).dropna()
    last = last.merge(got, on=["geohash", "reading_date"], suffixes=("", "_estimate"))
    assert (last.avg_tmpr_f - last.avg_tmpr_f_estimate).abs().sum() <= 0.8 * (last.avg_tmpr_f - last.avg_tmpr_f_last).abs().sum()


def test_weather_rows_without_place_date_or_number_are_left_out(spark):
    rows = [(10.0, 50.0, 40.0, 2024, 2, 28), (10.0, 50.0, 42.0, 2024, 2, 28), (10.0, 50.0, 44.0, 2024, 3, 2),
            (10.0, 95.0, 1.0, 2024, 3, 1), (None, 50.0, 1.0, 2024, 3, 1), (10.0, 50.0, float("nan"), 2024, 3, 1),
            (10.0, 50.0, None, 2024, 3, 1), (10.0, 50.0, 1.0, 2024, 2, 30), (10.0, 50.0, 1.0, None, 2, 3)]
    weather = spark.createDataFrame(rows, "lng double, lat double, avg_tmpr_f double, year int, month int, day int")
    got = complete_series(daily_values(weather)).orderBy("reading_date").collect()
    assert [(r.reading_date.isoformat(), r.is_estimated) for r in got] == [
        ("2024-02-28", False), ("2024-02-29", True), ("2024-03-01", True), ("2024-03-02", False)]
    assert (got[0].avg_tmpr_f, got[3].avg_tmpr_f) == (41.0, 44.0)
    assert complete_series(daily_values(weather.limit(0))).count() == 0


def distances(lat, lng, other_lat, other_lng):
    a, b = np.radians(lat), np.radians(other_lat)
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(other_lng - lng) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(half))


def check_zones(places: pd.DataFrame, got: pd.DataFrame, limit: int) -> None:
    both = places.merge(got, on="id")
    assert len(both) == len(places) == len(got)
    zones = both.groupby("zone_id")
    assert zones.size().max() <= limit
    assert np.allclose(both.zone_lat, zones.lat.transform("mean")) and np.allclose(both.zone_lng, zones.lng.transform("mean"))
    allowed, count = 0.0, 0
    for _, city in places.groupby(["state", "city"], dropna=False):
        k = -(-len(city) // limit)
        count += k
        allowed += distances(city.lat, city.lng, city.lat.mean(), city.lng.mean()).sum() / np.sqrt(k)
    total = distances(both.lat, both.lng, both.zone_lat, both.zone_lng).sum()
    print("zones", zones.ngroups, count, "distance", total / allowed)
    assert zones.ngroups <= count and total <= 1.2 * allowed


def test_zones_are_small_and_compact(spark, folder):
    places = jobs._enriched(spark, folder).select("id", "state", "city", "lat", "lng").toPandas()
    check_zones(places, jobs.delivery_zones(spark, folder).toPandas(), 50)


def test_zones_of_one_large_city_and_of_equal_places(spark):
    draw = np.random.default_rng(5)
    places = pd.DataFrame({"id": range(3001), "state": "Ohio", "city": "Oak", "lat": 40 + draw.random(3001) / 5,
                           "lng": -83 + draw.random(3001) / 2})
    check_zones(places, delivery_zones(spark.createDataFrame(places), 50).toPandas(), 50)
    same = spark.range(101).selectExpr("id", "CAST(NULL AS STRING) AS state", "'Oak' AS city", "40D AS lat", "-83D AS lng")
    assert sorted(r["count"] for r in delivery_zones(same, 50).groupBy("zone_id").count().collect()) == [33, 34, 34]
    assert delivery_zones(same.limit(0), 50).count() == 0
