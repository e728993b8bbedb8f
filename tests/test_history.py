"""Versions over two days' loads, and orders joined as they were created, against plain loops."""

from __future__ import annotations

import datetime as dt

import pytest

from furrow import jobs
from furrow.plans.history import add_versions

CHANGE = dt.datetime(2024, 5, 17)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def versions(spark, days, table, columns):
    """id: its versions as (values, start, end), from the silver rows of both days."""
    old, new = ({r.id: tuple(r[c] for c in columns) for r in spark.read.parquet(f"{root}/silver/{table}").collect()} for root in days)
    out = {}
    for key in old | new:
        before, after = old.get(key), new[key]
        out[key] = ([(before, None, CHANGE), (after, CHANGE, None)] if key in old and before != after
                    else [(after, None, None)])
    return out


def test_orders_as_created(spark, folder):
    days = jobs._load_two_days(spark, folder, ["customers", "addresses"])
    customers = versions(spark, days, "customers", ["type", "status"])
    places = versions(spark, days, "addresses", ["addressline", "city", "state", "country"])

    def at(history, key, time, width):
        found = [v for v, start, end in history.get(key, []) if time and (not start or start <= time) and (not end or time < end)]
        return found[0] if found else (None,) * width

    got = jobs.orders_as_created(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/store_orders_day2.parquet").count()
    for r in got:
        assert tuple(r)[4:] == at(customers, r.customer_id, r.created_on, 2) + at(places, r.address_id, r.created_on, 4), r
    history = {(r.customer_id, r.version): (r.type, r.status, r.valid_from, r.valid_to, r.is_current)
               for r in spark.table("silver_customers_history").collect()}
    assert history == {(key, n): (*values, start, end, end is None) for key, held in customers.items()
                       for n, (values, start, end) in enumerate(held, 1)}


def test_versions_of_successive_loads(spark):
    """Four loads: no change, from and to NULL, a missing key, and a load that is repeated."""
    def load(*rows):
        return spark.createDataFrame(rows, "id long, city string")

    history = add_versions(None, load((1, "a"), (2, None), (3, "c")), "id", ["city"], CHANGE)
    for n, rows in enumerate([[(1, "a"), (2, "b"), (4, "d")], [(1, "z"), (2, None), (4, "d")], [(1, "z"), (2, None), (4, "d")]]):
        history = add_versions(history, load(*rows), "id", ["city"], CHANGE + dt.timedelta(days=min(n, 1)))
    first, second = CHANGE, CHANGE + dt.timedelta(days=1)
    assert sorted((r.id, r.version, r.city, r.valid_from, r.valid_to) for r in history.collect()) == [
        (1, 1, "a", None, second), (1, 2, "z", second, None), (2, 1, None, None, first), (2, 2, "b", first, second),
        (2, 3, None, second, None), (3, 1, "c", None, None), (4, 1, "d", None, None)]
