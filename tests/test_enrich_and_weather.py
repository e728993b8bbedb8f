"""Geocoding with fallback, dense ids, incremental runs, and the weather join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators.ids import assign_positions
from furrow.plans import silver
from furrow.plans.enrich import enrich_addresses, geocode
from furrow.plans.enrich_runs import enrich_by_creation_year, enrich_in_runs
from tests.compare import bag

GAZ = "query string, hit_rank int, lat double, lng double, postal_code string, county string, neighborhood string, completed_address string"
ADDR = "addressline string, city string, state string, country string"


def gazetteer(spark):
    # Made-up geocoder answers.
    return spark.createDataFrame([
        ("1 Oak St, Town, Ohio, US", 1, 1.0, 2.0, "111", "C", "N", "1 Oak Street, Town, Ohio 111, United States"),
        ("1 Oak St, Town, Ohio, US", 1, 1.0, 2.0, "111", "C", "N", "1 Oak Street, Town, Ohio 111, United States"),
        ("1 Oak St, Town, Ohio, US", 2, 9.0, 9.0, "999", "C", "N", "wrong"),
        ("2 Elm Rd, Town, Ohio, US", 1, 3.0, 4.0, "222", "C", "N", "9999 Completely Different Boulevard Far, Town"),
        ("2 Elm Rd, Town city, Ohio state, United States", 1, 5.0, 6.0, "223", "C", "N", "2 Elm Road, Town"),
        ("7 US Highway 101, Town city, Ohio state, United States", 1, 7.0, 8.0, None, "C", "N", "7 US Highway 101, Town"),
        ("3 Ash Ln, Town, Ohio, US", 1, None, 1.0, "333", "C", "N", "3 Ash Lane, Town"),
    ], GAZ)


def test_geocode_first_hit_distance_fallback_and_rewrite(spark):
    addrs = spark.createDataFrame([("1 Oak St", "Town", "Ohio", "US"), ("2 Elm Rd", "Town", "Ohio", "US"),
                                   ("7 Us 101", "Town", "Ohio", "US"), ("4 Fir Ct", "Town", "Ohio", "US")], ADDR)
    got = {r.addressline: r for r in geocode(addrs, gazetteer(spark)).collect()}
    assert (got["1 Oak St"].lat, got["1 Oak St"].used_fallback) == (1.0, False)
    assert (got["2 Elm Rd"].lat, got["2 Elm Rd"].used_fallback) == (5.0, True)
    assert got["7 Us 101"].lat == 7.0 and got["7 Us 101"].full_address == "7 Us 101, Town, Ohio, US"
    assert got["4 Fir Ct"].lat is None


def test_enrich_appends_located_rows_with_dense_ids_once(spark):
    rows = [(dt.datetime(2020, 1, 1), "Town", "Ohio", "US", i, line)
            for i, line in enumerate(["1 Oak St", "2 Elm Rd", "7 Us 101", "3 Ash Ln", "1 Oak St"])]
    addrs = spark.createDataFrame(rows, "created_on timestamp, city string, state string, country string, id bigint, addressline string")
    first = enrich_addresses(addrs, None, gazetteer(spark))
    got = sorted((r.id, r.addressline) for r in first.collect())
    # '3 Ash Ln' lacks lat and is left for a later run; ids follow full_address order.
    assert got == [(1, "1 Oak St"), (2, "2 Elm Rd"), (3, "7 Us 101")]
    again = enrich_addresses(addrs, first, gazetteer(spark))
    assert again.count() == 3


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("k"))
    out = assign_positions(df, [F.col("k")], partitions=6).collect()
    assert sorted(r.position for r in out) == list(range(1, 5001))
    assert all(r.position == r.k + 1 for r in out)


def test_incremental_runs_equal_single_pass(spark, small):
    s = silver.load_silver(spark, small)
    gaz = spark.read.parquet(f"{small}/gazetteer.parquet")
    assert bag(enrich_by_creation_year(s.addresses, gaz).collect()) == bag(
        enrich_in_runs(s.addresses, gaz).collect())


def test_retry_queue_lists_unlocated_addresses(spark):
    from furrow.plans.enrich import retry_queue
    rows = [(dt.datetime(2020, 1, 1), "Town", "Ohio", "US", i, line)
            for i, line in enumerate(["1 Oak St", "3 Ash Ln", "4 Fir Ct", "4 Fir Ct"])]
    addrs = spark.createDataFrame(rows, "created_on timestamp, city string, state string, country string, id bigint, addressline string")
    got = {r.addressline: r.reason for r in retry_queue(addrs, gazetteer(spark)).collect()}
    assert got == {"3 Ash Ln": "no_coordinates", "4 Fir Ct": "no_answer"}


def test_order_line_issues_brute_force(spark):
    from furrow.plans.quality import order_line_issues
    lines = [(1, 10, 2), (1, 10, 2), (None, 10, 1), (2, None, 0), (9, 10, 1), (3, 10, 1), (1, 99, None), (1, 10, -1)]
    od = spark.createDataFrame(lines, "OrderId bigint, ItemId bigint, Quantity bigint")
    orders = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    snapshot = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    items = spark.createDataFrame([(10,)], "id bigint")

    def expected(o, i, q):
        out = []
        if o is None: out.append("missing_order_id")
        if i is None: out.append("missing_item_id")
        if q is None: out.append("missing_quantity")
        if q is not None and q <= 0: out.append("non_positive_quantity")
        if o is not None and o not in {1, 2, 3}: out.append("unknown_order")
        if o == 3: out.append("dropped_order")
        if i is not None and i != 10: out.append("unknown_item")
        return out
    want = sorted(((o, i, q, tuple(expected(o, i, q))) for o, i, q in lines if expected(o, i, q)), key=repr)
    got = sorted(((r.OrderId, r.ItemId, r.Quantity, tuple(r.reasons))
                  for r in order_line_issues(od, snapshot, orders, items).collect()), key=repr)
    assert got == want


def test_late_orders_match_pandas(spark, medium):
    import pandas as pd
    from furrow import jobs
    o = pd.read_parquet(f"{medium}/store_orders.parquet").dropna(subset=["id", "createdOn"]).sort_values("id")
    o["createdOn"] = o["createdOn"].dt.tz_convert("UTC").dt.tz_localize(None)
    before = o["createdOn"].cummax().shift(1)
    o["late"] = o["createdOn"] < before - pd.Timedelta(days=7)
    o["lag"] = (before.dt.normalize() - o["createdOn"].dt.normalize()).dt.days.where(o["late"])
    g = o.groupby([o.createdOn.dt.year, o.createdOn.dt.month])
    want = {(int(y), int(m)): (len(v), int(v.late.sum()), None if v.late.sum() == 0 else int(v.lag.max()))
            for (y, m), v in g}
    got = {(r.order_year, r.order_month): (r.orders, r.late_orders, r.max_late_days)
           for r in jobs.late_orders_by_month(spark, medium).collect()}
    assert got == want and sum(v[1] for v in got.values()) > 0


def test_running_max_crosses_buckets(spark):
    from furrow.operators.prefix import running_max_before
    vals = [(i, (i * 7919) % 1000) for i in range(1, 3000)]
    df = spark.createDataFrame(vals, "id bigint, v bigint")
    got = {r.id: r.m for r in running_max_before(df, "id", "v", "m", width=97).collect()}
    best = None
    for i, v in vals:
        assert got[i] == best
        best = v if best is None else max(best, v)
