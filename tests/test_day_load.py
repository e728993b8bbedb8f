"""Two days of snapshots against a row-by-row Python version of the merge, silver and queue rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from furrow import jobs
from furrow.plans import silver
from furrow.plans.day_load import load_day
from furrow.session import fresh_dir

DAYS = [dt.datetime(2024, 5, 17), dt.datetime(2024, 5, 18)]
FIRST = dt.datetime(2000, 1, 1)
LINE = re.compile(r"\d+b?\s[A-Z0-9][a-z0-9']*(?:\s[A-Z0-9][a-z0-9']*)*", re.ASCII)
DIGITS = re.compile(r"\s*\d+(\s+\d+)*\s*", re.ASCII)
PLACE = re.compile(r"[A-Z][a-z]+(?:\s[A-Z][a-z]+)*", re.ASCII)


def rows(folder: str, name: str) -> list[dict]:
    out = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [{k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in out]


def second_day(folder: str) -> dict[str, list[dict]]:
    master = rows(folder, "master_data_day2")

    def part(key: str, names: dict[str, str]) -> list[dict]:
        return [{"id": r[key]} | {new: r[old] for old, new in names.items()} for r in master if r[key] is not None]
    return {
        "customers": part("customerId", {"type": "type", "status": "status", "createdOn": "CreatedOn"}),
        "addresses": part("addressId", {c: c for c in ["createdOn", "city", "state", "country", "addressline"]}),
        "products": part("productId", {c: c for c in ["Codes", "Descriptions", "price"]}),
        "store_orders": rows(folder, "store_orders_day2"), "order_details": rows(folder, "order_details_day2")}


def merge(before: dict, incoming: dict) -> tuple[dict, set]:
    """The table after a change-only upsert, and the keys inserted or replaced."""
    changed = {k for k, new in incoming.items()
               if k not in before or any(a is not None and b is not None and a != b
                                         for a, b in zip(before[k], new, strict=True))}
    return before | {k: incoming[k] for k in changed}, changed


def keyed(table: list[dict]) -> dict:
    return {r["id"]: tuple(v for _, v in sorted(r.items())) for r in table}


def cap(text: str | None) -> str:
    return "None" if text is None else text[:1].upper() + text[1:].lower()


def order_kept(r: dict, as_of: dt.datetime) -> bool:
    if None in r.values():
        return False
    delivered, promised = (dt.datetime.combine(r[c], dt.time()) for c in ["deliveredOn", "deliveryDate"])
    return (FIRST <= r["createdOn"] <= as_of and FIRST <= promised <= as_of and FIRST <= delivered <= as_of
            and r["createdOn"] <= delivered)


def address_ok(r: dict, country) -> bool:
    return (None not in (r["addressline"], r["city"], r["state"], r["country"])
            and bool(LINE.fullmatch(r["addressline"])) and not DIGITS.fullmatch(r["addressline"])
            and bool(PLACE.fullmatch(r["city"])) and bool(PLACE.fullmatch(r["state"])) and country(r["country"]))


def repaired(r: dict) -> dict:
    def clean(text: str | None) -> str | None:
        words = None if text is None else re.sub("[^A-Za-z0-9']+", " ", text).strip().split(" ")
        return None if words is None else " ".join(w[:1].upper() + w[1:].lower() for w in words)
    out = r | {c: clean(r[c]) for c in ["city", "state", "country", "addressline"]}
    return out | {"country": "US" if out["country"] == "Us" else out["country"]}


def two_days(folder: str) -> tuple[dict, dict]:
    """Per (layer, table): inserted, updated and stored rows of day two; and orders and addresses of both days."""
    first = {n: rows(folder, n) for n in ["customers", "addresses", "products", "store_orders", "order_details"]}
    bronze, stored, queue, report, history = {}, {}, {}, {}, {}
    for as_of, tables in zip(DAYS, [first, second_day(folder)], strict=True):
        for name in ["customers", "addresses", "products", "store_orders"]:
            before = bronze.get(name, {})
            columns = sorted(tables[name][0])
            bronze[name], changed = merge(before, keyed(tables[name]))
            report["bronze", name] = (len(changed - before.keys()), len(changed & before.keys()), len(bronze[name]))
            table = [dict(zip(columns, row, strict=True)) for row in bronze[name].values()]
            if name == "customers":
                table = [r | {"type": cap(r["type"]), "status": r["status"] if r["status"] == "VIP" else cap(r["status"])}
                         for r in table]
            elif name == "store_orders":
                table = [r for r in table if order_kept(r, as_of)]
            elif name == "addresses":
                valid = [r for r in table if address_ok(r, PLACE.fullmatch)]
                rejects = [r for r in table if not address_ok(r, PLACE.fullmatch)]
                queue, fresh = merge(queue, keyed(rejects))
                tried = [repaired(r) for r in rejects if r["id"] in fresh]
                fixed = [r for r in tried if address_ok(r, lambda c: c == "US")]
                queue = {k: v for k, v in queue.items() if k not in {r["id"] for r in fixed}}
                table = valid + fixed
            before = stored.get(name, {})
            stored[name], changed = merge(before, keyed(table))
            report["silver", name] = (len(changed - before.keys()), len(changed & before.keys()), len(stored[name]))
            if table:
                order = sorted(table[0])
                history[name, as_of] = ({k: dict(zip(order, v, strict=True)) for k, v in stored[name].items()}, changed)
        old = bronze.get("order_details", [])
        lines = [(r["OrderId"], r["ItemId"], r["Quantity"]) for r in tables["order_details"]]
        new = [x for x in lines if None in x or x not in set(old)]
        bronze["order_details"] = old + new
        report["bronze", "order_details"] = (len(new), 0, len(old) + len(new))
        sums: dict = {}
        for order_id, item_id, quantity in old + new:
            total = sums.get((order_id, item_id))
            sums[order_id, item_id] = total if quantity is None else quantity + (total or 0)
        nulls, full = [{k: (v,) for k, v in sums.items() if (None in k) == missing} for missing in [True, False]]
        before, kept = stored.get("order_details", ({}, 0))
        after, changed = merge(before, full)
        stored["order_details"] = (after, kept + len(nulls))
        report["silver", "order_details"] = (len(changed - before.keys()) + len(nulls), len(changed & before.keys()),
                                             len(after) + kept + len(nulls))
    return report, history


@pytest.mark.parametrize("which", ["small", "odd"])
def test_two_days_match_rules_applied_row_by_row(spark, request, which):
    folder = request.getfixturevalue(which)
    report, history = two_days(folder)
    got = {(r.layer, r.table_name): (r.inserted_rows, r.updated_rows, r.stored_rows)
           for r in jobs.next_day_load(spark, folder).collect()}
    assert got == report

    def groups(day: dt.datetime) -> dict:
        (orders, _), (places, _) = history["store_orders", day], history["addresses", day]
        return {k: (places[o["addressId"]]["city"], o["deliveredOn"]) for k, o in orders.items()
                if o["addressId"] in places}
    before, after = groups(DAYS[0]), groups(DAYS[1])
    changed_orders, changed_places = history["store_orders", DAYS[1]][1], history["addresses", DAYS[1]][1]
    touched = set()
    for day, members in zip(DAYS, [before, after], strict=True):
        orders = history["store_orders", day][0]
        touched |= {g for k, g in members.items() if k in changed_orders or orders[k]["addressId"] in changed_places}
    expected = {(*g, n, DAYS[g in touched]) for g, n in Counter(after.values()).items()}
    assert {tuple(r) for r in jobs.gold_daily_orders_refresh(spark, folder).collect()} == expected


def test_rows_of_a_load(spark):
    """Made-up customers: one unchanged, one changed, one changed only from NULL, one new, one gone."""
    schema = "id long, type string, status string, CreatedOn timestamp"
    born = dt.datetime(2020, 1, 1)
    first = [(1, "Individual", "VIP", born), (2, "Individual", "VIP", born), (3, None, "VIP", born), (5, "x", "y", born)]
    second = [(1, "Individual", "VIP", born), (2, "Affiliate", "VIP", born), (3, "Affiliate", "VIP", born),
              (4, "Individual", "VIP", born)]
    root = fresh_dir(spark, "days")
    load_day(spark, {"customers": spark.createDataFrame(first, schema)}, f"{root}/1", DAYS[0])
    load_day(spark, {"customers": spark.createDataFrame(second, schema)}, f"{root}/2", DAYS[1], previous=f"{root}/1")
    got = spark.read.parquet(f"{root}/2/bronze/customers").select("id", "type", F.col("changed_at") == silver.ts(DAYS[1]))
    assert {tuple(r) for r in got.collect()} == {(1, "Individual", False), (2, "Affiliate", True), (3, None, False),
                                                (4, "Individual", True), (5, "x", False)}
    twice = spark.createDataFrame([(1, "a", "b", born), (1, "c", "d", born)], schema)
    with pytest.raises(Exception, match="two source rows match"):
        load_day(spark, {"customers": twice}, f"{root}/3", DAYS[1], previous=f"{root}/1")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_day(spark, {"customers": twice}, f"{root}/4", DAYS[1], previous=f"{root}/none")


def test_order_accepted_once_its_dates_have_come(spark):
    """Made-up orders: the second is refused until its delivery day has come, though bronze never changes again."""
    schema = "customerId long, createdOn timestamp, addressId long, deliveryDate date, deliveredOn date, id long"
    late = dt.date(2024, 5, 19)
    orders = spark.createDataFrame([(1, dt.datetime(2024, 5, 1), 1, dt.date(2024, 5, 2), dt.date(2024, 5, 2), 1),
                                    (1, dt.datetime(2024, 5, 1), 1, late, late, 2)], schema)
    root, previous = fresh_dir(spark, "days"), None
    for n in range(4):
        load_day(spark, {"store_orders": orders}, f"{root}/{n}", DAYS[0] + dt.timedelta(days=n), previous)
        previous = f"{root}/{n}"
        stored = spark.read.parquet(f"{previous}/silver/store_orders").select("id", F.to_date("changed_at"))
        assert {tuple(r) for r in stored.collect()} == {(1, DAYS[0].date())} | ({(2, late)} if n >= 2 else set())
