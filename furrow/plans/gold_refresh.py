"""Stored gold reports brought up to date after a day's load.

Silver rows carry the load that last changed them (see :mod:`furrow.plans.day_load`).
From them follow the groups of each report that a load touches. Only the rows
of those groups are read into the report again; all others are kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans import marts, reports
from furrow.plans.day_load import CHANGED_AT, TABLES, stored
from furrow.plans.silver import ts
from furrow.sources.files import write_replace

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Report:
    """How a report is built and which of its rows a changed silver row concerns.

    ``groups`` names, per silver table, the report's columns that it determines
    and the table's expression for each. A row of the report must depend only on silver
    rows of its own group. Without groups the whole report is built again.
    """

    key: tuple[str, ...]
    reads: tuple[str, ...]
    build: Callable[[Tables], DataFrame]
    groups: dict[str, dict[str, str]] = field(default_factory=dict)

    @property
    def placed(self) -> bool:
        """Whether ``placed_orders`` has all that the report needs of orders and addresses."""
        return "addresses" in self.reads and "addressline" not in self.key

    def built(self, tables: Tables) -> DataFrame:
        return self.build(tables | {"store_orders": tables["placed_orders"]} if self.placed else tables)

    def narrowed(self, tables: Tables, groups: DataFrame) -> Tables:
        """``tables`` with only the rows that belong to ``groups``."""
        if self.placed:
            columns = {c: f"a_{e}" if t == "addresses" else e for t, part in self.groups.items() for c, e in part.items()}
            return tables | {"placed_orders": _matching(tables["placed_orders"], groups, columns, "left_semi")}
        return tables | {t: _matching(tables[t], groups, columns, "left_semi") for t, columns in self.groups.items()}


_PLACED, _PLACED_BY = ("addresses", "store_orders"), ("addresses", "store_orders", "customers")
_CITY = {"addresses": {"city": "city"}}
_CUSTOMER = {"store_orders": {"customer_id": "customer_id"}}
_DAY = {"store_orders": {"delivered_on": "delivered_on"}}


def _of(build: Callable[..., DataFrame], *names: str) -> Callable[[Tables], DataFrame]:
    return lambda tables: build(*(tables[n] for n in names))


REPORTS = {
    "vip_customers_by_city": Report(("city",), _PLACED_BY, _of(reports.vip_customers_by_city, *_PLACED_BY), _CITY),
    "orders_by_address": Report(("addressline",), _PLACED, _of(reports.orders_by_address, *_PLACED),
                                {"addresses": {"addressline": "addressline"}}),
    "customers_by_type": Report(("type",), ("customers",), _of(reports.customers_by_type, "customers")),
    "customer_ids_by_segment": Report(("type", "status"), ("customers",), _of(reports.customer_ids_by_segment, "customers"),
                                      {"customers": {"type": "type", "status": "status"}}),
    "low_activity_affiliates": Report(("customer_id",), _PLACED_BY, _of(reports.low_activity_affiliates, *_PLACED_BY), _CUSTOMER),
    "vip_coupons": Report(("customer_id",), _PLACED_BY, _of(reports.vip_coupons, *_PLACED_BY, "metropolitan_cities"), _CUSTOMER),
    "city_delivery_stats": Report(("state", "city"), _PLACED, _of(reports.city_delivery_stats, *_PLACED),
                                  {"addresses": {"state": "state", "city": "city"}}),
    "delays_by_order_type": Report(("order_type",), _PLACED, _of(reports.delays_by_order_type, *_PLACED, "metropolitan_cities")),
    "capital_vs_state_orders": Report(("state", "city"), _PLACED, _of(reports.capital_vs_state_orders, *_PLACED, "state_capitals"),
                                      {"addresses": {"state": "state"}}),
    "monthly_order_ids_by_state": Report(
        ("state", "order_year", "order_month"), _PLACED, _of(reports.monthly_order_ids_by_state, *_PLACED),
        {"addresses": {"state": "state"}, "store_orders": {"order_year": "year(created_on)", "order_month": "month(created_on)"}}),
    "affiliate_order_counts": Report(("customer_id",), ("store_orders", "customers"),
                                     _of(reports.affiliate_order_counts, "store_orders", "customers"), _CUSTOMER),
    "customer_deliveries": Report(("id", "delivered_on"), ("store_orders", "customers"),
                                  _of(reports.customer_deliveries, "store_orders", "customers"),
                                  {"store_orders": {"id": "customer_id"}}),
    "daily_orders_by_city": Report(("city", "delivered_on"), _PLACED, _of(reports.daily_orders_by_city, *_PLACED), _CITY | _DAY),
    "daily_revenue": Report(("delivered_on",), ("store_orders", "order_details", "products"),
                            _of(marts.daily_revenue, "store_orders", "order_details", "products"), _DAY),
    "customer_city_activity": Report(("city", "state", "customer_id"), _PLACED_BY, _of(marts.customer_city_activity, *_PLACED_BY),
                                     {"addresses": {"city": "city", "state": "state"}} | _CUSTOMER),
}


def _silver(spark: SparkSession, root: str) -> Tables:
    return {name: stored(spark, root, f"silver/{name}").drop(CHANGED_AT) for name in TABLES}


def _matching(rows: DataFrame, groups: DataFrame, columns: dict[str, str], how: str) -> DataFrame:
    """Semi or anti join of ``rows`` with ``groups`` on expressions of ``rows``; NULL matches NULL."""
    wanted = groups.select(*[F.col(c).alias(f"__{c}") for c in columns]).distinct()
    same = reduce(lambda a, b: a & b, [F.expr(e).eqNullSafe(F.col(f"__{c}")) for c, e in columns.items()])
    return rows.join(wanted, same, how)


def _touched_orders(spark: SparkSession, root: str, as_of: dt.datetime, previous: str) -> DataFrame:
    """order_id, by: orders of either day that a changed row belongs to, and that row's table."""
    changed = write_replace(reduce(DataFrame.unionByName, [
        stored(spark, root, f"silver/{name}").filter(F.col(CHANGED_AT) == ts(as_of))
        .select(F.lit(name).alias("table"), F.col("order_id" if name == "order_details" else "id").alias("id")).distinct()
        for name in TABLES]), f"{root}/gold_touched/changed")
    found = [changed.filter(F.col("table") == name).select(F.col("id").alias("order_id"), F.lit(name).alias("by"))
             for name in ("store_orders", "order_details")]
    for day in (_silver(spark, root), _silver(spark, previous)):
        orders = day["store_orders"].withColumnRenamed("id", "order_id")
        for name, link, rows in (("addresses", "address_id", orders), ("customers", "customer_id", orders),
                                 ("products", "item_id", day["order_details"])):
            ids = changed.filter(F.col("table") == name).select(F.col("id").alias(link))
            found.append(rows.join(ids, link, "left_semi").select("order_id", F.lit(name).alias("by")))
    return reduce(DataFrame.unionByName, found).distinct()


def _with_places(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """``orders`` with city, state and addressline (NULL for an unknown address) and whether the address is ``known``."""
    places = addresses.select(F.col("id").alias("address_id"), "city", "state", "addressline", F.lit(True).alias("known"))
    return orders.join(places, "address_id", "left")


def _touched_groups(report: Report, touched: DataFrame, changed_customers: DataFrame) -> DataFrame:
    """The report's groups that held or hold a changed row; ``touched`` has the touched orders of both days with their places."""
    rows = changed_customers
    if "store_orders" in report.reads:
        rows = touched.filter(F.col("by").isin(*report.reads))
        if "addresses" in report.groups:
            rows = rows.filter("known")
    return rows.select(*[F.expr(e).alias(c) for columns in report.groups.values() for c, e in columns.items()]).distinct()


def compared(before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """added_rows, removed_rows, changed_rows, unchanged_rows between two versions of a table with a unique ``key``."""
    others = [c for c in before.columns if c not in key]
    old, new = (df.select(F.struct(*key).alias(f"{side}_key"), F.struct(F.lit(1).alias("there"), *others).alias(side))
                for side, df in (("old", before), ("new", after)))
    both = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
    same = F.col("old").eqNullSafe(F.col("new"))
    there = F.col("old").isNotNull() & F.col("new").isNotNull()
    return both.agg(F.count_if(F.col("old").isNull()).alias("added_rows"), F.count_if(F.col("new").isNull()).alias("removed_rows"),
                    F.count_if(there & ~same).alias("changed_rows"), F.count_if(there & same).alias("unchanged_rows"))


def _placed_orders(tables: Tables, path: str) -> Tables:
    """``tables`` and ``placed_orders``, the orders joined to their addresses once for all reports."""
    return tables | {"placed_orders": write_replace(reports.place_orders(tables["addresses"], tables["store_orders"]), path)}


def build_reports(spark: SparkSession, root: str, lookups: Tables, parallel_reports: int = 5) -> None:
    """Write every report from all silver rows of the day under ``root``.

    ``lookups`` holds metropolitan_cities and state_capitals.
    """
    tables = _placed_orders(_silver(spark, root), f"{root}/gold_base/placed_orders") | lookups
    with ThreadPoolExecutor(parallel_reports) as pool:
        list(pool.map(lambda name: write_replace(REPORTS[name].built(tables), f"{root}/gold/{name}"), REPORTS))


def refresh_reports(spark: SparkSession, root: str, as_of: dt.datetime, previous: str, lookups: Tables,
                    parallel_reports: int = 5) -> DataFrame:
    """Write the reports of the day under ``root`` from those under ``previous``, renewing only touched groups.

    Returns report, added_rows, removed_rows, changed_rows and unchanged_rows, one row per report.
    """
    now, before = _silver(spark, root), _silver(spark, previous)
    ids = write_replace(_touched_orders(spark, root, as_of, previous), f"{root}/gold_touched/orders")
    touched = write_replace(reduce(DataFrame.unionByName, [
        _with_places(day["store_orders"].join(ids.withColumnRenamed("order_id", "id"), "id"), day["addresses"])
        for day in (now, before)]), f"{root}/gold_touched/placed_orders")
    changed = stored(spark, root, "silver/customers").filter(F.col(CHANGED_AT) == ts(as_of)).select("id")
    changed_customers = reduce(DataFrame.unionByName, [day["customers"].join(changed, "id", "left_semi") for day in (now, before)])
    tables = _placed_orders(now, f"{root}/gold_base/placed_orders") | lookups

    def refresh(name: str) -> tuple:
        report, old = REPORTS[name], stored(spark, previous, f"gold/{name}")
        if not report.groups:
            return (name, *compared(old, write_replace(report.built(tables), f"{root}/gold/{name}"), report.key).first())
        groups = write_replace(_touched_groups(report, touched, changed_customers), f"{root}/gold_touched/{name}")
        columns = {c: c for c in groups.columns}
        # Tables are narrowed one by one, so some groups come out that are not touched, or not whole.
        renewed = write_replace(_matching(report.built(report.narrowed(tables, groups)), groups, columns, "left_semi"),
                                f"{root}/gold_renewed/{name}")
        write_replace(_matching(old, groups, columns, "left_anti").unionByName(renewed), f"{root}/gold/{name}")
        added, removed, changed_rows, _ = compared(_matching(old, groups, columns, "left_semi"), renewed, report.key).first()
        return name, added, removed, changed_rows, old.count() - removed - changed_rows

    with ThreadPoolExecutor(parallel_reports) as pool:
        counts = list(pool.map(refresh, REPORTS))
    return spark.createDataFrame(counts, "report string, added_rows long, removed_rows long, changed_rows long, unchanged_rows long")
