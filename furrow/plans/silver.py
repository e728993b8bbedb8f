"""Conform bronze snapshots into silver tables.

Customers, items and order lines are flagged but not filtered (their validity
is reported, invalid rows stay); orders are filtered. Clocks are parameters
(``as_of``) so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import capitalize_first
from furrow.sources.tables import read_table

#: Default load clock: midnight UTC after the last order day of the data.
AS_OF = dt.datetime(2024, 5, 17, 0, 0, 0)
#: Earliest plausible creation and delivery time.
EARLIEST = dt.datetime(2000, 1, 1, 0, 0, 0)


def ts(value: dt.datetime) -> Column:
    """A TIMESTAMP literal read in the session time zone (UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def day(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def conform_customers(bronze: DataFrame, as_of: dt.datetime = AS_OF,
                      drop_invalid: bool = False) -> DataFrame:
    """id, type, status, created_on, is_valid — one row per bronze row.

    type = first character upper, rest lower; status likewise unless it is
    exactly ``VIP``; NULL becomes ``None``. Valid: id and created_on present,
    type Affiliate or Individual, status Regular or VIP, created between
    2000-01-01 and ``as_of`` inclusive. Invalid rows are kept unless
    ``drop_invalid``.
    """
    status = F.col("status")
    out = bronze.select(
        "id",
        capitalize_first("type").alias("type"),
        F.when(status == "VIP", status).otherwise(capitalize_first(status)).alias("status"),
        F.col("CreatedOn").alias("created_on"))
    valid = (F.col("id").isNotNull() & F.col("created_on").isNotNull()
             & F.col("type").isin("Affiliate", "Individual")
             & F.col("status").isin("Regular", "VIP")
             & F.col("created_on").between(ts(EARLIEST), ts(as_of)))
    out = out.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    return out.filter("is_valid") if drop_invalid else out


def conform_products(bronze: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """codes, descriptions, id, price, is_valid — one row per bronze row.

    Valid: no NULLs, a 10-character code, a non-empty description (blank
    counts as non-empty) and a positive price. Invalid rows are kept unless
    ``drop_invalid``.
    """
    out = bronze.select(F.col("Codes").alias("codes"), F.col("Descriptions").alias("descriptions"),
                        "id", "price")
    valid = (F.col("codes").isNotNull() & F.col("descriptions").isNotNull()
             & F.col("id").isNotNull() & F.col("price").isNotNull()
             & (F.length("codes") == 10) & (F.length("descriptions") > 0)
             & (F.col("price") > 0))
    out = out.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    return out.filter("is_valid") if drop_invalid else out


def rename_orders(bronze: DataFrame, *others: str) -> DataFrame:
    return bronze.select(
        F.col("customerId").alias("customer_id"), F.col("createdOn").alias("created_on"),
        F.col("addressId").alias("address_id"), F.col("deliveryDate").alias("delivery_date"),
        F.col("deliveredOn").alias("delivered_on"), "id", *others)


def order_kept(as_of: dt.datetime | Column = AS_OF) -> Column:
    """Complete orders with plausible dates, delivered on or after creation.

    ``as_of`` may be a timestamp column, for rows judged at times of their own.

    ``created_on <= delivered_on`` compares the timestamp with midnight of the
    delivery day, so a same-day delivery only passes for a midnight order.
    """
    cols = ["customer_id", "created_on", "address_id", "delivery_date", "delivered_on", "id"]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    last = as_of if isinstance(as_of, Column) else ts(as_of)
    last_day = last.cast("date")
    dated = (F.col("created_on").between(ts(EARLIEST), last)
             & F.col("delivery_date").between(day(EARLIEST), last_day)
             & F.col("delivered_on").between(day(EARLIEST), last_day)
             & (F.col("created_on") <= F.col("delivered_on").cast("timestamp")))
    return F.coalesce(complete & dated, F.lit(False))


def conform_orders(bronze: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Renamed orders, keeping only rows that pass :func:`order_kept`."""
    return rename_orders(bronze).filter(order_kept(as_of))


def order_line_ok() -> Column:
    """A raw order line with no NULLs and a positive quantity."""
    return F.coalesce(F.col("OrderId").isNotNull() & F.col("ItemId").isNotNull()
                      & (F.col("Quantity") > 0), F.lit(False))


def conform_order_details(bronze: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """order_id, item_id, quantity: quantity summed per (order, item) over all
    lines, repeats, zero and negative quantities included; NULL keys group
    together. Partial aggregation runs before the shuffle. With
    ``drop_invalid`` only lines passing :func:`order_line_ok` are summed."""
    if drop_invalid:
        bronze = bronze.filter(order_line_ok())
    return (bronze.groupBy(F.col("OrderId").alias("order_id"), F.col("ItemId").alias("item_id"))
            .agg(F.sum("Quantity").alias("quantity")))


class Silver(NamedTuple):
    """Silver tables of one load (lazy DataFrames)."""

    addresses: DataFrame
    orders: DataFrame
    customers: DataFrame
    order_details: DataFrame
    items: DataFrame


def first_load(bronze_orders: DataFrame, bronze_customers: DataFrame,
               bronze_details: DataFrame, bronze_products: DataFrame,
               bronze_addresses: DataFrame, as_of: dt.datetime = AS_OF,
               unique_ids: bool = True) -> Silver:
    """Silver tables as a first load into empty silver tables produces them.

    A first change-only merge into an empty table only removes copies of a
    row. Shop snapshots carry each id once (an id is the shop's primary key),
    so with ``unique_ids`` the conformed rows are the silver rows and no
    shuffle is spent; ``unique_ids=False`` removes copies sharing an id.
    Addresses go through one validation and repair cycle.
    """
    from furrow.operators.merge import dedupe_copies
    from furrow.plans.addresses import first_cycle

    def once(df: DataFrame) -> DataFrame:
        return df if unique_ids else dedupe_copies(df, ["id"])

    orders = once(conform_orders(bronze_orders, as_of))
    customers = conform_customers(bronze_customers, as_of)
    items = once(conform_products(bronze_products))
    addresses, _ = first_cycle(bronze_addresses, as_of, unique_ids)
    return Silver(addresses, orders, customers, conform_order_details(bronze_details), items)


def load_silver(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                unique_ids: bool = True) -> Silver:
    """Silver tables derived from the snapshots in ``folder``."""
    def r(name: str) -> DataFrame:
        return read_table(spark, folder, name)
    return first_load(r("store_orders"), r("customers"), r("order_details"), r("products"),
                      r("addresses"), as_of, unique_ids)
