"""Validity report over the shop snapshots: how many rows fail the silver rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.plans import silver
from furrow.plans.addresses import first_check, rename_addresses


def _counts(name: str, df: DataFrame, bad) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(bad).alias("invalid_rows")).select(
        F.lit(name).alias("table_name"), "total_rows", "invalid_rows")


def validation_report(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      order_details: DataFrame, addresses: DataFrame,
                      as_of: dt.datetime = silver.AS_OF) -> DataFrame:
    """table_name, total_rows, invalid_rows, has_invalid for the five shop tables.

    Each table is scanned once; its count and failure count come from one
    aggregate (no extra existence probe).
    """
    parts = [
        _counts("customers", silver.conform_customers(customers, as_of), ~F.col("is_valid")),
        _counts("products", silver.conform_products(products), ~F.col("is_valid")),
        _counts("store_orders", silver.rename_orders(orders), ~silver.order_kept(as_of)),
        _counts("order_details", order_details, ~silver.order_line_ok()),
        _counts("addresses", first_check(rename_addresses(addresses)), ~F.col("ok")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("has_invalid", F.col("invalid_rows") > 0)


def order_line_issues(order_details: DataFrame, snapshot: DataFrame, orders: DataFrame,
                      items: DataFrame) -> DataFrame:
    """Raw order lines that fail a rule, with every reason that applies.

    Reasons: ``missing_order_id``, ``missing_item_id``, ``missing_quantity``,
    ``non_positive_quantity``, ``unknown_order`` (no order with that id in the
    shop's ``snapshot``), ``dropped_order`` (there, but its rules keep it out of
    the silver ``orders``) and ``unknown_item`` (no item with that id). Repeated
    lines are repeated.
    The existence checks are left outer joins against the distinct ids, so no
    line is multiplied.
    """
    kept = orders.select("id", F.lit(True).alias("kept"))
    known_orders = (snapshot.select("id", F.lit(False).alias("kept")).unionByName(kept)
                    .groupBy(F.col("id").alias("__oid")).agg(F.max("kept").alias("__o")))
    known_items = items.select(F.col("id").alias("__iid")).distinct().withColumn("__i", F.lit(True))
    lines = (order_details
             .join(known_orders, F.col("OrderId") == F.col("__oid"), "left")
             .join(known_items, F.col("ItemId") == F.col("__iid"), "left"))
    checks = [
        (F.col("OrderId").isNull(), "missing_order_id"),
        (F.col("ItemId").isNull(), "missing_item_id"),
        (F.col("Quantity").isNull(), "missing_quantity"),
        (F.col("Quantity") <= 0, "non_positive_quantity"),
        (F.col("OrderId").isNotNull() & F.col("__o").isNull(), "unknown_order"),
        (~F.col("__o"), "dropped_order"),
        (F.col("ItemId").isNotNull() & F.col("__i").isNull(), "unknown_item"),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for c, name in checks]),
                       lambda x: x.isNotNull())
    return (lines.select("OrderId", "ItemId", "Quantity", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def late_orders_by_month(orders: DataFrame, grace_days: int = 7, width: int = 1 << 20) -> DataFrame:
    """Late-arriving orders per creation month.

    Order ids follow arrival. An order is late when its creation time is more
    than ``grace_days`` before the latest creation time among orders that
    arrived before it; such rows land behind already-loaded periods, so this
    sizes how far back an incremental load must look. Output: order_year,
    order_month, orders, late_orders, max_late_days (orders without an id or
    creation time are left out).
    """
    from furrow.operators.prefix import running_max_before
    rows = (orders.filter(F.col("id").isNotNull() & F.col("createdOn").isNotNull())
            .select("id", "createdOn"))
    seen = running_max_before(rows, "id", "createdOn", "latest_before", width)
    lag = F.datediff(F.to_date("latest_before"), F.to_date("createdOn"))
    late = F.col("createdOn") < F.col("latest_before") - F.make_interval(days=F.lit(grace_days))
    return (seen.withColumn("late", F.coalesce(late, F.lit(False)))
            .groupBy(F.year("createdOn").alias("order_year"), F.month("createdOn").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders"),
                 F.max(F.when(F.col("late"), lag)).alias("max_late_days")))
