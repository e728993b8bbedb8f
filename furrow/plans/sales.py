"""Sales as a star of tables: order lines in the middle, each attribute stored once around them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ["order_month", "state", "customer_type", "customer_status"]


def split_sales(orders: DataFrame, order_details: DataFrame, items: DataFrame, customers: DataFrame,
                addresses: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """The tables lines, items, customers, addresses and dates, each passed through ``store(table, name)``.

    A line links to the other tables by item_id, customer_id, address_id and
    order_date. Lines whose order, item, customer or address is unknown are left out.
    """
    tables = {
        "items": items.select(F.col("id").alias("item_id"), "codes", "descriptions", "price"),
        "customers": customers.select(F.col("id").alias("customer_id"), F.col("type").alias("customer_type"),
                                      F.col("status").alias("customer_status")),
        "addresses": addresses.select(F.col("id").alias("address_id"), "addressline", "city", "state", "country"),
    }
    placed = orders.select(F.col("id").alias("order_id"), "customer_id", "address_id",
                           F.to_date("created_on").alias("order_date"))
    for name in ("customers", "addresses"):
        placed = placed.join(tables[name], tables[name].columns[0], "left_semi")
    lines = (order_details.join(tables["items"], "item_id", "left_semi").join(placed, "order_id")
             .select("order_id", "item_id", "customer_id", "address_id", "order_date", "quantity"))
    out = {name: store(table, name) for name, table in (tables | {"lines": lines}).items()}
    day = F.col("order_date")
    dates = out["lines"].select(day).distinct().select(
        day, F.trunc(day, "month").cast("date").alias("order_month"), F.trunc(day, "quarter").alias("order_quarter"),
        F.year(day).alias("order_year"), (F.weekday(day) + 1).alias("day_of_week"))
    return out | {"dates": store(dates, "dates")}


def sales_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """orders, customers, units and revenue for every subset of :data:`LEVELS`; NULL in a level means all.

    Lines are summed per order, then per customer for every subset of month and
    state. A customer is one row in each of these totals and has one type and
    status, so the totals above them count rows instead of distinct customers.
    """
    amount = F.col("quantity") * F.col("price")
    per_order = (tables["lines"].join(tables["items"].select("item_id", "price"), "item_id")
                 .groupBy("order_id", "customer_id", "address_id", "order_date")
                 .agg(F.sum("quantity").alias("units"), F.sum(amount).alias("revenue")))
    placed = (per_order.join(tables["dates"].select("order_date", "order_month"), "order_date")
              .join(tables["addresses"].select("address_id", "state"), "address_id"))
    by_customer = [["customer_id", *levels] for levels in (["order_month", "state"], ["order_month"], ["state"], [])]
    per_customer = (placed.groupingSets(by_customer, "customer_id", "order_month", "state")
                    .agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                         F.sum("revenue").alias("revenue"))
                    .join(tables["customers"], "customer_id"))
    fixed = ["level", "order_month", "state"]
    segments = [[*fixed, *levels] for levels in (["customer_type", "customer_status"], ["customer_type"], ["customer_status"], [])]
    return (per_customer.groupingSets(segments, *fixed, "customer_type", "customer_status")
            .agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"),
                 F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .select(*LEVELS, "orders", "customers", "units", "revenue"))
