"""Bronze and silver shop tables over successive days, each row with the time it last changed.

A day's tables are written under a root of their own and read the previous
day's. Rows missing from a later snapshot stay stored. ``changed_at`` is the
load that inserted or replaced a row, so counts of a load and the groups that
a report must renew come from the stored tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.merge import insert_missing, upsert_changed, upsert_few
from furrow.plans import silver
from furrow.plans.addresses import check_and_repair
from furrow.plans.quality import validation_report
from furrow.sources.files import write_replace

TABLES = ["customers", "products", "store_orders", "order_details", "addresses"]
LINE_KEY = ["OrderId", "ItemId", "Quantity"]
CHANGED_AT = "changed_at"
log = logging.getLogger(__name__)


def stored(spark: SparkSession, root: str | None, table: str) -> DataFrame | None:
    """A table of the day stored under ``root``; None only without a root."""
    return None if root is None else spark.read.parquet(f"{root}/{table}")


def _merge(before: DataFrame | None, rows: DataFrame, keys: list[str], as_of: dt.datetime) -> DataFrame:
    return upsert_changed(before, rows.withColumn(CHANGED_AT, silver.ts(as_of)), keys,
                          compare=[c for c in rows.columns if c not in keys])


def _order_news(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accepted orders that this load changed in bronze, or that were refused when they last changed.

    Silver has met all others before. A refused order may be accepted later, when its dates no longer lie ahead.
    """
    met = (F.col(CHANGED_AT) != silver.ts(as_of)) & silver.order_kept(F.col(CHANGED_AT))
    return silver.rename_orders(bronze, CHANGED_AT).filter(silver.order_kept(as_of) & ~met).drop(CHANGED_AT)


def _line_news(bronze: DataFrame, as_of: dt.datetime, root: str) -> DataFrame:
    """Quantities per order and item that have new lines, or lack an order or item and so are never matched."""
    pair = LINE_KEY[:2]
    keyed = F.col("OrderId").isNotNull() & F.col("ItemId").isNotNull()
    new = write_replace(bronze.filter(keyed & (F.col(CHANGED_AT) == silver.ts(as_of))).select(*pair).distinct(),
                        f"{root}/changes/order_items")
    return silver.conform_order_details(bronze.join(new, pair, "left_semi").select(*LINE_KEY)
                                        .unionByName(bronze.filter(~keyed).select(*LINE_KEY)))


def load_day(spark: SparkSession, snapshots: dict[str, DataFrame], root: str, as_of: dt.datetime,
             previous: str | None = None, parallel_tables: int = 5) -> None:
    """Merge a day's ``snapshots`` (any of :data:`TABLES`) into bronze, and all of bronze into silver.

    Bronze and silver rows are replaced only when a column compares unequal;
    order lines are only added. Two different rows for one stored row fail the load.
    ``parallel_tables`` tables are loaded as concurrent Spark jobs.
    """
    conform = {
        "customers": lambda df: silver.conform_customers(df, as_of).drop("is_valid"),
        "products": lambda df: silver.conform_products(df).drop("is_valid"),
        "store_orders": lambda df: silver.conform_orders(df, as_of),
        "order_details": silver.conform_order_details,
    }
    def load(name: str) -> None:
        before = stored(spark, previous, f"bronze/{name}")
        if name == "order_details":
            rows = insert_missing(before, snapshots[name], LINE_KEY).withColumn(CHANGED_AT, silver.ts(as_of))
            rows = rows if before is None else before.unionByName(rows)
        else:
            rows = _merge(before, snapshots[name], ["id"], as_of)
        dated = write_replace(rows, f"{root}/bronze/{name}")
        bronze, before = dated.drop(CHANGED_AT), stored(spark, previous, f"silver/{name}")
        keys = ["order_id", "item_id"] if name == "order_details" else ["id"]
        if name in ("store_orders", "order_details") and before is not None:
            news = _order_news(dated, as_of) if name == "store_orders" else _line_news(dated, as_of, root)
            news = write_replace(news.withColumn(CHANGED_AT, silver.ts(as_of)), f"{root}/changes/{name}")
            compare = [c for c in news.columns if c not in (*keys, CHANGED_AT)]
            write_replace(upsert_few(before, news, keys, compare), f"{root}/silver/{name}")
            return
        if name == "addresses":
            conformed, queue = check_and_repair(bronze, stored(spark, previous, "silver/addresses_dlq"),
                                                as_of, materialize=True)
            write_replace(queue, f"{root}/silver/addresses_dlq")
        else:
            conformed = conform[name](bronze)
        if name == "store_orders":  # only renamed, so they have no copies either
            rows = conformed.withColumn(CHANGED_AT, silver.ts(as_of))
        else:
            rows = _merge(before, conformed, keys, as_of)
        write_replace(rows, f"{root}/silver/{name}")

    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        list(pool.map(load, snapshots))


def load_report(spark: SparkSession, root: str, as_of: dt.datetime, previous: str) -> DataFrame:
    """layer, table_name, inserted_rows, updated_rows, stored_rows, invalid_rows of the day under ``root``.

    Merges never remove rows, so a table grew by the rows inserted, and the
    other rows changed by this load were replaced. invalid_rows are the bronze
    rows that fail their silver rules (0 for bronze). Logs a warning for each
    table with invalid rows.
    """
    counts = None
    for layer in ["bronze", "silver"]:
        for name in TABLES:
            now = stored(spark, root, f"{layer}/{name}").agg(
                F.count(F.lit(1)).alias("stored"),
                F.count_if(F.col(CHANGED_AT) == silver.ts(as_of)).alias("changed"))
            grown = stored(spark, previous, f"{layer}/{name}").agg(
                (-F.count(F.lit(1))).alias("stored"), F.lit(0).cast("long").alias("changed"))
            for part in [now, grown]:
                part = part.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                   "stored", "changed")
                counts = part if counts is None else counts.unionByName(part)
    totals = counts.groupBy("layer", "table_name").agg(
        F.sum("stored").alias("inserted_rows"), F.sum("changed").alias("changed"),
        F.max("stored").alias("stored_rows"))
    invalid = validation_report(*(stored(spark, root, f"bronze/{n}") for n in TABLES), as_of=as_of)
    invalid = invalid.select(F.lit("silver").alias("layer"), "table_name", "invalid_rows")
    report = (totals.join(invalid, ["layer", "table_name"], "left")
              .select("layer", "table_name", "inserted_rows",
                      (F.col("changed") - F.col("inserted_rows")).alias("updated_rows"), "stored_rows",
                      F.coalesce("invalid_rows", F.lit(0)).alias("invalid_rows")))
    report = write_replace(report, f"{root}/load_report")
    for row in report.filter("invalid_rows > 0").collect():  # at most one row per table
        log.warning("%s: %d rows fail their rules", row.table_name, row.invalid_rows)
    return report


GROUPS = ["city", "delivered_on"]


def _orders_and_places(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    orders = stored(spark, root, "silver/store_orders").select("id", "address_id", "delivered_on")
    places = stored(spark, root, "silver/addresses").select(F.col("id").alias("address_id"), "city")
    return orders, places


def build_daily_orders(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """Write city, delivered_on, daily_total_orders and refreshed_at counted from all stored orders."""
    orders, places = _orders_and_places(spark, root)
    return write_replace(_counted(orders.join(places, "address_id"), as_of), f"{root}/gold/daily_orders_by_city")


def _counted(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (orders.groupBy(*GROUPS).agg(F.count(F.lit(1)).alias("daily_total_orders"))
            .withColumn("refreshed_at", silver.ts(as_of)))


def refresh_daily_orders(spark: SparkSession, root: str, as_of: dt.datetime, previous: str) -> DataFrame:
    """Write the counts of the day under ``root``, renewing only groups that its changed rows touch.

    A group is touched if it held or holds an order whose own row or address
    changed in this load; all other groups keep their row and refresh time.
    Changed rows are few, so they are picked before orders and addresses are joined.
    """
    def changed(name: str, key: str) -> DataFrame:
        return (stored(spark, root, f"silver/{name}").filter(F.col(CHANGED_AT) == silver.ts(as_of))
                .select(F.col("id").alias(key)))

    parts = []
    for day in (root, previous):
        orders, places = _orders_and_places(spark, day)
        parts += [orders.join(changed("store_orders", "id"), "id", "left_semi").join(places, "address_id"),
                  places.join(changed("addresses", "address_id"), "address_id", "left_semi").join(orders, "address_id")]
    touched = write_replace(reduce(DataFrame.unionByName, [p.select(*GROUPS) for p in parts]).distinct(),
                            f"{root}/gold/touched_city_days")
    orders, places = _orders_and_places(spark, root)
    places = places.join(touched.select("city").distinct(), "city", "left_semi")
    orders = orders.join(touched.select("delivered_on").distinct(), "delivered_on", "left_semi")
    renewed = _counted(orders.join(places, "address_id").join(touched, GROUPS, "left_semi"), as_of)
    kept = stored(spark, previous, "gold/daily_orders_by_city").join(touched, GROUPS, "left_anti")
    return write_replace(kept.unionByName(renewed), f"{root}/gold/daily_orders_by_city")
