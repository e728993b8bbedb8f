"""The daily load: bronze merges, silver conforming and address repair,
lookups, enrichment, gold reports, marts, logs and load KPIs for one dated run.

Every table of a run is written under ``<root>/<layer>/<table>``; a step
reads what earlier steps wrote (which also cuts the lineage) and the previous
run's tables from ``previous``. A finished step leaves a marker, and a
restarted run skips marked steps, so a run stopped midway and started again
ends with the same tables as an uninterrupted run and applies no merge twice.
Independent tables of a step are written as concurrent Spark jobs
(``parallel_writes``), which keeps the executors busy while small jobs start.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from furrow.operators.merge import insert_missing, upsert_changed
from furrow.plans import addresses as addr
from furrow.plans import enrich, kpis, logs, lookups, marts, reports, silver
from furrow.sources.files import write_replace
from furrow.sources.tables import read_if_exists, read_table

STEPS = ["bronze", "silver", "lookups", "enrichment", "gold", "marts", "logs", "kpis"]

BRONZE_KEYS = {"customers": ["id"], "addresses": ["id"], "items": ["id"], "orders": ["id"]}
SNAPSHOTS = {"customers": "customers", "addresses": "addresses", "items": "products",
             "orders": "store_orders", "order_details": "order_details"}
LINE_KEY = ["OrderId", "ItemId", "Quantity"]


class StopRequested(RuntimeError):
    """Raised after the step named in ``stop_after`` (used to test restarts)."""


class DailyLoad:
    """One dated run of the load into ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str,
                 as_of: dt.datetime = silver.AS_OF, previous: str | None = None,
                 parallel_writes: int = 4):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.as_of, self.previous = as_of, previous
        self.parallel_writes = parallel_writes
        self.written: list[str] = []

    # -- storage ------------------------------------------------------------
    def path(self, name: str, root: str | None = None) -> str:
        return f"{(root or self.root)}/{name}"

    def _read(self, path: str) -> DataFrame | None:
        return read_if_exists(self.spark, path)

    def table(self, name: str) -> DataFrame:
        df = self._read(self.path(name))
        if df is None:
            raise RuntimeError(f"table {name} was not written in this run")
        return df

    def prior(self, name: str) -> DataFrame | None:
        """The previous run's table, or None on a first run."""
        return self._read(self.path(name, self.previous)) if self.previous else None

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))
        self.written.append(name)

    def write_all(self, tables: dict[str, Callable[[], DataFrame]]) -> None:
        """Write independent tables as concurrent Spark jobs; any failure fails the step."""
        def one(item: tuple[str, Callable[[], DataFrame]]) -> None:
            name, build = item
            self.write(name, build())
        with ThreadPoolExecutor(max_workers=max(1, self.parallel_writes)) as pool:
            for _ in pool.map(one, tables.items()):
                pass

    def snapshot(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def done(self, step: str) -> bool:
        return self._read(self.path(f"_steps/{step}")) is not None

    def mark(self, step: str) -> None:
        (self.spark.range(1).select(F.lit(step).alias("step"),
                                    F.lit(self.as_of.isoformat()).alias("as_of"))
         .write.mode("overwrite").parquet(self.path(f"_steps/{step}")))

    # -- steps --------------------------------------------------------------
    def _merge_snapshot(self, name: str, keys: list[str]) -> tuple:
        """Upsert one snapshot into its bronze table, counting the load's rows
        with observations collected during the write job itself."""
        source_obs = Observation(f"{name}-source")
        source = self.snapshot(SNAPSHOTS[name]).observe(
            source_obs, F.count(F.lit(1)).alias("num_source_rows"))
        merge_obs = Observation(f"{name}-merge")
        merged = upsert_changed(self.prior(f"bronze/{name}"), source, keys, with_action=True)
        self.write(f"bronze/{name}", merged.observe(
            merge_obs,
            F.count_if(F.col("__action") == "insert").alias("num_inserted"),
            F.count_if(F.col("__action") == "update").alias("num_updated"),
            F.count(F.lit(1)).alias("num_output_rows")).drop("__action"))
        m = {**source_obs.get, **merge_obs.get}
        return (f"bronze.{name}", m["num_source_rows"], m["num_inserted"], m["num_updated"],
                m["num_output_rows"])

    def _insert_lines(self) -> tuple:
        """Insert-only load of order lines, counted the same way."""
        prior_lines = self.prior("bronze/order_details")
        lines_obs = Observation("order_details-source")
        snapshot = self.snapshot("order_details").observe(
            lines_obs, F.count(F.lit(1)).alias("num_source_rows"))
        new_obs = Observation("order_details-insert")
        new_lines = insert_missing(prior_lines, snapshot, LINE_KEY).observe(
            new_obs, F.count(F.lit(1)).alias("num_inserted"))
        stored = new_lines if prior_lines is None else prior_lines.unionByName(new_lines)
        self.write("bronze/order_details", stored)
        inserted = new_obs.get["num_inserted"]
        before = 0 if prior_lines is None else prior_lines.count()
        return ("bronze.order_details", lines_obs.get["num_source_rows"], inserted, 0,
                before + inserted)

    def bronze(self) -> None:
        jobs = [lambda n=n, k=k: self._merge_snapshot(n, k) for n, k in BRONZE_KEYS.items()]
        jobs.append(self._insert_lines)
        with ThreadPoolExecutor(max_workers=max(1, self.parallel_writes)) as pool:
            metrics = list(pool.map(lambda job: job(), jobs))
        self.write("ops/load_metrics", self.spark.createDataFrame(
            [(t, self.as_of, *rest) for t, *rest in metrics],
            "tablename string, as_of timestamp, num_source_rows bigint, num_inserted bigint, "
            "num_updated bigint, num_output_rows bigint"))

    def silver(self) -> None:
        b = {n: self.table(f"bronze/{n}") for n in SNAPSHOTS}

        new_addresses, new_queue = addr.address_dlq_cycle(
            b["addresses"], self.prior("silver/addresses"), self.prior("silver/addresses_dlq"),
            self.as_of, materialize=True)

        self.write_all({
            "silver/customers": lambda: upsert_changed(
                self.prior("silver/customers"), silver.conform_customers(b["customers"], self.as_of), ["id"]),
            "silver/items": lambda: upsert_changed(
                self.prior("silver/items"), silver.conform_products(b["items"]), ["id"]),
            "silver/orders": lambda: self._silver_orders(b["orders"]),
            "silver/order_details": lambda: upsert_changed(
                self.prior("silver/order_details"), silver.conform_order_details(b["order_details"]),
                ["order_id", "item_id"]),
            "silver/addresses_dlq": lambda: new_queue,
            "silver/addresses": lambda: new_addresses,
        })

    def _silver_orders(self, bronze: DataFrame) -> DataFrame:
        """Accepted orders, only renamed: like the bronze ones they have no copies to remove on a first run."""
        prior, orders = self.prior("silver/orders"), silver.conform_orders(bronze, self.as_of)
        return orders if prior is None else upsert_changed(prior, orders, ["id"])

    def lookups(self) -> None:
        self.write_all({
            "silver/metropolitan_cities": lambda: lookups.metropolitan_cities(
                self.snapshot("statistical_areas"), self.snapshot("state_geocodes")),
            "silver/state_capital_cities": lambda: lookups.state_capitals(self.snapshot("landing_files")),
        })

    def enrichment(self) -> None:
        self.write("silver/addressline_enriched", enrich.enrich_addresses(
            self.table("silver/addresses"), self.prior("silver/addressline_enriched"),
            self.snapshot("gazetteer")))

    def _silver(self) -> silver.Silver:
        t = self.table
        return silver.Silver(t("silver/addresses"), t("silver/orders"), t("silver/customers"),
                             t("silver/order_details"), t("silver/items"))

    def gold(self) -> None:
        s = self._silver()
        a, o, c = s.addresses, s.orders, s.customers
        # Orders meet their addresses once for all reports that need no address line.
        placed = write_replace(reports.place_orders(a, o), self.path("gold_base/placed_orders"))
        mc, cap = self.table("silver/metropolitan_cities"), self.table("silver/state_capital_cities")
        vip = reports.vip_customers_by_city(a, placed, c)
        outputs: dict[str, Callable[[], DataFrame]] = {
            "vip_customers_by_city": lambda: vip,
            "orders_by_address": lambda: reports.orders_by_address(a, o),
            "customers_by_type": lambda: reports.customers_by_type(c),
            "customer_ids_by_segment": lambda: reports.customer_ids_by_segment(c),
            "low_activity_affiliates": lambda: reports.low_activity_affiliates(a, placed, c),
            "vip_coupons": lambda: reports.vip_coupons(a, placed, c, mc),
            "city_delivery_stats": lambda: reports.city_delivery_stats(a, placed),
            "delays_by_order_type": lambda: reports.delays_by_order_type(a, placed, mc),
            "capital_vs_state_orders": lambda: reports.capital_vs_state_orders(a, placed, cap),
            "order_detail": lambda: reports.order_detail(o, s.order_details, s.items, c, a, mc, cap),
            "monthly_order_ids_by_state": lambda: reports.monthly_order_ids_by_state(a, placed),
            "affiliate_order_counts": lambda: reports.affiliate_order_counts(o, c),
            "customer_deliveries": lambda: reports.customer_deliveries(o, c),
            "daily_orders_by_city": lambda: reports.daily_orders_by_city(a, placed),
        }
        self.write_all({f"gold/{name}": build for name, build in outputs.items()})

    def marts(self) -> None:
        s = self._silver()
        a, o, c = s.addresses, s.orders, s.customers
        ae = self.table("silver/addressline_enriched")
        mc, cap = self.table("silver/metropolitan_cities"), self.table("silver/state_capital_cities")
        t = self.table
        self.write_all({
            "gold/city_centroids": lambda: marts.city_centroids(ae),
            "gold/revenue_by_segment": lambda: marts.revenue_by_segment(
                o, a, c, s.order_details, s.items, ae, mc, cap),
            "gold/daily_revenue": lambda: marts.daily_revenue(o, s.order_details, s.items),
            "gold/customer_city_activity": lambda: marts.customer_city_activity(
                a, t("gold_base/placed_orders"), c),
            "dashboard/top_vip_cities": lambda: reports.dashboard_top_cities(t("gold/vip_customers_by_city")),
        })
        self.write_all({
            "gold/vip_city_points": lambda: marts.vip_city_points(
                t("gold/vip_customers_by_city"), t("gold/city_centroids")),
            "dashboard/revenue_by_state_metro": lambda: marts.revenue_by_state_metro(t("gold/revenue_by_segment")),
            "dashboard/revenue_series": lambda: marts.revenue_series(t("gold/daily_revenue")),
            "dashboard/inactivity_by_city": lambda: marts.inactivity_by_city(t("gold/customer_city_activity")),
        })
        self.write("dashboard/vip_map_feed", marts.vip_map_feed(t("gold/vip_city_points")))

    def logs(self) -> None:
        """Records of new log files and of those modified since they were read, which replace the old ones."""
        files = self.snapshot("landing_files").filter(F.col("path").startswith("logs/"))
        earlier, read = self.prior("ops/logs"), self.prior("ops/log_files")
        changed = files if read is None else files.join(read, ["path", "modified_at"], "left_anti")
        new = logs.parse_log_files(changed)
        if earlier is not None:
            replaced = changed.select(F.col("path").alias("log_file"))
            new = earlier.join(replaced, "log_file", "left_anti").unionByName(new)
        self.write("ops/logs", new)
        known = files.select("path", "modified_at")
        if read is not None:
            known = known.unionByName(read.join(known, "path", "left_anti"))
        self.write("ops/log_files", known)

    def kpis(self) -> None:
        self.write("ops/kpis", kpis.upsert_kpis(self.prior("ops/kpis"),
                                                kpis.kpi_rows(self.snapshot("table_history"))))

    # -- running the steps --------------------------------------------------
    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run every unfinished step in order; returns the run summary.

        Fails if ``previous`` names a folder without a finished run.
        """
        if self.previous and self._read(self.path(f"_steps/{STEPS[-1]}", self.previous)) is None:
            raise ValueError(f"{self.previous} holds no finished run to continue from")
        for step in STEPS:
            if not self.done(step):
                getattr(self, step)()
                self.mark(step)
            if step == stop_after:
                raise StopRequested(step)
        return self.summary()

    def summary(self) -> DataFrame:
        """table, rows for every table of the run (counted by Spark)."""
        names = [f"{layer}/{t}" for layer, ts in TABLES.items() for t in ts]
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("table"), "rows") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


TABLES = {
    "bronze": ["customers", "addresses", "items", "orders", "order_details"],
    "silver": ["customers", "items", "orders", "order_details", "addresses", "addresses_dlq",
               "metropolitan_cities", "state_capital_cities", "addressline_enriched"],
    "gold": ["vip_customers_by_city", "orders_by_address", "customers_by_type",
             "customer_ids_by_segment", "low_activity_affiliates", "vip_coupons",
             "city_delivery_stats", "delays_by_order_type", "capital_vs_state_orders",
             "order_detail", "monthly_order_ids_by_state", "affiliate_order_counts",
             "customer_deliveries", "daily_orders_by_city", "city_centroids", "vip_city_points",
             "revenue_by_segment", "daily_revenue", "customer_city_activity"],
    "dashboard": ["vip_map_feed", "top_vip_cities", "revenue_by_state_metro", "revenue_series",
                  "inactivity_by_city"],
    "ops": ["logs", "kpis", "load_metrics"],
}


def create_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create (or reset to empty) every table of the load under ``root``:
    typed bronze and silver tables, lookups, the enriched dimension, ops
    tables, and gold and dashboard tables whose schemas come from running the
    reports over the empty silver tables. Returns (table, columns)."""
    from furrow.plans.enrich import ENRICHED_COLUMNS
    from furrow.plans.kpis import KPI_COLUMNS, METRICS
    from furrow.plans.logs import LOG_COLUMNS
    from furrow.sources import tables as t

    def empty(schema) -> DataFrame:
        return spark.createDataFrame([], schema)

    typed = {
        "bronze/customers": empty(t.CUSTOMERS), "bronze/addresses": empty(t.ADDRESSES),
        "bronze/items": empty(t.PRODUCTS), "bronze/orders": empty(t.ORDERS),
        "bronze/order_details": empty(t.ORDER_DETAILS),
        "silver/customers": silver.conform_customers(empty(t.CUSTOMERS)),
        "silver/items": silver.conform_products(empty(t.PRODUCTS)),
        "silver/orders": silver.rename_orders(empty(t.ORDERS)),
        "silver/order_details": silver.conform_order_details(empty(t.ORDER_DETAILS)),
        "silver/addresses": addr.rename_addresses(empty(t.ADDRESSES)),
        "silver/addresses_dlq": addr.rename_addresses(empty(t.ADDRESSES))
        .withColumn("is_processed", F.lit(False)).withColumn("dlq_timestamp", F.current_timestamp()),
        "silver/metropolitan_cities": empty("city string, state string, metropolitan string"),
        "silver/state_capital_cities": empty("city string, state string, abbreviation string"),
        "silver/addressline_enriched": empty(
            "id bigint, addressline string, country string, state string, city string, "
            "full_address string, completed_address string, lat double, lng double, "
            "postal_code string, county string, neighborhood string").select(*ENRICHED_COLUMNS),
        "ops/logs": empty("log_file string, record_no int, log_date string, task_name string, "
                          "log_level string, log_message string, log_ts timestamp").select(*LOG_COLUMNS),
        "ops/kpis": empty("tablename string, version bigint, timestamp timestamp, operation string, "
                          + ", ".join(f"{m} bigint" for m in METRICS)).select(*KPI_COLUMNS),
        "ops/load_metrics": empty("tablename string, as_of timestamp, num_source_rows bigint, "
                                  "num_inserted bigint, num_updated bigint, num_output_rows bigint"),
    }
    for name, df in typed.items():
        df.limit(0).write.mode("overwrite").parquet(f"{root}/{name}")
    load = DailyLoad(spark, source="", root=root)
    load.gold()
    load.marts()
    names = list(typed) + load.written
    return spark.createDataFrame(
        [(n, ", ".join(spark.read.parquet(f"{root}/{n}").columns)) for n in names],
        "table string, columns string")
