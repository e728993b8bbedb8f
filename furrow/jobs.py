"""Runnable jobs: each takes a session and the folder of source tables and
returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that must
write tables write them under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import session as sess
from furrow.operators.merge import upsert_changed
from furrow.plans import addresses as addr
from furrow.plans import enrich, lookups, marts, reports, silver
from furrow.sources.files import write_append, write_replace
from furrow.sources.tables import master_snapshots, read_if_exists, read_table, save_named

AS_OF = silver.AS_OF
NEXT_DAY = AS_OF + dt.timedelta(days=1)
log = logging.getLogger(__name__)


def _replace(df: DataFrame, table: str) -> DataFrame:
    """Replace the catalog table ``table`` by ``df`` and return it read back."""
    return save_named(df, table, sess.fresh_dir(df.sparkSession, table))


def replaces(table: str):
    """A job that replaces the catalog table ``table`` by its rows and returns them read back.

    ``job.rows`` computes the rows without writing, for jobs that build on them.
    """
    def wrap(job):
        @functools.wraps(job)
        def run(spark: SparkSession, folder: str, *args, **options) -> DataFrame:
            return _replace(job(spark, folder, *args, **options), table)
        run.rows = job
        return run
    return wrap


def _silver(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> silver.Silver:
    sess.use_utc(spark)
    return silver.load_silver(spark, folder, as_of)


def _metro(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.metropolitan_cities(read_table(spark, folder, "statistical_areas"),
                                       read_table(spark, folder, "state_geocodes"))


def _capitals(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.state_capitals(read_table(spark, folder, "landing_files"))


def _enriched(spark: SparkSession, folder: str, s: silver.Silver | None = None,
              ids: bool = True) -> DataFrame:
    """The enriched dimension of a first run; ``ids=False`` skips numbering
    for jobs that only use its addresses and answers."""
    s = s or _silver(spark, folder)
    gazetteer = read_table(spark, folder, "gazetteer")
    if ids:
        return enrich.enrich_addresses(s.addresses, None, gazetteer)
    return enrich.located_addresses(s.addresses, None, gazetteer)


# --- gold reports -----------------------------------------------------------

@replaces("gold_vip_customers_by_city")
def vip_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct VIP customers who ordered to each city name."""
    s = _silver(spark, folder)
    return reports.vip_customers_by_city(s.addresses, s.orders, s.customers)


def approx_vip_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct VIP customers per city name (HyperLogLog++), for
    order volumes where exact distinct counting is too costly."""
    s = _silver(spark, folder)
    return reports.approx_vip_customers_by_city(s.addresses, s.orders, s.customers)


def vip_customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct VIP customers per city and calendar month, quarter and year, from stored daily summaries."""
    from furrow.plans.summaries import daily_vip_summaries, vip_customers_by_period
    s = _silver(spark, folder)
    return vip_customers_by_period(_replace(daily_vip_summaries(s.addresses, s.orders, s.customers), "gold_daily_vip_summaries"))


def top_vip_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with dense VIP-count rank 1 to 5; ties can add rows."""
    return reports.top_vip_cities(vip_customers_by_city.rows(spark, folder))


def dashboard_top_vip_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the first five cities by VIP count, ties broken by city name."""
    return reports.dashboard_top_cities(vip_customers_by_city.rows(spark, folder))


@replaces("gold_orders_by_address")
def orders_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct delivered orders per address line text."""
    s = _silver(spark, folder)
    return reports.orders_by_address(s.addresses, s.orders)


@replaces("gold_customers_by_type")
def customers_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Regular and VIP customer counts per type with a Total row."""
    return reports.customers_by_type(_silver(spark, folder).customers)


def customers_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts by type and status with per-type subtotals and a grand total."""
    return reports.customers_rollup(_silver(spark, folder).customers)


@replaces("gold_customer_ids_by_segment")
def customer_ids_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending customer ids per type and status."""
    return reports.customer_ids_by_segment(_silver(spark, folder).customers)


@replaces("gold_low_activity_affiliates")
def low_activity_affiliates(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliates with orders but no Monday-based week of five or more orders."""
    s = _silver(spark, folder)
    return reports.low_activity_affiliates(s.addresses, s.orders, s.customers)


@replaces("gold_vip_coupons")
def vip_coupons(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon amount per VIP customer: five per distinct order to a metropolitan city."""
    s = _silver(spark, folder)
    return reports.vip_coupons(s.addresses, s.orders, s.customers, _metro(spark, folder))


@replaces("gold_city_delivery_stats")
def city_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Order-weighted delivery days and orders per active day, per state and city."""
    s = _silver(spark, folder)
    return reports.city_delivery_stats(s.addresses, s.orders)


def avg_delivery_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery days per city name, unrounded."""
    s = _silver(spark, folder)
    return reports.avg_delivery_by_city(s.addresses, s.orders)


@replaces("gold_delays_by_order_type")
def delays_by_order_type(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered more than seven days after creation, metropolitan versus regional."""
    s = _silver(spark, folder)
    return reports.delays_by_order_type(s.addresses, s.orders, _metro(spark, folder))


def delays_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered more than seven days after creation, per customer type."""
    s = _silver(spark, folder)
    return reports.delays_by_customer_type(s.orders, s.customers)


@replaces("gold_capital_vs_state_orders")
def capital_vs_state_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each state capital's order count next to its whole state's."""
    s = _silver(spark, folder)
    return reports.capital_vs_state_orders(s.addresses, s.orders, _capitals(spark, folder))


def order_lines_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with item, customer, delivery details, line and order totals and lookup flags."""
    s = _silver(spark, folder)
    return reports.order_lines_full(s.orders, s.order_details, s.items, s.customers, s.addresses,
                                    _metro(spark, folder), _capitals(spark, folder))


@replaces("gold_order_detail_lookup")
def order_detail_lookup(spark: SparkSession, folder: str, order_id: int | None = None) -> DataFrame:
    """The full lines of one order (by default the smallest order id with lines)."""
    s = _silver(spark, folder)
    return reports.order_detail(s.orders, s.order_details, s.items, s.customers, s.addresses,
                                _metro(spark, folder), _capitals(spark, folder), order_id)


def order_header(spark: SparkSession, folder: str, order_id: int | None = None) -> DataFrame:
    """One order with its order, address and customer columns (by default the lowest id)."""
    s = _silver(spark, folder)
    return reports.order_header(s.orders, s.addresses, s.customers, order_id)


@replaces("gold_monthly_order_ids_by_state")
def monthly_order_ids_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending order ids per state and creation month."""
    s = _silver(spark, folder)
    return reports.monthly_order_ids_by_state(s.addresses, s.orders)


def monthly_order_counts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts per state and creation month."""
    s = _silver(spark, folder)
    return reports.monthly_order_counts_by_state(s.addresses, s.orders)


@replaces("gold_affiliate_order_counts")
def affiliate_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders per affiliate customer."""
    s = _silver(spark, folder)
    return reports.affiliate_order_counts(s.orders, s.customers)


@replaces("gold_customer_deliveries")
def customer_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and delivery day: the day's orders, delivery days and all-time orders."""
    s = _silver(spark, folder)
    return reports.customer_deliveries(s.orders, s.customers)


@replaces("gold_daily_orders_by_city")
def daily_orders_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per city name and delivery day."""
    s = _silver(spark, folder)
    return reports.daily_orders_by_city(s.addresses, s.orders)


def daily_orders_by_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivered orders per city with the city's delivery days and all-time orders."""
    s = _silver(spark, folder)
    return reports.daily_orders_by_city_totals(s.addresses, s.orders)


@replaces("gold_customer_order_lists")
def customer_order_lists(spark: SparkSession, folder: str,
                         period: tuple[dt.date, dt.date] = (dt.date(2022, 1, 1), dt.date(2022, 2, 1)),
                         ) -> DataFrame:
    """Each customer's orders, for all time and delivered in ``period``, as counts and id lists."""
    s = _silver(spark, folder)
    return reports.customer_order_lists(s.orders, s.customers, period)


def city_day_order_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per city and delivery day as counts and id lists, for queries by name.

    Stores the tables ``silver_orders`` and ``silver_addresses`` and reads them
    by name; the result is the view ``city_day_order_lists``.
    """
    s = _silver(spark, folder)
    orders, places = _replace(s.orders, "silver_orders"), _replace(s.addresses, "silver_addresses")
    reports.city_day_order_lists(places, orders).createOrReplaceTempView("city_day_order_lists")
    return spark.table("city_day_order_lists")


def delivery_promises(spark: SparkSession, folder: str) -> DataFrame:
    """How promised delivery days before the load day were kept, per state and month."""
    s = _silver(spark, folder)
    return reports.delivery_promises(s.addresses, read_table(spark, folder, "store_orders"),
                                     silver.EARLIEST.date(), (AS_OF - dt.timedelta(days=1)).date())


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items held by the same orders, and how strongly each pair belongs together."""
    from furrow.plans.items import bought_together
    s = _silver(spark, folder)
    return bought_together(s.orders, s.order_details)


def item_demand_forecast(spark: SparkSession, folder: str,
                         first_week: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Expected weekly units per item for the four weeks from ``first_week``."""
    from furrow.plans.items import demand_forecast
    s = _silver(spark, folder)
    return demand_forecast(s.orders, s.order_details, first_week)


def delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    s = _silver(spark, folder)
    return reports.delivery_days_quantiles(s.addresses, s.orders)


# --- marts and dashboard feeds ----------------------------------------------

def city_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position of each enriched (state, city), for maps."""
    return marts.city_centroids(_enriched(spark, folder, ids=False))


@replaces("gold_vip_city_points")
def vip_city_points(spark: SparkSession, folder: str) -> DataFrame:
    """City centroids with their VIP customer counts, for maps."""
    s = _silver(spark, folder)
    vip = reports.vip_customers_by_city(s.addresses, s.orders, s.customers)
    return marts.vip_city_points(vip, marts.city_centroids(_enriched(spark, folder, s, ids=False)))


def vip_map_feed(spark: SparkSession, folder: str) -> DataFrame:
    """VIP map points above a minimum count with circle radius and map centre."""
    return marts.vip_map_feed(vip_city_points.rows(spark, folder))


@replaces("gold_revenue_by_segment")
def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, priced line count and revenue by state, segment and lookup flags."""
    s = _silver(spark, folder)
    return marts.revenue_by_segment(s.orders, s.addresses, s.customers, s.order_details, s.items,
                                    _enriched(spark, folder, s, ids=False), _metro(spark, folder),
                                    _capitals(spark, folder))


def revenue_by_state_metro(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, priced line count and revenue per state and metropolitan flag."""
    return marts.revenue_by_state_metro(revenue_by_segment.rows(spark, folder))


@replaces("gold_daily_revenue")
def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, line count and distinct orders per delivery day."""
    s = _silver(spark, folder)
    return marts.daily_revenue(s.orders, s.order_details, s.items)


def revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue as a date and value series."""
    return marts.revenue_series(daily_revenue.rows(spark, folder))


@replaces("gold_customer_city_activity")
def customer_city_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and customer, whether no Monday-based week reached five orders."""
    s = _silver(spark, folder)
    return marts.customer_city_activity(s.addresses, s.orders, s.customers)


def inactivity_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and city: the dashboard's inactive count, never-reached count and all customers."""
    return marts.inactivity_by_city(customer_city_activity.rows(spark, folder))


# --- silver conforming and address repair -----------------------------------

def _bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    sess.use_utc(spark)
    return read_table(spark, folder, name)


def _merge_silver(spark: SparkSession, name: str, rows: DataFrame, keys: list[str],
                  previous: str | None, invalid: DataFrame) -> DataFrame:
    """Write ``rows`` merged into the table stored at ``previous`` (None: an empty
    one) as a new version and return it; warn if there are ``invalid`` rows."""
    if previous is not None:
        rows = upsert_changed(spark.read.parquet(previous), rows, keys)
    stored = write_replace(rows, sess.fresh_dir(spark, f"silver/{name}"))
    failing = invalid.count()
    if failing:
        log.warning("%s: %d rows fail their rules", name, failing)
    return stored


def silver_customers_conform(spark: SparkSession, folder: str, previous: str | None = None) -> DataFrame:
    """Bronze customers conformed and flagged (invalid rows kept), merged into the table at ``previous``."""
    rows = silver.conform_customers(_bronze(spark, folder, "customers"))
    return _merge_silver(spark, "customers", rows, ["id"], previous, rows.filter(~F.col("is_valid")))


def silver_products_conform(spark: SparkSession, folder: str, previous: str | None = None) -> DataFrame:
    """Bronze items renamed and flagged (invalid rows kept), merged into the table at ``previous``."""
    rows = silver.conform_products(_bronze(spark, folder, "products"))
    return _merge_silver(spark, "items", rows, ["id"], previous, rows.filter(~F.col("is_valid")))


def silver_orders_conform(spark: SparkSession, folder: str, previous: str | None = None) -> DataFrame:
    """Complete, plausibly dated orders delivered after creation, merged into the table at ``previous``."""
    orders = silver.rename_orders(_bronze(spark, folder, "store_orders"))
    kept = silver.order_kept(AS_OF)
    return _merge_silver(spark, "orders", orders.filter(kept), ["id"], previous, orders.filter(~kept))


def silver_order_details_conform(spark: SparkSession, folder: str, previous: str | None = None) -> DataFrame:
    """Quantity summed per order and item over all raw lines, merged into the table at ``previous``."""
    lines = _bronze(spark, folder, "order_details")
    return _merge_silver(spark, "order_details", silver.conform_order_details(lines), ["order_id", "item_id"],
                         previous, lines.filter(~silver.order_line_ok()))


def silver_addresses_dlq_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One validation and repair cycle: replaces the silver addresses, which it returns, and their queue."""
    addresses, queue = addr.first_cycle(_bronze(spark, folder, "addresses"), AS_OF, unique_ids=True)
    _replace(queue, "silver_addresses_dlq")
    return _replace(addresses, "silver_addresses")


@replaces("silver_addresses_dlq")
def address_dlq_state(spark: SparkSession, folder: str) -> DataFrame:
    """The address queue after one cycle: rejects that repair could not fix."""
    _, queue = addr.address_dlq_cycle(_bronze(spark, folder, "addresses"), None, None, AS_OF)
    return queue


def address_dlq_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The repair step alone over the first validation's rejects."""
    return addr.first_rejects_repaired(_bronze(spark, folder, "addresses"))


def address_dlq_repeated_cycles(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """The queue after ``days`` daily cycles over the same bronze snapshot.

    Each day's silver and checked queue are checkpointed so the plan stays small.
    """
    bronze = _bronze(spark, folder, "addresses")
    sess.work_root(spark)
    silver_t, queue = None, None
    for n in range(days):
        as_of = AS_OF + dt.timedelta(days=n)
        silver_t, queue = addr.address_dlq_cycle(bronze, silver_t, queue, as_of, materialize=True)
        silver_t = silver_t.checkpoint()
    return queue


def address_pattern_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw address, whether line and place names have the expected shape."""
    return addr.pattern_flags(_bronze(spark, folder, "addresses"))


def clean_address_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw address text reduced to ASCII letters, digits, apostrophes and single spaces."""
    return addr.clean_address_text(_bronze(spark, folder, "addresses"))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing the silver rules per shop table."""
    from furrow.plans.quality import validation_report as report
    sess.use_utc(spark)
    return report(*(read_table(spark, folder, n) for n in
                    ["customers", "products", "store_orders", "order_details", "addresses"]),
                  as_of=AS_OF)


# --- lookups and enrichment -------------------------------------------------

@replaces("silver_metropolitan_cities")
def metropolitan_cities_build(spark: SparkSession, folder: str) -> DataFrame:
    """The metropolitan-city lookup from statistical areas and state codes."""
    return _metro(spark, folder)


@replaces("silver_state_capitals")
def state_capitals_build(spark: SparkSession, folder: str) -> DataFrame:
    """State capitals from the landing JSON file with postal abbreviations."""
    return _capitals(spark, folder)


def address_geocode_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer answer per distinct silver address, with the fallback query where needed."""
    s = _silver(spark, folder)
    return enrich.geocode_fallback_report(s.addresses, read_table(spark, folder, "gazetteer"))


def address_lines_enrich(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Append addresses that the dimension stored at ``path`` lacks, located and with dense ids; returns all of it.

    Without ``path`` a new dimension is started.
    """
    path = path or sess.fresh_dir(spark, "silver_address_lines")
    new = enrich.new_enriched_rows(_silver(spark, folder).addresses, read_if_exists(spark, path),
                                   read_table(spark, folder, "gazetteer"))
    write_append(new, path)
    return spark.read.parquet(path)


def address_enrich_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched dimension grown by yearly runs, ids continuing between runs."""
    from furrow.plans.enrich_runs import enrich_by_creation_year
    s = _silver(spark, folder)
    return enrich_by_creation_year(s.addresses, read_table(spark, folder, "gazetteer"))


def address_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Street edit distance and house numbers of each enriched address."""
    return enrich.match_scores(_enriched(spark, folder))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How complete the enriched dimension is against silver addresses."""
    s = _silver(spark, folder)
    return enrich.coverage(s.addresses, _enriched(spark, folder, s, ids=False))


# --- versioned cells --------------------------------------------------------

def _cells(spark: SparkSession, folder: str) -> DataFrame:
    from furrow.plans import cells
    return cells.load_cells(read_table(spark, folder, "landing_files"))


def cells_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cell puts appended to a cell table under the work folder, read back."""
    path = sess.fresh_dir(spark, "cells")
    write_append(_cells(spark, folder), path)
    return spark.read.parquet(path)


def product_cells_put(spark: SparkSession, folder: str) -> DataFrame:
    """Two days of product rows put into a cell table, so earlier prices and descriptions stay readable."""
    from furrow.plans import cells
    path = sess.fresh_dir(spark, "product-cells")
    days = {AS_OF: read_table(spark, folder, "products"),
            NEXT_DAY: master_snapshots(read_table(spark, folder, "master_data_day2"))["products"]}
    for day, products in days.items():
        rows = products.select("id", F.col("Codes").alias("code"), F.col("Descriptions").alias("description"),
                               F.col("price").cast("decimal(12,2)").alias("price"))
        version = int(day.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        write_append(cells.put_cells(None, rows, "id", {"catalog": ["code", "description"], "sales": ["price"]},
                                     version), path)
    return spark.read.parquet(path)


def cells_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The two newest versions of every personal_data cell."""
    from furrow.plans import cells
    return cells.versions(_cells(spark, folder), family="personal_data", n=2)


def cells_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every cell."""
    from furrow.plans import cells
    return cells.snapshot(_cells(spark, folder))


def cells_where(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cells of rows whose latest age is >= '40' as text, or that have no age."""
    from furrow.plans import cells
    return cells.where(cells.snapshot(_cells(spark, folder)), "personal_data", "age", ">=", "40")


def cells_where_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The cells_where rows whose qualifier starts with 'sur' or 'ro'."""
    from furrow.plans import cells
    return cells.with_qualifier_prefix(cells_where(spark, folder), ["sur", "ro"])


def cells_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows holding a latest cell equal to 'Spark'."""
    from furrow.plans import cells
    return cells.count_rows_with_value(cells.snapshot(_cells(spark, folder)), "Spark")


# --- logs, documents and dumps ----------------------------------------------

def logs_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Log records appended to a logs table under the work folder, read back."""
    from furrow.plans import logs
    sess.use_utc(spark)
    path = sess.fresh_dir(spark, "logs")
    write_append(logs.logs_to_table(read_table(spark, folder, "landing_files")), path)
    return spark.read.parquet(path)


def recent_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log records numbered newest first by parsed time."""
    from furrow.plans import logs
    sess.use_utc(spark)
    return logs.recent_logs(logs.logs_to_table(read_table(spark, folder, "landing_files")))


def normalize_product_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed-shape product JSON documents as one typed table."""
    from furrow.plans.documents import normalize_documents
    return normalize_documents(read_table(spark, folder, "landing_files"))


def dump_customers_table(spark: SparkSession, folder: str) -> DataFrame:
    """The customers Ctrl-A dump parts as one all-string table."""
    from furrow.sources.delimited import DUMP_COLUMNS, read_dump_table
    return read_dump_table(read_table(spark, folder, "landing_files"), "dump/customers/",
                           DUMP_COLUMNS["customers"])


def dump_products_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Products dump written as tab-separated files with headers, read back."""
    from furrow.sources.delimited import DUMP_COLUMNS, read_dump_table, read_tsv, write_tsv
    cols = DUMP_COLUMNS["products"]
    rows = read_dump_table(read_table(spark, folder, "landing_files"), "dump/products/", cols)
    path = sess.fresh_dir(spark, "products-tsv")
    write_tsv(rows, path)
    return read_tsv(spark, path, cols)


def dump_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts per dump part file, per table and in total."""
    from furrow.sources.delimited import dump_row_counts as counts
    return counts(read_table(spark, folder, "landing_files"))


# --- load KPIs ---------------------------------------------------------------

def load_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows upserted into an empty KPI table written under the work folder."""
    from furrow.plans import kpis
    rows = kpis.kpi_rows(read_table(spark, folder, "table_history"))
    return write_replace(kpis.upsert_kpis(None, rows), sess.fresh_dir(spark, "kpis"))


def load_lag_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Time from the newest data received to the load, per table version."""
    from furrow.plans import kpis
    sess.use_utc(spark)
    return kpis.load_lag(read_table(spark, folder, "table_history"), read_table(spark, folder, "table_files"))


# --- weather and restaurants -------------------------------------------------

def restaurant_coordinate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant coordinates with missing ones taken from the gazetteer."""
    from furrow.plans import weather
    return weather.backfill_coordinates(read_table(spark, folder, "restaurants"),
                                        read_table(spark, folder, "gazetteer")).select("id", "lat", "lng")


def restaurant_geohash(spark: SparkSession, folder: str) -> DataFrame:
    """Each restaurant's 4-character geohash cell."""
    from furrow.plans import weather
    return weather.restaurant_cells(read_table(spark, folder, "restaurants")).select("id", "geohash")


def weather_cell_day_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One weather reading per geohash cell and day."""
    from furrow.plans import weather
    return weather.weather_cell_day(read_table(spark, folder, "weather"))


def weather_restaurant_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The weather-restaurant join written as a year/month/day partitioned
    folder (at most 10,000 rows per file), read back."""
    from furrow.plans import weather
    from furrow.sources.files import read_partitioned, write_partitioned
    joined = weather.weather_restaurants(read_table(spark, folder, "weather"),
                                         read_table(spark, folder, "restaurants"),
                                         read_table(spark, folder, "gazetteer"))
    path = sess.fresh_dir(spark, "weather-restaurants")
    write_partitioned(joined, path)
    return read_partitioned(spark, path).select(*weather.ENRICHED_WEATHER)


def weather_partitioned_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Weather written as a year/month/day partitioned folder and read back."""
    from furrow.sources.files import read_partitioned, write_partitioned
    w = read_table(spark, folder, "weather")
    path = sess.fresh_dir(spark, "weather")
    write_partitioned(w, path)
    return read_partitioned(spark, path).select(*w.columns)


# --- streaming -----------------------------------------------------------------

def orders_stream_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Order snapshot rows upserted into bronze as a restartable stream."""
    from furrow.sources.tables import read_stream_table
    from furrow.streaming.orders import upsert_stream
    root = sess.fresh_dir(spark, "orders-stream")
    stream = read_stream_table(spark, folder, "store_orders")
    return upsert_stream(stream, f"{root}/bronze_orders", f"{root}/checkpoint", ["id"])


def daily_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue kept up to date from a stream of raw order lines."""
    from furrow.sources.tables import read_stream_table
    from furrow.streaming.aggregates import daily_revenue_running
    s = _silver(spark, folder)
    root = sess.fresh_dir(spark, "revenue-stream")
    lines = read_stream_table(spark, folder, "order_details")
    return daily_revenue_running(lines, s.orders, s.items, f"{root}/daily_revenue",
                                 f"{root}/checkpoint")


def log_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log files ingested into the log records table as a restartable stream."""
    from furrow.sources.tables import read_stream_table
    from furrow.streaming.logs import ingest_logs
    sess.use_utc(spark)
    root = sess.fresh_dir(spark, "log-stream")
    landing = read_stream_table(spark, folder, "landing_files")
    return ingest_logs(landing, f"{root}/logs", f"{root}/checkpoint")


def weather_cell_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running readings and mean temperatures per geohash cell and date from a stream."""
    from furrow.sources.tables import read_stream_table
    from furrow.streaming.aggregates import weather_cell_daily
    root = sess.fresh_dir(spark, "weather-stream")
    stream = read_stream_table(spark, folder, "weather")
    return weather_cell_daily(stream, f"{root}/cells", f"{root}/checkpoint")


def overdue_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per order that had not arrived by the end of its promised day, from streams of orders and deliveries."""
    from furrow.sources.tables import read_stream_table
    from furrow.streaming.promises import overdue_alerts
    sess.use_utc(spark)
    root = sess.fresh_dir(spark, "overdue-orders")
    placed, delivered = (read_stream_table(spark, folder, "store_orders") for _ in range(2))
    return overdue_alerts(placed, delivered.filter(F.col("deliveredOn").isNotNull()), f"{root}/unkept",
                          f"{root}/checkpoint", AS_OF)


# --- the daily load -------------------------------------------------------------

def layer_tables_init(spark: SparkSession, folder: str) -> DataFrame:
    """Empty typed bronze and silver tables created under a new folder."""
    from furrow.plans.daily_load import create_layer_tables
    return create_layer_tables(spark, sess.fresh_dir(spark, "layers"))


def daily_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """One dated run of the whole load; returns (table, rows) of every table."""
    from furrow.plans.daily_load import DailyLoad
    sess.use_utc(spark)
    return DailyLoad(spark, folder, sess.fresh_dir(spark, "daily-load"), AS_OF).run()


def daily_load_restart(spark: SparkSession, folder: str, stop_after: str = "enrichment") -> DataFrame:
    """A run stopped after ``stop_after`` and started again; returns the summary."""
    from furrow.plans.daily_load import DailyLoad, StopRequested
    sess.use_utc(spark)
    root = sess.fresh_dir(spark, "daily-load")
    try:
        DailyLoad(spark, folder, root, AS_OF).run(stop_after=stop_after)
    except StopRequested:
        pass
    return DailyLoad(spark, folder, root, AS_OF).run()


def _load_two_days(spark: SparkSession, folder: str, tables: list[str]) -> tuple[str, str]:
    """Load the snapshots of two days into bronze and silver; returns both days' roots."""
    from furrow.plans.day_load import load_day
    sess.use_utc(spark)
    root = sess.fresh_dir(spark, "two-days")
    first, second = f"{root}/{AS_OF.date()}", f"{root}/{NEXT_DAY.date()}"
    later = master_snapshots(read_table(spark, folder, "master_data_day2"))
    later |= {n: read_table(spark, folder, f"{n}_day2") for n in ["store_orders", "order_details"]}
    load_day(spark, {n: read_table(spark, folder, n) for n in tables}, first, AS_OF)
    load_day(spark, {n: later[n] for n in tables}, second, NEXT_DAY, previous=first)
    return first, second


def next_day_load(spark: SparkSession, folder: str) -> DataFrame:
    """Two days of snapshots loaded; the second day's inserted, updated, stored and invalid rows per table."""
    from furrow.plans.day_load import TABLES, load_report
    first, second = _load_two_days(spark, folder, TABLES)
    return load_report(spark, second, NEXT_DAY, previous=first)


def gold_daily_orders_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders per city after a second day's load, renewed only where that load changed rows."""
    from furrow.plans.day_load import build_daily_orders, refresh_daily_orders
    first, second = _load_two_days(spark, folder, ["store_orders", "addresses"])
    build_daily_orders(spark, first, AS_OF)
    return refresh_daily_orders(spark, second, NEXT_DAY, previous=first)


def next_day_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All gold reports after a second day's load, renewed only where it changed rows; returns each report's changes."""
    from furrow.plans.day_load import TABLES
    from furrow.plans.gold_refresh import build_reports, refresh_reports
    first, second = _load_two_days(spark, folder, TABLES)
    found = {"metropolitan_cities": _metro(spark, folder), "state_capitals": _capitals(spark, folder)}
    build_reports(spark, first, found)
    return refresh_reports(spark, second, NEXT_DAY, first, found)


# --- history, normal form and nearest matches ---------------------------------------

def _history(spark: SparkSession, days: tuple[str, str], table: str, key: str, columns: list[str]) -> DataFrame:
    """The stored history ``silver_<table>_history`` after both days' loads."""
    from furrow.plans.day_load import stored
    from furrow.plans.history import add_versions
    history = None
    for root, loaded_at in zip(days, (AS_OF, NEXT_DAY)):
        rows = stored(spark, root, f"silver/{table}").withColumnRenamed("id", key)
        # A load brings the values of the day before it.
        history = _replace(add_versions(history, rows, key, columns, loaded_at - dt.timedelta(days=1)),
                           f"silver_{table}_history")
    return history


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a customer's type and status over two days' loads, with the time it was valid."""
    return _history(spark, _load_two_days(spark, folder, ["customers"]), "customers", "customer_id", ["type", "status"])


def orders_as_created(spark: SparkSession, folder: str) -> DataFrame:
    """The second day's orders with the customer and address values valid when each was created."""
    from furrow.plans import history
    days = _load_two_days(spark, folder, ["customers", "addresses"])
    customers = _history(spark, days, "customers", "customer_id", ["type", "status"])
    places = _history(spark, days, "addresses", "address_id", ["addressline", "city", "state", "country"])
    orders = silver.rename_orders(read_table(spark, folder, "store_orders_day2")).select(
        F.col("id").alias("order_id"), "created_on", "customer_id", "address_id")
    return history.orders_as_created(orders, customers, places)


def addresses_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Silver addresses split into tables of countries, states, cities and lines, and put together again."""
    from furrow.plans.normal_form import joined_addresses, split_addresses
    tables = split_addresses(_silver(spark, folder).addresses, lambda df, name: _replace(df, f"silver_normal_{name}"))
    return joined_addresses(tables)


def address_fuzzy_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Known addresses within five edits of those that the gazetteer can't locate."""
    from furrow.plans.similar import fuzzy_matches
    return fuzzy_matches(_silver(spark, folder).addresses, read_table(spark, folder, "gazetteer"))


def restaurant_nearest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather at every restaurant from the nearest reading within 50 km, in a folder partitioned by day."""
    from furrow.plans import weather
    from furrow.plans.nearest import nearest_readings
    from furrow.sources.files import read_partitioned, write_partitioned
    places = weather.backfill_coordinates(read_table(spark, folder, "restaurants"), read_table(spark, folder, "gazetteer"))
    path = sess.fresh_dir(spark, "restaurant-weather")
    found = nearest_readings(places, read_table(spark, folder, "weather"))
    write_partitioned(found, path)
    return read_partitioned(spark, path).select(*found.columns)


# --- sales warehouse, zones and forecasts ---------------------------------------------

def sales_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals at every level of month, state and customer segment, from stored tables of lines and their attributes."""
    from furrow.plans.sales import sales_totals, split_sales
    s = _silver(spark, folder)
    return sales_totals(split_sales(s.orders, s.order_details, s.items, s.customers, s.addresses,
                                    lambda df, name: _replace(df, f"gold_sales_{name}")))


def delivery_zones(spark: SparkSession, folder: str, max_addresses: int = 50) -> DataFrame:
    """Located addresses in compact zones of at most ``max_addresses``, to plan delivery rounds."""
    from furrow.plans import zones
    return zones.delivery_zones(_enriched(spark, folder), max_addresses)


def late_delivery_forecast(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """How likely each order created from ``since`` on is to miss its promised day, learnt from the orders before."""
    from furrow.plans.forecasts import late_deliveries
    sess.work_root(spark)
    orders = silver.rename_orders(read_table(spark, folder, "store_orders"))
    return late_deliveries(orders, _silver(spark, folder).addresses, since, AS_OF)


def customer_return_forecast(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """How likely each customer is to order again within four weeks from ``since``, learnt from the orders before."""
    from furrow.plans.forecasts import returning_customers
    sess.work_root(spark)
    s = _silver(spark, folder)
    return returning_customers(s.orders, s.customers, since)


def weather_series_complete(spark: SparkSession, folder: str, held_back_day: int | None = 15) -> DataFrame:
    """Daily temperatures per geohash cell without gaps.

    Readings of the day ``held_back_day`` of each month are not used, so that
    the estimates can be compared with them; None uses all.
    """
    from furrow.plans.weather_series import complete_series, daily_values
    values = daily_values(read_table(spark, folder, "weather"))
    if held_back_day is not None:
        values = values.filter(F.dayofmonth("reading_date") != held_back_day)
    sess.work_root(spark)
    return complete_series(values.checkpoint())


# --- data-quality follow-ups ------------------------------------------------------

def enrichment_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Silver addresses the gazetteer cannot locate yet, with the queries tried."""
    s = _silver(spark, folder)
    return enrich.retry_queue(s.addresses, read_table(spark, folder, "gazetteer"))


def order_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines failing a silver rule or pointing at unknown orders or items."""
    from furrow.plans.quality import order_line_issues as issues
    s = _silver(spark, folder)
    return issues(read_table(spark, folder, "order_details"), read_table(spark, folder, "store_orders"),
                  s.orders, s.items)


def late_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders arriving with a creation time well behind earlier arrivals, per creation month."""
    from furrow.plans.quality import late_orders_by_month as late
    sess.use_utc(spark)
    return late(read_table(spark, folder, "store_orders"))
