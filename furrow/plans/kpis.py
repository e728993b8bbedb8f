"""Load KPIs from table history: one row per (table, version) with the load's
time and row counts, upserted into a KPI table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.merge import upsert_columns

METRICS = ["executionTimeMs", "numTargetRowsInserted", "numTargetRowsUpdated", "numOutputRows",
           "numSourceRows"]
KPI_KEY = ["tablename", "version"]
KPI_COLUMNS = KPI_KEY + ["timestamp", "operation"] + METRICS

# Silver tables whose history contributes only MERGE operations.
MERGE_ONLY_TABLES = ["silver.addresses", "silver.addresses_dlq", "silver.customers",
                     "silver.items", "silver.order_details", "silver.orders"]


def metric(m: Column, key: str) -> Column:
    """The metric as an integer; a missing key or non-integer text gives 0."""
    return F.coalesce(F.try_element_at(m, F.lit(key)).try_cast("bigint"), F.lit(0).cast("bigint"))


def kpi_rows(history: DataFrame, merge_only: Sequence[str] = MERGE_ONLY_TABLES) -> DataFrame:
    """KPI rows of a table history: merge-only tables keep their MERGE rows."""
    kept = history.filter(~F.col("tablename").isin(*merge_only) | (F.col("operation") == "MERGE"))
    return kept.select("tablename", "version", "timestamp", "operation",
                       *[metric(F.col("operationMetrics"), k).alias(k) for k in METRICS])


def upsert_kpis(kpis: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Matched (tablename, version) rows take only the metric columns; new
    versions are inserted whole."""
    return upsert_columns(kpis, rows.select(*KPI_COLUMNS), KPI_KEY, METRICS)


def load_lag(history: DataFrame, files: DataFrame) -> DataFrame:
    """Freshness of each table version: tablename, version, layer, loaded_at,
    newest_data_at and lag_seconds.

    newest_data_at is the newest data time the table had received by
    loaded_at, from files of any version; a file dated after its own load is
    faulty and ignored. The running maximum is taken within days and carried
    over from the days before, so a table with very many versions is spread
    over tasks.
    """
    loads = history.select("tablename", "version", F.col("timestamp").alias("loaded_at"))
    newest = (files.select("tablename", "version", "newest_data_at").join(loads, ["tablename", "version"])
              .filter(F.col("newest_data_at") <= F.col("loaded_at"))
              .groupBy("tablename", "version").agg(F.max("newest_data_at").alias("own")))
    rows = (loads.join(newest, ["tablename", "version"], "left")
            .withColumn("day", F.to_date("loaded_at")))
    before = Window.partitionBy("tablename").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("tablename", "day").agg(F.max("own").alias("own"))
            .select("tablename", "day", F.max("own").over(before).alias("carried")))
    so_far = Window.partitionBy("tablename", "day").orderBy("loaded_at")  # equal times count as loaded
    lag = F.unix_micros("loaded_at") - F.unix_micros("newest_data_at")
    return (rows.join(days, ["tablename", "day"])
            .withColumn("newest_data_at", F.greatest("carried", F.max("own").over(so_far)))
            .select("tablename", "version", F.substring_index("tablename", ".", 1).alias("layer"),
                    "loaded_at", "newest_data_at", F.floor(lag / 1_000_000).alias("lag_seconds")))
