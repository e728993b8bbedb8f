"""Snapshot tables of the shop database, lookups and landing files.

A source folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Column names and order are those of the source systems; nothing is cleaned.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("CreatedOn", T.TimestampType()),
])

ADDRESSES = T.StructType([
    T.StructField("createdOn", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("addressline", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("Codes", T.StringType()),
    T.StructField("Descriptions", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

ORDERS = T.StructType([
    T.StructField("customerId", T.LongType()),
    T.StructField("createdOn", T.TimestampType()),
    T.StructField("addressId", T.LongType()),
    T.StructField("deliveryDate", T.DateType()),
    T.StructField("deliveredOn", T.DateType()),
    T.StructField("id", T.LongType()),
])

ORDER_DETAILS = T.StructType([
    T.StructField("OrderId", T.LongType()),
    T.StructField("ItemId", T.LongType()),
    T.StructField("Quantity", T.LongType()),
])

LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

WEATHER = T.StructType([
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("avg_tmpr_f", T.DoubleType()),
    T.StructField("avg_tmpr_c", T.DoubleType()),
    T.StructField("wthr_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

RESTAURANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("franchise_id", T.IntegerType()),
    T.StructField("franchise_name", T.StringType()),
    T.StructField("restaurant_franchise_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])

#: Table name -> schema of the snapshots with a fixed layout.
SCHEMAS = {
    "customers": CUSTOMERS,
    "addresses": ADDRESSES,
    "products": PRODUCTS,
    "store_orders": ORDERS,
    "order_details": ORDER_DETAILS,
    "landing_files": LANDING_FILES,
    "weather": WEATHER,
    "restaurants": RESTAURANTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one snapshot table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def master_snapshots(master: DataFrame) -> dict[str, DataFrame]:
    """The customers, addresses and products of a snapshot that delivers them as one table."""
    return {
        "customers": master.filter(F.col("customerId").isNotNull()).select(
            F.col("customerId").alias("id"), "type", "status", F.col("createdOn").alias("CreatedOn")),
        "addresses": master.filter(F.col("addressId").isNotNull()).select(
            "createdOn", "city", "state", "country", F.col("addressId").alias("id"), "addressline"),
        "products": master.filter(F.col("productId").isNotNull()).select(
            "Codes", "Descriptions", F.col("productId").alias("id"), "price"),
    }


def save_named(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path``, let the catalog table ``name`` point there, and return the table.

    Readers of ``name`` see the earlier rows until the new ones are complete.
    Files of earlier versions stay where they are, so ``df`` may read the table it replaces.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    known = spark.catalog.tableExists(name)
    if known and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        if known:
            spark.sql(f"DROP TABLE {name}")  # an external table: only its registration goes
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """Read one table as a stream of its files, be it one file or a folder of part files.

    A micro-batch takes at most ``max_files_per_trigger`` files.
    """
    schema = SCHEMAS.get(name) or spark.read.parquet(table_path(folder, name)).schema
    # A stream starts from a folder or a pattern; this pattern matches the table's own path only.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(table_path(folder, name)[:-1] + "[t]"))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; a damaged table fails."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
