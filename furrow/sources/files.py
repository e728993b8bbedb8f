"""Table sinks and folder readers: replace, append, date-partitioned Parquet, CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Never written by the CSV writers here: an unquoted empty field reads as
# NULL while a quoted empty field reads as an empty string.
NULL_MARK = "\u0000null\u0000"


def write_replace(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` (rows and schema) and return it read back.

    ``df`` must not be derived from ``path`` itself; merges write the next
    state to a new path.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    """Append rows; new columns are allowed (read with :func:`read_merged`)."""
    df.write.mode("append").parquet(path)


def read_merged(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read an appended table whose parts may carry extra columns (NULL where a part lacks them).

    With ``schema`` the columns are known and no file footers are read to find them.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("year", "month", "day"),
                      max_records: int = 10_000) -> None:
    """Overwrite a folder partitioned by ``by`` with at most ``max_records`` rows
    per file.

    Rows of a folder are brought together, so there are few files. Adaptive
    execution splits a crowded day over several tasks. ``df`` is computed once;
    a range partitioning would first compute it for a sample.
    """
    (df.hint("rebalance", *by).sortWithinPartitions(*by)
     .write.mode("overwrite").partitionBy(*by)
     .option("maxRecordsPerFile", max_records).parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned folder; directory keys become typed columns and
    filters on them prune folders."""
    return spark.read.parquet(path)


def read_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header line and inferred column types; with
    ``schema`` the inferred columns are cast to the given types by name.

    Strings keep their spaces; an unquoted empty field is NULL.
    """
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", NULL_MARK).option("emptyValue", "")
          .option("escape", "\\").csv(path))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header line; NULL is an unquoted empty field and
    leading or trailing spaces are kept."""
    (df.write.mode("overwrite").option("header", True).option("escape", "\\")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
