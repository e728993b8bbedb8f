"""A table in partitions of which a micro-batch replaces only those that it touches.

Rows carry a bucket computed from their key, and the table is partitioned by
it. A batch is merged with the stored rows of its buckets; the result is first
written to a staging folder and then replaces just these partitions. If a run
ends in between, the batch runs again and finds its merged rows there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET, BATCH = "__bucket", "__batch"

Merge = Callable[[DataFrame | None, DataFrame, Sequence[str]], DataFrame]


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    """The rows stored at ``table``, which have the columns of ``schema``; None if nothing is there."""
    try:
        return spark.read.schema(schema).parquet(table).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_batch(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str],
                bucket: Column, merge: Merge) -> None:
    """Merge one micro-batch into the buckets it touches; a NULL bucket is one of its own.

    The batch is kept until it is merged, so its source is read once.
    """
    spark, staging, name = batch.sparkSession, f"{table}-staging", F.coalesce(bucket.cast("string"), F.lit("null"))
    schema = T.StructType([*batch.schema.fields, T.StructField(BUCKET, T.StringType())])
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    staged = read_table(spark, staging, with_batch)
    if staged is None or staged.filter(F.col(BATCH) == batch_id).isEmpty():
        batch = batch.persist()
        try:
            held = read_table(spark, table, schema)
            if held is not None:
                held = held.join(batch.select(name.alias(BUCKET)).distinct(), BUCKET, "left_semi").select(*batch.columns)
            merged = merge(held, batch, keys).withColumns({BUCKET: name, BATCH: F.lit(batch_id).cast("long")})
            merged.write.mode("overwrite").parquet(staging)
        finally:
            batch.unpersist()
        staged = read_table(spark, staging, with_batch)
    (staged.drop(BATCH).repartitionByRange(BUCKET, *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table))
