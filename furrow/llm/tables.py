"""Intermediate tables in the shared folder, and row numbers without a hot task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Later steps then start from the files instead of computing ``df`` again,
    also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Add ``name``: gapless numbers from 0 within each value of the int column ``group``.

    Rows are numbered where they are: every task counts its own rows per
    group, and the counts of earlier tasks are added afterwards. Returns the
    numbered rows and a table of (``group``, ``rows``). ``group`` must have
    few distinct values; only one count per task and group is broadcast.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("task_no", T.IntegerType()), T.StructField("row_no", T.LongType())])

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            values = np.asarray(batch.column(group).to_numpy(zero_copy_only=False))
            numbers = np.empty(len(values), np.int64)
            for value in np.unique(values):
                at = np.flatnonzero(values == value)
                before = seen.get(value, 0)
                numbers[at] = np.arange(before, before + len(at))
                seen[value] = before + len(at)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(values), task, np.int32)), pa.array(numbers)],
                names=[*batch.schema.names, "task_no", "row_no"])

    rows = stored(df.mapInArrow(count_rows, schema), "numbered")
    per_task = rows.groupBy(group, "task_no").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(group).orderBy("task_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(group, "task_no", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    out = (rows.join(F.broadcast(offsets), [group, "task_no"])
           .withColumn(name, F.col("row_no") + F.col("offset")).select(*df.columns, name))
    return out, per_task.groupBy(group).agg(F.sum("rows").alias("rows"))
