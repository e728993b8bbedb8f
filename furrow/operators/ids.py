"""Dense, ordered row numbers over a whole table without a single-partition window.

The rows are range-partitioned on the ordering, sorted within partitions and
checkpointed (so every later pass sees the same partition boundaries, even
after an executor is lost). Each row's number is the count of rows in earlier
partitions plus its position in its own partition. Only one count per
partition travels to the driver side, a size bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__pid"
_POS = "__pos"


def assign_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position of the row in ``order``.

    ``order`` must be a total order (add tie-breaking columns) for the numbers
    to be reproducible. ``start`` may be a literal or a one-row aggregate
    column expression joined in by the caller.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # At most one row per partition: a proven bound for the broadcast.
    numbered = ranged.join(F.broadcast(offsets), _PID)
    within = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    start_col = F.lit(start) if isinstance(start, int) else start
    return (numbered
            .withColumn(name, (start_col + F.col("__offset") + within + F.lit(1)).cast("long"))
            .drop(_PID, _POS, "__offset"))
