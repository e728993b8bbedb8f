"""Running maxima over a whole table in key order, without a single-task window.

Rows are grouped into key-range buckets of bounded width. Within a bucket a
window gives the running maximum of earlier rows; across buckets, the
maximum of every earlier bucket comes from a prefix over one row per bucket.
No window partition holds more than one bucket's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, order_key: str, value: str, out: str,
                       width: int = 1 << 20) -> DataFrame:
    """Add ``out`` = the maximum of ``value`` over rows with a smaller
    ``order_key`` (NULL when there is none). ``order_key`` must be a unique,
    non-NULL integer key (an arrival-ordered id)."""
    bucket = F.floor(F.col(order_key) / F.lit(width)).cast("long")
    rows = df.withColumn("__b", bucket)
    within = Window.partitionBy("__b").orderBy(order_key).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__in", F.max(value).over(within))
    per_bucket = rows.groupBy("__b").agg(F.max(value).alias("__bmax"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: the number of buckets is the key range over the width.
    prefix = per_bucket.select("__b", F.max("__bmax").over(earlier).alias("__before"))
    return (rows.join(prefix, "__b", "left")
            .withColumn(out, F.greatest("__before", "__in"))
            .drop("__b", "__in", "__before"))
