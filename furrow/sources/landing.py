"""Landing-folder text files, stored as one row per file (path, body, modified_at).

Each body is split into lines on the executors; a single file must fit in a
task's memory, many files spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def files_under(landing: DataFrame, prefix: str) -> DataFrame:
    """Landing files whose path starts with ``prefix`` (pushed to the scan)."""
    return landing.filter(F.col("path").startswith(prefix))


def file_lines(landing: DataFrame, prefix: str, keep_empty: bool = False) -> DataFrame:
    """One row per line of each file under ``prefix``: path, line_no (1-based), line.

    Lines end at ``\\n``; a ``\\r`` before it is dropped, and a last line without a
    final newline is still a line. Empty lines are skipped unless ``keep_empty``.
    """
    lines = (files_under(landing, prefix)
             .select("path", F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "line"))
             .withColumn("line", F.regexp_replace("line", "\r\\z", ""))
             .withColumn("line_no", (F.col("pos") + 1).cast("int"))
             .drop("pos"))
    if not keep_empty:
        lines = lines.filter(F.col("line") != "")
    return lines.select("path", "line_no", "line")


def last_segment(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)
