"""Run-log files to a table of records.

A record starts at the beginning of a file or of a line that begins with
``dd/MM/yyyy HH:mm:ss↭`` and runs to the next start, so messages may span
lines. Each file's body is split on the executors; one file must fit in a
task, and many files spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.ids import assign_positions
from furrow.sources.files import read_merged
from furrow.sources.landing import files_under

SEPARATOR = "↭"
RECORD_START = r"\n(?=\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}" + SEPARATOR + ")"
LOG_COLUMNS = ["log_file", "record_no", "log_date", "task_name", "log_level", "log_message",
               "log_ts"]
ARCHIVE = ("log_date string, task_name string, log_level string, log_message string, "
           "log_file string, record_no int")


def parse_log_files(files: DataFrame) -> DataFrame:
    """Records of (path, body) rows: log_file, record_no, log_date, task_name,
    log_level, log_message, log_ts (NULL when the date does not parse)."""
    records = F.filter(
        F.transform(F.split(F.col("body"), RECORD_START),
                    lambda r: F.regexp_replace(r, r"[\r\n ]+\z", "")),
        lambda r: r != "")
    exploded = files.select(F.col("path").alias("log_file"),
                            F.posexplode(records).alias("pos", "record"))
    parts = F.split(F.col("record"), SEPARATOR, 4)
    return exploded.select(
        "log_file",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        F.get(parts, 0).alias("log_date"),
        F.get(parts, 1).alias("task_name"),
        F.get(parts, 2).alias("log_level"),
        F.get(parts, 3).alias("log_message"),
        F.try_to_timestamp(F.get(parts, 0), F.lit("dd/MM/yyyy HH:mm:ss")).alias("log_ts"))


def logs_to_table(landing: DataFrame, prefix: str = "logs/") -> DataFrame:
    return parse_log_files(files_under(landing, prefix))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive of records appended over time; log_file and record_no are
    NULL in parts stored before those columns existed."""
    return read_merged(spark, path, ARCHIVE)


def recent_logs(logs: DataFrame) -> DataFrame:
    """Records newest first with a 1-based position (log_ts desc NULLs last,
    then log_file, then record_no), numbered without a single-task window."""
    order = [F.col("log_ts").desc_nulls_last(), F.col("log_file").asc(), F.col("record_no").asc()]
    ranked = assign_positions(logs, order, name="position")
    return ranked.select("position", "log_file", "record_no", "log_ts", "task_name",
                         "log_level", "log_message")
