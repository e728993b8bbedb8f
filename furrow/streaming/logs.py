"""Streaming ingest of run-log files into the log records table.

Landing rows arrive as files of a stream; parsing is stateless per file, so
the file sink's checkpointed commit log makes every record land exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from furrow.plans.logs import parse_log_files
from furrow.sources.landing import files_under
from furrow.streaming.runner import run_available


def ingest_logs(landing_stream: DataFrame, table: str, checkpoint: str,
                prefix: str = "logs/") -> DataFrame:
    records = parse_log_files(files_under(landing_stream, prefix))
    run_available(records.writeStream.format("parquet").option("path", table), checkpoint)
    return landing_stream.sparkSession.read.parquet(table)
