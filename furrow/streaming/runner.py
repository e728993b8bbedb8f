"""Run a streaming query to completion over the data available now."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str,
                  timeout_s: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it stops.

    The checkpoint records committed batches; starting again with the same
    checkpoint resumes after the last committed batch.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    error = query.exception()
    if error is not None:
        raise error
    return query
