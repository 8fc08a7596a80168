"""Shared streaming helpers for reading a folder of deliveries and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airstrata.session import call_with_settings, session_settings

WriteBatch = Callable[[DataFrame, str], None]


class DroppedRowsError(RuntimeError):
    """Raised when out-of-order deliveries cause a watermark to drop rows."""


def read_file_stream(
    spark: SparkSession,
    file_format: str,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the files that arrive under `path`. Each file is read once, so it must never be rewritten."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**(options or {}))
        .load(path)
    )


def start(
    stream: DataFrame,
    write_batch: WriteBatch,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch, write_id)` for each micro-batch, resuming from `checkpoint`.

    By default it processes the available data and stops; with a trigger interval in `every`, such as "5 minutes",
    it keeps running. After a failure Spark replays the last batch with the same `write_id`, which tables use to make
    the write idempotent. The ID includes the query ID, so a new checkpoint starts a new sequence.
    """
    query_id: Future[str] = Future()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but table writes rely on it to split skewed partitions.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch, f"{query_id.result()}-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        on_batch
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # No job waits for a watermark to emit its results, so no-data micro-batches would only add overhead.
    query = call_with_settings(
        stream.sparkSession,
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        writer.start,
    )
    query_id.set_result(query.id)
    return query


def await_termination_checked(
    query: StreamingQuery, timeout: int | None = None
) -> bool:
    """Wait for a query to terminate, for at most `timeout` seconds if given, and return whether it has terminated.

    Spark silently drops rows behind a watermark. This raises `DroppedRowsError` if a recent batch dropped any,
    so call it in a loop for a long-running query.
    """
    query.awaitTermination(timeout)
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in state_operators
    ):
        raise DroppedRowsError(
            f"{dropped_count} rows arrived behind the watermark and are missing from the results"
        )
    return not query.isActive
