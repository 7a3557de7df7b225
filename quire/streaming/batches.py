"""Helpers for streams whose output must not depend on micro-batch boundaries or restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quire.sources.versions import UpsertTable


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs indefinitely. Otherwise it
    processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .start()
    )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which is constant within a batch and unchanged on replay."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_first_seen_in_batch() -> Column:
    """Build an aggregate that is true only in a group's first batch. Requires ``with_batch_time``.

    Unlike ``dropDuplicates``, this partially aggregates hot keys before the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")


def upsert_writer(
    updates_df: DataFrame,
    table: UpsertTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that reduces each micro-batch by key with ``aggregate_batch`` and upserts it.

    The batch ID serves as the table version, which makes replaying a batch idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version():
            # A replayed batch must still be executed, or the state store would miss this version.
            batch_df.write.format("noop").mode("append").save()
            return
        table.apply(aggregate_batch(batch_df), batch_id)

    return updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
