"""Streaming jobs that process the monthly extracts as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators.columns import empty_to_null
from quire.operators.joins import join_on_keys
from quire.schemas import COPY_KEY, COPY_STATE_COLUMNS, LIST_KEY
from quire.sources.outputs import store
from quire.sources.scratch import stage
from quire.sources.versions import UpsertTable
from quire.streaming.batches import (
    is_first_seen_in_batch,
    upsert_writer,
    start,
    with_batch_time,
)

_COLLECTION_COPY_KEY = ("collection", *COPY_KEY)


def _combine_states(states: DataFrame) -> DataFrame:
    return states.groupBy(*_COLLECTION_COPY_KEY).agg(
        F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"),
        F.max("newest").alias("newest"),
    )


def state_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by ``start_copy_state``."""
    return UpsertTable(spark, f"{folder}/copies", _combine_states)


def start_copy_state(
    extracts_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one row per copy, with its snapshot dates and latest state.

    Dates are merged by union and states by maximum, so duplicates and arrival order have no effect.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*_COLLECTION_COPY_KEY).agg(
            F.collect_set("snapshot_date").alias("dates"),
            F.max(F.struct("snapshot_date", *COPY_STATE_COLUMNS)).alias("newest"),
        )

    updates_df = extracts_df.select(
        *_COLLECTION_COPY_KEY, "snapshot_date", *COPY_STATE_COLUMNS
    )
    table = state_table(extracts_df.sparkSession, folder)
    return start(
        upsert_writer(updates_df, table, aggregate_batch), folder, trigger_interval
    )


def read_copy_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current state of each copy, as recorded by ``start_copy_state``."""
    return (
        state_table(spark, folder)
        .read()
        .selectExpr(
            *_COLLECTION_COPY_KEY,
            "array_min(dates) AS first_seen",
            "newest.snapshot_date AS last_seen",
            "bigint(size(dates)) AS date_count",
            *[f"newest.{name}" for name in COPY_STATE_COLUMNS],
        )
    )


def start_announcements(
    extracts_df: DataFrame,
    project_list: DataFrame,
    blocklist: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Emit each new key once, unless it is in the project list or its title is blocklisted.

    The keys of both lists are staged once, when the query starts. Each batch is written to its own
    folder, which is overwritten if the batch is replayed.
    """
    listed_keys_df = stage(
        empty_to_null(project_list.select(*LIST_KEY), ["akz", "idn"]).distinct()
    )
    blocked_idns_df = stage(blocklist.select("idn").distinct())
    new_keys_df = (
        empty_to_null(extracts_df.select(*LIST_KEY), ["akz", "idn"])
        .transform(with_batch_time)
        .groupBy(*LIST_KEY)
        .agg(is_first_seen_in_batch().alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        unlisted_df = join_on_keys(
            join_on_keys(batch_df, blocked_idns_df, ["idn"], "left_anti"),
            listed_keys_df,
            LIST_KEY,
            "left_anti",
        )
        store(unlisted_df, f"{folder}/announced/batch={batch_id}")

    return start(
        new_keys_df.writeStream.outputMode("update").foreachBatch(write_batch),
        folder,
        trigger_interval,
    )


def read_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the keys emitted so far by ``start_announcements``, each with its ``batch`` ID."""
    return spark.read.parquet(f"{folder}/announced")
