"""Streaming jobs that process the dump incrementally as it is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators.joins import with_match_flag
from quire.plans import exports, ingest
from quire.presets import DEFAULT_PROJECT, Project
from quire.sources.versions import UpsertTable
from quire.streaming.batches import (
    is_first_seen_in_batch,
    upsert_writer,
    start,
    with_batch_time,
)


def start_subset(
    lines_df: DataFrame,
    folder: str,
    project: Project = DEFAULT_PROJECT,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Atomically append lines with holding marks to the subset and malformed ones to the rejects."""
    writer = (
        ingest.classify_lines(lines_df, project.holding_marks)
        .writeStream.format("parquet")
        .options(path=f"{folder}/lines", compression="zstd")
        .partitionBy("destination")
    )
    return start(writer, folder, trigger_interval)


def read_subset(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Read the lines committed by ``start_subset``, optionally filtered by ``destination``."""
    return ingest.read_classified_lines(spark, f"{folder}/lines", destination)


def _combine_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("collection").agg(
        F.max("line_count").alias("line_count"),
        F.sum("title_count").alias("title_count"),
        F.sum("blocked_titles").alias("blocked_titles"),
    )


def counts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by ``start_counts``."""
    return UpsertTable(spark, f"{folder}/counts", _combine_counts)


def start_counts(
    lines_df: DataFrame,
    blocklist: DataFrame,
    folder: str,
    project: Project = DEFAULT_PROJECT,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains exact line, title and blocked title counts per collection.

    The state store tracks every title seen and a running line count per collection, so the cost
    of a batch is proportional to its own size.
    """
    subset_df = ingest.filter_held_lines(lines_df, project.holding_marks)
    records_df = ingest.parse_records(
        subset_df, exports.routing_tags(project.collections)
    )
    updates_df = (
        exports.route_records(records_df, project.collections)
        .filter("for_titles")
        .transform(with_batch_time)
        .groupingSets([("collection", "idn"), ("collection",)], "collection", "idn")
        .agg(
            F.count("*").alias("lines_so_far"), is_first_seen_in_batch().alias("is_new")
        )
        .filter("is_new OR idn IS NULL")
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts_df = with_match_flag(batch_df, blocklist, ["idn"], "blocked").selectExpr(
            "collection",
            "lines_so_far AS line_count",
            "int(idn IS NOT NULL) AS title_count",
            "int(blocked) AS blocked_titles",
        )
        return _combine_counts(counts_df)

    table = counts_table(lines_df.sparkSession, folder)
    return start(
        upsert_writer(updates_df, table, aggregate_batch), folder, trigger_interval
    )
