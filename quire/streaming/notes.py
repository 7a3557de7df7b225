"""Streaming aggregation of the comments on list cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.text import note_author, note_text
from quire.sources.versions import UpsertTable
from quire.streaming.batches import upsert_writer, start

_CELL_KEY = ("row_no", "column_name")


def _combine_notes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CELL_KEY).agg(
        F.sum("note_count").alias("note_count"), F.max("newest").alias("newest")
    )


def cell_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that ``start_current_notes`` upserts into."""
    return UpsertTable(spark, f"{folder}/cells", _combine_notes)


def start_current_notes(
    notes_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest note and distinct note count for each cell.

    Records with the same ``note_id`` are duplicates, so the deduplication state stores only IDs.
    """
    deduplicated_df = (
        notes_df.filter(F.isnotnull("note"))
        .dropDuplicates(["note_id"])
        .selectExpr(
            *_CELL_KEY, "1L AS note_count", "struct(noted_at, note_id, note) AS newest"
        )
    )
    table = cell_table(notes_df.sparkSession, folder)
    return start(upsert_writer(deduplicated_df, table, _combine_notes), folder, every)


def read_current_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current output of ``start_current_notes``, parsing notes into author and text."""
    note = F.col("newest.note")
    return (
        cell_table(spark, folder)
        .read()
        .select(
            *_CELL_KEY,
            "note_count",
            "newest.note_id",
            "newest.noted_at",
            note_author(note).alias("author"),
            note_text(note).alias("note_text"),
        )
    )
