"""Streaming queries that process all available input and return the result.

Rerunning a query with the same ``output`` processes only files added since the last run. Each
query finishes with its table compacted to one stored row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.queries import inputs
from quire.sources.tables import read_table, stream_table
from quire.streaming import copies, dump, notes


def stream_dump_subset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each incoming dump line to the subset or the rejects, exactly once."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/dump_subset"
    dump.start_subset(
        stream_table(spark, data_dir, "dump_lines"), folder
    ).awaitTermination()
    return dump.read_subset(spark, folder).selectExpr(
        "line_no",
        "destination",
        "idn",
        "reason",
        "bigint(octet_length(line)) AS byte_count",
    )


def stream_collection_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of records, titles and blocked titles per collection."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/collection_counts"
    dump_stream = stream_table(spark, data_dir, "dump_lines")
    dump.start_counts(
        dump_stream, inputs.blocklist(spark, data_dir), folder
    ).awaitTermination()
    dump.counts_table(spark, folder).compact()
    return dump.counts_table(spark, folder).read()


def stream_copy_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest state of each copy, allowing for arbitrarily late rows."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/copy_state"
    extract_stream = stream_table(spark, data_dir, "extract_rows")
    copies.start_copy_state(extract_stream, folder).awaitTermination()
    copies.state_table(spark, folder).compact()
    return copies.read_copy_state(spark, folder)


def stream_unlisted_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each incoming copy once if it is in neither the project list nor the blocklist."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/unlisted_copies"
    copies.start_announcements(
        stream_table(spark, data_dir, "extract_rows"),
        read_table(spark, data_dir, "project_list"),
        inputs.blocklist(spark, data_dir),
        folder,
    ).awaitTermination()
    return copies.read_announcements(spark, folder).drop("batch")


def stream_cell_notes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current comment of each list cell, handling duplicate and late notes."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/current_notes"
    notes_stream = stream_table(spark, data_dir, "cell_notes")
    notes.start_current_notes(notes_stream, folder).awaitTermination()
    notes.cell_table(spark, folder).compact()
    return notes.read_current_notes(spark, folder)
