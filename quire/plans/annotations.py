"""Move conservators' comments on list cells into the corresponding note columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import note_text
from quire.operators.joins import lookup
from quire.plans.lists import bootstrap_lists, store_lists
from quire.presets import DEFAULT_PROJECT, Project
from quire.sources.outputs import check_source_not_overwritten, store

# Each of these has a matching column with the suffix "_note".
ANNOTATED_COLUMNS = ("binding_type", "opening_angle", "supervised", "test_phase")


def promote_notes(
    project_list_df: DataFrame,
    cell_notes_df: DataFrame,
    columns: Sequence[str] = ANNOTATED_COLUMNS,
) -> DataFrame:
    """Copy the text of each cell's latest note into its note column.

    The existing text is kept if the cell has no note or its latest note has no author.
    """
    column_name = F.col("column_name")
    dated_note = F.struct("noted_at", "note_id", "note")
    latest_notes = {
        c: F.max(F.when(column_name == c, dated_note))["note"] for c in columns
    }
    notes_df = (
        cell_notes_df.filter(column_name.isin(*columns) & F.isnotnull("note"))
        .groupBy("row_no")
        .agg(
            F.struct(
                *[note_text(note).alias(c) for c, note in latest_notes.items()]
            ).alias("_notes")
        )
    )
    note_columns = {
        f"{c}_note": F.coalesce(F.col("_notes")[c], f"{c}_note") for c in columns
    }
    return (
        lookup(project_list_df, notes_df, ["row_no"])
        .withColumns(note_columns)
        .drop("_notes")
    )


def write_annotated_lists(
    project_list_df: DataFrame, cell_notes_df: DataFrame, path: str
) -> DataFrame:
    """Write the lists with promoted notes to a new table and return the stored table."""
    check_source_not_overwritten(project_list_df, path)
    return store(promote_notes(project_list_df, cell_notes_df), path)


def onboard_inspection_lists(
    inspection_df: DataFrame,
    cell_notes_df: DataFrame,
    extract_df: DataFrame,
    output_dir: str,
    project: Project = DEFAULT_PROJECT,
) -> DataFrame:
    """Store the inspection lists with their notes, then run the initial merge."""
    check_source_not_overwritten(inspection_df, f"{output_dir}/first_lists")
    annotated_df = write_annotated_lists(
        inspection_df, cell_notes_df, f"{output_dir}/annotated"
    )
    return store_lists(
        bootstrap_lists(annotated_df, extract_df, project), f"{output_dir}/first_lists"
    )
