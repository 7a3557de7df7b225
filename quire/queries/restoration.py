"""Queries on restoration and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.queries import inputs
from quire.reports import restoration
from quire.sources.outputs import store
from quire.sources.tables import read_table


def valuation_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the restoration list enriched with title, value and other extract columns."""
    books = restoration.with_catalogue_data(
        read_table(spark, data_dir, "restoration_list"), inputs.latest(spark, data_dir)
    )
    return store(books, f"{inputs.resolve_output_folder(spark, output)}/valuation_list")


def restoration_priority(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valuation sheet, flagging books that are due for restoration."""
    flagged = restoration.flag_books_for_restoration(
        read_table(spark, data_dir, "valuation_sheet"),
        read_table(spark, data_dir, "restoration_list"),
    )
    return store(
        flagged, f"{inputs.resolve_output_folder(spark, output)}/restoration_priority"
    )


def restoration_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate restoration hours, appraised value and books awaiting valuation per collection."""
    return restoration.compute_budget(
        read_table(spark, data_dir, "project_list"),
        read_table(spark, data_dir, "valuation_sheet"),
    )
