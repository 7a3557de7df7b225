"""CSV round-trip queries: each writes tables as CSV files and returns the data read back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quire import schemas
from quire.plans.delivery import write_delivery, read_delivery
from quire.plans.exports import read_title_tables, write_title_tables
from quire.plans.lists import reconcile
from quire.presets import COLLECTIONS
from quire.queries import inputs
from quire.reports.lists import parse_manual_cells
from quire.sources.csv_tables import CsvFormat, layout_without, write_collection_tables
from quire.sources.lists import read_sheets, write_sheets
from quire.sources.tables import read_table


def load_title_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the title rows as one CSV table per collection and read them back with their schema."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/title_files"
    write_title_tables(read_table(spark, data_dir, "title_rows"), folder)
    return read_title_tables(spark, folder)


def load_extract_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest extracts with per-collection layouts and read them back as one table."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/extract_files"
    extract = inputs.latest(spark, data_dir).selectExpr(*schemas.EXTRACT.names)
    layout_overrides = {
        c.key: layout_without(extract) for c in COLLECTIONS if c.has_year
    }
    layout_overrides["böink"] = layout_without(extract, "jahr", "bibliothek")
    write_collection_tables(
        extract, folder, (), layout_without(extract, "jahr"), layout_overrides
    )
    return CsvFormat(schemas.EXTRACT).read_folder(spark, folder)


def load_project_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lists with sheet headers and read them back with string keys and parsed numbers."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/sheets"
    write_sheets(read_table(spark, data_dir, "project_list"), folder)
    return parse_manual_cells(read_sheets(spark, folder))


def deliver_project_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Export each extract and merged list as a single named file, then read the files back."""
    folder = inputs.resolve_output_folder(spark, output)
    merged = reconcile(
        inputs.project_list(spark, data_dir), inputs.latest(spark, data_dir)
    )
    write_delivery(
        read_table(spark, data_dir, "extract_rows"), merged, folder, run_date
    )
    return read_delivery(spark, folder)
