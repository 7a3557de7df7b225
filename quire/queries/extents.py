"""Queries on extent statements and page counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.plans.archive import get_latest_extract
from quire.queries import inputs
from quire.reports import extents
from quire.sources.tables import read_table


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page count of each distinct extent statement."""
    return extents.with_page_count(
        extents.distinct_extents(read_table(spark, data_dir, "extract_rows"))
    )


def number_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the numbers in each extent statement by unit: pages, leaves and columns."""
    return extents.sum_extents_by_unit(read_table(spark, data_dir, "extract_rows"))


def roman_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens in the extent statements, with numeric values for Roman numerals."""
    return extents.count_numeral_tokens(read_table(spark, data_dir, "extract_rows"))


def misread_numerals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extent statements whose page count misses a Roman numeral or parses a word as one."""
    return extents.find_misparsed_numerals(read_table(spark, data_dir, "extract_rows"))


def extent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count of every whole book in the latest extracts, in ascending order."""
    return extents.sort_books_by_page_count(
        inputs.read_latest_repartitioned(spark, data_dir)
    )


def unfiltered_extents(
    spark: SparkSession,
    data_dir: str,
    collections: Sequence[str] = ("böink", "schreibmeister"),
) -> DataFrame:
    """Add page counts to the given collections' latest extracts, keeping unparseable extents."""
    extracts_df = read_table(spark, data_dir, "extract_rows").filter(
        F.col("collection").isin(*collections)
    )
    return extents.with_page_count(
        get_latest_extract(extracts_df).selectExpr(*schemas.EXTRACT.names)
    )


def largest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 titles by page count in each collection."""
    return extents.top_titles_by_page_count(inputs.latest(spark, data_dir))


def scan_batches(
    spark: SparkSession, data_dir: str, batch_pages: int = 10_000
) -> DataFrame:
    """Split each collection, in shelf order, into scanning batches of roughly equal page count."""
    return extents.assign_page_batches(inputs.latest(spark, data_dir), batch_pages)


def year_cutoff_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative copy and page counts for each possible cut-off year."""
    return extents.cumulative_totals_by_year(
        inputs.read_latest_repartitioned(spark, data_dir)
    )


def shared_shelfmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physical volumes that contain multiple works, identified by a shared shelfmark."""
    return extents.find_multi_work_volumes(
        inputs.read_latest_repartitioned(spark, data_dir)
    )


def approx_page_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate page count quantiles per collection and month."""
    return extents.compute_page_quantiles(read_table(spark, data_dir, "extract_rows"))
