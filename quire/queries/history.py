"""Queries on historical extract snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators.joins import semi_join, anti_join
from quire.plans.archive import ExtractArchive, get_latest_dates, compare_row_counts
from quire.queries import inputs
from quire.reports import history
from quire.reports.shelves import rank_shelfmarks
from quire.sources.outputs import store
from quire.sources.scratch import stage
from quire.sources.tables import read_table


def publish_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all extracts, republish the latest snapshots, and return the stored counts.

    The counts match the input because republishing a snapshot date overwrites it.
    """
    extract_rows = read_table(spark, data_dir, "extract_rows")
    archive = ExtractArchive(
        spark, f"{inputs.resolve_output_folder(spark, output)}/archive"
    )
    archive.add(extract_rows)
    archive.add(
        semi_join(
            extract_rows, stage(get_latest_dates(archive.latest())), ["snapshot_date"]
        )
    )
    return archive.inventory()


def purge_blocked_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all extracts, delete blocked titles, and compare row counts between versions."""
    archive = ExtractArchive(
        spark, f"{inputs.resolve_output_folder(spark, output)}/archive"
    )
    base_version = archive.add(read_table(spark, data_dir, "extract_rows"))
    blocklist = inputs.blocklist(spark, data_dir)
    purged_version = archive.rewrite(lambda df: anti_join(df, blocklist, ["idn"]))
    return compare_row_counts(archive, base_version, purged_version)


def drop_archived_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all extracts, deduplicate the latest snapshots, and return the changes."""
    archive = ExtractArchive(
        spark, f"{inputs.resolve_output_folder(spark, output)}/archive"
    )
    base_version = archive.add(read_table(spark, data_dir, "extract_rows"))
    latest_rows = semi_join(
        archive.dated(), stage(get_latest_dates(archive.latest())), ["snapshot_date"]
    )
    return archive.changes(base_version, archive.add(latest_rows.distinct()))


def audit_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all extracts, compact their files, and validate each against its control totals."""
    archive = ExtractArchive(
        spark, f"{inputs.resolve_output_folder(spark, output)}/archive"
    )
    archive.add(read_table(spark, data_dir, "extract_rows"))
    return archive.audit(archive.compact())


def shelf_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shelfmarks from all snapshots in natural sort order within each collection."""
    return rank_shelfmarks(read_table(spark, data_dir, "extract_rows"))


def collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract size per collection and monthly snapshot."""
    return history.count_by_snapshot(read_table(spark, data_dir, "extract_rows"))


def approx_holdings_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct titles and copies in all extracts by collection and quarter, with totals."""
    return history.estimate_distinct_counts(read_table(spark, data_dir, "extract_rows"))


def collection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the titles and copies shared by two collections, which would be digitised twice."""
    return history.compute_collection_overlap(inputs.latest(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies added, removed or changed between consecutive snapshots."""
    return history.diff_snapshots(read_table(spark, data_dir, "extract_rows"))


def copy_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each copy as validity periods (SCD Type 2)."""
    periods = history.build_validity_periods(
        read_table(spark, data_dir, "extract_rows")
    )
    return store(periods, f"{inputs.resolve_output_folder(spark, output)}/copy_history")
