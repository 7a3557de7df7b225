"""Queries that create, merge and validate the project lists."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quire.plans import annotations, lists
from quire.plans.edits import merge_edits
from quire.plans.replay import replay_months
from quire.queries import inputs
from quire.reports import lists as list_reports
from quire.reports.rematch import propose_matches
from quire.sources.tables import read_table


def _read_list_and_extract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.project_list(spark, data_dir), inputs.latest(spark, data_dir)


def reconcile_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
    policy: lists.MergePolicy = lists.MONTHLY_MERGE,
) -> DataFrame:
    """Merge the latest extracts into the lists, preserving manual edits, and publish the result."""
    project_list, extract = _read_list_and_extract(spark, data_dir)
    merged = lists.reconcile(project_list, extract, policy)
    root = f"{inputs.resolve_output_folder(spark, output)}/lists"
    return lists.publish_lists(merged, project_list, root, run_date)


def reconcile_list_keep_unmatched(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """The monthly merge in which rows that left the extract keep their catalogue columns."""
    return reconcile_list(
        spark, data_dir, output, run_date, lists.MergePolicy(keep_unmatched=True)
    )


def bootstrap_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the initial project lists by merging the inspection lists with the extracts."""
    merged = lists.bootstrap_lists(*_read_list_and_extract(spark, data_dir))
    return lists.store_lists(
        merged, f"{inputs.resolve_output_folder(spark, output)}/first_lists"
    )


def migrate_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = inputs.RUN_TIME,
) -> DataFrame:
    """Refresh the lists, add the year column, and save them as a timestamped version."""
    root = f"{inputs.resolve_output_folder(spark, output)}/list_versions"
    return lists.migrate_lists(*_read_list_and_extract(spark, data_dir), root, run_time)


def promote_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move cell comments into the note columns and write the lists."""
    return annotations.write_annotated_lists(
        inputs.project_list(spark, data_dir),
        read_table(spark, data_dir, "cell_notes"),
        f"{inputs.resolve_output_folder(spark, output)}/annotated",
    )


def propagate_late_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply comments promoted in last month's lists to the merged lists as cell-level edits."""
    project_list, extract = _read_list_and_extract(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    annotated = promote_annotations(spark, data_dir, folder)
    merge_result = merge_edits(
        project_list, annotated, lists.reconcile(project_list, extract)
    )
    lists.store_lists(merge_result.lists, f"{folder}/with_late_edits")
    return merge_result.report.drop("akz", "idn")


def onboard_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Onboard the inspection lists in one job: promote their comments, then merge the lists."""
    project_list, extract = _read_list_and_extract(spark, data_dir)
    notes = read_table(spark, data_dir, "cell_notes")
    return annotations.onboard_inspection_lists(
        project_list, notes, extract, inputs.resolve_output_folder(spark, output)
    )


def replay_monthly_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the lists from all monthly snapshots and report the outcome for each row."""
    final_lists = replay_months(
        inputs.project_list(spark, data_dir),
        read_table(spark, data_dir, "extract_rows"),
        f"{inputs.resolve_output_folder(spark, output)}/replay",
    )
    id_columns = ["collection", "row_no", "akz", "idn", "signatur", "signatur_a"]
    return final_lists.select(*id_columns, "digi", "added_on", "digi_changes")


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lists with the latest extracts and flag the rows to be digitised."""
    return list_reports.join_list_and_extract(*_read_list_and_extract(spark, data_dir))


def reconcile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the monthly merge and report what would change in each list."""
    return list_reports.preview_merge(*_read_list_and_extract(spark, data_dir))


def scan_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books and pages to scan after the monthly merge, per collection and opening angle."""
    extract = inputs.read_latest_repartitioned(spark, data_dir)
    return list_reports.compute_scan_workload(
        inputs.project_list(spark, data_dir), extract
    )


def list_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys that would cause row fan-out in the monthly merge."""
    return list_reports.find_duplicate_keys(*_read_list_and_extract(spark, data_dir))


def list_cell_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid list cells that the merge cannot interpret as intended."""
    return list_reports.find_invalid_cells(inputs.project_list(spark, data_dir))


def rematch_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely catalogue copies for list rows with unmatched join keys."""
    return propose_matches(*_read_list_and_extract(spark, data_dir))
