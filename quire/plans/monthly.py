"""Monthly pipeline: build extracts from the full dump and update the project lists.

Layout of the output folder::

    dump/destination=subset, dump/destination=rejects
    exports/records, exports/titles, exports/copies
    extracts/table, extracts/<date>/<date>-<collection>.csv, extracts/latest/<collection>.csv
    lists/<date>, lists/latest
    sheets/<date>/<collection>.csv, sheets/latest/<collection>.csv
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import __version__
from quire.operators.columns import make_unique_name
from quire.plans import exports, extracts, ingest
from quire.plans.blocklist import parse_blocklist
from quire.plans.lists import MONTHLY_MERGE, MergePolicy, publish_lists, reconcile
from quire.presets import DEFAULT_PROJECT, Project
from quire.schemas import EXTRACT
from quire.sources.files import Location
from quire.sources.lines import read_blocklist_lines, read_dump, write_plain_records
from quire.sources.lists import (
    read_sheets_with_layouts,
    read_lists,
    list_stored_collections,
    write_lists,
    write_sheets,
)
from quire.sources.markers import digest_file_metadata, state_digest
from quire.sources.outputs import check_inputs_not_overwritten, store
from quire.sources.snapshots import (
    LATEST,
    cached,
    dated_folder,
    publish,
    make_run_path_resolver,
    run_stamp,
)

logger = logging.getLogger(__name__)


def run_month(
    spark: SparkSession,
    dump: str,
    blocklist: str,
    lists: str,
    output: str,
    run_date: date,
    project: Project = DEFAULT_PROJECT,
    policy: MergePolicy = MONTHLY_MERGE,
) -> DataFrame:
    """Run all four stages and return the stored lists for the run date.

    ``dump``, ``blocklist`` and ``lists`` are paths. A stage that has already completed with the
    same input files and settings is skipped, so an interrupted run resumes where it stopped, and
    an edited list is merged without rereading the dump.
    """
    subset_folder = f"{output}/dump"
    records_folder = f"{output}/exports/records"
    extract_table = _extract_table_path(output)
    list_folder = dated_folder(f"{output}/lists", run_date)
    input_uris = [Location(spark, path).uri() for path in (dump, blocklist, lists)]
    versions = (run_stamp(run_date), LATEST)
    publish_folders = [
        f"{output}/{root}/{name}" for root in ("lists", "sheets") for name in versions
    ]
    check_inputs_not_overwritten(spark, input_uris, subset_folder, *publish_folders)

    def prepare_subset() -> None:
        lines_df = read_dump(
            spark, dump, needed=ingest.is_held_or_malformed(project.holding_marks)
        )
        ingest.write_subset(lines_df, subset_folder, project.holding_marks)

    def export_collections() -> None:
        subset_df = ingest.read_classified_lines(spark, subset_folder, ingest.SUBSET)
        exported_df = store(
            extracts.export_subset(subset_df, project.collections), records_folder
        )
        titles_df = exports.select_title_export(exported_df)
        exports.write_title_tables(
            titles_df, f"{output}/exports/titles", project.collections
        )
        write_plain_records(
            exports.select_copy_export(exported_df), f"{output}/exports/copies"
        )

    def build_extracts() -> None:
        blocklist_df = parse_blocklist(read_blocklist_lines(spark, blocklist))
        exported_df = spark.read.parquet(records_folder)
        persist_fn = partial(store, path=extract_table)
        extract_df = extracts.extract_from_records(
            exported_df, blocklist_df, project, persist_fn
        )
        extracts.publish_extract(
            extract_df, f"{output}/extracts", run_date, project.rules
        )

    def merge_lists() -> None:
        if Location(spark, lists).holds_parquet():
            project_list = read_lists(spark, lists)
            layouts = None
        else:
            project_list, layouts = read_sheets_with_layouts(spark, lists)
        sheets_folder = Location(spark, f"{output}/sheets")
        # Include collections from earlier runs so that their sheets do not retain stale rows.
        collections = [
            *project.rules,
            *list_stored_collections(spark, f"{output}/lists/{LATEST}"),
        ]
        merged_df = reconcile(
            project_list, read_stored_extract(spark, output), policy, project
        )
        with cached(merged_df):
            publish(merged_df, f"{output}/lists", run_date, write_lists)
            path_resolver = make_run_path_resolver(sheets_folder, run_date)
            write_sheets(
                merged_df,
                sheets_folder.path,
                collections,
                layouts,
                path_resolver,
                is_sorted=True,
            )

    state = [__version__]
    file_digests = digest_file_metadata(spark, dump, blocklist, lists)
    for stage_fn, marker_folder, inputs in (
        (prepare_subset, subset_folder, (file_digests[dump], project.holding_marks)),
        (export_collections, records_folder, (project.collections,)),
        (
            build_extracts,
            extract_table,
            (file_digests[blocklist], project.rules, run_date),
        ),
        (
            merge_lists,
            list_folder,
            (file_digests[lists], policy, project.portal_search_url),
        ),
    ):
        state.append(inputs)
        _run_stage_if_needed(Location(spark, marker_folder), state, stage_fn)
    stored_df = read_lists(spark, list_folder)
    return stored_df.withColumn(
        make_unique_name("run_stamp", stored_df.columns), F.lit(run_stamp(run_date))
    )


def _extract_table_path(output: str) -> str:
    return f"{output}/extracts/table"


def read_stored_extract(spark: SparkSession, output: str) -> DataFrame:
    """Read the unordered extract that the last run wrote to the output folder."""
    return spark.read.schema(EXTRACT).parquet(_extract_table_path(output))


def _run_stage_if_needed(
    folder: Location, state: object, stage_fn: Callable[[], None]
) -> None:
    """Run a stage unless the completion marker in its output folder matches the state digest.

    The marker holds no digest while any of the stage's outputs may be incomplete.
    """
    marker = folder / "_done-stage"
    digest = state_digest(state).encode()
    if marker.exists():
        if marker.read() == digest:
            logger.info("%s is up to date", stage_fn.__name__)
            return
        marker.write(b"")
    logger.info("running %s", stage_fn.__name__)
    stage_fn()
    marker.write(digest)


def extract_from_files(
    spark: SparkSession,
    export_folder: str,
    blocklist: str,
    output: str,
    run_date: date,
    project: Project = DEFAULT_PROJECT,
) -> DataFrame:
    """Build and publish extracts from another tool's flat export files, then read them back."""
    export_dfs = exports.read_export_files(spark, export_folder, list(project.rules))
    blocklist_df = parse_blocklist(read_blocklist_lines(spark, blocklist))
    extract_df = extracts.extract_from_exports(
        *export_dfs, blocklist_df, project.rules, project.collections
    )
    extracts.publish_extract(extract_df, f"{output}/extracts", run_date, project.rules)
    return extracts.read_extract(spark, f"{output}/extracts", run_date)


def run_from_exports(
    title_rows: DataFrame,
    copy_lines: DataFrame,
    blocklist: DataFrame,
    project_list: DataFrame,
    output: str,
    run_date: date,
    project: Project = DEFAULT_PROJECT,
    policy: MergePolicy = MONTHLY_MERGE,
) -> DataFrame:
    """Run the extract and merge stages on external exports and return the stored lists."""
    spark = project_list.sparkSession
    persist_fn = partial(store, path=_extract_table_path(output))
    extract_df = extracts.extract_from_exports(
        title_rows,
        copy_lines,
        blocklist,
        project.rules,
        project.collections,
        persist_fn,
    )
    extracts.publish_extract(extract_df, f"{output}/extracts", run_date, project.rules)
    merged_df = reconcile(
        project_list, read_stored_extract(spark, output), policy, project
    )
    return publish_lists(merged_df, project_list, f"{output}/lists", run_date)
