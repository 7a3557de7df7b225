"""Backfill the project lists by merging all stored monthly extracts in chronological order."""

from __future__ import annotations

from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.logic import is_true
from quire.operators.columns import empty_to_null, union_by_name
from quire.operators.groups import max_row_per_key
from quire.operators.joins import lookup, anti_join
from quire.plans.lists import build_merge_expressions, alias_custom_columns
from quire.presets import DEFAULT_PROJECT, Project
from quire.schemas import CATALOGUE_COLUMNS, LIST_KEY
from quire.sources.files import Location
from quire.sources.markers import success_marker, rows_digest
from quire.sources.outputs import store
from quire.sources.scratch import stage

# The shelfmark comes first because it is the tiebreaker for extract rows with the same key.
_EXTRACT_COLUMNS = (
    "signatur_a",
    *[name for name in CATALOGUE_COLUMNS if name != "signatur_a"],
)


def replay_months(
    project_list: DataFrame,
    extract_rows: DataFrame,
    root: str,
    project: Project = DEFAULT_PROJECT,
) -> DataFrame:
    """Merge every dated extract into the lists, oldest first, and return the final lists.

    Each month's lists are written to ``<root>/<date>``. A rerun resumes at the first month that is
    incomplete or whose extract has changed; editing the input list triggers a full replay. Extracts
    are deduplicated by key to prevent join fan-out from month to month. Rows also record their
    ``added_on`` date and ``digi_changes`` count. Collections without any extract are excluded.
    """
    spark = project_list.sparkSession
    summaries_df = extract_rows.groupBy("snapshot_date").agg(
        F.collect_set("collection"), rows_digest(*LIST_KEY, *_EXTRACT_COLUMNS)
    )
    summaries = sorted(summaries_df.collect())
    collections_by_date = {day: collections for day, collections, _ in summaries}
    all_collections = sorted(set().union(*collections_by_date.values()))
    lists_df, restore_names = alias_custom_columns(
        project_list.filter(F.col("collection").isin(all_collections))
    )
    history_columns = ["date(NULL) AS added_on", "bigint(NULL) AS digi_changes"]
    lists_df = empty_to_null(lists_df).selectExpr("*", *history_columns)

    def get_snapshot_folder(day: date) -> Location:
        return Location(spark, root) / day.isoformat()

    state = [project, project_list.dtypes, lists_df.agg(rows_digest("*")).first()[0]]
    markers = {}
    for day, _, digest in summaries:
        state.append((day, digest))
        markers[day] = success_marker(get_snapshot_folder(day), state)
    completed = list(takewhile(lambda day: markers[day].exists(), collections_by_date))
    pending = list(collections_by_date)[len(completed) :]
    lists_df = (
        spark.read.parquet(get_snapshot_folder(completed[-1]).path)
        if completed
        else restore_names(lists_df)
    )
    if not pending:
        return lists_df

    deduplicated_df = _deduplicate_extracts(
        extract_rows.filter(F.col("snapshot_date") >= pending[0])
    )
    first_seen_df = deduplicated_df.groupBy(*LIST_KEY).agg(
        F.min("snapshot_date").alias("added_on")
    )
    new_keys_df = stage(anti_join(first_seen_df, lists_df, LIST_KEY))
    merge_exprs = _merge_expressions_with_history(project)
    for day in pending:
        lists_df, restore_names = alias_custom_columns(
            lists_df, ["added_on", "digi_changes"]
        )
        has_extract = is_true(
            F.col("collection").isin(sorted(collections_by_date[day]))
        )
        target_df = union_by_name(
            [lists_df.filter(has_extract), new_keys_df.filter(F.col("added_on") == day)]
        )
        extract_df = deduplicated_df.filter(F.col("snapshot_date") == day).drop(
            "snapshot_date"
        )
        updated_df = (
            lookup(target_df, extract_df, LIST_KEY)
            .withColumns(merge_exprs)
            .drop("extract")
        )
        if len(collections_by_date[day]) < len(all_collections):
            updated_df = union_by_name([updated_df, lists_df.filter(~has_extract)])
        lists_df = store(restore_names(updated_df), get_snapshot_folder(day).path)
        markers[day].touch()
    return lists_df


def _deduplicate_extracts(extract_rows: DataFrame) -> DataFrame:
    """Deduplicate all extracts by key and date in one pass and stage them partitioned by date."""
    key_columns = [*LIST_KEY, "snapshot_date"]
    deduplicated_df = max_row_per_key(
        empty_to_null(extract_rows.select(*key_columns, *_EXTRACT_COLUMNS)), key_columns
    )
    packed_df = deduplicated_df.select(
        *key_columns, F.struct(*_EXTRACT_COLUMNS).alias("extract")
    )
    return stage(packed_df, partition_by="snapshot_date")


def _merge_expressions_with_history(project: Project) -> dict[str, Column]:
    merge_exprs = build_merge_expressions(project=project)
    # The count is null before a row's first merge, so that merge never counts as a change.
    change_count = F.col("digi_changes") + (merge_exprs["digi"] != F.col("digi")).cast(
        "long"
    )
    return {**merge_exprs, "digi_changes": F.coalesce(change_count, F.lit(0))}
