"""Merge extracts into the manually maintained project lists.

The join key is collection, accession number and title id. ``''`` is treated as null, the join is
null-safe, and duplicate keys fan out. List rows are never deleted, and unrecognized columns are
passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.logic import is_true
from quire.functions.numbers import cell_number
from quire.functions.shelfmarks import shelf_key
from quire.functions.text import null_if_empty, portal_link, strip_dangling_separator
from quire.operators.columns import empty_to_null, move_columns, make_unique_name
from quire.operators.joins import full_outer_join
from quire.operators.ordering import with_position
from quire.presets import DEFAULT_PROJECT, Project
from quire.schemas import CATALOGUE_COLUMNS, LIST_KEY, OWN_POSITION, PROJECT_LIST
from quire.sources.lists import read_lists, write_lists
from quire.sources.outputs import check_source_not_overwritten
from quire.sources.snapshots import (
    LATEST,
    cached,
    dated_folder,
    publish,
    format_version_timestamp,
)

RESTORE_MARK = "x"


@dataclass(frozen=True)
class MergePolicy:
    """Options for merging extract columns into the lists.

    ``fill_keys``: populate ``akz`` and ``idn`` for new rows.
    ``trim_titles``: strip a dangling separator from titles.
    ``keep_unmatched``: preserve the catalogue columns of rows no longer in the extract.
    ``added_columns``: additional extract columns, mapped to their zero-based position in the list.
    """

    fill_keys: bool = True
    trim_titles: bool = True
    keep_unmatched: bool = False
    added_columns: Mapping[str, int] = field(default_factory=dict)

    @property
    def extract_columns(self) -> tuple[str, ...]:
        """All columns that the merge takes from the extract."""
        return (*CATALOGUE_COLUMNS, *self.added_columns)


MONTHLY_MERGE = MergePolicy()
MIGRATION_POLICY = MergePolicy(
    fill_keys=False, trim_titles=False, added_columns={"jahr": 14}
)


def alias_custom_columns(
    project_list_df: DataFrame, known_columns: Iterable[str] = ()
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Give user-added columns temporary aliases to avoid name collisions within a job.

    Also returns a function that restores the original names in the job's result, adding an
    underscore if a name is already in use. A ``position`` column from an earlier merge is dropped,
    while a user-added one is restored as ``own_position``.
    """
    declared_columns = {*PROJECT_LIST.names, *known_columns}
    names, original_names = [], {}
    for name, dtype in project_list_df.dtypes:
        if name.lower() in declared_columns or (name, dtype) == ("position", "bigint"):
            names.append(name.lower())
        else:
            names.append(f"_added{len(original_names)}")
            original_names[names[-1]] = (
                OWN_POSITION if name.lower() == "position" else name
            )

    def restore_names(result_df: DataFrame) -> DataFrame:
        output_names = {
            name: name for name in result_df.columns if name not in original_names
        }
        for alias, name in original_names.items():
            output_names[alias] = make_unique_name(name, output_names.values())
        return result_df.toDF(*map(output_names.get, result_df.columns))

    return project_list_df.toDF(*names).drop("position"), restore_names


def prepare_list_side(project_list_df: DataFrame) -> DataFrame:
    """Prepare the list for the join: convert ``''`` to null and set ``listed`` to true."""
    return empty_to_null(project_list_df).withColumn("listed", F.lit(True))


def prepare_extract_side(extract_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the extract's join keys and pack ``columns`` into an ``extract`` struct."""
    cleaned_df = empty_to_null(extract_df.selectExpr(*LIST_KEY, *columns))
    return cleaned_df.select(*LIST_KEY, F.struct(*columns).alias("extract"))


def join_lists_with_extract(
    project_list_df: DataFrame, extract_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join lists and extract; ``listed`` or ``extract`` is null for a missing side."""
    return full_outer_join(
        prepare_list_side(project_list_df),
        prepare_extract_side(extract_df, columns),
        LIST_KEY,
    )


def cannot_be_opened() -> Column:
    """Return whether the list row's opening angle parses as 0."""
    return is_true(cell_number(F.col("opening_angle")) == 0)


def should_digitise(in_extract: Column) -> Column:
    """Return whether a book can be opened and is in the extract or has any whitelist mark."""
    return (in_extract | F.isnotnull("whitelist")) & ~cannot_be_opened()


def restoration_mark() -> Column:
    """Return the restoration mark if planned hours are positive, otherwise the existing value."""
    hours = cell_number(F.col("restoration_hours"))
    return F.when(hours > 0, RESTORE_MARK).otherwise(F.col("restaurierung"))


def _group_label(project: Project) -> Column:
    labels = [F.lit(text) for c in project.collections for text in (c.key, c.label)]
    return F.try_element_at(F.create_map(*labels), "collection")


def _filled_shelfmark() -> Column:
    return F.coalesce("signatur", "extract.signatur_a")


def build_merge_expressions(
    policy: MergePolicy = MONTHLY_MERGE, project: Project = DEFAULT_PROJECT
) -> dict[str, Column]:
    """Build the column update expressions to apply to the output of ``join_lists_with_extract``."""
    in_extract = F.isnotnull("extract")
    updates = {c: F.col(f"extract.{c}") for c in policy.extract_columns}
    if policy.trim_titles:
        for name in ("titel", "stuecktitel"):
            updates[name] = null_if_empty(strip_dangling_separator(updates[name]))
    if policy.keep_unmatched:
        for name in CATALOGUE_COLUMNS:
            updates[name] = F.when(in_extract, updates[name]).otherwise(F.col(name))
    keys = {name: F.col(name) for name in ("akz", "idn")}
    if not policy.fill_keys:
        keys = {name: F.when(F.col("listed"), key) for name, key in keys.items()}
    return {
        **keys,
        **updates,
        "signatur": _filled_shelfmark(),
        "gruppe": _group_label(project),
        "digi": should_digitise(in_extract),
        "restaurierung": restoration_mark(),
        "portal_link": portal_link(keys["idn"], project.portal_search_url),
    }


def sort_by_list_order(
    df: DataFrame, shelfmark_columns: Sequence[str] = ("signatur",)
) -> DataFrame:
    """Sort list rows by shelfmark and add their ``position`` within the collection."""
    sort_keys = [*map(shelf_key, shelfmark_columns), "idn", "akz", "row_no"]
    return with_position(df, sort_keys, by=["collection"])


def reconcile(
    project_list_df: DataFrame,
    extract_df: DataFrame,
    policy: MergePolicy = MONTHLY_MERGE,
    project: Project = DEFAULT_PROJECT,
) -> DataFrame:
    """Add new copies to the lists, refresh the catalogue columns and recompute the flags."""
    project_list_df, restore_names = alias_custom_columns(
        project_list_df, policy.added_columns
    )
    joined_df = join_lists_with_extract(
        project_list_df, extract_df, policy.extract_columns
    )
    merged_df = joined_df.withColumns(build_merge_expressions(policy, project)).drop(
        "listed", "extract"
    )
    return restore_names(
        sort_by_list_order(move_columns(merged_df, policy.added_columns))
    )


def bootstrap_lists(
    inspection_df: DataFrame, extract_df: DataFrame, project: Project = DEFAULT_PROJECT
) -> DataFrame:
    """Create the project lists from the conservators' inspection lists and an initial extract.

    Here ``digi`` only indicates whether a book is in the extract. Of the catalogue columns that
    later merges maintain, only the record type and the second shelfmark are included.
    """
    inspection_df, restore_names = alias_custom_columns(inspection_df)
    initial_columns = ["bbg", "signatur_g"]
    deferred_columns = [
        "portal_link",
        *[name for name in CATALOGUE_COLUMNS if name not in initial_columns],
    ]
    merged_df = (
        join_lists_with_extract(
            inspection_df.drop(*deferred_columns),
            extract_df,
            [*initial_columns, "signatur_a"],
        )
        .withColumns(
            {
                **{name: F.col(f"extract.{name}") for name in initial_columns},
                "signatur": _filled_shelfmark(),
                "gruppe": _group_label(project),
                "digi": F.isnotnull("extract"),
            }
        )
        .drop("listed", "extract")
    )
    positions = {
        "gruppe": 0,
        "digi": 1,
        "bbg": 4,
        "signatur_g": 7,
        "collection": len(merged_df.columns),
    }
    return restore_names(sort_by_list_order(move_columns(merged_df, positions)))


def publish_lists(
    merged_df: DataFrame, source_df: DataFrame, root: str, run_date: date
) -> DataFrame:
    """Write merged lists to the dated and latest folders, then read back the dated snapshot.

    ``source_df`` is the merge's input list. It must not be read from a folder being overwritten.
    """
    snapshot_folder = dated_folder(root, run_date)
    check_source_not_overwritten(source_df, snapshot_folder, f"{root}/{LATEST}")
    with cached(merged_df):
        publish(merged_df, root, run_date, write_lists)
    return read_lists(merged_df.sparkSession, snapshot_folder, merged_df.schema)


def store_lists(merged_df: DataFrame, folder: str) -> DataFrame:
    """Write merged lists to one folder and read them back."""
    write_lists(merged_df, folder)
    return read_lists(merged_df.sparkSession, folder, merged_df.schema)


def migrate_lists(
    project_list_df: DataFrame,
    extract_df: DataFrame,
    root: str,
    run_time: datetime,
    project: Project = DEFAULT_PROJECT,
) -> DataFrame:
    """Refresh the lists, add the year, and save them as a new version alongside earlier ones."""
    folder = f"{root}/{format_version_timestamp(run_time)}"
    check_source_not_overwritten(project_list_df, folder)
    return store_lists(
        reconcile(project_list_df, extract_df, MIGRATION_POLICY, project), folder
    )
