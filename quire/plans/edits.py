"""Three-way, cell-level merge of manual edits to the project lists.

Sheets are files, so users may edit copies concurrently, or keep editing last month's sheet after
the monthly run has read it. Both copies are compared with their common ``base``. A change made
only in the ``edited`` copy is applied. Changes that cannot be applied safely leave the ``current``
lists untouched and are reported, so no edit is silently lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.columns import quoted, union_by_name
from quire.operators.joins import lookup, semi_join
from quire.schemas import CATALOGUE_COLUMNS
from quire.sources.files import Location
from quire.sources.lists import read_sheets_with_layouts, drop_raw_cells, write_sheets
from quire.sources.scratch import stage, stage_result

# Row identifiers, and the columns that every monthly merge recomputes.
_NON_EDITABLE_COLUMNS = {
    *("collection", "row_no"),
    *("gruppe", "digi", "portal_link", "position", *CATALOGUE_COLUMNS),
}

_OUTCOME_SQL = """CASE
    WHEN in_current IS NULL THEN if(in_base IS NULL, 'added', 'row_gone')
    WHEN in_base.varies OR in_edited.varies OR in_current.varies THEN 'ambiguous'
    WHEN current_cell <=> edited_cell THEN 'already'
    WHEN current_cell <=> base_cell THEN 'applied'
    ELSE 'conflict'
END"""


class MergedEdits(NamedTuple):
    """The current ``lists`` with edits applied, and a ``report`` with one row per edited cell."""

    lists: DataFrame
    report: DataFrame


def _row_key() -> Column:
    """Build the row key from the collection and row number, falling back to ``akz`` and ``idn``.

    Preferring the row number allows ``akz`` and ``idn`` to be corrected.
    """
    fallback_keys = [
        f"if(row_no IS NULL, nullif({key}, ''), NULL) AS {key}"
        for key in ("akz", "idn")
    ]
    return F.struct("collection", "row_no", *map(F.expr, fallback_keys))


def _distinct_row_versions(
    copies: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the distinct ``cells`` per ``row`` key, with a presence flag for each copy."""

    def build_cell_array(lists_df: DataFrame) -> Column:
        names = [
            quoted(name) if name in lists_df.columns else "NULL" for name in columns
        ]
        return F.array(*[F.expr(f"nullif(string({name}), '')") for name in names])

    combined_df = union_by_name(
        lists_df.select(_row_key(), build_cell_array(lists_df), F.lit(copy)).toDF(
            "row", "cells", "copy"
        )
        for copy, lists_df in copies.items()
    )
    presence_flags = [F.bool_or(F.col("copy") == copy).alias(copy) for copy in copies]
    return stage(combined_df.groupBy("row", "cells").agg(*presence_flags))


def _summarize_copy(copy: str) -> Column:
    cells_sql = f"if({copy}, cells, NULL)"
    summary_sql = f"struct(min({cells_sql}) AS cells, count_if({copy}) > 1 AS varies)"
    return F.expr(f"if(bool_or({copy}), {summary_sql}, NULL) AS {copy}")


def _find_edited_cells(
    copies: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each edited cell with its base, edited and current values and its merge outcome.

    Rows that share a key are aggregated before any join.
    """
    versions_df = _distinct_row_versions(copies, columns)
    changed_df = versions_df.filter("in_edited AND NOT in_base").select("row", "cells")
    summaries_df = (
        semi_join(versions_df, changed_df, ["row"])
        .groupBy("row")
        .agg(*map(_summarize_copy, copies))
    )
    return (
        lookup(changed_df, summaries_df, ["row"])
        .select("*", F.posexplode("cells").alias("place", "edited_cell"))
        .withColumn(
            "base_cell", F.expr("if(in_base.varies, NULL, in_base.cells[place])")
        )
        .withColumn(
            "current_cell",
            F.expr("if(in_current.varies, NULL, in_current.cells[place])"),
        )
        .filter("NOT edited_cell <=> base_cell")
        .select(
            "row",
            F.get(F.lit(list(columns)), "place").alias("column_name"),
            *("base_cell", "edited_cell", "current_cell"),
            F.expr(_OUTCOME_SQL).alias("outcome"),
        )
    )


def _apply_cell_edits(lists_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    patch = F.map_from_entries(F.collect_list(F.struct("column_name", "edited_cell")))
    patches_df = (
        edits_df.filter("outcome = 'applied'").groupBy("row").agg(patch.alias("patch"))
    )
    keyed_df = lists_df.select(_row_key().alias("row"), F.struct("*").alias("old"))

    def patch_column(name: str, dtype: str) -> Column:
        old = F.col("old")[name]
        new = F.try_element_at("patch", F.lit(name)).try_cast(dtype)
        return F.when(F.map_contains_key("patch", name), new).otherwise(old).alias(name)

    return lookup(keyed_df, patches_df, ["row"]).select(
        *[patch_column(*column) for column in lists_df.dtypes]
    )


def merge_edits(base: DataFrame, edited: DataFrame, current: DataFrame) -> MergedEdits:
    """Apply the manual changes between ``base`` and ``edited`` to the ``current`` lists.

    Cleared cells, new rows and new columns count as edits; rows are never deleted. The report has
    the row key, the ``column_name``, the value in all three copies, and an ``outcome``:

    * ``applied``, or ``added`` for a new row: the edit was merged.
    * ``already``: both copies made the same change.
    * ``conflict``: both copies changed the cell, to different values.
    * ``ambiguous``: differing rows share the key, so the target row cannot be determined.
    * ``row_gone``: the row no longer exists in the current lists.

    The merge is idempotent: applying the same edits to the result changes nothing.
    """
    columns = [
        name
        for name in drop_raw_cells(edited).columns
        if name not in _NON_EDITABLE_COLUMNS
    ]
    current = stage(current)
    copies = {"in_base": base, "in_edited": edited, "in_current": current}
    edits_df = stage_result(_find_edited_cells, copies, columns)
    widened_df = union_by_name([current, edited.limit(0)])
    keyed_df = edited.select(_row_key().alias("row"), F.struct("*").alias("typed"))
    added_df = semi_join(
        keyed_df, edits_df.filter("outcome = 'added'"), ["row"]
    ).select("typed.*")
    merged_df = union_by_name([_apply_cell_edits(widened_df, edits_df), added_df])
    return MergedEdits(merged_df, edits_df.select("row.*", *edits_df.columns[1:]))


def merge_sheets(
    spark: SparkSession, base: str, edited: str, current: str, output: str
) -> DataFrame:
    """Run ``merge_edits`` on three folders of sheets, write a new folder and return the report.

    ``edited`` may contain a subset of the sheets, but each must have all the columns of its base
    sheet, since a missing column would be indistinguishable from cleared cells.
    """
    if Location(spark, output).exists():
        raise FileExistsError(
            f"{output} exists and may hold edited sheets; name a new folder"
        )
    loaded = [
        read_sheets_with_layouts(spark, folder) for folder in (base, edited, current)
    ]
    dfs, (base_layouts, edited_layouts, layouts) = zip(*loaded)
    for collection, edited_layout in edited_layouts.items():
        if (
            missing := base_layouts.get(collection, edited_layout).columns.keys()
            - edited_layout.columns.keys()
        ):
            raise ValueError(
                f"the edited sheet of {collection} lacks {', '.join(sorted(missing))}"
            )
        layout = layouts.get(collection, edited_layout)
        new_columns = {
            name: text
            for name, text in edited_layout.columns.items()
            if name not in layout.columns
        }
        layouts[collection] = layout._replace(columns={**layout.columns, **new_columns})
    merged = merge_edits(*dfs)
    write_sheets(stage(merged.lists), output, layouts=layouts, complete=False)
    return merged.report
