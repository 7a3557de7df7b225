"""Data quality checks and merge previews for the manually maintained project lists.

Duplicate join keys cause fan-out in a merge. The summaries avoid it by joining pre-aggregated
counts instead of individual rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.extents import page_count
from quire.functions.logic import is_true
from quire.functions.numbers import cell_number
from quire.operators.columns import empty_to_null, move_columns
from quire.operators.joins import full_outer_lookup, lookup
from quire.plans import lists
from quire.schemas import LIST_KEY
from quire.sources.scratch import stage

# A title id: eight or nine digits and a check digit.
_IDN_PATTERN = r"\A[0-9]{8,9}[0-9X]\z"

_COVERAGE_COLUMNS = (
    "bbg",
    "standort",
    "signatur_g",
    "signatur_a",
    "umfang",
    "bibliothek",
    "wert",
    "jahr",
)


def parse_manual_cells(project_list: DataFrame) -> DataFrame:
    """Return each list row's keys and manually entered cells, parsed as they are in a merge."""
    return project_list.select(
        "row_no",
        *LIST_KEY,
        "signatur",
        "remark",
        is_true(F.col("whitelist") != "").alias("whitelisted"),
        cell_number(F.col("opening_angle")).alias("angle"),
        cell_number(F.col("restoration_hours")).alias("hours"),
    )


def find_invalid_cells(project_list: DataFrame) -> DataFrame:
    """Return one row per cell that is missing, malformed or would be overridden in a merge."""

    def is_non_numeric(name: str) -> Column:
        return F.isnotnull(name) & cell_number(F.col(name)).isNull()

    checks = [
        ("idn_missing", "idn", F.isnull("idn")),
        ("akz_missing", "akz", F.isnull("akz")),
        ("signatur_missing", "signatur", F.isnull("signatur")),
        ("idn_malformed", "idn", ~F.col("idn").rlike(_IDN_PATTERN)),
        ("angle_not_number", "opening_angle", is_non_numeric("opening_angle")),
        ("hours_not_number", "restoration_hours", is_non_numeric("restoration_hours")),
        (
            "whitelist_overridden",
            "whitelist",
            F.isnotnull("whitelist") & lists.cannot_be_opened(),
        ),
    ]
    violations = [
        F.when(
            is_invalid,
            F.struct(F.lit(problem).alias("problem"), F.col(column).alias("cell")),
        )
        for problem, column, is_invalid in checks
    ]
    return (
        empty_to_null(project_list, [column for _, column, _ in checks])
        .select("row_no", "collection", F.inline(F.array_compact(F.array(*violations))))
        .select("row_no", "problem", "collection", "cell")
    )


def find_duplicate_keys(project_list: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the join keys duplicated on either side, with each key's row count after a merge."""
    keys = project_list.selectExpr(*LIST_KEY, "true AS listed").unionByName(
        extract.selectExpr(*LIST_KEY, "false AS listed")
    )
    return (
        empty_to_null(keys, ["akz", "idn"])
        .filter(F.isnotnull("idn"))
        .groupBy(*LIST_KEY)
        .agg(
            F.count_if("listed").alias("list_count"),
            F.count_if(~F.col("listed")).alias("extract_count"),
        )
        .withColumn(
            "merged_count",
            F.expr("greatest(list_count, 1) * greatest(extract_count, 1)"),
        )
        .filter("merged_count > 1")
    )


def join_list_and_extract(project_list: DataFrame, extract: DataFrame) -> DataFrame:
    """Join the project list and the extract without filling in or recomputing values.

    Columns on both sides get the suffix ``_excel`` for the list and ``_df`` for the extract.
    """
    project_list, restore_names = lists.alias_custom_columns(
        project_list, _COVERAGE_COLUMNS
    )
    shared_columns = [
        name for name in _COVERAGE_COLUMNS if name in project_list.columns
    ]
    extract_columns = {
        f"{name}_df" if name in shared_columns else name: F.col(f"extract.{name}")
        for name in _COVERAGE_COLUMNS
    }
    joined = (
        lists.join_lists_with_extract(project_list, extract, _COVERAGE_COLUMNS)
        .withColumnsRenamed({name: f"{name}_excel" for name in shared_columns})
        .withColumns(
            {**extract_columns, "digitalisieren": F.when(F.isnotnull("extract"), "Ja")}
        )
        .drop("listed", "extract")
    )
    extract_shelfmark = (
        "signatur_a_df" if "signatur_a" in shared_columns else "signatur_a"
    )
    ordered = lists.sort_by_list_order(joined, ["signatur", extract_shelfmark])
    return restore_names(move_columns(ordered, {"collection": 0, "position": 1}))


def preview_merge(project_list: DataFrame, extract: DataFrame) -> DataFrame:
    """Count the new, matched and list-only rows a merge would produce, by old and new ``digi``."""
    key_and_shelfmark = [*LIST_KEY, "signatur_a"]
    copies = empty_to_null(extract.select(*key_and_shelfmark))
    shelfmark_counts = copies.groupBy(*key_and_shelfmark).agg(
        F.count("*").alias("unchanged")
    )
    key_counts = shelfmark_counts.groupBy(*LIST_KEY).agg(
        F.sum("unchanged").alias("partners")
    )
    project_list, _ = lists.alias_custom_columns(project_list)
    list_rows = lookup(
        lists.prepare_list_side(project_list), shelfmark_counts, key_and_shelfmark
    )

    is_new = F.isnull("listed")
    in_extract = F.isnotnull("partners")
    outcome = F.when(is_new, "new").when(in_extract, "matched").otherwise("list_only")
    shelfmark_changes = (
        F.when(is_new, 0)
        .when(in_extract, F.expr("partners - coalesce(unchanged, 0)"))
        .otherwise(F.isnotnull("signatur_a").cast("int"))
    )
    return (
        full_outer_lookup(list_rows, key_counts, LIST_KEY)
        .groupBy(
            "collection",
            outcome.alias("outcome"),
            F.col("digi").alias("old_digi"),
            lists.should_digitise(in_extract).alias("new_digi"),
        )
        .agg(
            F.sum(F.coalesce("partners", F.lit(1))).alias("row_count"),
            F.sum(shelfmark_changes).alias("shelfmark_changes"),
        )
    )


def compute_scan_workload(project_list: DataFrame, extract: DataFrame) -> DataFrame:
    """Count the books and pages to scan after a merge, per collection and opening angle."""
    project_list, _ = lists.alias_custom_columns(project_list)
    key_totals = stage(
        empty_to_null(extract, LIST_KEY)
        .withColumn("normpages", page_count(F.col("umfang")))
        .groupBy(*LIST_KEY)
        .agg(
            F.count("*").alias("partners"),
            F.count_if(F.col("normpages") > 0).alias("counted"),
            F.sum("normpages").alias("normpages"),
        )
    )

    def sum_or_zero(column: str, condition: Column | None = None) -> Column:
        value = F.col(column) if condition is None else F.when(condition, F.col(column))
        return F.coalesce(F.sum(value), F.lit(0))

    book_count = F.sum(F.coalesce("partners", F.lit(1)))
    needs_restoration = lists.restoration_mark() == lists.RESTORE_MARK
    return (
        full_outer_lookup(lists.prepare_list_side(project_list), key_totals, LIST_KEY)
        .filter(lists.should_digitise(F.isnotnull("partners")))
        .groupBy("collection", cell_number(F.col("opening_angle")).alias("angle"))
        .agg(
            book_count.alias("book_count"),
            (book_count - sum_or_zero("counted")).alias("uncounted_books"),
            sum_or_zero("normpages").alias("pages"),
            sum_or_zero("normpages", F.isnotnull("supervised")).alias(
                "supervised_pages"
            ),
            sum_or_zero("normpages", needs_restoration).alias("restoration_pages"),
        )
    )
