"""Queries on the stored catalogue: routing, exports, searches and profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dump_format import format_record, unwritable_reason
from quire.functions.logic import NonEmpty, OneOf, StartsWith
from quire.functions.records import (
    FieldPredicate,
    field_matches,
    subfield_equals,
    subfield_exists,
    subfield_matches,
    subfield_startswith,
)
from quire.operators.columns import union_by_name
from quire.operators.selection import Selector
from quire.plans import exports
from quire.plans.ingest import filter_held_records
from quire.presets import CURRENT_SHELFMARK, MUSEUM_LIBRARY
from quire.queries import inputs
from quire.reports import catalogue
from quire.reports.links import EDITION_TAGS, TARGET_SUBFIELD
from quire.sources.lines import write_dump, write_plain_records
from quire.sources.outputs import write_table
from quire.sources.scratch import stage
from quire.sources.tables import read_table

_SHELF_SELECTORS = (
    Selector("011@", {"a": "jahr"}),
    Selector("021A", {"a": "tit_a", "d": "tit_d"}),
    Selector("209A", {"f": "standort", "a": "signatur_a"}, guard=(("a", NonEmpty()),)),
)


def _load_routed_records(
    spark: SparkSession, data_dir: str, tags: frozenset[str] = frozenset()
) -> DataFrame:
    records_df = inputs.records(spark, data_dir)
    return exports.route_records(
        exports.normalize_records(records_df, exports.routing_tags() | tags)
    )


def route_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collections whose title or copy predicate each record matches."""
    return _load_routed_records(spark, data_dir).drop("fields")


def export_collection_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each collection's titles as a CSV table, and return the rows of all tables."""
    routed_df = _load_routed_records(spark, data_dir, exports.TITLE_TAGS)
    titles_df = stage(
        exports.select_title_export(exports.with_title_columns(routed_df))
    )
    exports.write_title_tables(
        titles_df, f"{inputs.resolve_output_folder(spark, output)}/titles"
    )
    return titles_df


def export_collection_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each collection's copy fields as text records, and return their numbered lines."""
    routed_df = _load_routed_records(spark, data_dir, exports.COPY_TAGS)
    records_df = stage(exports.select_copy_export(exports.with_copy_text(routed_df)))
    write_plain_records(
        records_df, f"{inputs.resolve_output_folder(spark, output)}/copies"
    )
    return records_df.select(
        "*", F.posexplode("lines").alias("index", "line")
    ).selectExpr("collection", "idn", "index + 1 AS seq", "line")


def export_held_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the museum's subset of the stored catalogue as a gzip dump for other PICA+ tools.

    Records that cannot be serialized get a ``reason`` and are quarantined in a separate table.
    """
    held_df = filter_held_records(read_table(spark, data_dir, "catalog_records"))
    formatted_df = held_df.withColumn("line", format_record())
    lines_df = stage(
        formatted_df.select(
            "idn", "line", unwritable_reason(F.col("line")).alias("reason")
        )
    )
    folder = inputs.resolve_output_folder(spark, output)
    write_dump(lines_df.filter("reason IS NULL"), f"{folder}/held_records")
    write_table(lines_df.filter("reason IS NOT NULL"), f"{folder}/unwritable_records")
    return lines_df


def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches over the catalogue in one scan."""
    predicates = {
        "prefix": subfield_startswith("017A", "a", "yy"),
        "equals": subfield_equals("247C", "9", MUSEUM_LIBRARY),
        "pattern": subfield_matches("209A", "a", r"\AII[\s0-9]"),
        "present": subfield_exists(EDITION_TAGS, TARGET_SUBFIELD),
        "same_field": field_matches(
            "209A", ("a", StartsWith("III")), ("x", OneOf(CURRENT_SHELFMARK))
        ),
    }
    conditions = {name: predicate.on_record() for name, predicate in predicates.items()}
    is_held = conditions["prefix"] | conditions["equals"]
    matches_shelfmark = conditions["pattern"] | conditions["same_field"]
    searches = {
        **conditions,
        "combined": is_held & matches_shelfmark & conditions["present"],
    }
    return catalogue.search(read_table(spark, data_dir, "catalog_records"), searches)


def adhoc_record_query(
    spark: SparkSession,
    data_dir: str,
    select: Sequence[Selector] = _SHELF_SELECTORS,
    where: Column | None = None,
    drop: Sequence[FieldPredicate] = (exports.FORMER_SHELFMARK,),
) -> DataFrame:
    """Run an ad hoc export, by default of the titles and current shelfmarks of the museum's books.

    Returns both layouts: repeated fields as separate ``rows``, and ``merged`` into one per record.
    """
    if where is None:
        where = subfield_startswith("209A", "f", "DBSM").on_record()
    records_df = read_table(spark, data_dir, "catalog_records")
    selected_tags = [s.tag for s in select]
    return union_by_name(
        catalogue.RecordExport(select, where, selected_tags, drop, separator)
        .rows(records_df)
        .withColumn("layout", F.lit(layout))
        for layout, separator in (("rows", None), ("merged", "|"))
    )


def field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tag and subfield in the catalogue is used and repeated."""
    return catalogue.compute_subfield_usage(inputs.records(spark, data_dir))


def former_shelfmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each copy's former shelfmarks to its current one."""
    return catalogue.build_shelfmark_concordance(
        read_table(spark, data_dir, "catalog_records")
    )
