"""Build extracts: the copies to digitise, with their title data, in shelf order.

All collections run in one plan, with ``collection`` in every key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quire import schemas
from quire.functions.numbers import UNKNOWN_YEAR, normalize_year
from quire.functions.shelfmarks import shelf_key
from quire.operators.columns import empty_to_null, union_by_name
from quire.operators.joins import lookup
from quire.operators.ordering import with_position
from quire.plans import exports, ingest
from quire.plans.copies import copies_from_lines, copies_from_records
from quire.plans.titles import (
    TITLE_KEY_COLUMNS,
    deduplicate_titles,
    flag_repeated_titles,
    fold_titles,
)
from quire.presets import (
    COLLECTIONS,
    DEFAULT_PROJECT,
    NO_PARALLEL_EDITION,
    PRODUCTION_RULES,
    Collection,
    Project,
)
from quire.rules import RuleSet, has_collection_rules, passes_rules
from quire.sources.csv_tables import (
    CsvFiles,
    CsvFormat,
    collection_of,
    layout_without,
    write_collection_files,
)
from quire.sources.files import Location
from quire.sources.scratch import stage
from quire.sources.snapshots import dated_folder, make_run_path_resolver, run_stamp

ORDERED_EXTRACT_SCHEMA = StructType(
    [schemas.EXTRACT[0], StructField("position", LongType()), *schemas.EXTRACT[1:]]
)

# Writes the extract before it is sorted and reads it back; see ``with_position``.
PersistFn = Callable[[DataFrame], DataFrame]


def candidates(
    titles_df: DataFrame,
    copies_df: DataFrame,
    blocklist: DataFrame,
    collections: Sequence[Collection] = COLLECTIONS,
) -> DataFrame:
    """Enrich each copy with the title and blocklist data needed to evaluate rules.

    The result has the copy columns, the title columns (``jahr`` as a number and ``jahr_text`` as
    catalogued), and the flags ``has_title`` and ``blocked``, which are true or null.
    """
    is_lenient = F.col("collection").isin(
        [c.key for c in collections if c.lenient_years]
    )
    year = F.when(is_lenient, normalize_year("jahr", lenient=True)).otherwise(
        normalize_year("jahr")
    )
    flagged_df = lookup(
        copies_df, blocklist.selectExpr("idn", "true AS blocked"), ["idn"]
    )
    title_lookup_df = titles_df.withColumns(
        {"jahr_text": F.col("jahr"), "jahr": year, "has_title": F.lit(True)}
    )
    return lookup(flagged_df, title_lookup_df, TITLE_KEY_COLUMNS).withColumn(
        "jahr", F.when(F.col("has_title"), F.col("jahr")).otherwise(UNKNOWN_YEAR)
    )


def _build_titles_for_rules(title_rows_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Build the title table, merging repeated rows only in collections where it may matter."""
    collections_by_builder = defaultdict(list)
    for collection, collection_rules in rules.items():
        merged_column_rules = {
            rule for rule in collection_rules if rule.column in ("f4243", "stuecktitel")
        }
        builder = (
            flag_repeated_titles
            if merged_column_rules == {NO_PARALLEL_EDITION}
            else fold_titles
        )
        collections_by_builder[builder].append(collection)
    return union_by_name(
        builder(title_rows_df.filter(F.col("collection").isin(collections)))
        for builder, collections in collections_by_builder.items()
    )


def candidates_from_exports(
    title_rows_df: DataFrame,
    copy_lines_df: DataFrame,
    blocklist: DataFrame,
    rules: RuleSet = PRODUCTION_RULES,
    collections: Sequence[Collection] = COLLECTIONS,
) -> DataFrame:
    """Build candidates from title rows and copy text, skipping collections without rules."""
    copies_df = copies_from_lines(copy_lines_df.filter(has_collection_rules(rules)))
    return candidates(
        _build_titles_for_rules(title_rows_df, rules), copies_df, blocklist, collections
    )


def apply_rules(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Filter candidates or existing extract rows by the rules and return an unordered extract."""
    filtered_df = df.filter(has_collection_rules(rules) & passes_rules(rules))
    return empty_to_null(filtered_df.selectExpr(*schemas.EXTRACT.names))


def sort_by_shelf_order(
    extract_df: DataFrame, persist_fn: PersistFn = stage
) -> DataFrame:
    """Sort the extract by shelfmark and add each copy's ``position`` within its collection."""
    sort_keys = [shelf_key("signatur_a"), *schemas.COPY_KEY]
    ordered_df = with_position(extract_df, sort_keys, ["collection"], keep=persist_fn)
    return ordered_df.selectExpr(*ORDERED_EXTRACT_SCHEMA.names)


def filter_extract(extract_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Filter an existing extract by additional rules, treating ``''`` as null."""
    rule_columns = {
        rule.column for collection_rules in rules.values() for rule in collection_rules
    } - {"jahr"}
    return sort_by_shelf_order(
        apply_rules(empty_to_null(extract_df, rule_columns), rules)
    )


def extract_from_exports(
    title_rows_df: DataFrame,
    copy_lines_df: DataFrame,
    blocklist: DataFrame,
    rules: RuleSet = PRODUCTION_RULES,
    collections: Sequence[Collection] = COLLECTIONS,
    persist_fn: PersistFn = stage,
) -> DataFrame:
    """Build the ordered extract from title rows and copy text."""
    candidates_df = candidates_from_exports(
        title_rows_df, copy_lines_df, blocklist, rules, collections
    )
    return sort_by_shelf_order(apply_rules(candidates_df, rules), persist_fn)


def export_subset(
    subset_df: DataFrame, collections: Sequence[Collection] = COLLECTIONS
) -> DataFrame:
    """Build export records from valid dump lines, parsing only the required fields."""
    tags = exports.routing_tags(collections) | exports.TITLE_TAGS | exports.COPY_TAGS
    return exports.export_records(ingest.parse_records(subset_df, tags), collections)


def extract_from_records(
    exported_df: DataFrame,
    blocklist: DataFrame,
    project: Project = DEFAULT_PROJECT,
    persist_fn: PersistFn = stage,
) -> DataFrame:
    """Build the ordered extract from the stored output of ``export_subset``."""
    titles_df = deduplicate_titles(exported_df.filter("for_titles"), "line_no")
    copies_df = copies_from_records(
        exported_df.filter("for_copies").select("line_no", "collection", "lines")
    )
    candidates_df = candidates(titles_df, copies_df, blocklist, project.collections)
    return sort_by_shelf_order(apply_rules(candidates_df, project.rules), persist_fn)


def extract_from_lines(
    dump_lines_df: DataFrame, blocklist: DataFrame, project: Project = DEFAULT_PROJECT
) -> DataFrame:
    """Build the ordered extract from a raw dump, reading and parsing it only once."""
    subset_df = ingest.filter_held_lines(dump_lines_df, project.holding_marks)
    exported_df = stage(export_subset(subset_df, project.collections))
    return extract_from_records(exported_df, blocklist, project)


def publish_extract(
    extract_df: DataFrame, root: str, run_date: date, collections: Iterable[str]
) -> None:
    """Write an ordered extract as files like ``latest/iv.csv`` and ``24-04-08/24-04-08-iv.csv``."""
    path_resolver = make_run_path_resolver(
        Location(extract_df.sparkSession, root), run_date, dated_names=True
    )
    layouts = dict.fromkeys(collections, layout_without(extract_df))
    write_collection_files(extract_df, root, layouts, path_resolver)


def read_extract(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Read the extract published for the given run date."""
    prefix = f"{run_stamp(run_date)}-"
    csv_files = CsvFiles.matching(
        Location(spark, dated_folder(root, run_date)),
        [f"{prefix}*.csv"],
        lambda file: collection_of(F.substr(file, F.lit(len(prefix) + 1))),
    )
    return CsvFormat(ORDERED_EXTRACT_SCHEMA).rows(csv_files)
