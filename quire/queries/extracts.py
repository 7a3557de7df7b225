"""Queries that build titles, copies and extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quire import presets
from quire.plans import copies, extracts, titles
from quire.queries import inputs
from quire.reports.shelves import build_short_list
from quire.rules import RuleSet
from quire.sources.csv_tables import write_csv
from quire.sources.tables import read_table


def load_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in the blocklist, ignoring comments."""
    return inputs.blocklist(spark, data_dir)


def parse_copy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the copy text into subfield values, each with its parent title and institution."""
    return copies.parse_copy_subfields(read_table(spark, data_dir, "copy_lines"))


def build_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per physical copy with its ten attributes."""
    return copies.copies_from_lines(read_table(spark, data_dir, "copy_lines"))


def eligible_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return our copies shelved in each collection, except bound-with, exhibited or lost ones."""
    return copies.get_eligible_copies(read_table(spark, data_dir, "copy_lines"))


def build_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the title rows to one row per collection and title."""
    return titles.fold_titles(read_table(spark, data_dir, "title_rows"))


def year_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of titles printed in or before 1785, with normalized years."""
    filtered_df = titles.filter_by_year(read_table(spark, data_dir, "title_rows"))
    return filtered_df.select(
        "row_no", "collection", "idn", "bbg", "tit_a", "jahr_text", "jahr"
    )


def _build_and_publish_extract(
    spark: SparkSession, data_dir: str, rules: RuleSet, root: str, run_date: date
) -> DataFrame:
    extract_df = extracts.extract_from_exports(*inputs.exports(spark, data_dir), rules)
    extracts.publish_extract(extract_df, root, run_date, rules)
    return extract_df


def collection_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Publish the copies to digitise in the five shelfmark collections, in shelf order."""
    root = f"{inputs.resolve_output_folder(spark, output)}/shelfmark_extracts"
    return _build_and_publish_extract(
        spark, data_dir, presets.SHELFMARK_RULES, root, run_date
    )


def subject_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Publish the writing-master books to digitise, selected by subject and year."""
    root = f"{inputs.resolve_output_folder(spark, output)}/subject_extracts"
    return _build_and_publish_extract(
        spark, data_dir, presets.SUBJECT_RULES, root, run_date
    )


def extract_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the copies to digitise in all six collections directly from the raw dump."""
    lines_df = inputs.dump(spark, data_dir)
    return extracts.extract_from_lines(lines_df, inputs.blocklist(spark, data_dir))


def draft_rule_extracts(
    spark: SparkSession, data_dir: str, rules: RuleSet = presets.DRAFT_RULES
) -> DataFrame:
    """Build the six extracts using the draft rules, which vary by collection."""
    return extracts.extract_from_exports(*inputs.exports(spark, data_dir), rules)


def analysis_rule_extracts(
    spark: SparkSession, data_dir: str, rules: RuleSet = presets.ANALYSIS_RULES
) -> DataFrame:
    """Filter the latest stored extracts to exclude linked and bound-with titles."""
    return extracts.filter_extract(
        inputs.read_latest_repartitioned(spark, data_dir), rules
    )


def serials_short_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the short list of the serial copies in collection IV up to 1785."""
    serials_df = build_short_list(read_table(spark, data_dir, "extract_rows"))
    write_csv(serials_df, f"{inputs.resolve_output_folder(spark, output)}/serials")
    return serials_df
