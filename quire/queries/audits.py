"""Queries that audit how the rules, the exports and the blocklist affect the extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quire.plans.copies import copies_from_lines
from quire.plans.extracts import candidates_from_exports
from quire.presets import DRAFT_RULES, PRODUCTION_RULES, SHELFMARK_RULES, YEAR_CUT_OFFS
from quire.queries import inputs
from quire.reports import exclusions, years
from quire.sources.tables import read_table


def exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each copy in the shelfmark collections is digitised, or why it is excluded."""
    candidates_df = candidates_from_exports(
        *inputs.exports(spark, data_dir), SHELFMARK_RULES
    )
    return exclusions.with_first_exclusion_reason(candidates_df, SHELFMARK_RULES)


def explain_list_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books on the project list that the monthly run excludes, with the reason."""
    candidates_df = candidates_from_exports(
        *inputs.exports(spark, data_dir), PRODUCTION_RULES
    )
    return exclusions.find_newly_excluded_rows(
        inputs.project_list(spark, data_dir), candidates_df, PRODUCTION_RULES
    )


def doubtful_years(
    spark: SparkSession, data_dir: str, cut_offs: Mapping[str, int] = YEAR_CUT_OFFS
) -> DataFrame:
    """Find copies that a cut-off keeps or drops on a missing, incomplete or unparseable year."""
    rules = {collection: PRODUCTION_RULES[collection] for collection in cut_offs}
    candidates_df = candidates_from_exports(*inputs.exports(spark, data_dir), rules)
    return years.find_uncertain_years(candidates_df, rules, cut_offs)


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies that each rule excludes, and how many of them would pass without it."""
    candidates_df = candidates_from_exports(
        *inputs.exports(spark, data_dir), SHELFMARK_RULES
    )
    return exclusions.build_exclusion_funnel(candidates_df, SHELFMARK_RULES)


def rule_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies that adopting the draft rules would add or remove."""
    candidates_df = candidates_from_exports(*inputs.exports(spark, data_dir))
    return exclusions.compare_rules(candidates_df, PRODUCTION_RULES, DRAFT_RULES)


def export_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that appear in only one of a collection's title and copy exports."""
    copies_df = copies_from_lines(read_table(spark, data_dir, "copy_lines"))
    return exclusions.find_unmatched_titles(
        read_table(spark, data_dir, "title_rows"), copies_df
    )


def title_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with multiple rows, flagging those that the duplication alone would exclude."""
    return exclusions.find_duplicate_titles(read_table(spark, data_dir, "title_rows"))


def blocklist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each blocklist entry excludes, and where a whitelist flag overrides it."""
    return exclusions.summarize_blocklist_impact(
        inputs.blocklist(spark, data_dir),
        read_table(spark, data_dir, "catalog_records"),
        inputs.latest(spark, data_dir),
        read_table(spark, data_dir, "project_list"),
    )
