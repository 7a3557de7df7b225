"""Audits of the rules, exports and blocklist that determine which copies an extract includes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.arrays import matching_condition_names
from quire.functions.logic import is_true
from quire.functions.text import null_if_empty
from quire.operators.columns import empty_to_null, union_by_name
from quire.operators.joins import lookup, with_match_flag, join_on_keys, semi_join
from quire.plans.lists import cannot_be_opened, should_digitise
from quire.plans.titles import CONCAT_SEPARATOR, TITLE_KEY_COLUMNS, aggregate_title_rows
from quire.presets import COPY_REASONS, TITLE_REASONS
from quire.rules import RuleSet, has_collection_rules, passes_rules
from quire.schemas import COPY_KEY, LIST_KEY
from quire.sources.scratch import stage


def _ordered_reasons(rules: RuleSet) -> list[str]:
    """Return the standard exclusion reasons in order, followed by any others the rules define."""
    rule_reasons = [
        rule.reason for collection_rules in rules.values() for rule in collection_rules
    ]
    return list(dict.fromkeys([*COPY_REASONS, *TITLE_REASONS, *rule_reasons]))


def _failed_rule_reasons(rules: RuleSet) -> Column:
    """Return a candidate's exclusion reasons in order. A missing title suppresses title reasons."""
    has_title = passes_rules(rules, "no_title")
    failed = {
        reason: ~passes_rules(rules, reason) for reason in _ordered_reasons(rules)
    }
    return matching_condition_names(
        failed | {reason: has_title & failed[reason] for reason in TITLE_REASONS}
    )


def with_first_exclusion_reason(candidates: DataFrame, rules: RuleSet) -> DataFrame:
    """Label each copy with its first exclusion ``reason``, or ``kept`` if there is none."""
    reason = F.coalesce(F.get(_failed_rule_reasons(rules), 0), F.lit("kept"))
    return candidates.filter(has_collection_rules(rules)).select(
        "record_line", "collection", *COPY_KEY, "signatur_a", reason.alias("reason")
    )


def find_newly_excluded_rows(
    project_list: DataFrame, candidates: DataFrame, rules: RuleSet
) -> DataFrame:
    """Find list rows flagged for digitisation that a merge would exclude, with the ``reason``.

    If the rules exclude all copies of a row, the first copy's reason is reported.
    """
    copies = candidates.filter(has_collection_rules(rules)).select(
        *LIST_KEY,
        F.struct("record_line", "einrichtung", "exemplar").alias("place"),
        F.get(_failed_rule_reasons(rules), 0).alias("failed"),
    )
    status_by_key = stage(
        empty_to_null(copies, ["akz"])
        .groupBy(*LIST_KEY)
        .agg(
            F.expr("bool_or(failed IS NULL) AS kept"),
            F.min_by("failed", "place").alias("first"),
        )
    )
    output_columns = ["row_no", *LIST_KEY, "signatur"]
    books = empty_to_null(
        project_list.filter("digi").select(
            *output_columns, "whitelist", "opening_angle"
        )
    )
    excluded = lookup(books, status_by_key, LIST_KEY).filter(
        ~should_digitise(is_true("kept"))
    )
    reason = (
        F.when(cannot_be_opened(), "opening_angle")
        .when(~is_true(has_collection_rules(rules)), "no_rules")
        .when(~F.col("has_copies"), "idn_not_found")
        .otherwise(F.coalesce("first", F.lit("akz_not_found")))
    )
    flagged = with_match_flag(excluded, status_by_key, TITLE_KEY_COLUMNS, "has_copies")
    return flagged.select(*output_columns, reason.alias("reason"))


def build_exclusion_funnel(candidates: DataFrame, rules: RuleSet) -> DataFrame:
    """Count all, first and sole failures, plus remaining copies, per collection and reason.

    Copies are pre-aggregated by their set of failed rules before reasons are exploded into rows.
    """
    failed, reason = F.col("failed"), F.col("reason")

    def count_copies_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    steps = (
        candidates.filter(has_collection_rules(rules))
        .groupBy("collection", _failed_rule_reasons(rules).alias("failed"))
        .count()
        .select(
            "*", F.posexplode(F.lit(_ordered_reasons(rules))).alias("index", "reason")
        )
        .groupBy("collection", (F.col("index") + 1).alias("step"), "reason")
        .agg(
            count_copies_if(F.array_contains(failed, reason)).alias("failing"),
            count_copies_if(F.get(failed, 0) == reason).alias("removed"),
            count_copies_if(failed == F.array(reason)).alias("only_reason"),
            F.sum("count").alias("total"),
        )
    )
    cumulative_removed = F.sum("removed").over(
        Window.partitionBy("collection").orderBy("step")
    )
    return steps.withColumn("remaining", F.col("total") - cumulative_removed).drop(
        "total"
    )


def compare_rules(
    candidates: DataFrame, current: RuleSet, proposed: RuleSet
) -> DataFrame:
    """Find the copies that would be ``added`` or ``removed`` by the proposed rules, in one pass."""
    rules_by_side = {"removed": current, "added": proposed}
    passing_sides = matching_condition_names(
        {
            side: has_collection_rules(r) & passes_rules(r)
            for side, r in rules_by_side.items()
        }
    )
    effect = F.when(F.min("side") == F.max("side"), F.min("side"))
    return (
        candidates.withColumn("side", F.explode(passing_sides))
        .groupBy("collection", *COPY_KEY)
        .agg(
            effect.alias("effect"),
            F.min(null_if_empty("signatur_a")).alias("signatur_a"),
        )
        .filter(F.isnotnull("effect"))
    )


def find_unmatched_titles(title_rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Find titles that appear in a collection's title export or copy export, but not both."""
    combined = title_rows.selectExpr(
        *TITLE_KEY_COLUMNS, "true AS is_title"
    ).unionByName(copies.selectExpr(*TITLE_KEY_COLUMNS, "false AS is_title"))
    title_count = F.count_if("is_title")
    copy_count = F.count_if(~F.col("is_title"))
    problem = F.when(copy_count == 0, "title_without_copy").when(
        title_count == 0, "copy_without_title"
    )
    return (
        combined.groupBy(*TITLE_KEY_COLUMNS)
        .agg(
            problem.alias("problem"),
            title_count.alias("title_count"),
            copy_count.alias("copy_count"),
        )
        .filter(F.isnotnull("problem"))
    )


def find_duplicate_titles(title_rows: DataFrame) -> DataFrame:
    """Return the rows of duplicate titles with their concatenated parallel-edition link.

    ``false_link`` flags a concatenation of only separators, which wrongly excludes the title.
    """
    title_links = title_rows.select(
        "row_no", *TITLE_KEY_COLUMNS, null_if_empty("f4243").alias("f4243")
    )
    duplicate_groups = (
        aggregate_title_rows(title_links, ("f4243",), ())
        .filter("row_count > 1")
        .selectExpr(
            *TITLE_KEY_COLUMNS,
            "row_no AS first_row",
            "row_count",
            "f4243 AS folded_f4243",
        )
    )
    return join_on_keys(title_links, duplicate_groups, TITLE_KEY_COLUMNS).selectExpr(
        "row_no",
        *TITLE_KEY_COLUMNS,
        "row_count",
        "row_no = first_row AS is_first",
        "f4243",
        "folded_f4243",
        f"octet_length(folded_f4243) = {len(CONCAT_SEPARATOR)} * (row_count - 1) AS false_link",
    )


def summarize_blocklist_impact(
    blocklist: DataFrame,
    records: DataFrame,
    extract: DataFrame,
    project_list: DataFrame,
) -> DataFrame:
    """Report whether each blocked ID is in the catalogue and count its extract and list rows."""
    blocked_ids = blocklist.select("idn")
    references = union_by_name(
        [
            records.selectExpr("idn", "true AS record"),
            extract.select("idn", "collection"),
            project_list.selectExpr(
                "idn", "coalesce(whitelist != '', false) AS whitelisted"
            ),
        ]
    )
    impact_by_id = (
        semi_join(references, blocked_ids, ["idn"])
        .groupBy("idn")
        .agg(
            F.bool_or("record").alias("in_catalogue"),
            F.count("collection").alias("extract_count"),
            F.count_distinct("collection").alias("collection_count"),
            F.count("whitelisted").alias("list_count"),
            F.count_if("whitelisted").alias("whitelisted_count"),
        )
    )
    return lookup(blocked_ids, impact_by_id, ["idn"]).fillna(0).fillna(False)
