"""Rules that decide which copies are digitised. A rule set maps each collection to its rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.logic import ValuePredicate, all_of


@dataclass(frozen=True)
class Rule:
    """A predicate on a single column; ``reason`` identifies the rule in audits."""

    reason: str
    column: str
    test: ValuePredicate
    null_passes: bool = True

    def holds(self) -> Column:
        """Return whether the row passes this rule; the result is never null."""
        return F.coalesce(self.test(F.col(self.column)), F.lit(self.null_passes))


RuleSet = Mapping[str, Sequence[Rule]]


def has_collection_rules(rules: RuleSet) -> Column:
    """Return whether the rule set has an entry for the row's collection."""
    return F.col("collection").isin(list(rules))


def passes_rules(rules: RuleSet, reason: str | None = None) -> Column:
    """Return whether a row passes its collection's rules, optionally only those with ``reason``.

    Assumes that ``rules`` has an entry for the row's collection. The result is a single conjunction
    with shared rules deduplicated across collections, so Spark can push each predicate down to the
    source table of its column.
    """
    collections_by_rule: dict[Rule, set[str]] = defaultdict(set)
    for collection, collection_rules in rules.items():
        for rule in collection_rules:
            if reason in (None, rule.reason):
                collections_by_rule[rule].add(collection)

    def build_predicate(rule: Rule, collections: set[str]) -> Column:
        if len(collections) == len(rules):
            return rule.holds()
        return ~F.col("collection").isin(sorted(collections)) | rule.holds()

    return all_of(
        build_predicate(rule, collections)
        for rule, collections in collections_by_rule.items()
    )
