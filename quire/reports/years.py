"""Report on copies that a year cut-off includes or excludes based on an uncertain year."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.logic import is_true
from quire.functions.numbers import normalize_year
from quire.operators.columns import empty_to_null
from quire.rules import RuleSet, has_collection_rules, passes_rules
from quire.schemas import COPY_KEY


def find_uncertain_years(
    candidates: DataFrame, rules: RuleSet, cut_offs: Mapping[str, int]
) -> DataFrame:
    """Return copies whose inclusion in the extract depends on an uncertain year, for review.

    Only copies that pass all other rules of a collection with a cut-off are considered. ``doubt``
    tells cataloguers what to check: ``missing`` (the copy is included), ``unreadable`` (it is
    excluded), or ``straddles`` if unknown digits allow years on both sides of the cut-off, up to
    ``latest_year``.
    """
    non_year_rules = {
        key: [rule for rule in rules[key] if rule.column != "jahr"] for key in cut_offs
    }
    cut_off_map = F.create_map(
        *[F.lit(item) for pair in cut_offs.items() for item in pair]
    )
    cut_off = F.try_element_at(cut_off_map, "collection")
    in_extract = is_true(F.col("jahr") <= cut_off)
    latest_year = normalize_year("jahr_text", lenient=True, unknown_digit="9")
    reason = (
        F.when(F.isnull("jahr_text"), "missing")
        .when(F.isnull("jahr"), "unreadable")
        .when(in_extract & (latest_year > cut_off), "straddles")
    )
    output_columns = [
        "record_line",
        "collection",
        *COPY_KEY,
        "akz",
        "signatur_a",
        "titel",
        "jahr_text",
    ]
    uncertain_copies = candidates.filter(
        has_collection_rules(non_year_rules)
        & passes_rules(non_year_rules)
        & reason.isNotNull()
    )
    return empty_to_null(uncertain_copies).select(
        *output_columns,
        "jahr",
        F.when(F.isnotnull("jahr_text") & F.isnotnull("jahr"), latest_year).alias(
            "latest_year"
        ),
        reason.alias("doubt"),
        in_extract.alias("in_extract"),
    )
