"""Propose catalogue matches for list rows left unmatched by a missing or mistyped join key.

All candidates come from equi-joins on derived blocking keys, which avoids pairwise comparison of
the rows that share a title or shelfmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import normalize_match_key
from quire.operators.columns import empty_to_null
from quire.operators.joins import join_on_keys, anti_join
from quire.schemas import LIST_KEY
from quire.sources.scratch import stage

# Ordered from highest to lowest match confidence.
MATCH_REASONS = ("akz", "typo", "shelfmark")


def _exact_match_keys(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Unpivot accession number and shelfmark into one row per non-null normalized match key."""
    stack_args = [
        F.lit(MATCH_REASONS.index("akz")),
        "akz",
        F.lit(MATCH_REASONS.index("shelfmark")),
        "shelfmark",
    ]
    return (
        df.select("*", F.stack(F.lit(2), *stack_args).alias("rank", "text"))
        .select(
            "collection",
            "rank",
            normalize_match_key(F.col("text")).alias("key"),
            *keep_columns,
        )
        .filter(F.isnotnull("key"))
    )


def _fuzzy_match_keys(df: DataFrame) -> DataFrame:
    """Explode each distinct key into hashes of its accession number and one-character deletions.

    Two strings at edit distance 1 always share at least one of these variants.
    """
    akz = F.col("akz")

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64(F.overlay(akz, F.lit(""), position, 1))

    positions = F.sequence(F.lit(1), F.length(akz) + 1)
    variants = F.array_distinct(F.transform(positions, hash_deletion_variant))
    keys = df.select(*LIST_KEY).filter("idn IS NOT NULL AND trim(akz) != ''").distinct()
    return keys.withColumn("variant", F.explode(variants))


def propose_matches(project_list: DataFrame, extract: DataFrame) -> DataFrame:
    """Return one row per candidate pair of an unmatched list row and an unmatched extract key.

    ``reason`` is ``akz`` for the same accession number ignoring case and spaces, ``typo`` for the
    same title with an accession number at edit distance 1, or ``shelfmark`` for a shelfmark match.
    """
    list_rows = empty_to_null(
        project_list.selectExpr("row_no", *LIST_KEY, "signatur AS shelfmark")
    )
    copies = empty_to_null(extract.selectExpr(*LIST_KEY, "signatur_a AS shelfmark"))
    unmatched_list_rows = stage(anti_join(list_rows, copies, LIST_KEY))
    unmatched_copies = stage(anti_join(copies, list_rows, LIST_KEY))

    exact_matches = join_on_keys(
        _exact_match_keys(unmatched_list_rows, "row_no"),
        _exact_match_keys(unmatched_copies, "idn", "akz").distinct(),
        ["collection", "rank", "key"],
    )
    corrections = (
        join_on_keys(
            _fuzzy_match_keys(unmatched_list_rows).withColumnRenamed("akz", "typed"),
            _fuzzy_match_keys(unmatched_copies),
            ["collection", "idn", "variant"],
        )
        .filter(F.levenshtein("typed", "akz", 1) == 1)
        .select(
            "collection",
            "idn",
            "typed",
            "akz",
            F.lit(MATCH_REASONS.index("typo")).alias("rank"),
        )
    )
    uncorrected_rows = unmatched_list_rows.withColumnRenamed("akz", "typed")
    fuzzy_matches = join_on_keys(
        uncorrected_rows, corrections, ["collection", "idn", "typed"]
    )

    candidate_key = ["row_no", "idn", "akz", "collection"]
    return (
        exact_matches.select(*candidate_key, "rank")
        .unionByName(fuzzy_matches.select(*candidate_key, "rank"))
        .groupBy(*candidate_key)
        .agg(F.get(F.lit(list(MATCH_REASONS)), F.min("rank")).alias("reason"))
    )
