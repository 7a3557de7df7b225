"""Collocation mining: frequent phrases whose parts co-occur far more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.frequent_phrases import PhraseCounts, PhraseMiner
from quire.operators.joins import lookup, join_on_keys
from quire.operators.ordering import with_position

_PHRASE_KEY = ["lang", "phrase"]


def _drop_subsumed_phrases(phrases: DataFrame, subsumption_percent: int) -> DataFrame:
    """Return the multi-word phrases that are not subsumed by a longer phrase.

    A subphrase is at least as frequent as any phrase containing it, so it is enough to check
    phrases that are one word longer.
    """
    candidates = phrases.filter(F.col("phrase").contains(" "))
    trimmed = [
        F.regexp_replace("phrase", pattern, "")
        for pattern in (r"\A[^ ]+ ", r" [^ ]++\z")
    ]
    subphrases = candidates.select(
        "lang", F.explode(F.array(trimmed)).alias("phrase"), "count"
    )
    longer_counts = subphrases.groupBy(*_PHRASE_KEY).agg(F.max("count").alias("longer"))
    not_subsumed = f"longer IS NULL OR 100 * longer < {subsumption_percent} * count"
    return (
        lookup(candidates, longer_counts, _PHRASE_KEY)
        .filter(not_subsumed)
        .drop("longer")
    )


def score_phrases(counts: PhraseCounts, subsumption_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split into a left and a right part.

    The ``score`` is exactly ``floor(1000 * a * n / (l * r))``, where ``a``, ``l`` and ``r`` are the
    counts of the phrase and its parts, and ``n`` is the language's total word count. Ties go to the
    first split. A phrase is dropped if a longer phrase containing it accounts for at least
    ``subsumption_percent`` percent of its occurrences.
    """
    splits = (
        _drop_subsumed_phrases(counts.phrases, subsumption_percent)
        .selectExpr(*_PHRASE_KEY, "count AS a", "size(split(phrase, ' ')) AS size")
        .withColumn("cut", F.expr("explode(sequence(1, size - 1))"))
        .withColumn("l_part", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("r_part", F.expr("substring_index(phrase, ' ', cut - size)"))
    )
    for side in "lr":
        part_counts = counts.phrases.selectExpr(
            "lang", f"phrase AS {side}_part", f"count AS {side}"
        )
        splits = join_on_keys(splits, part_counts, ["lang", f"{side}_part"])
    splits = join_on_keys(
        splits, counts.totals.selectExpr("lang", "words AS n"), ["lang"]
    )
    score = F.expr("(a::decimal(19) * n * 1000) DIV (l::decimal(19) * r)").alias(
        "score"
    )
    min_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    scored = splits.groupBy(*_PHRASE_KEY, "a", "n").agg(min_split)
    return scored.select(
        *_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score", "weakest.cut"
    )


def mine_collocations(
    documents: DataFrame,
    miner: PhraseMiner = PhraseMiner(),
    subsumption_percent: int = 100,
) -> DataFrame:
    """Return the collocations from ``score_phrases`` with a 1-based ``rank`` within each ``lang``.

    Phrases are ranked by descending score, then descending frequency, then UTF-8 byte order. A null
    ``lang`` becomes ``und``, and null or blank ``text`` contributes nothing. Duplicate rows are all
    counted, and long texts are not truncated. Other columns are ignored. The result is empty if the
    input is empty or has no frequent phrases.
    """
    scored = score_phrases(miner.count(documents), subsumption_percent)
    ranked = with_position(
        scored, [-F.col("score"), -F.col("a"), "phrase"], by=["lang"]
    )
    return ranked.select("lang", F.col("position").alias("rank"), *scored.columns[1:])
