"""Classify linked reproductions by whether they are digitisations of our own copies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.dump_format import SubfieldFilter
from quire.functions.logic import any_of, is_true
from quire.functions.records import (
    Tags,
    drop_blank_subfields,
    field_values,
    first_value,
    keep_fields,
    subfield_equals,
    subfield_exists,
    subfield_startswith,
    values,
    with_institutions,
)
from quire.functions.text import normalize_match_key, nfc, null_if_empty
from quire.operators.joins import lookup, with_match_flag, join_on_keys, semi_join
from quire.presets import HOLDING_MARKS, MUSEUM_LIBRARY, MUSEUM_LOCATION, PARENT_LIBRARY
from quire.reports.links import EDITION_TAGS, IS_ONLINE, REPRODUCTION, TARGET_SUBFIELD
from quire.sources.scratch import stage

# Minimum word-level Jaccard similarity for two titles to count as the same work.
TITLE_SIMILARITY_THRESHOLD = 0.5

_OWN_LIBRARIES = (PARENT_LIBRARY, MUSEUM_LIBRARY)
_IDENTIFIER_TAGS = ("209A", "209C")
_LINK_KEY = ("idn", "reproduction_idn")
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def _extract_linked_copies(
    records: DataFrame, link_tags: Tags, codes_by_tag: Mapping[str, str]
) -> DataFrame:
    """Return ownership flags and identifiers per copy, for records with a link in ``link_tags``.

    ``codes_by_tag`` maps each tag to the codes of the identifier subfields collected in ``marks``.
    """
    linked_records = records.filter(
        subfield_exists(link_tags, TARGET_SUBFIELD).on_record()
    )
    copy_fields = keep_fields(
        [*codes_by_tag, "247C"], with_institutions(F.col("fields"))
    )
    field = F.col("field")
    identifiers = [
        F.when(field["tag"] == tag, field_values(field, code))
        for tag, codes in codes_by_tag.items()
        for code in codes
    ]
    ownership_flags = {
        "has_library_field": field["tag"] == "247C",
        "names_library": subfield_exists("247C", "9").on_field(field),
        "names_us": subfield_equals("247C", "9", *_OWN_LIBRARIES).on_field(field),
        "stands_here": subfield_startswith("209A", "f", MUSEUM_LOCATION).on_field(
            field
        ),
    }
    return (
        linked_records.select("idn", drop_blank_subfields().alias("fields"))
        .select("idn", F.explode(copy_fields).alias("field"))
        .withColumn("institution", nfc(field["institution"]))
        .groupBy("idn", "institution", "field.occurrence")
        .agg(
            F.flatten(
                F.collect_list(F.flatten(F.array_compact(F.array(identifiers))))
            ).alias("marks"),
            *[
                F.bool_or(is_true(flag)).alias(name)
                for name, flag in ownership_flags.items()
            ],
        )
    )


def _likely_own_copies(records: DataFrame) -> DataFrame:
    """Return the copies inferred to be ours, with shelfmarks and accession numbers in ``marks``.

    Ownership comes from the copy's library field, falling back to the libraries on the record's
    other copies at the same institution. If none has a library, the copy is ours when any of these
    copies is shelved in one of our locations.
    """
    window_clause = "OVER (PARTITION BY idn, institution)"
    ownership_sql = f"""CASE WHEN names_library THEN names_us
        WHEN bool_or(names_library) {window_clause} THEN bool_or(names_us) {window_clause}
        ELSE bool_or(stands_here) {window_clause} END"""
    copies = _extract_linked_copies(
        records, REPRODUCTION, dict.fromkeys(_IDENTIFIER_TAGS, "a")
    )
    return copies.withColumn("ours", F.expr(ownership_sql)).filter("ours")


def _build_record_profiles(
    records: DataFrame, holding_filters: Sequence[SubfieldFilter]
) -> DataFrame:
    """Extract each record's online status, ownership, title, identifiers and reproduction links."""
    in_museum = any_of(
        holding_filter.as_field_test().on_record() for holding_filter in holding_filters
    )
    profiles = records.select(
        "idn",
        IS_ONLINE.on_record().alias("is_online"),
        in_museum.alias("in_museum"),
        first_value("021A", "a").alias("title"),
        values("247C", "9").alias("libraries"),
        values(_IDENTIFIER_TAGS, "a").alias("copy_marks"),
        F.array_distinct(values(REPRODUCTION, TARGET_SUBFIELD)).alias("reproductions"),
    )
    is_owned = F.col("in_museum") | F.array_contains("libraries", PARENT_LIBRARY)
    held_by = F.when(is_owned, "us").when(F.size("libraries") > 0, "others")
    return profiles.withColumn("held_by", held_by).drop("libraries")


def _explode_identifiers(
    df: DataFrame, identifiers: Column | str, *keep_columns: str
) -> DataFrame:
    """Explode shelfmarks or accession numbers into one row per non-null normalized identifier."""
    exploded = df.select(*keep_columns, F.explode(identifiers).alias("mark"))
    return exploded.withColumn("mark", normalize_match_key(F.col("mark"))).filter(
        F.isnotnull("mark")
    )


def _title_jaccard_similarity(*title_columns: str) -> Column:
    """Return the word-level Jaccard similarity of two titles, or null if neither has any words."""
    words = [
        F.regexp_extract_all(F.lower(nfc(F.col(c))), F.lit(_WORD_PATTERN), 0)
        for c in title_columns
    ]
    intersection = F.array_intersect(*words)
    union = F.array_union(*words)
    return F.try_divide(F.array_size(intersection), F.array_size(union))


def _collect_match_evidence(
    records: DataFrame, sources: DataFrame, holding_filters: Sequence[SubfieldFilter]
) -> DataFrame:
    profiles = stage(_build_record_profiles(records, holding_filters))
    links = profiles.withColumn("reproduction_idn", F.explode("reproductions"))
    targets = profiles.withColumnRenamed("idn", "reproduction_idn")
    is_own_library = null_if_empty(F.trim("bibliothek")).isin(*_OWN_LIBRARIES)
    notes = sources.withColumnRenamed("idn", "reproduction_idn").withColumn(
        "from_us", is_own_library
    )
    source_flags = notes.groupBy("reproduction_idn").agg(
        F.bool_and(is_true(~F.col("from_us"))).alias("sources_are_foreign")
    )
    pairs = lookup(
        links.selectExpr(
            *_LINK_KEY, "in_museum AS title_is_ours", "title AS own_title"
        ),
        targets.select("reproduction_idn", "is_online", "held_by", "title"),
        ["reproduction_idn"],
    )
    scored_pairs = pairs.withColumn(
        "title_similarity", _title_jaccard_similarity("own_title", "title")
    )
    evidence = lookup(
        scored_pairs.drop("own_title", "title"), source_flags, ["reproduction_idn"]
    )

    own_identifiers = _explode_identifiers(_likely_own_copies(records), "marks", "idn")
    link_identifiers = stage(
        join_on_keys(links.select(*_LINK_KEY), own_identifiers, ["idn"])
    )
    note_shelfmarks = F.array("signatur")
    identifiers_by_flag = {
        "names_our_copy": _explode_identifiers(
            targets.filter("is_online"), "copy_marks", "reproduction_idn"
        ),
        "made_from_our_copy": _explode_identifiers(
            notes.filter("from_us"), note_shelfmarks, "reproduction_idn"
        ),
        "source_may_be_ours": _explode_identifiers(
            notes.filter("from_us IS NULL"), note_shelfmarks, "reproduction_idn"
        ),
    }
    for flag, identifiers in identifiers_by_flag.items():
        matches = semi_join(link_identifiers, identifiers, ["reproduction_idn", "mark"])
        evidence = with_match_flag(evidence, matches, _LINK_KEY, flag)
    return evidence


def classify_reproductions(
    records: DataFrame,
    sources: DataFrame,
    blocklist: DataFrame,
    holding_filters: Sequence[SubfieldFilter] = HOLDING_MARKS,
) -> DataFrame:
    """Return the evidence, ``verdict`` and ``reason`` for each title and linked reproduction.

    ``sources`` holds notes on the library and shelfmark that a reproduction was made from. The
    verdict is ``block`` for an online reproduction whose source note or record references one of
    our copies, or that we hold under a similar title. It is ``keep`` if the title is not ours, or
    the reproduction is not online or belongs to another library. Everything else is ``check``,
    because blocking a title by mistake means that the book is never scanned.
    """
    is_owned = F.col("held_by") == "us"
    has_similar_title = F.col("title_similarity") >= TITLE_SIMILARITY_THRESHOLD
    verdict_rules = [
        (~F.col("title_is_ours"), "keep", "title_not_ours"),
        (F.expr("idn = reproduction_idn"), "check", "self_link"),
        (~F.col("is_online"), "keep", "not_online"),
        (F.col("sources_are_foreign"), "keep", "made_from_other_copy"),
        (F.isnull("is_online"), "check", "no_record"),
        (F.col("made_from_our_copy"), "block", "made_from_our_copy"),
        (F.col("source_may_be_ours"), "check", "source_may_be_ours"),
        (~is_owned, "keep", "held_by_others"),
        (F.col("names_our_copy"), "block", "names_our_copy"),
        (is_owned & has_similar_title, "block", "our_edition_of_same_work"),
        (is_owned, "check", "our_edition_under_other_title"),
        (F.lit(True), "check", "source_unknown"),
    ]
    first_match = F.coalesce(
        *[F.when(condition, F.lit(outcome)) for condition, *outcome in verdict_rules]
    )
    evidence = _collect_match_evidence(records, sources, holding_filters)
    classified = evidence.withColumns(
        {"verdict": first_match[0], "reason": first_match[1]}
    )
    return with_match_flag(classified, blocklist, ["idn"], "already_blocked")


def classify_by_source_notes(
    records: DataFrame, sources: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Classify each pair of title and linked edition or reproduction using only the source notes.

    The criteria are strict enough to act on without manual review. A copy counts as ours unless it
    has a library field that lists none of our libraries. A note matches if it references one of our
    libraries and a current or former shelfmark of such a copy; ``note_no`` is the lowest matching
    note number. The ``verdict`` is the first that applies of ``no_record``, ``not_online``,
    ``own_copy`` (a note matches), ``no_note``, ``other_library`` (all notes reference other
    libraries) and ``unclear``. ``to_block`` flags ``own_copy`` rows whose title is not yet
    ``blocked``.
    """
    targets = F.explode(F.array_distinct(values(EDITION_TAGS, TARGET_SUBFIELD))).alias(
        "target_idn"
    )
    links = stage(records.select("idn", targets))
    link_key = ["idn", "target_idn"]
    online_flags = records.select(
        F.col("idn").alias("target_idn"), IS_ONLINE.on_record().alias("online")
    )
    is_own_library = null_if_empty("bibliothek").isin(*_OWN_LIBRARIES)
    notes = sources.withColumnRenamed("idn", "target_idn").withColumn(
        "from_us", is_own_library
    )
    source_flags = notes.groupBy("target_idn").agg(
        F.expr("bool_and(from_us IS FALSE) AS elsewhere")
    )

    copies = _extract_linked_copies(records, EDITION_TAGS, {"209A": "ag"})
    own_shelfmarks = _explode_identifiers(
        copies.filter("names_us OR NOT has_library_field"), "marks", "idn"
    ).distinct()
    note_shelfmarks = _explode_identifiers(
        notes.filter("from_us"), F.array("signatur"), "target_idn", "note_no"
    )
    min_note_no = F.min("note_no").alias("note_no")
    first_notes = note_shelfmarks.groupBy("target_idn", "mark").agg(min_note_no)
    matches = join_on_keys(
        join_on_keys(links, own_shelfmarks, ["idn"]),
        first_notes,
        ["target_idn", "mark"],
    )

    evidence = lookup(links, matches.groupBy(*link_key).agg(min_note_no), link_key)
    evidence = lookup(
        lookup(evidence, online_flags, ["target_idn"]), source_flags, ["target_idn"]
    )
    verdict = (
        F.when(F.isnull("online"), "no_record")
        .when(~F.col("online"), "not_online")
        .when(F.isnotnull("note_no"), "own_copy")
        .when(F.isnull("elsewhere"), "no_note")
        .when(F.col("elsewhere"), "other_library")
        .otherwise("unclear")
    )
    classified = with_match_flag(evidence, blocklist, ["idn"], "blocked").withColumn(
        "verdict", verdict
    )
    to_block = "verdict = 'own_copy' AND NOT blocked AS to_block"
    return classified.selectExpr(*link_key, "verdict", "note_no", "blocked", to_block)
