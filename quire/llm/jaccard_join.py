"""An exact Jaccard self-join of shingle sets, using the adaptive prefixes from ``shingle_sets``.

Candidate pairs come from the posting lists of prefix tokens. A pair is verified only if its number
of shared prefix tokens reaches the lower of its two prefix levels. Identical sets are deduplicated
before the join.

Finding connected components does not require all pairs. While the posting lists are large, each is
probed by a single set, which merges a large group of near-duplicates at linear cost. The final pass
only pairs sets from different components, but does so exhaustively, so no link between components
is missed. Long posting lists are partitioned into tiles.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.shingle_sets import ShingleConfig, estimate_candidate_cost
from quire.llm.tasks import Columns, map_partitions
from quire.llm.union_find import STAR_SCHEMA, build_stars, union_find
from quire.operators.columns import with_columns_no_pushdown
from quire.operators.joins import lookup, join_on_keys
from quire.sources.scratch import delete_staged, stage

# Maximum number of sets on either side of a tile.
_TILE_SIDE = 512
# Set sizes within a band differ by less than one part in this many.
_BANDS_PER_LOG_UNIT = 256
# Posting lists count as large while their unresolved pairs outnumber their entries by this factor.
_LARGE_LIST_THRESHOLD = 8


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Return the sets that may have a match, each with the ``first`` item of an identical set."""
    hashed = sets.filter("digest IS NOT NULL").select(
        "doc_id", "item", "size", "digest"
    )
    representatives = hashed.groupBy("digest").agg(F.min("item").alias("first"))
    unhashed = sets.filter("digest IS NULL AND shared > 0")
    singletons = unhashed.selectExpr("doc_id", "item", "size", "item AS first")
    return stage(
        lookup(hashed, representatives, ["digest"])
        .drop("digest")
        .unionByName(singletons)
    )


def _entries(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Explode distinct sets by prefix ``token``, counting the tokens ``remaining`` from it on."""
    prefixes = sets.filter("shared > 0").select(
        "item", "size", "level", "shared", "prefix"
    )
    distinct = prefixes.join(members.filter("item = first"), "item", "left_semi")
    exploded = distinct.select("*", F.posexplode("prefix").alias("place", "token"))
    return exploded.selectExpr(
        "token", "item", "size", "level", "shared - place AS remaining", "item AS root"
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _min_prefix_level(size: Column, threshold: Fraction) -> Column:
    """Return the lowest level that puts an entry in its set's prefix, given the other set's size."""
    divisor = threshold.numerator + threshold.denominator
    dividend = threshold.numerator * (F.col("size") + size) + divisor - 1
    min_overlap = F.call_function("div", dividend, F.lit(divisor))
    return F.greatest(min_overlap - F.col("remaining") + 1, F.lit(1))


def _with_revised_levels(entries: DataFrame) -> DataFrame:
    """Lower a set's prefix level where posting list statistics show that it reduces cost.

    An entry only matches the bulk of its posting list at ``from_level`` or above. For a set just
    below the threshold with a large group, that group's tokens occur only in the prefix extension.
    """
    item_window = Window.partitionBy("item")
    size = F.col("size")
    preceding = item_window.orderBy("from_level").rangeBetween(
        Window.unboundedPreceding, -1
    )
    match_count = F.sum(F.expr("if(outsider, members, outsiders)"))

    def build_option(level: Column, matches: Column) -> Column:
        return F.struct(
            estimate_candidate_cost(matches, level, size).alias("cost"),
            level.alias("level"),
        )

    lower_level = F.expr("least(from_level - 1, level)")
    shortened = F.when(
        lower_level > 0,
        build_option(lower_level, F.coalesce(match_count.over(preceding), F.lit(0))),
    )
    unchanged = build_option(F.col("level"), match_count.over(item_window))
    options = entries.withColumn("option", F.least(shortened, unchanged))
    return options.withColumn("level", F.min("option").over(item_window)["level"])


def _filter_unresolved_entries(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep entries that may still match another component, adding their list size as ``members``.

    ``outsider`` flags entries outside the largest component in their posting list. Every unresolved
    pair includes at least one.
    """
    component_stats = entries.groupBy("token", "root").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.sum("size").alias("sizes"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "root"))["root"].alias("main"),
        F.min("smallest").alias("smallest"),
        F.round(F.sum("sizes") / F.sum("members")).cast("long").alias("usual"),
    )
    enriched = join_on_keys(entries, token_stats.filter("outsiders > 0"), ["token"])
    enriched = enriched.withColumn("outsider", F.expr("root != main"))
    enriched = enriched.withColumn(
        "from_level", _min_prefix_level(F.col("usual"), threshold)
    )
    in_prefix = _min_prefix_level(F.col("smallest"), threshold) <= F.col("level")
    revised = _with_revised_levels(enriched.filter(in_prefix)).filter(in_prefix)
    return revised.select(*entries.columns, "members", "outsider")


def _mark_all_probes(entries: DataFrame) -> DataFrame:
    return entries.withColumn("probing", F.col("outsider"))


def _mark_one_probe_per_list(entries: DataFrame, iteration: int) -> DataFrame:
    """Mark one ``outsider`` per list as the probe: first the most typical set, then one by hash."""
    rarity = F.lit(0) if iteration else F.expr("1 - remaining / size")
    probe_item = F.min(F.struct(rarity, F.xxhash64("item", F.lit(iteration)), "item"))[
        "item"
    ]
    probes = entries.filter("outsider").groupBy("token").agg(probe_item.alias("leader"))
    return join_on_keys(entries, probes, ["token"]).withColumn(
        "probing", F.expr("item = leader")
    )


def _join_prefix_entries(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each ``probing`` entry ``a`` to the entries ``b`` in its list that are not too large.

    Each posting list is split into bands by set size. A probe is replicated only to the bands it
    can match, and both sides of each band are hash-partitioned into tiles.
    """
    band_keys = ["token", "band"]
    band = F.floor(_BANDS_PER_LOG_UNIT * F.log("size"))
    entry = F.struct("item", "size", "level", "remaining", "root", "probing").alias(
        "entry"
    )
    banded = entries.select("token", band.alias("band"), entry)
    band_stats = banded.groupBy(*band_keys).agg(
        F.count("*").alias("b"), F.min("entry.size").alias("least")
    )
    probe_bands = join_on_keys(entries.filter("probing"), band_stats, ["token"])
    eligible_probes = probe_bands.filter(
        _min_prefix_level(F.col("least"), threshold) <= F.col("level")
    )
    band_counts = eligible_probes.groupBy(*band_keys, "b").agg(F.count("*").alias("a"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_parts = {
            name: F.ceil(F.col(name) / _TILE_SIDE) for name in (side, other_side)
        }
        return join_on_keys(df, band_counts, band_keys).select(
            *band_keys,
            F.pmod(F.xxhash64("entry.item"), num_parts[side]).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), num_parts[other_side] - 1)).alias(
                f"{other_side}_part"
            ),
            F.col("entry").alias(side),
        )

    probes = assign_tiles(eligible_probes.select(*band_keys, entry), "a", "b")
    return probes.join(assign_tiles(banded, "b", "a"), [*band_keys, "a_part", "b_part"])


def _find_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Find cross-component pairs with enough shared prefix tokens and at least one ``probing`` side.

    A pair's set sizes determine the overlap it requires, which shortens both prefixes.
    """
    level = F.least("a.level", "b.level")
    max_overlap = F.least("a.remaining", "b.remaining") + level - 1
    return (
        _join_prefix_entries(entries, threshold)
        .filter("a.root != b.root AND (a.item < b.item OR NOT b.probing)")
        .filter(_meets_threshold(max_overlap, F.expr("a.size + b.size"), threshold))
        .filter(
            _meets_threshold(
                F.least("a.size", "b.size"), F.expr("a.size + b.size"), threshold
            )
        )
        .groupBy(
            F.least("a.item", "b.item").alias("one"),
            F.greatest("a.item", "b.item").alias("other"),
            level.alias("level"),
        )
        .count()
        .filter("count >= level")
        .select("one", "other")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``intersection`` and ``union`` sizes."""
    for side in ("one", "other"):
        set_struct = F.struct("size", "tokens").alias(f"{side}_set")
        side_sets = sets.filter("shared > 0").select(
            F.col("item").alias(side), set_struct
        )
        pairs = join_on_keys(pairs, side_sets, [side])
    overlap = F.size(F.array_intersect("one_set.tokens", "other_set.tokens")).cast(
        "long"
    )
    size_sum = F.expr("one_set.size + other_set.size")
    with_overlap = with_columns_no_pushdown(pairs, intersection=overlap)
    similar = with_overlap.filter(
        _meets_threshold(F.col("intersection"), size_sum, threshold)
    )
    union = (size_sum - F.col("intersection")).alias("union")
    return similar.select("one", "other", "intersection", union)


def _links_to_star_edges(links: pa.RecordBatch) -> Columns:
    return build_stars(links["one"].to_numpy(), links["other"].to_numpy())


def _find_components(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the component ``root`` of each ``node``, an item that is similar to another."""
    roots = sets.sparkSession.range(0).selectExpr("id AS node", "id AS root")
    entries = _entries(sets, members)
    prev_pairs = None
    for iteration in count():
        unresolved = stage(_filter_unresolved_entries(entries, threshold))
        num_entries, num_pairs = unresolved.selectExpr(
            "count(*)", "sum(if(outsider, members, 0))"
        ).first()
        if not num_pairs:
            return roots
        use_single_probe = num_pairs > _LARGE_LIST_THRESHOLD * num_entries and (
            prev_pairs is None or 4 * num_pairs < 3 * prev_pairs
        )
        marked = (
            _mark_one_probe_per_list(unresolved, iteration)
            if use_single_probe
            else _mark_all_probes(unresolved)
        )
        links = _verified(
            stage(_find_candidate_pairs(marked, threshold)), sets, threshold
        )
        star_edges = stage(
            map_partitions(
                links, lambda batches: map(_links_to_star_edges, batches), STAR_SCHEMA
            )
        )
        roots = stage(union_find(star_edges.unionByName(roots.toDF("node", "parent"))))
        if not use_single_probe:
            delete_staged(unresolved)
            return roots
        relabelled = lookup(
            unresolved.drop("root"), roots.toDF("item", "root"), ["item"]
        )
        entries = relabelled.withColumn("root", F.nvl("root", "item")).select(
            *entries.columns
        )
        prev_pairs = num_pairs


def similar_groups(
    documents: DataFrame, shingling: ShingleConfig = ShingleConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's set is its distinct shingles,
    or its whole word sequence if that is shorter than one shingle; very long texts are not
    truncated. Shingles are identified by 64-bit hashes. Two sets are linked if their Jaccard
    similarity is at or above the threshold. ``component_id`` is the smallest ``doc_id`` in the
    connected component, or null if none of its rows has an id.

    A null or blank text has an empty set and no links. Duplicate rows are preserved, rows that
    share an id are treated as separate documents, and other columns are ignored. Empty input
    returns no rows.
    """
    sets = shingling.sets(documents)
    members = _with_representatives(sets)
    roots = _find_components(sets, members, shingling.threshold).toDF("first", "root")
    components = lookup(members, roots, ["first"]).withColumn(
        "root", F.nvl("root", "first")
    )
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    linkable = lookup(components, component_ids, ["root"]).select(
        "doc_id", "size", "component_id"
    )
    isolated = sets.filter("shared = 0").selectExpr(
        "doc_id", "size", "doc_id AS component_id"
    )
    return linkable.unionByName(isolated).withColumnRenamed("size", "n_shingles")


def _find_all_links(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    entries = stage(_filter_unresolved_entries(_entries(sets, members), threshold))
    return _verified(
        stage(_find_candidate_pairs(_mark_all_probes(entries), threshold)),
        sets,
        threshold,
    )


def find_similar_pairs(
    documents: DataFrame, shingling: ShingleConfig = ShingleConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all ``similar_groups`` links between distinct sets, and a document-to-set mapping.

    Each link has the set ids ``one`` and ``other`` and their ``intersection`` and ``union`` sizes;
    a group of near-duplicates produces a quadratic number of links. The mapping has ``doc_id`` and
    ``set`` columns, and includes every document that has an exact duplicate or a link.
    """
    sets = shingling.sets(documents)
    members = _with_representatives(sets)
    links = _find_all_links(sets, members, shingling.threshold)
    return links, members.selectExpr("doc_id", "first AS set")


def count_links(
    documents: DataFrame, shingling: ShingleConfig = ShingleConfig()
) -> DataFrame:
    """Return each input row's ``doc_id`` and the number of other rows it links to, as ``n_links``.

    ``n_copies`` is how many of those have an identical set. Exact duplicates are counted without
    being paired, so their cost is linear; distinct sets cost the same as in ``find_similar_pairs``.
    Nulls, duplicate rows, long texts, other columns and empty input are handled as in
    ``similar_groups``.
    """
    sets = shingling.sets(documents)
    members = _with_representatives(sets)
    row_counts = stage(members.groupBy("first").agg(F.count("*").alias("rows")))
    links = _find_all_links(sets, members, shingling.threshold)
    symmetric_links = links.selectExpr(
        "stack(2, one, other, other, one) AS (own, first)"
    )
    neighbor_counts = (
        join_on_keys(symmetric_links, row_counts, ["first"])
        .groupBy("own")
        .agg(F.sum("rows").alias("near"))
    )
    counts = lookup(
        row_counts, neighbor_counts.withColumnRenamed("own", "first"), ["first"]
    )
    linkable = lookup(members, counts, ["first"]).selectExpr(
        "doc_id", "rows - 1 + nvl(near, 0) AS n_links", "rows - 1 AS n_copies"
    )
    isolated = sets.filter("shared = 0").selectExpr(
        "doc_id", "0L AS n_links", "0L AS n_copies"
    )
    return linkable.unionByName(isolated)
