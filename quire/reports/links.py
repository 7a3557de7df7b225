"""Reports on links between titles: editions, reproductions and parent volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.arrays import matching_condition_names
from quire.functions.records import (
    Tags,
    first_value,
    subfield_equals,
    subfield_exists,
    subfield_startswith,
    values,
)
from quire.functions.text import nfc
from quire.operators.columns import with_columns_no_pushdown
from quire.operators.graphs import (
    connected_components,
    resolve_roots,
    find_nearest_source,
)
from quire.operators.joins import lookup, join_on_keys, anti_join
from quire.operators.ordering import with_position
from quire.operators.selection import Selector, select_exploded
from quire.plans.exports import normalize_records, routing_tags
from quire.presets import COLLECTIONS, Collection
from quire.schemas import COPY_KEY
from quire.sources.scratch import stage

# Tags of the fields that link titles; subfield 9 holds the target id.
COMPOSITE = "036H"
LARGER_UNIT = "039B"
PARALLEL_EDITION = "039D"
REPRODUCTION = "039I"
TARGET_SUBFIELD = "9"
PART_OF_TAGS = (COMPOSITE, LARGER_UNIT)
EDITION_TAGS = (PARALLEL_EDITION, REPRODUCTION)

IS_ONLINE = subfield_startswith("002@", "0", "O")

_EDITION_COLUMNS = (
    Selector("002@", {"0": "bbg"}),
    Selector("021A", {"a": "tit_a", "d": "tit_d"}),
    Selector("021A", {"Y": "tit_y"}),
    Selector("021B", {"l": "stuecktitel_l", "a": "stuecktitel_a"}),
    Selector(PARALLEL_EDITION, {TARGET_SUBFIELD: "f4243"}),
    Selector(REPRODUCTION, {TARGET_SUBFIELD: "f4256"}),
)
_BOUND_WITH_COLUMNS = (
    Selector("021A", {"a": "titel"}),
    Selector("011@", {"a": "jahr"}),
    Selector("209A", {"a": "signatur"}),
    Selector(COMPOSITE, {"8": "qd_titel", TARGET_SUBFIELD: "qd_idn"}),
)


def _link_target_ids(tags: Tags) -> Column:
    return F.array_distinct(values(tags, TARGET_SUBFIELD))


def _build_edges(records: DataFrame, tags: Tags) -> DataFrame:
    return records.select(
        F.col("idn").alias("node"), F.explode(_link_target_ids(tags)).alias("target")
    )


def _with_record_flag(df: DataFrame, records: DataFrame, key: str) -> DataFrame:
    record_ids = records.selectExpr(f"idn AS {key}", "true AS has_record")
    return lookup(df, record_ids, [key]).withColumn(
        "has_record", F.isnotnull("has_record")
    )


def find_edition_links(
    records: DataFrame, collections: Sequence[Collection] = COLLECTIONS
) -> DataFrame:
    """Return each collection's titles with a parallel edition or reproduction, exploding repeats."""
    tags = routing_tags(collections) | {selector.tag for selector in _EDITION_COLUMNS}
    linked = normalize_records(
        records.filter(subfield_exists(EDITION_TAGS, TARGET_SUBFIELD).on_record()), tags
    )
    collection_keys = matching_condition_names(
        {c.key: c.links.on_record() for c in collections}
    )
    routed = linked.select(
        F.explode(collection_keys).alias("collection"), "idn", "fields"
    )
    return select_exploded(routed, _EDITION_COLUMNS)


def find_bound_with_works(records: DataFrame) -> DataFrame:
    """Return bound-with works with shelfmarks and composite volume, ordered by year as a string."""
    has_code = subfield_equals("017A", "a", "ya").on_record()
    has_remark = subfield_startswith("070A", "c", "Angeb", "angeb").on_record()
    works = select_exploded(records.filter(has_code | has_remark), _BOUND_WITH_COLUMNS)
    return with_position(works, [F.isnull("jahr"), "jahr"])


def resolve_link_targets(records: DataFrame) -> DataFrame:
    """Join each link to its target's record type and title, and flag mutual links."""
    map_args = [
        arg
        for tag in PART_OF_TAGS + EDITION_TAGS
        for arg in (F.lit(tag), _link_target_ids(tag))
    ]
    links = stage(
        records.select(
            "idn", F.explode(F.create_map(*map_args)).alias("tag", "targets")
        ).select("idn", "tag", F.explode("targets").alias("target_idn"))
    )
    reversed_links = links.filter("idn != target_idn").selectExpr(
        "target_idn AS idn", "tag", "idn AS target_idn", "true AS mutual"
    )
    record_type = first_value("002@", "0")
    title = first_value("021A", "a")
    summary = F.struct(record_type.alias("bbg"), title.alias("title"))
    targets = records.select(F.col("idn").alias("target_idn"), summary.alias("target"))
    target = F.col("target")
    status = F.when(F.expr("idn = target_idn"), "self").when(target.isNull(), "missing")
    return lookup(
        lookup(links, reversed_links, links.columns), targets, ["target_idn"]
    ).select(
        *links.columns,
        status.otherwise("found").alias("link_status"),
        nfc(target["bbg"]).alias("target_bbg"),
        nfc(target["title"]).alias("target_title"),
        F.isnotnull("mutual").alias("mutual"),
    )


def find_root_volumes(records: DataFrame) -> DataFrame:
    """Resolve each dependent work to its root volume or unit by following part-of links."""
    parent = F.coalesce(*[first_value(tag, TARGET_SUBFIELD) for tag in PART_OF_TAGS])
    edges = with_columns_no_pushdown(records, target=parent).selectExpr(
        "idn AS node", "target"
    )
    parents = stage(edges.filter(F.isnotnull("target")))
    paths = _with_record_flag(
        parents.join(resolve_roots(parents), "node"), records, "root"
    )
    return paths.selectExpr(
        "node AS idn",
        "target AS parent_idn",
        "root AS root_idn",
        "depth",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN has_record THEN 'found' ELSE 'missing' END"
        " AS root_status",
    )


def find_edition_components(records: DataFrame) -> DataFrame:
    """Label each title in the edition graph with its connected component's minimum id and size."""
    components = connected_components(_build_edges(records, EDITION_TAGS)).selectExpr(
        "node AS idn", "component AS family_idn", "size AS family_size"
    )
    return _with_record_flag(components, records, "idn")


def find_blocked_descendants(records: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the blocked ids and all their descendants, each with the nearest blocked id."""
    nearest_sources = find_nearest_source(
        _build_edges(records, PART_OF_TAGS), blocklist.selectExpr("idn AS node")
    )
    return nearest_sources.selectExpr("node AS idn", "distance", "source AS blocked_by")


def find_titles_with_online_version(
    extract: DataFrame, records: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Return the titles in an extract that link to an online record but are not blocked."""
    links = (
        extract.select("idn", F.concat_ws("|", "f4256", "f4243").alias("links"))
        .filter("links != ''")
        .select("idn", F.explode(F.split("links", "[|,]")).alias("piece"))
        .select("idn", F.trim("piece").alias("target"))
        .filter("target != ''")
        .distinct()
    )
    online_ids = records.filter(IS_ONLINE.on_record()).selectExpr("idn AS target")
    titles = (
        anti_join(join_on_keys(links, online_ids, ["target"]), blocklist, ["idn"])
        .groupBy("idn")
        .agg(
            F.array_join(F.sort_array(F.collect_list("target")), "|").alias(
                "online_ids"
            )
        )
    )
    copies = extract.select(*COPY_KEY).distinct()
    return titles.join(
        copies.groupBy("idn").agg(F.count("*").alias("copy_count")), "idn"
    )
