"""Connected components of similar items, found by comparing items that share a bucket.

Skewed buckets are split so that no task receives more than a few blocks of one bucket, without
losing any candidate pair:

1. An oversized bucket is salted into random blocks, and links are found within each block. A large
   group of near-duplicates is split differently in each of its buckets, so its blocks overlap and
   the group merges at linear cost.
2. If an oversized bucket still has several components, every block of items outside its largest
   component is compared with every other block. Pairs within that component are already connected.

Oversized buckets are detected from a sample, which affects only load balancing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.union_find import union_find
from quire.operators.joins import join_on_keys
from quire.sources.scratch import stage

_SAMPLES_PER_BLOCK = 32


def _entries(items: DataFrame) -> DataFrame:
    return items.select("item", "weight", F.explode("buckets").alias("bucket"))


def _find_oversized_buckets(items: DataFrame, block_weight: int) -> DataFrame:
    """Estimate which buckets exceed ``block_weight`` and how many ``blocks`` each needs."""
    sample_weight = max(1, block_weight // _SAMPLES_PER_BLOCK)
    sample = items.filter(
        F.pmod(F.xxhash64("item"), F.lit(sample_weight)) < F.col("weight")
    )
    num_blocks = F.ceil(
        F.sum(F.greatest("weight", F.lit(sample_weight))) / block_weight
    )
    return (
        _entries(sample)
        .groupBy("bucket")
        .agg(num_blocks.alias("blocks"))
        .filter("blocks > 1")
    )


def _find_multi_component_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Find buckets with several components.

    ``main`` is the largest component; ``inside`` and ``outside`` are the numbers of blocks needed
    for it and for the remaining items.
    """
    components = members.groupBy("bucket", "root").agg(F.sum("weight").alias("weight"))
    layout = components.groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main"),
        F.ceil(F.max("weight") / block_weight).alias("inside"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outside"),
    )
    return layout.filter("outside > 0")


def _open_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate items into block pairs covering all of a bucket's pairs not within ``main``."""
    replicated = members.selectExpr(
        "bucket",
        "item",
        """if(root = main, outside + pmod(xxhash64(item), inside),
              pmod(xxhash64(item), outside)) AS own""",
        "explode(sequence(0, outside + if(root = main, 0, inside) - 1)) AS other",
    )
    pair_key = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return replicated.select("bucket", pair_key.alias("block"), "item")


def find_linked_components(
    items: DataFrame, find_links: Callable[[DataFrame], DataFrame], block_weight: int
) -> DataFrame:
    """Return each linked ``item`` with the ``root`` that identifies its connected component.

    ``items`` has a unique ``item``, its positive ``weight`` and its ``buckets``, all integers, and
    is read several times. ``find_links`` receives rows of ``bucket``, ``block`` and ``item``; it
    returns star graphs (see ``union_find``) connecting the similar items within each block.
    """
    oversized = stage(_find_oversized_buckets(items, block_weight))
    entries = _entries(items).join(oversized, "bucket", "left")
    salt = F.nvl(F.pmod(F.xxhash64("bucket", "item"), "blocks"), F.lit(0))
    roots = stage(
        union_find(find_links(entries.select("bucket", salt.alias("block"), "item")))
    )
    if not oversized.isEmpty():
        members = _entries(items).join(oversized, "bucket", "left_semi")
        members = members.join(roots, F.col("item") == F.col("node"), "left")
        members = stage(
            members.selectExpr("bucket", "item", "weight", "nvl(root, item) AS root")
        )
        multi_component = stage(_find_multi_component_buckets(members, block_weight))
        if not multi_component.isEmpty():
            links = find_links(
                _open_block_pairs(join_on_keys(members, multi_component, ["bucket"]))
            )
            roots = stage(
                union_find(links.unionByName(roots.withColumnRenamed("root", "parent")))
            )
    return roots.withColumnRenamed("node", "item")
