"""Near-duplicate detection using SimHash and the pigeonring filter of Qin and Xiao (2018).

The 64 bits are split into a ring of ``m`` segments. If two fingerprints are within Hamming distance
``t``, there is a starting segment from which every chain of ``l`` consecutive segments differs in
at most ``l * t / m`` bits. With ``m = t + 1``, the first segment of that chain matches exactly and
the second differs in at most one bit, so three of its quarters match. Those bits form the bucket
key. Longer chains prune the candidate pairs in each bucket before the full Hamming distance check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.buckets import find_linked_components
from quire.llm.corpus import document_key
from quire.llm.tasks import Columns, map_groups, with_text_columns
from quire.llm.union_find import STAR_SCHEMA, find_roots, build_stars
from quire.llm.words import texts_to_bytes
from quire.operators.joins import lookup
from quire.sources.scratch import stage

HASH_SEED = 42
_FINGERPRINT_BITS = 64
_QUARTERS = 4


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
        -1, _FINGERPRINT_BITS
    )
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).view(
        np.int64
    )[0]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    data, bounds = texts_to_bytes(texts)
    words = (data[start:end].lower().split() for start, end in pairwise(bounds))
    return [
        np.fromiter(map(_compute_fingerprint, words, repeat(shingle_words)), np.int64)
    ]


def fingerprinted(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Replace ``text`` with its SimHash in a signed 64-bit ``fingerprint`` column.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words is treated as
    a single shingle. Null or blank text has a fingerprint of zero.
    """
    fingerprint_func = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_text_columns(
        documents, fingerprint_func, "fingerprint long", keep_text=False
    )


def _build_bitmask(*bit_positions: np.ndarray) -> int:
    """Return a signed integer with all the given bit positions set."""
    return int(np.bitwise_or.reduce(np.int64(1) << np.concatenate(bit_positions)))


@dataclass(frozen=True)
class Pigeonring:
    """Bucket keys and chain filter for finding fingerprints within ``max_distance`` bits."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _FINGERPRINT_BITS // _QUARTERS:
            raise ValueError(
                f"max_distance must be from 0 to {_FINGERPRINT_BITS // _QUARTERS - 1}"
            )

    def _chains(self) -> list[list[np.ndarray]]:
        """Return every rotation of the ring, with each segment as an array of bit positions."""
        segments = np.array_split(np.arange(_FINGERPRINT_BITS), self.max_distance + 1)
        return [segments[start:] + segments[:start] for start in range(len(segments))]

    def buckets(self, fingerprint: Column) -> Column:
        """Return a fingerprint's bucket keys. The low byte holds the chain's starting segment."""
        start_by_mask = {}
        for start, chain in enumerate(self._chains()):
            second_segment = chain[1 % len(chain)]
            for quarter in np.array_split(second_segment, _QUARTERS):
                start_by_mask[
                    _build_bitmask(chain[0], np.setdiff1d(second_segment, quarter))
                ] = start
        return F.array(
            *[
                F.shiftleft(F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)), 8)
                + start
                for mask, start in start_by_mask.items()
            ]
        )

    def chain_masks(self) -> np.ndarray:
        """Return the bitmask of each chain, indexed by ``[length - 1, starting segment]``."""
        lengths = range(1, self.max_distance + 1)
        masks = [
            [_build_bitmask(*chain[:length]) for chain in self._chains()]
            for length in lengths
        ]
        return np.array(masks, np.int64).view(np.uint64)

    def viable(
        self, diff_bits: np.ndarray, starts: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs whose chains are all within their distance thresholds."""
        candidates = np.arange(len(diff_bits))
        # Check the longest chain first, since the bucket key already covers most of the shortest.
        for length in range(len(masks), 0, -1):
            distances = np.bitwise_count(
                diff_bits[candidates] & masks[length - 1][starts[candidates]]
            )
            candidates = candidates[
                distances <= length * self.max_distance // (self.max_distance + 1)
            ]
        return candidates

    def link_blocks(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        """Link matching fingerprints within each block and return the components as star graphs."""
        items = batch["item"].to_numpy()
        bits = items.view(np.uint64)
        starts = batch["bucket"].to_numpy() & 0xFF
        block_ends = np.repeat(bounds[1:], np.diff(bounds))
        masks = self.chain_masks()
        left = roots = np.arange(len(items))
        for step in count(1):
            left = left[left + step < block_ends[left]]
            if not len(left):
                return build_stars(items, items[roots])
            diff_bits = bits[left] ^ bits[left + step]
            candidates = self.viable(diff_bits, starts[left], masks)
            matched = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]
            ]
            if (roots[matched] != roots[matched + step]).any():
                roots = find_roots(len(items), roots[matched], roots[matched + step])[
                    roots
                ]


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 4096
) -> DataFrame:
    """Add a ``root`` column identifying the connected component of each ``fingerprint``.

    ``block_size`` limits the fingerprints per bucket in a task. It does not affect the result.
    """
    ring = Pigeonring(max_distance)
    distinct = stage(fingerprints.select(F.col("fingerprint").alias("item")).distinct())
    items = distinct.withColumns(
        {"weight": F.lit(1), "buckets": ring.buckets(F.col("item"))}
    )

    def find_links(blocks: DataFrame) -> DataFrame:
        return map_groups(blocks, ["bucket", "block"], ring.link_blocks, STAR_SCHEMA)

    components = find_linked_components(
        items, find_links, block_size
    ).withColumnRenamed("item", "fingerprint")
    joined = lookup(fingerprints, components, ["fingerprint"])
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    keyed = documents.select(document_key().alias("key"), "text")
    fingerprints = stage(fingerprinted(keyed, shingle_words))
    return cluster_fingerprints(fingerprints, max_distance)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum ``doc_id`` in the connected component, or null if all its ids
    are null. Null and blank texts are matched like any other. Duplicate rows are preserved and
    extra columns are ignored. Long texts are not truncated, and empty input returns no rows.
    """
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    component_ids = clustered.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup(clustered, component_ids, ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the lowest ``doc_id`` is kept, with null ids ordered last.
    """
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    canonical_keys = clustered.groupBy("root").agg(min_key.alias("key"))
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
