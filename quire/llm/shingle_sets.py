"""Word shingle sets for documents, sorted rarest first for adaptive prefix filtering.

Under any fixed ordering, two sets with ``o`` tokens in common share at least ``l`` of them among
the first ``size - o + l`` of each (Wang, Li and Feng 2012). A higher *level* ``l`` gives a longer
prefix but fewer candidates, so each set uses the level that minimises the combined cost.

Tokens are sorted by exact document frequency. Shingle counts are pre-aggregated per corpus block,
so frequent shingles do not become hot keys. A shingle unique to one document cannot match and only
counts towards the set size; most documents have too many of these to be similar to any other and
are pruned at this stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    count_value_pairs,
)
from quire.llm.sharded import respond_with_totals, messages, unpack_values
from quire.llm.tasks import Columns
from quire.llm.token_blocks import TokenBlock, NGram, encode_corpus, factorize_keys
from quire.sources.scratch import delete_staged, stage

_SETS_SCHEMA = (
    "doc_id long, size long, digest binary, level long, shared long, prefix array<long>,"
    " tokens array<long>"
)
# Verifying this many tokens of a candidate costs about as much as one posting list match.
_TOKENS_PER_PREFIX_MATCH = 16

Numbers = TypeVar("Numbers", np.ndarray, Column)


def estimate_candidate_cost(
    prefix_matches: Numbers, level: Numbers, size: Numbers
) -> Numbers:
    """Estimate a set's filtering and verification cost from its prefix's posting list matches.

    A candidate needs ``level`` matches, so the match count also bounds the candidates to verify.
    """
    return prefix_matches + prefix_matches / level * size / _TOKENS_PER_PREFIX_MATCH


@dataclass(frozen=True)
class ShingleConfig:
    """Shingling settings: the ``words`` per shingle and the Jaccard similarity ``threshold``.

    The other settings limit the prefix level and per-task memory, and never affect the result.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)
    max_level: int = 8
    block_tokens: int = 1_500_000

    def __post_init__(self) -> None:
        if self.words < 1 or self.max_level < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words and max_level must be positive, and the threshold in (0, 1]"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens that each set must share with a similar set."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def levels(
        self, frequencies: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Choose each set's lowest-cost level, given the ascending frequencies of its shared tokens."""
        level = np.arange(1, self.max_level + 1)
        min_overlap = self.least_overlap(sizes)[:, None]
        cum_matches = sizes_to_bounds(frequencies - 1)
        starts = bounds[:-1, None]
        ends = bounds[1:, None]
        prefix_matches = (
            cum_matches[np.clip(ends - min_overlap + level, starts, ends)]
            - cum_matches[starts]
        )
        cost = estimate_candidate_cost(prefix_matches, level, sizes[:, None])
        return 1 + np.where(level <= min_overlap, cost, np.inf).argmin(axis=1)

    def _members(self, block: TokenBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's distinct shingles and its distinct (document, shingle) index pairs."""
        word_counts = block.lengths - 1
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        end_positions = concat_ranges(
            sizes_to_bounds(block.lengths)[:-1] + word_counts - shingle_counts,
            shingle_counts,
        )
        shingles, shingle_index = factorize_keys(
            block.keys(NGram(self.words))[end_positions]
        )
        return (
            shingles,
            *count_value_pairs(
                bounds_to_row_indices(sizes_to_bounds(shingle_counts)), shingle_index
            )[:2],
        )

    def _sets(self, block: TokenBlock, responses: pa.Table) -> Columns:
        shingles, doc_index, shingle_index = self._members(block)
        frequency = unpack_values(responses.sort_by("shard"), 1)[0].astype(np.int64)[
            shingle_index
        ]
        num_docs = len(block.lengths)
        sizes = np.bincount(doc_index, minlength=num_docs)
        shared_counts = np.bincount(doc_index[frequency > 1], minlength=num_docs)
        shared_counts[shared_counts < self.least_overlap(sizes)] = 0

        selected = np.flatnonzero((frequency > 1) & (shared_counts[doc_index] > 0))
        selected = selected[np.lexsort((frequency[selected], doc_index[selected]))]
        tokens = shingles[shingle_index[selected]].view(np.int64)
        bounds = sizes_to_bounds(shared_counts)
        level = self.levels(frequency[selected], bounds, sizes)
        prefix_lengths = np.where(
            shared_counts > 0, shared_counts - self.least_overlap(sizes) + level, 0
        )
        digests = [
            (
                xxhash.xxh3_128_digest(tokens[start:end])
                if 0 < end - start == size
                else None
            )
            for (start, end), size in zip(pairwise(bounds.tolist()), sizes.tolist())
        ]
        return (
            block.doc_ids,
            sizes,
            digests,
            level,
            shared_counts,
            to_list_array(
                sizes_to_bounds(prefix_lengths),
                tokens[concat_ranges(bounds[:-1], prefix_lengths)],
            ),
            to_list_array(bounds, tokens),
        )

    def sets(self, documents: DataFrame) -> DataFrame:
        """Stage one row per document with its ``doc_id``, a unique ``item`` id and its set ``size``.

        Sets that could be similar to another also have their ``shared`` ``tokens`` and the ``prefix``
        for their ``level``, plus a ``digest`` if they could be exact duplicates. For all other sets,
        ``shared`` is 0.
        """
        corpus = encode_corpus(documents, block_tokens=self.block_tokens)
        shards = corpus.groups(NGram(self.words), self.block_tokens)

        def count_document_frequencies(block: TokenBlock) -> pa.Table:
            shingles, _, shingle_index = self._members(block)
            return messages(
                block.number, shingles, np.bincount(shingle_index)[None], shards
            )

        responses_df = respond_with_totals(
            corpus.send(count_document_frequencies), shards
        )
        sets_df = corpus.receive(responses_df, self._sets, _SETS_SCHEMA)
        staged_df = stage(sets_df.withColumn("item", F.monotonically_increasing_id()))
        for table in (corpus.blocks, responses_df):
            delete_staged(table)
        return staged_df
