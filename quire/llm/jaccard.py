"""Connected components of a group of sets by exact Jaccard similarity, without comparing all pairs.

The graph traversal never compares against a set it has already visited, so a group of
near-duplicates costs about one comparison per set. Sets that overlap but fall below the threshold,
such as filled-in forms, are pruned by prefix filtering (Xiao et al. 2008): with elements ordered
rarest first, the prefixes of two similar sets must intersect, and the smaller set can use an even
shorter prefix.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np

from quire.llm.arrays import concat_ranges, run_bounds, count_value_pairs

# Up to this many sets are compared directly, which is faster than querying the prefix index.
_BRUTE_FORCE_LIMIT = 24


class _PrefixIndex:
    """A lazily built inverted index for finding a set's candidate matches within its group."""

    def __init__(self, sets: list[np.ndarray], group: range, threshold: float) -> None:
        self._sets, self._group = sets, group
        self._shares = threshold, 2 * threshold / (1 + threshold)

    def _prefix(self, set_id: int, ratio: float) -> np.ndarray:
        """Return enough of a set's rarest elements to intersect any overlap of this ``ratio``."""
        return self._sets[set_id][
            : int(len(self._sets[set_id]) * (1 - ratio) + 1e-9) + 1
        ]

    @cached_property
    def _postings(self) -> list[np.ndarray]:
        return [
            np.sort(
                np.concatenate(
                    [
                        self._prefix(set_id, ratio) << 32 | set_id
                        for set_id in self._group
                    ]
                )
            )
            for ratio in self._shares
        ]

    def candidates(self, set_id: int, unvisited: set[int]) -> set[int]:
        """Return the unvisited sets that may be similar to ``set_id``."""
        spans = []
        for ratio, postings in zip(self._shares, reversed(self._postings)):
            keys = self._prefix(set_id, ratio) << 32
            low, high = postings.searchsorted([keys, keys + self._group.stop])
            spans.append((postings, low, high - low))
        if sum(sizes.sum() for _, _, sizes in spans) >= len(unvisited) * len(
            self._sets[set_id]
        ):
            return unvisited
        matches = np.concatenate(
            [postings[concat_ranges(*span)] for postings, *span in spans]
        )
        offsets = np.flatnonzero(
            np.bincount((matches & 0xFFFFFFFF) - self._group.start)
        )
        return unvisited.intersection((offsets + self._group.start).tolist())


class SetSimilarityGraph:
    """A graph of non-empty sets, with an edge wherever Jaccard similarity meets the threshold."""

    def __init__(
        self, set_ids: np.ndarray, elements: np.ndarray, threshold: float
    ) -> None:
        """``elements`` are small integers that may repeat; ``set_ids`` maps each to its set."""
        frequency_ranks = np.argsort(np.argsort(np.bincount(elements)))
        set_ids, ranks, _ = count_value_pairs(set_ids, frequency_ranks[elements])
        self._sets = [
            ranks[start:end] for start, end in pairwise(run_bounds(set_ids).tolist())
        ]
        self._marked = np.zeros(len(frequency_ranks), bool)
        self._threshold = threshold

    def _similar(self, set_id: int, candidates: set[int]) -> list[int]:
        query_set, neighbors = self._sets[set_id], []
        self._marked[query_set] = True
        for candidate_id in candidates:
            candidate_set = self._sets[candidate_id]
            overlap = np.count_nonzero(self._marked.take(candidate_set))
            if (
                overlap / (len(query_set) + len(candidate_set) - overlap)
                >= self._threshold
            ):
                neighbors.append(candidate_id)
        self._marked[query_set] = False
        return neighbors

    def components(self, start: int, end: int) -> np.ndarray:
        """Label each set in ``range(start, end)`` with the smallest set id in its component."""
        group = range(start, end)
        index = _PrefixIndex(self._sets, group, self._threshold)
        roots = np.arange(start, end)
        unvisited = set(group)
        for root in filter(unvisited.__contains__, group):
            unvisited.remove(root)
            stack = [root]
            while stack:
                set_id = stack.pop()
                roots[set_id - start] = root
                if candidates := (
                    index.candidates(set_id, unvisited)
                    if len(unvisited) > _BRUTE_FORCE_LIMIT
                    else unvisited
                ):
                    neighbors = self._similar(set_id, candidates)
                    unvisited.difference_update(neighbors)
                    stack += neighbors
        return roots
