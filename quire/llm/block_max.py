"""Exact top-k dot-product search using a block-max inverted index (Ding and Suel 2011).

The indexed vectors are split into blocks, and each block stores the maximum weight of every term
it contains. This gives each query an upper bound on its score in every block. A query scores the
block with the highest bound first, then skips blocks whose bound is below its k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quire.llm.arrays import (
    sizes_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    run_bounds,
)
from quire.llm.sharded import pack_array, unpack

# Terms in at least 1 / _DENSE_THRESHOLD of a block's vectors are stored as dense matrix rows.
_DENSE_THRESHOLD = 24


@dataclass(frozen=True)
class SparseRows:
    """CSR vectors with positive weights; row ``i`` is ``bounds[i]:bounds[i + 1]`` of both arrays."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            sizes_to_bounds(sizes), self.terms[entries], self.weights[entries]
        )


class _IndexBlock:
    """Inverted index for one block: its ``terms``, their max weights (``maxima``) and postings."""

    def __init__(self, rows: np.ndarray, vectors: SparseRows) -> None:
        order = np.argsort(vectors.terms, kind="stable")
        local_rows = bounds_to_row_indices(vectors.bounds)[order]
        weights = vectors.weights[order]
        bounds = run_bounds(vectors.terms[order])
        self.rows = rows
        self.terms = vectors.terms[order[bounds[:-1]]]
        self.maxima = np.maximum.reduceat(weights, bounds[:-1])

        sizes = np.diff(bounds)
        term_idx = bounds_to_row_indices(bounds)
        is_dense = (sizes > 1) & (sizes * _DENSE_THRESHOLD >= len(rows))
        self._matrix_row = np.where(is_dense, np.cumsum(is_dense), 0)
        self._matrix = np.zeros((is_dense.sum() + 1, len(rows)))
        self._matrix[self._matrix_row[term_idx], local_rows] = weights
        self._matrix[0] = 0
        is_sparse = ~is_dense[term_idx]
        self._postings = SparseRows(
            sizes_to_bounds(sizes * ~is_dense),
            local_rows[is_sparse],
            weights[is_sparse],
        )

    def products(self, queries: SparseRows) -> np.ndarray:
        """Compute dot products with queries whose terms are indices into ``terms`` (-1 if absent)."""
        in_block = queries.terms >= 0
        query_idx = bounds_to_row_indices(queries.bounds)[in_block]
        term_idx = queries.terms[in_block]
        weights = queries.weights[in_block]
        query_matrix = np.zeros((len(queries), len(self._matrix)))
        query_matrix[query_idx, self._matrix_row[term_idx]] = weights
        dense_scores = query_matrix @ self._matrix
        postings = self._postings.take(term_idx)
        sizes = np.diff(postings.bounds)
        flat_idx = np.repeat(query_idx * len(self.rows), sizes) + postings.terms
        sparse_scores = np.bincount(
            flat_idx, np.repeat(weights, sizes) * postings.weights, dense_scores.size
        )
        return dense_scores + sparse_scores.reshape(dense_scores.shape)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's top ``k`` of at least ``k`` candidates; ties go to the lower row index."""
    query_idx, candidate_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    rows = rows[query_idx, candidate_idx]
    scores = scores[query_idx, candidate_idx]
    top_k = np.lexsort((rows, -scores, query_idx))[
        run_bounds(query_idx)[:-1, None] + np.arange(k)
    ]
    return rows[top_k], scores[top_k]


class BlockMaxIndex:
    """Top-k index whose size scales with its postings. Prunes best if similar vectors are adjacent."""

    def __init__(
        self, vectors: SparseRows, term_count: int, block_size: int = 256
    ) -> None:
        self._bounds = vectors.bounds
        self._term_count = term_count
        self._block_size = block_size
        self._packed = pack_array(vectors.terms.astype(np.int32)), pack_array(
            vectors.weights.astype(float)
        )

    def __getstate__(self) -> dict:
        """Exclude cached blocks from pickling; the packed vectors are a tenth of their size."""
        return {name: value for name, value in vars(self).items() if name != "blocks"}

    @cached_property
    def blocks(self) -> list[_IndexBlock]:
        vectors = SparseRows(
            self._bounds, *map(unpack, self._packed, (np.int32, float))
        )
        rows = np.arange(len(vectors))
        size = self._block_size
        row_groups = (rows[start : start + size] for start in rows[::size])
        return [
            _IndexBlock(block_rows, vectors.take(block_rows))
            for block_rows in row_groups
        ]

    def _by_term(
        self, block: _IndexBlock, values: np.ndarray, fill_value: float
    ) -> np.ndarray:
        values_by_term = np.full(self._term_count, fill_value, values.dtype)
        values_by_term[block.terms] = values
        return values_by_term

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and scores, best first, padded with -1 and 0.

        Ties go to the lower row index.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        query_idx = bounds_to_row_indices(queries.bounds)
        upper_bounds = np.zeros((len(self.blocks), len(queries)))
        for block, upper_bound in zip(self.blocks, upper_bounds):
            max_weights = self._by_term(block, block.maxima, 0)[queries.terms]
            upper_bound[:] = np.bincount(
                query_idx, queries.weights * max_weights, len(queries)
            )
        is_best_block = upper_bounds == upper_bounds.max(axis=0, initial=0)
        for pass_mask in (is_best_block, ~is_best_block):
            for block, upper_bound, in_pass in zip(
                self.blocks, upper_bounds, pass_mask
            ):
                active_idx = np.flatnonzero(
                    in_pass & (upper_bound > 0) & (upper_bound >= scores[:, -1])
                )
                if not len(active_idx):
                    continue
                batch = queries.take(active_idx)
                term_idx = self._by_term(
                    block, np.arange(len(block.terms), dtype=np.int32), -1
                )
                products = block.products(
                    SparseRows(batch.bounds, term_idx[batch.terms], batch.weights)
                )
                candidate_rows = np.hstack(
                    [rows[active_idx], np.broadcast_to(block.rows, products.shape)]
                )
                products = np.hstack([scores[active_idx], products])
                rows[active_idx], scores[active_idx] = _select_top_k(
                    candidate_rows, products, k
                )
        return rows, scores
