"""Re-Pair grammar compression (Larsson and Moffat 1999) for sequences of word ids.

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. A pair that outranks
every pair it overlaps would eventually be replaced with all its occurrences intact, so all such
pairs are replaced in one batch. Frequency ties are broken by a hash, which keeps the parse trees
shallow. Pairs that occur only once are also replaced, until each sequence is a single symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quire.llm.arrays import sizes_to_bounds, mix64, bounds_to_row_indices, run_bounds


@dataclass(frozen=True)
class Grammar:
    """A grammar in which rule ``r`` expands symbol ``terminals + r`` to ``left[r]``, ``right[r]``.

    The full expansion has ``length[r]`` words, ``boundary[r]`` of them from the left symbol. The
    rule's occurrences start at the word offsets ``positions[bounds[r]:bounds[r + 1]]``.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    boundary: np.ndarray
    length: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray


def _find_pair_positions(symbols: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
    """Return pair start positions, skipping overlapping pairs within runs of equal symbols."""
    runs = run_bounds(symbols, seq_ids)
    is_odd_offset = (np.arange(len(symbols)) - runs[bounds_to_row_indices(runs)])[
        :-1
    ] % 2 == 1
    return np.flatnonzero(
        (seq_ids[1:] == seq_ids[:-1]) & ~(is_odd_offset & (symbols[1:] == symbols[:-1]))
    )


def _select_next_pairs(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions (grouped by pair) and counts of the pairs no overlapping pair outranks."""
    keys = mix64(symbols[positions] << 32 | symbols[positions + 1])
    order = np.argsort(keys)
    positions = positions[order]
    pair_bounds = run_bounds(keys[order])
    counts = np.diff(pair_bounds)
    pair_ids = bounds_to_row_indices(pair_bounds)
    rank = np.zeros(len(symbols) + 1, np.int64)
    rank[positions + 1] = counts[pair_ids] << 32 | pair_ids
    outranked = np.maximum(rank[positions], rank[positions + 2]) > rank[positions + 1]
    selected = ~np.logical_or.reduceat(outranked, pair_bounds[:-1])
    return positions[selected[pair_ids]], counts[selected]


def build_re_pair_grammar(words: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Build a grammar for sequences ``words[bounds[i]:bounds[i + 1]]``; no rule spans two of them."""
    symbols = words.astype(np.int64)
    seq_ids = bounds_to_row_indices(bounds)
    starts = np.arange(len(words))
    ends = starts + 1
    rule_batches = [[np.zeros(0, np.int64)] * 6]
    num_terminals = next_symbol = int(words.max(initial=-1)) + 1
    while len(positions := _find_pair_positions(symbols, seq_ids)):
        positions, counts = _select_next_pairs(symbols, positions)
        first_pos = positions[sizes_to_bounds(counts)[:-1]]
        sizes = (
            ends[first_pos] - starts[first_pos],
            ends[first_pos + 1] - starts[first_pos],
        )
        rule_batches.append(
            [
                symbols[first_pos],
                symbols[first_pos + 1],
                *sizes,
                starts[positions],
                counts,
            ]
        )
        symbols[positions] = np.repeat(next_symbol + np.arange(len(counts)), counts)
        ends[positions] = ends[positions + 1]
        next_symbol += len(counts)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols[keep_mask]
        seq_ids = seq_ids[keep_mask]
        starts = starts[keep_mask]
        ends = ends[keep_mask]
    *rule_arrays, rule_counts = map(np.concatenate, zip(*rule_batches))
    return Grammar(num_terminals, *rule_arrays, sizes_to_bounds(rule_counts))
