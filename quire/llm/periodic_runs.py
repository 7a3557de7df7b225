"""Grammar-based detection of consecutively repeated passages, such as looping model output.

A *run* is a maximal periodic span of words: no neighbouring word extends it with the same smallest
period. In the derivation of a text, each run crosses the boundary between the two halves of the
lowest rule that covers it. The runs crossing each rule's boundary are therefore computed once per
rule and then mapped to all of its occurrences. A rule that covers only part of a run yields that
part, and merging the intervals gives the full run. All comparisons are exact, not hash-based.

Each text is processed within its input partition, so there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import (
    sizes_to_bounds,
    factorize,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    run_bounds,
)
from quire.llm.grammar import Grammar, build_re_pair_grammar
from quire.llm.tasks import Columns, with_text_columns
from quire.llm.words import TokenizedTexts, split_words, texts_to_bytes, bytes_to_texts
from quire.operators.columns import make_unique_name

_RUN_COLUMNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_REMOVED_SPANS_SCHEMA = "removed array<struct<start: long, length: long>>"
_PERIODS_AT_ONCE = 1 << 19
_WORD_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))


class _Intervals(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class _LongestCommonExtension:
    """Longest common extension index, built by assigning ids to all blocks of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, max_length: int) -> None:
        self._levels = [(1, words)]
        while 2 * self._levels[-1][0] <= max_length:
            size, block_ids = self._levels[-1]
            pair_keys = block_ids[:-size].astype(np.int64) << 32 | block_ids[size:]
            self._levels.append((2 * size, factorize(pair_keys)[1]))

    def count(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count matching words from both positions (before them if ``backwards``), up to ``limit``."""
        matched = np.zeros_like(limit)
        for size, block_ids in reversed(self._levels):
            active = np.flatnonzero(matched + size <= limit)
            shift = -matched[active] - size if backwards else matched[active]
            matched[
                active[
                    block_ids[left[active] + shift] == block_ids[right[active] + shift]
                ]
            ] += size
        return matched


def _expand_rule_runs(
    grammar: Grammar, rule: np.ndarray, runs: _Intervals
) -> _Intervals:
    """Map rule-relative runs to every occurrence of their rule in the derivation."""
    occurrences = np.diff(grammar.bounds)[rule]
    offset = grammar.positions[concat_ranges(grammar.bounds[rule], occurrences)]
    start, end, period = (np.repeat(column, occurrences) for column in runs)
    return _Intervals(offset + start, offset + end, period)


def _merge_intervals(parts: _Intervals) -> _Intervals:
    """Merge intervals that have the same period and overlap by at least that period."""
    order = np.lexsort((parts.start, parts.period))
    start, end, period = (column[order] for column in parts)
    max_end_key = np.maximum.accumulate(period << 32 | end)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (period << 32 | start + period)[1:] > max_end_key[:-1]
    first = np.flatnonzero(is_group_start)
    return _Intervals(start[first], np.maximum.reduceat(end, first), period[first])


def _non_repeat_mask(runs: _Intervals, num_words: int) -> np.ndarray:
    """Return a mask that is false for words inside any run after its first period."""
    start_counts = np.bincount(runs.start + runs.period, minlength=num_words + 1)
    return (
        np.cumsum(start_counts - np.bincount(runs.end, minlength=num_words + 1))[:-1]
        == 0
    )


def _word_end_offsets(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the exclusive end byte offset of each word in the concatenated texts."""
    in_word = np.frombuffer(data.translate(_WORD_BYTE_MASK), bool)
    continues_word = np.append(in_word, False)
    continues_word[bounds] = False
    return np.flatnonzero(in_word & ~continues_word[1:]) + 1


@dataclass(frozen=True)
class RunFinder:
    """Finds runs spanning at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")

    def _stretches(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of the candidate segments to build the grammar from.

        Each bigram in a run occurs at least ``min_repeats - 1`` times, so no run crosses a bigram
        that is rarer in its text. Texts are split there, and segments too short for a run are dropped.
        """
        codes = words.codes.astype(np.int64)
        text_index = bounds_to_row_indices(words.bounds)
        vocab_size = len(words.vocabulary)
        _, bigram = factorize(
            (text_index[1:] * vocab_size + codes[1:]) * vocab_size + codes[:-1]
        )
        is_split = np.ones(len(codes) + 1, bool)
        is_split[1:-1] = (text_index[1:] != text_index[:-1]) | (
            np.bincount(bigram)[bigram] < self.min_repeats - 1
        )
        bounds = np.flatnonzero(is_split)
        is_candidate = np.diff(bounds) >= self.min_words
        return bounds[:-1][is_candidate], np.diff(bounds)[is_candidate]

    def _crossing(
        self,
        grammar: Grammar,
        rules: np.ndarray,
        words: np.ndarray,
        lce: _LongestCommonExtension,
    ) -> tuple[np.ndarray, _Intervals]:
        """Find the runs that cross each rule's boundary, with offsets relative to the rule's start.

        Such a run has a full period immediately before or after the boundary. Both cases are tested
        for every period and extended in both directions for as long as the rule's words match.
        """
        period_counts = grammar.length[rules] // self.min_repeats
        rule = np.repeat(rules, period_counts)
        period = concat_ranges(np.ones_like(period_counts), period_counts)
        low = grammar.positions[grammar.bounds[rule]]
        middle = low + grammar.boundary[rule]
        high = low + grammar.length[rule]
        left, right = middle - period, middle + period - 1
        left_matches = (left >= low) & (words.take(left, mode="clip") == words[middle])
        right_matches = (right < high) & (
            words.take(right, mode="clip") == words[middle - 1]
        )
        candidates = np.concatenate(
            [np.flatnonzero(left_matches), np.flatnonzero(right_matches)]
        )
        anchor = np.concatenate([left[left_matches], middle[right_matches]])
        rule = rule[candidates]
        period = period[candidates]
        low = low[candidates]
        high = high[candidates]
        next_anchor = anchor + period
        start = (
            anchor - lce.count(anchor, next_anchor, anchor - low, backwards=True) - low
        )
        end = next_anchor + lce.count(anchor, next_anchor, high - next_anchor) - low

        selected = np.flatnonzero(
            end - start >= np.maximum(self.min_words, self.min_repeats * period)
        )
        # Multiples of a period yield the same interval, so deduplicate and keep the smallest period.
        selected = selected[
            np.lexsort(
                (period[selected], end[selected], start[selected], rule[selected])
            )
        ]
        selected = selected[
            run_bounds(rule[selected], start[selected], end[selected])[:-1]
        ]
        return rule[selected], _Intervals(
            start[selected], end[selected], period[selected]
        )

    def _runs(self, words: TokenizedTexts) -> _Intervals:
        """Find the runs in all texts, sorted by start and period, with batch-relative word offsets."""
        starts, sizes = self._stretches(words)
        positions = concat_ranges(starts, sizes)
        codes = words.codes[positions]
        grammar = build_re_pair_grammar(codes, sizes_to_bounds(sizes))
        lce = _LongestCommonExtension(codes, sizes.max(initial=0))
        rules = np.flatnonzero(grammar.length >= self.min_words)
        cumulative_periods = np.cumsum(grammar.length[rules] // self.min_repeats)
        parts = [np.zeros((3, 0), np.int64)]
        for chunk_start, chunk_end in pairwise(
            run_bounds(cumulative_periods // _PERIODS_AT_ONCE)
        ):
            crossing_runs = self._crossing(
                grammar, rules[chunk_start:chunk_end], codes, lce
            )
            parts.append(np.array(_expand_rule_runs(grammar, *crossing_runs)))
        start, end, period = _merge_intervals(_Intervals(*np.hstack(parts)))
        order = np.lexsort((period, start))
        return _Intervals(
            positions[start[order]], positions[end[order] - 1] + 1, period[order]
        )

    def columns(self, texts: pa.Array) -> Columns:
        """Return each text's runs and the text with the repeats collapsed."""
        words = split_words(texts)
        start, end, period = intervals = self._runs(words)
        bounds = np.searchsorted(start, words.bounds)
        runs = pa.StructArray.from_arrays(
            [start - words.bounds[bounds_to_row_indices(bounds)], end - start, period],
            ["start", "length", "period"],
        )
        keep_mask = _non_repeat_mask(intervals, len(words.codes))
        remaining_words = to_list_array(
            sizes_to_bounds(keep_mask)[words.bounds],
            words.vocabulary.take(words.codes[keep_mask]),
        )
        return to_list_array(bounds, runs), pc.binary_join(
            remaining_words, pa.scalar(" ", texts.type)
        )

    def cleaned(self, texts: pa.Array) -> Columns:
        """Return each text with repeats removed but otherwise unchanged, and the removed spans."""
        words, (data, bounds) = split_words(texts), texts_to_bytes(texts)
        keep_mask = _non_repeat_mask(self._runs(words), len(words.codes))
        # A text's first word is always kept, so every span starts at the end of a word in that text.
        start_word, end_word = (
            np.flatnonzero(np.diff(keep_mask, prepend=True, append=True))
            .reshape(-1, 2)
            .T
        )
        start, end = _word_end_offsets(data, bounds)[[start_word - 1, end_word - 1]]
        span_bounds = np.searchsorted(start_word, words.bounds)
        remaining_bytes = b"".join(
            data[low:high] for low, high in zip([0, *end], [*start, len(data)])
        )
        cleaned = bytes_to_texts(
            remaining_bytes, bounds - sizes_to_bounds(end - start)[span_bounds]
        ).cast(texts.type)

        char_offsets = sizes_to_bounds(np.frombuffer(data, np.uint8) >> 6 != 0b10)
        text_start = char_offsets[bounds[bounds_to_row_indices(span_bounds)]]
        spans = pa.StructArray.from_arrays(
            [char_offsets[start] - text_start, char_offsets[end] - char_offsets[start]],
            ["start", "length"],
        )
        return pc.if_else(texts.is_null(), texts, cleaned), to_list_array(
            span_bounds, spans
        )


def find_periodic_runs(
    documents: DataFrame, finder: RunFinder = RunFinder(), keep_text: bool = True
) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed`` text with every run reduced to its first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` holds the
    ``start``, ``length`` and smallest ``period`` of each run, sorted by start and then by period;
    runs may overlap or be nested. ``collapsed`` drops the words after each run's first period and
    joins the rest with single spaces. A null or blank text has no runs and collapses to ``''``.

    Rows, including duplicates, are processed independently. Input columns are preserved, except
    that existing ``runs`` and ``collapsed`` columns are replaced. Empty input gives empty output.
    Long texts are never truncated; a text of ``n`` words uses ``O(n log n)`` memory.
    """
    return with_text_columns(documents, finder.columns, _RUN_COLUMNS_SCHEMA, keep_text)


def remove_repeats(documents: DataFrame, finder: RunFinder = RunFinder()) -> DataFrame:
    """Remove the repeats of all runs from ``text``, preserving lines, paragraphs and spacing.

    Removes the words that ``find_periodic_runs`` omits from ``collapsed``, each with its preceding
    whitespace. ``removed`` holds the ``start`` and ``length`` of each removed span, in code points
    of the input text. Nulls and texts without runs are returned unchanged.

    Rows are processed independently, including duplicates and very long texts. Other columns are
    preserved and precede ``text``; an existing ``removed`` column is replaced. Empty input gives
    empty output.
    """
    cleaned_column = make_unique_name("cleaned", documents.columns)
    added_schema = f"{cleaned_column} string, {_REMOVED_SPANS_SCHEMA}"
    result = with_text_columns(documents, finder.cleaned, added_schema, keep_text=False)
    return result.withColumnRenamed(cleaned_column, "text")


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there are none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)
