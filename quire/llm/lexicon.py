"""Scoring of how common a text's words and byte trigrams are, based on corpus-wide frequencies.

Words and byte trigrams are counted in a fixed number of hash slots, which bounds the data that is
collected and broadcast. Frequencies only count above a floor that rare terms colliding in a slot do
not reach even in total, so scores are comparable across corpus sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quire.llm.arrays import sizes_to_bounds, concat_ranges
from quire.llm.tasks import sum_vectors, iter_text_slices
from quire.llm.words import TokenizedTexts, split_words, texts_to_bytes

TERM_KINDS = ("words", "byte trigrams")
_SLOT_BITS = 19
_NUM_SLOTS = 1 << _SLOT_BITS
_FREQUENCY_FLOOR = 2e-5
# Pseudocounts per term kind. Smoothing towards the corpus mean keeps short texts from being outliers.
_TYPICAL_TERM_COUNTS = (4, 24)


def _trigram_slots(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the hash slot of every byte trigram that does not cross a text boundary."""
    byte_values = np.frombuffer(data, np.uint8)
    hashes = byte_values[:-2].astype(np.uint32)
    for next_bytes in (byte_values[1:-1], byte_values[2:]):
        hashes <<= 8
        hashes |= next_bytes
    hashes *= 0x9E3779B1
    hashes >>= 32 - _SLOT_BITS
    cross_boundary = concat_ranges(bounds - 2, np.full_like(bounds, 2))
    return np.delete(
        hashes, cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(hashes))]
    )


def _iter_term_slots(
    texts: pa.Array, words: TokenizedTexts | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``TERM_KINDS``, yield the hash slots of all terms and the per-text offsets."""
    lowercased = pc.ascii_lower(texts)
    if words is None:
        words = split_words(lowercased)
    else:
        words = replace(words, vocabulary=pc.ascii_lower(words.vocabulary))
    yield (words.vocabulary_hashes() >> 64 - _SLOT_BITS).view(np.int64)[
        words.codes
    ], words.bounds
    data, bounds = texts_to_bytes(lowercased)
    yield _trigram_slots(data, bounds), sizes_to_bounds((np.diff(bounds) - 2).clip(0))


@dataclass(frozen=True)
class Lexicon:
    """Each hash slot's log frequency above the floor, and the corpus mean, per term kind."""

    familiarity: np.ndarray
    usual: np.ndarray

    @staticmethod
    def of(documents: DataFrame) -> Lexicon:
        """Build a lexicon by counting the terms in all documents."""

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in iter_text_slices(batches):
                yield np.stack(
                    [
                        np.bincount(s, minlength=_NUM_SLOTS)
                        for s, _ in _iter_term_slots(batch["text"])
                    ]
                )

        counts = sum_vectors(
            documents.select("text"), count_terms, (len(TERM_KINDS), _NUM_SLOTS)
        )
        totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        # Leave one occurrence out so that a text does not inflate the frequency of its own terms.
        familiarity = np.log(np.maximum((counts - 1) / totals / _FREQUENCY_FLOOR, 1))
        return Lexicon(
            familiarity.astype(np.float32), (familiarity * counts / totals).sum(axis=1)
        )

    def measure(
        self, texts: pa.Array, words: TokenizedTexts | None = None
    ) -> np.ndarray:
        """Return one row per text with the smoothed mean ``familiarity`` for each term kind.

        Pass ``words`` if the texts are already tokenized.
        """
        means = []
        for kind, (slots, bounds) in enumerate(_iter_term_slots(texts, words)):
            sums = np.add.reduceat(
                np.append(self.familiarity[kind].take(slots), 0.0), bounds[:-1]
            )
            sizes = np.diff(bounds)
            pseudocount = _TYPICAL_TERM_COUNTS[kind]
            means.append(
                (sums * (sizes > 0) + pseudocount * self.usual[kind])
                / (sizes + pseudocount)
            )
        return np.column_stack(means)
