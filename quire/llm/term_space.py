"""TF-IDF vector space for comparing texts with labelled examples.

Every word in the examples is a feature, and every word in a text contributes to its norm. A few
words can make a long text toxic, so with plain TF-IDF its nearest neighbours would match on topic
rather than toxicity. Words and stems associated with the toxic label are therefore boosted,
without dropping any other terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import bounds_to_row_indices, count_value_pairs
from quire.llm.block_max import SparseRows
from quire.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    sum_vectors,
    iter_text_slices,
)
from quire.llm.words import TokenizedTexts, split_normalized_words

# Terms are whole words (0), plus prefixes of four, five and six characters if discriminative.
STEM_LENGTHS = (0, 4, 5, 6)
# Minimum G statistic (p < 0.0001) and odds ratio for a term to be discriminative.
_MIN_G, _MIN_ODDS_RATIO = 15.1, 10
# In that test, a stem counts once per distinct word form in a text, up to this limit.
_MAX_FORMS = 3
# Weights are quantized to this step so that dot products are exact in any summation order.
_QUANTIZATION_STEP = 2.0**-26

# Maps each stem length to its terms, ordered by feature index.
Terms = dict[int, pa.Array]


def _stem_vocabulary(words: TokenizedTexts, length: int) -> pa.Array:
    return (
        pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        if length
        else words.vocabulary
    )


def _term_counts(
    texts: pa.Array, terms: Terms
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row ids, term ids and counts. Out-of-vocabulary words get ids after the known terms."""
    words = split_normalized_words(texts)
    token_rows = bounds_to_row_indices(words.bounds)
    num_terms = sum(map(len, terms.values()))
    row_ids, term_ids, offset = [], [], 0
    for length, known_terms in terms.items():
        indices = (
            pc.index_in(_stem_vocabulary(words, length), known_terms)
            .fill_null(-1)
            .to_numpy()
        )
        oov_ids = -1 if length else num_terms + np.arange(len(indices))
        token_term_ids = np.where(indices >= 0, offset + indices, oov_ids)[words.codes]
        row_ids.append(token_rows[token_term_ids >= 0])
        term_ids.append(token_term_ids[token_term_ids >= 0])
        offset += len(known_terms)
    return count_value_pairs(np.concatenate(row_ids), np.concatenate(term_ids))


@dataclass(frozen=True)
class TermSpace:
    """Terms and their ``weights``. The last weight applies to out-of-vocabulary words."""

    terms: Terms
    weights: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Compute L2-normalized ``sqrt(count) * weight`` vectors, then drop unknown terms."""
        row_ids, term_ids, counts = _term_counts(texts, self.terms)
        values = np.sqrt(counts) * self.weights.take(term_ids, mode="clip")
        values = (
            np.ceil(
                values
                / np.sqrt(np.bincount(row_ids, values**2))[row_ids]
                / _QUANTIZATION_STEP
            )
            * _QUANTIZATION_STEP
        )
        is_known = term_ids < len(self.weights) - 1
        bounds = np.searchsorted(row_ids[is_known], np.arange(len(texts) + 1))
        return SparseRows(bounds, term_ids[is_known], values[is_known])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each term's toxic and clean counts, and whether it occurs in an indexed example."""
    for batch in iter_text_slices(batches, 4 * SLICE_BYTES):
        words, labels = split_normalized_words(batch["text"]), batch["toxic"].to_numpy()
        word_rows, word_ids, _ = count_value_pairs(
            bounds_to_row_indices(words.bounds), words.codes
        )
        for length in STEM_LENGTHS:
            stems = _stem_vocabulary(words, length).dictionary_encode()
            row_ids, stem_ids, form_counts = count_value_pairs(
                word_rows, stems.indices.to_numpy()[word_ids]
            )
            form_counts = np.minimum(form_counts, _MAX_FORMS)
            toxic, clean = (
                np.bincount(stem_ids, form_counts * (labels[row_ids] == label))
                for label in (1, 0)
            )
            is_indexed = (
                np.bincount(stem_ids, np.asarray(batch["indexed"])[row_ids]) > 0
            )
            yield np.full(
                len(toxic), length
            ), stems.dictionary, toxic, clean, is_indexed


def _g_statistic(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the G-test statistic for the contingency table ``[[a, b], [c, d]]``."""
    cells = (a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)
    return 2 * sum(
        F.when(
            count > 0, count * F.log(count * (a + b + c + d) / (row_total * col_total))
        ).otherwise(0)
        for count, row_total, col_total in cells
    )


def _select_terms(labelled: DataFrame) -> pa.Table:
    """Select the example words and discriminative terms, scored from 0 to 1 in ``telling``."""
    total, toxic_total = labelled.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    schema = "stem int, term string, toxic double, clean double, indexed boolean"
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    by_term = map_partitions(labelled, _count_terms, schema).groupBy("stem", "term")
    counts = by_term.agg(*sums, F.bool_or("indexed").alias("indexed"))
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_absent = _MAX_FORMS * toxic_total - toxic
    clean_absent = _MAX_FORMS * (total - toxic_total) - clean
    g = _g_statistic(toxic, clean, toxic_absent, clean_absent)
    meets_odds_ratio = toxic * clean_absent >= _MIN_ODDS_RATIO * clean * toxic_absent
    # Confidence decays steeply, so a term also found in clean texts must recur in a text to dominate.
    confidence = (toxic / (toxic + clean + 2)) ** 4
    score = (
        F.when(meets_odds_ratio & (g >= _MIN_G), confidence)
        .otherwise(0)
        .alias("telling")
    )
    features = counts.select("stem", "term", score).filter(
        "telling > 0 OR indexed AND stem = 0"
    )
    return features.toArrow().sort_by([("stem", "ascending"), ("term", "ascending")])


def _document_frequencies(documents: DataFrame, terms: Terms) -> np.ndarray:
    """Return each term's document frequency, followed by the number of documents with any words."""
    broadcast_terms = documents.sparkSession.sparkContext.broadcast(terms)
    num_terms = sum(map(len, terms.values()))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_text_slices(batches, 2 * SLICE_BYTES):
            row_ids, term_ids, _ = _term_counts(batch["text"], broadcast_terms.value)
            num_nonempty = np.count_nonzero(np.bincount(row_ids))
            yield np.append(
                np.bincount(term_ids[term_ids < num_terms], minlength=num_terms),
                num_nonempty,
            )

    return sum_vectors(documents.select("text"), count_documents, (num_terms + 1,))


def fit_term_space(
    documents: DataFrame, labelled: DataFrame, max_boost: float
) -> TermSpace:
    """Fit a term space for the ``indexed`` rows of ``labelled``, which must be bounded in size.

    A term's weight is its smoothed IDF over all documents, multiplied by up to ``max_boost`` if it
    is discriminative. Out-of-vocabulary words never contribute to a dot product and are weighted by
    the median IDF of the known terms.
    """
    features = _select_terms(labelled)
    terms = {
        n: features.filter(pc.field("stem") == n)["term"].combine_chunks()
        for n in STEM_LENGTHS
    }
    doc_freqs = _document_frequencies(documents, terms)
    idf = np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1
    weights = idf * (1 + (max_boost - 1) * features["telling"].to_numpy())
    return TermSpace(terms, np.append(weights, np.median(idf) if len(idf) else 1))
