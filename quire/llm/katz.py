"""An n-gram language model with Good-Turing discounts and backoff (Katz 1987).

    P(w | h) = d(c(hw)) * c(hw) / c(h)     if hw was seen,
               alpha(h) * P(w | h')        if not, h' being h without its first word.

``alpha(h)`` hands what the discounts freed to the unseen words, so that every context sums to 1.
Below the unigrams stands one class for all unknown words. A context whose counts are all too large
to be discounted would free nothing, and counts one observation more instead. No count is cut off,
and neither the vocabulary nor any other table is broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quire.llm.arrays import count_values
from quire.llm.sharded import (
    MESSAGE_SCHEMA,
    SHARD_SCHEMA,
    ShardedTable,
    messages,
    sum_by_key,
    unpack_values,
)
from quire.llm.tasks import Columns, map_partitions
from quire.llm.token_blocks import TokenBlock, NGram, TokenCorpus, factorize_keys
from quire.sources.files import Location

GramLookup = Callable[[NGram], np.ndarray]
KEYS_PER_SHARD = 2_000_000
_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute Katz's ratios ``d(r)`` from the number of n-grams seen ``r`` times, up to ``k + 1``.

    The last ratio is 1 and applies to all counts above ``k``. Where counts are too sparse or uneven
    to give a ratio between 0 and 1, fall back to an absolute discount of 0.5.
    """
    r = np.arange(1, len(counts_of_counts) - 1)
    n = counts_of_counts.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (len(n) - 1) * n[-1] / n[1]
        ratios = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
    return np.concatenate(
        [[1], np.where((ratios > 0) & (ratios < 1), ratios, 1 - 0.5 / r), [1]]
    )


@dataclass(frozen=True)
class KatzEstimator:
    """The few global parameters every task needs; ``discounts[n - 1]`` applies to order ``n``."""

    discounts: list[np.ndarray]
    tokens: int
    vocabulary: int
    freed_unigrams: float

    def ratios(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order - 1].take(counts.astype(np.int64), mode="clip")

    def probabilities(self, order: int, lookup: GramLookup) -> np.ndarray:
        """Return the probability of each token given the preceding ``order - 1`` words."""
        if order == 1:
            total = self.tokens + (not self.freed_unigrams)
            backoff_probs = (self.freed_unigrams or 1) / total
        else:
            backoff_probs = self.probabilities(order - 1, lookup)
            total, alpha = lookup(NGram(order, context=True))
            backoff_probs *= np.where(total > 0, alpha, 1)
        (counts,) = lookup(NGram(order))
        discounted_probs = self.ratios(order, counts) * counts / np.maximum(total, 1)
        return np.where(counts > 0, discounted_probs, backoff_probs)

    def context_sums(
        self, block: TokenBlock, lookup: GramLookup, order: int, shards: int
    ) -> pa.Table:
        """Sum each context's count, leftover count and lower-order mass of its seen continuations.

        An n-gram seen ``c`` times adds ``1 / c`` of its contribution at each occurrence.
        """
        train_mask = block.in_training()
        lower_order_probs = self.probabilities(order - 1, lookup)[train_mask]
        counts = lookup(NGram(order))[0][train_mask]
        keys, codes = factorize_keys(block.keys(NGram(order, context=True))[train_mask])
        contributions = None, 1 - self.ratios(order, counts), lower_order_probs / counts
        sums = np.stack([np.bincount(codes, weights) for weights in contributions])
        return messages(block.number, keys, sums, shards)

    def score(self, block: TokenBlock, lookup: GramLookup) -> pa.Table:
        scores = block.per_document(
            np.log10(self.probabilities(len(self.discounts), lookup))
        )
        (counts,) = lookup(NGram(1))
        add_one_probs = (counts + 1) / (self.tokens + self.vocabulary + 1)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": block.per_document((counts > 0).astype(np.int64)),
                "base_score": block.per_document(np.log10(add_one_probs)),
                "score": scores,
            }
        )


@dataclass(frozen=True)
class KatzModel:
    """A count table per order, plus a table of context counts and ``alpha`` for orders 2 and up."""

    estimator: KatzEstimator
    tables: list[tuple[ShardedTable, NGram]]

    def save(self, path: str) -> None:
        """Write the tables, partitioned by shard, and then their metadata to a new directory."""
        for index, (table, _) in enumerate(self.tables):
            table.rows.write.partitionBy("shard").parquet(f"{path}/table-{index}")
        layout = [(table.shards, table.width, ngram) for table, ngram in self.tables]
        metadata = json.dumps(
            [astuple(self.estimator), layout], default=np.ndarray.tolist
        )
        spark = self.tables[0][0].rows.sparkSession
        Location(spark, f"{path}/{_METADATA_FILE}").create(metadata.encode())

    @staticmethod
    def load(spark: SparkSession, path: str) -> KatzModel:
        metadata_file = Location(spark, f"{path}/{_METADATA_FILE}")
        (discounts, *totals), layout = json.loads(
            metadata_file.head(metadata_file.size())
        )
        reader = spark.read.schema(SHARD_SCHEMA)
        tables = [
            (
                ShardedTable(reader.parquet(f"{path}/table-{index}"), shards, width),
                NGram(*ngram),
            )
            for index, (shards, width, ngram) in enumerate(layout)
        ]
        return KatzModel(KatzEstimator([*map(np.array, discounts)], *totals), tables)


def _count_ngrams(block: TokenBlock, order: int, shards: int) -> pa.Table:
    keys, counts = count_values(block.keys(NGram(order))[block.in_training()])
    return messages(block.number, keys, counts[None], shards)


def _counts_of_counts(table: ShardedTable, max_count: int) -> tuple[np.ndarray, int]:
    """Return a histogram of n-gram counts clipped to ``max_count``, and the sum of all counts."""

    def compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for index in range(len(batch)):
                counts = unpack_values(batch.slice(index, 1), 1)[0]
                bins = np.minimum(counts, max_count).astype(np.int64)
                yield np.arange(bins.max() + 1), np.bincount(bins), np.bincount(
                    bins, counts
                )

    packed_counts = table.rows.select("size", "values")
    partials = map_partitions(
        packed_counts, compute_histograms, "times long, n long, sum double"
    )
    histogram = np.zeros(max_count + 1, np.int64)
    total = 0
    for count, n, occurrences in partials.groupBy("times").sum("n", "sum").collect():
        histogram[count], total = n, total + int(occurrences)
    return histogram, total


def _backoff_weights(sums: np.ndarray) -> np.ndarray:
    count, leftover, lower_order_mass = sums
    pseudocount = leftover == 0
    total = count + pseudocount
    return np.stack([total, (leftover + pseudocount) / total / (1 - lower_order_mass)])


def fit_katz(
    corpus: TokenCorpus,
    order: int = 2,
    max_discounted: int = 5,
    shard_keys: int = KEYS_PER_SHARD,
) -> KatzModel:
    """Count the n-grams of all training documents up to ``order``, and derive the backoff weights.

    Counts up to ``max_discounted`` are discounted. Tables are sharded so that each shard receives
    at most about ``shard_keys`` keys. Unless saved, they are lost when the Spark application ends.
    """
    if order < 1 or max_discounted < 1:
        raise ValueError("order and max_discounted must be positive")

    counts, histograms = [], []
    for n in range(1, order + 1):
        shards = corpus.groups(NGram(n), shard_keys)
        partial_counts = corpus.send(partial(_count_ngrams, order=n, shards=shards))
        counts.append(sum_by_key(partial_counts, shards, 1))
        histograms.append(_counts_of_counts(counts[-1], max_discounted + 2))
    discounts = [good_turing_discounts(histogram[:-1]) for histogram, _ in histograms]
    unigram_histogram, train_tokens = histograms[0]
    leftover = float(
        unigram_histogram[:-1] * np.arange(max_discounted + 2) @ (1 - discounts[0])
    )
    estimator = KatzEstimator(
        discounts, train_tokens, int(unigram_histogram.sum()), leftover
    )

    tables = [(counts[0], NGram(1))]
    for n in range(2, order + 1):
        tables.append((counts[n - 1], NGram(n)))
        shards = corpus.groups(NGram(n, context=True), shard_keys)
        sum_contexts = partial(estimator.context_sums, order=n, shards=shards)
        sums = corpus.join(tables, sum_contexts, MESSAGE_SCHEMA, shard_keys)
        tables.append(
            (sum_by_key(sums, shards, 3, _backoff_weights), NGram(n, context=True))
        )
    return KatzModel(estimator, tables)


def score_documents(
    corpus: TokenCorpus, model: KatzModel, shard_keys: int = KEYS_PER_SHARD
) -> DataFrame:
    """Return one row per document of any corpus, with its log10 probability as ``score``.

    ``n_tokens`` counts the words plus the end-of-document token, ``n_known`` counts those seen in
    training, and ``base_score`` is the log10 probability under an add-one smoothed unigram model.
    A null or empty text has only the end token. Duplicate rows and rows without an id are counted
    and scored normally, and other columns are ignored. A model trained on no text has an empty
    vocabulary and scores every text as 0. Very long texts are not truncated, and empty input
    returns no rows.

    Lookups against a shard are split across tasks if they would exceed ``shard_keys`` keys.
    """
    return corpus.join(model.tables, model.estimator.score, _SCORES_SCHEMA, shard_keys)
