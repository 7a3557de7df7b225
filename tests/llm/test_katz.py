"""The distributed language model against a plain one made of dictionaries."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import queries
from quire.llm.katz import KatzModel, fit_katz, good_turing_discounts, score_documents
from quire.llm.sharded import unpack_keys, messages, unpack_values
from quire.llm.token_blocks import encode_corpus
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.followers[history[start:]][word] += 1
        counts_of_counts = defaultdict(Counter)
        for history, word_counts in self.followers.items():
            counts_of_counts[len(history)].update(word_counts.values())
        self.ratios = {
            length: good_turing_discounts(np.array([histogram[r] for r in range(7)]))
            for length, histogram in counts_of_counts.items()
        }
        self.context = cache(self.context)

    def events(self, text):
        words = ["start"] * (self.order - 1) + tokens(text)
        ends = range(self.order - 1, len(words))
        return [(tuple(words[end - self.order + 1 : end]), words[end]) for end in ends]

    def context(self, history):
        """Return the probabilities of words observed after ``history`` and its backoff weight."""
        word_counts = self.followers[history]
        discounts = self.ratios[len(history)]
        total = word_counts.total() + all(count > 5 for count in word_counts.values())
        probs = {
            word: discounts[min(count, 6)] * count / total
            for word, count in word_counts.items()
        }
        lower_order_mass = (
            math.fsum(self.probability(history[1:], word) for word in word_counts)
            if history
            else 0
        )
        return probs, (1 - math.fsum(probs.values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        probs, alpha = self.context(history)
        return probs.get(word) or alpha * (
            self.probability(history[1:], word) if history else 1
        )

    def row(self, text):
        counts, words = self.followers[()], tokens(text)
        smoothed_total = counts.total() + len(counts) + 1
        return (
            len(words),
            sum(word in counts for word in words),
            sum(math.log10((counts[word] + 1) / smoothed_total) for word in words),
            sum(math.log10(self.probability(*event)) for event in self.events(text)),
        )


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randint(0, 30) for _ in range(count)]
    return [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(n)) for n in lengths
    ]


def test_good_turing_discounts_match_hand_computed_values():
    # With k = 2: 3 * n3 / n1 = 0.3, r*(1) = 0.6 and r*(2) = 1.
    discounts = good_turing_discounts(np.array([0, 100, 30, 10]))
    assert discounts == pytest.approx([1, 0.3 / 0.7, 0.2 / 0.7, 1])
    assert good_turing_discounts(np.array([0, 0, 4, 0])) == pytest.approx(
        [1, 0.5, 0.75, 1]
    )


@pytest.mark.parametrize("order", [1, 3])
def test_reloaded_model_matches_normalized_reference(spark, order, tmp_path):
    train_texts = [*generate_zipf_texts(0, 150), *["always followed"] * 9]
    eval_texts = [*generate_zipf_texts(1, 40), "always otherwise", "never seen"]
    reference = ReferenceKatzModel(train_texts, order)
    for history in [h for text in eval_texts[-6:] for h, _ in reference.events(text)]:
        mass = sum(
            reference.probability(history, word)
            for word in [*reference.followers[()], "unknown"]
        )
        assert mass == pytest.approx(1, abs=1e-12)

    corpus = encode_corpus(
        make_documents_df(spark, enumerate(train_texts)), block_tokens=400
    )
    fit_katz(corpus, order, shard_keys=150).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    eval_df = make_documents_df(spark, enumerate(eval_texts))
    result = sorted(score_documents(encode_corpus(eval_df), model).collect())

    assert corpus.blocks.count() > 3 and all(
        table.shards > 1 for table, _ in model.tables
    )
    assert [row[1:] for row in result] == [
        pytest.approx(reference.row(t), rel=1e-10) for t in eval_texts
    ]


@pytest.mark.parametrize("shards", [1, 80, 1 << 30])
@pytest.mark.parametrize("count", [0, 5_000])
def test_shard_messages_round_trip_for_any_run_length(count, shards):
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(0, 1 << 64, count, np.uint64))
    values = rng.random((3, count))
    packed = pa.concat_tables(
        [messages(block, keys, values, shards) for block in range(2)]
    )
    assert np.array_equal(unpack_keys(packed), np.tile(keys, 2))
    assert np.array_equal(unpack_values(packed, 3), np.tile(values, 2))


def test_small_model_scores_large_corpus_in_multiple_tasks(spark, in_several_tasks):
    train_texts = generate_zipf_texts(0, 20)
    eval_texts = generate_zipf_texts(1, 200)
    model = fit_katz(encode_corpus(make_documents_df(spark, enumerate(train_texts))))
    corpus = encode_corpus(
        make_documents_df(spark, enumerate(eval_texts)), block_tokens=200
    )

    result = sorted(score_documents(corpus, model, shard_keys=50).collect())

    reference = ReferenceKatzModel(train_texts, 2)
    assert [row[1:] for row in result] == [
        pytest.approx(reference.row(t), rel=1e-10) for t in eval_texts
    ]
    assert {table.shards for table, _ in model.tables} == {1}
    assert all(
        len(lookup_df.inputFiles()) >= 3 for lookup_df in corpus._answers.values()
    )


def test_sample_corpus_matches_reference(spark, data_root):
    rows = sorted(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    )
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in rows]
    reference = ReferenceKatzModel(
        [row.text for row, is_held_out in zip(rows, held_out) if not is_held_out], 2
    )

    result = sorted(
        queries.language_model_scores(spark, f"{data_root}/sf0.001").collect()
    )

    assert [row.held_out for row in result] == held_out
    assert {row.train_tokens for row in result} == {reference.followers[()].total()}
    scores = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in result]
    assert scores == [pytest.approx(reference.row(row.text), rel=1e-10) for row in rows]
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_handles_edge_case_rows(spark, in_several_tasks):
    corpus = encode_corpus(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        F.col("doc_id") != 6,
    )
    result = score_documents(corpus, fit_katz(corpus)).collect()
    reference = ReferenceKatzModel(
        [text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (None, 6)], 2
    )
    assert len(result) == len(EDGE_CASE_ROWS)
    for doc_id, text in EDGE_CASE_ROWS:
        assert pytest.approx(reference.row(text)) in [
            row[1:] for row in result if row.doc_id == doc_id
        ]


def test_handles_empty_corpus(spark):
    empty_corpus = encode_corpus(make_documents_df(spark, []))
    model = fit_katz(empty_corpus)
    assert score_documents(empty_corpus, model).collect() == []
    single_doc_corpus = encode_corpus(make_documents_df(spark, [(1, "a b")]))
    assert score_documents(single_doc_corpus, model).collect() == [(1, 3, 0, 0.0, 0.0)]
