"""Test positive-unlabeled learning against held-out labels, a known prior and its risk objective."""

from __future__ import annotations

import random
import string
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from quire.llm import queries
from quire.llm.lexicon import Lexicon
from quire.llm.quality import (
    fit_quality,
    measure,
    featurize_corpus,
    prior_weights,
    score_quality,
)
from quire.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def junk(seed: int) -> str:
    """Generate text corrupted by uppercasing, inserting symbols or repeating a single word."""
    text = prose(("junk", seed), 60)
    return [text.upper(), text.replace(" ", " ### "), f"{text.split()[0]} " * 60][
        seed % 3
    ]


GOOD_TEXTS = [prose(n, random.Random(n).randint(40, 120)) for n in range(700)]
TEXTS = [*GOOD_TEXTS, *map(junk, range(300))]
TRUSTED_COUNT = 300


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = spark.range(TRUSTED_COUNT, numPartitions=1).toDF("doc_id")
    return fit_quality(make_documents_df(spark, enumerate(TEXTS)), trusted_df)


def test_estimates_class_prior_and_detects_junk_without_negative_labels(model):
    scores = model.scores(measure(pa.array(TEXTS), model.lexicon))
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert (scores[TRUSTED_COUNT : len(GOOD_TEXTS)] > 0.5).mean() > 0.99
    assert scores[len(GOOD_TEXTS) :].max() < 0.1


def test_weights_match_gradient_descent_on_non_negative_risk(model):
    features = model.features(measure(pa.array(TEXTS), model.lexicon))
    prior_mean = prior_weights()

    def compute_risk(weights):
        margins = features @ weights
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        neg_risk = neg_loss.mean() - model.prior * neg_loss[:TRUSTED_COUNT].mean()
        penalty = 1e-3 * np.square(weights - prior_mean).sum() / 2
        return (
            model.prior * pos_loss[:TRUSTED_COUNT].mean() + max(0, neg_risk) + penalty,
            neg_risk,
        )

    weights, pos_weights = (
        prior_mean,
        model.prior * (np.arange(len(TEXTS)) < TRUSTED_COUNT) / TRUSTED_COUNT,
    )
    for learning_rate in np.geomspace(0.5, 0.001, 20_000):
        probs = 1 / (1 + np.exp(-features @ weights))
        margin_grad = (
            pos_weights * (probs - 1)
            + (compute_risk(weights)[1] > 0) * (1 / len(TEXTS) - pos_weights) * probs
        )
        weights = weights - learning_rate * (
            margin_grad @ features + 1e-3 * (weights - prior_mean)
        )

    perturbations = np.random.default_rng(0).normal(0, 0.02, (300, len(weights)))
    assert (
        compute_risk(model.weights)[0]
        < min(map(compute_risk, [weights, *model.weights + perturbations]))[0] + 1e-4
    )
    assert model.weights == pytest.approx(weights, abs=0.1)


def test_accuracy_on_held_out_labels_and_on_gibberish(spark, data_root, monkeypatch):
    def fit_and_capture(*args):
        fitted_models.append(fit_quality(*args))
        return fitted_models[0]

    fitted_models = []
    monkeypatch.setattr(queries, "fit_quality", fit_and_capture)
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores_df = queries.quality_scores(spark, f"{data_root}/sf0.1")
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert mean(row.predicted for row in rows if row.quality) > 0.99
    assert mean(row.predicted for row in rows if not row.quality) < 0.05

    # A substitution cipher preserves the text structure but makes the words unrecognizable.
    letters = "".join(random.Random(0).sample(string.ascii_lowercase, 26))
    gibberish = F.translate(
        "text", string.ascii_letters, letters + letters.upper()
    ).alias("text")
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter(
        "n_chars > 200"
    )
    assert (
        score_quality(docs_df.select(gibberish), fitted_models[0])
        .agg(F.max("score"))
        .first()[0]
        < 0.3
    )


def test_statistics_are_independent_of_batching():
    texts = ["a b a b", None, "b b", "", "B 1 #"]
    unbatched = np.vstack(
        [compute_text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert np.allclose(compute_text_statistics(pa.array(texts)), unbatched)
    assert not unbatched[[1, 3]].any()


def test_splits_texts_once_for_all_statistics(monkeypatch):
    split, calls = pc.ascii_split_whitespace, []
    monkeypatch.setattr(
        pc, "ascii_split_whitespace", lambda texts: calls.append(texts) or split(texts)
    )
    measure(
        pa.array(["One two", "Three"]), Lexicon(np.zeros((2, 1 << 19)), np.zeros(2))
    )
    assert len(calls) == 1


@pytest.mark.parametrize(
    "texts",
    [[None], ["A"], ["a", "", "Bc", None, "The THE the", "Ä ä\t1.\n", " ", "xyZ", "9"]],
)
def test_lexicon_scores_and_byte_ratios_match_reference(texts):
    values = np.random.default_rng(0).random((2, 1 << 19))
    stats = measure(pa.array(texts, pa.string()), Lexicon(values, np.zeros(2)))
    for text, row in zip(texts, stats, strict=True):
        data = (text or "").encode()
        word_hashes = [
            xxhash.xxh3_64_intdigest(word) >> 45 for word in data.lower().split()
        ]
        trigrams = [
            int.from_bytes(data[i : i + 3].lower()) for i in range(len(data) - 2)
        ]
        trigram_hashes = [trigram * 0x9E3779B1 % 2**32 >> 13 for trigram in trigrams]
        assert row[-2] == pytest.approx(
            values[0, word_hashes].sum() / (len(word_hashes) + 4)
        )
        assert row[-1] == pytest.approx(
            values[1, trigram_hashes].sum() / (len(trigram_hashes) + 24)
        )
        for ratio, char_class in zip(
            row[1:], [string.ascii_uppercase, string.digits, "\n", "."]
        ):
            assert ratio == sum(chr(byte) in char_class for byte in data) / max(
                len(data), 1
            )


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    trusted_df = make_documents_df(
        spark, [(4, None), (4, None), (None, None), (5, None), (99, None)]
    )
    result = score_quality(docs_df, fit_quality(docs_df, trusted_df)).collect()
    scores = {row.text: row.score for row in result}
    assert len(result) == len(EDGE_CASE_ROWS) and set(result[0].asDict()) == set(
        docs_df.columns
    )
    assert 0 <= scores[None] == scores[""] < scores[prose("twice")] <= 1


def test_scores_training_corpus_without_rereading_documents(spark, data_root):
    files = queries.quality_scores(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not [file for file in files if "documents.parquet" in file]


@pytest.mark.parametrize("given", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_featurized_corpus_scores_match_raw_text_scores(spark, given):
    docs_df = make_documents_df(spark, given)
    trusted_df = make_documents_df(
        spark, [(4, None), (4, None), (None, None), (5, None)]
    )
    corpus = featurize_corpus(docs_df)
    expected = score_quality(docs_df, fit_quality(docs_df, trusted_df, 0.6)).select(
        "doc_id", "score"
    )
    assert_same_rows(
        score_quality(corpus, fit_quality(corpus, trusted_df, 0.6)), expected
    )


def test_rejects_corpus_featurized_with_different_lexicon(spark, model):
    with pytest.raises(ValueError, match="another corpus"):
        score_quality(
            featurize_corpus(make_documents_df(spark, [(1, prose(1))])), model
        )


def test_empty_inputs(spark, model):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, prose(1))])
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(
        single_doc_df, fit_quality(empty_df, empty_df)
    ).first().score == pytest.approx(0.5)
