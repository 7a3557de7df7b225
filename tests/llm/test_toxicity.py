"""Test block-max search against a matrix product and toxicity scores against held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest

from quire.llm import queries
from quire.llm.block_max import BlockMaxIndex, SparseRows
from quire.llm.toxicity import SamplingConfig, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

# Insults made up for the tests.
INSULTS = ["grumblewort", "snarkling", "muckwit", "blatherhog"]


def make_toxic_text(seed: int) -> str:
    return f"{prose(seed, 80)} {' '.join(random.Random(seed).choices(INSULTS, k=3))}"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


@pytest.mark.parametrize(("vectors", "k"), [(500, 7), (5, 7), (0, 2)])
def test_search_returns_exact_top_k(vectors, k):
    rng = np.random.default_rng(0)
    corpus, query = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) for n in (vectors, 90)
    )

    rows, scores = BlockMaxIndex(to_sparse_rows(corpus), 30, block_size=16).search(
        to_sparse_rows(query), k
    )

    products = np.hstack([query @ corpus.T, np.zeros((90, k))])
    assert np.array_equal(scores, -np.sort(-products)[:, :k])
    assert np.array_equal(scores, np.take_along_axis(products, rows, 1))
    assert np.array_equal(rows == -1, scores == 0)
    assert np.array_equal(
        rows[scores > 0], np.argsort(-products, kind="stable")[:, :k][scores > 0]
    )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.linspace(0.1, 1, 640)[:, None]), 1, block_size=64
    )
    for block in index.blocks[:9]:
        monkeypatch.setattr(block, "products", None)
    assert index.search(to_sparse_rows(np.ones((1, 1))), 2)[0].tolist() == [[639, 638]]


def test_accuracy_and_calibration_on_held_out_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert mean(row.predicted for row in rows if row.toxic) > 0.9
    assert mean(row.predicted for row in rows if not row.toxic) < 0.005
    assert mean((row.score - row.toxic) ** 2 for row in rows) < 0.015


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else prose(n, 80)) for n in range(100, 260)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [(100, 0), (101, None), (None, 1), (999, 1), (1, 0), (4, 0), (5, 0)]
    return fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])),
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1),
    )


def test_evidence_lists_nearest_examples(spark, model):
    toxic, clean = sorted(
        score_toxicity(
            make_documents_df(spark, [(1, make_toxic_text(1)), (2, prose(2))]), model
        ).collect()
    )
    assert clean.score < 0.1 < 0.9 < toxic.score
    assert [(hit.example_id % 4, hit.toxic_share) for hit in toxic.evidence] == [
        (0, 1.0)
    ] * 3
    assert 0 < clean.evidence[0].similarity < 0.2


def test_duplicate_of_example_matches_it_regardless_of_vocabulary(spark):
    docs_df = make_documents_df(
        spark, [(n, make_toxic_text(n) if n < 20 else prose(n)) for n in range(80)]
    )
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id <= 20) AS toxic")
    )
    duplicate = score_toxicity(
        make_documents_df(spark, [(99, prose(20).upper())]), model
    ).first()
    assert duplicate.evidence[0] == (20, pytest.approx(1), 1) and duplicate.score > 0.9


def test_neighbours_and_scores_match_reference_tf_idf(spark):
    rng = random.Random(0)
    words = prose("vocabulary", 400).split()
    zipf_weights = [1 / rank for rank in range(1, 401)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.randint(20, 90)))
        for _ in range(640)
    ]
    texts[-1] += " unheard of"
    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = docs_df.filter("doc_id < 600").selectExpr(
        "doc_id", "int(doc_id % 3 = 0) AS toxic"
    )

    model = fit_toxicity(docs_df, labels_df, emphasis=1)
    result = score_toxicity(
        docs_df.filter("doc_id >= 590"), model, evidence=15
    ).collect()

    doc_freqs = Counter(word for text in texts for word in set(text.split()))
    vocabulary = {word for text in texts[:600] for word in text.split()}
    idf = {word: math.log(641 / (1 + doc_freqs[word])) + 1 for word in vocabulary}
    idf = dict.fromkeys(doc_freqs, median(idf.values())) | idf
    term_freqs = [Counter(text.split()) for text in texts]
    vectors = np.array(
        [[tf[word] ** 0.5 * idf[word] for word in idf] for tf in term_freqs]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in result:
        cosines = vectors[:600] @ vectors[row.doc_id]
        nearest = np.argsort(-cosines)[:15]
        weights = cosines[nearest] / (1.05 - cosines[nearest])
        logit = np.polyval(
            model.calibration, weights[nearest % 3 == 0].sum() / (weights.sum() + 15)
        )
        assert [hit.example_id for hit in row.evidence] == nearest.tolist()
        assert [hit.similarity for hit in row.evidence] == pytest.approx(
            cosines[nearest]
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), rel=1e-4)


def test_handles_edge_case_rows(spark, model):
    long_toxic_text = " ".join([prose(0, 5_000), *INSULTS * 50])
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (None, long_toxic_text)])
    )
    result = score_toxicity(docs_df, model).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 1 and set(result[0].asDict()) == set(
        docs_df.columns
    )
    assert all(
        (row.score > 0.9 if row.text == long_toxic_text else 0 < row.score < 0.1)
        for row in result
    )


@pytest.mark.parametrize(
    ("sampling", "examples"),
    [
        (SamplingConfig(max_labelled=10), 10),
        (SamplingConfig(max_examples=10), 8),
        (SamplingConfig(30, 30, 450), 4),
    ],
)
def test_sampling_limits_example_count(spark, sampling, examples):
    docs_df = make_documents_df(spark, [(n, f"{n:100d}") for n in range(30)])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 3) AS toxic")
    assert fit_toxicity(docs_df, labels_df, sampling).examples.sum() == examples


def test_document_frequencies_include_unlabelled_documents(spark):
    docs_df = make_documents_df(
        spark, [(n, prose(n) + " muckwit" * (n % 2 or n >= 60)) for n in range(200)]
    )
    labels_df = docs_df.filter("doc_id < 60").selectExpr(
        "doc_id", "doc_id % 2 AS toxic"
    )
    space = fit_toxicity(docs_df, labels_df, emphasis=1).space
    term_index = space.terms[0].to_pylist().index("muckwit")
    assert space.weights[term_index] == pytest.approx(np.log(201 / 171) + 1)


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    assert score_toxicity(empty_df, model).collect() == []
    empty_model = fit_toxicity(empty_df, empty_df.selectExpr("doc_id", "1 AS toxic"))
    assert (
        score_toxicity(make_documents_df(spark, [(1, make_toxic_text(1))]), empty_model)
        .first()
        .score
        < 0.02
    )
