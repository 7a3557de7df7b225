"""A text quality classifier trained by positive-unlabelled learning (Kiryo et al. 2017).

Given the class prior ``p``, the fraction of good text in the corpus, the risk on the unlabelled
negatives can be estimated as ``U- - p * P-``: the loss of classifying the whole corpus as negative,
minus the contribution of its positives. An overfitted model can drive that estimate below zero, so
training minimises the non-negative risk ``p * P+ + max(0, U- - p * P-)``.

Under the logistic loss this is the maximum of two smooth convex functions, which Newton's method
minimises in about a dozen iterations. Each iteration is a full pass over the statistics of all
documents, without sampling. The prior ``p`` comes from best-bin estimation (Garg et al. 2021).

Features describe a text's structure and the familiarity of its words and spellings. The risk gives
no signal on kinds of gibberish absent from the corpus, so the L2 penalty is centred on prior weights
that score a text as negative when its words are far less familiar than those of the positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import sigmoid
from quire.llm.lexicon import TERM_KINDS, Lexicon
from quire.llm.tasks import map_partitions, sum_vectors, with_text_columns
from quire.llm.text_statistics import STATISTIC_COUNT, compute_text_statistics
from quire.llm.words import split_words
from quire.operators.joins import with_match_flag
from quire.sources.scratch import stage

_STATISTIC_COLUMNS = [
    f"statistic_{index}" for index in range(STATISTIC_COUNT + len(TERM_KINDS))
]
# Knots of the hinge features, in standard deviations on either side of the mean.
_KNOTS = (0.0, 2.0)
# Extra hinge for familiarity: its knot in standard deviations below the mean, and its prior weight.
_STRANGE_FROM, _PRESUMED_WEIGHT = 3.0, -8.0
_MIN_DEVIATION = 1e-3
_MAX_PASSES, _TOLERANCE = 40, 1e-5
# A ranker that overfits the positives would underestimate the class prior, so it is regularised
# with a penalty equivalent to this many positive rows.
_RANKER_ROWS = 100
_SCORE_BINS, _PRIOR_CONFIDENCE = 2_000, 0.9


def measure(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of statistics per text."""
    words = split_words(texts)
    return np.hstack(
        [compute_text_statistics(texts, words), lexicon.measure(texts, words)]
    )


def prior_weights() -> np.ndarray:
    """Return the initial weights, on which the L2 penalty is centred."""
    return np.append(
        np.zeros(2 * len(_KNOTS) * len(_STATISTIC_COLUMNS) + 1),
        [_PRESUMED_WEIGHT] * len(TERM_KINDS),
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hinge features of text statistics, standardised against the positives."""

    lexicon: Lexicon | None
    centre: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.centre) / self.deviation
        hinges = [
            np.maximum(sign * z_scores - knot, 0) for knot in _KNOTS for sign in (1, -1)
        ]
        unfamiliarity = np.log1p(
            np.maximum(-z_scores[:, STATISTIC_COUNT:] - _STRANGE_FROM, 0)
        )
        return np.hstack(
            [np.log1p(np.hstack(hinges)), np.ones((len(statistics), 1)), unfamiliarity]
        )

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return sigmoid((self.features(statistics) * self.weights).sum(axis=1))


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in _STATISTIC_COLUMNS])


def _sum_over_rows(
    df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum ``batch_fn(statistics, is_positive)`` over all record batches."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield batch_fn(
                _to_statistics_matrix(batch),
                batch["positive"].to_numpy(zero_copy_only=False),
            )

    return sum_vectors(df, compute_partial_sums, shape)


def _loss_and_derivatives(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed negative-class logistic loss, its gradient and its Hessian as one vector."""
    margins = features @ weights
    probabilities = sigmoid(margins)
    hessian = features.T * (probabilities * (1 - probabilities)) @ features
    return np.concatenate(
        [[np.logaddexp(0, margins).sum()], probabilities @ features, hessian.ravel()]
    )


@dataclass(frozen=True)
class _TrainingSet:
    """The statistics of all documents, with the total and positive row counts."""

    table: DataFrame
    rows: int
    positives: int

    def risks(self, model: QualityModel) -> np.ndarray:
        """Compute the value, gradient and Hessian of ``P+``, ``P-`` and ``U-``."""

        def compute_risk_terms(
            statistics: np.ndarray, is_positive: np.ndarray
        ) -> np.ndarray:
            features = model.features(statistics)
            parts = -features[is_positive], features[is_positive], features
            return np.stack(
                [_loss_and_derivatives(part, model.weights) for part in parts]
            )

        row_counts = np.array([[self.positives], [self.positives], [self.rows]])
        num_weights = len(model.weights)
        return (
            _sum_over_rows(
                self.table, compute_risk_terms, 3, 1 + num_weights + num_weights**2
            )
            / row_counts
        )

    def minimise(
        self, model: QualityModel, coefficients: np.ndarray, ridge: float
    ) -> QualityModel:
        """Minimise ``a + max(0, b)`` plus the L2 penalty, where ``a, b = coefficients @ risks``."""
        num_weights = len(model.weights)
        best_risk = np.inf
        step = np.zeros(num_weights)
        multiplier = 1.0
        for _ in range(_MAX_PASSES):
            candidate = replace(model, weights=model.weights + step)
            (a, b), gradients, hessians = np.hsplit(
                coefficients @ self.risks(candidate), [1, num_weights + 1]
            )
            weight_delta = candidate.weights - prior_weights()
            risk = a[0] + max(0, b[0]) + ridge * weight_delta @ weight_delta / 2
            if risk > best_risk + _TOLERANCE:
                step = step / 2
                continue
            model = candidate
            improvement = best_risk - risk
            best_risk = risk
            if improvement < _TOLERANCE:
                break
            gradients[0] += ridge * weight_delta
            hessian = (hessians[0] + multiplier * hessians[1]).reshape(
                num_weights, num_weights
            ) + ridge * np.eye(num_weights)
            direction_a, direction_b = np.linalg.solve(hessian, gradients.T).T
            # Choose the multiplier of b so that the step reaches the kink at b = 0, clipped to [0, 1].
            curvature = max(gradients[1] @ direction_b, 1e-12)
            multiplier = np.clip((b[0] - gradients[1] @ direction_a) / curvature, 0, 1)
            step = -direction_a - multiplier * direction_b
        return model

    def class_prior(self, ranker: QualityModel) -> float:
        """Estimate the class prior by best-bin estimation.

        Divides the fraction of the corpus above a score threshold by the fraction of positives
        above it, at the threshold that minimises the upper confidence bound of this ratio.
        """

        def compute_histograms(
            statistics: np.ndarray, is_positive: np.ndarray
        ) -> np.ndarray:
            bins = ((1 - ranker.scores(statistics)) * (_SCORE_BINS - 1)).astype(int)
            return np.stack(
                [
                    np.bincount(b, minlength=_SCORE_BINS)
                    for b in (bins[is_positive], bins)
                ]
            )

        counts_above = _sum_over_rows(
            self.table, compute_histograms, 2, _SCORE_BINS
        ).cumsum(axis=1)
        positive_fraction, corpus_fraction = (counts_above / counts_above[:, -1:])[
            :, counts_above[0] > 0
        ]
        error_bound = np.sqrt(
            np.log(4 / (1 - _PRIOR_CONFIDENCE)) / (2 * counts_above[:, -1])
        ).sum()
        best_bin = np.argmin((corpus_fraction + error_bound) / positive_fraction)
        return min(1.0, corpus_fraction[best_bin] / positive_fraction[best_bin])


def _compute_statistics(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)
    schema = ", ".join(f"{name} double" for name in _STATISTIC_COLUMNS)
    texts = documents.select("doc_id", "text")
    return with_text_columns(
        texts,
        lambda batch: measure(batch, broadcast_lexicon.value).T.copy(),
        schema,
        keep_text=False,
    )


@dataclass(frozen=True)
class FeaturizedCorpus:
    """The lexicon of a corpus, and a table of each document's ``doc_id`` and statistics."""

    lexicon: Lexicon
    table: DataFrame


def featurize_corpus(documents: DataFrame) -> FeaturizedCorpus:
    """Compute and stage the text statistics once, for reuse in both training and scoring."""
    lexicon = Lexicon.of(documents)
    return FeaturizedCorpus(lexicon, stage(_compute_statistics(documents, lexicon)))


def fit_quality(
    documents: DataFrame | FeaturizedCorpus,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = 1e-3,
) -> QualityModel:
    """Fit a model with the ``doc_id`` values in ``trusted`` as positives and all rows as unlabelled.

    The trusted documents should be a representative sample of the good ones. ``prior``, the fraction
    of good documents, is estimated if omitted. Null ids are never positive, and duplicates count
    once per occurrence. If there are no positives, the model scores every text 0.5.
    """
    if isinstance(documents, FeaturizedCorpus):
        lexicon = documents.lexicon
        statistics_df = documents.table
    else:
        lexicon = Lexicon.of(documents)
        statistics_df = _compute_statistics(documents, lexicon)
    positives_df = trusted.filter("doc_id IS NOT NULL")
    training_df = stage(
        with_match_flag(statistics_df, positives_df, ["doc_id"], "positive").drop(
            "doc_id"
        )
    )
    positive_statistics = [
        F.when(F.col("positive"), F.col(name)) for name in _STATISTIC_COLUMNS
    ]
    num_rows, num_positives, mean, stddev = training_df.agg(
        F.count("*"),
        F.count_if("positive"),
        F.array(*[F.nvl(F.avg(column), F.lit(0.0)) for column in positive_statistics]),
        F.array(
            *[
                F.greatest(F.stddev_pop(c), F.lit(_MIN_DEVIATION))
                for c in positive_statistics
            ]
        ),
    ).first()
    # Attach the lexicon after training to avoid sending it to the executors on every iteration.
    initial_model = QualityModel(
        None, np.array(mean), np.array(stddev), prior_weights()
    )
    if not num_positives:
        return replace(
            initial_model, lexicon=lexicon, weights=0 * initial_model.weights
        )

    training_set = _TrainingSet(training_df, num_rows, num_positives)
    if prior is None:
        positive_vs_unlabelled_risk = np.array([[0.5, 0, 0], [0, 0, 0.5]])
        penalty = ridge + _RANKER_ROWS / num_positives
        prior = training_set.class_prior(
            training_set.minimise(initial_model, positive_vs_unlabelled_risk, penalty)
        )
    non_negative_risk = np.array([[prior, 0, 0], [0, -prior, 1]])
    fitted_model = training_set.minimise(initial_model, non_negative_risk, ridge)
    return replace(fitted_model, lexicon=lexicon, prior=float(prior))


def _score_featurized(corpus: FeaturizedCorpus, model: QualityModel) -> DataFrame:
    if corpus.lexicon is not model.lexicon:
        raise ValueError(
            "the model was learnt from another corpus; score the texts instead"
        )
    scorer = replace(model, lexicon=None)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [batch["doc_id"], scorer.scores(_to_statistics_matrix(batch))]

    id_field = corpus.table.select("doc_id").schema.toDDL()
    return map_partitions(corpus.table, score_batches, f"{id_field}, score double")


def score_quality(
    documents: DataFrame | FeaturizedCorpus, model: QualityModel
) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that each text is good quality.

    A null text is scored as an empty string, and long texts are not truncated. Each row is scored
    independently, from its text alone. Input columns are preserved, except that an existing
    ``score`` is replaced. Empty input gives empty output.

    Passing the ``FeaturizedCorpus`` that the model was trained on returns the same scores as
    ``doc_id`` and ``score`` columns, without rereading the texts.
    """
    if isinstance(documents, FeaturizedCorpus):
        return _score_featurized(documents, model)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        return [
            broadcast_model.value.scores(measure(texts, broadcast_model.value.lexicon))
        ]

    return with_text_columns(documents, score_texts, "score double")
