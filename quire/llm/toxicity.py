"""k-nearest-neighbour toxicity scoring against labelled examples.

Neighbour search is exact and uses cosine similarity over ``term_space`` vectors. Votes are
distance-weighted and calibrated to probabilities by Platt scaling, fitted on leave-one-out votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_row_indices,
    sigmoid,
)
from quire.llm.block_max import BlockMaxIndex, SparseRows
from quire.llm.tasks import Columns, map_partitions, iter_text_slices, with_text_columns
from quire.llm.term_space import TermSpace, fit_term_space
from quire.sources.scratch import stage

# Avoids division by zero when a text is identical to an example.
_DISTANCE_FLOOR = 0.05
# Weight of a non-toxic prior added to every vote, so distant neighbours alone cannot decide it.
_CLEAN_PRIOR_WEIGHT = 15.0
# Platt scaling slope and intercept used before calibration.
_DEFAULT_PLATT_PARAMS = (16.0, -4.0)
_EVIDENCE_SCHEMA = (
    "array<struct<example_id: long, similarity: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the labelled sample, which also bound the data that is collected and broadcast.

    Discriminative terms are learnt from ``max_labelled`` rows, sampled by id hash. The first of
    those are indexed as examples, up to ``max_examples`` and ``max_example_bytes`` of untruncated
    text. Both limits are split evenly between the two labels, since toxic texts are rare.
    """

    max_labelled: int = 20_000
    max_examples: int = 4_000
    max_example_bytes: int = 16 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model over indexed examples. Duplicate texts share an entry and its top-k slots."""

    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = _DEFAULT_PLATT_PARAMS

    def _members(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and toxic example counts per entry, or 0 for the padding index -1."""
        return np.append(self.examples, 0)[entries], np.append(self.toxic, 0)[entries]

    def _vote(
        self, similarity: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray
    ) -> np.ndarray:
        """Return the toxic fraction of the nearest examples' distance-weighted votes."""
        slots = np.diff(
            np.minimum(n_examples.cumsum(axis=1), self.neighbours), axis=1, prepend=0
        )
        weights = slots * similarity / (1 - similarity + _DISTANCE_FLOOR)
        toxic_weight = (weights * n_toxic / np.maximum(n_examples, 1)).sum(axis=1)
        return toxic_weight / (weights.sum(axis=1) + _CLEAN_PRIOR_WEIGHT)

    def left_out_votes(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield leave-one-out votes, labels and example counts for the entries, once per label."""
        query_entries = pc.index_in(batch["id"], pa.array(self.example_ids)).to_numpy()
        vectors = self.space.vectors(batch["text"])
        entries, similarity = self.index.search(vectors, self.neighbours + 1)
        (n_examples, n_toxic), is_self = (
            self._members(entries),
            entries == query_entries[:, None],
        )
        for label, count in enumerate(
            [
                self.examples[query_entries] - self.toxic[query_entries],
                self.toxic[query_entries],
            ]
        ):
            votes = self._vote(
                similarity, n_examples - is_self, n_toxic - label * is_self
            )
            yield votes, np.full(len(query_entries), label), count

    def assess(self, texts: pa.Array, evidence: int) -> Columns:
        """Return each text's toxicity score and up to ``evidence`` of its nearest entries."""
        entries, similarity = self.index.search(
            self.space.vectors(texts), self.neighbours
        )
        slope, intercept = self.calibration
        scores = sigmoid(
            slope * self._vote(similarity, *self._members(entries)) + intercept
        )
        is_evidence = (entries >= 0) & (np.arange(self.neighbours) < evidence)
        nearest = entries[is_evidence]
        evidence_structs = pa.StructArray.from_arrays(
            [
                self.example_ids[nearest],
                similarity[is_evidence],
                self.toxic[nearest] / self.examples[nearest],
            ],
            ["example_id", "similarity", "toxic_share"],
        )
        return scores, to_list_array(
            sizes_to_bounds(is_evidence.sum(axis=1)), evidence_structs
        )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Sample labelled texts for training, flagging those chosen as examples with ``indexed``."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = stage(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(sampling.max_labelled)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = stage(texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))

    label_window = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"))
    size = F.nvl(F.octet_length("text"), F.lit(0))
    byte_limit = sampling.max_example_bytes // 2
    within_limits = (F.count("*").over(label_window) <= sampling.max_examples // 2) & (
        F.sum("size").over(label_window) <= byte_limit
    )
    sizes = labelled.select("doc_id", "toxic", size.alias("size")).filter(
        F.col("size") <= byte_limit
    )
    indexed_flags = stage(sizes.select("doc_id", within_limits.alias("indexed")))
    return labelled.join(F.broadcast(indexed_flags), "doc_id", "left").fillna(
        False, "indexed"
    )


def _build_model(
    entries: DataFrame, space: TermSpace, neighbours: int
) -> ToxicityModel:
    def vectorize(texts: pa.Array) -> Columns:
        vectors = space.vectors(texts)
        frequency_order = np.argsort(
            vectors.weights / space.weights[vectors.terms], kind="stable"
        )
        top_terms = np.zeros(len(vectors), np.int32)
        top_terms[bounds_to_row_indices(vectors.bounds)[frequency_order]] = (
            vectors.terms[frequency_order]
        )
        flat_arrays = vectors.terms.astype(np.int32), vectors.weights
        return top_terms, *(
            to_list_array(vectors.bounds, values) for values in flat_arrays
        )

    schema = "commonest int, axes array<int>, weights array<double>"
    table = with_text_columns(entries, vectorize, schema, keep_text=False).toArrow()
    # Cluster by label and most frequent term (a proxy for language) to tighten block-max bounds.
    table = table.sort_by(
        [(name, "ascending") for name in ("toxic", "commonest", "id")]
    )
    bounds = sizes_to_bounds(pc.list_value_length(table["axes"]).to_numpy())
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("axes", "weights")
    )
    index = BlockMaxIndex(SparseRows(bounds, terms, weights), len(space.weights))
    entry_columns = [
        table[name].to_numpy().astype(np.int64) for name in ("id", "examples", "toxic")
    ]
    return ToxicityModel(space, index, *entry_columns, neighbours)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic slope and intercept, weakly regularized towards ``_DEFAULT_PLATT_PARAMS``."""
    n_toxic = weights[labels == 1].sum()
    n_clean = weights[labels == 0].sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array(_DEFAULT_PLATT_PARAMS)
    params, penalty = prior, 0.01
    for _ in range(100):
        predicted = sigmoid(inputs @ params)
        gradient = inputs.T @ (weights * (predicted - targets)) + penalty * (
            params - prior
        )
        hessian = inputs.T * (
            weights * predicted * (1 - predicted)
        ) @ inputs + penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(1.0, np.abs(step).max())
    return float(params[0]), float(params[1])


def _fit_calibration(
    model: ToxicityModel, entries: DataFrame, labelled: DataFrame
) -> tuple[float, ...]:
    """Fit Platt scaling, weighting the examples to match the class distribution of ``labelled``."""
    broadcast_model = entries.sparkSession.sparkContext.broadcast(model)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            yield from broadcast_model.value.left_out_votes(batch)

    table = map_partitions(
        entries, compute_votes, "vote double, label int, count long"
    ).toArrow()
    broadcast_model.destroy()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    votes, labels, counts = (column.to_numpy() for column in table)
    class_counts = np.array(
        labelled.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    class_weights = class_counts / np.maximum(np.bincount(labels, counts, 2), 1)
    return _fit_platt_scaling(votes, labels, counts * class_weights[labels])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    neighbours: int = 15,
    emphasis: float = 5.0,
) -> ToxicityModel:
    """Fit on a bounded sample of the documents marked 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Discriminative terms are weighted up to ``emphasis`` times their IDF; 1 disables this boost.
    Document frequencies are counted over all documents, labelled or not. Labels that are null or
    have no id or matching document are ignored. Duplicate ids use their maximum label and text.
    Without any examples, every text scores about 0.02.
    """
    labelled = _sample_labelled_texts(documents, labels, sampling)
    entries = stage(
        labelled.filter("indexed")
        .groupBy("text")
        .agg(F.min("doc_id").cast("long"), F.count("*"), F.sum("toxic"))
        .toDF("text", "id", "examples", "toxic")
    )
    model = _build_model(
        entries, fit_term_space(documents, labelled, emphasis), neighbours
    )
    return replace(model, calibration=_fit_calibration(model, entries, labelled))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, evidence: int = 3
) -> DataFrame:
    """Add each text's toxicity ``score``, from 0 to 1, and its nearest examples as ``evidence``.

    A null text, or one that shares no term with any example, has no neighbours and gets the score
    of a unanimous non-toxic vote. Similarity ties favour non-toxic examples. Long texts are not
    truncated. Each row is scored independently, from its text alone. Input columns are preserved,
    except that existing ``score`` and ``evidence`` columns are replaced. Empty input produces
    empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"score double, evidence {_EVIDENCE_SCHEMA}"
    return with_text_columns(
        documents, lambda texts: broadcast_model.value.assess(texts, evidence), schema
    )
