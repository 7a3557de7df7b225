"""Pack document pieces into training sequences using vector best-fit (Panigrahy et al. 2011).

Each sequence has three capacity limits: tokens, documents and attention cost. Attention does not
cross document boundaries, so its cost is the sum of the squared lengths. Pieces are sorted by
length and assigned round-robin to groups of thousands, giving every group the same length
distribution. Groups are packed independently, at a cost of about one extra sequence per group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tasks import Columns, map_groups
from quire.operators.ordering import with_position
from quire.sources.scratch import stage


@dataclass(frozen=True)
class VectorBestFit:
    """Sequence capacity limits and the heuristic for choosing among sequences that fit a piece.

    With each capacity normalized to 1, ``residual_norm`` minimizes the weighted squared norm of the
    capacity left after placement, and ``dot_product`` minimizes the weighted dot product of the
    remaining capacity and the piece's demand. The attention limit defaults to the cost of one
    full-length piece.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown rule {self.rule}")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each piece a sequence and offset, longest first; ties go to the first sequence."""
        max_attention = self.max_attention or self.max_tokens**2
        capacity = np.array(
            [[self.max_tokens], [self.max_documents], [max_attention]], float
        )
        scales = np.array(self.weights) / capacity.ravel() ** 2
        remaining = np.repeat(capacity, len(lengths), axis=1)
        sequences = np.zeros_like(lengths)
        offsets = np.zeros_like(lengths)
        num_sequences = 0
        demands = np.array([lengths, np.ones_like(lengths), lengths**2], float)
        for piece in np.argsort(-lengths, kind="stable").tolist():
            demand = demands[:, piece : piece + 1]
            target = num_sequences
            candidates = np.flatnonzero(remaining[0, :num_sequences] >= demand[0])
            if len(candidates):
                residual = remaining[:, candidates] - demand
                costs = scales @ (
                    residual * (residual if self.rule == "residual_norm" else demand)
                )
                costs[(residual < 0).any(axis=0)] = np.inf
                if costs[best := costs.argmin()] < np.inf:
                    target = candidates[best]
            num_sequences = max(num_sequences, target + 1)
            sequences[piece], offsets[piece] = (
                target,
                self.max_tokens - remaining[0, target],
            )
            remaining[:, target] -= demand[:, 0]
        return sequences, offsets

    def place_groups(self, batch: pa.RecordBatch, group_bounds: np.ndarray) -> Columns:
        group_ids = batch["group"].to_numpy()
        lengths = batch["length"].to_numpy()
        placements = [
            self.place(lengths[start:end]) for start, end in pairwise(group_bounds)
        ]
        sequences, offsets = map(np.concatenate, zip(*placements))
        return batch["row"], group_ids << 32 | sequences, offsets


def pack_pieces(
    pieces: DataFrame, packer: VectorBestFit = VectorBestFit(), group_size: int = 32_768
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` to each.

    Every row is packed, including duplicates. A null length is treated as 0, and a piece that
    exceeds a capacity limit gets its own sequence. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. A larger ``group_size`` packs more
    tightly but takes longer.

    Ties in length are broken by ``doc_id`` and ``piece``, when those columns exist, so the result
    does not depend on partitioning. Empty input produces empty output.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    indexed = stage(pieces.select(row_id, F.struct("*").alias("piece")))
    num_groups = max(1, math.ceil(indexed.count() / group_size))
    tiebreak_cols = [name for name in ("doc_id", "piece") if name in pieces.columns]
    tiebreak_exprs = [f"piece.{name}" for name in tiebreak_cols]
    piece_lengths = indexed.selectExpr(
        "row", "nvl(piece.length, 0L) AS length", *tiebreak_exprs
    )
    ranked = with_position(piece_lengths, [-F.col("length"), *tiebreak_cols, "row"])
    grouped = ranked.selectExpr(
        f"position % {num_groups} AS group", "position", "row", "length"
    )
    schema = "row long, sequence_id long, offset long"
    packed = indexed.join(
        map_groups(grouped, ["group"], packer.place_groups, schema), "row"
    )
    piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    piece = piece.withField("offset", F.col("offset"))
    return packed.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
