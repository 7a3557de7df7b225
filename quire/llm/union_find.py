"""Distributed union-find over 64-bit ids.

Sets are represented as star graphs: one (``node``, ``parent``) row per member, including the
parent. Each task reduces its edges to stars, so it emits a node once regardless of its degree.
Each iteration groups rows by node and merges that node's parents. Only merged parents enter the
next iteration, and since roots are chosen at random, their number decreases geometrically.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quire.llm.arrays import mix64
from quire.llm.tasks import Columns, map_groups
from quire.sources.scratch import stage

STAR_SCHEMA = "node long, parent long"


def find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(size)``."""
    parent = np.arange(size)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def build_stars(
    left: np.ndarray, right: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids and the root of each one's set, ignoring self-loops."""
    not_self_loop = left != right
    endpoints = np.concatenate([left[not_self_loop], right[not_self_loop]])
    _, first_indices, codes = np.unique(
        mix64(endpoints + seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return nodes, nodes[find_roots(len(nodes), *np.split(codes, 2))]


def _union_parents(rows: pa.RecordBatch, bounds: np.ndarray, seed: int) -> Columns:
    """Return one ``settled`` row per node, plus stars that merge parents sharing a node."""
    nodes = rows["node"].to_numpy()[bounds[:-1]]
    parents = rows["parent"].to_numpy()
    first_parents = parents[bounds[:-1]]
    merged_parents, roots = build_stars(
        parents, np.repeat(first_parents, np.diff(bounds)), seed
    )
    is_settled = np.arange(len(nodes) + len(merged_parents)) < len(nodes)
    return (
        np.concatenate([nodes, merged_parents]),
        np.concatenate([first_parents, roots]),
        is_settled,
    )


def union_find(stars: DataFrame) -> DataFrame:
    """Merge overlapping stars and return one row per ``node`` with the ``root`` of its set."""
    levels = []
    for seed in itertools.count(1):
        merge_parents = partial(_union_parents, seed=seed)
        result = stage(
            map_groups(
                stars, ["node"], merge_parents, f"{STAR_SCHEMA}, settled boolean"
            )
        )
        levels.append(result.filter("settled").drop("settled"))
        stars = result.filter("NOT settled").drop("settled")
        if stars.isEmpty():
            break

    roots = levels.pop().withColumnRenamed("parent", "root")
    for level in reversed(levels):
        parent_roots = roots.withColumnRenamed("node", "parent")
        joined = level.join(parent_roots, "parent", "left")
        roots = joined.selectExpr("node", "nvl(root, parent) AS root")
    return roots
