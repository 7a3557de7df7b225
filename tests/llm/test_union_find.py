"""Test union-find and oversized bucket splitting against an all-pairs reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.llm import union_find
from quire.llm.buckets import find_linked_components
from quire.llm.tasks import map_groups
from tests.llm.corpora import components

pytestmark = pytest.mark.usefixtures("in_several_tasks")


def to_component_sets(rows) -> set[frozenset]:
    members = defaultdict(set)
    for node, root in rows:
        members[root].add(node)
    return set(map(frozenset, members.values()))


def test_find_roots_matches_reference_components():
    @settings(deadline=None, database=None)
    @given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
    def check_roots(edges):
        left, right = np.array(edges, np.int64).reshape(-1, 2).T
        expected = components(
            range(20), lambda a, b: (a, b) in edges or (b, a) in edges
        )
        assert union_find.find_roots(20, left, right).tolist() == expected

    check_roots()


def test_long_chains_of_ascending_ids_converge_in_few_rounds(spark, monkeypatch):
    rounds, original_stage = [], union_find.stage
    monkeypatch.setattr(
        union_find, "stage", lambda df: rounds.append(df) or original_stage(df)
    )
    edges_df = spark.range(-2_000, 2_000, numPartitions=2).filter("id != 0")

    roots_df = union_find.union_find(
        edges_df.selectExpr("explode(array(id, id + 1)) AS node", "id AS parent")
    )

    assert to_component_sets(roots_df.collect()) == {
        frozenset(range(-2_000, 1)),
        frozenset(range(1, 2_001)),
    }
    assert len(rounds) < 20


def test_groups_are_not_split_across_batches(spark):
    df = spark.range(450_000, numPartitions=2).selectExpr("id DIV 9 AS key", "id")
    sizes_df = map_groups(df, ["key"], lambda _, bounds: [np.diff(bounds)], "size long")
    assert sizes_df.groupBy("size").count().collect() == [(9, 50_000)]


def test_groups_of_long_texts_are_processed_in_small_batches(spark):
    df = spark.range(900, numPartitions=2).selectExpr(
        "id DIV 3 AS key", "space(20000) AS text"
    )
    sizes_df = map_groups(
        df, ["key"], lambda batch, _: [[len(batch)]], "size long", "text"
    )
    sizes = [size for (size,) in sizes_df.collect()]
    assert (
        sum(sizes) == 900 and max(sizes) < 90 and all(size % 3 == 0 for size in sizes)
    )


def test_splits_oversized_bucket_without_losing_edges(spark):
    items_df = spark.range(400, numPartitions=2).selectExpr(
        "id AS item", "1 AS weight", "array(7L) AS buckets"
    )
    max_block_sizes = []

    def link_consecutive_pairs(blocks_df):
        max_block_sizes.append(
            blocks_df.groupBy("bucket", "block").count().agg(F.max("count")).first()[0]
        )
        pairs_df = blocks_df.groupBy(
            "bucket", "block", F.expr("item DIV 2 * 2 AS parent")
        ).count()
        return pairs_df.filter("count = 2").selectExpr(
            "explode(array(parent, parent + 1)) AS node", "parent"
        )

    components_df = find_linked_components(
        items_df, link_consecutive_pairs, block_weight=40
    )

    assert to_component_sets(components_df.collect()) == {
        frozenset((n, n + 1)) for n in range(0, 400, 2)
    }
    assert max(max_block_sizes) < 130
