"""Tests for graph operators against Python reference traversals."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from quire.operators import graphs
from quire.sources.scratch import stage
from tests.support import assert_same_rows


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records every DataFrame staged by a graph operator."""
    staged = []
    monkeypatch.setattr(graphs, "stage", lambda df: staged.append(df) or stage(df))
    return staged


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{n:04d}", f"{prefix}{n + 1:04d}") for n in range(length)]


def random_edges(num_nodes: int, num_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(0)
    return [
        (f"r{rng.randrange(num_nodes)}", f"r{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def make_edges_df(spark, edges):
    return stage(spark.createDataFrame(edges, "node string, target string"))


def make_nodes_df(spark, nodes):
    return stage(spark.createDataFrame(zip(nodes), "node string"))


def reference_nearest_sources(edges, sources) -> dict[str, tuple[int, str]]:
    """Map nodes to (distance, nearest source) by breadth-first search over reversed edges."""
    incoming = defaultdict(list)
    for node, target in edges:
        incoming[target].append(node)
    nearest = {source: (0, source) for source in sources}
    queue = sorted(sources)
    for target in queue:
        for node in incoming[target]:
            if node not in nearest:
                nearest[node] = (nearest[target][0] + 1, nearest[target][1])
                queue.append(node)
    return nearest


def test_resolve_roots_handles_long_chains_and_cycles(spark, passes):
    cycle = [*make_chain_edges("b", 64), ("b0064", "b0001")]
    parents = dict([*random_edges(120, 150), *make_chain_edges("a", 1000), *cycle])
    parents["self"] = "self"

    def find_root_and_depth(node):
        seen = set()
        while node in parents and node not in seen:
            seen.add(node)
            node = parents[node]
        return (None, None) if node in seen else (node, len(seen))

    result = graphs.resolve_roots(make_edges_df(spark, list(parents.items())))
    assert_same_rows(result, [(node, *find_root_and_depth(node)) for node in parents])
    assert len(passes) <= 6


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, passes):
    extra_edges = [("a0100", "a0900"), ("fork", "a0000"), ("fork", "a0500")]
    extra_edges += [("tie", "y"), ("tie", "x")]
    edges = [
        *random_edges(60, 90),
        *make_chain_edges("a", 1000),
        *extra_edges,
        *extra_edges,
    ]
    sources = ["a1000", "r1", "r2", "x", "y", "alone"]

    result = graphs.find_nearest_source(
        make_edges_df(spark, edges), make_nodes_df(spark, sources)
    )

    assert_same_rows(
        result,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_sources(edges, sources).items()
        ],
    )
    assert len(passes) < 20


@pytest.mark.parametrize(("width", "depth"), [(2, 500), (10, 8)])
def test_finds_nearest_source_across_fully_connected_layers(
    spark, passes, width, depth
):
    edge_indices = list(itertools.product(range(depth), range(width), range(width)))
    edges = [
        (f"{layer + 1}.{src}", f"{layer}.{dst}") for layer, src, dst in edge_indices
    ]
    edges.append(("1.0", f"{depth}.0"))
    sources = ["0.0", "0.1"]

    result = graphs.find_nearest_source(
        make_edges_df(spark, edges), make_nodes_df(spark, sources)
    )

    assert_same_rows(
        result,
        [
            (node, *nearest)
            for node, nearest in reference_nearest_sources(edges, sources).items()
        ],
    )
    assert len(passes) < 30


def test_connected_components_of_chains_stars_and_random_edges(spark, passes):
    star = [(f"leaf{n}", "the hub") for n in range(500)]
    edges = [
        *random_edges(200, 150),
        *make_chain_edges("a", 1000),
        *star,
        ("self", "self"),
    ]
    undirected_edges = [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    expected = {}
    for node in sorted({node for node, _ in undirected_edges}):
        if node not in expected:
            members = reference_nearest_sources(undirected_edges, [node])
            expected |= {member: (member, node, len(members)) for member in members}

    assert_same_rows(
        graphs.connected_components(make_edges_df(spark, edges)), expected.values()
    )
    assert len(passes) < 20
