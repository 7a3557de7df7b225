"""Test fuzzy line deduplication against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quire.llm import buckets, queries
from quire.llm.jaccard import SetSimilarityGraph
from quire.llm.line_dedup import LineSimilarity, remove_duplicate_lines
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    components,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(line: str, size: int = 5) -> set[str]:
    line = line.strip().lower()
    return {line[i : i + size] for i in range(max(1, len(line) - size + 1))}


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def add_typos(line: str, num_typos: int, rng: random.Random) -> str:
    chars = list(line)
    for position in rng.sample(range(len(line)), num_typos):
        chars[position] = rng.choice("qwxy")
    return "".join(chars)


@pytest.mark.parametrize("block_chars", [2_000_000, 3_000])
def test_keeps_first_line_of_each_component(spark, block_chars):
    rng = random.Random(0)
    lines = [prose(seed, 25) for seed in range(12)]
    for _ in range(228):
        lines.append(
            add_typos(rng.choice([lines[0], rng.choice(lines)]), rng.randint(0, 6), rng)
        )
    rng.shuffle(lines)
    roots = components(
        [*map(shingles, lines)], lambda a, b: jaccard_similarity(a, b) >= 0.8
    )
    rows = [(n, "\n".join(lines[n : n + 4])) for n in range(0, len(lines), 4)]
    expected = {
        n: [lines[i] for i in range(n, n + 4) if roots[i] == i] for n, _ in rows
    }

    high_recall_similarity = LineSimilarity(bands=32, band_rows=3)
    result = remove_duplicate_lines(
        make_documents_df(spark, rows), high_recall_similarity, block_chars
    )

    assert 12 < len(set(roots)) < 120
    assert_same_rows(
        result,
        [
            (n, "\n".join(retained), 4 - len(retained))
            for n, retained in expected.items()
        ],
    )


def test_sample_corpus_matches_reference(spark, data_root):
    rows = sorted(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    )
    lines = [
        (row.doc_id, line)
        for row in rows
        for line in row.text.split("\n")
        if line.strip()
    ]

    def is_similar(left: set, right: set) -> bool:
        return (
            0.8 <= len(left) / len(right) <= 1.25
            and jaccard_similarity(left, right) >= 0.8
        )

    result = queries.line_dedup(spark, f"{data_root}/sf0.001").collect()

    roots = set(components([shingles(line) for _, line in lines], is_similar))
    actual = [
        (row.doc_id, line)
        for row in result
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(roots) < len({line for _, line in lines})
    assert_same_rows(actual, [lines[index] for index in roots])


def test_large_near_duplicate_cluster_skips_block_pair_comparison(spark, monkeypatch):
    monkeypatch.delattr(buckets, "_open_block_pairs")
    rows = [(n, f"{prose('copied')} {n}") for n in range(2_000)]
    result = remove_duplicate_lines(make_documents_df(spark, rows), block_chars=20_000)
    assert result.filter("removed_lines = 0").collect() == [(*rows[0], 0)]


def test_finds_borderline_matches_to_large_cluster_at_any_block_size(spark):
    members = [f"{prose('boilerplate')} {prose(n, 1)}" for n in range(200)]
    # Append a suffix so each outlier barely matches its source line and is unlikely to match others.
    outliers = [
        f"{line} {prose(line)}"[: len(line) + len(shingles(line)) // 4]
        for line in members[::5]
    ]
    lines = [*members, *outliers]
    docs_df = make_documents_df(spark, enumerate(lines))

    small_block_rows, large_block_rows = (
        sorted(
            remove_duplicate_lines(docs_df, block_chars=size)
            .filter("removed_lines = 0")
            .collect()
        )
        for size in (4_000, 2_000_000)
    )

    assert set(
        components(
            [*map(shingles, lines)], lambda a, b: jaccard_similarity(a, b) >= 0.8
        )
    ) == {0}
    assert len(small_block_rows) == len(large_block_rows)
    assert small_block_rows == large_block_rows == [(0, lines[0], 0)]


@pytest.mark.parametrize(("words", "typos"), [(8, 1), (30, 4), (150, 22)])
def test_default_bands_match_borderline_pairs_but_not_unrelated_lines(words, typos):
    rng = random.Random(0)
    pairs = [
        (line := prose(n, words), add_typos(line, typos, rng)) for n in range(1_000)
    ]
    borderline = [
        pair for pair in pairs if 0.8 <= jaccard_similarity(*map(shingles, pair)) < 0.85
    ]
    left_keys, right_keys = (
        LineSimilarity().band_keys(pa.array(side)) for side in zip(*borderline)
    )
    assert len(borderline) > 300
    assert (left_keys == right_keys).any(axis=1).mean() > 0.985
    assert not (left_keys[1:] == right_keys[:-1]).any()


def test_shingles_are_exact_for_large_alphabet():
    line = "".join(map(chr, range(0x4E00, 0x4E00 + 3_000)))
    lines = [line, line[:2_500], line[::-1], line[1_500:]]
    batch = pa.record_batch({"item": np.arange(4), "line": lines})
    linked_items, _ = LineSimilarity(shingle_chars=9).link_groups(
        batch, np.array([0, 4])
    )
    assert sorted(linked_items) == [0, 1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=40),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_prefix_filter_has_no_false_negatives(sets, threshold):
    duplicated = [*sets, *sets]
    set_ids, elements = np.array(
        [(n, element) for n, values in enumerate(duplicated) for element in values]
    ).T
    roots = SetSimilarityGraph(set_ids, elements, threshold).components(
        len(sets), len(duplicated)
    ) - len(sets)
    assert roots.tolist() == components(
        sets, lambda a, b: jaccard_similarity(a, b) >= threshold
    )


def test_templated_lines_avoid_all_pairs_comparison(monkeypatch):
    comparisons = []
    original_similar = SetSimilarityGraph._similar
    monkeypatch.setattr(
        SetSimilarityGraph,
        "_similar",
        lambda *a: comparisons.extend(a[2]) or original_similar(*a),
    )
    lines = [f"Your order has been sent to {prose(n, 2)} today" for n in range(3_000)]
    batch = pa.record_batch({"item": np.arange(len(lines)), "line": lines})
    LineSimilarity().link_groups(batch, np.array([0, len(lines)]))
    assert len(comparisons) < 3 * len(lines)


def test_edge_case_rows(spark):
    cases = {
        (9, "Ok\n\nok \n\nno\nOk"): ("Ok\n\n\nno", 2),
        (10, f"{LONG_TEXT} end\nown line"): ("own line", 1),
        (11, prose("without id")): ("", 1),
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *cases])
    )

    result = remove_duplicate_lines(docs_df)

    expected = [(*row, 0) for row in EDGE_CASE_ROWS] + [
        (n, *output) for (n, _), output in cases.items()
    ]
    assert result.columns == docs_df.columns
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines", "key", "`odd.name`"),
        [(*row, "mine", "mine") for row in expected],
    )


def test_empty_input(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).collect() == []
