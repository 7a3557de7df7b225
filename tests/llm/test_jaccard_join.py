"""Test the adaptive prefix join against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import jaccard_join, queries
from quire.llm.jaccard_join import count_links, similar_groups, find_similar_pairs
from quire.llm.shingle_sets import ShingleConfig
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    components,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

STRICT_SHINGLING = ShingleConfig(4, Fraction(85, 100))


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_groups(rows: list[tuple], shingling: ShingleConfig) -> list[tuple]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        return bool(left) and len(left & right) >= shingling.threshold * len(
            left | right
        )

    sets = [shingles(text, shingling.words) for _, text in rows]
    return [
        (r[0], len(s), rows[i][0])
        for r, s, i in zip(rows, sets, components(sets, is_similar))
    ]


def edited(rng: random.Random, text: str, num_edits: int, vocabulary: list[str]) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(
            vocabulary, k=rng.randrange(2)
        )
    return " ".join(words)


def generate_near_duplicates(seed: int, count: int) -> list[tuple]:
    """Generate texts by lightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = prose("spare", 6).split()
    texts = [prose((seed, size), size) for size in (1, 3, 6, 12, 30, 60, 90, 200)]
    while len(texts) < count:
        texts.append(edited(rng, rng.choice(texts), rng.randrange(6), vocabulary))
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "shingling",
    [
        ShingleConfig(4, Fraction(85, 100), block_tokens=3_000),
        ShingleConfig(1, Fraction(2, 3), max_level=20),
    ],
)
def test_groups_match_brute_force(spark, in_several_tasks, monkeypatch, shingling):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 8)
    rows = generate_near_duplicates(shingling.words, 300)
    expected = brute_force_groups(rows, shingling)
    assert 10 < len({component for *_, component in expected}) < 250
    assert_same_rows(
        similar_groups(make_documents_df(spark, rows), shingling), expected
    )


@pytest.mark.parametrize(
    "shingling", [ShingleConfig(), ShingleConfig(2, Fraction(1, 2), max_level=30)]
)
def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch, shingling):
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 8)
    rows = generate_near_duplicates(7, 200)
    sets = [shingles(text, shingling.words) for _, text in rows]

    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, rows), shingling)

    first_doc_ids = {
        set_id: sets.index(sets[doc_id]) for doc_id, set_id in members_df.collect()
    }
    distinct_sets = [
        (n, shingle_set)
        for n, shingle_set in enumerate(sets)
        if sets.index(shingle_set) == n
    ]
    overlaps = [
        (m, n, len(a & b), len(a | b))
        for (m, a), (n, b) in combinations(distinct_sets, 2)
    ]
    assert_same_rows(
        [
            (*sorted([first_doc_ids[left], first_doc_ids[right]]), *sizes)
            for left, right, *sizes in pairs_df.collect()
        ],
        [pair for pair in overlaps if pair[2] >= shingling.threshold * pair[3]],
    )


def verified_pairs(monkeypatch) -> list[int]:
    candidate_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return candidate_counts


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    words = prose("original", 150).split()
    candidate_counts = verified_pairs(monkeypatch)
    near_duplicates = [
        " ".join([*words[: n % 150], f"w{n}", *words[n % 150 + 1 :]])
        for n in range(1_500)
    ]
    # Each of these barely meets the similarity threshold with exactly one near-duplicate.
    borderline_texts = [
        f"{near_duplicates[n]} {prose(n, 25)}" for n in range(20, 120, 10)
    ]
    rows = list(
        enumerate([*near_duplicates, *borderline_texts, *[near_duplicates[0]] * 500])
    )

    result = similar_groups(make_documents_df(spark, rows), STRICT_SHINGLING)

    assert_same_rows(result.groupBy("component_id").count(), [(0, len(rows))])
    assert sum(candidate_counts) < 5 * len(rows)


def test_sets_just_below_threshold_are_pruned_from_large_group_posting_lists(spark):
    words = prose("original", 150).split()

    def with_edits(doc_id: int, num_edits: int) -> str:
        positions = {5 + doc_id % 40 + 45 * edit for edit in range(num_edits)}
        return " ".join(
            f"w{doc_id}" if pos in positions else word for pos, word in enumerate(words)
        )

    rows = [
        (doc_id, with_edits(doc_id, 1 if doc_id < 100 else 3)) for doc_id in range(300)
    ]
    sets_df = STRICT_SHINGLING.sets(make_documents_df(spark, rows))
    entries_df = jaccard_join._entries(
        sets_df, jaccard_join._with_representatives(sets_df)
    )
    unresolved_df = jaccard_join._filter_unresolved_entries(
        entries_df, STRICT_SHINGLING.threshold
    )
    assert_same_rows(
        sets_df.join(unresolved_df, "item", "left_semi").select("doc_id"),
        zip(range(100)),
    )


def test_higher_prefix_levels_produce_fewer_candidates(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = verified_pairs(monkeypatch)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(400), 100))))
        for doc_id in range(80)
    ]
    for max_level in (1, 8):
        find_similar_pairs(
            make_documents_df(spark, rows), ShingleConfig(1, max_level=max_level)
        )
    assert candidate_counts[1] * 3 < candidate_counts[0]


def test_prefix_extension_stops_before_frequent_token():
    frequencies = np.array(
        [*[2] * 100, *[2] * 23, *[9_000] * 77, *[2] * 21, *[9_000] * 79, 5, 5]
    )
    bounds = np.array([0, 100, 200, 300, 302])
    sizes = np.array([100, 100, 100, 2])
    assert ShingleConfig().levels(frequencies, bounds, sizes).tolist() == [8, 3, 1, 1]


def test_similarity_threshold_is_inclusive(spark):
    words = prose(0, 104).split()
    rows = [(1, words[:20]), (2, words[:23]), (3, words[50:69]), (4, words[50:72])]
    result = similar_groups(
        make_documents_df(spark, [(n, " ".join(text)) for n, text in rows]),
        STRICT_SHINGLING,
    )
    assert_same_rows(result, [(1, 17, 1), (2, 20, 1), (3, 16, 3), (4, 19, 4)])


def test_sample_corpus_matches_brute_force(spark, data_root):
    documents_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    expected = brute_force_groups(
        sorted(documents_df.select("doc_id", "text").collect()), STRICT_SHINGLING
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_same_rows(queries.jaccard_groups(spark, f"{data_root}/sf0.001"), expected)


def test_handles_edge_case_rows(spark):
    short_rows = [
        (9, "Two words"),
        (10, "two\x0bWORDS"),
        (11, "É two"),
        (12, "é two"),
        (13, "two"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *short_rows,
        (14, f"{LONG_TEXT} more"),
        (15, "a " * 9),
        (16, "a " * 4),
    ]
    component_ids = [
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        None,
        None,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        13,
        6,
        15,
        15,
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("size", "tokens", "n_shingles", "component_id")
    }
    input_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        conflicting_columns
    )
    assert_same_rows(
        similar_groups(input_df, STRICT_SHINGLING),
        [
            (n, len(shingles(text, 4)), component)
            for (n, text), component in zip(rows, component_ids)
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(spark, rows):
    assert_same_rows(
        similar_groups(make_documents_df(spark, rows)), [(n, 0, n) for n, _ in rows]
    )


def test_disjoint_texts_form_separate_groups(spark):
    result = similar_groups(make_documents_df(spark, [(1, prose(1)), (2, prose(2))]))
    assert_same_rows(result, [(1, 36, 1), (2, 36, 2)])


def test_link_counts_match_brute_force(spark):
    rows = [
        *generate_near_duplicates(3, 150),
        *EDGE_CASE_ROWS,
        *[(200, prose("copied"))] * 40,
    ]
    sets = [shingles(text, STRICT_SHINGLING.words) for _, text in rows]
    expected = []
    for index, current in enumerate(sets):
        overlapping = [
            other for n, other in enumerate(sets) if n != index and current & other
        ]
        similar = [
            o
            for o in overlapping
            if len(current & o) >= STRICT_SHINGLING.threshold * len(current | o)
        ]
        expected.append((rows[index][0], len(similar), similar.count(current)))

    assert any(
        num_links > num_duplicates > 0 for _, num_links, num_duplicates in expected
    )
    assert_same_rows(
        count_links(
            with_conflicting_columns(make_documents_df(spark, rows)), STRICT_SHINGLING
        ),
        expected,
    )
    assert count_links(make_documents_df(spark, [])).collect() == []
