"""Test greedy string tiling and the contamination search against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quire.llm import decontamination, queries
from quire.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_tiling(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, t: int) -> int:
        return next(
            (k for k, (a, b) in enumerate(zip(item[i:], text[t:])) if a != b), None
        ) or ((item[i] == text[t]) * min(len(item) - i, len(text) - t))

    while True:
        starts = [
            (i, t)
            for i in range(len(item))
            for t in range(len(text))
            if item[i] == text[t]
        ]
        i, t = max(starts, key=lambda start: match_length(*start), default=(None, None))
        if i is None or (length := match_length(i, t)) < min_match:
            return tiles
        tiles.append((i, t, length))
        item[i : i + length], text[t : t + length] = ["tiled"] * length, [
            "covered"
        ] * length


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows, parts=1).withColumnRenamed(
        "doc_id", "item_id"
    )


SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=45)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5), st.integers(0, 45))
def test_tiling_matches_reference(item, filler, min_match, split):
    for text in (filler, item[split:] + filler + item[:split]):
        tiles = greedy_string_tiling(np.array(item), np.array(text), min_match)
        assert tiles == reference_tiling(item, text, min_match)


def test_tiling_handles_long_runs_of_repeated_word():
    item = np.array([*[1] * 5_000, 2, 3])
    text = np.array([*[1] * 100_000, 2])
    assert greedy_string_tiling(item, text, 4) == [(0, 95_000, 5_001)]


def test_hash_collisions_do_not_create_tiles(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda words, _: np.zeros_like(words)
    )
    assert greedy_string_tiling(
        np.array([1, 2, 3, 4]), np.array([9, 2, 3, 4, 9]), 3
    ) == [(1, 1, 3)]


def test_finds_all_pairs_meeting_coverage_threshold(spark, in_several_tasks):
    rng = random.Random(0)
    common_prefix = prose("stock phrase", 9).split()
    items = [
        common_prefix * (n % 2) + prose(n, rng.randint(6, 24)).split()
        for n in range(10)
    ]
    texts = []
    for n in range(80):
        item = rng.choice(items)
        splits = sorted(rng.sample(range(len(item)), 2))
        segments = [
            item[: splits[0]],
            item[splits[0] : splits[1]],
            item[splits[1] :],
            prose(-n - 1, 6).split(),
        ]
        texts.append(sum(rng.sample(segments, rng.randint(2, 4)), []))
    expected = [
        (doc_id, item_id, sum(tile[2] for tile in tiles) / len(item), *sorted(tiles))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for tiles in [reference_tiling(item, text, 4)]
        if 2 * sum(tile[2] for tile in tiles) >= len(item)
    ]

    result = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    ).collect()

    actual = [
        (r.doc_id, m.item_id, m.coverage, *map(tuple, m.tiles))
        for r in result
        for m in r.matches
    ]
    assert_same_rows(actual, expected)
    assert 20 < sum(row.contaminated for row in result) < 75


def test_sample_corpus_matches_substring_search(spark, data_root):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = spark.read.parquet(f"{data_root}/sf0.01/{table_name}.parquet").collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    result = queries.benchmark_contamination(spark, f"{data_root}/sf0.01").collect()
    assert expected and len(result) == len(texts)
    assert_same_rows(
        [(row.doc_id, m.item_id) for row in result for m in row.matches], expected
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    question = prose("question", 10)
    answer = prose("answer", 10)
    items = [
        (None, f"{question}? {answer}."),
        (1, None),
        (2, ""),
        (3, " ".join(prose("twice").split()[:3])),
    ]
    contaminated_rows = [
        (9, f"{answer.upper()}!\n{LONG_TEXT} «{question.replace(' ', ' — ')}»")
    ] * 2
    input_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows, (5, question)])
    )

    result = find_contamination(
        input_df, with_conflicting_columns(make_benchmark_df(spark, items))
    )

    expected = (
        [(n, False, 0.0) for n, _ in EDGE_CASE_ROWS]
        + [(9, True, 1.0)] * 2
        + [(5, True, 0.5)]
    )
    assert_same_rows(result.drop("matches"), expected)
    clean_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        drop_contaminated(input_df, make_benchmark_df(spark, items)), clean_df
    )


def test_coverage_ties_are_ordered_by_descending_item_id(spark):
    items = [(n, prose(n)) for n in (2, 9, 5)]
    text = " ".join(item for _, item in items)
    result = find_contamination(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, items)
    ).first()
    assert [(match.item_id, match.coverage) for match in result.matches] == [
        (9, 1),
        (5, 1),
        (2, 1),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, prose(1))]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert result.collect() == [(1, False, 0.0, [])]
