"""Test chunk-based exact deduplication against direct text comparison."""

from __future__ import annotations

import hashlib
import random

import duckdb

from quire.llm import exact_dedup, queries
from quire.llm.exact_dedup import exact_duplicate_groups, with_chunks
from quire.sources.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SENTENCES = "".join(f"{prose(n, 5)}. " for n in range(400))


def test_sample_corpus_matches_duckdb(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DEDUP_SQL)
        result = queries.exact_dedup(spark, f"{data_root}/sf0.01")
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [
        SENTENCES,
        f"New start. {SENTENCES}",
        "",
        "...\n\n",
        "𝔄" * 5_000,
        "same. " * 2_000,
    ]
    rows = sorted(with_chunks(make_documents_df(spark, enumerate(texts))).collect())
    assert ["".join(row.chunks) for row in rows] == texts
    assert len(rows[0].chunks) > 10 and set(rows[0].chunks[1:]) <= set(rows[1].chunks)
    assert max(map(len, rows[5].chunks)) <= 128 * len("same. ")


def test_chunk_hash_collisions_do_not_merge_groups(spark, in_several_tasks):
    rng = random.Random(0)
    texts = [*map(prose, range(8)), *(SENTENCES + prose(n, 3) for n in range(8))]
    rows = [(doc_id, rng.choice(texts)) for doc_id in range(60)]
    ids_by_text = {
        text: [doc_id for doc_id, doc_text in rows if doc_text == text]
        for text in texts
    }

    result = exact_duplicate_groups(
        make_documents_df(spark, rows), hash_bits=1
    ).collect()

    assert len({tuple(row.recipe) for row in result}) < 8
    expected = [
        (doc_id, max(ids_by_text[text]), len(ids_by_text[text]))
        for doc_id, text in rows
    ]
    assert_same_rows([row[:3] for row in result], expected)


def test_no_text_is_copied_to_scratch_space(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        exact_dedup, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    exact_duplicate_groups(make_documents_df(spark, enumerate([SENTENCES, SENTENCES])))
    assert staged_dfs and prose(0, 5) not in str([df.collect() for df in staged_dfs])


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, "Straße É"), (10, "sTRAßE É"), (11, "straße é")]
    result = exact_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()

    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, None, 6, 7, 8, 11)]
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicate_rows = [
        (4, 4, 2, False),
        (4, 4, 2, True),
        (9, 10, 2, False),
        (10, 10, 2, True),
    ]
    assert_same_rows(
        [row[:4] for row in result], [*unique_rows, *empty_text_rows, *duplicate_rows]
    )
    assert_same_rows(
        [(row.doc_id, row.text_sha256) for row in result],
        [
            (doc_id, hashlib.sha256((text or "").encode().lower()).hexdigest())
            for doc_id, text in rows
        ],
    )


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).collect() == []
