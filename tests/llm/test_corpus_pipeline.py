"""Test the pipeline on a corpus with injected test cases. Texts and toxic terms are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.sources.files import Location
from quire.sources.scratch import scratch_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = prose("benchmark item", 30)
ORIGINAL_TEXT = prose("original", 300)
PLANTED_DOCUMENTS = {
    "original": (1_000, ORIGINAL_TEXT),
    "toxic": (1_001, f"{prose('toxic')} muckwit muckwit"),
    "repeats a line": (1_002, f"{prose('own line')}\n{prose(101)}"),
    "other line breaks": (1_003, ORIGINAL_TEXT.replace("a ", "a\n")),
    "leaks": (1_004, f"{prose('leak', 90)} {BENCHMARK_ITEM}"),
}
LABELLED_ROWS = [
    (n, prose(n) + " muckwit muckwit" * (n % 4 == 0)) for n in range(100, 220)
]


def make_corpus_df(spark, rows):
    metadata_columns = {"lang": F.lit("xx"), "source": F.lit(None).cast("string")}
    return make_documents_df(spark, rows).withColumns(
        {**metadata_columns, "n_chars": F.length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_corpus_df(
            spark, [*LABELLED_ROWS, *PLANTED_DOCUMENTS.values()]
        ),
        "labels": make_documents_df(spark, LABELLED_ROWS).selectExpr(
            "doc_id", "int(doc_id % 4 = 0) AS toxic"
        ),
        "benchmark": make_documents_df(spark, [(0, BENCHMARK_ITEM)]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    scratch = Location(spark, scratch_path(spark, "any").rpartition("/")[0])
    initial_table_count = scratch.count("stage-*")

    pieces = corpus_pipeline.run(spark, folder).collect()

    assert scratch.count("stage-*") == initial_table_count + 1
    non_toxic_ids = {doc_id for doc_id, _ in LABELLED_ROWS if doc_id % 4}
    assert {piece.doc_id for piece in pieces} == non_toxic_ids | {1_000, 1_002}
    (expected,) = corpus_pipeline.pack(
        spark, make_corpus_df(spark, [(0, prose("own line"))]), folder
    ).collect()
    assert [piece.ids_crc32 for piece in pieces if piece.doc_id == 1_002] == [
        expected.ids_crc32
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filtering_stages_handle_edge_case_rows(spark, folder, name, stage):
    input_df = make_corpus_df(spark, EDGE_CASE_ROWS)
    result = stage(spark, with_conflicting_columns(input_df), folder)
    output_rows = result.collect()
    assert result.dtypes == input_df.dtypes
    # The four texts with no words form one SimHash group, and the duplicate rows form another.
    assert len(output_rows) == len(EDGE_CASE_ROWS) - 4 * (name == "simhash_near_dedup")
    assert all((row.n_chars or 0) == len(row.text or "") for row in output_rows)


def test_packing_handles_edge_case_rows(spark, folder):
    pieces_df = corpus_pipeline.pack(
        spark, with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS)), folder
    )
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, make_corpus_df(spark, []), folder).collect() == []


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), (EDGE_CASE_ROWS, [1, 4, 5, 5, None, 6, 7, 8])]
)
def test_pipeline_handles_empty_and_edge_case_input(
    spark, folder, tmp_path, rows, kept
):
    make_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{folder}/{name}")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(pieces_df.filter("piece = 0").select("doc_id"), zip(kept))
