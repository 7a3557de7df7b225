"""Test token chunks against direct tokenizer output and sequence packing against its constraints."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quire.llm import queries
from quire.llm.packing import VectorBestFit, assemble_sequences, pack_pieces
from quire.llm.tokens import Encoder, tokenize_into_chunks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_chunks(rows, tokenizer_file: str, chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def contiguous_sequence_lengths(placements) -> list[list[int]]:
    """Return chunk lengths per sequence, asserting (sequence, offset, length) rows are contiguous."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    return list(sequences.values())


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_packing_respects_all_capacity_limits(rule, lengths):
    packer = VectorBestFit(
        20, max_documents=4, max_attention=150, weights=(1, 1, 1), rule=rule
    )
    for sequence in contiguous_sequence_lengths(
        zip(*packer.place(np.array(lengths, int)), lengths)
    ):
        assert (
            sum(sequence) <= 20
            and len(sequence) <= 4
            and sum(n * n for n in sequence) <= 150
        )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize(
    ("weights", "chosen"), [((1, 0, 0), 1), ((0, 1, 0), 1), ((0, 0, 1), 0)]
)
def test_capacity_weights_determine_placement(rule, weights, chosen):
    # Before the last chunk, sequence 0 has 7 tokens (attention cost 49) and sequence 1 has 8 (cost 32).
    sequence_ids, _ = VectorBestFit(10, weights=weights, rule=rule).place(
        np.array([7, 4, 4, 1])
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_sample_corpus_packing_is_near_optimal(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    chunks = reference_chunks(docs_df.collect(), tokenizer_path(), 2048)

    result = queries.packed_sequences(spark, f"{data_root}/sf0.001").collect()

    assert_same_rows(
        [row[:5] for row in result], [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    sequences = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in result
    )
    assert max(map(sum, sequences)) == 2048
    assert len(sequences) <= math.ceil(sum(map(sum, sequences)) / 2048) + 1


def test_per_word_encoding_matches_full_text_on_edge_case_rows(spark):
    edge_case_text = "It's<|endoftext|> ΟΔΟΣ e ́ é x \x01   12,5\x1f"
    rows = [*EDGE_CASE_ROWS, (9, edge_case_text), (10, "a " * 63), (11, "a " * 64)]
    rows += [(12, "a <|endoftext|> b"), (13, "a<|StartOfText|>b")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result = tokenize_into_chunks(docs_df, tokenizer_path(), 64, end_id=0, by_word=True)
    assert_same_rows(result, reference_chunks(rows, tokenizer_path(), 64))


def test_per_word_encoding_matches_full_text_on_mixed_unicode():
    encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.text("asTlİΣé中'.,=1 \n\x1c\xa0\u0301\u0338", max_size=14), min_size=1
        )
    )
    def assert_encodings_match(texts):
        assert encoder.by_word(pa.array(texts)) == encoder.by_text(pa.array(texts))

    assert_encodings_match()


def test_assembled_sequences_round_trip_all_chunks(spark, in_several_tasks):
    rows = [(n, prose(n, n)) for n in range(60)]
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    chunks_df = tokenize_into_chunks(
        make_documents_df(spark, rows), tokenizer_file, 100, end_id=0
    )

    sequences = assemble_sequences(
        pack_pieces(chunks_df, VectorBestFit(100), group_size=30)
    ).collect()

    unpacked = [
        (doc_id, chunk.tobytes())
        for row in sequences
        for doc_id, chunk in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    assert max(len(row.ids) for row in sequences) == 4 * 100
    assert_same_rows(
        unpacked,
        [(chunk[0], chunk[4]) for chunk in reference_chunks(rows, tokenizer_file, 100)],
    )


def reference_best_fit(lengths: list[int], packer: VectorBestFit) -> list[list[int]]:
    capacity = (packer.max_tokens, packer.max_documents, packer.max_attention)
    sequences = []

    def compute_residual(sequence: list[int]) -> list[float]:
        used = sum(sequence), len(sequence), sum(n * n for n in sequence)
        return [1 - amount / limit for amount, limit in zip(used, capacity)]

    for length in sorted(lengths, reverse=True):
        residuals = [
            (compute_residual([*sequence, length]), sequence) for sequence in sequences
        ]
        norms = [
            (np.dot(packer.weights, np.square(r)), s)
            for r, s in residuals
            if min(r) >= 0
        ]
        if norms:
            min(norms, key=lambda candidate: candidate[0])[1].append(length)
        else:
            sequences.append([length])
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_placements_match_reference_best_fit(lengths):
    packer = VectorBestFit(
        32, max_documents=4, max_attention=256, weights=(1, 0.5, 0.25)
    )
    actual = contiguous_sequence_lengths(
        zip(*packer.place(np.array(lengths, int)), lengths)
    )
    assert actual == reference_best_fit(lengths, packer)


def test_packing_is_partition_independent_with_at_most_one_extra_sequence_per_group(
    spark,
):
    def run_packing(num_partitions: int) -> list:
        ids_df = spark.range(8_000, numPartitions=num_partitions).toDF("doc_id")
        chunks_df = ids_df.selectExpr(
            "doc_id", "1 + pmod(xxhash64(doc_id), 700) AS length"
        )
        return sorted(pack_pieces(chunks_df, group_size=1_000).collect())

    rows = run_packing(1)
    assert rows == run_packing(3)
    assert (
        len({row.sequence_id for row in rows})
        <= sum(row.length for row in rows) / 2048 + 8
    )


def test_edge_case_chunks(spark):
    chunks_df = with_conflicting_columns(
        spark.sql("SELECT explode(array(5, 5, 5, NULL, 12)) AS length")
    )
    result = pack_pieces(chunks_df, VectorBestFit(10))
    assert result.columns == chunks_df.columns
    placements = result.selectExpr("sequence_id", "offset", "nvl(length, 0)").collect()
    assert contiguous_sequence_lengths(placements) == [[12], [5, 5, 0], [5]]


def test_empty_input(spark):
    assert (
        pack_pieces(queries.checksummed_pieces(make_documents_df(spark, []))).collect()
        == []
    )
