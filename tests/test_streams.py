"""Test that streams match the batch result regardless of input chunking, restarts and replays."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quire.queries import streams
from quire.queries.definitions import load_query_sql
from quire.sources.tables import stream_table
from quire.streaming.notes import read_current_notes, start_current_notes
from tests.support import assert_matches_sql

STREAMS = {
    streams.stream_dump_subset: "dump_lines",
    streams.stream_collection_counts: "dump_lines",
    streams.stream_copy_state: "extract_rows",
    streams.stream_unlisted_copies: "extract_rows",
    streams.stream_cell_notes: "cell_notes",
}
NUM_CHUNKS = 3


def write_input_chunk(
    messy_dir: str, data_dir: Path, table_name: str, chunk_index: int
) -> None:
    source_table = pq.read_table(f"{messy_dir}/{table_name}.parquet")
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(source_table[chunk_index::NUM_CHUNKS], table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(table_dir / f"{chunk_index}.parquet")


def simulate_crash_before_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash between its write and its commit."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    for file in commits_dir.glob(f"*{batch_id}*"):
        file.unlink()


@pytest.mark.parametrize("query", STREAMS)
def test_stream_matches_sql_after_restarts_and_batch_replay(
    spark, messy_dir, tmp_path, query
):
    for static_table in ("blocklist_lines", "project_list"):
        shutil.copy(f"{messy_dir}/{static_table}.parquet", tmp_path)
    output_dir = tmp_path / "output"

    for chunk_index in range(NUM_CHUNKS):
        write_input_chunk(messy_dir, tmp_path, STREAMS[query], chunk_index)
        result_df = query(spark, str(tmp_path), str(output_dir))
        assert_matches_sql(result_df, str(tmp_path), load_query_sql(query.__name__))
        if chunk_index == 1:
            simulate_crash_before_commit(output_dir, chunk_index)


def test_running_stream_output_is_readable_between_micro_batches(
    spark, messy_dir, tmp_path
):
    notes_df = stream_table(spark, str(tmp_path), "cell_notes", files_per_batch=1)
    streaming_query = start_current_notes(
        notes_df, str(tmp_path / "output"), every="100 milliseconds"
    )
    try:
        for chunk_indices in ([2], [0, 1]):
            for chunk_index in chunk_indices:
                write_input_chunk(messy_dir, tmp_path, "cell_notes", chunk_index)
            streaming_query.processAllAvailable()
            current_notes_df = read_current_notes(spark, str(tmp_path / "output"))
            assert_matches_sql(
                current_notes_df, str(tmp_path), load_query_sql("stream_cell_notes")
            )
    finally:
        streaming_query.stop()
