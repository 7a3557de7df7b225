"""Encode a corpus as blocks of hashed words and join them to sharded tables on n-gram keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quire.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    run_bounds,
    count_values,
)
from quire.llm.sharded import (
    MESSAGE_SCHEMA,
    ShardedTable,
    messages,
    pack_array,
    stage_packed,
    unpack,
    unpack_values,
)
from quire.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_large_groups,
    map_partitions,
    iter_text_slices,
)
from quire.llm.words import split_words
from quire.operators.columns import union_by_name

# Document start and end markers. Words never contain a space, so they cannot be mistaken for these.
_START = xxhash.xxh3_64_intdigest(" start")
_END = xxhash.xxh3_64_intdigest(" end")
_LAG_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A block id is its partition id shifted left by this many bits, plus its index in the partition.
_TASK_SHIFT = 33
_BLOCK_SCHEMA = (
    "doc_ids array<long>, training binary, lengths binary, vocabulary binary, codes binary,"
    " tokens long, words long"
)


class NGram(NamedTuple):
    """A window of ``order`` words ending at a token. ``context`` excludes the token itself."""

    order: int
    context: bool = False


@dataclass(frozen=True)
class TokenBlock:
    """Token hashes for complete documents, with each document's id, length and training flag."""

    number: int
    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @staticmethod
    def read(rows: pa.RecordBatch | pa.Table, index: int) -> TokenBlock:
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return unpack(rows[name][index].as_py(), dtype)

        return TokenBlock(
            rows["block"][index].as_py(),
            rows["doc_ids"][index].values,
            unpack_column("training", bool),
            unpack_column("lengths", np.int64),
            unpack_column("vocabulary", np.uint64)[unpack_column("codes", np.int32)],
        )

    def keys(self, ngram: NGram) -> np.ndarray:
        """Return the n-gram hash at each token, left-padding documents with start markers."""
        keys = np.zeros_like(self.tokens)
        doc_starts = sizes_to_bounds(self.lengths)[:-1]
        for lag in range(ngram.context, ngram.order):
            lagged_tokens = np.roll(self.tokens, lag)
            lagged_tokens[concat_ranges(doc_starts, np.minimum(self.lengths, lag))] = (
                _START
            )
            keys = (keys ^ keys >> 29) * _LAG_HASH_MULTIPLIER + lagged_tokens
        return keys

    def in_training(self) -> np.ndarray:
        """Return a mask of the tokens that belong to training documents."""
        return np.repeat(self.training, self.lengths)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_bounds(self.lengths)[:-1])


@dataclass(frozen=True, eq=False)
class TokenCorpus:
    """Staged token blocks. Lookup results are memoized per table and n-gram across callers."""

    blocks: DataFrame
    _answers: dict[tuple[ShardedTable, NGram], DataFrame] = field(default_factory=dict)

    @cached_property
    def _totals(self) -> Row:
        return self.blocks.selectExpr(
            "nvl(sum(words), 0) AS words",
            "nvl(sum(tokens), 0) AS tokens",
            "count(*) AS blocks",
            f"nvl(max(block >> {_TASK_SHIFT}) + 1, 0) AS tasks",
        ).first()

    def groups(self, ngram: NGram, keys_per_group: int) -> int:
        """Return the number of groups needed to limit each to about ``keys_per_group`` n-grams."""
        num_keys = (
            self._totals.words
            if ngram.order - ngram.context == 1
            else self._totals.tokens
        )
        return max(1, -(-num_keys // keys_per_group))

    def send(self, build_messages: Callable[[TokenBlock], pa.Table]) -> DataFrame:
        """Apply ``build_messages`` to each block and return the resulting messages."""

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for index in range(len(batch)):
                    yield from (
                        b.columns
                        for b in build_messages(
                            TokenBlock.read(batch, index)
                        ).to_batches()
                    )

        return map_partitions(self.blocks, process_partition, MESSAGE_SCHEMA)

    def receive(
        self,
        responses: DataFrame,
        func: Callable[[TokenBlock, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the rows of ``responses`` with the same block id."""
        partition_id = F.shiftright("block", _TASK_SHIFT)
        block_index = F.col("block") % (1 << _TASK_SHIFT)
        num_blocks = self._totals.blocks
        num_partitions = self._totals.tasks

        def process_group(group: pa.Table) -> Columns:
            is_block = group["codes"].is_valid()
            return func(
                TokenBlock.read(group.filter(is_block), 0),
                group.filter(pc.invert(is_block)),
            )

        combined = union_by_name([self.blocks, responses])
        return map_large_groups(
            combined,
            partition_id + num_partitions * block_index,
            num_blocks,
            process_group,
            schema,
        )

    def _ask(self, table: ShardedTable, ngram: NGram, keys_per_group: int) -> DataFrame:
        shards = table.shards

        def build_requests(block: TokenBlock) -> pa.Table:
            keys, _ = count_values(block.keys(ngram))
            return messages(block.number, keys, np.zeros((0, len(keys))), shards)

        if (table, ngram) not in self._answers:
            num_groups = self.groups(ngram, keys_per_group)
            self._answers[table, ngram] = table.lookup(
                self.send(build_requests), num_groups
            )
        return self._answers[table, ngram]

    def join(
        self,
        tables: Sequence[tuple[ShardedTable, NGram]],
        func: Callable[[TokenBlock, Callable[[NGram], np.ndarray]], pa.Table],
        schema: str,
        keys_per_group: int,
    ) -> DataFrame:
        """Call ``func`` with each block and a callback that looks up a table's values per token."""
        responses = [
            self._ask(table, ngram, keys_per_group).withColumn("table", F.lit(i))
            for i, (table, ngram) in enumerate(tables)
        ]
        layout = {ngram: (i, table.width) for i, (table, ngram) in enumerate(tables)}

        def process_block(block: TokenBlock, block_responses: pa.Table) -> Columns:
            def lookup_values(ngram: NGram) -> np.ndarray:
                table_index, width = layout[ngram]
                rows = block_responses.filter(
                    pc.equal(block_responses["table"], table_index)
                ).sort_by("shard")
                return unpack_values(rows, width)[
                    :, factorize_keys(block.keys(ngram))[1]
                ]

            return func(block, lookup_values).columns

        return self.receive(union_by_name(responses), process_block, schema)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = bounds_to_row_indices(bounds)
    return keys[order[bounds[:-1]]], inverse


def _encode_slice(batch: pa.RecordBatch) -> tuple:
    words = split_words(pc.ascii_lower(batch["text"]))
    tokens = np.insert(words.vocabulary_hashes()[words.codes], words.bounds[1:], _END)
    doc_ids = batch["doc_id"].take(np.arange(len(batch)))
    training = batch["training"].to_numpy(zero_copy_only=False)
    return doc_ids, training, np.diff(words.bounds) + 1, tokens


def _build_block_row(slices: list[tuple]) -> Columns:
    doc_ids, *other_columns = zip(*slices)
    training, lengths, tokens = map(np.concatenate, other_columns)
    encoded = pa.array(tokens).dictionary_encode()
    arrays = (
        training,
        lengths,
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
    )
    ids = to_list_array(np.array([0, len(lengths)]), pa.concat_arrays(doc_ids))
    return (
        ids,
        *([pack_array(array)] for array in arrays),
        [len(tokens)],
        [len(encoded.dictionary)],
    )


def encode_corpus(
    documents: DataFrame, training: Column | None = None, block_tokens: int = 2_000_000
) -> TokenCorpus:
    """Encode texts as token blocks: lowercase A-Z, split on ASCII whitespace and add end markers.

    ``training`` selects the training rows. It defaults to all rows, and null is treated as false.
    A block is flushed after the first slice of complete documents that fills it to ``block_tokens``.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices, num_tokens = [], 0
        for batch in iter_text_slices(batches, min(SLICE_BYTES, block_tokens)):
            slices.append(_encode_slice(batch))
            num_tokens += len(slices[-1][-1])
            if num_tokens >= block_tokens:
                yield _build_block_row(slices)
                slices, num_tokens = [], 0
        if slices:
            yield _build_block_row(slices)

    is_training = F.lit(True) if training is None else F.nvl(training, F.lit(False))
    input_df = documents.select(
        F.col("doc_id").cast("long"), "text", is_training.alias("training")
    )
    blocks = map_partitions(input_df, build_blocks, _BLOCK_SCHEMA)
    return TokenCorpus(
        stage_packed(blocks.withColumn("block", F.monotonically_increasing_id()))
    )
