"""Sharded numeric tables keyed by 64-bit hashes, with sums and lookups batched by text block.

One Spark row per n-gram would be several times the size of the corpus. Instead, each row holds a
sorted run of all the keys that one block has for one shard. Keys are distinct within a block, so
even the most frequent key adds only one entry per block to its shard, which avoids skew.

As the shard count grows, runs get shorter, down to a single key. Short runs are therefore stored
uncompressed and sliced from a shared buffer to avoid per-row call overhead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import sizes_to_bounds, run_bounds
from quire.llm.tasks import Columns, map_large_groups
from quire.operators.columns import union_by_name
from quire.sources.scratch import stage

SHARD_SCHEMA = "shard long, size long, keys binary, values binary"
MESSAGE_SCHEMA = f"block long, {SHARD_SCHEMA}"
_RESPONSE_SCHEMA = "block long, shard long, size long, values binary"
_MIN_KEYS_TO_COMPRESS = 64
_SLICES_PER_GROUP = 16
# Rows are large and already compressed, so skip compression and let a row group end after any row.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def pack_array(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard after grouping its bytes by significance (byte shuffle)."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``pack_array`` into a flat array."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.stack(np.split(byte_planes, np.dtype(dtype).itemsize), axis=1)
        .view(dtype)
        .ravel()
    )


def stage_packed(df: DataFrame) -> DataFrame:
    """Stage rows of packed arrays."""
    return stage(df, options=_PACKED_WRITE_OPTIONS)


def _pack_runs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize each run of columns in ``values`` into one binary value."""
    is_compressed = sizes >= _MIN_KEYS_TO_COMPRESS
    bounds = sizes_to_bounds(sizes)
    offsets = (
        sizes_to_bounds(sizes * ~is_compressed) * len(values) * values.itemsize
    ).astype(np.int32)
    buffers = map(
        pa.py_buffer, (offsets, values.T[np.repeat(~is_compressed, sizes)].tobytes())
    )
    uncompressed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, *buffers])
    packed = [
        pack_array(values[:, bounds[run] : bounds[run + 1]])
        for run in np.flatnonzero(is_compressed)
    ]
    return pc.replace_with_mask(
        uncompressed, pa.array(is_compressed), pa.array(packed, pa.binary())
    )


def _unpack_runs(
    packed_runs: pa.Array, sizes: np.ndarray, dtype: type, width: int
) -> np.ndarray:
    """Deserialize the output of ``_pack_runs`` into the original values."""
    is_compressed = sizes >= _MIN_KEYS_TO_COMPRESS
    bounds = sizes_to_bounds(sizes)
    values = np.empty((width, bounds[-1]), dtype)
    uncompressed = b"".join(
        packed_runs.filter(pa.array(~is_compressed)).to_numpy(zero_copy_only=False)
    )
    values.T[np.repeat(~is_compressed, sizes)] = np.frombuffer(
        uncompressed, dtype
    ).reshape(-1, width)
    for run in np.flatnonzero(is_compressed):
        unpacked = unpack(packed_runs[run].as_py(), dtype)
        values[:, bounds[run] : bounds[run + 1]] = unpacked.reshape(width, -1)
    return values


def messages(block: int, keys: np.ndarray, values: np.ndarray, shards: int) -> pa.Table:
    """Partition distinct ascending keys into one row per shard; ``values`` has a row per measure."""
    shard_ids = ((keys >> 32) * shards >> 32).astype(np.int64)
    bounds = run_bounds(shard_ids)
    starts, sizes = bounds[:-1], np.diff(bounds)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "block": np.full(len(sizes), block),
            "shard": shard_ids[starts],
            "size": sizes,
            "keys": _pack_runs(deltas[None], sizes),
            "values": _pack_runs(values.astype(float, copy=False), sizes),
        }
    )


def unpack_keys(rows: pa.Table) -> np.ndarray:
    """Decode the delta-encoded keys of all rows, concatenated in row order."""
    sizes = rows["size"].to_numpy()
    (deltas,), starts = (
        _unpack_runs(rows["keys"], sizes, np.uint64, 1),
        sizes_to_bounds(sizes)[:-1],
    )
    last_keys = np.add.reduceat(deltas, starts)
    deltas[starts[1:]] -= last_keys[:-1]
    return np.cumsum(deltas, out=deltas)


def unpack_values(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Decode the ``width`` measures of every key, concatenated in row order."""
    return _unpack_runs(rows["values"], rows["size"].to_numpy(), np.float64, width)


@dataclass(frozen=True, eq=False)
class ShardedTable:
    """A staged table with one row per shard (key range) and ``width`` measures per key."""

    rows: DataFrame
    shards: int
    width: int

    def lookup(self, requests: DataFrame, min_groups: int) -> DataFrame:
        """Look up the ``values`` for the keys in each request, returning zeros for unknown keys.

        Requests are distributed across at least ``min_groups`` groups. A table with fewer shards is
        replicated, so a small model can score a corpus of any size.
        """
        width = self.width
        replicas = -(-min_groups // self.shards)

        def lookup_group(group: pa.Table) -> Columns:
            is_request = group["block"].is_valid()
            request_rows = group.filter(is_request)
            stored_rows = group.filter(pc.invert(is_request))
            # Append a sentinel entry of zeros for keys that are not found.
            stored_keys = np.append(unpack_keys(stored_rows), np.uint64(0))
            values = np.hstack(
                [unpack_values(stored_rows, width), np.zeros((width, 1))]
            )
            responses = []
            for batch in request_rows.to_batches(
                1 + len(request_rows) // _SLICES_PER_GROUP
            ):
                keys = unpack_keys(batch)
                indices = np.searchsorted(stored_keys[:-1], keys)
                indices[stored_keys[indices] != keys] = -1
                responses.append(
                    _pack_runs(values[:, indices], batch["size"].to_numpy())
                )
            return *request_rows.select(["block", "shard", "size"]), pa.chunked_array(
                responses, pa.binary()
            )

        salted_df = requests.withColumn(
            "replica", F.pmod(F.hash("block", "shard"), F.lit(replicas))
        )
        replicated_df = self.rows.withColumn(
            "replica", F.expr(f"explode(sequence(0, {replicas - 1}))")
        )
        combined_df = union_by_name([salted_df, replicated_df])
        group_id = F.col("shard") * replicas + F.col("replica")
        responses_df = map_large_groups(
            combined_df,
            group_id,
            self.shards * replicas,
            lookup_group,
            _RESPONSE_SCHEMA,
        )
        return stage_packed(responses_df)


def sum_by_key(
    messages_df: DataFrame,
    shards: int,
    width: int,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> ShardedTable:
    """Sum the ``width`` measures by key, apply ``finalize`` to the sums and stage the result."""

    def aggregate_shard(rows: pa.Table) -> Columns:
        keys = unpack_keys(rows)
        order = np.argsort(keys)
        starts = run_bounds(keys[order])[:-1]
        sums = np.add.reduceat(unpack_values(rows, width)[:, order], starts, axis=1)
        return messages(0, keys[order[starts]], finalize(sums), shards).columns

    sums_df = map_large_groups(
        messages_df, F.col("shard"), shards, aggregate_shard, MESSAGE_SCHEMA
    )
    staged_df = stage_packed(sums_df.drop("block"))
    return ShardedTable(staged_df, shards, len(finalize(np.zeros((width, 0)))))


def respond_with_totals(messages_df: DataFrame, shards: int) -> DataFrame:
    """Return the global per-key sums for each single-measure message, without a lookup table."""

    def compute_totals(rows: pa.Table) -> Columns:
        keys, (values,) = unpack_keys(rows), unpack_values(rows, 1)
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        values[order] = np.repeat(
            np.add.reduceat(values[order], bounds[:-1]), np.diff(bounds)
        )
        totals = _pack_runs(values[None], rows["size"].to_numpy())
        return rows["block"], rows["shard"], rows["size"], totals

    return stage_packed(
        map_large_groups(
            messages_df, F.col("shard"), shards, compute_totals, _RESPONSE_SCHEMA
        )
    )
