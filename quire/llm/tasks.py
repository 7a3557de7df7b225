"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quire.llm.arrays import run_bounds
from quire.sources.package import ship_package

# Bytes of text processed at a time. Derived arrays are tens of times larger.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_LARGE_GROUPS_PER_TASK = 3

Columns = Sequence[pa.Array | np.ndarray | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    return _map_in_arrow(df, func, StructType.fromDDL(schema))


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _map_in_arrow(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def sum_vectors(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays ``func`` yields across partitions, collecting only the total to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(func(batches), np.zeros(shape)).ravel()
        yield np.flatnonzero(total), total[total != 0]

    sums = (
        map_partitions(df, sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums.toArrow())
    return np.bincount(indices, values, np.prod(shape)).reshape(shape)


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark does not validate the encoding."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [raw and raw.decode(errors="replace") for raw in raw_texts], texts.type
        )
    return texts


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int, column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(np.cumsum(lengths + _ROW_OVERHEAD_BYTES) // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``slice_bytes`` of valid UTF-8 text, split only at row boundaries."""
    for batch in _slice_batches(batches, slice_bytes, column):
        index = batch.schema.get_field_index(column)
        yield batch.set_column(index, batch.field(index), _sanitize_utf8(batch[index]))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It may return any number of rows matching ``schema``."""
    return map_partitions(
        df,
        lambda batches: map(func, iter_text_slices(batches, slice_bytes, column)),
        schema,
    )


def with_text_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep_text: bool = True,
) -> DataFrame:
    """Add the columns that ``func`` derives from ``text``, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    input_df = df.drop(*added_schema.names)
    text_index = [name.lower() for name in input_df.columns].index("text")
    passthrough_indices = [
        i for i in range(len(input_df.columns)) if keep_text or i != text_index
    ]
    # Rename columns by position, because mapInArrow does not support all column names.
    positional_df = input_df.toDF(*[f"_{i}" for i in range(len(input_df.columns))])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches, SLICE_BYTES, f"_{text_index}"):
            yield [
                *batch.select(passthrough_indices).columns,
                *func(_sanitize_utf8(batch[text_index])),
            ]

    fields = [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    names = [*(input_df.columns[i] for i in passthrough_indices), *added_schema.names]
    return _map_in_arrow(positional_df, append_columns, StructType(fields)).toDF(*names)


def _batch_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list]:
    """Buffer sorted batches into lists of about ``SLICE_BYTES`` that end on a group boundary."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending_bytes += batch.nbytes
        last_group_start = run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        if pending_bytes >= SLICE_BYTES and last_group_start:
            yield [*pending, batch.slice(0, last_group_start)]
            pending, pending_bytes, batch = [], 0, batch.slice(last_group_start)
        pending.append(batch)
    if pending:
        yield pending


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    text_column: str | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the rows and the group boundaries.

    Use this when groups are too small to justify one call each. Keys must be non-null integers, and
    the caller must ensure that group sizes are bounded. Rows within a group are sorted by the
    remaining columns, so task retries are deterministic. Set ``text_column`` if there is one, so
    that text size limits the number of groups per call.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if text_column:
            batches = iter_text_slices(batches, SLICE_BYTES // 8, text_column)
        for batch in map(pa.concat_batches, _batch_complete_groups(batches, keys)):
            yield func(batch, run_bounds(*(batch[key].to_numpy() for key in keys)))

    sort_columns = [*keys, *(name for name in df.columns if name not in keys)]
    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*sort_columns),
        process_partition,
        schema,
    )


def map_large_groups(
    df: DataFrame,
    group_id: Column,
    num_groups: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each of approximately ``num_groups`` large but bounded groups.

    Hash partitioning would cause skew, so groups are assigned to partitions round-robin by
    ``group_id``, which must be unique per group and mostly contiguous.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1, min(num_groups, parallelism), num_groups // _LARGE_GROUPS_PER_TASK
    )

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(list(func(group)), schema=arrow_schema)
        _release_memory()
        return result

    assigned_df = df.withColumns(
        {"_group": group_id, "_task": F.pmod(group_id, F.lit(num_tasks)).cast("int")}
    )
    grouped = assigned_df.repartitionById(num_tasks, "_task").groupBy("_task", "_group")
    return grouped.applyInArrow(process_group, schema)
