"""Compute values that depend on all preceding lines of a file, per split and without a shuffle.

This is a two-pass segmented scan. The first pass scans each split independently and stages the
rows. The final state of each split is one small *boundary row*, and only these rows are sorted.
The second pass adjusts the staged rows using the boundary rows of the preceding splits.

Staging also pins the splits, which Spark could otherwise plan differently for each job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quire.sources.package import ship_package
from quire.sources.scratch import stage

SPLIT_KEY = ("_file", "_offset")

# Takes a batch of consecutive rows from one split and the previous output row, and returns new
# column values for the batch. The previous row is empty at the start of a split.
ScanFunction = Callable[
    [pa.RecordBatch, Mapping[str, pa.Scalar]], Mapping[str, pa.Array]
]


def file_position_columns() -> list[Column]:
    """Return ``SPLIT_KEY`` and an ``_id`` consecutive per split. Select these on the file scan."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.monotonically_increasing_id().alias("_id"),
    ]


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        split_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in SPLIT_KEY)
        )
        split_starts = [
            index + 1 for index in pc.indices_nonzero(split_changed).to_pylist()
        ]
        yield from (
            batch[start:end] for start, end in pairwise([0, *split_starts, len(batch)])
        )


def scan_splits(
    df: DataFrame, scan_fn: ScanFunction, extra_schema: str | None = None
) -> DataFrame:
    """Apply ``scan_fn`` to each split. The rows must come directly from a file scan.

    The function may replace columns and add those declared in ``extra_schema``. ``_may_end`` flags
    a few rows per split, including the last, so the boundary row can be found without a sort.
    """
    ship_package(df.sparkSession)
    schema = StructType(
        [*df.schema, *(StructType.fromDDL(extra_schema) if extra_schema else [])]
    )
    schema.add("_may_end", BooleanType())
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_row = {}
        for batch in _slice_batches_by_split(batches):
            same_split = all(
                previous_row.get(name) == batch[name][0] for name in SPLIT_KEY
            )
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= scan_fn(batch, previous_row if same_split else {})
            columns["_may_end"] = np.arange(len(batch)) == len(batch) - 1
            result = pa.record_batch(columns, schema=arrow_schema)
            previous_row = {name: result[name][-1] for name in columns}
            yield result

    return df.mapInArrow(scan_partition, schema)


def stage_splits(df: DataFrame) -> DataFrame:
    """Stage rows with their positions; dictionary encoding stores a file name once per row group."""
    return stage(df, options={"parquet.enable.dictionary#_file": True})
