"""Mergeable sketches for approximate distinct counts without shuffling the values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_REGISTER_BITS = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate column value combinations into a HyperLogLog sketch, counting null as a value."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.hll_sketch_agg(row_hash, _REGISTER_BITS)
