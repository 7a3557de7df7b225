"""Deduplication by key. Uses aggregates, not windows, so skewed keys are reduced map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.columns import quoted


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the smallest ``order`` for each key."""
    return _aggregate_row_per_key(df, keys, F.min_by(_non_key_struct(df, keys), order))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the largest ``order`` for each key."""
    return _aggregate_row_per_key(df, keys, F.max_by(_non_key_struct(df, keys), order))


def max_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum row for each key, comparing non-key columns in order with nulls lowest."""
    return _aggregate_row_per_key(df, keys, F.max(_non_key_struct(df, keys)))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[quoted(name) for name in df.columns if name not in keys])


def _aggregate_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
