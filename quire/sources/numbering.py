"""Assign line numbers and forward-fill context across files, without sorting or shuffling rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.columns import quoted
from quire.operators.joins import lookup, join_on_keys
from quire.sources.scratch import stage
from quire.sources.splits import SPLIT_KEY, scan_splits, stage_splits

_POSITION_COLUMNS = (*SPLIT_KEY, "_id")


def _compute_split_offsets(rows: DataFrame) -> DataFrame:
    """Return each split's last ``_id`` and the ``_shift`` that converts its ids to row numbers."""
    splits_df = rows.groupBy(*SPLIT_KEY).agg(
        F.max("_id").alias("_id"), F.count("*").alias("_rows")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy(*SPLIT_KEY))
    return splits_df.select(
        *_POSITION_COLUMNS, (cumulative_count - F.col("_id")).alias("_shift")
    )


def numbered(
    df: DataFrame, output_column: str, predicate: Column | None = None
) -> DataFrame:
    """Replace ``file_position_columns`` with a 1-based row number across files, in file name order.

    Rows are staged as they are read, which also converts a non-splittable gzip file into a table
    that can be read in parallel. Rows that fail ``predicate`` are dropped but still count towards
    the numbering; only their position is staged.
    """
    row_struct = F.struct(
        *[quoted(column) for column in df.columns if column not in _POSITION_COLUMNS]
    )
    payload = row_struct if predicate is None else F.when(predicate, row_struct)
    rows = stage_splits(df.select(*_POSITION_COLUMNS, payload.alias("row")))
    joined_df = lookup(
        rows.filter(F.isnotnull("row")),
        stage(_compute_split_offsets(rows).drop("_id")),
        SPLIT_KEY,
    )
    return joined_df.select("row.*", F.expr("_id + _shift").alias(output_column))


def _forward_fill(
    names: Sequence[str], rows: pa.RecordBatch, before: Mapping[str, pa.Scalar]
) -> dict[str, pa.Array]:
    filled = {name: pc.fill_null_forward(rows[name]) for name in names}
    return (
        {name: pc.coalesce(filled[name], before[name]) for name in names}
        if before
        else filled
    )


def with_row_number_and_context(
    df: DataFrame,
    output_column: str,
    anchors: Mapping[str, Column],
    values: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number rows as ``numbered`` does, and forward-fill context columns across file boundaries.

    Each entry in ``anchors`` yields the number of the most recent row that met its condition, and
    each entry in ``values`` yields its last non-null value. Context is only carried between files
    that match on the ``by`` columns, which must be constant within a file.
    """
    fill_exprs = {
        **{n: F.when(condition, F.col("_id")) for n, condition in anchors.items()},
        **(values or {}),
    }
    rows = stage_splits(
        scan_splits(
            df.withColumns(fill_exprs), partial(_forward_fill, list(fill_exprs))
        )
    )
    anchor_row_numbers = {anchor: F.col(anchor) + F.col("_shift") for anchor in anchors}

    preceding_splits = (
        Window.partitionBy(*by)
        .orderBy(*SPLIT_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = F.struct(
        *[
            F.last(n, ignorenulls=True).over(preceding_splits).alias(n)
            for n in fill_exprs
        ]
    )
    boundaries_df = join_on_keys(
        rows.filter("_may_end"), _compute_split_offsets(rows), _POSITION_COLUMNS
    ).withColumns(anchor_row_numbers)
    joined_df = lookup(
        rows,
        stage(
            boundaries_df.select(*SPLIT_KEY, "_shift", carried_values.alias("_carried"))
        ),
        SPLIT_KEY,
    )
    context_exprs = {
        n: F.coalesce(anchor_row_numbers.get(n, n), f"_carried.{n}") for n in fill_exprs
    }
    result_df = joined_df.withColumns(
        {**context_exprs, output_column: F.expr("_id + _shift")}
    )
    return result_df.drop(*_POSITION_COLUMNS, "_may_end", "_shift", "_carried")
