"""Column operations for flat DataFrames, safe for names containing dots and line breaks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it matches no existing name, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def empty_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace ``''`` with null in the given columns, or in all string columns by default."""
    target_columns = (
        {n for n, dtype in df.dtypes if dtype == "string"}
        if columns is None
        else set(columns)
    )
    return df.selectExpr(
        *[
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if name in target_columns
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def move_columns(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Move columns to the given zero-based positions, preserving the order of the others."""
    names = [name for name in df.columns if name not in positions]
    for name in sorted(positions, key=positions.get):
        names.insert(positions[name], name)
    return df.selectExpr(*map(quoted, names))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown of later filters on them.

    With ``withColumn``, the optimizer inlines the expression into each filter that uses it and
    pushes that down to the scan. A single-row generator yields the same columns, evaluated once.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))
