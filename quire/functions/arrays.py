"""Array helpers not provided by Spark."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_before(
    items: Column, is_block_start: Callable[[Column, Column], Column]
) -> Column:
    """Split an array before each element for which ``is_block_start(element, index)`` is true.

    Returns one ``struct<start, items>`` per block, where ``start`` is the index of its first
    element. Only the first block can begin with a non-matching element. ``items`` is evaluated
    once per block, so pass a column reference rather than an expensive expression.
    """
    size = F.size(items)
    starts = F.array_compact(
        F.transform(items, lambda x, i: F.when((i == 0) | is_block_start(x, i), i))
    )

    def build_block(start: Column, end: Column) -> Column:
        block_items = F.slice(items, start + 1, F.coalesce(end, size) - start)
        return F.struct(start.alias("start"), block_items.alias("items"))

    return F.zip_with(starts, F.slice(starts, 2, size), build_block)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.array_compact(names.cast("array<string>"))
