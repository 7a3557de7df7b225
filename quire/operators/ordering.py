"""Ranks, running totals and forward fills over arbitrarily large groups.

A window over a whole collection would run in a single task. These operators instead split the sort
order into ranges of similar size, apply the window within each range, and adjust the result with
aggregates of the preceding ranges. Range bounds are sampled, but only affect load balance: results
are exact, and since the bounds are literals in the plan, a retried task sees the same ranges.

A single shuffle-free job yields both the sample and a row count estimate. A task does not know its
partition size in advance, so it samples at a decreasing rate and weights each key by the number of
rows it represents. These samples can be merged by union regardless of partition size, and hold a
few dozen keys per task.
"""

from __future__ import annotations

import json
import math
import operator
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quire.functions.logic import all_of, any_of
from quire.sources.scratch import stage

# Session config for the minimum number of ranges. Defaults to one per core.
MIN_RANGES_SETTING = "spark.quire.minRanges"
MAX_RANGE_ROWS = 2_000_000
SAMPLES_PER_RANGE = 30
# Keys the first task takes before downsampling, and the minimum for later tasks, which take fewer.
_FIRST_KEYS, _LEAST_FIRST_KEYS = 256, 8

_ROW_HASH = "hash(_metadata.file_name, _metadata.row_index)"


def _choose_range_count(spark: SparkSession, row_count: int) -> int:
    min_ranges = int(
        spark.conf.get(MIN_RANGES_SETTING, str(spark.sparkContext.defaultParallelism))
    )
    return max(2, min_ranges, math.ceil(row_count / MAX_RANGE_ROWS))


def _sample_keys(keys_df: DataFrame) -> list[Row]:
    """Collect a weighted sample of keys, each with its JSON ``text`` and its ``weight``.

    An ``Observation`` on the preceding write would avoid this job, but in Spark 4.1 it makes the
    session non-serialisable, along with every classifier trained in that session.
    """
    row_id = "monotonically_increasing_id()"
    partition_id = "spark_partition_id()"
    rows_seen = f"{row_id} - shiftleft(bigint({partition_id}), 33) + 1"
    initial_keys = (
        f"greatest({_FIRST_KEYS} / ({partition_id} + 1), {_LEAST_FIRST_KEYS})"
    )
    weight = f"least(ceil(({rows_seen}) / {initial_keys}), {MAX_RANGE_ROWS // SAMPLES_PER_RANGE})"
    weighted_df = keys_df.selectExpr(
        "struct(*) AS key", f"{weight} AS weight", f"xxhash64({row_id}) AS lot"
    )
    return (
        weighted_df.filter("lot % weight = 0")
        .selectExpr("to_json(key) AS text", "weight")
        .collect()
    )


def _compute_range_bounds(
    sample: list[Row], num_ranges: int, keys_df: DataFrame
) -> list[str]:
    """Return JSON keys, in Spark sort order, that split a sample into ranges of similar weight."""

    def approx_sort_key(row: Row) -> list[tuple]:
        values = map(json.loads(row.text).get, key_names)
        return [
            (1, v) if isinstance(v, int | float) else (2, str(v)) if v else (0,)
            for v in values
        ]

    key_names = keys_df.columns
    sorted_sample = sorted(sample, key=approx_sort_key)
    cum_weights = list(accumulate(row.weight for row in sorted_sample))
    indices = (
        [
            bisect_right(cum_weights, cum_weights[-1] * i // num_ranges)
            for i in range(1, num_ranges)
        ]
        if cum_weights
        else []
    )
    bounds = [sorted_sample[index].text for index in indices]
    # Sort in Spark to get the exact ordering for every type. A literal-only query triggers no job.
    sorted_bounds = F.transform(
        F.sort_array(_keys_to_literal(bounds, keys_df)), lambda key: F.to_json(key)
    )
    return keys_df.sparkSession.sql("VALUES 0").select(sorted_bounds).collect()[0][0]


def _keys_to_literal(json_keys: list[str], keys_df: DataFrame) -> Column:
    return F.from_json(F.lit(f"[{','.join(json_keys)}]"), ArrayType(keys_df.schema))


def _assign_ranges(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Add each row's ``_first`` and ``_last`` eligible range, and also return the range count.

    The two differ only for a key equal to a range bound; a hot key may equal several bounds.
    ``_cut`` is the first bound greater than or equal to the row's key.
    """
    keys_df = df.select(*keys)
    sample = _sample_keys(keys_df)
    num_ranges = _choose_range_count(df.sparkSession, sum(row.weight for row in sample))
    bounds = _compute_range_bounds(sample, num_ranges, keys_df)
    ranged_df = df.selectExpr("*", "0 AS _first", "0 AS _last")
    key = F.struct(*keys)
    first = F.col("_first")
    last = F.col("_last")

    # Unroll the binary search into one projection per bit to keep it within codegen.
    for bit in reversed(range(len(bounds).bit_length())):
        step = 1 << bit
        pivots = _keys_to_literal(bounds[step - 1 :: 2 * step], keys_df)
        pivot_lt_key = F.get(pivots, F.shiftright(first, bit + 1)) < key
        pivot_le_key = F.get(pivots, F.shiftright(last, bit + 1)) <= key
        ranged_df = ranged_df.withColumns(
            {
                "_first": first + F.when(pivot_lt_key, step).otherwise(0),
                "_last": last + F.when(pivot_le_key, step).otherwise(0),
            }
        )
    return (
        ranged_df.withColumn("_cut", F.get(_keys_to_literal(bounds, keys_df), first)),
        num_ranges,
    )


def _preceding_parts_summary(
    df: DataFrame,
    by: Sequence[str],
    partition_col: str,
    aggregates: Mapping[str, Column],
    combine: Callable[[dict, dict], dict],
) -> Column:
    """Return a struct of ``aggregates`` over a group's preceding partitions, or null if it has none.

    Groups are contiguous in sort order, so only the group at a bound can continue into the next
    partition. Only one small row per partition is therefore collected, at most two per task.
    """
    group = F.struct(*by)
    values = F.struct(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    boundary_groups_df = df.filter(
        all_of(F.col(name).eqNullSafe(F.col("_cut")[name]) for name in by)
    )
    summary = F.struct(group.alias("group"), values.alias("values")).alias("end")
    summaries_df = boundary_groups_df.groupBy(partition_col, *by).agg(summary)
    summaries = {
        i: json.loads(text)
        for i, text in summaries_df.select(partition_col, F.to_json("end")).collect()
    }

    cumulative = [None]
    for index in range(max(summaries, default=-1) + 1):
        previous = cumulative[-1]
        summary = summaries.get(index)
        if previous and summary and previous["group"] == summary["group"]:
            summary["values"] = combine(previous["values"], summary["values"])
        cumulative.append(summary or previous)
    literal = F.from_json(
        F.lit(json.dumps(cumulative)), ArrayType(summaries_df.schema["end"].dataType)
    )
    entry = F.get(literal, F.least(partition_col, F.lit(len(cumulative) - 1)))
    return F.when(entry["group"] == group, entry["values"])


def _sum_by_key(one: dict, other: dict) -> dict:
    return {name: one.get(name, 0) + other.get(name, 0) for name in one | other}


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    running_totals: Mapping[str, str] | None = None,
    keep: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Sort the rows and add ``position``, the 1-based rank within each group.

    ``order`` is ascending with nulls first, and ties share a position. ``running_totals`` maps each
    new column name to an integer column to sum over the preceding rows; it requires an ordering
    without ties. As with ``orderBy``, the result is globally sorted.

    The input is read more than once, so ``keep`` eagerly writes it to Parquet with its sort keys.
    """
    totals = running_totals or {}
    keys = [
        key if isinstance(key, str) else f"_order{i}" for i, key in enumerate(order)
    ]
    derived_keys = {
        name: key for name, key in zip(keys, order) if not isinstance(key, str)
    }
    ranged_df, num_ranges = _assign_ranges(
        keep(df.withColumns(derived_keys)), [*by, *keys]
    )

    # A band holds either the keys between two bounds or the single key on a bound. Rows with such a
    # key share a position, so they are spread over its ranges by hashing staged file and row index.
    banded_df = ranged_df.selectExpr(
        "* EXCEPT (_first, _last)",
        "_first + _last AS _band",
        f"_first + pmod({_ROW_HASH}, _last - _first + 1) AS _range",
    )
    window = Window.partitionBy(*by, "_band", "_range").orderBy(*keys)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        n: F.coalesce(F.sum(source).over(preceding_window), F.lit(0))
        for n, source in totals.items()
    }
    position = F.rank().over(window).cast("long")
    ranked_df = banded_df.repartitionById(num_ranges, "_range").withColumns(
        {"position": position, **sums}
    )
    aggregates = {
        "position": F.count("*"),
        **{n: F.sum(source) for n, source in totals.items()},
    }
    offsets = _preceding_parts_summary(banded_df, by, "_band", aggregates, _sum_by_key)
    ranked_df = ranked_df.withColumns(
        {n: F.col(n) + F.nvl(offsets[n], F.lit(0)) for n in aggregates}
    )
    return ranked_df.drop("_band", "_range", "_cut", *derived_keys)


def forward_fill(
    df: DataFrame, columns: Sequence[str], order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in each column with the last preceding non-null value in the group.

    ``order`` must be unique within a group. The input is read more than once, so it should be a
    stored table or a cheap projection of one.
    """
    ranged_df, num_ranges = _assign_ranges(df, [*by, order])
    ranged_df = ranged_df.withColumnRenamed("_first", "_range").drop("_last")
    window = Window.partitionBy(*by, "_range").orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_df = ranged_df.repartitionById(num_ranges, "_range").withColumns(
        {name: F.last(name, ignorenulls=True).over(running_window) for name in columns}
    )
    non_null_df = ranged_df.filter(any_of(map(F.isnotnull, columns)))
    aggregates = {n: F.max_by(n, F.when(F.isnotnull(n), F.col(order))) for n in columns}
    preceding_values = _preceding_parts_summary(
        non_null_df, by, "_range", aggregates, operator.or_
    )
    filled_df = filled_df.withColumns(
        {name: F.coalesce(name, preceding_values[name]) for name in columns}
    )
    return filled_df.drop("_range", "_cut")
