"""Null-safe equi-joins, structured so that skewed keys can be split across tasks.

No join here forces a broadcast; Spark chooses one when a side is small enough. Otherwise adaptive
query execution (AQE) splits skewed partitions, which requires two conditions:

* Both sides come directly from a shuffle. Null-safe join keys ensure this, even for a side that was
  just grouped by the same columns.
* The skewed side is on the left, or the join is an inner join. Outer joins that can be skewed on
  both sides are therefore run as inner joins, after adding a null-padded row per unmatched key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.columns import quoted, union_by_name


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns with null-safe equality, keeping the left side's keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table that has one row per key; unmatched rows get nulls."""
    return join_on_keys(df, lookup_df, keys, "left")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return join_on_keys(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return join_on_keys(df, other.select(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's join key exists in ``other``."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, flagged_keys, keys).withColumn(flag_col, F.isnotnull(flag_col))


def full_outer_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a ``lookup`` that also returns the unmatched rows of the lookup table."""
    return union_by_name([lookup(df, lookup_df, keys), anti_join(lookup_df, df, keys)])


def _find_unmatched_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return the left-only and right-only join keys, both computed from a single shuffle."""
    tagged_keys = [
        df.select(*keys, F.lit(bit).alias("_side"))
        for bit, df in ((1, left), (2, right))
    ]
    key_sides = (
        union_by_name(tagged_keys).groupBy(*keys).agg(F.bit_or("_side").alias("_side"))
    )
    return [key_sides.filter(F.col("_side") == bit).drop("_side") for bit in (1, 2)]


def left_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left outer join that allows duplicate keys on both sides."""
    only_left, _ = _find_unmatched_keys(left, right, keys)
    return join_on_keys(left, union_by_name([right, only_left]), keys)


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join that allows duplicate keys on both sides. Shuffles full rows once."""
    only_left, only_right = _find_unmatched_keys(left, right, keys)
    return join_on_keys(
        union_by_name([left, only_right]), union_by_name([right, only_left]), keys
    )
