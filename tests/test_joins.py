"""Tests for null-safe joins: result correctness and skew handling."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quire.operators import joins
from quire.sources.scratch import stage
from tests.support import assert_same_rows, executed_plan, settings

LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_full_outer_join_matches_nested_loop_join(spark):
    rng = random.Random(0)
    left = [
        (rng.choice([None, "", "a", "b"]), rng.choice([None, 1]), n) for n in range(20)
    ]
    right = [
        (rng.choice([None, "", "a", "c"]), rng.choice([None, 0, 1]), n)
        for n in range(20)
    ]
    expected = [
        (*lrow, rrow[2]) for lrow in left for rrow in right if lrow[:2] == rrow[:2]
    ]
    expected += [
        (*lrow, None) for lrow in left if all(lrow[:2] != rrow[:2] for rrow in right)
    ]
    expected += [
        (*rrow[:2], None, rrow[2])
        for rrow in right
        if all(rrow[:2] != lrow[:2] for lrow in left)
    ]

    result = joins.full_outer_join(
        spark.createDataFrame(left, "k string, j int, `odd.name` int"),
        spark.createDataFrame(right, "k string, j int, other int"),
        ["k", "j"],
    )
    assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have a null join key."""
    key = F.when(F.col("id") % 3 != 0, F.col("id"))
    return stage(
        spark.range(12_000).select(key.alias("key"), F.md5(F.hex("id")).alias("load"))
    )


def test_lookup_against_aggregation_uses_skew_join(spark, hot):
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert "skew=true" in executed_plan(
            joins.lookup(hot, hot.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_full_outer_join_handles_skew_on_either_side(spark, hot, hot_side):
    uniform_df = stage(
        spark.range(4_000).selectExpr("nullif(id, 0) AS key", "id AS other")
    )
    sides = (hot, uniform_df) if hot_side == "left" else (uniform_df, hot)
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        plan = executed_plan(joins.full_outer_join(*sides, ["key"]))
    assert plan.count("Join") == plan.count("Join(skew=true)") == 1
    assert "FullOuter" not in plan
