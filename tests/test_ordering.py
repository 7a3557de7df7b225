"""Test range-partitioned ranks, running totals and forward fill against sequential Python."""

from __future__ import annotations

import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from quire.operators.columns import union_by_name
from quire.operators.ordering import forward_fill, with_position
from quire.operators.partitions import repartition_for_parallelism
from quire.sources.scratch import stage
from tests.support import assert_same_rows, count_spark_jobs

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def nulls_first_key(*values) -> tuple:
    return tuple((value is not None, value) for value in values)


def partition_sizes(df) -> list[int]:
    return [
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(
    "groups", [[None], ["a", "a", "a", "b", None], [*map(str, range(150))]]
)
def test_position_is_rank_within_group(spark, groups):
    rng = random.Random(0)
    texts = [None, "", "hot", "hot", "hot", '"\\', "ö", *"abcdef"]
    rows = [
        tuple(map(rng.choice, (groups, texts, [None, 1, 1, 2]))) for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "g string, text string, n int")

    result = with_position(df, ["text", F.col("n") * 2], by=["g"]).collect()

    keys = sorted(nulls_first_key(*row) for row in rows)
    assert [nulls_first_key(*row[:3]) for row in result] == keys
    for *values, position in result:
        key = nulls_first_key(*values)
        assert position == 1 + bisect_left(keys, key) - bisect_left(keys, key[:1])


def test_duplicate_rows_are_distributed_across_partitions(spark):
    df = spark.range(9_000).select(
        F.when(F.col("id") % 3 == 0, "id").otherwise("hot").alias("key")
    )
    ranked_df = with_position(df, ["key"])
    expected = [("hot", 1, 6_000), ("id", 6_001, 3_000)]
    assert_same_rows(ranked_df.groupBy("key", "position").count(), expected)
    sizes = partition_sizes(ranked_df)
    assert max(sizes) < 2.5 * 9_000 / len(sizes)
    assert len(sizes) >= spark.sparkContext.defaultParallelism


def test_range_partitions_are_balanced_for_skewed_input(spark):
    bounds = [
        (0, 50_000),
        (50_000, 50_040),
        (50_040, 52_000),
        (52_000, 52_000),
        (52_000, 64_000),
    ]
    skewed_df = union_by_name(
        spark.range(start, end, numPartitions=1) for start, end in bounds
    )
    sizes = partition_sizes(with_position(skewed_df, ["id"]))
    assert len(sizes) == 16 and max(sizes) < 1.8 * 64_000 / 16


def test_sampling_and_row_count_share_one_job(spark):
    # Of the other three jobs, one stages the rows and two aggregate the ranges.
    assert (
        count_spark_jobs(spark, lambda: with_position(spark.range(1_000), ["id"])) == 4
    )


def test_ranks_array_keys_containing_nan_and_null(spark):
    value_expr = "if(id % 50 = 0, double('NaN'), sin(id))"
    df = spark.range(400).selectExpr(f"array({value_expr}, NULL) AS pair", "id")
    expected_df = df.selectExpr("id", "rank() OVER (ORDER BY pair)")
    assert_same_rows(with_position(df, ["pair"]).drop("pair"), expected_df)


def test_ranks_small_and_empty_inputs(spark):
    assert len(partition_sizes(with_position(spark.range(4), ["id"]))) == 4
    assert with_position(spark.range(4).filter("false"), ["id"]).collect() == []


def test_partitioning_of_ties_is_deterministic_on_recompute(spark):
    ranked_df = with_position(
        spark.range(2_000).withColumn("key", F.rand() < 0.5), ["key"]
    )
    first_df, second_df = [
        ranked_df.withColumn("task", F.spark_partition_id()) for _ in range(2)
    ]
    assert_same_rows(first_df, second_df)


def test_running_totals_sum_preceding_rows_in_group(spark):
    rows = [(n % 3, n, None if n < 60 or n % 7 == 0 else n) for n in range(300)]
    df = spark.createDataFrame(rows, "g int, n int, amount long")
    expected = [
        (
            *row,
            row[1] // 3 + 1,
            sum(preceding[2] or 0 for preceding in rows[row[0] : row[1] : 3]),
        )
        for row in rows
    ]
    assert_same_rows(with_position(df, ["n"], ["g"], {"before": "amount"}), expected)


@pytest.mark.parametrize("density", [0, 0.01, 0.5])
def test_forward_fill_crosses_partitions_but_not_groups(spark, density):
    rng = random.Random(1)

    def randomly_nullify(value):
        return value if rng.random() < density else None

    rows = [
        (rng.choice("aaabc"), n**5, randomly_nullify(f"v{n}"), randomly_nullify(n))
        for n in range(800)
    ]
    last_values, expected = {}, []
    for group, sort_key, *values in rows:
        previous = last_values.get(group, [None, None])
        last_values[group] = [
            old if new is None else new for old, new in zip(previous, values)
        ]
        expected.append((group, sort_key, *last_values[group]))

    df = stage(spark.createDataFrame(rows, "g string, n long, text string, number int"))
    assert_same_rows(forward_fill(df, ["text", "number"], "n", by=["g"]), expected)


def test_repartitions_only_skewed_scans(spark):
    num_cores = spark.sparkContext.defaultParallelism
    single_file_df = stage(spark.range(100 * num_cores, numPartitions=1))
    balanced_df = stage(spark.range(100 * num_cores, numPartitions=num_cores))
    assert repartition_for_parallelism(single_file_df, "id") is single_file_df
    assert (
        repartition_for_parallelism(balanced_df, "id", min_task_rows=10) is balanced_df
    )
    num_partitions = len(
        partition_sizes(
            repartition_for_parallelism(single_file_df, "id", min_task_rows=10)
        )
    )
    assert num_partitions == (num_cores if num_cores > 2 else 1)
