"""Queries that train models on the project list and valuation sheet and return predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.models import books
from quire.operators.partitions import repartition_for_parallelism
from quire.queries import inputs
from quire.sources.tables import read_table


def _read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, name), "row_no", min_task_rows=10_000
    )


def estimate_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page counts from the conservators' measurements, even for unparseable extents."""
    project_list_df = _read_repartitioned(spark, data_dir, "project_list")
    return books.estimate_pages(project_list_df, inputs.latest(spark, data_dir))


def predict_restoration_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the need for restoration, including for books without an estimate of hours."""
    return books.score_restoration_need(
        _read_repartitioned(spark, data_dir, "project_list")
    )


def estimate_copy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the value of every book in the valuation sheet, training on the appraised ones."""
    return books.estimate_values(
        _read_repartitioned(spark, data_dir, "valuation_sheet")
    )
