"""Queries that run multi-stage pipelines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quire.plans.monthly import run_from_exports, run_month
from quire.queries import inputs
from quire.sources.tables import table_path


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Run the full monthly pipeline, from the dump to six stored extracts and six updated lists."""
    return run_month(
        spark,
        dump=table_path(data_dir, "dump_lines"),
        blocklist=table_path(data_dir, "blocklist_lines"),
        lists=table_path(data_dir, "project_list"),
        output=inputs.resolve_output_folder(spark, output),
        run_date=run_date,
    )


def extract_and_reconcile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Build six extracts from the title and copy exports and merge them into the lists."""
    return run_from_exports(
        *inputs.exports(spark, data_dir),
        project_list=inputs.project_list(spark, data_dir),
        output=inputs.resolve_output_folder(spark, output),
        run_date=run_date,
    )
