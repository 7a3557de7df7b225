"""Input readers and defaults shared across queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quire.operators.partitions import repartition_for_parallelism
from quire.plans.archive import get_latest_extract
from quire.plans.blocklist import parse_blocklist
from quire.schemas import COPY_KEY
from quire.sources.lines import read_dump
from quire.sources.lists import read_lists
from quire.sources.scratch import scratch_path
from quire.sources.tables import read_table, table_path

# A fixed default keeps the results of the built-in queries reproducible.
RUN_TIME = datetime(2024, 4, 8, 9, 30)
RUN_DATE = RUN_TIME.date()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a new folder in the session's shared scratch space."""
    return output or scratch_path(spark, "output")


def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump lines."""
    return read_dump(spark, table_path(data_dir, "dump_lines"))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue, repartitioned across all cores for jobs that process every subfield."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "catalog_records"), "idn"
    )


def blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the blocked IDs."""
    return parse_blocklist(read_table(spark, data_dir, "blocklist_lines"))


def project_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained project lists, including any user-added columns."""
    return read_lists(spark, table_path(data_dir, "project_list"))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest stored extract for each collection."""
    return get_latest_extract(read_table(spark, data_dir, "extract_rows"))


def read_latest_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest extracts, repartitioned to parallelise heavy per-row work before a shuffle."""
    return repartition_for_parallelism(
        latest(spark, data_dir), *COPY_KEY, min_task_rows=20_000
    )


def exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the inputs for building an extract: title rows, copy lines and blocked IDs."""
    title_rows = read_table(spark, data_dir, "title_rows")
    return (
        title_rows,
        read_table(spark, data_dir, "copy_lines"),
        blocklist(spark, data_dir),
    )
