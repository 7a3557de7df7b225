"""Stage intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quire.sources.files import Location

# Staged tables are short-lived: optimize for fast writes, and keep even a single file splittable.
_STAGE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Tracks the tables staged by the job currently running under ``stage_result``.
_intermediate_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "interim", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quire-"))
    return sc.getCheckpointDir()


@cache
def _get_session_dir(spark: SparkSession) -> str:
    session_dir = (
        Location(spark, _get_checkpoint_dir(spark)) / f"quire-{uuid.uuid4().hex}"
    )
    session_dir.make_temporary_folder()
    return session_dir.path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_session_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stage(
    df: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table, truncating its lineage.

    Unlike a checkpoint, a staged table supports column pruning and gives Spark an accurate size
    for planning broadcast joins. ``options`` are passed to the Parquet writer.
    """
    path = scratch_path(df.sparkSession, "stage")
    with _eager_shuffle_cleanup(df.sparkSession):
        writer = df.write.options(**{**_STAGE_OPTIONS, **(options or {})})
        writer.parquet(path, partitionBy=partition_by)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    if (intermediates := _intermediate_tables.get()) is not None:
        intermediates.append(staged_df)
    return staged_df


def delete_staged(staged_df: DataFrame) -> None:
    """Delete the files of a table returned by ``stage``. The table must not be read afterwards."""
    Location(
        staged_df.sparkSession, _staged_paths.pop(staged_df)
    ).remove_temporary_folder()


def stage_result(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run ``job`` and stage its result. Its intermediate tables are deleted, even on failure."""
    intermediates = []
    outer_intermediates = _intermediate_tables.get()
    try:
        _intermediate_tables.set(intermediates)
        result_df = job(*args)
        _intermediate_tables.set(outer_intermediates)
        return stage(result_df)
    finally:
        _intermediate_tables.set(outer_intermediates)
        for table in intermediates:
            if table in _staged_paths:
                delete_staged(table)
