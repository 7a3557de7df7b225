"""Parquet directories bucketed by a key, so that joins on that key avoid a shuffle.

Spark only supports bucketing for catalog tables. Each directory is therefore registered just long
enough to write it or plan its scan, as an external table whose files survive when it is dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quire.operators.columns import quoted
from quire.sources.files import Location
from quire.sources.outputs import overwrite_writer

_MARKER_PREFIX = "_buckets-"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"quire_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, key: str, buckets: int, partition_by: str | None = None
) -> None:
    """Write a table bucketed by ``key``, overwriting any existing table.

    Each task writes one file per bucket it has rows for, so the input should come from
    ``repartition(buckets, key)`` or from a join of tables partitioned that way.
    """
    folder = Location(df.sparkSession, path)
    writer = (
        overwrite_writer(df, path).format("parquet").bucketBy(buckets, key).sortBy(key)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, path=folder.absolute(), partitionBy=partition_by)
    (folder / f"{_MARKER_PREFIX}{buckets}").touch()


def get_bucket_count(table: Location) -> int | None:
    """Return the table's bucket count, or None if it is not bucketed."""
    return next(
        (
            int(name.removeprefix(_MARKER_PREFIX))
            for name in table.matching(f"{_MARKER_PREFIX}*")
        ),
        None,
    )


def read_bucketed(folder: Location, schema: str, key: str, buckets: int) -> DataFrame:
    """Read a ``write_bucketed`` table, or one of its partitions, with its bucketing metadata."""
    with _temp_table_name(folder.spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {buckets} BUCKETS"
        statement = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {{path}}"
        folder.spark.sql(statement, path=folder.absolute())
        return folder.spark.table(table_name)
