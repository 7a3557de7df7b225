"""Read the Parquet tables in a data folder using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.schemas import TABLES


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in the data folder, which may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 2_000
) -> DataFrame:
    """Read a table from the data folder as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
