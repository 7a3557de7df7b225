"""Overwrite the output of a previous run without deleting inputs or unrelated files."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quire.sources.files import TEMP_PREFIX, Location

# Expected contents of a table folder, apart from partition folders: part files, checksums,
# leftovers from incomplete writes, and marker files written by Spark or by these jobs.
_JOB_OUTPUT_GLOBS = (
    "part-[0-9]*-????????-????-????-????-????????????[-.]c[0-9]??{,.*}.{parquet,csv,txt,gz,bz2}",
    "part-[0-9]*-????????-????-????-????-????????????_[0-9]*.c[0-9]??{,.*}.parquet",
    ".*.crc",
    "_temporary",
    ".spark-staging-*",
    f"{TEMP_PREFIX}*",
    "_SUCCESS",
    "_buckets-*",
    "_done-*",
    "_version-*",
)
_PARTITION_GLOB = "[!.]*=*"
_EXPECTED_FILES_GLOB = "{" + ",".join([*_JOB_OUTPUT_GLOBS, _PARTITION_GLOB]) + "}"


def _find_unexpected_file(folder: Location) -> Location | None:
    """Return an entry at or under a table path that is not job output, if any. Checks every name."""
    if folder.is_file():
        return folder
    if folder.count() > folder.count(_EXPECTED_FILES_GLOB):
        return folder / min(
            set(folder.names()) - set(folder.matching(_EXPECTED_FILES_GLOB))
        )
    partitions = (folder / name for name in folder.matching(_PARTITION_GLOB))
    return next(filter(None, map(_find_unexpected_file, partitions)), None)


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the whole table. Raise if ``path`` holds unrelated files."""
    folder = Location(df.sparkSession, path)
    if folder.exists() and (unexpected_file := _find_unexpected_file(folder)):
        raise FileExistsError(
            f"{unexpected_file.path} is not part of an earlier result"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a Parquet table, overwriting any existing one."""
    overwrite_writer(df, path).parquet(path, partitionBy=partition_by)
    # An empty partitioned write produces no data files, so the schema would be lost.
    if partition_by and Location(df.sparkSession, path).data_file() is None:
        df.limit(0).write.mode("append").parquet(path)


def replace_partitioned_table(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite a partitioned Parquet table, keeping the old data until all rows are written.

    A failed write leaves the existing table intact. Partitions that no longer have rows are emptied.
    """
    folder = Location(df.sparkSession, path)
    existing_partitions = {
        name: (folder / name).matching("part-*")
        for name in folder.matching(f"{partition_column}=*")
    }
    if not existing_partitions:
        write_table(df, path, partition_column)
        return
    writer = overwrite_writer(df, path).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=partition_column)
    for name, old_files in existing_partitions.items():
        if (folder / name).matching("part-*") == old_files:
            write_table(df.drop(partition_column).limit(0), (folder / name).path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_inputs_not_overwritten(
    spark: SparkSession, input_uris: Iterable[str], *output_paths: str
) -> None:
    """Raise ``ValueError`` if any input is inside a folder that is about to be overwritten."""
    output_prefixes = tuple(
        _normalize_uri(Location(spark, path).uri()) for path in output_paths
    )
    for uri in input_uris:
        if _normalize_uri(uri).startswith(output_prefixes):
            raise ValueError(
                f"the input {uri} would be replaced by the output of this job"
            )


def check_source_not_overwritten(source_df: DataFrame, *output_paths: str) -> None:
    """Run ``check_inputs_not_overwritten`` on a DataFrame's input files."""
    check_inputs_not_overwritten(
        source_df.sparkSession, source_df.inputFiles(), *output_paths
    )


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"
