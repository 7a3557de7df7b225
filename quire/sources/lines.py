"""Line-oriented inputs with line numbers: the dump, the copy text and the blocklist.

Each can be a Parquet table of lines or text files (uncompressed, gzip or bzip2).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire import schemas
from quire.functions import plain_format
from quire.functions.records import ID_CODE, ID_TAG, first_value
from quire.operators.columns import union_by_name
from quire.operators.joins import lookup
from quire.operators.partitions import repartition_for_parallelism
from quire.sources.files import Location
from quire.sources.numbering import numbered, with_row_number_and_context
from quire.sources.outputs import check_source_not_overwritten, overwrite_writer
from quire.sources.scratch import stage
from quire.sources.splits import file_position_columns


def read_dump(
    spark: SparkSession, path: str, needed: Column | None = None
) -> DataFrame:
    """Read the dump, one record per line. Lines stay binary because some are not valid UTF-8.

    Text files are staged for line numbering, and lines that fail the ``needed`` predicate are
    dropped to avoid staging them. Parquet input is not filtered; the caller must do that.
    """
    return repartition_for_parallelism(
        _read_lines(spark, path, schemas.DUMP_LINES, needed), "line_no"
    )


def read_blocklist_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the blocklist."""
    return _read_lines(spark, path, schemas.BLOCKLIST_LINES)


def read_copy_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the copy text. Text files must be in ``collection=<name>`` partition directories.

    Lines read from text files include the same context columns as in ``read_copy_files``.
    """
    source = Location(spark, path)
    if (table := _try_read_table(source, schemas.COPY_LINES)) is not None:
        return table
    if source.exists() and "/collection=" not in (file := source.data_file()).path:
        raise ValueError(
            f"{file.path} lies in no collection's folder; use read_copy_files"
        )
    return _parse_copy_lines(_read_text(spark, path, schemas.COPY_LINES["collection"]))


def read_copy_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the copy text from the file given for each collection.

    Each line also gets the ``record_line``, ``idn`` and ``einrichtung`` of its enclosing record and
    section. These are computed at read time so that downstream jobs need not sort the lines.
    """
    dfs = [
        _read_text(spark, path).withColumn("collection", F.lit(collection))
        for collection, path in paths.items()
    ]
    return _parse_copy_lines(union_by_name(dfs))


def _parse_copy_lines(raw_lines: DataFrame) -> DataFrame:
    markers = {"record_line": plain_format.is_field_line(F.col("line"), ID_TAG)}
    section_keys = plain_format.extract_section_keys(F.col("line"))
    lines = with_row_number_and_context(
        raw_lines, "line_no", markers, section_keys, by=["collection"]
    )
    return lines.select(*schemas.COPY_LINES.names, *markers, *section_keys)


def _read_text(
    spark: SparkSession, path: str, *partition_fields: StructField
) -> DataFrame:
    schema = StructType([StructField("line", StringType()), *partition_fields])
    return (
        spark.read.schema(schema)
        .text(path, lineSep="\n")
        .select("*", *file_position_columns())
    )


def _try_read_table(source: Location, schema: StructType) -> DataFrame | None:
    """Read a Parquet table or an empty directory as a DataFrame. Return None for text files."""
    if source.holds_parquet():
        return source.spark.read.schema(schema).parquet(source.path)
    if source.exists() and source.data_file() is None:
        return source.spark.createDataFrame([], schema)
    return None


def _read_lines(
    spark: SparkSession, path: str, schema: StructType, needed: Column | None = None
) -> DataFrame:
    if (table := _try_read_table(Location(spark, path), schema)) is not None:
        return table
    lines = _read_text(spark, path).withColumn(
        "line", F.col("line").cast(schema["line"].dataType)
    )
    return numbered(lines, "line_no", needed).select(*schema.names)


def write_dump(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``line`` column byte for byte to compressed files, overwriting existing output.

    ``gzip`` is not splittable, so each file is read by a single task. ``bzip2`` files are smaller
    and slower to write, but are splittable, even after being concatenated with ``cat``.
    """
    text_lines = lines.select(F.col("line").cast("string"))
    overwrite_writer(text_lines, path).text(path, compression=compression, lineSep="\n")


def contains_line_feed() -> Column:
    """Check whether ``line`` has an embedded line feed, which a table can store but text cannot."""
    return F.col("line").cast("string").contains("\n")


def recompress_dump(dump_lines: DataFrame, path: str) -> DataFrame:
    """Write a dump to bzip2 files in line order and return the lines read back from them.

    A line matching ``contains_line_feed`` raises an error, since it would be read back as two.
    """
    check_source_not_overwritten(dump_lines, path)
    error = F.raise_error(F.format_string("line %d holds a line feed", "line_no"))
    line = F.when(contains_line_feed(), error).otherwise(F.col("line"))
    write_dump(dump_lines.withColumn("line", line).orderBy("line_no"), path, "bzip2")
    return _read_lines(dump_lines.sparkSession, path, schemas.DUMP_LINES)


def write_plain_records(records: DataFrame, folder: str) -> None:
    """Write each row's ``lines``, followed by a blank line, as text partitioned by ``collection``."""
    text = F.concat(F.array_join("lines", "\n"), F.lit("\n"))
    text_records = records.filter(F.size("lines") > 0).select(
        "collection", text.alias("text")
    )
    overwrite_writer(text_records, folder).partitionBy("collection").text(
        folder, lineSep="\n"
    )


def read_plain_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse nested records from plain text with LF or CRLF line endings.

    Every ID field starts a record, so blank lines are optional. Fields between a blank line and
    the next ID field belong to that ID's record. Records without an ID are dropped.
    """
    line, line_no = F.col("line"), F.col("line_no")
    markers = {
        "opened": plain_format.is_field_line(line, ID_TAG),
        "paragraph": ~line.rlike(r"\S"),
    }
    numbered_lines = with_row_number_and_context(
        _read_text(spark, path), "line_no", markers
    )
    line_groups = stage(
        numbered_lines.filter(plain_format.is_field_line(line))
        .groupBy(*[F.nvl(marker, F.lit(0)).alias(marker) for marker in markers])
        .agg(F.collect_list(F.struct(line_no, line)).alias("lines"))
    )
    first_id_lines = (
        line_groups.filter("opened > paragraph")
        .groupBy("paragraph")
        .agg(F.min("opened").alias("first"))
    )
    record_lines = F.sort_array(F.flatten(F.collect_list("lines")))["line"]
    return (
        lookup(line_groups, first_id_lines, ["paragraph"])
        .groupBy(F.greatest("opened", "first"))
        .agg(F.transform(record_lines, plain_format.parse_field).alias("fields"))
        .select(first_value(ID_TAG, ID_CODE).alias("idn"), "fields")
        .filter(F.isnotnull("idn"))
    )
