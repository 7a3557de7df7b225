"""Parse dump lines into nested records and quarantine malformed lines.

The dump is by far the largest input, so each job here reads it once: accepted and rejected lines
are saved in a single write, as two partitions of one output folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dump_format import (
    SubfieldFilter,
    parse_fields,
    record_id,
    reject_reason,
)
from quire.functions.logic import any_of
from quire.functions.records import with_institutions
from quire.functions.text import nfc
from quire.operators.columns import with_columns_no_pushdown
from quire.presets import HOLDING_MARKS
from quire.sources.outputs import overwrite_writer

SUBSET = "subset"
RECORDS = "records"
REJECTS = "rejects"
_CLASSIFIED_LINES_SCHEMA = (
    "line_no bigint, idn string, reason string, line binary, destination string"
)


def _line_text() -> Column:
    return F.col("line").cast("string")


def _is_held(marks: Sequence[SubfieldFilter]) -> Column:
    return any_of(mark.found_in(_line_text()) for mark in marks)


def _filter_lines(lines_df: DataFrame, condition: Column) -> DataFrame:
    return (
        with_columns_no_pushdown(lines_df, _kept=condition)
        .filter("_kept")
        .drop("_kept")
    )


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that are well-formed records."""
    return _filter_lines(lines_df, reject_reason(_line_text()).isNull())


def is_held_or_malformed(marks: Sequence[SubfieldFilter] = HOLDING_MARKS) -> Column:
    """Return a predicate matching the lines that ``classify_lines`` retains."""
    return _is_held(marks) | reject_reason(_line_text()).isNotNull()


def filter_held_lines(
    lines_df: DataFrame, marks: Sequence[SubfieldFilter] = HOLDING_MARKS
) -> DataFrame:
    """Return valid lines with any of the holding marks. Only matching lines are validated."""
    return _filter_lines(
        lines_df, _is_held(marks) & reject_reason(_line_text()).isNull()
    )


def filter_held_records(
    records_df: DataFrame, marks: Sequence[SubfieldFilter] = HOLDING_MARKS
) -> DataFrame:
    """Return nested records with any of the holding marks."""
    return records_df.filter(any_of(mark.as_field_test().on_record() for mark in marks))


def with_reject_reason(lines_df: DataFrame) -> DataFrame:
    """Add the ``reason`` why a line is malformed; it is null for valid lines."""
    return with_columns_no_pushdown(lines_df, reason=reject_reason(_line_text()))


def filter_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, each with its rejection ``reason``."""
    return with_reject_reason(lines_df).filter(F.isnotnull("reason"))


def with_record_id(valid_df: DataFrame) -> DataFrame:
    """Add the NFC-normalized ``idn`` to valid lines."""
    return valid_df.withColumn("idn", record_id(_line_text())).withColumn(
        "idn", nfc(F.col("idn"))
    )


def parse_records(valid_df: DataFrame, tags: Iterable[str] | None = None) -> DataFrame:
    """Parse valid lines into ``line_no``, ``idn`` and ``fields``, normalized to NFC.

    If ``tags`` is given, only fields with those tags are parsed.
    """
    fields = parse_fields(_line_text(), tags)
    return with_record_id(valid_df).select("line_no", "idn", fields.alias("fields"))


def classify_lines(
    lines_df: DataFrame, marks: Sequence[SubfieldFilter] = HOLDING_MARKS
) -> DataFrame:
    """Set ``destination`` to subset for held lines and rejects for malformed ones; drop the rest.

    Lines are pattern-matched without being parsed or modified. Also supports streaming DataFrames.
    """
    is_valid = F.isnull("reason")
    return (
        with_reject_reason(lines_df)
        .filter(~is_valid | _is_held(marks))
        .select(
            "line_no",
            F.when(is_valid, record_id(_line_text())).alias("idn"),
            "reason",
            "line",
            F.when(is_valid, SUBSET).otherwise(REJECTS).alias("destination"),
        )
    )


def _write_by_destination(df: DataFrame, folder: str) -> None:
    overwrite_writer(df, folder).parquet(
        folder, partitionBy="destination", compression="zstd"
    )


def write_subset(
    lines_df: DataFrame, folder: str, marks: Sequence[SubfieldFilter] = HOLDING_MARKS
) -> None:
    """Write the held and rejected lines of a dump, overwriting any previous output."""
    _write_by_destination(classify_lines(lines_df, marks), folder)


def read_classified_lines(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Read the stored output of ``classify_lines``, optionally filtered by ``destination``."""
    lines_df = spark.read.schema(_CLASSIFIED_LINES_SCHEMA).parquet(folder)
    return (
        lines_df.filter(F.col("destination") == destination)
        if destination
        else lines_df
    )


def ingest(lines_df: DataFrame, folder: str) -> DataFrame:
    """Store every valid line as one nested record and the rest as rejects; return the records.

    Each stored field includes its position in the record and the institution it belongs to.
    """
    is_valid = F.isnull("reason")
    parsed_df = (
        lines_df.withColumn("reason", reject_reason(_line_text()))
        .withColumns(
            {
                "idn": F.when(is_valid, record_id(_line_text())),
                "fields": F.when(is_valid, parse_fields(_line_text())),
            }
        )
        .select(
            "line_no",
            nfc(F.col("idn")).alias("idn"),
            with_institutions(F.col("fields")).alias("fields"),
            "reason",
            F.when(~is_valid, F.col("line")).alias("line"),
            F.when(is_valid, RECORDS).otherwise(REJECTS).alias("destination"),
        )
    )
    _write_by_destination(parsed_df, folder)
    stored_df = lines_df.sparkSession.read.schema(parsed_df.schema).parquet(folder)
    return stored_df.filter(F.col("destination") == RECORDS).select(
        "line_no", "idn", "fields"
    )


def explode_subfields(records_df: DataFrame) -> DataFrame:
    """Return one row per subfield, with its parent field's columns and its index ``sub_pos``."""
    return (
        records_df.select("*", F.inline("fields"))
        .select("*", F.posexplode("subfields").alias("sub_pos", "subfield"))
        .select("*", "subfield.*")
        .drop("fields", "subfields", "subfield")
    )
