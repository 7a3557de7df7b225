"""Explicit schemas and column groups.

Schemas are never inferred: ids can have leading zeros or end in ``X``, so they must stay strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a struct of nullable fields; columns without a type default to string."""
    fields = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(name, data_type) for name, data_type in fields])


# The key of a physical copy, and the join key between project lists and extracts.
COPY_KEY = ("idn", "einrichtung", "exemplar")
LIST_KEY = ("collection", "akz", "idn")

# The columns whose changes are tracked from one extract to the next.
COPY_STATE_COLUMNS = ("signatur_a", "standort", "ausleihcode", "wert")

# The project list columns that are sourced from the catalogue.
CATALOGUE_COLUMNS = ("bbg", "signatur_g", "signatur_a", "titel", "stuecktitel", "wert")

# Alias for a user-added "Position" column, which would collide with a merged list's position.
OWN_POSITION = "own_position"

SUBFIELD = _struct("code", "value")
FIELD = _struct("tag", "occurrence", ("subfields", ArrayType(SUBFIELD)))
RECORDS = _struct("idn", ("fields", ArrayType(FIELD)))

DUMP_LINES = _struct(("line_no", LongType()), ("line", BinaryType()))
COPY_LINES = _struct(("line_no", LongType()), "collection", "line")
BLOCKLIST_LINES = _struct(("line_no", LongType()), "line")

TITLE_ROWS = _struct(
    ("row_no", LongType()),
    "collection",
    "idn",
    "bbg",
    "jahr",
    "tit_a",
    "tit_d",
    "tit_y",
    "umfang",
    "stuecktitel_l",
    "stuecktitel_a",
    "f4256",
    "f4243",
    "f4241",
    "f4105_9",
    "f4105_g",
)

EXTRACT = _struct(
    "collection",
    "idn",
    "akz",
    "bbg",
    "standort",
    "signatur_g",
    "signatur_a",
    "titel",
    "stuecktitel",
    "umfang",
    "f4243",
    "f4256",
    "f4241",
    "f4105_9",
    "f4105_g",
    "ausleihcode",
    "sig_komm",
    "f4801_a",
    "bibliothek",
    "einrichtung",
    "exemplar",
    "wert",
    ("jahr", IntegerType()),
)
EXTRACT_COLUMNS = tuple(name for name in EXTRACT.names if name != "collection")
EXTRACT_ROWS = StructType([*EXTRACT.fields, StructField("snapshot_date", DateType())])

PROJECT_LIST = _struct(
    ("row_no", LongType()),
    "collection",
    "gruppe",
    ("digi", BooleanType()),
    "portal_link",
    "akz",
    "idn",
    "signatur",
    *CATALOGUE_COLUMNS,
    "whitelist",
    ("height_cm", DoubleType()),
    ("thickness_cm", DoubleType()),
    "damage",
    "binding_type",
    "binding_type_note",
    "opening_angle",
    "opening_angle_note",
    "supervised",
    "supervised_note",
    "test_phase",
    "test_phase_note",
    "restoration_hours",
    "restaurierung",
    "remark",
)

CELL_NOTES = _struct(
    ("note_id", LongType()),
    ("row_no", LongType()),
    "column_name",
    "note",
    ("noted_at", TimestampNTZType()),
)

RESTORATION_LIST = _struct("akz", "idn", "signatur")

VALUATION_SHEET = _struct(
    ("row_no", LongType()),
    "akz",
    "idn",
    "signatur",
    "bbg",
    "signatur_a",
    "titel",
    "umfang",
    "jahr",
    "wert",
)

REPRODUCTION_SOURCES = _struct(("note_no", LongType()), "idn", "bibliothek", "signatur")

# The tables in a data directory, each stored as ``<name>.parquet``.
TABLES = {
    "dump_lines": DUMP_LINES,
    "catalog_records": RECORDS,
    "title_rows": TITLE_ROWS,
    "copy_lines": COPY_LINES,
    "blocklist_lines": BLOCKLIST_LINES,
    "extract_rows": EXTRACT_ROWS,
    "project_list": PROJECT_LIST,
    "cell_notes": CELL_NOTES,
    "restoration_list": RESTORATION_LIST,
    "valuation_sheet": VALUATION_SHEET,
    "reproduction_sources": REPRODUCTION_SOURCES,
}
