"""The plain-text form of a PICA+ field: ``209A/01 $a IV 9, 2 $x 00`` or ``209A/01 $aIV 9, 2$x00``.

Values are read without the white space around them, and empty ones do not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.records import (
    ID_CODE,
    ID_TAG,
    INSTITUTION_CODE,
    INSTITUTION_TAG,
    TAG_PATTERN,
)
from quire.functions.text import null_if_empty

_FIELD_HEADER_PATTERN = rf"\A({TAG_PATTERN})(?:/([0-9]+))? \$"
_VALUE_PATTERN = r"\s*+([^$]*[^$\s])"


def is_field_line(line: Column, tag: str | None = None) -> Column:
    """Check whether the line starts with a valid field header and, if given, has this tag."""
    return (
        line.rlike(_FIELD_HEADER_PATTERN)
        if tag is None
        else line.startswith(tag) & line.rlike(_FIELD_HEADER_PATTERN)
    )


def line_tag(line: Column) -> Column:
    """Extract the tag of a field line."""
    return F.substring(line, 1, 4)


def line_occurrence(line: Column) -> Column:
    """Extract the occurrence of a field line, or null if it has none or is not a field line."""
    return null_if_empty(F.regexp_extract(line, _FIELD_HEADER_PATTERN, 2))


def line_values(line: Column, code: str) -> Column:
    """Extract all values of a subfield code from the line, in order."""
    return F.regexp_extract_all(line, F.lit(rf"\${code}{_VALUE_PATTERN}"), 1)


def line_value(line: Column, code: str) -> Column:
    """Extract the first value of a subfield code from the line, or ``''`` if there is none."""
    return F.regexp_extract(line, rf"\${code}{_VALUE_PATTERN}", 1)


def extract_section_keys(line: Column) -> dict[str, Column]:
    """Extract the ``idn`` and ``einrichtung`` keys to forward-fill; null where a line sets none.

    A section header without a value yields ``''``, which resets the previous value.
    """
    is_record_start = is_field_line(line, ID_TAG)
    return {
        "idn": F.when(is_record_start, line_value(line, ID_CODE)),
        "einrichtung": F.when(is_record_start, "").when(
            is_field_line(line, INSTITUTION_TAG), line_value(line, INSTITUTION_CODE)
        ),
    }


def line_subfields(line: Column) -> Column:
    """Parse the line's subfields into an array of ``struct<code, value>``."""
    pattern = F.lit(rf"\$([^$]){_VALUE_PATTERN}")
    return F.arrays_zip(
        F.regexp_extract_all(line, pattern, 1).alias("code"),
        F.regexp_extract_all(line, pattern, 2).alias("value"),
    )


def parse_field(line: Column) -> Column:
    """Parse a field line into a nested field struct."""
    return F.struct(
        line_tag(line).alias("tag"),
        line_occurrence(line).alias("occurrence"),
        line_subfields(line).alias("subfields"),
    )


def format_field(field: Column) -> Column:
    """Format a nested field as a line, omitting subfields with a null code or value."""
    parts = F.transform(
        field["subfields"],
        lambda s: F.concat(F.lit("$"), s["code"], F.lit(" "), s["value"]),
    )
    return F.concat_ws(" ", F.concat_ws("/", field["tag"], field["occurrence"]), parts)
