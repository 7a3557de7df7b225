"""Parsers for manually entered numbers. Invalid input becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import null_if_empty

UNKNOWN_YEAR = 0


def cell_number(cell: Column) -> Column:
    """Parse a list cell as a double: ``' 0'`` and ``'0.0'`` are 0, ``'1,5'`` and ``'max 60'`` null."""
    return F.when(
        cell.rlike(r"\A *-?[0-9]{1,9}(\.[0-9]+)? *\z"), cell.try_cast("double")
    )


def amount(cell: Column) -> Column:
    """Parse an appraised value such as ``'1200 EUR'`` or ``'350,50'`` as ``decimal(11,2)``."""
    digits = F.regexp_extract(cell, r"\A([0-9]{1,9}(?:,[0-9]{2})?)(?: EUR)?\z", 1)
    return F.translate(digits, ",", ".").try_cast("decimal(11,2)")


def normalize_year(
    year: Column | str, lenient: bool = False, unknown_digit: str = "0"
) -> Column:
    """Parse a catalogue year as an integer. A missing year becomes 0, so it passes every cut-off.

    Unknown digits, written as ``X``, are replaced with ``unknown_digit``. ``lenient`` also accepts
    a lowercase ``x`` and square brackets.
    """
    text = F.coalesce(null_if_empty(year), F.lit(str(UNKNOWN_YEAR)))
    digits = F.translate(text, "Xx[]" if lenient else "X", unknown_digit * 2)
    return F.regexp_extract(digits, r"\A[0-9]{1,9}\z", 0).try_cast("int")
