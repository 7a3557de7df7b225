"""PICA+ dump format: one record per line, where 0x1E ends a field and 0x1F starts a subfield."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.records import (
    CODE_PATTERN,
    ID_CODE,
    ID_TAG,
    TAG_PATTERN,
    FieldPredicate,
    subfield_equals,
    subfield_startswith,
)
from quire.functions.text import nfc

FIELD_END = "\x1e"
SUBFIELD_START = "\x1f"

# Possessive quantifiers match iteratively, avoiding a stack overflow on thousands of fields.
_RECORD_PATTERN = rf"\A(?:{TAG_PATTERN}(?:/[0-9]{{2,3}})? (?:\x1f{CODE_PATTERN}[^\x1e\x1f]*)++\x1e)++\z"


def _subfield_prefix_pattern(tag: str, code: str) -> str:
    """Build a regex matching from the start of a field up to the value of the given subfield."""
    return rf"{tag}(?<![^\x1e]{tag})[^\x1e]*?\x1f{code}"


@dataclass(frozen=True)
class SubfieldFilter:
    """Filter unparsed lines by exact subfield value, or by prefix if ``prefix`` is set."""

    tag: str
    code: str
    value: str
    prefix: bool = False

    def found_in(self, text: Column) -> Column:
        """Check whether a valid line matches. A substring prefilter skips the regex for most."""
        end = "" if self.prefix else r"[\x1e\x1f]"
        pattern = (
            _subfield_prefix_pattern(self.tag, self.code) + re.escape(self.value) + end
        )
        return text.contains(SUBFIELD_START + self.code + self.value) & text.rlike(
            pattern
        )

    def as_field_test(self) -> FieldPredicate:
        """Return the equivalent predicate for nested records."""
        build_predicate = subfield_startswith if self.prefix else subfield_equals
        return build_predicate(self.tag, self.code, self.value)


def record_id(text: Column) -> Column:
    """Extract the raw record id from a line, or ``''`` if it has none."""
    return F.regexp_extract(
        text, _subfield_prefix_pattern(ID_TAG, ID_CODE) + r"([^\x1e\x1f]*)", 1
    )


def reject_reason(text: Column) -> Column:
    """Return why a line is invalid (``empty``, ``encoding``, ``syntax``, ``no_id``), or null."""
    return (
        F.when(text == "", "empty")
        .when(~F.is_valid_utf8(text), "encoding")
        .when(~text.rlike(_RECORD_PATTERN), "syntax")
        .when(record_id(text) == "", "no_id")
    )


def parse_fields(text: Column, tags: Iterable[str] | None = None) -> Column:
    """Parse a valid line into nested fields, optionally keeping only the given tags.

    Values are normalised to NFC individually, because normalising the whole line would merge a
    subfield code with a combining mark that follows it.
    """

    def parse_subfield(part: Column) -> Column:
        value = nfc(F.substr(part, F.lit(2)))
        return F.struct(F.substring(part, 1, 1).alias("code"), value.alias("value"))

    def parse_field(parts: Column) -> Column:
        header = parts[0]
        return F.struct(
            F.substring(header, 1, 4).alias("tag"),
            F.when(header.contains("/"), F.rtrim(F.substring(header, 6, 3))).alias(
                "occurrence"
            ),
            F.transform(F.slice(parts, 2, F.size(parts)), parse_subfield).alias(
                "subfields"
            ),
        )

    def is_selected(raw: Column) -> Column:
        return raw != "" if tags is None else F.substring(raw, 1, 4).isin(*sorted(tags))

    raw_fields = F.filter(F.split(text, FIELD_END), is_selected)
    return F.transform(
        F.transform(raw_fields, lambda raw: F.split(raw, SUBFIELD_START)), parse_field
    )


def format_record(fields: Column | str = "fields") -> Column:
    """Serialise nested fields to a dump line; the inverse of ``parse_fields``.

    Omits what the format cannot represent: subfields with a null code or value, and fields with
    no tag or no subfields.
    """

    def format_field(field: Column) -> Column:
        start = F.lit(SUBFIELD_START)
        parts = F.transform(
            field["subfields"], lambda s: F.concat(start, s["code"], s["value"])
        )
        body = F.array_join(parts, "")
        header = F.concat_ws("/", field["tag"], field["occurrence"])
        formatted = F.concat(header, F.lit(" "), body, F.lit(FIELD_END))
        return F.when(field["tag"].isNotNull() & (body != ""), formatted)

    return F.array_join(F.transform(fields, format_field), "")


def unwritable_reason(line: Column, fields: Column | str = "fields") -> Column:
    """Return why the fields would not round-trip through their ``format_record`` line, or null.

    The reason is ``delimiter`` if a subfield contains a line feed or a format delimiter, ``code``
    if a subfield code is not exactly one character, and otherwise the line's ``reject_reason``.
    """

    def any_subfield(predicate: Callable[[Column], Column]) -> Column:
        return F.exists(
            fields, lambda f: f["tag"].isNotNull() & F.exists(f["subfields"], predicate)
        )

    def has_delimiter(subfield: Column) -> Column:
        return F.concat(subfield["code"], subfield["value"]).rlike(r"[\n\x1e\x1f]")

    def has_invalid_code(subfield: Column) -> Column:
        return subfield["value"].isNotNull() & (F.length(subfield["code"]) != 1)

    return (
        F.when(any_subfield(has_delimiter), "delimiter")
        .when(any_subfield(has_invalid_code), "code")
        .otherwise(reject_reason(line))
    )
