"""Predicates and projections on nested PICA+ records.

A record's ``fields`` column is an ordered array of ``struct<tag, occurrence, subfields>``, and
``subfields`` is an ordered array of ``struct<code, value>``. Tags and codes can repeat. All
expressions operate on a single row and require no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.arrays import split_before
from quire.functions.logic import (
    NonEmpty,
    Matches,
    OneOf,
    StartsWith,
    ValuePredicate,
    all_of,
    is_true,
)
from quire.functions.text import nfc, null_if_empty

TAG_PATTERN = "[012][0-9]{2}[A-Z@]"
CODE_PATTERN = "[0-9A-Za-z]"

# Fields that mark the start of a record and of each institution's holdings within it.
ID_TAG, ID_CODE = "003@", "0"
INSTITUTION_TAG, INSTITUTION_CODE = "101@", "a"

Tags = str | Iterable[str]


def _validate_tags(tags: Tags) -> tuple[str, ...]:
    tags = (tags,) if isinstance(tags, str) else tuple(tags)
    if not tags or not all(re.fullmatch(TAG_PATTERN, tag) for tag in tags):
        raise ValueError(f"expected PICA+ tags such as '209A', got {tags!r}")
    return tags


def _validate_code(code: str) -> str:
    if not re.fullmatch(CODE_PATTERN, code):
        raise ValueError(f"expected one letter or digit as subfield code, got {code!r}")
    return code


@dataclass(frozen=True)
class FieldPredicate:
    """A predicate whose conditions must all be satisfied by the same field.

    Each condition pairs subfield codes with a value predicate, and is true if any subfield with
    one of those codes matches. Occurrences are ignored, and null values never match.
    """

    tags: tuple[str, ...]
    conditions: tuple[tuple[str, ValuePredicate], ...] = ()

    def on_field(self, field: Column) -> Column:
        """Check whether the field matches. The result is never null."""

        def any_subfield(codes: str, predicate: ValuePredicate) -> Column:
            return F.exists(
                field["subfields"],
                lambda s: s["code"].isin(*codes) & predicate(s["value"]),
            )

        subfield_checks = [
            any_subfield(codes, predicate) for codes, predicate in self.conditions
        ]
        return is_true(all_of([field["tag"].isin(*self.tags), *subfield_checks]))

    def on_record(self, fields: Column | str = "fields") -> Column:
        """Check whether any field of the record matches. Combine results with ``&`` and ``|``."""
        return F.exists(fields, self.on_field)


def field_matches(
    tags: Tags, *conditions: tuple[str, ValuePredicate]
) -> FieldPredicate:
    """Match a field meeting all conditions: ``field_matches("209A", ("x", OneOf("00")), ...)``."""
    return FieldPredicate(_validate_tags(tags), conditions)


def subfield_startswith(tags: Tags, codes: str, *prefixes: str) -> FieldPredicate:
    """Match fields where a subfield in ``codes`` starts with any of ``prefixes``."""
    return field_matches(tags, (codes, StartsWith(*prefixes)))


def subfield_equals(tags: Tags, codes: str, *texts: str) -> FieldPredicate:
    """Match fields where a subfield in ``codes`` equals any of ``texts``."""
    return field_matches(tags, (codes, OneOf(*texts)))


def subfield_matches(tags: Tags, codes: str, pattern: str) -> FieldPredicate:
    """Match fields where a subfield in ``codes`` contains a match for the regular expression."""
    return field_matches(tags, (codes, Matches(pattern)))


def subfield_exists(tags: Tags, codes: str) -> FieldPredicate:
    """Match fields where a subfield in ``codes`` has a non-empty value."""
    return field_matches(tags, (codes, NonEmpty()))


def keep_fields(tags: Tags, fields: Column | str = "fields") -> Column:
    """Keep only the fields with one of the given tags."""
    return F.filter(fields, lambda field: field["tag"].isin(*_validate_tags(tags)))


def drop_fields(predicate: FieldPredicate, fields: Column | str = "fields") -> Column:
    """Drop the fields that match the predicate."""
    return F.filter(fields, lambda field: ~predicate.on_field(field))


def field_values(field: Column, code: str, keep_blank: bool = False) -> Column:
    """Return a field's values for ``code`` in order, skipping null and empty ones by default."""

    def is_selected(subfield: Column) -> Column:
        has_code = subfield["code"] == _validate_code(code)
        return has_code if keep_blank else has_code & (subfield["value"] != "")

    return F.filter(field["subfields"], is_selected)["value"]


def values(tags: Tags, code: str, keep_blank: bool = False) -> Column:
    """Return the values for ``code`` across a record's fields with the given tags, in order."""
    tag_list = ", ".join(f"'{tag}'" for tag in _validate_tags(tags))
    fields_sql = (
        f"filter(fields, f -> f.tag IN ({tag_list}) AND f.subfields IS NOT NULL)"
    )
    filter_sql = f"s.code = '{_validate_code(code)}'" + (
        "" if keep_blank else " AND s.value != ''"
    )
    return F.expr(f"filter(flatten({fields_sql}.subfields), s -> {filter_sql}).value")


def first_value(tags: Tags, code: str, keep_blank: bool = False) -> Column:
    """Return the first element of ``values``, or null if there is none."""
    return F.get(values(tags, code, keep_blank), 0)


def merge_values(texts: Column, separator: str = "|") -> Column:
    """Join repeated values into one delimited string, or return null if there are none."""
    return null_if_empty(F.array_join(texts, separator))


def _map_subfields(fields: Column | str, func: Callable[[Column], Column]) -> Column:
    return F.transform(fields, lambda f: f.withField("subfields", func(f["subfields"])))


def normalize_fields(fields: Column | str = "fields") -> Column:
    """Normalise every subfield value to Unicode NFC."""

    def normalize(subfield: Column) -> Column:
        return F.struct(
            subfield["code"].alias("code"), nfc(subfield["value"]).alias("value")
        )

    return _map_subfields(fields, lambda subfields: F.transform(subfields, normalize))


def drop_blank_subfields(fields: Column | str = "fields") -> Column:
    """Drop subfields whose value is null or empty."""
    return _map_subfields(
        fields, lambda subfields: F.filter(subfields, lambda s: s["value"] != "")
    )


def with_institutions(fields: Column) -> Column:
    """Annotate each field with its index ``pos`` and the ``institution`` it belongs to.

    Assignment is positional: holdings belong to the nearest institution field at or before them.
    Title fields, whose tags start with 0, get a null institution.
    """

    def add_name(block: Column) -> Column:
        header = F.get(block["items"], 0)
        name = F.get(field_values(header, INSTITUTION_CODE, keep_blank=True), 0)
        return block.withField("name", F.when(header["tag"] == INSTITUTION_TAG, name))

    def annotate_block(block: Column) -> Column:
        def annotate_field(field: Column, index: Column) -> Column:
            return F.struct(
                (block["start"] + index).alias("pos"),
                field["tag"].alias("tag"),
                field["occurrence"].alias("occurrence"),
                F.when(~field["tag"].startswith("0"), block["name"]).alias(
                    "institution"
                ),
                field["subfields"].alias("subfields"),
            )

        return F.transform(block["items"], annotate_field)

    blocks = split_before(fields, lambda field, _: field["tag"] == INSTITUTION_TAG)
    return F.flatten(F.transform(F.transform(blocks, add_name), annotate_block))
