"""Flatten selected subfields of nested records, exploding or concatenating repeated values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.logic import ValuePredicate
from quire.functions.records import field_matches, field_values, merge_values, values


@dataclass(frozen=True)
class Selector:
    """Subfields to select from the fields with a given tag.

    ``columns`` maps each subfield code to an output column name. Subfields of one selector stay
    paired by field. ``guard`` restricts the selection to fields matching its (codes, predicate)
    pairs. Null and empty values are treated as missing.
    """

    tag: str
    columns: Mapping[str, str]
    guard: tuple[tuple[str, ValuePredicate], ...] = ()

    def fields(self) -> Column:
        """Return the record's fields that match this selector."""
        return F.filter("fields", field_matches(self.tag, *self.guard).on_field)

    def values(self, code: str) -> Column:
        """Return all values of a subfield code in the matching fields."""
        if not self.guard:
            return values(self.tag, code)
        return F.flatten(
            F.transform(self.fields(), lambda field: field_values(field, code))
        )


def build_merged_columns(
    selectors: Sequence[Selector], separator: str = "|"
) -> dict[str, Column]:
    """Map each selected column name to its concatenated values, or null if there are none."""
    return {
        name: merge_values(selector.values(code), separator)
        for selector in selectors
        for code, name in selector.columns.items()
    }


def select_merged(
    records_df: DataFrame, selectors: Sequence[Selector], separator: str = "|"
) -> DataFrame:
    """Return one row per record, replacing ``fields`` with the selected columns."""
    return records_df.withColumns(build_merged_columns(selectors, separator)).drop(
        "fields"
    )


def select_exploded(records_df: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Return one row per combination of a record's selected values, dropping ``fields``.

    A missing field or subfield yields a single null. Duplicate rows are preserved.
    """
    value_arrays = {
        f"_choice{i}": _values_per_field(selector)
        for i, selector in enumerate(selectors)
    }
    df = records_df.withColumns(value_arrays).drop("fields")
    for array_col, selector in zip(value_arrays, selectors):
        df = df.withColumn(array_col, F.explode_outer(array_col))
        for index, name in enumerate(selector.columns.values()):
            df = df.withColumn(name, F.explode_outer(F.col(array_col)[index]))
    return df.drop(*value_arrays)


def _values_per_field(selector: Selector) -> Column:
    """Return each code's values per field. With a single code, all fields are treated as one."""
    codes = list(selector.columns)
    if len(codes) == 1:
        return F.array(F.array(selector.values(codes[0])))
    return F.transform(
        selector.fields(),
        lambda field: F.array(*[field_values(field, code) for code in codes]),
    )
