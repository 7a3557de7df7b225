"""Searching and profiling the nested catalogue records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.arrays import matching_condition_names, split_before
from quire.functions.logic import all_of, any_of
from quire.functions.records import (
    FieldPredicate,
    Tags,
    drop_blank_subfields,
    drop_fields,
    field_values,
    keep_fields,
    subfield_equals,
    with_institutions,
)
from quire.functions.sketches import distinct_sketch
from quire.functions.text import nfc
from quire.operators.columns import with_columns_no_pushdown
from quire.operators.selection import Selector, select_merged, select_exploded
from quire.plans.exports import FORMER_SHELFMARK
from quire.plans.ingest import explode_subfields
from quire.presets import CURRENT_SHELFMARK
from quire.sources.csv_tables import write_csv
from quire.sources.scratch import stage


def search(records: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Return one row per named search and matching record, using a single scan for all searches."""
    return records.select(
        F.explode(matching_condition_names(searches)).alias("search_name"),
        "idn",
        F.size("fields").alias("field_count"),
    )


@dataclass(frozen=True, eq=False)
class RecordExport:
    """An export specification: record filter, field filters and subfields to select as columns.

    ``where`` is evaluated on the full record, before ``keep`` and ``drop`` remove any fields.
    Repeated values are exploded into rows, or concatenated if ``merge_with`` sets a separator.
    """

    select: Sequence[Selector]
    where: Column | None = None
    keep: Tags | None = None
    drop: Sequence[FieldPredicate] = ()
    merge_with: str | None = None

    def takes_record(self) -> Column:
        return F.lit(True) if self.where is None else self.where

    def rows(self, records: DataFrame) -> DataFrame:
        """Build the export table, replacing ``fields`` with the selected columns."""
        records = records.filter(self.takes_record())
        if self.keep is not None:
            records = records.withColumn("fields", keep_fields(self.keep))
        for predicate in self.drop:
            records = records.withColumn("fields", drop_fields(predicate))
        if self.merge_with is None:
            return select_exploded(records, self.select)
        return select_merged(records, self.select, self.merge_with)


def write_exports(
    records: DataFrame, exports: Mapping[str, RecordExport], folder: str
) -> dict[str, DataFrame]:
    """Write one CSV table per export and return the DataFrames keyed by export name.

    The input is scanned once, regardless of the number of exports.
    """
    matches_any_export = any_of(export.takes_record() for export in exports.values())
    matching_records = stage(
        with_columns_no_pushdown(records, _wanted=matches_any_export)
        .filter("_wanted")
        .drop("_wanted")
    )
    tables = {name: export.rows(matching_records) for name, export in exports.items()}
    for name, df in tables.items():
        write_csv(df, f"{folder}/{name}")
    return tables


def compute_subfield_usage(records: DataFrame) -> DataFrame:
    """Profile how often each tag and subfield code is used, empty or repeated.

    Repeats are counted within each record by sorting its subfields, so the shuffle carries only
    one partial aggregate per tag and code instead of one per record.
    """

    def field_entries(field: Column) -> Column:
        def to_entry(subfield: Column) -> Column:
            length = F.coalesce(F.length(subfield["value"]), F.lit(0))
            return F.struct(field["tag"], subfield["code"], length).cast(
                "struct<tag: string, code: string, length: int>"
            )

        return F.transform(field["subfields"], to_entry)

    def is_group_start(entry: Column, index: Column) -> Column:
        previous = F.get("entries", index - 1)
        return ~(
            entry["tag"].eqNullSafe(previous["tag"])
            & entry["code"].eqNullSafe(previous["code"])
        )

    entries = F.sort_array(
        F.flatten(F.array_compact(F.transform("fields", field_entries)))
    )
    return (
        records.select(entries.alias("entries"))
        .select(F.inline(split_before(F.col("entries"), is_group_start)))
        .selectExpr(
            "items[0].tag AS tag", "items[0].code AS code", "items.length AS lengths"
        )
        .dropna(subset=["tag", "code"])
        .groupBy("tag", "code")
        .agg(
            F.sum(F.size("lengths")).alias("value_count"),
            F.sum(F.size("lengths") - F.size(F.array_remove("lengths", 0))).alias(
                "empty_count"
            ),
            F.count("*").alias("record_count"),
            F.max(F.size("lengths")).cast("long").alias("max_per_record"),
            F.max(F.array_max("lengths")).alias("max_length"),
        )
    )


def estimate_subfield_cardinality(records: DataFrame) -> DataFrame:
    """Count non-empty values and estimate their distinct count per tag and code."""
    return (
        explode_subfields(records.select("fields"))
        .filter("value != ''")
        .groupBy("tag", "code")
        .agg(
            F.count("*").alias("value_count"),
            F.hll_sketch_estimate(distinct_sketch("value")).alias("distinct_values"),
        )
    )


def build_shelfmark_concordance(records: DataFrame) -> DataFrame:
    """Map each former shelfmark to the same copy's current shelfmark within the record."""

    def to_shelfmark_struct(field: Column) -> Column:
        return F.struct(
            field["pos"].alias("pos"),
            nfc(field["institution"]).alias("einrichtung"),
            field["occurrence"].alias("exemplar"),
            F.get(F.transform(field_values(field, "a"), nfc), 0).alias("shelfmark"),
        )

    def extract_shelfmarks(predicate: FieldPredicate) -> Column:
        entries = F.transform(
            F.filter("fields", predicate.on_field), to_shelfmark_struct
        )
        return F.filter(entries, lambda entry: entry["shelfmark"].isNotNull())

    def with_current_shelfmark(former: Column) -> Column:
        def is_same_copy(entry: Column) -> Column:
            return all_of(
                entry[key].eqNullSafe(former[key])
                for key in ("einrichtung", "exemplar")
            )

        current = F.get(F.filter("current", is_same_copy), 0)
        return former.withField("current_shelfmark", current["shelfmark"])

    shelfmark_records = (
        records.filter(FORMER_SHELFMARK.on_record())
        .withColumn("fields", drop_blank_subfields())
        .withColumn("fields", keep_fields("209A", with_institutions(F.col("fields"))))
    )
    is_current = subfield_equals("209A", "x", CURRENT_SHELFMARK)
    return (
        with_columns_no_pushdown(
            shelfmark_records, current=extract_shelfmarks(is_current)
        )
        .select(
            "idn",
            F.inline(
                F.transform(
                    extract_shelfmarks(FORMER_SHELFMARK), with_current_shelfmark
                )
            ),
        )
        .withColumnRenamed("shelfmark", "former_shelfmark")
    )
