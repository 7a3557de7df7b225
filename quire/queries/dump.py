"""Queries on the raw catalogue dump."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.records import first_value, subfield_equals, subfield_exists
from quire.operators.columns import union_by_name
from quire.operators.selection import Selector
from quire.plans import ingest
from quire.plans.exports import FORMER_SHELFMARK
from quire.plans.store import compare_with_dump, look_up_records, merge_dump
from quire.queries import inputs
from quire.reports.catalogue import (
    RecordExport,
    estimate_subfield_cardinality,
    write_exports,
)
from quire.sources.lines import contains_line_feed, recompress_dump
from quire.sources.outputs import store
from quire.sources.tables import read_table


def prepare_subset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter the dump to the records that the museum holds, and store them for later stages."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/dump"
    ingest.write_subset(inputs.dump(spark, data_dir), folder)
    subset_df = ingest.read_classified_lines(spark, folder, ingest.SUBSET)
    return subset_df.selectExpr("idn", "string(line) AS record")


def ingest_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the dump as nested records, and return one row per stored subfield."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/catalogue"
    records_df = ingest.ingest(inputs.dump(spark, data_dir), folder)
    return ingest.explode_subfields(records_df).select(
        "line_no",
        "pos",
        "sub_pos",
        "idn",
        "tag",
        "occurrence",
        "institution",
        "code",
        "value",
    )


def repack_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompress the dump as splittable bzip2 files, and return each line's checksum.

    Lines containing a line feed cannot be written as text. They are quarantined in a separate
    table and have a null ``line_no`` in the result.
    """
    folder = inputs.resolve_output_folder(spark, output)
    lines_df = read_table(spark, data_dir, "dump_lines")
    quarantined_df = store(
        lines_df.filter(contains_line_feed()), f"{folder}/unwritable_lines"
    )
    recompressed_df = recompress_dump(
        lines_df.filter(~contains_line_feed()), f"{folder}/repacked_dump"
    )
    return union_by_name([recompressed_df, quarantined_df.drop("line_no")]).selectExpr(
        "line_no", "bigint(octet_length(line)) AS byte_count", "md5(line) AS line_md5"
    )


def dump_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the dump's malformed lines as raw bytes, and return the reject reason for each."""
    rejects_df = ingest.filter_rejected_lines(inputs.dump(spark, data_dir))
    stored_df = store(
        rejects_df, f"{inputs.resolve_output_folder(spark, output)}/rejects"
    )
    return stored_df.selectExpr(
        "line_no", "reason", "bigint(octet_length(line)) AS byte_count"
    )


def dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the dump against the stored catalogue to find new, withdrawn and changed records."""
    return compare_with_dump(
        inputs.records(spark, data_dir), inputs.dump(spark, data_dir)
    )


def merge_dump_into_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the dump into the stored catalogue, and return each record's merge outcome."""
    merged_df = merge_dump(
        inputs.dump(spark, data_dir),
        f"{inputs.resolve_output_folder(spark, output)}/store",
        initial=read_table(spark, data_dir, "catalog_records"),
    )
    return merged_df.select(
        "idn",
        "outcome",
        "line_no",
        F.size("fields").alias("field_count"),
        first_value("021A", "a", keep_blank=True).alias("tit_a"),
    )


def listed_title_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the dump, and return the merge outcome for each title in the project lists."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/store"
    merge_dump(
        inputs.dump(spark, data_dir),
        folder,
        read_table(spark, data_dir, "catalog_records"),
    )
    project_list_df = read_table(spark, data_dir, "project_list").filter("idn != ''")
    row_counts_df = project_list_df.groupBy("idn").agg(F.count("*").alias("list_rows"))
    outcome = F.nvl("outcome", F.lit("unknown")).alias("outcome")
    title = first_value("021A", "a", keep_blank=True).alias("tit_a")
    return look_up_records(row_counts_df, folder).select(
        "idn", "list_rows", outcome, title
    )


def _default_exports() -> dict[str, RecordExport]:
    headers = [f"value_{number}" for number in range(1, 6)]

    def build_link_export(tag: str) -> RecordExport:
        selector = Selector(tag, dict(zip("9ltxy", headers)))
        return RecordExport([selector], where=subfield_exists(tag, "9").on_record())

    subfield_paths = [
        ("021A", "a"),
        ("209A", "a"),
        ("209A", "f"),
        ("209C", "a"),
        ("237A", "a"),
    ]
    exhibited_export = RecordExport(
        [
            Selector(tag, {code: header})
            for (tag, code), header in zip(subfield_paths, headers)
        ],
        where=subfield_equals("209A", "f", "DBSM/DA").on_record(),
        drop=[FORMER_SHELFMARK],
        merge_with="|",
    )
    return {
        "parallel": build_link_export("039D"),
        "reproduction": build_link_export("039I"),
        "exhibited": exhibited_export,
    }


def custom_dump_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exports: Mapping[str, RecordExport] | None = None,
) -> DataFrame:
    """Write a batch of named exports from the museum's subset of the raw dump as CSV tables.

    By default they list the parallel editions, the reproductions and the books on exhibition.
    """
    records_df = ingest.parse_records(
        ingest.filter_held_lines(inputs.dump(spark, data_dir))
    )
    folder = f"{inputs.resolve_output_folder(spark, output)}/custom_exports"
    tables = write_exports(records_df, exports or _default_exports(), folder)
    return union_by_name(
        df.select(F.lit(name).alias("export_name"), "*") for name, df in tables.items()
    )


def approx_subfield_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values for each tag and subfield in the dump."""
    valid_df = ingest.filter_valid_lines(inputs.dump(spark, data_dir))
    return estimate_subfield_cardinality(ingest.parse_records(valid_df))
