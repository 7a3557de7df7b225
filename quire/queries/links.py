"""Queries on the links between titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.plans.blocklist import write_extended_blocklist
from quire.presets import COLLECTIONS
from quire.queries import inputs
from quire.reports import links
from quire.reports.reproductions import classify_reproductions, classify_by_source_notes
from quire.sources.csv_tables import write_collection_tables, write_csv
from quire.sources.scratch import stage
from quire.sources.tables import read_table


def _read_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_records")


def linked_editions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each collection's titles that link to a parallel edition or a reproduction."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/linked_editions"
    report = stage(links.find_edition_links(_read_catalog_records(spark, data_dir)))
    write_collection_tables(
        report, folder, [collection.key for collection in COLLECTIONS]
    )
    return report


def bound_with_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of works bound with another work, by year."""
    report = links.find_bound_with_works(_read_catalog_records(spark, data_dir))
    write_csv(report, f"{inputs.resolve_output_folder(spark, output)}/bound_with")
    return report


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all links between titles, flagging dangling and non-reciprocal links."""
    return links.resolve_link_targets(_read_catalog_records(spark, data_dir))


def host_volume_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root volume or unit of each dependent work."""
    return links.find_root_volumes(_read_catalog_records(spark, data_dir))


def edition_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into connected components by their parallel-edition and reproduction links."""
    return links.find_edition_components(_read_catalog_records(spark, data_dir))


def blocklist_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocklist extended with all descendant works of blocked volumes."""
    return links.find_blocked_descendants(
        _read_catalog_records(spark, data_dir), inputs.blocklist(spark, data_dir)
    )


def blocklist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that link to an online version but are still in an extract."""
    return links.find_titles_with_online_version(
        inputs.latest(spark, data_dir),
        _read_catalog_records(spark, data_dir),
        inputs.blocklist(spark, data_dir),
    )


def review_reproductions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find online editions made from the library's own copies and write an extended blocklist."""
    sources = read_table(spark, data_dir, "reproduction_sources")
    blocklist = inputs.blocklist(spark, data_dir)
    classified = stage(
        classify_by_source_notes(
            _read_catalog_records(spark, data_dir), sources, blocklist
        )
    )
    comment_expr = "'online as ' || target_idn AS comment"
    additions = classified.filter("to_block").selectExpr("idn", comment_expr)
    output_path = (
        f"{inputs.resolve_output_folder(spark, output)}/extended_blocklist.txt"
    )
    write_extended_blocklist(
        read_table(spark, data_dir, "blocklist_lines"), additions, output_path
    )
    return classified


def reproduction_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect evidence that each linked reproduction is of our copy, even without a source note."""
    sources = read_table(spark, data_dir, "reproduction_sources")
    blocklist = inputs.blocklist(spark, data_dir)
    return classify_reproductions(
        _read_catalog_records(spark, data_dir), sources, blocklist
    )
