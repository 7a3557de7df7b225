"""Route records to their collections and export their titles and copies.

All collections are processed in a single pass over the records, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.plain_format import format_field
from quire.functions.records import (
    ID_TAG,
    INSTITUTION_TAG,
    drop_fields,
    keep_fields,
    normalize_fields,
    subfield_equals,
)
from quire.operators.selection import Selector, build_merged_columns
from quire.plans.copies import COPY_FIELDS
from quire.presets import COLLECTIONS, FORMER_SHELFMARKS, Collection
from quire.sources.csv_tables import (
    CsvFiles,
    CsvFormat,
    layout_without,
    write_collection_tables,
)
from quire.sources.lines import read_copy_files

# Subfield-to-column mappings for the title export.
TITLE_FIELDS = (
    Selector("002@", {"0": "bbg"}),
    Selector("011@", {"a": "jahr"}),
    Selector("021A", {"a": "tit_a", "d": "tit_d", "Y": "tit_y"}),
    Selector("034D", {"a": "umfang"}),
    Selector("021B", {"l": "stuecktitel_l", "a": "stuecktitel_a"}),
    Selector("039I", {"9": "f4256"}),
    Selector("039D", {"9": "f4243"}),
    Selector("039B", {"9": "f4241"}),
    Selector("036H", {"9": "f4105_9", "g": "f4105_g"}),
)
TITLE_COLUMNS = tuple(name for name in schemas.TITLE_ROWS.names if name != "row_no")
TITLE_TAGS = frozenset(selector.tag for selector in TITLE_FIELDS)
COPY_TAGS = frozenset({ID_TAG, INSTITUTION_TAG, *COPY_FIELDS})
FORMER_SHELFMARK = subfield_equals("209A", "x", *FORMER_SHELFMARKS)

_TITLE_CSV_FORMAT = CsvFormat(schemas.TITLE_ROWS, row_number="row_no")


def routing_tags(collections: Sequence[Collection] = COLLECTIONS) -> frozenset[str]:
    """Return the tags referenced by the collections' predicates."""
    predicates = [
        predicate for c in collections for predicate in (c.titles, c.copies, c.links)
    ]
    return frozenset(tag for predicate in predicates for tag in predicate.tags)


def normalize_records(records_df: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Prune stored records to the given tags and normalize them to NFC, as the exports expect."""
    return records_df.withColumn("fields", normalize_fields(keep_fields(sorted(tags))))


def route_records(
    records_df: DataFrame, collections: Sequence[Collection] = COLLECTIONS
) -> DataFrame:
    """Return one row per record and matching ``collection``.

    The ``for_titles`` and ``for_copies`` flags indicate which exports include the record.
    """
    predicates = dict.fromkeys(
        predicate for c in collections for predicate in (c.titles, c.copies)
    )
    flags = {predicate: f"_meets{index}" for index, predicate in enumerate(predicates)}
    routes = [
        F.struct(F.lit(c.key), flags[c.titles], flags[c.copies]).cast(
            "struct<collection: string, for_titles: boolean, for_copies: boolean>"
        )
        for c in collections
    ]
    matched_routes = F.filter(
        F.array(*routes), lambda r: r["for_titles"] | r["for_copies"]
    )
    return (
        records_df.withColumn("_tested", keep_fields(sorted(routing_tags(collections))))
        .withColumns(
            {flag: predicate.on_record("_tested") for predicate, flag in flags.items()}
        )
        .select("*", F.inline(matched_routes))
        .drop("_tested", *flags.values())
    )


def with_title_columns(
    routed_df: DataFrame, collections: Sequence[Collection] = COLLECTIONS
) -> DataFrame:
    """Replace ``fields`` with the title export columns, joining repeated values with ``|``."""
    columns = build_merged_columns(TITLE_FIELDS)
    has_year = F.col("collection").isin([c.key for c in collections if c.has_year])
    return (
        routed_df.withColumn("fields", keep_fields(sorted(TITLE_TAGS)))
        .withColumns({**columns, "jahr": F.when(has_year, columns["jahr"])})
        .drop("fields")
    )


def with_copy_text(routed_df: DataFrame) -> DataFrame:
    """Add ``lines``: the record's copy fields as plain text, without former shelfmarks."""
    copy_fields = drop_fields(FORMER_SHELFMARK, keep_fields(sorted(COPY_TAGS)))
    return routed_df.withColumn("lines", F.transform(copy_fields, format_field))


def export_records(
    records_df: DataFrame, collections: Sequence[Collection] = COLLECTIONS
) -> DataFrame:
    """Route records and replace ``fields`` with the title columns and copy text."""
    return with_title_columns(
        with_copy_text(route_records(records_df, collections)), collections
    )


def select_title_export(exported_df: DataFrame) -> DataFrame:
    """Select the rows and columns for the title tables."""
    return exported_df.filter("for_titles").select(*TITLE_COLUMNS)


def select_copy_export(exported_df: DataFrame) -> DataFrame:
    """Select the rows and columns for the plain-text copy export."""
    return exported_df.filter("for_copies").select("collection", "idn", "lines")


def write_title_tables(
    titles_df: DataFrame, folder: str, collections: Sequence[Collection] = COLLECTIONS
) -> None:
    """Write one CSV table per collection, including ``jahr`` only where the year is exported."""
    layouts_with_year = {
        c.key: layout_without(titles_df) for c in collections if c.has_year
    }
    keys = [c.key for c in collections]
    write_collection_tables(
        titles_df, folder, keys, layout_without(titles_df, "jahr"), layouts_with_year
    )


def read_title_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the title tables of all collections as title rows.

    In a table without ``row_no``, rows are numbered by file name, then by position in the file.
    """
    return _TITLE_CSV_FORMAT.read_folder(spark, folder)


def read_export_files(
    spark: SparkSession,
    folder: str,
    collections: Sequence[str],
    title_file_template: str = "{}-titel.csv",
    copy_file_template: str = "{}-exemplare.dat",
) -> tuple[DataFrame, DataFrame]:
    """Read title rows and copy text from flat files named after their collection.

    Every collection must have both files, though they may contain no rows.
    """
    title_files = CsvFiles.named(
        spark, folder, {title_file_template.format(key): key for key in collections}
    )
    copy_paths = {
        key: f"{folder}/{copy_file_template.format(key)}" for key in collections
    }
    return _TITLE_CSV_FORMAT.rows(title_files), read_copy_files(spark, copy_paths)
