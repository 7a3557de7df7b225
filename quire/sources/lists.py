"""Read and write project lists, as CSV sheets for manual editing and as Parquet between runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quire import schemas
from quire.operators.columns import quoted, make_unique_name
from quire.sources.csv_dialects import Dialect
from quire.sources.csv_tables import (
    CsvFiles,
    CsvFormat,
    Layout,
    typed_name,
    write_collection_files,
)
from quire.sources.files import Location
from quire.sources.outputs import replace_partitioned_table

# Maps column names to sheet headers. Unlisted columns use their own name as the header.
SHEET_HEADERS = {
    "gruppe": "Gruppe",
    "portal_link": "Link zum Portal",
    "akz": "AKZ",
    "idn": "IDN",
    "signatur": "Signatur",
    "whitelist": "Whitelist",
    "opening_angle": "max. Öffnungs-winkel",
    "restoration_hours": "Rest.-\nAufwand gesamt\n(in Std.)",
    "restaurierung": "Restaurierung",
    "position": "Rang im Regal",
    schemas.OWN_POSITION: "Position",
}

# Read measurements as strings to preserve hand-entered values such as "23,5" or "ca. 4".
_SHEET_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.dataType == DoubleType()
            else field
        )
        for field in schemas.PROJECT_LIST
    ]
)
SHEET_FORMAT = CsvFormat(_SHEET_SCHEMA, SHEET_HEADERS, keep_others=True)

# Columns populated by a merge. They are added to any sheet that lacks them.
_MERGED_COLUMNS = (
    *("gruppe", "digi", "portal_link", "akz", "idn", "signatur"),
    *schemas.CATALOGUE_COLUMNS,
    *("restaurierung", "position"),
)

# Columns that a merge leaves unchanged, but that jobs interpret rather than read as plain text.
_INTERPRETED = ("row_no", "collection")

# Partition by a copy of the collection column so the data files keep all columns in order.
_PARTITION_COLUMN = "list_of"


class SheetLayout(NamedTuple):
    """The layout of a saved sheet: its ``columns`` with their headers, and its CSV ``dialect``."""

    columns: Layout
    dialect: Dialect


def _restore_raw_cells(project_list: DataFrame) -> DataFrame:
    """Set the output cells of interpreted columns to the raw text, or else the parsed value."""
    existing_columns = set(project_list.columns)
    cell_exprs = {}
    for name in existing_columns.intersection(_INTERPRETED):
        sources = [
            source for source in (typed_name(name), name) if source in existing_columns
        ]
        cell_exprs[typed_name(name)] = F.coalesce(
            *[F.col(source).cast("string") for source in sources]
        )
    return project_list.withColumns(cell_exprs)


def write_sheets(
    project_list: DataFrame,
    folder: str,
    collections: Iterable[str] = (),
    layouts: Mapping[str, SheetLayout] | None = None,
    resolve_paths: Callable[[str], Sequence[str]] = lambda name: [name],
    is_sorted: bool = False,
    complete: bool = True,
) -> None:
    """Write one CSV file per collection, including any of ``collections`` that have no rows.

    Merged lists are ordered by ``position``, all others by ``row_no``. Set ``is_sorted`` for a list
    that comes directly from a merge. ``layouts`` preserves the headers, column order and delimiter
    of the source sheets; ``complete`` adds any missing columns that a merge populates.
    ``resolve_paths`` maps a file name to the output paths of its copies.
    """
    columns = drop_raw_cells(project_list).drop("collection").columns
    default_headers = {name: SHEET_HEADERS.get(name, name) for name in columns}
    collections_with_rows = [
        name or "" for (name,) in project_list.select("collection").distinct().collect()
    ]
    headers_by_collection = dict.fromkeys(
        [*collections, *collections_with_rows], default_headers
    )
    required_columns = _MERGED_COLUMNS if complete else ()
    for collection, layout in (layouts or {}).items():
        headers = {
            typed_name(n) if n in _INTERPRETED else n: h
            for n, h in layout.columns.items()
        }
        headers_by_collection[collection] = headers | {
            n: default_headers[n]
            for n in required_columns
            if n in default_headers.keys() - headers
        }

    output_df = _restore_raw_cells(project_list)
    sort_column = "position" if ("position", "bigint") in output_df.dtypes else "row_no"
    if not is_sorted:
        output_df = output_df.repartitionByRange("collection", sort_column)
    dialects = {
        collection: layout.dialect for collection, layout in (layouts or {}).items()
    }
    write_collection_files(
        output_df, folder, headers_by_collection, resolve_paths, [sort_column], dialects
    )


def _with_position(sheets_df: DataFrame) -> DataFrame:
    if "position" in sheets_df.columns:
        return sheets_df.withColumn("position", F.col("position").try_cast("long"))
    return sheets_df


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV sheets, keeping user-added columns as strings."""
    return _with_position(SHEET_FORMAT.read_folder(spark, folder))


def read_sheets_with_layouts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, SheetLayout]]:
    """Read sheets for a round trip, returning their rows and the layouts for ``write_sheets``.

    Columns are identified by position and headers are treated as data, so headers may be
    duplicated, blank or collide with internal column names. The raw text of a ``row_no`` such as
    ``12a`` or ``007`` is kept alongside the parsed number. Each sheet may have its own ``Dialect``.

    UTF-16 sheets raise ``ValueError``, since none of their headers or keys would be recognised.
    """
    csv_files = CsvFiles.in_folder(spark, folder, edited=True)
    dialects, layouts = csv_files.dialects(), {}
    for collection, columns in SHEET_FORMAT.layouts(csv_files).items():
        if "\0" in "".join(columns.values()):
            raise ValueError(
                f"the sheet of {collection} in {folder} must be saved as UTF-8"
            )
        layouts[collection] = SheetLayout(columns, dialects[collection])
    return _with_position(SHEET_FORMAT.rows(csv_files, as_typed=_INTERPRETED)), layouts


def drop_raw_cells(project_list: DataFrame) -> DataFrame:
    """Drop the raw-text columns that ``read_sheets_with_layouts`` adds for ``write_sheets``."""
    return project_list.drop(*map(typed_name, _INTERPRETED))


def list_stored_collections(spark: SparkSession, folder: str) -> list[str]:
    """List all named collections that ``write_lists`` has ever written to the folder."""
    partition_names = Location(spark, folder).matching(f"{_PARTITION_COLUMN}*=[!_]*")
    return [unquote(name.partition("=")[2]) for name in partition_names]


def write_lists(project_list: DataFrame, folder: str) -> None:
    """Write the lists as Parquet, partitioned by collection and sorted by ``position``.

    Existing lists in the folder are left intact until all new ones have been written.
    """
    partition_column = make_unique_name(_PARTITION_COLUMN, project_list.columns)
    output_df = drop_raw_cells(project_list).withColumn(
        partition_column, F.col("collection")
    )
    replace_partitioned_table(
        output_df.sortWithinPartitions(partition_column, "position"),
        folder,
        partition_column,
    )


def read_lists(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the lists from a Parquet table, from the output of a run, or from CSV sheets.

    If no ``schema`` is given, all user-added columns are included.
    """
    if schema is not None:
        return (
            spark.read.schema(schema)
            .parquet(path)
            .selectExpr(*map(quoted, schema.names))
        )
    source = Location(spark, path)
    if not source.holds_parquet():
        return read_sheets(spark, path)
    partition_columns = {
        name.partition("=")[0] for name in source.matching(f"{_PARTITION_COLUMN}*=*")
    }
    return spark.read.parquet(path).drop(*partition_columns)
