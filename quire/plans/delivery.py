"""Export the extracts and editable lists under the file names that users expect.

For collection ``iv``, an extract of 9 January 2023 and a run on 8 April 2024::

    abzug/iv.csv         abzug/23-01-09/23-01-09-iv.csv
    listen_out/iv.csv    listen_out/24-04-08/iv.csv
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.functions.shelfmarks import shelf_key
from quire.operators.columns import empty_to_null
from quire.presets import COLLECTIONS, Collection
from quire.schemas import COPY_KEY, EXTRACT, EXTRACT_COLUMNS, PROJECT_LIST
from quire.sources.csv_records import to_csv_line
from quire.sources.csv_tables import (
    CsvFiles,
    CsvFormat,
    collection_of,
    collection_file_name,
)
from quire.sources.files import Location
from quire.sources.lists import SHEET_HEADERS, drop_raw_cells
from quire.sources.named_files import NamedFile, csv_header, write_named_files
from quire.sources.snapshots import run_stamp

EXTRACT_FOLDER = "abzug"
LIST_FOLDER = "listen_out"

# List columns that ``read_delivery`` returns in addition to the extract columns.
_LIST_COLUMNS = (
    *("row_no", "signatur", "digi", "whitelist", "opening_angle"),
    *("restoration_hours", "restaurierung", "remark"),
)
_DELIVERY_SCHEMA = StructType(
    [*EXTRACT[1:], *(PROJECT_LIST[name] for name in _LIST_COLUMNS)]
)


def _build_extract_files(
    extracts_df: DataFrame, collection_keys: Sequence[str]
) -> dict[str, NamedFile]:
    """Define one file per collection and date. A collection's latest also gets an undated path."""
    dates = dict(
        extracts_df.groupBy("collection").agg(F.collect_set("snapshot_date")).collect()
    )
    files, header = {}, csv_header(EXTRACT_COLUMNS)
    for key in collection_keys:
        undated_paths = [f"{EXTRACT_FOLDER}/{collection_file_name(key)}"]
        if not dates.get(key):
            files[key] = NamedFile(undated_paths, header)
        for day in sorted(dates.get(key, ())):
            dated_path = f"{EXTRACT_FOLDER}/{run_stamp(day)}/{run_stamp(day)}-{collection_file_name(key)}"
            paths = (
                [dated_path, *undated_paths] if day == max(dates[key]) else [dated_path]
            )
            files[f"{day} {key}"] = NamedFile(paths, header)
    return files


def _write(
    df: DataFrame,
    output_dir: str,
    files: dict[str, NamedFile],
    file_key: Column,
    columns: Sequence[str],
    order: Sequence[str],
) -> None:
    # Break ties on all delivery schema columns to keep output deterministic and avoid hot keys.
    order = list(
        dict.fromkeys(
            [*order, *(name for name in _DELIVERY_SCHEMA.names if name in columns)]
        )
    )
    partitioned_df = df.repartitionByRange(file_key, *order)
    write_named_files(
        partitioned_df, output_dir, files, file_key, to_csv_line(columns), order
    )


def write_delivery(
    extract_rows_df: DataFrame,
    merged_lists_df: DataFrame,
    output_dir: str,
    run_date: date,
    collections: Sequence[Collection] = COLLECTIONS,
) -> list[str]:
    """Write each dated extract and merged list as a single CSV file, and return the paths.

    Rows are sorted in shelf order. Undated files and dated lists are written even when empty; other
    collections are excluded. The lists serve as sheets for next month's run and include any
    user-added columns. A rerun overwrites only these files, and a failed run leaves none partial.
    """
    collection_keys = [collection.key for collection in collections]
    is_selected = F.col("collection").isin(collection_keys)
    extracts_df = empty_to_null(extract_rows_df.filter(is_selected))
    extract_files = _build_extract_files(extracts_df, collection_keys)
    keyed_df = extracts_df.withColumn("shelf", shelf_key("signatur_a"))
    extract_file_key = F.concat_ws(" ", "snapshot_date", "collection")
    _write(
        keyed_df,
        output_dir,
        extract_files,
        extract_file_key,
        EXTRACT_COLUMNS,
        ["shelf", *COPY_KEY],
    )

    lists_df = empty_to_null(drop_raw_cells(merged_lists_df).filter(is_selected))
    columns = lists_df.drop("position").columns
    header = csv_header(SHEET_HEADERS.get(name, name) for name in columns)
    folders = [f"{LIST_FOLDER}/{run_stamp(run_date)}", LIST_FOLDER]
    list_files = {
        k: NamedFile([f"{f}/{collection_file_name(k)}" for f in folders], header)
        for k in collection_keys
    }
    _write(lists_df, output_dir, list_files, F.col("collection"), columns, ["position"])
    return [
        path
        for file in (*extract_files.values(), *list_files.values())
        for path in file.paths
    ]


def read_delivery(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all delivered rows, each with its ``file_path`` and 1-based row number (``place``)."""
    folders = f"{{{EXTRACT_FOLDER},{LIST_FOLDER}}}"
    patterns = [f"{folders}/*.csv", f"{folders}/[0-9]*/*.csv"]
    csv_files = CsvFiles.matching(Location(spark, output_dir), patterns)
    provenance_columns = F.col("file").alias("file_path"), F.col("place")
    return CsvFormat(_DELIVERY_SCHEMA, SHEET_HEADERS).rows(
        csv_files, *provenance_columns
    )


def read_dated_extracts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the dated extract files of all past deliveries as input for ``ExtractArchive.add``.

    Collection and date are parsed from the file name. File schemas may have changed over time.
    """
    date_pattern = "[0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
    csv_files = CsvFiles.matching(
        Location(spark, output_dir) / EXTRACT_FOLDER,
        [f"{date_pattern}/{date_pattern}-*.csv"],
        lambda file: collection_of(
            F.regexp_replace(file, f"^{date_pattern}/{date_pattern}-", "")
        ),
    )
    snapshot_date = F.to_date(F.substring_index("file", "/", 1), "yy-MM-dd").alias(
        "snapshot_date"
    )
    return CsvFormat(EXTRACT).rows(csv_files, snapshot_date)
