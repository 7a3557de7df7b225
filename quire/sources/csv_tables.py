"""Read and write CSV tables, preserving whitespace, quotes, backslashes, newlines and leading zeros.

A table is a single file or a directory of part files, each with a header. Reading the part files of
a sorted DataFrame in name order preserves its sort order. Empty cells are null.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.operators.columns import with_columns_no_pushdown, quoted, make_unique_name
from quire.operators.joins import lookup, join_on_keys
from quire.sources.csv_dialects import DEFAULT_DIALECT, Dialect
from quire.sources.csv_records import (
    CSV_OPTIONS,
    parse_all_cells,
    to_csv_line,
    parse_first_cells,
    literal_pattern,
    read_records,
    read_saved_records,
)
from quire.sources.files import NO_CHECKSUM_OPTIONS, Location
from quire.sources.named_files import NamedFile, csv_header, write_named_files
from quire.sources.outputs import overwrite_writer
from quire.sources.scratch import stage

_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "emptyValue": "",
    # A checksum sidecar file would make the CSV unreadable after a manual edit.
    **NO_CHECKSUM_OPTIONS,
}

# Spark's naming convention for partition directories. Single-file names follow the same rules.
_PARTITION_PREFIX = "collection="
_DEFAULT_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIDDEN_PREFIX_PATTERN = re.compile(r"\A[._]")
_TABLE_GLOB = f"{{{_PARTITION_PREFIX}*,[!._]*.csv,[!._]*.csv.gz,[!._]*.csv.bz2}}"

# Ordered mapping of column names to CSV headers. Headers may be duplicated or blank.
Layout = Mapping[str, str]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV table, overwriting any existing one. An empty table still gets a header."""
    overwrite_writer(df, path).options(**_WRITE_OPTIONS).csv(path)


def layout_without(df: DataFrame, *excluded: str) -> Layout:
    """Return a layout that uses column names as headers, omitting ``collection`` and ``excluded``."""
    return {name: name for name in df.columns if name not in ("collection", *excluded)}


def _percent_encode(pattern: re.Pattern, text: str) -> str:
    return pattern.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _partition_dir_name(collection: str) -> str:
    return _PARTITION_PREFIX + (
        _percent_encode(_PARTITION_ESCAPE_PATTERN, collection)
        or _DEFAULT_PARTITION_VALUE
    )


def collection_file_name(collection: str) -> str:
    """Return the name of a collection's single CSV file, such as ``iv.csv``."""
    return f"{_percent_encode(_HIDDEN_PREFIX_PATTERN, _partition_dir_name(collection).removeprefix(_PARTITION_PREFIX))}.csv"


def write_collection_files(
    df: DataFrame,
    folder: str,
    layouts: Mapping[str, Layout],
    get_paths: Callable[[str], Sequence[str]] = lambda name: [name],
    order: Sequence[Column | str] = ("position",),
    dialects: Mapping[str, Dialect] | None = None,
) -> None:
    """Write a single file for each collection in ``layouts``, with rows sorted by ``order``.

    ``get_paths`` maps the ``collection_file_name`` to the output path of each copy. See
    ``write_named_files``.
    """
    collection = F.nvl("collection", F.lit(""))
    collections_by_format = defaultdict(list)
    line = F.lit("")
    files = {}
    for key, layout in layouts.items():
        dialect = (dialects or {}).get(key, DEFAULT_DIALECT)
        files[key] = NamedFile(
            get_paths(collection_file_name(key)), csv_header(layout.values(), dialect)
        )
        collections_by_format[tuple(layout), dialect.separator].append(key)
    for (columns, separator), keys in collections_by_format.items():
        line = F.when(collection.isin(keys), to_csv_line(columns, separator)).otherwise(
            line
        )
    write_named_files(df, folder, files, collection, line, order)


def write_collection_tables(
    df: DataFrame,
    folder: str,
    collections: Iterable[str] = (),
    layout: Layout | None = None,
    own_layouts: Mapping[str, Layout] | None = None,
) -> None:
    """Write one partition directory per collection, overwriting existing tables in ``folder``.

    Every entry in ``collections`` gets a table, even with no rows. Rows are sorted by ``position``
    if that column exists. Tables use ``layout`` (all columns by default) unless ``own_layouts``
    overrides it for their collection. The input is scanned once per distinct layout.
    """

    def to_select_exprs(table_layout: Layout) -> tuple[str, ...]:
        return tuple(
            f"{quoted(name)} AS {quoted(header)}"
            for name, header in table_layout.items()
        )

    default_exprs = to_select_exprs(layout or layout_without(df))
    overrides = {
        name: to_select_exprs(custom)
        for name, custom in (own_layouts or {}).items()
        if to_select_exprs(custom) != default_exprs
    }
    layout_filters = {
        default_exprs: ~F.col("collection").isin(list(overrides)).eqNullSafe(True)
    }
    for exprs in overrides.values():
        layout_filters[exprs] = F.col("collection").isin(
            [c for c in overrides if overrides[c] == exprs]
        )
    for index, (columns, condition) in enumerate(layout_filters.items()):
        rows = df.filter(condition)
        if "position" in rows.columns:
            rows = rows.sortWithinPartitions("collection", "position")
        rows = rows.selectExpr("collection", *columns)
        writer = rows.write.mode("append") if index else overwrite_writer(rows, folder)
        writer.partitionBy("collection").options(**_WRITE_OPTIONS).csv(folder)

    root = Location(df.sparkSession, folder)
    existing_names = set(root.names())
    for collection in collections:
        if _partition_dir_name(collection) not in existing_names:
            header_only = df.selectExpr(
                *overrides.get(collection, default_exprs)
            ).limit(0)
            write_csv(header_only, (root / _partition_dir_name(collection)).path)


def collection_of(file: Column) -> Column:
    """Extract the collection from a file's name or its partition directory."""
    encoded_name = F.regexp_replace(
        file, rf"(?s)\A{_PARTITION_PREFIX}|/.*|\.csv(\.gz|\.bz2)?\z", ""
    )
    decoded_name = F.nvl(
        F.try_url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))),
        encoded_name,
    )
    return F.when(decoded_name == _DEFAULT_PARTITION_VALUE, "").otherwise(decoded_name)


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files: their ``records`` from ``read_records``, plus per-file metadata.

    ``files`` has one row per ``file``, with its ``collection``, ``header`` and ``row_count``. All
    metadata is computed on the executors; the driver never opens a file.
    """

    records: DataFrame
    files: DataFrame

    @staticmethod
    def matching(
        root: Location,
        patterns: Sequence[str],
        get_collection: Callable[[Column], Column] = collection_of,
        edited: bool = False,
    ) -> CsvFiles:
        """Read files matching glob patterns under ``root``, applying ``get_collection`` to each path.

        Manually ``edited`` files may use any ``Dialect``, and non-empty cells beyond the last
        header column get blank headers.
        """
        records, sizes = (read_saved_records if edited else read_records)(
            root, patterns
        )
        parsed = records.select(
            "file", "place", parse_all_cells(F.col("record")).alias("cells")
        )
        files = join_on_keys(parsed.filter("place = 0"), sizes, ["file"])
        if edited:
            last_non_empty = (
                "array_max(transform(cells, (cell, i) -> if(cell = '', 0, i + 1)))"
            )
            widths = parsed.groupBy("file").agg(
                F.expr(f"max({last_non_empty}) AS width")
            )
            padded_header = F.expr(
                "concat(cells, array_repeat('', width - size(cells)))"
            )
            files = join_on_keys(files, widths, ["file"]).withColumn(
                "cells", padded_header
            )
        collection = get_collection(F.col("file")).cast("string").alias("collection")
        header = F.col("cells").alias("header")
        return CsvFiles(
            records, stage(files.select("file", collection, header, *sizes.columns[1:]))
        )

    @staticmethod
    def in_folder(spark: SparkSession, folder: str, edited: bool = False) -> CsvFiles:
        """Read all ``<name>.csv`` files and ``collection=<name>`` directories in ``folder``."""
        root = Location(spark, folder)
        if not root.exists():
            raise FileNotFoundError(folder)
        return CsvFiles.matching(
            root, [_TABLE_GLOB] if root.count(_TABLE_GLOB) else [], edited=edited
        )

    @staticmethod
    def named(
        spark: SparkSession, folder: str, collection_by_name: Mapping[str, str | None]
    ) -> CsvFiles:
        """Read the given files or directories in ``folder``, each with its collection. All must exist."""
        root = Location(spark, folder)
        for name in collection_by_name:
            if not (root / name).exists():
                raise FileNotFoundError((root / name).path)
        collection_map = F.from_json(
            F.lit(json.dumps(collection_by_name)), "map<string, string>"
        )

        def get_collection(file: Column) -> Column:
            return F.try_element_at(collection_map, F.substring_index(file, "/", 1))

        return CsvFiles.matching(
            root, [*map(literal_pattern, collection_by_name)], get_collection
        )

    def headers(self, *group_columns: str) -> list[tuple]:
        """Return the distinct headers, optionally per collection, ordered by their first file."""
        header_rows = (
            self.files.groupBy(*group_columns, "header").agg(F.min("file")).collect()
        )
        return [row[:-1] for row in sorted(header_rows, key=lambda row: row[-1])]

    def dialects(self) -> dict[str, Dialect]:
        """Return the dialect of each collection's first edited file."""
        first_dialect = F.min_by(F.struct(*Dialect._fields), "file")
        dialect_rows = self.files.groupBy("collection").agg(first_dialect).collect()
        return {collection: Dialect(*dialect) for collection, dialect in dialect_rows}


def _cast_cell_sql(cell_expr: str, data_type: str) -> str:
    """Build SQL that casts a cell, or yields null. Accepts booleans from German spreadsheets."""
    cast_expr = f"try_cast({cell_expr} AS {data_type})"
    if data_type != "boolean":
        return cast_expr
    return f"CASE upper({cell_expr}) WHEN 'WAHR' THEN true WHEN 'FALSCH' THEN false ELSE {cast_expr} END"


def _select_cell_sql(cell_indices: Sequence[int | None]) -> str:
    """Build SQL that selects a column's text, given its index per header ID (``kind``, 1-based)."""
    header_ids_by_cell = defaultdict(list)
    for header_id, index in enumerate(cell_indices, start=1):
        header_ids_by_cell[
            "string(NULL)" if index is None else f"cells._{index}"
        ].append(str(header_id))
    cases = [
        f"WHEN kind IN ({', '.join(header_ids)}) THEN {cell}"
        for cell, header_ids in header_ids_by_cell.items()
    ]
    return (
        f"CASE {' '.join(cases)} END"
        if len(header_ids_by_cell) > 1
        else next(iter(header_ids_by_cell), "string(NULL)")
    )


def typed_name(column: str) -> str:
    """Return the name under which ``CsvFormat.rows`` keeps a column's raw, uncast text."""
    return f"_typed_{column}"


@dataclass(frozen=True)
class CsvFormat:
    """Reads CSV files into a declared schema, resolving columns from each file's own header.

    ``headers`` maps column names to CSV headers where the two differ. Missing columns and cells
    that fail to cast are null. With ``keep_others``, undeclared columns are appended as strings.
    If a file lacks the ``row_number`` column, rows are numbered across files in file name order.
    ``collection`` is derived from the file name.
    """

    schema: StructType
    headers: Layout | None = None
    keep_others: bool = False
    row_number: str | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a single file or a directory of files."""
        folder, _, name = Location(spark, path).absolute().rpartition("/")
        return self.rows(CsvFiles.named(spark, f"{folder}/", {name: None}))

    def read_folder(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the tables of all collections in ``folder`` into one DataFrame."""
        return self.rows(CsvFiles.in_folder(spark, folder, edited=self.keep_others))

    def layout(self, header: Sequence[str]) -> Layout:
        """Resolve a header to column names. Columns with no usable name get a positional one."""
        name_by_header = {
            name.lower(): name for name in self.schema.names if name != "collection"
        }
        name_by_header |= {
            label.lower(): name for name, label in (self.headers or {}).items()
        }
        layout = {}
        for index, label in enumerate(header):
            name = name_by_header.get(label.lower(), label)
            reserved_names = (
                [*layout, ""] if label == "collection" else [*layout, "", "collection"]
            )
            is_available = make_unique_name(
                name, reserved_names
            ) == name and not name.startswith("_")
            layout[name if is_available else f"_c{index}"] = label
        return layout

    def layouts(self, csv_files: CsvFiles) -> dict[str, Layout]:
        """Return each collection's columns, as named in ``rows``, with their headers."""
        layouts = defaultdict(dict)
        for collection, header in csv_files.headers("collection"):
            layouts[collection] |= self.layout(header)
        return dict(layouts)

    def rows(
        self, csv_files: CsvFiles, *extra_columns: Column, as_typed: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the rows of all files in a single query plan, even if their headers differ.

        ``extra_columns`` may be derived from a row's ``file`` and ``place``. Columns listed in
        ``as_typed`` are also returned as raw text under their ``typed_name``.
        """
        headers = [header for (header,) in csv_files.headers()]
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        index_maps = []
        for layout in map(self.layout, headers):
            index_maps.append(
                {name.lower(): index for index, name in enumerate(layout)}
            )
            if self.keep_others:
                column_types |= {
                    name: "string"
                    for name in layout
                    if make_unique_name(name, column_types) == name
                }

        known_headers = F.from_json(F.lit(json.dumps(headers)), "array<array<string>>")
        files = csv_files.files.withColumn(
            "kind", F.array_position(known_headers, F.col("header"))
        )
        raw_exprs = {
            name: _select_cell_sql(
                [indices.get(name.lower()) for indices in index_maps]
            )
            for name in column_types
        }
        select_exprs = {
            name: _cast_cell_sql(raw_exprs[name], data_type)
            for name, data_type in column_types.items()
        }
        if "collection" in select_exprs:
            select_exprs["collection"] = "collection"
        if self.row_number and not all(
            self.row_number in indices for indices in index_maps
        ):
            row_offset = F.sum("row_count").over(Window.orderBy("file")) - F.col(
                "row_count"
            )
            files = files.withColumn("earlier", row_offset)
            select_exprs[self.row_number] = (
                f"nvl({select_exprs[self.row_number]}, earlier + place)"
            )
        select_exprs |= {typed_name(name): raw_exprs[name] for name in as_typed}
        max_width = max(map(len, headers), default=0)
        files = files.withColumn(
            "padding", F.repeat(F.lit(","), max_width - F.size("header"))
        )
        rows = lookup(csv_files.records.filter("place > 0"), files, ["file"])
        rows = with_columns_no_pushdown(
            rows, cells=parse_first_cells(F.concat("record", "padding"), max_width)
        )
        return rows.select(
            *extra_columns,
            *[F.expr(f"{sql} AS {quoted(name)}") for name, sql in select_exprs.items()],
        )
