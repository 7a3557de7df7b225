r"""Read multiline CSV files in parallel as numbered records.

Spark's built-in reader needs one task per multiline file, since a split cannot know whether it
starts inside a quoted cell. This module scans each split for both cases, then resolves the actual
state from the split boundaries (see ``splits``). Only multiline records are shuffled for assembly.

A quote opens a quoted cell only at the start of the cell, so ``5" disk`` is plain text. Records end
at LF, CRLF or CR, and blank lines are skipped. The header is simply a file's first record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.columns import quoted, union_by_name
from quire.operators.joins import lookup
from quire.sources.csv_dialects import (
    DEFAULT_DIALECT,
    Dialect,
    detect_non_default_dialects,
)
from quire.sources.files import Location
from quire.sources.scratch import stage
from quire.sources.splits import (
    SPLIT_KEY,
    file_position_columns,
    scan_splits,
    stage_splits,
)

# Spark CSV options that escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_LINE_ENDS = ("\n", "\r", "\r\n")
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

# A split starts either outside or inside a quoted cell. For each case, track whether a line
# ``continues`` a record or ``ends_inside`` a cell, and the split's count of ``records`` started.
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_QUOTE_STATE_SCHEMA = "struct<continues: boolean, ends_inside: boolean, records: long>"


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)


def _cell_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{separator}]*+'


def to_csv_line(columns: Iterable[str], separator: str = ",") -> Column:
    """Serialize columns as a CSV record with no line ending. Null and ``''`` become empty cells."""
    needs_quoting_pattern = f"""'["{separator}\\\\r\\\\n]'"""
    cell_exprs = [
        f"""if(rlike({text}, {needs_quoting_pattern}), '"' || replace({text}, '"', '""') || '"', {text})"""
        for text in (f"nvl(string({quoted(name)}), '')" for name in columns)
    ]
    line_expr = f"concat_ws('{separator}', {', '.join(cell_exprs)})"
    return F.expr(
        line_expr if len(cell_exprs) > 1 else f"""nvl(nullif({line_expr}, ''), '""')"""
    )


def parse_first_cells(record: Column, count: int) -> Column:
    """Parse the first ``count`` cells into fields ``_0``, ``_1``, ...; null if empty or missing.

    Uses Spark's built-in parser, which is fastest when the record has exactly ``count`` cells.
    """
    # Prepend a dummy cell so that the parser does not treat a leading U+FEFF as a byte order mark.
    schema = ", ".join(["lead string", *(f"_{index} string" for index in range(count))])
    return F.from_csv(
        F.concat(F.lit(","), record), schema, {**CSV_OPTIONS, "lineSep": "\n"}
    )


def parse_all_cells(record: Column, separator: str = ",") -> Column:
    """Parse a record with any number of cells into an array."""

    def unquote(cell: Column) -> Column:
        content = F.replace(
            F.regexp_extract(cell, f'"({_QUOTED_CONTENT_PATTERN})"', 1),
            F.lit('""'),
            F.lit('"'),
        )
        suffix = F.regexp_replace(cell, rf'\A"{_QUOTED_CONTENT_PATTERN}"', "")
        return F.when(cell.startswith('"'), F.concat(content, suffix)).otherwise(cell)

    terminated_record = F.concat(record, F.lit(separator))
    pattern = f"({_cell_pattern(separator)}){separator}"
    return F.transform(
        F.regexp_extract_all(terminated_record, F.lit(pattern), 1), unquote
    )


def _normalize_separator(record: Column, separator: str) -> Column:
    """Convert a record to the default dialect, preserving its cell values."""
    if separator == DEFAULT_DIALECT.separator:
        return record
    quote = F.lit('"')
    cells = parse_all_cells(record, separator)
    escaped = F.transform(cells, lambda cell: F.replace(cell, quote, F.lit('""')))
    return F.concat(quote, F.array_join(escaped, '","'), quote)


def _scan_quote_state(
    lines: pa.RecordBatch, before: Mapping[str, pa.Scalar]
) -> dict[str, pa.Array]:
    """Compute the quote state per line. Each line preserves, toggles or resets the state."""
    opens_quote, stays_quoted, is_blank = (
        np.asarray(lines[name]) for name in ("opens", "stays", "blank")
    )
    toggle_counts = np.cumsum(opens_quote & ~stays_quoted)
    last_reset = np.maximum.accumulate(
        (opens_quote == stays_quoted) * np.arange(1, len(lines) + 1)
    )
    states = {}
    for case, starts_inside in _INITIAL_QUOTE_STATES.items():
        initial = (
            before[case].as_py()
            if before
            else {"ends_inside": starts_inside, "records": 0}
        )
        ends_inside = (
            np.append(initial["ends_inside"], opens_quote + toggle_counts)[last_reset]
            + toggle_counts
        ) % 2 == 1
        continues = np.append(initial["ends_inside"], ends_inside[:-1])
        record_counts = initial["records"] + np.cumsum(~continues & ~is_blank)
        states[case] = pa.StructArray.from_arrays(
            [continues, ends_inside, record_counts],
            ["continues", "ends_inside", "records"],
        )
    return states


def _read_file_lines(root: Location, patterns: Iterable[str]) -> DataFrame:
    """Read LF-delimited lines as ``value``, along with their file position columns."""
    paths = [f"{literal_pattern(root.path)}/{pattern}" for pattern in patterns]
    reader = root.spark.read.schema("value string")
    lines = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines.select("value", *file_position_columns())


def _with_quote_states(file_lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each line with its line ending and its state for both ``_INITIAL_QUOTE_STATES``."""
    terminated_line = F.concat(dialect.decoded(F.col("value")), F.lit("\n"))
    line = F.col("line")
    split_on_bare_cr = F.split(terminated_line, r"(?<=\r)(?!\n)")
    has_bare_cr = F.replace(terminated_line, F.lit("\r\n")).contains("\r")
    segments = F.when(has_bare_cr, split_on_bare_cr).otherwise(F.array(terminated_line))
    lines = file_lines.select(
        *SPLIT_KEY, "_id", F.posexplode(segments).alias("piece", "line")
    )
    open_quote_pattern = rf'\A(?:{_cell_pattern(dialect.separator)}{dialect.separator})*+"{_QUOTED_CONTENT_PATTERN}\z'
    line_flags = {
        "opens": line.contains('"') & line.rlike(open_quote_pattern),
        "stays": ~line.contains('"')
        | F.concat(F.lit('"'), line).rlike(open_quote_pattern),
        "blank": line.isin(*_LINE_ENDS),
    }
    state_schema = ", ".join(
        f"{case} {_QUOTE_STATE_SCHEMA}" for case in _INITIAL_QUOTE_STATES
    )
    return stage_splits(
        scan_splits(
            lines.withColumns(line_flags), _scan_quote_state, state_schema
        ).drop(*line_flags)
    )


def _relative_path(root: Location) -> Column:
    depth = len(re.findall("[^/]+", urlsplit(root.uri()).path))
    encoded_path = F.regexp_replace(
        "_file", rf"\A[^/]*(//[^/]*)?+(/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _resolve_split_boundaries(lines: DataFrame, root: Location) -> DataFrame:
    """Return each split's ``file``, ``starts_inside`` flag, and own and ``earlier`` record counts.

    A split changes the quote state just as a single line does, so this mirrors
    ``_scan_quote_state`` at the split level.
    """
    last_line = F.max(F.struct("_id", "piece", *_INITIAL_QUOTE_STATES)).alias("last")
    file_window = Window.partitionBy("_file").orderBy("_offset")
    opens_quote, stays_quoted = (
        F.col(f"last.{case}.ends_inside") for case in _INITIAL_QUOTE_STATES
    )
    last_reset = F.last(
        F.when(opens_quote == stays_quoted, opens_quote.cast("int") + F.col("swaps")),
        True,
    ).over(file_window)
    record_count = F.expr(
        "if(starts_inside, last.if_inside.records, last.if_outside.records)"
    )
    has_unclosed_quote = (
        F.col("ends_inside") & F.lead("_offset").over(file_window).isNull()
    )
    error = F.raise_error(F.concat("_file", F.lit(" ends inside a quoted cell")))
    return stage(
        lines.filter("_may_end")
        .groupBy(*SPLIT_KEY)
        .agg(last_line)
        .withColumn("swaps", F.count_if(opens_quote & ~stays_quoted).over(file_window))
        .withColumn(
            "ends_inside", (F.nvl(last_reset, F.lit(0)) + F.col("swaps")) % 2 == 1
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select(
            *SPLIT_KEY,
            F.when(has_unclosed_quote, error)
            .otherwise(_relative_path(root))
            .alias("file"),
            "starts_inside",
            record_count.alias("records"),
            (F.sum(record_count).over(file_window) - record_count).alias("earlier"),
        )
    )


class CsvRecords(NamedTuple):
    """CSV ``records`` (``file``, ``place``, ``record``) and per-file ``sizes`` (``row_count``)."""

    records: DataFrame
    sizes: DataFrame


def read_records(root: Location, patterns: Iterable[str]) -> CsvRecords:
    """Read records from the files and directories under ``root`` that match the glob patterns.

    ``file`` is the path relative to the root and ``place`` is the record index, 0 for the header.
    Files may be compressed; uncompressed and bzip2 files are splittable. A file that ends inside a
    quoted cell raises an error, since it is truncated or an unclosed quote has consumed its rows.
    """
    return _assemble_records(_read_file_lines(root, patterns), root, DEFAULT_DIALECT)


def read_saved_records(root: Location, patterns: Iterable[str]) -> CsvRecords:
    """Like ``read_records``, but detect each file's ``Dialect`` and add its fields to ``sizes``.

    All records are normalized to the default dialect. Detection costs two extra scans.
    """
    lines = _read_file_lines(root, patterns)
    file_uri = F.col("_file")
    uris_by_dialect = detect_non_default_dialects(lines)
    dialect_filters = {
        dialect: file_uri.isin(uris) for dialect, uris in uris_by_dialect.items()
    }
    dialect_filters[DEFAULT_DIALECT] = ~file_uri.isin(
        [uri for uris in uris_by_dialect.values() for uri in uris]
    )
    results = []
    for dialect, condition in dialect_filters.items():
        records, sizes = _assemble_records(lines.filter(condition), root, dialect)
        dialect_columns = {
            name: F.lit(value) for name, value in dialect._asdict().items()
        }
        results.append((records, sizes.withColumns(dialect_columns)))
    return CsvRecords(*map(union_by_name, zip(*results)))


def _assemble_records(
    file_lines: DataFrame, root: Location, dialect: Dialect
) -> CsvRecords:
    lines = _with_quote_states(file_lines, dialect)
    boundaries = _resolve_split_boundaries(lines, root)
    state = {
        name: F.expr(f"if(starts_inside, if_inside.{name}, if_outside.{name})")
        for name in ("continues", "ends_inside", "records")
    }
    record_index = F.col("earlier") + state["records"] - 1
    indexed_lines = lookup(lines, boundaries, SPLIT_KEY).withColumn(
        "place", record_index
    )
    is_multiline = state["continues"] | state["ends_inside"]
    single_line_records = indexed_lines.filter(
        ~is_multiline & ~F.col("line").isin(*_LINE_ENDS)
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("_offset", "_id", "piece", "line"))
    )["line"]
    multiline_records = (
        indexed_lines.filter(is_multiline)
        .groupBy("file", "place")
        .agg(F.array_join(sorted_lines, ""))
    )
    records = single_line_records.select("file", "place", "line").union(
        multiline_records
    )
    record = _normalize_separator(F.rtrim("line", F.lit("\r\n")), dialect.separator)
    return CsvRecords(
        records.select("file", "place", record.alias("record")),
        boundaries.groupBy("file").agg(F.expr("sum(records) - 1 AS row_count")),
    )
