"""Export tables as single, named files that users can open, edit and share.

Rows are sorted, formatted and combined into chunks in parallel. One task per file then only has to
concatenate the chunks, and no data passes through the driver. All files are first written to a
temporary location and then renamed over their targets, so a failed run leaves each file complete,
in either its old or its new version. Other files in the folder are never modified.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.sources.csv_dialects import DEFAULT_DIALECT, Dialect
from quire.sources.files import NO_CHECKSUM_OPTIONS, Location

# Each chunk holds at most 2 ** _PART_BITS lines.
_PART_BITS = 10


@dataclass(frozen=True)
class NamedFile:
    """An output file: the ``paths`` to write its copies to, and an optional ``header`` line."""

    paths: Sequence[str]
    header: str | None = None


def csv_header(headers: Iterable[str], dialect: Dialect = DEFAULT_DIALECT) -> str:
    """Format the header record of a CSV file. Blank and duplicate headers are allowed."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=dialect.separator).writerow(headers)
    return dialect.file_start + buffer.getvalue().removesuffix("\r\n")


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _chunk_lines(
    df: DataFrame, file_key: Column, line: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Concatenate each file's consecutive lines into ``text`` chunks, ordered by ``part``."""
    lines_df = df.select(
        file_key.alias("file"), F.struct(*order).alias("order"), line.alias("line")
    )
    # Use the line as a tiebreaker so that numbering is deterministic across task retries.
    sorted_df = lines_df.sortWithinPartitions("file", "order", "line")
    numbered_df = sorted_df.select(
        "file", "line", F.monotonically_increasing_id().alias("number")
    )
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "line")))["line"], "\n"
    )
    chunk_id = F.shiftright("number", _PART_BITS).alias("part")
    return numbered_df.groupBy("file", chunk_id).agg(chunk_text.alias("text"))


def write_named_files(
    df: DataFrame,
    folder: str,
    files: Mapping[str, NamedFile],
    file_key: Column,
    line: Column,
    order: Sequence[Column | str] = ("position",),
) -> None:
    """Write each row as a ``line`` to the entry of ``files`` that matches its ``file_key``.

    Each file's rows must be sorted by ``order`` across partitions, as they are after ``orderBy``,
    ``repartitionByRange`` or ``with_position``. Paths are relative to ``folder``. Every file is
    written, even if it has no rows. A row with no matching file raises an error.
    """
    root = Location(df.sparkSession, folder)
    targets = [
        (key, path) for key, named_file in files.items() for path in named_file.paths
    ]
    copy_ids_by_key = {key: [] for key in files}
    for index, (key, _) in enumerate(targets):
        copy_ids_by_key[key].append(index)

    copy_ids = F.try_element_at(
        _json_literal(copy_ids_by_key, "map<string, array<int>>"), F.col("file")
    )
    unknown_key_error = F.raise_error(
        F.concat_ws(" ", F.lit("no file is named for"), "file")
    )
    copy_id = F.explode(F.coalesce(copy_ids, unknown_key_error)).alias("copy")
    headers = _json_literal([files[key].header for key, _ in targets], "array<string>")
    headers_df = root.spark.range(1, numPartitions=1).select(
        F.posexplode(headers).alias("copy", "text")
    )
    chunks_df = _chunk_lines(df, file_key, line, order).select(copy_id, "text", "part")
    chunks_df = chunks_df.union(
        headers_df.filter("text IS NOT NULL").withColumn("part", F.lit(-1))
    )
    output_df = chunks_df.repartitionById(
        len(targets) or 1, "copy"
    ).sortWithinPartitions("copy", "part")

    with root.workspace() as workspace:
        staging_dir = workspace / "files"
        writer = output_df.drop("part").write.options(
            **NO_CHECKSUM_OPTIONS, maxRecordsPerFile=0
        )
        writer.partitionBy("copy").text(
            staging_dir.path, compression="none", lineSep="\n"
        )
        for index, (_, path) in enumerate(targets):
            if part_files := (staging_dir / f"copy={index}").matching("part-*"):
                (part_file,) = part_files
                (staging_dir / f"copy={index}" / part_file).move_to(root / path)
            else:
                (root / path).write(b"")
