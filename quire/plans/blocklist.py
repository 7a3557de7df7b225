"""Parse and extend the blocklist of titles manually excluded from the project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import trim_whitespace
from quire.operators.columns import union_by_name
from quire.sources.files import Location
from quire.sources.named_files import NamedFile, write_named_files
from quire.sources.outputs import check_source_not_overwritten


def parse_blocklist(lines_df: DataFrame) -> DataFrame:
    """Return one row per blocked ``idn``, with its ``first_line`` and number of ``mentions``.

    A ``#`` starts a comment. Any text before it is treated as an id, without format validation.
    """
    return (
        lines_df.withColumn("idn", trim_whitespace(F.substring_index("line", "#", 1)))
        .filter("idn != ''")
        .groupBy("idn")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("mentions"))
    )


def write_extended_blocklist(
    lines_df: DataFrame, additions_df: DataFrame, path: str
) -> None:
    """Write a single file of the existing lines in order, with comments, then each new ``idn``.

    ``additions_df`` is deduplicated by ``idn``, using the minimum ``comment`` as an inline comment.
    """
    check_source_not_overwritten(lines_df, path)
    titles_df = additions_df.groupBy("idn").agg(F.min("comment").alias("comment"))
    entry = F.translate(F.concat_ws(" # ", "idn", "comment"), "\r\n", "  ")
    new_lines_df = titles_df.select(entry.alias("line"), "idn")
    # Existing lines have a null idn, so they sort first.
    sort_keys = ["idn", "line_no"]
    combined_df = union_by_name(
        [lines_df.select("line", "line_no"), new_lines_df]
    ).repartitionByRange(*sort_keys)
    folder, _, name = Location(lines_df.sparkSession, path).absolute().rpartition("/")
    write_named_files(
        combined_df,
        folder,
        {name: NamedFile([name])},
        F.lit(name),
        F.col("line"),
        sort_keys,
    )
