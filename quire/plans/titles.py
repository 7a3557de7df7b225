"""Build the title table: one row per collection and title, with formatted display titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.numbers import normalize_year
from quire.functions.text import compose_title, join_title_parts, null_if_empty
from quire.operators.columns import empty_to_null
from quire.operators.groups import first_per_key
from quire.presets import LAST_YEAR_OF_IV

TITLE_KEY_COLUMNS = ("collection", "idn")

# When a title has multiple rows, these columns are concatenated across all of them.
CONCAT_COLUMNS = ("f4243", "stuecktitel_l", "stuecktitel_a")
CONCAT_SEPARATOR = ", "

_FIRST_ROW_COLUMNS = (
    "bbg",
    "jahr",
    "titel",
    "umfang",
    "f4256",
    "f4241",
    "f4105_9",
    "f4105_g",
)
_BLOCK_BITS = 18


def aggregate_title_rows(
    df: DataFrame, concat_cols: tuple[str, ...], first_row_cols: tuple[str, ...]
) -> DataFrame:
    """Aggregate to one row per title, including its minimum ``row_no`` and its ``row_count``.

    ``concat_cols`` are concatenated in row order, with nulls treated as ``''``, and
    ``first_row_cols`` are taken from the first row. To mitigate skew, rows are pre-aggregated in
    blocks of row numbers, so a title with many rows reaches the final task as a few strings.
    """

    def aggregate_parts(parts_df: DataFrame, *extra_keys: str) -> DataFrame:
        grouped_df = parts_df.groupBy(*TITLE_KEY_COLUMNS, *extra_keys).agg(
            F.min("row_no").alias("row_no"),
            F.sum("row_count").alias("row_count"),
            F.min_by("head", "row_no").alias("head"),
            F.sort_array(F.collect_list(F.struct("row_no", *concat_cols))).alias(
                "parts"
            ),
        )
        concat_exprs = {
            c: F.array_join(f"parts.{c}", CONCAT_SEPARATOR, "") for c in concat_cols
        }
        return grouped_df.withColumns(concat_exprs).drop("parts", *extra_keys)

    prepared_df = df.withColumns(
        {
            "row_count": F.lit(1),
            "head": F.struct("row_no", *first_row_cols),
            "block": F.shiftright("row_no", _BLOCK_BITS),
        }
    )
    return aggregate_parts(aggregate_parts(prepared_df, "block")).select(
        *TITLE_KEY_COLUMNS,
        "row_no",
        "row_count",
        *concat_cols,
        *[f"head.{c}" for c in first_row_cols],
    )


def _with_display_title(title_rows: DataFrame) -> DataFrame:
    string_cols = [
        name
        for name, dtype in title_rows.dtypes
        if dtype == "string" and name not in TITLE_KEY_COLUMNS
    ]
    cleaned_df = empty_to_null(title_rows, string_cols)
    return cleaned_df.withColumn("titel", compose_title("tit_a", "tit_d", "tit_y"))


def _select_title_columns(titles_df: DataFrame) -> DataFrame:
    return titles_df.select(
        *TITLE_KEY_COLUMNS,
        "bbg",
        "jahr",
        "titel",
        join_title_parts("stuecktitel_l", "stuecktitel_a").alias("stuecktitel"),
        "umfang",
        null_if_empty("f4243").alias("f4243"),
        "f4256",
        "f4241",
        "f4105_9",
        "f4105_g",
    )


def fold_titles(title_rows: DataFrame) -> DataFrame:
    """Build the title table from an export in which repeated fields may span multiple rows.

    Two rows without a parallel edition concatenate to ``', '``, which the rules treat as a link.
    """
    return _select_title_columns(
        aggregate_title_rows(
            _with_display_title(title_rows), CONCAT_COLUMNS, _FIRST_ROW_COLUMNS
        )
    )


def flag_repeated_titles(title_rows: DataFrame) -> DataFrame:
    """Build the title table for rules that reject parallel editions, and thus multi-row titles.

    Equivalent to ``fold_titles`` for single-row titles. Multi-row titles skip concatenation:
    they keep the values of their first row, and their link is set to the separator alone.
    """
    row_struct = F.struct(*CONCAT_COLUMNS, *_FIRST_ROW_COLUMNS)
    titles_df = (
        _with_display_title(title_rows)
        .groupBy(*TITLE_KEY_COLUMNS)
        .agg(
            F.min_by(row_struct, "row_no").alias("head"),
            (F.count("*") > 1).alias("repeated"),
        )
        .select("*", "head.*")
    )
    link = F.when(F.col("repeated"), CONCAT_SEPARATOR).otherwise(F.col("f4243"))
    return _select_title_columns(titles_df.withColumn("f4243", link))


def deduplicate_titles(title_rows: DataFrame, order: str) -> DataFrame:
    """Build the title table from complete title rows, keeping the first per key by ``order``."""
    required_cols = [*TITLE_KEY_COLUMNS, order, *CONCAT_COLUMNS, *_FIRST_ROW_COLUMNS]
    df = _with_display_title(title_rows).select(*required_cols)
    return _select_title_columns(first_per_key(df, TITLE_KEY_COLUMNS, order))


def filter_by_year(titles_df: DataFrame, last_year: int = LAST_YEAR_OF_IV) -> DataFrame:
    """Keep titles printed by ``last_year``, with a numeric ``jahr`` and the raw ``jahr_text``."""
    return (
        titles_df.withColumnRenamed("jahr", "jahr_text")
        .withColumn("jahr", normalize_year("jahr_text"))
        .filter(F.col("jahr") <= last_year)
    )
