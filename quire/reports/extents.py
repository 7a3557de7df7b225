"""Page count reports on extracts, used to plan scanning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.extents import (
    NUMERAL_AS_WORD_PATTERN,
    number_total,
    page_count,
    roman_value,
)
from quire.functions.logic import NotContains, all_of, is_true
from quire.functions.shelfmarks import shelf_key, volume_shelfmark
from quire.operators.columns import with_columns_no_pushdown, move_columns
from quire.operators.joins import join_on_keys
from quire.operators.ordering import with_position
from quire.rules import Rule
from quire.sources.scratch import stage

# Fragments and composite-volume records do not represent books to be scanned.
WHOLE_BOOK_RULES = (
    Rule("fragment", "signatur_a", NotContains("Frag")),
    Rule("composite", "bbg", NotContains("Qd")),
)


def with_page_count(df: DataFrame) -> DataFrame:
    """Add ``normpages``, the page count parsed from ``umfang``."""
    return with_columns_no_pushdown(df, normpages=page_count(F.col("umfang")))


def _filter_positive_page_counts(df: DataFrame) -> DataFrame:
    return with_page_count(df).filter("normpages > 0")


def _page_count_or_zero() -> Column:
    return F.coalesce(page_count(F.col("umfang")), F.lit(0))


def distinct_extents(df: DataFrame) -> DataFrame:
    """Return the distinct non-null extent statements."""
    return df.select("umfang").dropna().distinct()


def sum_extents_by_unit(df: DataFrame) -> DataFrame:
    """Sum the numbers in each extent statement, interpreting them as pages, leaves and columns."""
    totals = distinct_extents(df).withColumn("as_pages", number_total(F.col("umfang")))
    return totals.selectExpr(
        "*", "try_multiply(as_pages, 2) AS as_leaves", "as_pages DIV 2 AS as_columns"
    )


def count_numeral_tokens(df: DataFrame) -> DataFrame:
    """Return each extent statement token with its frequency (``uses``) and Roman numeral value."""
    return (
        df.select(
            F.explode(F.regexp_extract_all("umfang", F.lit("[^ ,]+"), 0)).alias("token")
        )
        .groupBy("token")
        .agg(F.count("*").alias("uses"))
        .withColumn("roman_value", roman_value("token"))
    )


def find_misparsed_numerals(df: DataFrame) -> DataFrame:
    """Find extents whose page count changes if only whole words are parsed as Roman numerals."""
    extent = F.col("umfang")
    extent_counts = df.groupBy("umfang").agg(F.count("*").alias("row_count"))
    page_count_exprs = {
        "normpages": page_count(extent),
        "word_pages": page_count(extent, NUMERAL_AS_WORD_PATTERN),
    }
    return with_columns_no_pushdown(extent_counts, **page_count_exprs).filter(
        "normpages != word_pages"
    )


def sort_books_by_page_count(extract: DataFrame) -> DataFrame:
    """Rank whole books with a positive page count in ascending order of pages."""
    books = extract.filter(all_of(rule.holds() for rule in WHOLE_BOOK_RULES))
    books_with_pages = _filter_positive_page_counts(
        books.selectExpr(*schemas.EXTRACT_COLUMNS, "collection")
    )
    column_positions = {"normpages": schemas.EXTRACT_COLUMNS.index("umfang") + 1}
    return with_position(
        move_columns(books_with_pages, column_positions), ["normpages"]
    )


def top_titles_by_page_count(extract: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` titles by page count in each collection.

    Spark applies the limit within each task before the window, so the window processes few rows.
    """
    titles = extract.groupBy("collection", "idn", "umfang").agg(
        F.count("*").alias("row_count")
    )
    rank_window = Window.partitionBy("collection").orderBy(
        F.desc("normpages"), "idn", "umfang"
    )
    return (
        _filter_positive_page_counts(titles)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .selectExpr(
            "collection", "bigint(position)", "idn", "umfang", "normpages", "row_count"
        )
    )


def assign_page_batches(extract: DataFrame, pages_per_batch: int = 10_000) -> DataFrame:
    """Number the books in shelf order and assign them to batches of roughly equal page count.

    A book is never split across batches, so a very large one leaves gaps in the batch numbers.
    """
    book_columns = [*schemas.COPY_KEY, "signatur_a", "umfang"]
    books = (
        extract.select("collection", *book_columns)
        .distinct()
        .withColumn("pages", _page_count_or_zero())
    )
    ordered = with_position(
        books,
        [shelf_key("signatur_a"), *book_columns],
        ["collection"],
        {"pages_before": "pages"},
    )
    batch_expr = f"1 + pages_before DIV {pages_per_batch:d} AS batch_no"
    return ordered.selectExpr(
        "collection", "position", *book_columns, "pages", "pages_before", batch_expr
    )


def cumulative_totals_by_year(extract: DataFrame) -> DataFrame:
    """Compute cumulative copy and page totals for each possible cut-off year.

    The windows run over one row per collection and year.
    """
    yearly_totals = (
        extract.filter(F.isnotnull("jahr"))
        .groupBy("collection", "jahr")
        .agg(
            F.count("*").alias("row_count"), F.sum(_page_count_or_zero()).alias("pages")
        )
    )
    collection_window = Window.partitionBy("collection")
    cumulative_rows = F.sum("row_count").over(collection_window.orderBy("jahr"))
    return yearly_totals.withColumns(
        {
            "rows_admitted": cumulative_rows,
            "pages_admitted": F.sum("pages").over(collection_window.orderBy("jahr")),
            "share_admitted": cumulative_rows
            / F.sum("row_count").over(collection_window),
        }
    )


def find_multi_work_volumes(extract: DataFrame) -> DataFrame:
    """Find physical volumes with multiple works and count the works missing a composite link."""
    works = (
        extract.withColumn("volume", volume_shelfmark("signatur_a"))
        .filter("volume != ''")
        .groupBy("collection", "volume", "idn")
        .agg(
            F.bool_or(is_true(F.col("f4105_9") != "")).alias("linked"),
            F.max(_page_count_or_zero()).alias("pages"),
        )
    )
    return (
        works.groupBy("collection", "volume")
        .agg(
            F.count("*").alias("work_count"),
            F.count_if(~F.col("linked")).alias("unlinked_works"),
            F.sum("pages").alias("pages"),
        )
        .filter("work_count > 1")
    )


def compute_page_quantiles(
    extract_rows: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of the positive page counts per collection and snapshot date.

    Rows are pre-aggregated by extent statement before the join, and each statement is parsed once.
    The windows then run over one row per page count.
    """
    group_columns = ["collection", "snapshot_date"]
    extent_counts = stage(extract_rows.groupBy(*group_columns, "umfang").count())
    extents_with_pages = join_on_keys(
        extent_counts,
        _filter_positive_page_counts(distinct_extents(extent_counts)),
        ["umfang"],
    )
    histogram = extents_with_pages.groupBy(*group_columns, "normpages").agg(
        F.sum("count").alias("books")
    )
    snapshot_window = Window.partitionBy(*group_columns)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("books").over(snapshot_window.orderBy("normpages")),
            "row_count": F.sum("books").over(snapshot_window),
        }
    )
    return (
        cumulative_counts.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(
            "greatest(percent * row_count, 1) BETWEEN 100 * (up_to - books) + 1 AND 100 * up_to"
        )
        .select(
            *group_columns, "percent", "row_count", F.col("normpages").alias("pages")
        )
    )
