"""Reports on books that need restoration and their appraised value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.numbers import amount, cell_number
from quire.operators.columns import empty_to_null
from quire.operators.joins import left_outer_join, lookup, with_match_flag

_BOOK_KEY = ("akz", "idn")


def with_catalogue_data(restoration: DataFrame, extract: DataFrame) -> DataFrame:
    """Left join the restoration list to the extract, giving one row per match or unmatched book."""
    books = empty_to_null(restoration.select(*_BOOK_KEY, "signatur"), _BOOK_KEY)
    copies = empty_to_null(extract.selectExpr(*schemas.EXTRACT.names), _BOOK_KEY)
    return left_outer_join(books, copies, _BOOK_KEY)


def flag_books_for_restoration(
    valuation: DataFrame, restoration: DataFrame
) -> DataFrame:
    """Set ``restaurierung`` on valuation rows whose shelfmark is on the restoration list."""
    shelfmarks_to_restore = restoration.filter("signatur != ''").selectExpr(
        "signatur AS signatur_a"
    )
    flagged = with_match_flag(
        valuation, shelfmarks_to_restore, ["signatur_a"], "restaurierung"
    )
    return flagged.withColumn("restaurierung", F.when(F.col("restaurierung"), "ja"))


def compute_budget(project_list: DataFrame, valuation: DataFrame) -> DataFrame:
    """Aggregate count, hours and appraised value of books with restoration hours, per collection."""
    appraisals = (
        valuation.filter("akz != '' AND idn != ''")
        .groupBy(*_BOOK_KEY)
        .agg(F.max(amount(F.col("wert"))).alias("value"))
    )
    hours = cell_number(F.col("restoration_hours"))
    books = project_list.select("collection", *_BOOK_KEY, hours.alias("hours")).filter(
        "hours > 0"
    )
    return (
        lookup(books, appraisals, _BOOK_KEY)
        .groupBy("collection")
        .agg(
            F.count("*").alias("book_count"),
            F.sum("hours").alias("hours"),
            F.count_if(F.isnull("value")).alias("unvalued_books"),
            F.coalesce(F.sum("value"), F.lit(0))
            .cast("decimal(24,2)")
            .alias("total_value"),
        )
    )
