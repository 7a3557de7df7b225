"""Reports sorted in shelf order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shelfmarks import shelf_key
from quire.operators.ordering import with_position
from quire.plans.archive import get_latest_extract
from quire.presets import LAST_YEAR_OF_IV


def rank_shelfmarks(df: DataFrame) -> DataFrame:
    """Return each collection's distinct shelfmarks with their ``row_count`` and ``position``."""
    shelfmarks = df.groupBy("collection", "signatur_a").agg(
        F.count("*").alias("row_count")
    )
    return with_position(shelfmarks, [shelf_key("signatur_a")], by=["collection"])


def build_short_list(
    extract_rows: DataFrame,
    collection: str = "iv",
    record_type: str = "Abvz",
    last_year: int = LAST_YEAR_OF_IV,
) -> DataFrame:
    """Filter a collection's latest extract by record type and year, and rank by ``signatur_g``."""
    copies = (
        get_latest_extract(extract_rows.filter(F.col("collection") == collection))
        .filter((F.col("bbg") == record_type) & (F.col("jahr") <= last_year))
        .select("idn", "akz", "bbg", "signatur_g", "jahr", "titel", "stuecktitel")
    )
    return with_position(copies, [shelf_key("signatur_g"), "idn", "akz"])
