"""Predict page counts, restoration needs and values with models trained on the labelled rows.

Each result has one row per input row. Its ``split`` column is ``train``, ``test`` (held out) or
``unknown`` (unlabelled), so accuracy can be evaluated at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.numbers import amount, cell_number
from quire.functions.text import normalize_match_key
from quire.models.linear import (
    log_ratio,
    predict_probability,
    predict_quantity,
    assign_split,
)
from quire.operators.joins import lookup
from quire.plans.titles import TITLE_KEY_COLUMNS
from quire.reports.extents import with_page_count

# Knots of the piecewise linear relationship between publication year and log price.
_PRICE_ERA_BOUNDARIES = (1500, 1550, 1600, 1700, 1800)


def _height_features() -> tuple[Column, ...]:
    return log_ratio(F.col("height_cm"), typical=20.0, spread=10.0)


def _thickness_features() -> tuple[Column, ...]:
    return log_ratio(F.col("thickness_cm"), typical=2.0, spread=40.0)


def _binding_feature() -> Column:
    return normalize_match_key(F.col("binding_type"))


def _with_label_and_split(df: DataFrame, label_name: str, label: Column) -> DataFrame:
    return df.withColumn(label_name, label).withColumn(
        "split", assign_split(F.col(label_name))
    )


def estimate_pages(project_list: DataFrame, extract: DataFrame) -> DataFrame:
    """Predict page counts from book dimensions, training on books with a parseable extent."""
    page_counts = (
        with_page_count(extract.select(*TITLE_KEY_COLUMNS, "umfang").distinct())
        .filter("normpages > 0")
        .groupBy(*TITLE_KEY_COLUMNS)
        .agg(F.max("normpages").alias("normpages"))
    )
    books = project_list.select(
        "row_no", *TITLE_KEY_COLUMNS, "height_cm", "thickness_cm", "binding_type"
    )
    predictions = predict_quantity(
        _with_label_and_split(
            lookup(books, page_counts, TITLE_KEY_COLUMNS),
            "known_pages",
            F.col("normpages"),
        ),
        known="known_pages",
        output="predicted_pages",
        numbers=[
            *_thickness_features(),
            _thickness_features()[0] ** 2,
            *_height_features(),
        ],
        categories=[F.col("collection"), _binding_feature()],
    )
    return predictions.select("row_no", "split", "known_pages", "predicted_pages")


def score_restoration_need(project_list: DataFrame) -> DataFrame:
    """Predict the probability of needing restoration, training on books with estimated hours."""
    condition_columns = ["damage", "binding_type", "opening_angle"]
    books = project_list.select(
        "row_no",
        "collection",
        "restoration_hours",
        "height_cm",
        "thickness_cm",
        *condition_columns,
    )
    predictions = predict_probability(
        _with_label_and_split(
            books, "needs_work", cell_number(F.col("restoration_hours")) > 0
        ),
        known="needs_work",
        output="score",
        numbers=[
            *_height_features(),
            *_thickness_features(),
            cell_number(F.col("opening_angle")) < 60,
        ],
        categories=[
            F.col("collection"),
            normalize_match_key(F.col("damage")),
            _binding_feature(),
        ],
    )
    return predictions.select("row_no", "split", "needs_work", "score")


def estimate_values(valuation: DataFrame) -> DataFrame:
    """Predict book values from age, page count and shelf section, training on appraised books."""
    value = amount(F.col("wert"))
    books = _with_label_and_split(
        with_page_count(
            valuation.select("row_no", "signatur_a", "bbg", "umfang", "jahr", "wert")
        ),
        "known_value",
        F.when(value > 0, value),
    )
    # Impute an unknown last digit as mid-decade. Less precise years contribute only their format.
    year_text = F.regexp_extract("jahr", "(1[3-9]|20)[0-9][0-9Xx]", 0)
    books = books.withColumn("year", F.translate(year_text, "Xx", "55").try_cast("int"))
    year = F.col("year")
    year_format = F.regexp_replace("jahr", "[0-9]", "9")
    section = normalize_match_key(F.regexp_extract("signatur_a", r"\A[^0-9.]*", 0))
    predictions = predict_quantity(
        books,
        known="known_value",
        output="predicted_value",
        numbers=[
            *log_ratio(F.col("normpages"), typical=200.0, spread=200.0),
            (year - 1650) / 100,
            *[F.abs(year - boundary) / 100 for boundary in _PRICE_ERA_BOUNDARIES],
        ],
        categories=[
            F.col("bbg"),
            section,
            year_format,
            F.when(year_format != "9999", section),
        ],
    )
    return predictions.select("row_no", "split", "known_value", "predicted_value")
