"""Tests for approximate aggregates, model accuracy and reproduction classification."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from quire import schemas
from quire.models import books
from quire.models.linear import log_ratio, predict_quantity, assign_split
from quire.queries import dump, estimates, extents, history
from quire.queries.definitions import load_query_sql
from quire.reports.history import estimate_distinct_counts
from quire.reports.reproductions import classify_reproductions
from tests.support import (
    assert_same_rows,
    field,
    make_record,
    run_sql,
    table,
    write_parquet,
)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir) -> str:
    return f"{data_root}/sf0.1" if request.param == "sample" else messy_dir


def assert_close_counts(estimated, exact, exact_columns: int) -> None:
    estimates_by_key = {
        tuple(row[:exact_columns]): row[exact_columns:] for row in estimated
    }
    assert len(estimated) == len(exact)
    for row in exact:
        for estimate, expected in zip(
            estimates_by_key[row[:exact_columns]], row[exact_columns:]
        ):
            assert estimate == pytest.approx(expected, rel=0.03, abs=1)


def test_subfield_cardinality(spark, data_dir):
    sql = f"""SELECT tag, code, count(*), count(DISTINCT value)
        FROM ({load_query_sql("ingest_dump")}) WHERE value <> '' GROUP BY tag, code"""
    estimated = dump.approx_subfield_cardinality(spark, data_dir).collect()
    assert_close_counts(estimated, run_sql(data_dir, sql)[1], exact_columns=3)


def test_holdings_counts(spark, data_dir):
    sql = """
        SELECT collection, concat(year(snapshot_date), '-Q', quarter(snapshot_date)) AS q,
            count(*), count(DISTINCT idn), count(DISTINCT (idn, einrichtung, exemplar))
        FROM extract_rows GROUP BY CUBE (collection, q)"""
    estimated = history.approx_holdings_counts(spark, data_dir).collect()
    assert_close_counts(estimated, run_sql(data_dir, sql)[1], exact_columns=3)


def test_distinct_count_estimates_are_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "string(id % 7) AS collection",
        "DATE '2023-01-09' AS snapshot_date",
        "string(id DIV 2) AS idn",
        "string(NULL) AS einrichtung",
        "string(id % 2) AS exemplar",
    )
    total = (
        estimate_distinct_counts(df)
        .filter("collection IS NULL AND quarter IS NULL")
        .collect()
    )
    assert_close_counts(
        total, [(None, None, 600_000, 300_000, 600_000)], exact_columns=3
    )


def test_page_quantiles(spark, data_dir):
    sql = f"""SELECT collection, snapshot_date, list(normpages ORDER BY normpages)
        FROM extract_rows JOIN ({load_query_sql("page_counts")}) USING (umfang)
        WHERE normpages > 0 GROUP BY ALL"""
    groups = {(name, day): pages for name, day, pages in run_sql(data_dir, sql)[1]}
    result = extents.approx_page_quantiles(spark, data_dir).collect()
    assert len(result) == 6 * len(groups)
    for collection, day, percentile, count, pages in result:
        sorted_pages = groups[collection, day]
        assert count == len(sorted_pages) and pages in sorted_pages
        assert bisect_left(sorted_pages, pages) <= (percentile + 0.5) / 100 * count + 1
        assert bisect_right(sorted_pages, pages) >= (percentile - 0.5) / 100 * count - 1


@pytest.mark.parametrize(
    "query", [estimates.estimate_missing_pages, estimates.estimate_copy_value]
)
@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_regression_halves_median_baseline_error_on_test_split(
    spark, data_root, size, query
):
    rows = query(spark, f"{data_root}/{size}").collect()
    baseline = median(float(label) for _, split, label, _ in rows if split == "train")
    held_out = [
        (float(label), predicted)
        for _, split, label, predicted in rows
        if split == "test"
    ]
    error = mean(abs(math.log(predicted / label)) for label, predicted in held_out)
    assert error < 0.5 * mean(abs(math.log(baseline / label)) for label, _ in held_out)


def test_restoration_scores_exceed_auc_threshold_on_test_split(spark, data_root):
    scored_df = estimates.predict_restoration_need(spark, f"{data_root}/sf0.1")
    rows = scored_df.filter("split = 'test'").collect()
    negatives = sorted(row["score"] for row in rows if not row["needs_work"])
    positives = [row["score"] for row in rows if row["needs_work"]]
    assert (
        mean(bisect_left(negatives, score) / len(negatives) for score in positives)
        > 0.82
    )


@pytest.mark.parametrize(
    ("query", "source", "lowest", "highest"),
    [
        (estimates.estimate_missing_pages, "project_list", 1, 1e6),
        (estimates.estimate_copy_value, "valuation_sheet", 0.01, 1e9),
        (estimates.predict_restoration_need, "project_list", 0, 1),
    ],
)
def test_every_messy_row_gets_prediction_in_range(
    spark, messy_dir, query, source, lowest, highest
):
    rows = query(spark, messy_dir).collect()
    _, row_numbers = run_sql(messy_dir, f"SELECT row_no FROM {source}")
    assert_same_rows([row[:1] for row in rows], row_numbers)
    for row_no, split, label, predicted in rows:
        assert split == (
            "unknown" if label is None else "train" if row_no % 5 else "test"
        )
        assert lowest <= predicted <= highest


def test_scores_ignore_held_out_labels_and_invalid_measurements(spark):
    rng = random.Random(0)
    heights = [None, math.nan, math.inf, 0.0, -3.0]
    rows = [
        dict(
            row_no=n,
            damage=damage,
            restoration_hours=hours,
            height_cm=rng.choice(heights),
        )
        for n in range(100)
        for damage, hours in [rng.choice([("torn", "2"), ("torn", "0"), (None, "0")])]
    ]
    inspected_df = table(spark, schemas.PROJECT_LIST, *rows)
    modified_hours = F.expr("if(row_no % 5 = 0, '9', restoration_hours)")
    relabelled_df = inspected_df.withColumn("restoration_hours", modified_hours)

    scores = books.score_restoration_need(inspected_df).select("row_no", "score")

    assert scores.select("score").distinct().count() == 2
    assert_same_rows(
        books.score_restoration_need(relabelled_df).select("row_no", "score"), scores
    )


@pytest.mark.parametrize("appraised", [[], ["80"], ["80", "320"]])
def test_estimates_values_with_little_or_no_training_data(spark, appraised):
    rows = [
        {"row_no": n, "wert": value}
        for n, value in enumerate([*appraised, None], start=1)
    ]
    result = books.estimate_values(
        table(spark, schemas.VALUATION_SHEET, *rows)
    ).collect()
    (predicted,) = {row["predicted_value"] for row in result}
    assert predicted == pytest.approx([1, 80, 160][len(appraised)])


def test_regression_fits_high_cardinality_categorical_feature(spark):
    df = spark.range(30_000).selectExpr("id AS row_no", "string(id % 501) AS kind")
    df = df.withColumn("price", F.expr("exp(int(kind) % 4)")).withColumn(
        "split", assign_split(F.col("price"))
    )
    predictions = predict_quantity(df, "price", "guess", [F.lit(0)], [F.col("kind")])
    assert (
        predictions.filter("split = 'test'")
        .agg(F.expr("max(abs(ln(guess / price)))"))
        .first()[0]
        < 0.15
    )


def test_log_ratio_preserves_outliers(spark):
    measurements = spark.sql(
        "SELECT explode(array(0.02D, 40D, 20000D, 0D, NULL)) AS measure"
    )
    ratios = measurements.select(
        F.exp(sum(log_ratio(F.col("measure"), typical=20.0, spread=10.0)))
    )
    assert_same_rows(ratios, zip([0.001, 2.0, 1000.0, None, None]))


def test_classify_reproductions_assigns_verdict_and_reason(spark):
    ours = field("017A", "ayy")
    online = field("002@", "0Oal")
    title = field("021A", "aDie Bücher der Natur")
    other_library = field("247C/01", "9111111111")
    copies = [field("101@", "a1"), field("209A/01", "fDBSM/M", "aIV 9, 2")]
    copies += [
        field("101@", "a2"),
        field("209A/01", "aRar. 5"),
        other_library,
        field("209A/02", "aRar. 6"),
    ]
    # Each case is (verdict, reason, reproduction fields, source note).
    cases = [
        ("block", "names_our_copy", [online, field("209A/01", "aiv 9,2")], None),
        (
            "block",
            "our_edition_of_same_work",
            [online, ours, field("021A", "aBu\u0308cher Natur")],
            None,
        ),
        ("block", "made_from_our_copy", [online], ("009033645", "IV 9,2")),
        (
            "check",
            "our_edition_under_other_title",
            [online, ours, field("021A", "aSammlung")],
            None,
        ),
        ("check", "source_unknown", [online, title], None),
        (
            "check",
            "source_unknown",
            [online, field("209A/01", "aRar. 6")],
            ("009033645", "Rar. 5"),
        ),
        ("check", "source_may_be_ours", [online], ("", "IV 9, 2")),
        ("check", "no_record", None, None),
        ("keep", "held_by_others", [online, title, other_library], None),
        (
            "keep",
            "held_by_others",
            [online, field("209A/01", "aRar. 5"), other_library],
            None,
        ),
        (
            "keep",
            "made_from_other_copy",
            [online, ours, title],
            ("111111111", "IV 9, 2"),
        ),
        ("keep", "not_online", [ours, title, *copies], None),
    ]
    records = [make_record("not ours", field("039I", "9to 0"))]
    records.append(make_record("itself", ours, online, field("039I", "9itself", "9")))
    notes = []
    expected = [
        ("not ours", "keep", "title_not_ours"),
        ("itself", "check", "self_link"),
    ]
    for n, (verdict, reason, fields, note) in enumerate(cases):
        records.append(
            make_record(str(n), ours, title, *[field("039I", f"9to {n}")] * 2, *copies)
        )
        records += [make_record(f"to {n}", *fields)] if fields else []
        notes += (
            [dict(idn=f"to {n}", bibliothek=note[0], signatur=note[1])] if note else []
        )
        expected.append((str(n), verdict, reason))

    result = classify_reproductions(
        table(spark, schemas.RECORDS, *records),
        table(spark, schemas.REPRODUCTION_SOURCES, *notes),
        blocklist=spark.sql("SELECT '3' AS idn"),
    )

    assert_same_rows(
        result.select("idn", "verdict", "reason", "already_blocked"),
        [(*row, row[0] == "3") for row in expected],
    )


def test_misread_numerals_covers_all_snapshot_dates(spark, tmp_path):
    statements = ["XII, 340 S.", "XII, 340 S.", "12 und 4 Bl.", "XII 340 S.", "", None]
    statements += ["m. Ill., 120 S.", "Taf. d. Verf., 24 cm, 8 S.", "20x30, 4 Bl."]
    rows = [
        {"collection": "iv", "umfang": statement, "snapshot_date": date(2023, month, 1)}
        for month, statement in enumerate(statements, start=1)
    ]
    write_parquet(tmp_path / "extract_rows.parquet", schemas.EXTRACT_ROWS, rows)
    expected = [("XII, 340 S.", 2, 340, 352), ("12 und 4 Bl.", 1, 1032, 32)]
    assert_same_rows(extents.misread_numerals(spark, str(tmp_path)), expected)
