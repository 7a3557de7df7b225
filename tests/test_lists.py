"""Tests for project list merge rules and monthly replay."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire import schemas
from quire.plans import lists, replay
from quire.queries.definitions import load_query_sql
from quire.queries.lists import replay_monthly_lists
from quire.reports.rematch import propose_matches
from quire.sources.lists import read_lists
from quire.sources.outputs import store
from tests.support import assert_matches_sql, assert_same_rows, table


def project_list(spark, *rows):
    numbered_rows = [
        {"row_no": n, "collection": "iv", **row} for n, row in enumerate(rows, start=1)
    ]
    return table(spark, schemas.PROJECT_LIST, *numbered_rows)


def make_extract_df(spark, *rows):
    return table(spark, schemas.EXTRACT, *[{"collection": "iv", **row} for row in rows])


def test_reconcile_flags_rows_for_digitisation(spark):
    list_df = project_list(
        spark,
        {"idn": "in both", "opening_angle": "110"},
        {"idn": "left the extract", "digi": True, "whitelist": ""},
        {"idn": "any mark counts", "whitelist": "nein"},
        {"idn": "does not open", "opening_angle": "0.0"},
        {"idn": "marked but does not open", "whitelist": "x", "opening_angle": " 0"},
    )
    extract_df = make_extract_df(
        spark, {"idn": "in both", "akz": ""}, {"idn": "does not open"}, {"idn": "new"}
    )
    assert_same_rows(
        lists.reconcile(list_df, extract_df).select("idn", "digi"),
        [
            ("in both", True),
            ("left the extract", False),
            ("any mark counts", True),
            ("does not open", False),
            ("marked but does not open", False),
            ("new", True),
        ],
    )


def test_reconcile_is_idempotent_and_preserves_extra_columns(spark):
    rows = {"idn": "1", "restoration_hours": "0.5"}, {"idn": "2", "titel": "Old"}
    list_df = project_list(spark, *rows)
    list_df = list_df.withColumns(
        {"Mat.\nno.": F.lit("7"), "umfang": F.lit("typed by hand")}
    )
    extract_df = make_extract_df(
        spark, {"idn": "1", "titel": "A : ", "umfang": "9 S."}, {"idn": "3"}
    )

    merged = lists.reconcile(list_df, extract_df)

    assert_same_rows(
        merged.select("idn", "titel", "restaurierung", "`Mat.\nno.`", "umfang"),
        [
            ("1", "A", "x", "7", "typed by hand"),
            ("2", None, None, "7", "typed by hand"),
            ("3", None, None, None, None),
        ],
    )
    assert_same_rows(lists.reconcile(merged, extract_df), merged)


def test_extra_columns_do_not_collide_with_internal_merge_columns(spark, tmp_path):
    names = ["listed", "extract", "list_of", "_order0", "_right_idn", "Position"]
    list_df = project_list(spark, {"idn": "1"}).withColumns(
        {name: F.lit(name) for name in names}
    )

    for month in (4, 5):
        merged = lists.reconcile(list_df, make_extract_df(spark, {"idn": "1"}))
        lists.publish_lists(merged, list_df, str(tmp_path), date(2024, month, 8))
        list_df = read_lists(spark, f"{tmp_path}/24-0{month}-08")

    assert list_df.columns == [
        *schemas.PROJECT_LIST.names,
        *names[:-1],
        "own_position",
        "position",
    ]
    assert list_df.first()[-7:] == (*names, 1)


def test_keep_unmatched_preserves_catalogue_columns(spark):
    list_df = project_list(
        spark, {"idn": "1", "titel": "Old"}, {"idn": "2", "titel": "Old"}
    )
    policy = lists.MergePolicy(keep_unmatched=True)
    merged = lists.reconcile(list_df, make_extract_df(spark, {"idn": "1"}), policy)
    assert_same_rows(merged.select("idn", "titel"), [("1", None), ("2", "Old")])


def test_reconcile_accepts_bootstrapped_lists(spark):
    extract_df = make_extract_df(
        spark, {"idn": "1", "titel": "A : B", "signatur_a": "IV 1"}
    )
    merged = lists.reconcile(
        lists.bootstrap_lists(project_list(spark), extract_df), extract_df
    )
    assert_same_rows(
        merged.select("gruppe", "signatur", "titel"), [("IV", "IV 1", "A : B")]
    )


def test_publish_lists_refuses_to_overwrite_its_input(spark, tmp_path):
    root = str(tmp_path / "Bö lists")
    list_df = project_list(spark, {"idn": "1"})
    merged = lists.reconcile(list_df, make_extract_df(spark))
    lists.publish_lists(merged, list_df, root, date(2024, 4, 8))

    with pytest.raises(ValueError, match="input"):
        lists.publish_lists(
            merged, read_lists(spark, f"{root}/latest"), root, date(2024, 5, 6)
        )
    lists.publish_lists(
        merged, read_lists(spark, f"{root}/24-04-08"), root, date(2024, 5, 6)
    )


def test_migration_keeps_earlier_versions_and_inserts_year_column(spark, tmp_path):
    list_df = project_list(spark, {"idn": "1"})
    extract_df = make_extract_df(spark, {"idn": "1", "jahr": 1700})
    for minute in (30, 31):
        lists.migrate_lists(
            list_df, extract_df, str(tmp_path), datetime(2024, 4, 8, 9, minute)
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "24-04-08-093000",
        "24-04-08-093100",
    }
    assert pq.read_schema(next(tmp_path.rglob("*.parquet"))).names[14] == "jahr"


def test_propose_matches_finds_typos_among_many_copies_of_one_title(spark):
    copies_df = spark.range(20_000).selectExpr(
        "id", "'iv' AS collection", "'1' AS idn", "md5(hex(id)) AS akz"
    )
    list_df = copies_df.selectExpr(
        "id AS row_no",
        "collection",
        "idn",
        "substr(akz, 2) AS akz",
        "string(NULL) AS signatur",
    )
    proposals = propose_matches(
        list_df, copies_df.withColumn("signatur_a", F.lit("IV 1"))
    )
    match_counts = proposals.groupBy("reason", F.expr("akz = md5(hex(row_no))")).count()
    assert_same_rows(match_counts, [("typo", True, 20_000)])


def test_interrupted_replay_resumes_after_last_completed_month(
    spark, messy_dir, tmp_path, monkeypatch
):
    written = []

    def store_and_fail_on_third_write(df, path):
        written.append(path[-5:])
        stored_df = store(df, path)
        if len(written) == 3:
            raise InterruptedError
        return stored_df

    monkeypatch.setattr(replay, "store", store_and_fail_on_third_write)
    with pytest.raises(InterruptedError):
        replay_monthly_lists(spark, messy_dir, str(tmp_path))
    result = replay_monthly_lists(spark, messy_dir, str(tmp_path))

    assert written == ["01-05", "02-05", "04-05", "04-05", "05-05"]
    assert_matches_sql(result, messy_dir, load_query_sql("replay_monthly_lists"))


def test_replay_recomputes_only_months_affected_by_input_changes(
    spark, tmp_path, monkeypatch
):
    written = []
    monkeypatch.setattr(
        replay, "store", lambda df, path: written.append(path[-4]) or store(df, path)
    )
    list_rows = [{"idn": "1"}, {"collection": "ii", "idn": "7"}]
    copies = [("iv", "1", 1), ("iv", "1", 2)]

    def run_replay() -> tuple[str, dict]:
        written.clear()
        rows = [
            dict(collection=c, idn=n, snapshot_date=date(2023, m, 9))
            for c, n, m in copies
        ]
        extracts = table(spark, schemas.EXTRACT_ROWS, *rows)
        result = replay.replay_months(
            project_list(spark, *list_rows), extracts, str(tmp_path)
        ).collect()
        return "".join(written), {
            r.idn: r.added_on.month if r.added_on else r.remark for r in result
        }

    assert run_replay() == ("12", {"1": None})
    assert run_replay() == ("", {"1": None})
    copies.append(("iv", "2", 2))
    assert run_replay() == ("2", {"1": None, "2": 2})
    copies.append(("iv", "2", 1))
    assert run_replay() == ("12", {"1": None, "2": 1})
    copies.append(("ii", "8", 3))
    assert run_replay() == ("123", {"1": None, "2": 1, "7": None, "8": 3})
    list_rows[0]["remark"] = "edited"
    assert run_replay() == ("123", {"1": "edited", "2": 1, "7": None, "8": 3})
