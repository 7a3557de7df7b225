"""Tests for the three-way merge of edited lists into the current lists and its report."""

from __future__ import annotations

from itertools import product

import pytest

from quire import cli, schemas
from quire.plans.edits import merge_edits, merge_sheets
from quire.sources.scratch import stage
from tests.support import assert_same_rows, table


def lists(spark, *rows: tuple):
    columns = ("row_no", "idn", "remark", "height_cm", "titel")
    return table(
        spark,
        schemas.PROJECT_LIST,
        *[dict(zip(columns, r), collection="iv") for r in rows],
    )


def test_three_way_merge_handles_all_cell_combinations(spark, as_on_a_cluster):
    cases = list(enumerate(product([None, "a", "b", " a"], repeat=3)))
    versions = [
        lists(spark, *[(n, "01", cells[side]) for n, cells in cases])
        for side in range(3)
    ]

    merged, report = merge_edits(*versions)

    expected = [
        (n, edited if base == current else current)
        for n, (base, edited, current) in cases
    ]
    assert_same_rows(merged.select("row_no", "remark"), expected)
    assert_same_rows(
        report.drop("collection", "akz", "idn", "column_name"),
        [
            (
                n,
                base,
                edited,
                current,
                {edited: "already", base: "applied"}.get(current, "conflict"),
            )
            for n, (base, edited, current) in cases
            if base != edited
        ],
    )


def test_merge_handles_corrected_added_deleted_and_duplicate_rows(spark):
    duplicate_key_rows = [(None, "05", "one"), (None, "05", "other")]
    base = lists(
        spark, (1, "0l"), (2, "02"), (3, "03"), (None, "04", ""), *duplicate_key_rows
    )
    edited = lists(
        spark,
        (1, "01", None, 23.5, "a title typed over"),
        (3, "03", "too late"),
        (None, "04", "torn"),
        *(duplicate_key_rows[0], (None, "05", "which?")),
        (None, "06", "found on the shelf"),
    )
    current = lists(
        spark, (1, "0l", "mine"), (2, "02"), *[(None, "04")] * 2, *duplicate_key_rows
    )

    merged, report = merge_edits(base, edited, current)

    merged = stage(merged)
    assert_same_rows(
        merged,
        lists(
            spark,
            *((1, "01", "mine", 23.5), (2, "02"), *[(None, "04", "torn")] * 2),
            *(*duplicate_key_rows, (None, "06", "found on the shelf")),
        ),
    )
    assert_same_rows(
        report.filter("column_name = 'remark'").select("edited_cell", "outcome"),
        [
            ("too late", "row_gone"),
            ("torn", "applied"),
            ("which?", "ambiguous"),
            ("found on the shelf", "added"),
        ],
    )
    assert_same_rows(merge_edits(base, edited, merged).lists, merged)


def write_folders(root, **folders: dict[str, str]) -> dict[str, str]:
    for folder, sheets in folders.items():
        (root / folder).mkdir()
        for collection, text in sheets.items():
            (root / folder / f"{collection}.csv").write_text(text)
    return {name: str(root / name) for name in (*folders, "output")}


def test_cli_merges_sheet_edited_from_older_version(spark, tmp_path, capsys):
    unchanged_csv = "IDN,Rang im Regal\n09,1\n"
    paths = write_folders(
        tmp_path,
        base={"iv": "IDN,Notiz,Rang im Regal\n01,,1\n02,old,2\n", "ii": unchanged_csv},
        edited={
            "iv": "IDN;Notiz;Rang im Regal;Mat. no.\n01;torn, wet;1;007\n02;late;2;\n"
        },
        current={
            "iv": "IDN,Notiz,Rang im Regal\n00,,1\n01,,2\n02,newer,3\n",
            "ii": unchanged_csv,
        },
    )

    cli.main(["merge-sheets", *[f"--{name}={path}" for name, path in paths.items()]])

    expected = (
        'IDN,Notiz,Rang im Regal,Mat. no.\n00,,1,\n01,"torn, wet",2,007\n02,newer,3,\n'
    )
    assert (tmp_path / "output/iv.csv").read_text() == expected
    assert (tmp_path / "output/ii.csv").read_text() == unchanged_csv
    assert "conflict" in capsys.readouterr().out
    with pytest.raises(FileExistsError, match="edited sheets"):
        merge_sheets(spark, **paths)


def test_merge_rejects_sheet_with_deleted_column(spark, tmp_path):
    complete_sheets = {"iv": "IDN,remark\n01,fragile\n"}
    paths = write_folders(
        tmp_path,
        base=complete_sheets,
        edited={"iv": "IDN\n01\n"},
        current=complete_sheets,
    )
    with pytest.raises(ValueError, match="sheet of iv lacks remark"):
        merge_sheets(spark, **paths)
