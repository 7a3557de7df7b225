"""Tests for single-file output: row order, cell values, overwrites and failure handling."""

from __future__ import annotations

import csv
import itertools
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from quire import schemas
from quire.operators.ordering import with_position
from quire.plans.delivery import write_delivery
from quire.plans.lists import reconcile
from quire.sources.csv_tables import CsvFormat, layout_without, write_collection_files
from quire.sources.files import Location
from quire.sources.lists import (
    SHEET_HEADERS,
    read_sheets_with_layouts,
    read_lists,
    write_lists,
    write_sheets,
)
from tests.support import assert_same_rows, read_csv_rows, table


def read_folder_contents(folder: Path) -> dict[str, str]:
    files = filter(Path.is_file, folder.rglob("*"))
    return {
        str(file.relative_to(folder)): file.read_text(encoding="utf-8")
        for file in files
    }


def test_part_files_are_concatenated_in_order(spark, tmp_path, as_on_a_cluster):
    # A third of the rows tie on the same position.
    df = spark.range(60_000).selectExpr(
        "if(id < 50000, 'iv', 'böm') AS collection",
        "if(id % 3 = 0, 0, hash(id)) AS key",
        "id",
    )
    ranked_df = with_position(df, ["key"], by=["collection"])
    layouts = dict.fromkeys(["iv", "böm", "ii"], layout_without(df))

    write_collection_files(
        ranked_df, str(tmp_path), layouts, lambda name: [name, f"copy/{name}"]
    )

    header, *rows = read_csv_rows(tmp_path / "iv.csv")
    keys, ids = zip(*[map(int, row) for row in rows])
    assert list(keys) == sorted(keys) and sorted(ids) == list(range(50_000))
    contents = read_folder_contents(tmp_path)
    assert len(contents) == 6 and contents["copy/iv.csv"] == contents["iv.csv"]
    assert header == ["key", "id"] and contents["ii.csv"] == "key,id\n"


def test_special_characters_round_trip_in_cells_and_collection_names(spark, tmp_path):
    chars = ["a", " ", '"', ",", "\\", "\n", "\r", "#", "\t", "﻿", "\x00"]
    texts = [
        "".join(t)
        for length in (1, 2, 3)
        for t in itertools.product(chars, repeat=length)
    ]
    names = ["", ".", "_a", "a/b=c%20+", "{*}", "x.csv"]
    rows = [
        (name, n, text)
        for n, (name, text) in enumerate(zip(itertools.cycle(names), texts))
    ]
    df = spark.createDataFrame(rows, "collection string, position long, text string")

    write_collection_files(df, str(tmp_path), dict.fromkeys(names, layout_without(df)))

    assert_same_rows(CsvFormat(df.schema).read_folder(spark, str(tmp_path)), rows)
    assert [text for _, text in read_csv_rows(tmp_path / "x.csv.csv")[1:]] == texts[
        5::6
    ]


def test_writes_are_atomic_per_file_and_preserve_unrelated_files(
    spark, tmp_path, monkeypatch
):
    def write_files(cell_expr: str) -> None:
        df = spark.range(2).selectExpr(
            "string(id) collection", "1 position", f"{cell_expr} cell"
        )
        write_collection_files(df, str(tmp_path), dict.fromkeys("01", {"cell": "c"}))

    def fail_on_second_file(source, target, original_move=Location.move_to):
        if target.path.endswith("1.csv"):
            raise InterruptedError
        original_move(source, target)

    (tmp_path / "mine.csv").write_text("edited by hand")
    write_files("'old'")
    old_contents = {
        "0.csv": "c\nold\n",
        "1.csv": "c\nold\n",
        "mine.csv": "edited by hand",
    }
    with pytest.raises(PySparkException, match="stop"):
        write_files("if(id = 1, raise_error('stop'), 'new')")
    assert read_folder_contents(tmp_path) == old_contents

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_second_file)
        write_files("'new'")
    assert read_folder_contents(tmp_path) == old_contents | {"0.csv": "c\nnew\n"}


def test_move_overwrites_files_only_on_request_and_never_folders(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    for name in ("a", "b", "folder/c"):
        (root / name).write(name.encode())
    for target, overwrite in (("b", False), ("folder", True)):
        with pytest.raises(FileExistsError):
            (root / "a").move_to(root / target, overwrite)
    (root / "a")._rename_over(root / "b")
    assert read_folder_contents(tmp_path) == {"b": "a", "folder/c": "folder/c"}


def test_write_sheets_sorts_rows_by_position(spark, tmp_path):
    lists_df = spark.range(3_000, 0, -1, 3).selectExpr(
        "'iv' AS collection", "id AS position"
    )
    write_sheets(lists_df, str(tmp_path))
    assert read_csv_rows(tmp_path / "iv.csv")[1:] == [[str(n)] for n in range(1, 3_001)]


def test_row_without_target_file_raises(spark, tmp_path):
    df = spark.range(1).selectExpr("'v' AS collection", "id AS position")
    with pytest.raises(PySparkException, match="no file is named for v"):
        write_collection_files(df, str(tmp_path), {"iv": layout_without(df)})


def test_write_lists_keeps_data_on_failure_and_drops_empty_collections(spark, tmp_path):
    lists_df = spark.range(2).selectExpr("string(id) AS collection", "id AS position")
    write_lists(lists_df, str(tmp_path))
    with pytest.raises(PySparkException, match="stop"):
        write_lists(
            lists_df.filter("position = 0 OR raise_error('stop')"), str(tmp_path)
        )
    assert_same_rows(read_lists(spark, str(tmp_path)), lists_df)
    write_lists(read_lists(spark, str(tmp_path)).filter("position = 1"), str(tmp_path))
    assert_same_rows(read_lists(spark, str(tmp_path)), [("1", 1)])


def test_irregular_headers_and_manual_row_numbers_round_trip(spark, tmp_path):
    headers = ["row_no", "Notiz", "Notiz", "Collection", ""], [
        "collection",
        "NOTIZ",
        "a.b`c",
    ]
    sheets = {
        "ii.csv": [headers[0], ["12a", *"abcd"], ["007", *"efgh"]],
        "iv.csv": [
            headers[1],
            ["4", "i", "j"],
            ["iv", "k", "l", "", "beyond the header"],
        ],
    }
    for name, rows in sheets.items():
        with (tmp_path / name).open("w", newline="") as file:
            csv.writer(file).writerows(rows)

    rows, layouts = read_sheets_with_layouts(spark, str(tmp_path))
    write_sheets(rows, str(tmp_path / "out"), layouts=layouts)

    assert [row[:5] for row in read_csv_rows(tmp_path / "out/ii.csv")] == sheets[
        "ii.csv"
    ]
    padded_rows = [[*row, "", ""][:5] for row in sheets["iv.csv"]]
    assert [row[:5] for row in read_csv_rows(tmp_path / "out/iv.csv")] == padded_rows
    assert_same_rows(rows.filter("collection = 'ii'").select("row_no"), [(None,), (7,)])


def test_delivery_writes_named_files_and_lists_reusable_as_input(spark, tmp_path):
    def make_copy_row(collection: str, month: int, number: int) -> dict:
        row = {
            "collection": collection,
            "idn": f"0{number}",
            "signatur_a": f"IV {number}",
        }
        return row | {"snapshot_date": date(2023, month, 9)}

    copies = [
        make_copy_row("iv", 1, 1),
        make_copy_row("iv", 2, 10),
        make_copy_row("iv", 2, 9),
        make_copy_row("ii", 1, 2),
    ]
    extracts_df = table(
        spark, schemas.EXTRACT_ROWS, *copies, make_copy_row("other", 3, 3)
    )
    list_row = {"row_no": 5, "collection": "iv", "idn": "09", "remark": ' "a"\nb '}
    merged_df = reconcile(table(spark, schemas.PROJECT_LIST, list_row), extracts_df)

    paths = write_delivery(extracts_df, merged_df, str(tmp_path), date(2024, 4, 8))

    april_files = read_folder_contents(tmp_path)
    assert sorted(paths) == sorted(april_files) and len(paths) == 3 + 3 * 6
    assert april_files["abzug/iv.csv"] == april_files["abzug/23-02-09/23-02-09-iv.csv"]
    assert april_files["abzug/ii.csv"] == april_files["abzug/23-01-09/23-01-09-ii.csv"]
    assert [row[0] for row in read_csv_rows(tmp_path / "abzug/iv.csv")] == [
        "idn",
        "09",
        "010",
    ]
    assert read_csv_rows(tmp_path / "abzug/iii.csv") == [list(schemas.EXTRACT_COLUMNS)]
    header = [SHEET_HEADERS.get(name, name) for name in schemas.PROJECT_LIST.names]
    assert read_csv_rows(tmp_path / "listen_out/24-04-08/iii.csv") == [header]

    remerged_df = reconcile(
        read_lists(spark, str(tmp_path / "listen_out")), extracts_df
    )
    write_delivery(extracts_df, remerged_df, str(tmp_path), date(2024, 5, 6))
    may_files = read_folder_contents(tmp_path)
    assert april_files.items() <= may_files.items()
    assert may_files["listen_out/24-05-06/iv.csv"] == april_files["listen_out/iv.csv"]
