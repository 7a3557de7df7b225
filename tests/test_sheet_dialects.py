"""Tests for CSV dialects saved by spreadsheet programs: semicolons, tabs and Windows-1252."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest

from quire import schemas
from quire.plans.lists import reconcile
from quire.sources.csv_dialects import DEFAULT_DIALECT, Dialect
from quire.sources.csv_records import parse_all_cells, read_saved_records
from quire.sources.csv_tables import CsvFiles
from quire.sources.files import Location
from quire.sources.lists import (
    SHEET_HEADERS,
    read_sheets_with_layouts,
    read_lists,
    write_sheets,
)
from tests.support import assert_same_rows, settings, table

HEADER = [
    SHEET_HEADERS["restoration_hours"],
    "IDN",
    SHEET_HEADERS["opening_angle"],
    "Maß, in cm",
]
RAW_CELLS = ["1,5", "007", "0", '„23,5“; "hoch" –\r\n5 €\t']
DIALECTS_BY_COLLECTION = {
    "böm": (";", "cp1252"),
    "böink": (",", "cp1252"),
    "ii": (";", "utf-8-sig"),
    "iii": ("\t", "utf-8"),
    "iv": (",", "utf-8"),
}


def parse_csv(text: str, separator: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if row
    ]


def save(path: Path, rows: list[list[str]], separator: str, encoding: str) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as sheet:
        csv.writer(sheet, delimiter=separator).writerows(rows)


def test_merged_sheets_keep_their_original_separator(spark, tmp_path):
    for collection, dialect in DIALECTS_BY_COLLECTION.items():
        save(tmp_path / "march" / f"{collection}.csv", [HEADER, RAW_CELLS], *dialect)
    books = [
        {"collection": name, "idn": "007", "titel": "Λόγος; 1, 2"}
        for name in DIALECTS_BY_COLLECTION
    ]

    for input_dir, output_dir in (("march", "april"), ("april", "may")):
        lists_df, layouts = read_sheets_with_layouts(spark, str(tmp_path / input_dir))
        merged_df = reconcile(lists_df, table(spark, schemas.EXTRACT, *books))
        write_sheets(
            merged_df, str(tmp_path / output_dir), layouts=layouts, is_sorted=True
        )

    for collection, (separator, _) in DIALECTS_BY_COLLECTION.items():
        april_bytes, may_bytes = (
            (tmp_path / m / f"{collection}.csv").read_bytes() for m in ("april", "may")
        )
        header, row = parse_csv(april_bytes.decode("utf-8-sig"), separator)
        assert [header[:4], row[:4]] == [HEADER, RAW_CELLS]
        assert [row[header.index(name)] for name in ("titel", "digi")] == [
            "Λόγος; 1, 2",
            "false",
        ]
        assert april_bytes.decode().startswith("\ufeff") == (collection != "iv")
        assert may_bytes.decode("utf-8-sig") == april_bytes.decode("utf-8-sig")


def test_split_reads_match_sequential_parser_for_all_dialects(spark, tmp_path):
    rng, expected = random.Random(0), []
    for name, (separator, encoding) in DIALECTS_BY_COLLECTION.items():
        random_text = "".join(
            rng.choices([*'aü€ ,;\t""\n\r', "\r\n", separator], k=2_000)
        )
        text = f'"a,;\t\nb"{separator}c\n{random_text}{separator}x"\nlast'
        (tmp_path / f"{name}.csv").write_bytes(text.encode(encoding))
        expected += [
            (f"{name}.csv", *record) for record in enumerate(parse_csv(text, separator))
        ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "800"}):
        records_df, _ = read_saved_records(Location(spark, str(tmp_path)), ["*.csv"])

    parsed_df = records_df.withColumn("record", parse_all_cells(records_df["record"]))
    assert sorted(parsed_df.collect()) == sorted(expected)


def test_detects_separator_from_header_and_encoding_from_majority_of_lines(
    spark, tmp_path
):
    cases = {
        "one column": (b"IDN\n01;02;03\n", DEFAULT_DIALECT),
        "quoted": (b'"a;b;c",IDN\n', DEFAULT_DIALECT),
        "tie": (b"a;b,c\n", DEFAULT_DIALECT),
        "late header": (b"\r\n\r\nAKZ;IDN\r\n1,2,3;4\r\n", Dialect(";")),
        "late umlaut": (
            b"IDN\n" + b"01\n" * 500 + b"B\xf6\n",
            Dialect(windows_text=True),
        ),
        # The last line is intentionally corrupt.
        "one bad byte": ("IDN\nBö\nBö\n".encode() + b"\xff\n", DEFAULT_DIALECT),
    }
    for name, (content, _) in cases.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    detected_dialects = CsvFiles.in_folder(spark, str(tmp_path), edited=True).dialects()
    assert detected_dialects == {name: dialect for name, (_, dialect) in cases.items()}


def test_parses_localized_booleans(spark, tmp_path):
    (tmp_path / "iv.csv").write_text(
        "IDN;digi\n1;WAHR\n2;FALSCH\n3;true\n4;vielleicht\n5;\n"
    )
    flags_df = read_lists(spark, str(tmp_path)).select("idn", "digi")
    assert_same_rows(flags_df, zip("12345", [True, False, True, None, None]))


def test_rejects_utf_16_sheet(spark, tmp_path):
    save(tmp_path / "iv.csv", [["AKZ", "IDN"], ["L-1", "01"]], "\t", "utf-16")
    with pytest.raises(ValueError, match="sheet of iv .* must be saved as UTF-8"):
        read_sheets_with_layouts(spark, str(tmp_path))
