"""Tests for the file-based monthly run: its outputs and which stages a rerun executes."""

from __future__ import annotations

import csv
import gzip
import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from quire import cli
from quire.plans import ingest, monthly
from quire.plans.archive import ExtractArchive
from quire.plans.blocklist import parse_blocklist
from quire.plans.exports import read_title_tables
from quire.presets import COLLECTIONS
from quire.sources.lines import read_blocklist_lines, read_copy_lines
from quire.sources.lists import read_lists
from tests.support import (
    assert_same_rows,
    make_book_record,
    read_csv_rows,
    make_dump_line,
)

STAGES = ["prepare_subset", "export_collections", "build_extracts", "merge_lists"]


@pytest.fixture
def paths(tmp_path) -> dict[str, str]:
    held_books = [
        make_book_record("01", "IV 10"),
        make_book_record("02", "IV 9"),
        make_book_record("03", "Bo\u0308 M 1"),
    ]
    books = [*held_books, make_book_record("04", "IV 1", place="Depot")]
    # The last line is intentionally corrupt.
    dump_lines = [
        *[make_dump_line(book["fields"]) for book in books],
        b"003@ \x1f0\xff\x1e",
    ]
    (tmp_path / "dump.gz").write_bytes(gzip.compress(b"\n".join(dump_lines)))
    (tmp_path / "blocklist").write_text("# nothing yet\n")
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "iv.csv").write_text("AKZ,IDN,remark\nL-01,01,fragile\n")
    relative_paths = {
        "dump": "dump.gz",
        "blocklist": "blocklist",
        "lists": "lists",
        "output": "output",
    }
    return {argument: str(tmp_path / path) for argument, path in relative_paths.items()}


def test_cli_writes_all_outputs(spark, paths, tmp_path):
    options = [f"--{name}={path}" for name, path in paths.items()]
    cli.main(
        ["monthly", *options, "--run-date=2024-04-08", f"--archive={tmp_path}/archive"]
    )

    output_dir = tmp_path / "output"
    latest_df = read_lists(spark, str(output_dir / "lists/latest"))
    assert_same_rows(
        latest_df.select("gruppe", "position", "titel", "remark"),
        [
            ("Bö M", 1, "Book 03", None),
            ("IV", 1, "Book 02", None),
            ("IV", 2, "Book 01", "fragile"),
        ],
    )
    rejects_df = ingest.read_classified_lines(
        spark, str(output_dir / "dump"), ingest.REJECTS
    )
    assert_same_rows(rejects_df.select("line_no", "reason"), [(5, "encoding")])
    assert len(list((output_dir / "exports/titles").glob("collection=*"))) == 6
    for folder, prefix in {"24-04-08": "24-04-08-", "latest": ""}.items():
        file_names = {
            file.name for file in (output_dir / "extracts" / folder).iterdir()
        }
        assert file_names == {
            f"{prefix}{collection.key}.csv" for collection in COLLECTIONS
        }
    assert ExtractArchive(spark, f"{tmp_path}/archive").latest().count() == 3
    (copies_file,) = (output_dir / "exports/copies/collection=böm").glob("*.txt")
    expected = "003@ $0 03\n101@ $a 1\n209A/01 $f DBSM/M $a Bö M 1\n209C/01 $a L-03\n\n"
    assert copies_file.read_text(encoding="utf-8") == expected


def test_rerun_from_exports_and_sheets_reproduces_lists(spark, paths, tmp_path):
    output_dir = paths["output"]
    first_run_df = monthly.run_month(spark, run_date=date(2024, 4, 8), **paths).drop(
        "run_stamp"
    )
    sheets_command = [
        "sheets",
        f"--lists={output_dir}/lists/latest",
        f"--output={tmp_path}/sheets",
    ]
    cli.main(sheets_command)

    second_run_df = monthly.run_from_exports(
        read_title_tables(spark, f"{output_dir}/exports/titles"),
        read_copy_lines(spark, f"{output_dir}/exports/copies"),
        parse_blocklist(read_blocklist_lines(spark, paths["blocklist"])),
        read_lists(spark, f"{tmp_path}/sheets"),
        output_dir,
        date(2024, 5, 6),
    )

    assert_same_rows(second_run_df, first_run_df)
    with pytest.raises(SystemExit, match="edited sheets"):
        cli.main(sheets_command)


def test_manual_sheet_edits_are_preserved_across_runs(spark, paths, tmp_path):
    header = [
        "Position",
        "IDN",
        "height_cm",
        "listed",
        "extract",
        "list_of",
        "akz",
        "thickness_cm",
    ]
    edited_row = ["007", "01", "23,5", " a ", 'say "b"', "c\nd", "L-01", "ca. 4"]
    header += ["Notiz", "Notiz", "Collection", "", "row_no", "_c1", "idn"]
    edited_row += ["first", "second", "mine", "unnamed", "12a", "x", "y"]
    with (tmp_path / "lists" / "iv.csv").open("w", newline="") as sheet:
        csv.writer(sheet).writerows([header, edited_row])

    def run_and_read_sheet(run_date: date) -> list[list[str]]:
        monthly.run_month(spark, run_date=run_date, **paths)
        return read_csv_rows(tmp_path / "output/sheets/latest/iv.csv")

    april_rows = run_and_read_sheet(date(2024, 4, 8))
    paths["lists"] = str(tmp_path / "output/sheets/24-04-08")
    for file in Path(paths["lists"]).glob("*.csv"):
        file.write_bytes(file.read_bytes().replace(b"ca. 4", b"4 bis 5"))
    may_rows = run_and_read_sheet(date(2024, 5, 6))

    new_book_row = ["", "02", "", "", "", "", "L-02", *[""] * 8]
    assert [row[: len(header)] for row in april_rows] == [
        header,
        new_book_row,
        edited_row,
    ]
    assert [row[-1] for row in april_rows] == ["Rang im Regal", "1", "2"]
    assert may_rows == [
        [cell.replace("ca. 4", "4 bis 5") for cell in row] for row in april_rows
    ]
    assert len(list((tmp_path / "output/sheets/24-05-06").glob("*.csv"))) == 6


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_builds_extracts_from_flat_export_files(spark, paths, tmp_path, line_end):
    copy_text = "003@ $0 01\n209A/01 $a IV 10\n003@ $0 02\n209A/01 $a IV 9\n"
    files = {f"{c.key}-titel.csv": "idn,bbg\n" for c in COLLECTIONS}
    files |= {f"{c.key}-exemplare.dat": "" for c in COLLECTIONS}
    files |= {
        "iv-titel.csv": "idn,bbg,tit_Y\n01,Aal,A\n02,Aal,B\n",
        "iv-exemplare.dat": copy_text,
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.replace("\n", line_end).encode())
    command = [
        "extract",
        f"--exports={tmp_path}",
        *[f"--{n}={paths[n]}" for n in ("blocklist", "output")],
    ]

    cli.main(command)

    header, *rows = read_csv_rows(tmp_path / "output/extracts/latest/iv.csv")
    actual = [
        [row[header.index(name)] for name in ("signatur_a", "titel")] for row in rows
    ]
    assert actual == [["IV 9", "B"], ["IV 10", "A"]]
    (tmp_path / ("ii-titel.csv" if line_end == "\n" else "ii-exemplare.dat")).unlink()
    with pytest.raises((FileNotFoundError, AnalysisException), match="/ii-"):
        cli.main(command)


def test_reruns_only_incomplete_or_stale_stages(
    spark, paths, tmp_path, caplog, monkeypatch
):
    def run_pipeline() -> tuple[list[str], set[str]]:
        caplog.clear()
        result_df = monthly.run_month(spark, run_date=date(2024, 4, 8), **paths)
        executed_stages = [
            stage for stage in STAGES if f"running {stage}" in caplog.messages
        ]
        return executed_stages, {
            row["idn"] for row in result_df.filter("digi").collect()
        }

    def raise_interrupted(*_):
        raise InterruptedError

    caplog.set_level(logging.INFO, "quire")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "write_plain_records", raise_interrupted)
        run_pipeline()
    assert run_pipeline() == (STAGES[1:], {"01", "02", "03"})
    assert run_pipeline() == ([], {"01", "02", "03"})

    (tmp_path / "blocklist").write_text("02\n")
    assert run_pipeline() == (STAGES[2:], {"01", "03"})

    (tmp_path / "lists" / "ii.csv").write_text("IDN,Whitelist\n09,x\n")
    assert run_pipeline() == (STAGES[3:], {"01", "03", "09"})


def test_rejects_dump_inside_output_directory(spark, paths):
    paths["dump"] = f"{paths['output']}/dump/full.gz"
    with pytest.raises(ValueError, match="would be replaced"):
        monthly.run_month(spark, run_date=date(2024, 4, 8), **paths)


def test_cli_lists_and_runs_queries(spark, messy_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "\nshelf_order: All shelfmarks" in capsys.readouterr().out

    options = [
        f"--data={messy_dir}",
        f"--output={tmp_path}",
        f"--save={tmp_path}/result",
    ]
    cli.main(["query", "dump_rejects", *options])
    result_df, rejects_df = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("result", "rejects")
    ]
    assert result_df.count() == rejects_df.count() > 0
