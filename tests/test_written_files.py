"""Test that query output files contain the same rows as the returned DataFrames."""

from __future__ import annotations

import gzip

import pytest

from quire import schemas
from quire.functions.records import subfield_matches
from quire.operators.selection import Selector
from quire.plans import ingest
from quire.queries import catalogue, dump, extracts, links
from quire.sources.lines import read_dump
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    field,
    make_record,
    write_parquet,
)


def rows_to_string_cells(rows, header: list[str]) -> list[list[str]]:
    return [
        ["" if row[name] is None else str(row[name]) for name in header] for row in rows
    ]


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (extracts.serials_short_extract, "serials"),
        (links.bound_with_report, "bound_with"),
    ],
)
def test_writes_reports_sorted_by_position(spark, data_root, tmp_path, query, name):
    result = query(spark, f"{data_root}/sf0.01", str(tmp_path))
    header, *rows = read_csv_rows(tmp_path / name)
    positions = [int(row[header.index("position")]) for row in rows]
    assert header == result.columns and len(rows) > 1 and positions == sorted(positions)
    assert_same_rows(rows, rows_to_string_cells(result.collect(), header))


@pytest.mark.parametrize(
    ("query", "pattern", "key", "tables"),
    [
        (catalogue.export_collection_titles, "titles/collection=*", "collection", 6),
        (dump.custom_dump_exports, "custom_exports/*", "export_name", 3),
    ],
)
def test_writes_one_table_per_collection_or_export(
    spark, messy_dir, tmp_path, query, pattern, key, tables
):
    result = query(spark, messy_dir, str(tmp_path)).collect()
    output_dirs = list(tmp_path.glob(pattern))
    assert result and len(output_dirs) == tables
    for output_dir in output_dirs:
        header, *rows = read_csv_rows(output_dir)
        expected = [
            row for row in result if row[key] == output_dir.name.rpartition("=")[2]
        ]
        assert_same_rows(rows, rows_to_string_cells(expected, header))


def test_exported_copy_text_matches_returned_rows(spark, data_root, tmp_path):
    result = catalogue.export_collection_copies(
        spark, f"{data_root}/sf0.001", str(tmp_path)
    )
    written_rows = [
        (file.parent.name.removeprefix("collection="), seq, line)
        for file in tmp_path.glob("copies/*/*.txt")
        for record_text in file.read_bytes().decode().split("\n\n")[:-1]
        for seq, line in enumerate(record_text.split("\n"), start=1)
    ]
    assert_same_rows(result.drop("idn"), written_rows)


def test_exported_dump_round_trips_without_rejects(spark, messy_dir, tmp_path):
    result = catalogue.export_held_records(spark, messy_dir, str(tmp_path))

    contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.glob("held*/*.gz")
    ]
    assert_same_rows(
        zip("".join(contents).split("\n")[:-1]),
        result.filter("reason IS NULL").select("line"),
    )
    assert ingest.filter_rejected_lines(
        read_dump(spark, f"{tmp_path}/held_records")
    ).isEmpty()
    quarantined_rows = spark.read.parquet(f"{tmp_path}/unwritable_records").collect()
    assert {row.reason for row in quarantined_rows if "\n" in row.line} == {"delimiter"}


def test_adhoc_query_applies_custom_selectors_and_filters(spark, tmp_path):
    records = [
        make_record(
            "1",
            field("011@", "a1650"),
            field("039D", "92", "93"),
            field("039D", "94", "xold"),
        ),
        make_record("2", field("011@", "a1750"), field("039D", "91")),
    ]
    write_parquet(tmp_path / "catalog_records.parquet", schemas.RECORDS, records)
    result = catalogue.adhoc_record_query(
        spark,
        str(tmp_path),
        select=[Selector("039D", {"9": "edition"})],
        where=subfield_matches("011@", "a", "^16").on_record(),
        drop=[subfield_matches("039D", "x", "old")],
    )
    assert_same_rows(
        result, [("1", "2", "rows"), ("1", "3", "rows"), ("1", "2|3", "merged")]
    )
