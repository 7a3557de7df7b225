"""Test that reading files in parallel splits matches a sequential read."""

from __future__ import annotations

import bz2
import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from quire import cli, schemas
from quire.plans.copies import with_line_context
from quire.sources import lines
from quire.sources.csv_records import parse_all_cells, read_records
from quire.sources.csv_tables import CsvFiles, CsvFormat
from quire.sources.files import Location
from tests.support import assert_same_rows, executed_plan, settings


def split_size_settings(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }


def count_splits_read(spark, df) -> int:
    """Count the input splits that produced the staged rows backing ``df``."""
    return (
        spark.read.schema("_offset long").parquet(*df.inputFiles()).distinct().count()
    )


def test_csv_records_match_sequential_parser(spark, tmp_path):
    rng = random.Random(0)
    # Cover stray quotes, mixed line endings, and a header and a cell that span several splits.
    random_text = "".join(
        rng.choices(["a", "ü", " ", ",", ",", '"', '"', "\n", "\r\n", "\r"], k=6_000)
    )
    long_cell = '"' + "no, quote\n" * 150 + '"'
    text = f'{long_cell},b\n{random_text},x"\n\n1,{long_cell},2\n5" disk,last'
    (tmp_path / "a+b ö.csv").write_bytes(text.encode())

    with settings(spark, split_size_settings(600)):
        records_df, row_counts_df = read_records(
            Location(spark, str(tmp_path)), ["*.csv"]
        )

    expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    parsed_df = records_df.withColumn("record", parse_all_cells(records_df["record"]))
    assert sorted(parsed_df.collect()) == [
        ("a+b ö.csv", *record) for record in enumerate(expected)
    ]
    assert row_counts_df.collect() == [("a+b ö.csv", records_df.count() - 1)]
    assert count_splits_read(spark, records_df) > 12


def test_stray_quotes_and_ragged_rows_do_not_shift_columns(spark, tmp_path):
    text = (
        'akz,idn,signatur\r\n5" disk,01,a""b\r\nL-2\r\n"",03,"IV\r\n3",more\r\n,,\r\n'
    )
    (tmp_path / "iv.csv").write_bytes(text.encode())
    assert_same_rows(
        CsvFormat(schemas.RESTORATION_LIST).read_folder(spark, str(tmp_path)),
        [
            ('5" disk', "01", 'a""b'),
            ("L-2", None, None),
            (None, "03", "IV\r\n3"),
            [None] * 3,
        ],
    )


def test_rejects_csv_truncated_inside_quoted_cell(spark, tmp_path):
    (tmp_path / "iv.csv").write_text('idn,akz\n01,"L-\n02,L-2\n')
    with pytest.raises(PySparkException, match="iv.csv ends inside a quoted cell"):
        CsvFiles.in_folder(spark, str(tmp_path))


def test_reads_mixed_headers_without_opening_files_on_driver(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    expected = []
    resolved_paths = []
    for file_index in range(24):
        header = rng.sample(schemas.RESTORATION_LIST.names, rng.randint(1, 3))
        content = f"{','.join(header)}\n{','.join(f'{name} {file_index}' for name in header)}".encode()
        is_compressed = file_index % 2
        file = tmp_path / f"{file_index}.csv{'.bz2' * is_compressed}"
        file.write_bytes(bz2.compress(content) if is_compressed else content)
        cells = {name: f"{name} {file_index}" for name in header}
        expected.append([*map(cells.get, schemas.RESTORATION_LIST.names)])
    original_resolve = Location._resolve
    monkeypatch.setattr(
        Location,
        "_resolve",
        lambda loc: resolved_paths.append(loc.path) or original_resolve(loc),
    )

    df = CsvFormat(schemas.RESTORATION_LIST).read_folder(spark, str(tmp_path))

    assert_same_rows(df, expected)
    assert not [path for path in resolved_paths if ".csv" in path]


@pytest.mark.parametrize("content", [None, "", "\n"])
def test_folder_without_records_returns_empty_dataframe(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "iv.csv").write_text(content)
    df = CsvFormat(schemas.TITLE_ROWS, row_number="row_no").read_folder(
        spark, str(tmp_path)
    )
    assert df.columns == schemas.TITLE_ROWS.names and df.collect() == []


def test_copy_line_context_propagates_across_splits_and_files_without_shuffle(
    spark, tmp_path
):
    rng, expected, line_no = random.Random(1), [], 0
    for collection in ("ii", "iv"):
        (tmp_path / f"collection={collection}").mkdir()
        record_start = idn = institution = None
        for file_name, header_probability in (
            ("1.dat", 0.2),
            ("2.dat", 0),
            ("3.dat", 0.02),
        ):
            file_lines = []
            for line_index in range(100):
                line_no, value = line_no + 1, rng.choice([f"v{line_no}"] * 5 + [""])
                is_header = line_index > 5 and rng.random() < header_probability
                prefix = rng.choice(["003@ $0", "101@ $a"]) if is_header else "209A $a"
                file_lines.append(f"{prefix} {value}")
                if file_lines[-1].startswith("003@"):
                    record_start = line_no
                    idn = value
                    institution = None
                elif is_header:
                    institution = value or None
                if idn:
                    expected.append(
                        (
                            line_no,
                            collection,
                            file_lines[-1],
                            record_start,
                            idn,
                            institution,
                        )
                    )
            (tmp_path / f"collection={collection}" / file_name).write_text(
                "\n".join(file_lines)
            )

    with settings(spark, split_size_settings(500)):
        context_df = with_line_context(lines.read_copy_lines(spark, str(tmp_path)))

    assert len(expected) > 300
    assert_same_rows(context_df, expected)
    plan = executed_plan(context_df)
    assert (
        "Sort" not in plan
        and plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    )


def test_bzip2_dump_is_read_in_splits_and_repacked_in_order(spark, tmp_path):
    rng = random.Random(2)
    # Synthetic lines of random bytes in two bzip2 streams, as if concatenated with cat.
    dump_lines = [
        rng.randbytes(rng.randrange(400)).replace(b"\n", b"\r") for _ in range(4_000)
    ]
    streams = [
        bz2.compress(b"\n".join(part) + b"\n", 1)
        for part in (dump_lines[:2_500], dump_lines[2_500:])
    ]
    (tmp_path / "dump.dat.bz2").write_bytes(b"".join(streams))

    with settings(spark, split_size_settings(130_000)):
        dump_df = lines.read_dump(spark, str(tmp_path / "dump.dat.bz2"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cli.main(
            ["repack", f"--dump={tmp_path}/dump.dat.bz2", f"--output={tmp_path}/parts"]
        )

    assert sorted(dump_df.collect()) == list(enumerate(dump_lines, start=1))
    assert count_splits_read(spark, dump_df) > 4
    parts = [file.read_bytes() for file in sorted(tmp_path.glob("parts/*.bz2"))]
    assert (
        len(parts) > 1
        and bz2.decompress(b"".join(parts)).split(b"\n")[:-1] == dump_lines
    )
