"""Tests for readers and writers: round trips, external files and overwrite behaviour."""

from __future__ import annotations

import gzip
import itertools
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quire import schemas
from quire.operators.ordering import with_position
from quire.plans import ingest
from quire.plans.blocklist import parse_blocklist
from quire.plans.copies import copies_from_lines
from quire.plans.exports import read_title_tables, write_title_tables
from quire.sources import csv_tables, lines, snapshots
from quire.sources.csv_tables import CsvFormat
from quire.sources.files import Location
from quire.sources.lists import read_lists
from quire.sources.scratch import delete_staged, scratch_path, stage, stage_result
from quire.sources.versions import UpsertTable, VersionedTable
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_dump_line,
    field,
    make_record,
    settings,
    table,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ["a", " ", '"', ",", "\\", "\n", "\r", "#", "\t", "\ufeff", "\x00"]
    texts = [
        "".join(t) for size in (1, 2, 3) for t in itertools.product(chars, repeat=size)
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, n int, last string")

    csv_tables.write_csv(df, str(tmp_path / "table"))

    assert_same_rows(CsvFormat(df.schema).read(spark, str(tmp_path / "table")), rows)
    assert [row[0] for row in read_csv_rows(tmp_path / "table")[1:]] == texts


def test_sort_order_is_preserved_across_part_files(spark, tmp_path, as_on_a_cluster):
    df = spark.range(200).selectExpr(
        "if(id < 150, 'iv', 'böm') AS collection", "hash(id) AS n"
    )
    ordered = with_position(df, ["n"], by=["collection"])
    snapshots.publish(
        ordered, str(tmp_path), date(2024, 4, 8), csv_tables.write_collection_tables
    )

    for version in ("24-04-08", "latest"):
        folder = tmp_path / version / "collection=iv"
        assert len(list(folder.glob("*.csv"))) > 1
        assert [int(position) for _, position in read_csv_rows(folder)[1:]] == list(
            range(1, 151)
        )


def test_title_tables_cover_all_collections_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    def write(*collections):
        rows = [{"collection": name, "idn": "01"} for name in collections]
        write_title_tables(table(spark, schemas.TITLE_ROWS, *rows), str(tmp_path))

    write("ii", "iv", "other")
    write("iii")

    tables = {
        path.name.split("=")[1]: read_csv_rows(path)
        for path in tmp_path.glob("collection=*")
    }
    assert len(tables) == 6
    assert [name for name, rows in tables.items() if rows[1:]] == ["iii"]
    assert {name for name, rows in tables.items() if "jahr" in rows[0]} == {
        "iv",
        "schreibmeister",
    }


def test_write_refuses_to_overwrite_folder_with_non_spark_files(spark, tmp_path):
    (tmp_path / "iv.csv").write_text("edited by hand")
    with pytest.raises(FileExistsError, match="iv.csv"):
        csv_tables.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "iv.csv").exists()


@pytest.mark.parametrize(
    "foreign",
    [
        "notes.csv",
        "collection=iv/notes.csv",
        "collection=iv/a=b",
        "_mine",
        "part-1-b.csv",
    ],
)
def test_detects_non_spark_file_among_many_part_files_at_any_depth(
    spark, tmp_path, foreign
):
    df = spark.sql("SELECT 'iv' AS collection, 1 AS n")
    csv_tables.write_collection_tables(df, str(tmp_path))
    (part_file,) = tmp_path.glob("*/*.csv")
    for number in range(1_200):
        (tmp_path / foreign).with_name(
            part_file.name.replace("00000", f"{number:05d}", 1)
        ).touch()
    (tmp_path / foreign).write_text("edited by hand")
    with pytest.raises(FileExistsError, match=foreign):
        csv_tables.write_collection_tables(df, str(tmp_path))


def test_each_file_is_read_with_its_own_header_of_any_length(spark, tmp_path):
    folder = tmp_path / "collection=iv"
    folder.mkdir()
    (folder / "a[1].csv").write_text("idn,akz\n01,L-1\n")
    (folder / "b.csv").write_text("akz,idn\nL-2,02\n")
    (folder / "c.csv").write_text(
        f'idn,"{"ü," * 40_000}",akz\n03,,L-3\n', encoding="utf-8"
    )
    df = CsvFormat(schemas.RESTORATION_LIST).read_folder(spark, str(tmp_path))
    assert_same_rows(df.select("idn", "akz"), [(f"0{n}", f"L-{n}") for n in (1, 2, 3)])


def test_title_rows_are_numbered_by_file_name_not_file_size(spark, tmp_path):
    folder = tmp_path / "collection=iv"
    folder.mkdir()
    (folder / "1.csv").write_text("idn,tit_a\n01,first\n")
    (folder / "2.csv").write_text("idn,tit_a\n01,second\n01,third\n")
    df = read_title_tables(spark, str(tmp_path)).select("row_no", "tit_a")
    assert_same_rows(df, [(1, "first"), (2, "second"), (3, "third")])


def test_arbitrary_collection_names_round_trip_as_partition_values(spark, tmp_path):
    rows = [(name, "x") for name in ("", "01", "a/b=c%20", "{*}", "böm")]
    df = spark.createDataFrame(rows, "collection string, idn string")
    csv_tables.write_collection_tables(df, str(tmp_path), [name for name, _ in rows])
    assert len(list(tmp_path.glob("collection=*"))) == len(rows)
    assert_same_rows(CsvFormat(df.schema).read_folder(spark, str(tmp_path)), rows)


def test_reads_spreadsheet_csv_exports(spark, tmp_path):
    header = '\ufeffIDN,"Rest.-\nAufwand gesamt\n(in Std.)",Mat. no.,height_cm,AKZ\r\n'
    (tmp_path / "böm.csv").write_bytes(f'{header}0012X,"1,5",7,tall,L-1\r\n'.encode())
    (tmp_path / "iv.csv.gz").write_bytes(gzip.compress(b"AKZ,IDN\nL-2,0034\n"))

    sheets = read_lists(spark, str(tmp_path))

    assert_same_rows(
        sheets.select(
            "collection", "idn", "akz", "restoration_hours", "height_cm", "`Mat. no.`"
        ),
        [
            ("böm", "0012X", "L-1", "1,5", "tall", "7"),
            ("iv", "0034", "L-2", None, None, None),
        ],
    )


def test_columns_with_blank_or_duplicate_headers_are_preserved(spark, tmp_path):
    (tmp_path / "ii.csv").write_bytes(b'Titel,,IDN,idn\r\n"two\r\nlines",b,01,d\r\n')
    df = read_lists(spark, str(tmp_path)).select("titel", "_c1", "idn", "_c3")
    assert_same_rows(df, [("two\r\nlines", "b", "01", "d")])


def test_read_dump_preserves_bytes_and_line_numbers(spark, tmp_path):
    # Synthetic lines; one is deliberately invalid UTF-8.
    first = [b"a\r", b"", b"\xff\x1e"]
    second = [b"x" * 5_000, b"last"]
    (tmp_path / "1.dat.gz").write_bytes(gzip.compress(b"\n".join(first) + b"\n"))
    (tmp_path / "2.dat.gz").write_bytes(gzip.compress(b"\n".join(second)))
    actual = [
        (n, bytes(line)) for n, line in lines.read_dump(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == list(enumerate(first + second, start=1))


def test_filtered_out_dump_lines_are_counted_but_not_staged(spark, tmp_path):
    not_held = make_record("01")
    held = make_record("02", field("017A", "ayy"))
    dump = [
        make_dump_line(not_held["fields"]),
        b"cut",
        *[make_dump_line(r["fields"]) for r in (not_held, held)],
    ]
    (tmp_path / "dump.gz").write_bytes(gzip.compress(b"\n".join(dump)))

    filtered_df = lines.read_dump(
        spark, str(tmp_path), needed=ingest.is_held_or_malformed()
    )

    assert_same_rows(filtered_df, [(2, dump[1]), (4, dump[3])])
    staged_text = str(
        [spark.read.parquet(file).collect() for file in filtered_df.inputFiles()]
    )
    assert repr(dump[3]) in staged_text and repr(dump[0]) not in staged_text


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    path = tmp_path / "blocklist.txt"
    path.write_text("# ids\n" + "".join(f" {n:09d}\t# why\r\n" for n in range(2, 500)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        blocklist = parse_blocklist(lines.read_blocklist_lines(spark, str(path)))
    assert_same_rows(blocklist, [(f"{n:09d}", n, 1) for n in range(2, 500)])


COPY_TEXT = """003@ $0 00000001X
101@ $a 1
209A/01 $f DBSM/M $a IV 9, 2 $x 00
209A/01 $a Old 7 $x 01
237A/01 $a first $a second
237A/01 $a third
101@ $a 2
209A/01 $a IV 11 $x 00
247C/01 $9 999999999

003@ $0000000028
209A/02 $aIV 13$x00
247C/02 $Tx"""


def test_reads_copy_text_without_trailing_blank_line(spark, tmp_path):
    (tmp_path / "collection=iv").mkdir()
    (tmp_path / "collection=iv" / "copies.dat").write_text(COPY_TEXT)

    copies = copies_from_lines(lines.read_copy_lines(spark, str(tmp_path)))
    records = lines.read_plain_records(spark, str(tmp_path))

    assert_same_rows(
        copies.select(
            *schemas.COPY_KEY, "signatur_a", "standort", "bibliothek", "f4801_a"
        ),
        [
            ("00000001X", "1", "01", "IV 9, 2", "DBSM/M", None, "third; first; second"),
            ("00000001X", "2", "01", "IV 11", "", "999999999", None),
            ("000000028", None, "02", "IV 13", "", "", None),
        ],
    )
    assert_same_rows(
        records.select("idn", F.size("fields")), [("00000001X", 9), ("000000028", 3)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_plain_records_are_split_by_id_with_or_without_blank_lines(
    spark, tmp_path, line_end
):
    text = "003@ $0 1|021A $a A|003@ $0 2|stray||021A $a B||002@ $0 Aal|003@ $0 3|021A $a C"
    (tmp_path / "records.txt").write_bytes(text.replace("|", line_end).encode())
    records = lines.read_plain_records(spark, str(tmp_path))
    values = records.selectExpr(
        "idn", "array_join(flatten(fields.subfields).value, ' ')"
    )
    assert_same_rows(values, [("1", "1 A"), ("2", "2 B"), ("3", "Aal 3 C")])


def test_rejects_copy_text_without_collection_partition(spark, tmp_path):
    (tmp_path / "iv-exemplare.dat").write_text(COPY_TEXT)
    with pytest.raises(ValueError, match="no collection"):
        lines.read_copy_lines(spark, str(tmp_path))


def test_republishing_older_snapshot_does_not_update_latest(spark, tmp_path):
    for day, row_count in (
        (date(2024, 4, 8), 1),
        (date(2024, 5, 6), 2),
        (date(2024, 4, 8), 3),
    ):
        snapshots.publish(
            spark.range(row_count), str(tmp_path), day, csv_tables.write_csv
        )
    row_counts = {
        folder.name: len(read_csv_rows(folder)) - 1 for folder in tmp_path.iterdir()
    }
    assert row_counts == {"24-04-08": 3, "24-05-06": 2, "latest": 2}


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    versions = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        versions.write(versions.read(default=spark.range(1)).selectExpr("id + 1 AS id"))

    with pytest.raises(PySparkException, match="stopped"):
        versions.write(
            spark.range(1).selectExpr("if(id = 0, raise_error('stopped'), id) AS id")
        )
    assert_same_rows(versions.read(), [(4,)])

    versions.write(spark.range(9, 10))
    assert_same_rows(versions.read(), [(9,)])
    assert len(list(tmp_path.iterdir())) == versions.slots


def test_upsert_defers_compaction_until_deltas_accumulate(spark, tmp_path):
    def make_counts_df(row_count: int):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "md5(hex(id)) AS key", "1L AS n"
        )

    def list_base_files() -> set:
        return set(tmp_path.glob("base/*/*.parquet"))

    totals = UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    totals.apply(make_counts_df(3_000), 0)
    initial_base_files = list_base_files()
    for version in (1, 2):
        totals.apply(make_counts_df(version), version)
    assert list_base_files() == initial_base_files
    assert_same_rows(totals.read().groupBy("n").count(), [(1, 2_998), (2, 1), (3, 1)])

    totals.apply(make_counts_df(3_000), 3)
    assert list_base_files() != initial_base_files
    totals.apply(make_counts_df(1), 4)
    assert_same_rows(totals.read().groupBy("n").count(), [(2, 2_998), (3, 1), (5, 1)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch_path(spark, "probe")
    assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert path != scratch_path(spark, "probe")


def test_delete_staged_only_accepts_staged_dataframes(spark):
    staged_df = stage(spark.range(1))
    file = Location(spark, staged_df.inputFiles()[0])
    with pytest.raises(KeyError):
        delete_staged(spark.read.parquet(file.path))
    assert file.exists()
    delete_staged(staged_df)
    assert not file.exists()


def test_stage_result_cleans_up_intermediate_files(spark):
    input_df, temp_files = stage(spark.range(3)), []

    def double_ids(df):
        intermediate_df = stage(df.selectExpr("2 * id AS id"))
        temp_files.extend(intermediate_df.inputFiles())
        delete_staged(stage(df))
        return intermediate_df

    def quadruple_ids(df):
        intermediate_df = stage_result(double_ids, df)
        temp_files.extend(intermediate_df.inputFiles())
        return double_ids(intermediate_df)

    assert_same_rows(stage_result(quadruple_ids, input_df), [(0,), (4,), (8,)])
    with pytest.raises(AttributeError):
        stage_result(lambda: double_ids(input_df).missing)
    assert temp_files and not any(Location(spark, file).exists() for file in temp_files)
    assert input_df.count() == 3
