"""Tests for the extract archive: per-date overwrites, atomic dated/latest commits, time travel."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quire import cli, schemas
from quire.plans.archive import ExtractArchive, get_latest_extract
from quire.sources.files import Location
from quire.sources.manifests import ConcurrentCommitError, ManifestLog
from tests.support import assert_same_rows, executed_plan, table

JANUARY = date(2023, 1, 9)
FEBRUARY = date(2023, 2, 6)
STORED_ROWS = [
    ("ii", JANUARY, "1"),
    ("iv", JANUARY, "2"),
    ("ii", FEBRUARY, "3"),
    ("iv", FEBRUARY, "4"),
]


def extract_rows(spark, rows: list[tuple]):
    columns = ("collection", "snapshot_date", "idn")
    return table(
        spark, schemas.EXTRACT_ROWS, *[dict(zip(columns, row)) for row in rows]
    )


def assert_archive_contents(
    archive: ExtractArchive, dated: list, latest: list, version=None
) -> None:
    for stored_df, expected in (
        (archive.dated(version), dated),
        (archive.latest(version), latest),
    ):
        assert_same_rows(
            stored_df.select("collection", "snapshot_date", "idn"), expected
        )


@pytest.fixture
def archive(spark, tmp_path) -> ExtractArchive:
    populated = ExtractArchive(spark, str(tmp_path / "my archive"))
    populated.add(extract_rows(spark, STORED_ROWS))
    return populated


def test_replace_date_with_fewer_or_no_rows(spark, tmp_path):
    days = [date(2023, month, 1) for month in (1, 2, 3)]
    rows = [
        {"collection": c, "idn": "1", "snapshot_date": d}
        for d in days
        for c in ("ii", "iv")
    ]
    archive = ExtractArchive(spark, str(tmp_path))
    archive.add(table(spark, schemas.EXTRACT_ROWS, *rows))

    archive.replace_date(
        table(spark, schemas.EXTRACT, {"collection": "iv", "idn": "2"}), days[1]
    )
    archive.replace_date(table(spark, schemas.EXTRACT), days[2])

    assert_same_rows(
        archive.inventory().select(
            "collection", "snapshot_date", "row_count", "latest_rows"
        ),
        [("ii", days[0], 1, 1), ("iv", days[0], 1, None), ("iv", days[1], 1, 1)],
    )


def test_overwriting_date_removes_collections_missing_from_input(spark, tmp_path):
    days = [date(2023, month, 1) for month in (1, 2)]
    rows = [
        {"collection": c, "idn": "1", "snapshot_date": d}
        for d in days
        for c in ("ii", "iv")
    ]
    archive = ExtractArchive(spark, str(tmp_path))
    for batch in (rows, rows[1:2]):
        archive.add(table(spark, schemas.EXTRACT_ROWS, *batch))
    stored_df = archive.dated().select("collection", "snapshot_date")
    assert_same_rows(stored_df, [("iv", days[0]), ("ii", days[1]), ("iv", days[1])])


def test_get_latest_extract_handles_many_collections(spark):
    df = spark.range(300).selectExpr(
        "string(id DIV 3) AS collection",
        "date_from_unix_date(int(id)) AS snapshot_date",
        "id",
    )
    assert_same_rows(get_latest_extract(df).select("id"), zip(range(2, 300, 3)))


def test_write_can_read_from_same_archive(archive):
    snapshot_df = archive.dated()
    archive.add(archive.dated().filter("idn != '3'"))
    assert_archive_contents(
        archive, [*STORED_ROWS[:2], STORED_ROWS[3]], [STORED_ROWS[0], STORED_ROWS[3]]
    )
    assert snapshot_df.count() == 4

    archive.rewrite(lambda df: df.filter("idn = '2'"))
    assert_archive_contents(archive, [STORED_ROWS[1]], [STORED_ROWS[1]])


def test_failed_write_leaves_archive_unchanged(spark, archive):
    failing_df = archive.dated().withColumn(
        "wert", F.expr("if(idn = '4', raise_error('stop'), '')")
    )
    with pytest.raises(PySparkException, match="stop"):
        archive.replace_date(failing_df, FEBRUARY)
    assert_archive_contents(archive, STORED_ROWS, STORED_ROWS[2:])


@pytest.mark.parametrize(
    ("owner", "step"),
    [(ExtractArchive, "_read"), (Location, "create"), (Location, "move_to")],
)
def test_interruption_before_commit_leaves_archive_unchanged(
    spark, archive, monkeypatch, owner, step
):
    def interrupt(*_):
        raise InterruptedError

    rows = [("iv", FEBRUARY, "9")]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt)
        archive.add(extract_rows(spark, rows))
    assert_archive_contents(archive, STORED_ROWS, STORED_ROWS[2:])
    assert archive.unused_folders()

    assert archive.add(extract_rows(spark, rows)) == 2
    assert_archive_contents(archive, [*STORED_ROWS[:2], *rows], [STORED_ROWS[0], *rows])


def test_rewrite_fails_after_concurrent_commit(spark, archive):
    def transform_with_concurrent_commit(df):
        archive.replace_date(extract_rows(spark, []), FEBRUARY)
        return df.limit(1)

    with pytest.raises(ConcurrentCommitError):
        archive.rewrite(transform_with_concurrent_commit)
    assert_archive_contents(archive, STORED_ROWS[:2], STORED_ROWS[:2])


def test_reads_and_restores_earlier_version(archive):
    v1_folders = sorted(map(str, Path(archive.root).glob("*/write=*")))
    assert archive.rewrite(lambda df: df.limit(0)) == 2
    assert_archive_contents(archive, [], [])
    assert_archive_contents(archive, STORED_ROWS, STORED_ROWS[2:], version=1)
    assert set(archive.unused_folders()) - set(archive.unused_folders(2)) == set(
        v1_folders
    )

    assert archive.restore(1) == 3
    assert_archive_contents(archive, STORED_ROWS, STORED_ROWS[2:])
    with pytest.raises(LookupError, match="no version 4"):
        archive.dated(4)


def test_backfill_does_not_rewrite_latest_extracts(spark, archive):
    latest_files = set(archive.latest().inputFiles())
    archive.add(extract_rows(spark, [("ii", JANUARY, "5")]))
    assert set(archive.latest().inputFiles()) == latest_files
    january_df = archive.dated().filter(F.col("snapshot_date") == JANUARY)
    assert "PartitionFilters: [isnotnull(snapshot_date" in executed_plan(january_df)


def test_supports_arbitrary_collection_names(spark, tmp_path):
    rows = [(name, JANUARY, "1") for name in ("01", "a/b=c%20", "{*}", "böm", None)]
    archive = ExtractArchive(spark, str(tmp_path))
    assert_archive_contents(archive, [], [])
    archive.add(extract_rows(spark, rows))
    assert_archive_contents(archive, rows, rows)


def test_cli_archives_delivered_files_and_rolls_back(archive, tmp_path, capsys):
    files = {
        "22-12-05/22-12-05-böm.csv": "akz,idn\nL-7,07\n",
        "23-02-06/23-02-06-iv.csv": "idn,jahr\n08,1700\n",
        "iv.csv": "idn\nnot dated\n",
    }
    for name, text in files.items():
        (tmp_path / "abzug" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "abzug" / name).write_text(text)

    cli.main(["archive", archive.root, f"--add-delivered={tmp_path}"])
    cli.main(["archive", archive.root, "--restore=1"])

    added = [("böm", date(2022, 12, 5), "07"), ("iv", FEBRUARY, "08")]
    assert_archive_contents(
        archive, [*STORED_ROWS[:2], *added], [STORED_ROWS[0], *added], version=2
    )
    assert_archive_contents(archive, STORED_ROWS, STORED_ROWS[2:])
    assert "version 3" in capsys.readouterr().out


def list_stored_files(
    archive: ExtractArchive, dataset: str, day: date, collection: str
) -> list[Path]:
    pattern = f"{dataset}/*/snapshot_date={day}/collection={collection}/part-*"
    return sorted(Path(archive.root).glob(pattern))


def inject_before_next_commit(monkeypatch, action) -> None:
    def patched_commit(*args):
        monkeypatch.undo()
        action()
        return ManifestLog.commit(*args)

    monkeypatch.setattr(ManifestLog, "commit", patched_commit)


@pytest.mark.parametrize("slower", [0, 1])
def test_concurrent_writes_to_different_dates_succeed(
    spark, archive, monkeypatch, slower
):
    added = [("iv", date(2023, 3, 6), "5"), ("iv", date(2023, 4, 3), "6")]
    slow_df, fast_df = (
        extract_rows(spark, [added[index]]) for index in (slower, 1 - slower)
    )
    inject_before_next_commit(monkeypatch, lambda: archive.add(fast_df))

    assert archive.add(slow_df) == 3
    assert_archive_contents(archive, [*STORED_ROWS, *added], [STORED_ROWS[2], added[1]])
    assert len(list(Path(archive.root).glob("dated/write=*"))) == 3


def test_concurrent_writes_to_same_date_reject_later_commit(
    spark, archive, monkeypatch
):
    concurrent_rows = [("ii", FEBRUARY, "5")]
    inject_before_next_commit(
        monkeypatch, lambda: archive.add(extract_rows(spark, concurrent_rows))
    )
    with pytest.raises(ConcurrentCommitError):
        archive.add(extract_rows(spark, [("iv", FEBRUARY, "6")]))
    assert_archive_contents(
        archive,
        [*STORED_ROWS[:2], *concurrent_rows],
        [STORED_ROWS[1], *concurrent_rows],
    )


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    manifests = ManifestLog(Location(spark, str(tmp_path)))
    num_writers = 8
    barrier = Barrier(num_writers, timeout=60)
    original_create = Location.create
    monkeypatch.setattr(
        Location, "create", lambda *args: (original_create(*args), barrier.wait())
    )
    with ThreadPoolExecutor(num_writers) as pool:
        for version in range(10):
            futures = [
                pool.submit(manifests.commit, {"by": n}, version)
                for n in range(num_writers)
            ]
            conflicted = [
                isinstance(future.exception(), ConcurrentCommitError)
                for future in futures
            ]
            assert conflicted.count(False) == 1
            assert manifests.read() == {"by": conflicted.index(False)}


def test_vacuumed_archive_accepts_writes_but_cannot_roll_back(spark, archive):
    for idn in "56":
        archive.add(extract_rows(spark, [("ii", JANUARY, idn), ("iv", FEBRUARY, idn)]))
    for folder in archive.unused_folders():
        shutil.rmtree(folder)
    Path(archive.root, "manifests/00000001.json").unlink()

    assert archive.version() == 3
    with pytest.raises(FileNotFoundError, match="dated/write="):
        archive.restore(2)
    with pytest.raises(ConcurrentCommitError):
        ManifestLog(Location(spark, archive.root) / "manifests").commit({}, based_on=0)
    assert archive.replace_date(extract_rows(spark, []), JANUARY) == 4
    assert_archive_contents(archive, [("iv", FEBRUARY, "6")], [("iv", FEBRUARY, "6")])


def test_changes_counts_duplicates_and_reads_only_changed_dates(spark, archive):
    archive.add(extract_rows(spark, [*[STORED_ROWS[2]] * 3, ("iv", FEBRUARY, "5")]))
    changes_df = archive.changes(1)
    assert_same_rows(
        changes_df.select("idn", "change"), [("3", 2), ("4", -1), ("5", 1)]
    )
    assert all(str(FEBRUARY) in file for file in changes_df.inputFiles())
    assert_same_rows(
        archive.changes(0, 1).select("idn", "change"), zip("1234", [1] * 4)
    )
    assert archive.changes(2, 2).isEmpty()


def test_audit_detects_modified_values_and_missing_files(archive):
    assert_same_rows(archive.audit().select("status"), [("intact",)] * 6)
    # Corrupt the archive on purpose: swap one file, truncate another and delete a partition.
    (swapped_file,), (other_file,) = (
        list_stored_files(archive, "dated", JANUARY, c) for c in ("ii", "iv")
    )
    swapped_file.unlink()
    shutil.copy(other_file, swapped_file.with_name("part-other.parquet"))
    (truncated_file,) = list_stored_files(archive, "latest", FEBRUARY, "ii")
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])
    shutil.rmtree(list_stored_files(archive, "dated", FEBRUARY, "iv")[0].parent)

    assert_same_rows(
        archive.audit(),
        [
            ("dated", "ii", JANUARY, 1, 1, "damaged"),
            ("dated", "iv", JANUARY, 1, 1, "intact"),
            ("dated", "ii", FEBRUARY, 1, 1, "intact"),
            ("dated", "iv", FEBRUARY, 1, 0, "lost"),
            ("latest", "ii", FEBRUARY, 1, 0, "lost"),
            ("latest", "iv", FEBRUARY, 1, 1, "intact"),
        ],
    )
    with pytest.raises(SystemExit, match="3 stored extracts"):
        cli.main(["archive", archive.root, "--audit"])


@pytest.fixture
def scattered(spark, archive) -> ExtractArchive:
    rows = [("iv", FEBRUARY, str(number)) for number in range(40)]
    archive.add(extract_rows(spark, [STORED_ROWS[2], *rows]).repartition(8))
    return archive


def test_compaction_merges_small_files_and_preserves_rows(scattered):
    january_files = {
        file for file in scattered.dated().inputFiles() if str(JANUARY) in file
    }
    assert scattered.compact() == 3
    files = set(scattered.dated().inputFiles())
    assert len(files) == 4 and january_files < files
    assert len(scattered.latest().inputFiles()) == 2
    assert scattered.changes(2).isEmpty()
    assert scattered.compact() == 3


def test_compaction_rejects_corrupted_extract(scattered):
    deleted_file = max(
        f for f in scattered.dated().inputFiles() if f"{FEBRUARY}/collection=iv" in f
    )
    next(
        Path(scattered.root).glob(f"dated/*/*/collection=iv/{Path(deleted_file).name}")
    ).unlink()
    with pytest.raises(OSError, match="collection=iv is damaged"):
        scattered.compact()
    assert scattered.version() == 2
