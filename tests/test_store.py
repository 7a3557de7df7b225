"""Tests for the catalogue store: idempotent merges and bucketing that avoids shuffling it."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from quire import schemas
from quire.plans import store
from quire.plans.store import look_up_records, merge_dump
from tests.support import (
    assert_same_rows,
    make_book_record,
    make_dump_line,
    executed_plan,
    settings,
    table,
)


def make_dump_df(spark, ids: range):
    lines = [
        {
            "line_no": n,
            "line": make_dump_line(make_book_record(f"{n:03d}", "IV 1")["fields"]),
        }
        for n in ids
    ]
    return table(spark, schemas.DUMP_LINES, *lines)


def shuffles_the_store(plan: str) -> bool:
    """Return whether any ancestor of the bucketed scan is an Exchange node."""
    lines = plan.splitlines()
    (scan_index,) = [
        index for index, line in enumerate(lines) if "Bucketed: true" in line
    ]
    depths = [re.search(r"[*\w]", line).start() for line in lines[: scan_index + 1]]
    ancestors = [
        lines[i] for i in range(scan_index) if depths[i] < min(depths[i + 1 :])
    ]
    assert any("Join" in line for line in ancestors)
    return any("Exchange" in line for line in ancestors)


def test_merge_dump_is_idempotent(spark, tmp_path):
    initial_df = table(
        spark,
        schemas.RECORDS,
        make_book_record("01", "IV 1"),
        make_book_record("02", "IV 2"),
    )
    updates = [
        make_book_record("02", "IV 20"),
        make_book_record("03", "IV 3"),
        make_book_record("02", "IV 21"),
    ]
    rows = [
        {"line_no": n, "line": make_dump_line(record["fields"])}
        for n, record in enumerate(updates)
    ]
    dump_df = table(spark, schemas.DUMP_LINES, *rows, {"line_no": 9, "line": b""})

    for _ in range(2):
        merged_rows = (
            merge_dump(dump_df, str(tmp_path), initial_df).orderBy("idn").collect()
        )
        assert [row.asDict(recursive=True) for row in merged_rows] == [
            {**make_book_record("01", "IV 1"), "outcome": "kept", "line_no": None},
            {**make_book_record("02", "IV 21"), "outcome": "replaced", "line_no": 2},
            {**make_book_record("03", "IV 3"), "outcome": "inserted", "line_no": 1},
        ]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


def test_merge_reads_each_line_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    lines = [
        {
            "line_no": 1,
            "line": make_dump_line(make_book_record("01", "IV 1")["fields"]),
        },
        {"line_no": 2, "line": b""},
    ]
    count_reads_udf = F.udf(lambda line: read_count.add(1) or line, "binary")
    dump_df = table(spark, schemas.DUMP_LINES, *lines).withColumn(
        "line", count_reads_udf("line")
    )
    assert (
        merge_dump(dump_df, str(tmp_path), table(spark, schemas.RECORDS)).count() == 1
    )
    assert read_count.value == 2


def test_incremental_merges_and_lookups_do_not_shuffle_store(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    store_dir = str(tmp_path / "it's mine")
    empty_df = table(spark, schemas.RECORDS)
    plans = []
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        merge_dump(make_dump_df(spark, range(40)), store_dir, empty_df)

    def capture_plan_and_write(df, path, original_write=store.write_bucketed, **kwargs):
        plans.append(executed_plan(df))
        original_write(df, path, **kwargs)

    monkeypatch.setattr(store, "write_bucketed", capture_plan_and_write)
    merged_df = merge_dump(make_dump_df(spark, range(30, 50)), store_dir, empty_df)
    lookup_result_df = look_up_records(
        spark.sql("SELECT explode(array('007', '049', '050')) AS idn"), store_dir
    )

    assert_same_rows(
        merged_df.select("idn", "line_no"), [(f"{n:03d}", n) for n in range(50)]
    )
    assert_same_rows(
        lookup_result_df.select("idn", "line_no"),
        [("007", 7), ("049", 49), ("050", None)],
    )
    assert not any(map(shuffles_the_store, [*plans, executed_plan(lookup_result_df)]))
    assert len(merged_df.inputFiles()) == 3
    assert spark.sql("SHOW TABLES LIKE 'quire_*'").collect() == []


def test_bucket_count_increases_when_size_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    empty_df = table(spark, schemas.RECORDS)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            merge_dump(make_dump_df(spark, range(0)), str(tmp_path), empty_df).collect()
            == []
        )
        assert (
            len(
                merge_dump(
                    make_dump_df(spark, range(60)), str(tmp_path), empty_df
                ).inputFiles()
            )
            == 2
        )

    store_bytes = sum(
        file.stat().st_size for file in Path(tmp_path, "records").rglob("*.parquet")
    )
    monkeypatch.setattr(store, "MAX_BUCKET_BYTES", store_bytes // 3)
    merged_df = merge_dump(make_dump_df(spark, range(50, 70)), str(tmp_path), empty_df)

    assert len(merged_df.inputFiles()) == 4
    assert_same_rows(
        merged_df.groupBy("idn").count(), [(f"{n:03d}", 1) for n in range(70)]
    )
