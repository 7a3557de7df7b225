"""Shared test helpers."""

from __future__ import annotations

import csv
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quire.operators.ordering import MIN_RANGES_SETTING
from quire.schemas import TABLES

# Make small inputs run like large ones: many ranges and no automatic broadcast joins.
CLUSTER_LIKE_SETTINGS = {
    MIN_RANGES_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def table(spark: SparkSession, schema: StructType, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from dict rows, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(
    path: str | Path, schema: StructType, rows: Iterable[Mapping]
) -> None:
    """Write dict rows to a single Parquet file, filling omitted columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def field(header: str, *subfields: str) -> dict:
    """Build a nested field from its header and subfields: ``field("209A/01", "aIV 9", "x00")``."""
    tag, _, occurrence = header.partition("/")
    parsed_subfields = [{"code": text[0], "value": text[1:]} for text in subfields]
    return {"tag": tag, "occurrence": occurrence or None, "subfields": parsed_subfields}


def make_record(idn: str, *fields: dict) -> dict:
    """Build a nested record with its ID field first."""
    return {"idn": idn, "fields": [field("003@", f"0{idn}"), *fields]}


def make_book_record(idn: str, shelfmark: str, place: str = "DBSM/M") -> dict:
    """Build a record for a title with one copy."""
    title_fields = [
        field("002@", "0Aal"),
        field("021A", f"aBook {idn}"),
        field("101@", "a1"),
    ]
    copy_fields = [
        field("209A/01", f"f{place}", f"a{shelfmark}"),
        field("209C/01", f"aL-{idn}"),
    ]
    return make_record(idn, *title_fields, *copy_fields)


def make_dump_line(fields: Iterable[dict]) -> bytes:
    """Serialize nested fields to a dump line."""
    line = ""
    for item in fields:
        header = "/".join(filter(None, [item["tag"], item["occurrence"]]))
        body = "".join(f"\x1f{sub['code']}{sub['value']}" for sub in item["subfields"])
        line += f"{header} {body}\x1e"
    return line.encode()


def read_csv_rows(path: Path) -> list[list[str]]:
    """Read the header and rows from a CSV file or from sorted part files, without Spark."""
    parts = []
    for file in [path] if path.is_file() else sorted(path.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            parts.append(list(csv.reader(stream)))
    return [parts[0][0], *[row for part in parts for row in part[1:]]]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert rows, "an empty result would prove nothing"
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the original values on exit."""
    original = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
