"""Test twenty reports on a small synthetic catalogue with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from quire import schemas
from quire.queries.index import all_queries
from tests.support import (
    assert_same_rows,
    make_dump_line,
    field,
    make_record,
    write_parquet,
)

BOUND, LISTED = "IV 10 (angeb. 1)", "00000002X"


def rows(columns: str, *row_values: tuple, **defaults: object) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in row_values]


def make_second_record(title: str) -> dict:
    links = field("039D", "95", "96")
    return make_record(
        "2", field("021A", f"a{title}"), links, field("209A/01", "aIV 9")
    )


FIRST_RECORD = make_record(
    "1",
    *(
        field("002@", "0Aal"),
        field("021A", "aOne"),
        field("039I", "95"),
        field("101@", "a1"),
    ),
    *(field("209A/01", "aIV 10", "x00"), field("209A/01", "aOld 7", "x01")),
)
ONLINE_RECORD = make_record(
    "5", field("002@", "0Oal"), field("021A", "aFive"), field("039D", "92")
)
DUMP = [
    make_dump_line(record["fields"])
    for record in (FIRST_RECORD, make_second_record("Zwei"), make_record("7"))
]
COPY_TEXT = "003@ $0 1|209A/01 $a IV 10|003@ $0 3|209A/01 $f M $a IV 11|003@ $0 6|209A/01 $a Kl 1"

TABLES = {
    "catalog_records": [FIRST_RECORD, make_second_record("Two"), ONLINE_RECORD],
    "dump_lines": rows("line_no line", *enumerate(DUMP)),
    "blocklist_lines": rows(
        "line_no line", (1, "2"), (2, f"{LISTED} # not in the catalogue")
    ),
    "copy_lines": rows(
        "line_no line", *enumerate(COPY_TEXT.split("|")), collection="iv"
    ),
    "title_rows": rows(
        "row_no idn bbg",
        (1, "1"),
        (2, "3", "Hal"),
        (3, "4"),
        (4, "4"),
        collection="iv",
        bbg="Aal",
    ),
    "extract_rows": rows(
        "collection idn akz signatur_a umfang jahr f4256 f4243 f4105_9 snapshot_date",
        ("iv", "1", "A1", "IV 10", "100 S.", 1700, "5"),
        ("iv", "2", "A2", "IV 9", "6000 Bl.", 1750, None, "5| 6"),
        ("iv", "3", "A3", BOUND, "o. Z.", 1750, None, None, "1"),
        ("ii", "1", "A1", "II 1", "100 S."),
        ("iv", "9", "A9", "IV 1", "8 S.", 1600, "5", None, None, date(2023, 1, 9)),
        einrichtung="1",
        exemplar="01",
        snapshot_date=date(2023, 2, 6),
    ),
    "project_list": rows(
        "row_no akz idn signatur signatur_a opening_angle whitelist restoration_hours supervised",
        (1, "A1", "1", "IV 10", "IV 10", "110", None, "2", "x"),
        (2, "A1", "1", "IV 10", None, "0", "x"),
        (3, None, LISTED, "IV 2", "IV 2", None, "nein", "1,5"),
        collection="iv",
        digi=True,
        binding_type_note="old",
    ),
    "cell_notes": rows(
        "note_id row_no note noted_at",
        (1, 1, "kim: vellum: limp", datetime(2023, 3, 2)),
        (2, 1, "kim:calf", datetime(2023, 3, 1)),
        (3, 2, "no author", datetime(2023, 3, 1)),
        column_name="binding_type",
    ),
}

# Query name -> [columns to compare, *expected rows]
EXPECTED = {
    "coverage_report": [
        "collection position row_no idn signatur_a_df digitalisieren",
        ("ii", 1, None, "1", "II 1", "Ja"),
        ("iv", 1, None, "2", "IV 9", "Ja"),
        ("iv", 2, None, "3", BOUND, "Ja"),
        ("iv", 3, 3, LISTED, None, None),
        ("iv", 4, 1, "1", "IV 10", "Ja"),
        ("iv", 5, 2, "1", "IV 10", "Ja"),
    ],
    "promote_annotations": [
        "row_no binding_type_note",
        (1, " vellum: limp"),
        (2, "old"),
        (3, "old"),
    ],
    "onboard_lists": [
        "gruppe position signatur digi binding_type_note",
        ("II", 1, "II 1", True, None),
        ("IV", 1, "IV 2", False, "old"),
        ("IV", 2, "IV 9", True, None),
        ("IV", 3, "IV 10", True, " vellum: limp"),
        ("IV", 4, "IV 10", True, "old"),
        ("IV", 5, BOUND, True, None),
    ],
    "linked_editions": [
        "collection idn bbg tit_a f4243 f4256",
        ("iv", "1", "Aal", "One", None, "5"),
        ("iv", "2", None, "Two", "5", None),
        ("iv", "2", None, "Two", "6", None),
    ],
    "dump_changes": [
        "*",
        ("2", "changed", "021A"),
        ("5", "withdrawn", None),
        ("7", "new", None),
    ],
    "reconcile_preview": [
        "*",
        ("ii", "new", None, True, 1, 0),
        ("iv", "new", None, True, 2, 0),
        ("iv", "matched", True, True, 1, 0),
        ("iv", "matched", True, False, 1, 1),
        ("iv", "list_only", True, True, 1, 1),
    ],
    "scan_workload": [
        "*",
        ("ii", None, 1, 0, 100, 0, 0),
        ("iv", None, 3, 2, 12_000, 0, 0),
        ("iv", 110.0, 1, 0, 100, 100, 100),
    ],
    "scan_batches": [
        "collection position idn pages pages_before batch_no",
        ("ii", 1, "1", 100, 0, 1),
        ("iv", 1, "2", 12_000, 0, 1),
        ("iv", 2, "1", 100, 12_000, 2),
        ("iv", 3, "3", 0, 12_100, 2),
    ],
    "list_key_conflicts": ["*", ("iv", "A1", "1", 2, 1, 2)],
    "list_cell_problems": [
        "row_no problem cell",
        (1, "idn_malformed", "1"),
        (2, "idn_malformed", "1"),
        (2, "whitelist_overridden", "x"),
        (3, "akz_missing", None),
        (3, "hours_not_number", "1,5"),
    ],
    "resolve_links": [
        "*",
        ("1", "039I", "5", "found", "Oal", "Five", False),
        ("2", "039D", "5", "found", "Oal", "Five", True),
        ("2", "039D", "6", "missing", None, None, False),
        ("5", "039D", "2", "found", None, "Two", True),
    ],
    "former_shelfmarks": ["*", ("1", 6, "1", "01", "Old 7", "IV 10")],
    "blocklist_audit": ["*", ("2", True, 1, 1, 0, 0), (LISTED, False, 0, 0, 1, 1)],
    "blocklist_candidates": ["*", ("1", "5", 1)],
    "export_mismatches": [
        "*",
        ("iv", "4", "title_without_copy", 2, 0),
        ("iv", "6", "copy_without_title", 0, 1),
    ],
    "title_repeat_audit": [
        "*",
        (3, "iv", "4", 2, True, None, ", ", True),
        (4, "iv", "4", 2, False, None, ", ", True),
    ],
    "rule_profile_changes": [
        "*",
        ("iv", "1", None, "01", "removed", "IV 10"),
        ("iv", "3", None, "01", "added", "IV 11"),
    ],
    "collection_overlap": ["*", ("ii", "iv", 1, 1)],
    "shared_shelfmarks": ["*", ("iv", "IV 10", 2, 1, 100)],
    "year_cutoff_effect": [
        "*",
        ("iv", 1700, 1, 100, 1, 100, 1 / 3),
        ("iv", 1750, 2, 12_000, 3, 12_100, 1.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("tiny")
    for name, table_rows in TABLES.items():
        write_parquet(input_dir / f"{name}.parquet", schemas.TABLES[name], table_rows)
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, name):
    columns, *expected = EXPECTED[name]
    assert_same_rows(
        all_queries()[name](spark, data_dir).select(*columns.split()), expected
    )
