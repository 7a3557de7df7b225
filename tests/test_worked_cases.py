"""Test rules, audits and reports on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quire import presets, schemas
from quire.plans.extracts import apply_rules, candidates_from_exports
from quire.queries.links import review_reproductions
from quire.reports import exclusions, history, restoration
from quire.reports.years import find_uncertain_years
from tests.support import assert_same_rows, field, make_record, table, write_parquet

CANDIDATE_SCHEMA = StructType(
    [*schemas.EXTRACT, StructField("record_line", LongType())]
    + [StructField(flag, BooleanType()) for flag in ("has_title", "blocked")]
)
SHELFMARK_BY_COLLECTION = {
    "böm": "Bö M 1",
    "böink": "Bö Ink 1",
    "ii": "II 1",
    "iii": "III 1",
    "iv": "IV 1",
}
ALL_COLLECTIONS = " ".join(SHELFMARK_BY_COLLECTION)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2023, month, 9) for month in (1, 2, 3, 4))


def make_candidate(collection: str = "iv", suffix: str = "", **overrides) -> dict:
    """Build a candidate that passes every rule, then apply the shelfmark suffix and overrides."""
    defaults = dict(idn="1", bbg="Aal", standort="DBSM/M", jahr=1785, has_title=True)
    shelfmark = SHELFMARK_BY_COLLECTION.get(collection, "Kl 1") + suffix
    return {**defaults, "collection": collection, "signatur_a": shelfmark, **overrides}


# (candidate overrides, collections excluding it under draft rules, same under analysis rules)
EXCLUSION_CASES = [
    ({}, "", ""),
    ({"bibliothek": "111111111"}, "böm ii iii iv", ""),
    ({"signatur_a": "Kl 1"}, ALL_COLLECTIONS, ""),
    ({"suffix": " angeb. 1"}, ALL_COLLECTIONS, ALL_COLLECTIONS),
    ({"signatur_g": "Angeb. 1"}, "böink ii iii iv", "böink ii iii iv"),
    ({"standort": "DBSM/DA"}, ALL_COLLECTIONS, ALL_COLLECTIONS),
    ({"standort": None}, ALL_COLLECTIONS, ""),
    ({"ausleihcode": "e"}, "ii iii iv", "ii"),
    ({"ausleihcode": "ie"}, "ii iii iv", ""),
    ({"blocked": True}, f"{ALL_COLLECTIONS} schreibmeister", ""),
    ({"f4241": "2"}, "böm ii iii iv", ALL_COLLECTIONS),
    ({"f4105_9": "2"}, ALL_COLLECTIONS, ALL_COLLECTIONS),
    ({"f4243": "2"}, "böink", ALL_COLLECTIONS),
    ({"f4256": "2"}, "", ALL_COLLECTIONS),
    ({"bbg": None}, "böm iii", ""),
    ({"bbg": "Hal"}, "böm iii", "böm iii"),
    ({"bbg": "Pa"}, "böm", "böm"),
    ({"bbg": "Aaqx"}, "böink iii", "böink iii"),
    ({"jahr": 1786}, "iv", "iv"),
    ({"jahr": None}, "iv", "iv"),
    ({"suffix": " = II 30,13"}, "iii", ""),
    ({"signatur_g": "II 30,13"}, "", "iii"),
    ({"suffix": " = IV 114, 13a"}, "iv", "iv"),
]


@pytest.mark.parametrize(
    ("rules", "column"), [(presets.DRAFT_RULES, 1), (presets.ANALYSIS_RULES, 2)]
)
def test_rule_profiles_exclude_expected_candidates(spark, rules, column):
    cases = [
        (collection, str(n), case)
        for collection in rules
        for n, case in enumerate(EXCLUSION_CASES)
    ]
    candidates_df = table(
        spark,
        CANDIDATE_SCHEMA,
        *[make_candidate(c, idn=n, **case[0]) for c, n, case in cases],
    )
    expected = [(c, n) for c, n, case in cases if c not in case[column].split()]
    assert_same_rows(
        apply_rules(candidates_df, rules).select("collection", "idn"), expected
    )


def test_exclusion_funnel_counts_first_and_only_reasons(spark):
    rows = [
        make_candidate(),
        make_candidate(standort="DBSM/DA"),
        make_candidate(standort="DBSM/DA", jahr=1800),
        make_candidate(jahr=1800, blocked=True),
        make_candidate(has_title=None, bbg=None, blocked=True),
    ]
    steps = exclusions.build_exclusion_funnel(
        table(spark, CANDIDATE_SCHEMA, *rows), presets.SHELFMARK_RULES
    ).collect()
    assert len(steps) == 12
    assert sorted(step[1:] for step in steps if step.failing) == [
        (4, "exhibition", 2, 2, 1, 3),
        (6, "no_title", 1, 1, 1, 2),
        (7, "year", 2, 1, 0, 1),
        (8, "blocklist", 1, 0, 0, 1),
    ]


def test_finds_newly_excluded_rows_with_reasons(spark):
    copies = [
        make_candidate(idn="stays", record_line=1, blocked=True),
        make_candidate(idn="stays", record_line=2),
        make_candidate(idn="goes", record_line=4, akz="", jahr=1800),
        make_candidate(idn="goes", record_line=3, ausleihcode="e"),
    ]
    books_by_reason = {
        None: {"idn": "stays"},
        "loan_code": {"idn": "goes"},
        "opening_angle": {"idn": "stays", "opening_angle": "0"},
        "no_rules": {"idn": "stays", "collection": "v"},
        "idn_not_found": {"idn": "unknown"},
        "akz_not_found": {"idn": "stays", "akz": "L-9"},
    }
    unaffected = [{"idn": "goes", "whitelist": "x"}, {"idn": "goes", "digi": False}]
    project_rows = [
        {"row_no": n, "collection": "iv", "digi": True, **book}
        for n, book in enumerate([*books_by_reason.values(), *unaffected])
    ]
    result = exclusions.find_newly_excluded_rows(
        table(spark, schemas.PROJECT_LIST, *project_rows),
        table(spark, CANDIDATE_SCHEMA, *copies),
        presets.PRODUCTION_RULES,
    )
    assert_same_rows(
        result.select("row_no", "reason"), list(enumerate(books_by_reason))[1:]
    )


@pytest.fixture(scope="module")
def four_months(spark):
    """Build four monthly snapshots: one copy is unchanged, one is updated, removed and re-added."""
    rows = [("stays", day, "IV 1", None) for day in (JANUARY, FEBRUARY, MARCH, APRIL)]
    rows += [("moves", JANUARY, "IV 2", None), ("moves", FEBRUARY, "IV 2", None)]
    rows += [("moves", FEBRUARY, "IV 3", ""), ("moves", APRIL, "IV 3", "")]
    columns = ("idn", "snapshot_date", "signatur_a", "wert")
    return table(
        spark,
        schemas.EXTRACT_ROWS,
        *[dict(zip(columns, r), collection="iv") for r in rows],
    )


def test_diff_snapshots_detects_monthly_changes(four_months):
    changes_df = history.diff_snapshots(four_months).drop(
        "collection", "einrichtung", "exemplar"
    )
    assert_same_rows(
        changes_df,
        [
            ("moves", FEBRUARY, JANUARY, "changed", "signatur_a,wert", "IV 2", "IV 3"),
            ("moves", MARCH, FEBRUARY, "removed", None, "IV 3", None),
            ("moves", APRIL, MARCH, "added", None, None, "IV 3"),
        ],
    )


def test_gap_closes_validity_period_even_if_values_are_unchanged(four_months):
    periods_df = history.build_validity_periods(four_months)
    assert_same_rows(
        periods_df.select("signatur_a", "valid_from", "valid_to", "date_count"),
        [
            ("IV 1", JANUARY, None, 4),
            ("IV 2", JANUARY, FEBRUARY, 1),
            ("IV 3", FEBRUARY, MARCH, 1),
            ("IV 3", APRIL, None, 1),
        ],
    )


def test_enriches_and_flags_books_for_restoration(spark):
    book_rows = [
        {"akz": "", "idn": "1", "signatur": "IV 1"},
        {"akz": "L-2", "idn": "2", "signatur": ""},
    ]
    books_df = table(spark, schemas.RESTORATION_LIST, *book_rows, {"signatur": "IV 1"})
    copies = [{"collection": c, "idn": "1", "wert": "80"} for c in ("ii", "iv")] + [
        {"idn": "2"}
    ]
    valuation_rows = [
        {"row_no": n, "signatur_a": shelfmark}
        for n, shelfmark in enumerate(["IV 1", "iv 1", "", None])
    ]

    enriched_df = restoration.with_catalogue_data(
        books_df, table(spark, schemas.EXTRACT, *copies)
    )
    flagged_df = restoration.flag_books_for_restoration(
        table(spark, schemas.VALUATION_SHEET, *valuation_rows), books_df
    )

    assert_same_rows(
        enriched_df.select("akz", "idn", "collection", "wert"),
        [
            (None, "1", "ii", "80"),
            (None, "1", "iv", "80"),
            ("L-2", "2", None, None),
            (None,) * 4,
        ],
    )
    assert_same_rows(
        flagged_df.select("row_no", "restaurierung"),
        enumerate(["ja", None, None, None]),
    )


def test_computes_restoration_budget(spark):
    hours = [
        ("L-1", "2.5"),
        ("L-1", " 1"),
        ("L-2", "4"),
        (None, "8"),
        ("L-1", "0"),
        ("L-1", "1,5"),
    ]
    valuations = [
        ("L-1", "350,50"),
        ("L-1", "100 EUR"),
        ("L-2", "ca. 800"),
        (None, "999"),
    ]
    book_rows = [
        dict(collection="iv", idn="1", akz=akz, restoration_hours=h) for akz, h in hours
    ]
    valuation_rows = [dict(idn="1", akz=akz, wert=value) for akz, value in valuations]
    result = restoration.compute_budget(
        table(spark, schemas.PROJECT_LIST, *book_rows),
        table(spark, schemas.VALUATION_SHEET, *valuation_rows),
    )
    assert_same_rows(result, [("iv", 4, 15.5, 2, Decimal("701.00"))])


def test_finds_uncertain_years(spark):
    years = ["178X", "16XX", "[178x]", "", "179X", "1785", "18XX", "[18xx]"]
    titles, lines = [], []
    for collection in ("iv", "schreibmeister"):
        for n, year in enumerate([*years, "178X"]):
            titles.append(
                dict(row_no=n, collection=collection, idn=str(n), bbg="Aal", jahr=year)
            )
            for line in (f"003@ $0 {n}", "209A/01 $a IV 1"):
                lines.append(dict(line_no=len(lines), collection=collection, line=line))
    candidates_df = candidates_from_exports(
        table(spark, schemas.TITLE_ROWS, *titles),
        table(spark, schemas.COPY_LINES, *lines),
        blocklist=spark.sql(f"SELECT '{len(years)}' AS idn"),
    )

    result = find_uncertain_years(
        candidates_df, presets.PRODUCTION_RULES, presets.YEAR_CUT_OFFS
    )

    assert_same_rows(
        result.select(
            "collection", "jahr_text", "jahr", "latest_year", "doubt", "in_extract"
        ),
        [
            ("iv", "178X", 1780, 1789, "straddles", True),
            ("iv", "[178x]", None, None, "unreadable", False),
            ("iv", "[18xx]", None, None, "unreadable", False),
            ("iv", None, 0, None, "missing", True),
            ("schreibmeister", None, 0, None, "missing", True),
            ("schreibmeister", "18XX", 1800, 1899, "straddles", True),
            ("schreibmeister", "[18xx]", 1800, 1899, "straddles", True),
        ],
    )


def test_classifies_reproductions_by_source_notes(spark, tmp_path):
    copy_fields = [
        field("101@", "a1"),
        field("209A/01", "aIV 9, 2"),
        field("209A/01", "gOld 7", "x01"),
    ]
    copy_fields += [
        field("101@", "a2"),
        field("209A/01", "aRar. 5"),
        field("247C/01", "9111111111"),
    ]
    copy_fields += [field(f"209A/{n}", f"aSer. {n}") for n in range(10, 8_000)]
    own_library = "009033645"
    online = field("002@", "0Oal")
    # Title IDN -> (expected classification, reproduction fields, reproduction source notes)
    cases = {
        "1": (
            "own_copy",
            [online],
            [("111111111", "IV 9, 2"), (own_library, "old7"), (own_library, "IV 9,2")],
        ),
        "2": ("own_copy", [online], [(own_library, "IV 9, 2")]),
        "3": ("no_record", None, [(own_library, "IV 9, 2")]),
        "4": ("not_online", [], []),
        "5": ("no_note", [online], []),
        "6": ("other_library", [online], [("111111111", "IV 9, 2")]),
        "7": ("unclear", [online], [(own_library, "Rar. 5"), ("", "IV 9, 2")]),
    }
    records, note_rows = [], []
    for idn, (_, fields, source_notes) in cases.items():
        records.append(
            make_record(
                idn, field("039I", f"9r{idn}"), field("039D", f"9r{idn}"), *copy_fields
            )
        )
        records += [] if fields is None else [make_record(f"r{idn}", *fields)]
        for library, shelfmark in source_notes:
            note_rows.append(
                dict(
                    note_no=len(note_rows),
                    idn=f"r{idn}",
                    bibliothek=library,
                    signatur=shelfmark,
                )
            )
    blocklist_rows = [
        dict(line_no=n, line=line)
        for n, line in ((7, "2 # known"), (3, "# ids"), (5, ""))
    ]
    tables = {
        "catalog_records": records,
        "reproduction_sources": note_rows,
        "blocklist_lines": blocklist_rows,
    }
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", schemas.TABLES[name], rows)

    result = review_reproductions(spark, str(tmp_path), str(tmp_path / "out"))

    matching_note_by_idn = {"1": 1, "2": 3, "3": 4}
    assert_same_rows(
        result,
        [
            (n, f"r{n}", case[0], matching_note_by_idn.get(n), n == "2", n == "1")
            for n, case in cases.items()
        ],
    )
    extended_blocklist = (tmp_path / "out/extended_blocklist.txt").read_text()
    assert extended_blocklist == "# ids\n\n2 # known\n1 # online as r1\n"
