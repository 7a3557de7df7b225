"""Tests for column expressions against known examples and Python reference implementations."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from quire.functions import (
    dump_format,
    extents,
    numbers,
    plain_format,
    shelfmarks,
    text,
)
from quire.functions.records import subfield_equals, values
from tests.support import make_dump_line, field


def evaluate(spark, function, inputs):
    df = spark.range(1).select(
        F.explode(F.lit(list(inputs)).cast("array<string>")).alias("x")
    )
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def assert_evaluates_to(spark, function, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_page_counts(spark):
    expected = {
        "120 S.": 120,
        "[4] Bl., 120 S.": 128,
        "101 Sp.": 50,
        "3 Sp., 3 Sp.": 2,
        "3 Bogen": 3,
        "7 S": 7,
        "120 [i.e. 122] S.": 122,
        "120, das heißt 122 S.": 122,
        "S. 10-25": 15,
        "1-20 Bl.": 0,
        "XII 340 S.": 352,
        "XII, 340 S.": 340,
        "XII S.": 0,
        "12 und 4 Bl.": 1032,
        "2 Bde.": 0,
        "": 0,
        "1234567890 S.": None,
        None: None,
    }
    assert_evaluates_to(spark, extents.page_count, expected)


def test_page_counts_with_numerals_as_whole_words(spark):
    expected = {
        "XII, 340 S.": 352,
        "XII S.": 12,
        "12 und 4 Bl.": 32,
        "3 Ill., 8 S.": 11,
    }
    assert_evaluates_to(
        spark,
        lambda extent: extents.page_count(extent, extents.NUMERAL_AS_WORD_PATTERN),
        expected,
    )


def test_long_extent_statements_are_fully_parsed_in_linear_time(spark):
    statements = ["a b " * 200_000 + "B, 7 Bl.", "2 S., " * 20_000]
    assert evaluate(spark, extents.page_count, statements) == [14, 40_000]


def test_number_totals(spark):
    expected = {"1-20 Bl.": 19, "XII S.": 12, "[9]-[2], 4": 11, "5[1]-3": 52, "none": 0}
    assert_evaluates_to(spark, extents.number_total, expected)


def test_parses_roman_numerals(spark):
    expected = {
        "MCMXCIV": 1994,
        "x. ii": 12,
        "iix": 10,
        "Bl.": None,
        ".": None,
        "x\n": None,
    }
    assert_evaluates_to(spark, extents.roman_value, expected)


def test_shelf_key_sorts_known_shelfmarks(spark):
    ordered = "|12|II 5|III 100|IV|IV 9|IV 9 b|IV 9, 2|IV 9a|IV 10|iv 1".split("|")
    keys = evaluate(spark, shelfmarks.shelf_key, ordered)
    assert keys == sorted(set(keys))


def test_shelf_key_matches_natural_sort_order(spark):
    def natural_key(shelfmark: str) -> list:
        return [
            int(token) if i % 2 else token
            for i, token in enumerate(re.split("([0-9]+)", shelfmark))
        ]

    rng = random.Random(0)
    fragments = ["00", "9" * 40, *"019a !#\x00\x01ö\u0663𝔄\n"]
    samples = ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(900)]
    ordered = sorted(samples, key=natural_key)
    keys = evaluate(spark, shelfmarks.shelf_key, ordered)
    for i in range(1, len(ordered)):
        assert keys[i - 1] <= keys[i]
        assert (keys[i - 1] == keys[i]) == (
            natural_key(ordered[i - 1]) == natural_key(ordered[i])
        )


def test_normalize_year_in_strict_and_lenient_modes(spark):
    unparseable = dict.fromkeys(["ca. 1700", "1700 ", "9" * 10, "[]"])
    common = {"17XX": 1700, None: 0, "": 0, **unparseable}
    assert_evaluates_to(spark, numbers.normalize_year, {**common, "[178x]": None})
    assert_evaluates_to(
        spark,
        lambda year: numbers.normalize_year(year, lenient=True),
        {**common, "[178x]": 1780},
    )


def test_parses_numbers_in_list_cells(spark):
    expected = {
        " 0": 0,
        "0.0": 0,
        "-1.5": -1.5,
        **dict.fromkeys(["1,5", "max 60", "1e2", "3\n"]),
    }
    assert_evaluates_to(spark, numbers.cell_number, expected)


def test_parses_amounts(spark):
    expected = {
        "1200 EUR": 1200,
        "350,50": 350.5,
        "ca. 800": None,
        "1.480,-": None,
        "": None,
    }
    assert_evaluates_to(spark, numbers.amount, expected)


def test_nfc_matches_python_normalization(spark):
    rng = random.Random(0)
    chars = "aoAΩÅ\u0308\u0301\u0323\u0364\u1100\u1161𝔄 "
    texts = ["".join(rng.choices(chars, k=4)) for _ in range(300)]
    assert_evaluates_to(
        spark,
        text.nfc,
        {None: None, **{t: unicodedata.normalize("NFC", t) for t in texts}},
    )


def test_composes_titles_and_strips_trailing_separator(spark):
    null_col = F.lit(None).cast("string")
    expected = {"A": "A : ", None: " : ", "𝔄" * 200: "𝔄" * 150}
    assert_evaluates_to(
        spark, lambda main: text.compose_title(main, null_col, null_col), expected
    )
    assert_evaluates_to(
        spark,
        lambda y: text.compose_title(F.lit("A"), F.lit("B"), y),
        {"Y": "Y", None: "A : B"},
    )
    assert_evaluates_to(
        spark,
        text.strip_dangling_separator,
        {"A : ": "A", "A :  : ": "A : ", "A :": "A :"},
    )


def test_validates_record_with_many_fields(spark):
    line = make_dump_line(
        [field("003@", "01"), *[field("209A/01", "a" + "x" * 20)] * 50_000]
    ).decode()
    assert evaluate(spark, dump_format.reject_reason, [line, line[:-1]]) == [
        None,
        "syntax",
    ]


def test_parse_fields_separates_subfield_code_from_combining_accent(spark):
    fields = [field("021A", "a\u0308x", "d"), field("209A/100", "aBö M")]
    (parsed,) = evaluate(
        spark, dump_format.parse_fields, [make_dump_line(fields).decode()]
    )
    assert [item.asDict(recursive=True) for item in parsed] == fields


def test_parse_and_format_round_trip(spark):
    line = make_dump_line(
        [field("003@", "01"), field("209A/01", "a IV $9 ", "a", "x00")]
    ).decode()
    assert_evaluates_to(
        spark,
        lambda x: dump_format.format_record(dump_format.parse_fields(x)),
        {line: line},
    )


def test_both_text_dialects_parse_to_same_field(spark):
    spaced = "209A/01 $a IV 9, 2 $x 00"
    expected = {spaced: spaced, "209A/01 $aIV 9, 2$x00\r": spaced}
    assert_evaluates_to(
        spark,
        lambda line: plain_format.format_field(plain_format.parse_field(line)),
        expected,
    )


def test_rejects_malformed_tags_and_codes():
    with pytest.raises(ValueError, match="tags"):
        subfield_equals("209a", "a", "x")
    with pytest.raises(ValueError, match="code"):
        values("209A", "a'")
