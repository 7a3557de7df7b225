"""Parse page counts from free-text extent statements such as ``[4] Bl., XII 340 S.``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROMAN_SYMBOLS = {"i": 1, "v": 5, "x": 10, "l": 50, "c": 100, "d": 500, "m": 1000}

# Extent statement syntax. Units: leaves (Bl.), pages (S.), sheets (Bogen), columns (Sp.).
UNIT_PATTERN = r"Bl|S\z|S[^p]|Bo|Sp"
# Matches a misprinted number and the phrase that introduces its correction.
CORRECTION_PATTERN = r"[0-9ivxdclmIVXDCLM]+,? \[?(das heißt|i. ?e.)"
NUMBER_RANGE_PATTERN = r"\[?([0-9]+)\]? ?- ?\[?([0-9]+)\]?"
PAGE_RANGE_PATTERN = r"S\.? ([0-9]+) ?- ?([0-9]+)"

# Roman numeral false positives: units (cm, mm), abbreviations (m., d., v.), the x in "20 x 30".
NON_NUMERAL_PATTERN = (
    r"i\. ?e\.|[mdcl]\.|(?-i:[cm]m(?!\p{L})|[iv]\.)|(?<=[0-9] ?)x ?[0-9]"
)

# Two Roman numeral patterns. The first was used to plan the work lists: it misses the numeral in
# "XII, 340 S." and wrongly matches the "d" in "und". The second matches whole words only.
NUMERAL_BEFORE_SPACE_PATTERN = r"(?i)(?<![ivxlcdm])[ivxlcdm]++(?= )"
NUMERAL_AS_WORD_PATTERN = (
    rf"(?i)(?<![\p{{L}}\p{{M}}])(?=[ivxlcdm])(?!{NON_NUMERAL_PATTERN})"
    r"m*(?:cm|cd|d?c{0,4})(?:xc|xl|l?x{0,4})(?:ix|iv|v?i{0,4})(?![\p{L}\p{M}])"
)

# Matches numbers followed by their unit. A match can only start at the beginning of a run without
# B or S; anchoring it there keeps the search linear in the length of the statement.
_CHUNK_PATTERN = rf"(?:\G|(?<=[BS]))[^BS]+ (?:{UNIT_PATTERN})"
# Ten consecutive digits indicate an id or a typo, not a count.
_OVERSIZED_NUMBER_PATTERN = "[0-9]{10}"


def _zero() -> Column:
    return F.lit(0).cast("long")


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _sum_roman_numerals(numerals: Column) -> Column:
    """Sum space-separated Roman numerals, subtracting each symbol that precedes a larger one."""
    map_entries = ", ".join(
        f"'{s}', {v}L, '{s.upper()}', {v}L" for s, v in ROMAN_SYMBOLS.items()
    )
    symbol_values = F.expr(f"map({map_entries}, ' ', 0L)")

    def add_symbol(acc: Column, value: Column) -> Column:
        previous = acc["previous"]
        adjustment = F.when(previous < value, previous * 2).otherwise(0)
        total = acc["total"] + value - adjustment
        return F.struct(total.alias("total"), value.alias("previous"))

    values = F.transform(
        _extract_all(numerals, "."), lambda symbol: symbol_values[symbol]
    )
    return F.aggregate(
        values, F.expr("struct(0L AS total, 0L AS previous)"), add_symbol
    )["total"]


def _sum_numbers(phrase: Column, numeral: str) -> Column:
    arabic_sum = F.aggregate(
        _extract_all(phrase, "[0-9]+"),
        _zero(),
        lambda acc, n: F.try_add(acc, n.try_cast("long")),
    )
    return F.try_add(
        arabic_sum,
        _sum_roman_numerals(F.array_join(_extract_all(phrase, numeral), " ")),
    )


def _remove_corrected_numbers(phrase: Column) -> Column:
    # (?d) makes a dot match any character except a line feed.
    return F.regexp_replace(phrase, f"(?d){CORRECTION_PATTERN}", "")


def _range_lengths(text: Column, pattern: str) -> Column:
    return F.zip_with(
        _extract_all(text, pattern, 1),
        _extract_all(text, pattern, 2),
        lambda start, end: F.abs(end.try_cast("long") - start.try_cast("long")),
    )


def roman_value(token: Column | str) -> Column:
    """Parse a Roman numeral, ignoring case, dots and spaces. Return null for any other text."""
    symbols = F.translate(token, ". ", "")
    return F.when(symbols.rlike(r"(?i)\A[ivxlcdm]+\z"), _sum_roman_numerals(symbols))


def number_total(phrase: Column, numeral: str = NUMERAL_BEFORE_SPACE_PATTERN) -> Column:
    """Sum the Arabic and Roman numbers in a phrase.

    Misprints followed by a correction are skipped. A range counts as the difference between its
    endpoints.
    """
    corrected = _remove_corrected_numbers(phrase)
    parts = F.zip_with(
        F.split(corrected, NUMBER_RANGE_PATTERN),
        _range_lengths(corrected, NUMBER_RANGE_PATTERN),
        lambda text, length: F.concat_ws("", text, length.cast("string")),
    )
    return F.when(
        ~phrase.rlike(_OVERSIZED_NUMBER_PATTERN),
        _sum_numbers(F.array_join(parts, ""), numeral),
    )


def page_count(extent: Column, numeral: str = NUMERAL_BEFORE_SPACE_PATTERN) -> Column:
    """Return the page count of an extent statement, or 0 if it contains no known unit.

    A leaf counts as two pages and a column as half a page, rounded down per occurrence of the
    unit. Numbers with a hyphen before their unit are skipped, while ``S. 10-25`` counts as 15.
    """

    def add_chunk(acc: Column, chunk: Column) -> Column:
        numbers = _remove_corrected_numbers(F.regexp_extract(chunk, "^([^BS]+) ", 1))
        half_pages = (
            F.when(chunk.endswith("Bl"), 4).when(chunk.endswith("Sp"), 1).otherwise(2)
        )
        pages = F.shiftright(_sum_numbers(numbers, numeral) * half_pages, 1)
        return F.when(chunk.contains("-"), acc).otherwise(acc + pages)

    chunk_total = F.aggregate(_extract_all(extent, _CHUNK_PATTERN), _zero(), add_chunk)
    pages = F.aggregate(
        _range_lengths(extent, PAGE_RANGE_PATTERN), chunk_total, lambda acc, n: acc + n
    )
    return F.when(~extent.rlike(_OVERSIZED_NUMBER_PATTERN), pages)
