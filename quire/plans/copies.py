"""Build the copy table from copy text, with one row per physical copy.

Each line belongs to the most recently started record and institution. A record may have any
number of lines, so lines are only ever grouped by copy, never by record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.arrays import split_before
from quire.functions.plain_format import (
    is_field_line,
    line_occurrence,
    line_subfields,
    line_tag,
    line_value,
    line_values,
    extract_section_keys,
)
from quire.functions.records import ID_CODE, ID_TAG, INSTITUTION_CODE, INSTITUTION_TAG
from quire.functions.text import null_if_empty
from quire.operators.ordering import forward_fill
from quire.presets import COPY_RULES, FORMER_SHELFMARKS
from quire.rules import RuleSet, has_collection_rules, passes_rules

# Output column for each subfield that describes a copy, keyed by tag and subfield code.
COPY_FIELDS = {
    "209A": {
        "f": "standort",
        "g": "signatur_g",
        "d": "ausleihcode",
        "a": "signatur_a",
        "c": "sig_komm",
    },
    "209C": {"a": "akz"},
    "237A": {"a": "f4801_a", "k": "f4801_k"},
    "247C": {"9": "bibliothek"},
    "220C": {"w": "wert"},
}
_SEPARATOR = "; "


def with_line_context(lines_df: DataFrame) -> DataFrame:
    """Add the ``record_line``, ``idn`` and ``einrichtung`` that each line belongs to.

    Lines outside a record and records without an id are dropped. Lines read from text files already
    have these three columns. Lines from a table may be unordered, so they are sorted.
    """
    if "record_line" not in lines_df.columns:
        line = F.col("line")
        context_columns = {
            "record_line": F.when(is_field_line(line, ID_TAG), F.col("line_no"))
        }
        context_columns |= extract_section_keys(line)
        marked_df = lines_df.withColumns(context_columns)
        lines_df = forward_fill(
            marked_df, list(context_columns), "line_no", by=["collection"]
        )
    return lines_df.filter("idn != ''").withColumn(
        "einrichtung", null_if_empty("einrichtung")
    )


def parse_copy_subfields(lines_df: DataFrame) -> DataFrame:
    """Return one row per subfield value, excluding record and institution header lines."""
    line = F.col("line")
    context_columns = ["collection", "record_line", "idn", "einrichtung"]
    return (
        with_line_context(lines_df)
        .filter(~line_tag(line).isin(ID_TAG, INSTITUTION_TAG) & is_field_line(line))
        .withColumns({"tag": line_tag(line), "occurrence": line_occurrence(line)})
        .select("*", F.posexplode(line_subfields(line)).alias("index", "subfield"))
        .selectExpr(
            "line_no",
            "index + 1 AS seq",
            *context_columns,
            "tag",
            "occurrence",
            "subfield.*",
        )
    )


def pivot_copies(
    lines_df: DataFrame, record_key: Sequence[str], order: str
) -> DataFrame:
    """Pivot lines that have the ``record_key`` columns and ``einrichtung`` into one row per copy.

    Repeated subfields are concatenated in order and repeated fields in reverse order. A column is
    ``''`` if the copy has the field but not the subfield, and null if the field itself is missing.
    """
    line, tag = F.col("line"), F.col("tag")
    is_former_shelfmark = (tag == "209A") & F.arrays_overlap(
        line_values(line, "x"), F.lit([*FORMER_SHELFMARKS])
    )
    mappings = [
        (t, code, name)
        for t, codes in COPY_FIELDS.items()
        for code, name in codes.items()
    ]
    value_columns = [
        F.when(tag == t, F.array_join(line_values(line, code), _SEPARATOR)).alias(name)
        for t, code, name in mappings
    ]
    concat_exprs = [
        f"if(exists(lines, line -> line.tag = '{t}'), "
        f"btrim(array_join(lines.{name}, '{_SEPARATOR}'), '{_SEPARATOR}'), NULL) AS {name}"
        for t, _, name in mappings
    ]
    copy_key = [*record_key, "einrichtung", "exemplar"]
    return (
        lines_df.withColumns({"tag": line_tag(line), "exemplar": line_occurrence(line)})
        .filter(tag.isin(*COPY_FIELDS) & F.isnotnull("exemplar") & ~is_former_shelfmark)
        .groupBy(*copy_key)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(order, tag, *value_columns)), asc=False
            ).alias("lines")
        )
        .selectExpr(*copy_key, *concat_exprs)
    )


def copies_from_lines(lines_df: DataFrame) -> DataFrame:
    """Build the copy table from numbered lines. Duplicate records yield duplicate copies."""
    record_key = ["record_line", "collection", "idn"]
    return pivot_copies(with_line_context(lines_df), record_key, "line_no")


def copies_from_records(records_df: DataFrame) -> DataFrame:
    """Build the copy table from rows that each hold the ``lines`` of one dump record.

    Equivalent to a round trip through copy text, but the context is resolved within each row.
    """
    titles_df = _split_into_blocks(
        records_df.withColumn("start", F.lit(0)), ID_TAG, ID_CODE, "idn"
    )
    titles_df = titles_df.filter(F.isnotnull("idn")).withColumn(
        "record_start", F.col("start")
    )
    lines_df = (
        _split_into_blocks(titles_df, INSTITUTION_TAG, INSTITUTION_CODE, "einrichtung")
        .select("*", F.posexplode("lines").alias("index", "line"))
        .withColumn("place", F.expr("start + index"))
    )
    record_key = ["line_no", "record_start", "collection", "idn"]
    return pivot_copies(lines_df, record_key, "place").drop("line_no", "record_start")


def _split_into_blocks(df: DataFrame, tag: str, code: str, key_col: str) -> DataFrame:
    """Split each row's ``lines`` before every ``tag`` line, keying each block by that header."""

    def is_header(line: Column, _: Column | None = None) -> Column:
        return is_field_line(line, tag)

    first_line = F.col("block.items")[0]
    blocks_df = df.withColumn(
        "block", F.explode(split_before(F.col("lines"), is_header))
    )
    return blocks_df.withColumns(
        {
            key_col: null_if_empty(
                F.when(is_header(first_line), line_value(first_line, code))
            ),
            "start": F.expr("start + block.start"),
            "lines": F.col("block.items"),
        }
    ).drop("block")


def get_eligible_copies(lines_df: DataFrame, rules: RuleSet = COPY_RULES) -> DataFrame:
    """Return copies that pass their collection's rules, which may only reference copy columns."""
    return copies_from_lines(lines_df.filter(has_collection_rules(rules))).filter(
        passes_rules(rules)
    )
