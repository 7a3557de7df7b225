"""How a spreadsheet program has saved a CSV file.

Where the comma is the decimal mark, such programs separate cells by semicolons, and many write the
Windows code page. Every file may differ, so the tasks find the dialect of each from its lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import join_on_keys

# In the order of preference among equally frequent ones.
SEPARATORS = (",", ";", "\t")
# The separator is looked for in so many lines of a header whose cells hold line breaks.
_MAX_HEADER_LINES = 100

_FIRST_RECORD_PATTERN = r'\A[\r\n]*+((?:"[^"]*+"|[^"\r\n]++)*+)'
# The bytes that Windows-1252 reads otherwise than Latin-1.
_CP1252_BYTES = bytes(
    n for n in range(0x80, 0xA0) if bytes([n]).decode("cp1252", "ignore")
)


class Dialect(NamedTuple):
    """One of the ``SEPARATORS``, and whether the file is in Windows-1252 and not in UTF-8."""

    separator: str = ","
    windows_text: bool = False

    @property
    def file_start(self) -> str:
        """What a file starts with that goes back to the program which saved this dialect.

        Files are always written in UTF-8, since titles need it, and that program must be told so.
        """
        return "" if self == DEFAULT_DIALECT else "\ufeff"

    def decoded(self, line: Column) -> Column:
        """The text of a line whose bytes were read unchecked."""
        if not self.windows_text:
            return line
        latin = F.decode(line.cast("binary"), "ISO-8859-1")
        return F.translate(
            latin, _CP1252_BYTES.decode("latin-1"), _CP1252_BYTES.decode("cp1252")
        )


DEFAULT_DIALECT = Dialect()


def _detect_separators(lines: DataFrame) -> DataFrame:
    """Per file, the ``separator`` that its header has most often outside quotes."""
    number = F.row_number().over(Window.partitionBy("_file").orderBy("_id"))
    starts = lines.filter("_offset = 0").withColumn("number", number)
    in_order = F.sort_array(F.collect_list(F.struct("number", "value")))["value"]
    header = F.regexp_extract(F.array_join(in_order, "\n"), _FIRST_RECORD_PATTERN, 1)
    heads = starts.filter(F.col("number") <= _MAX_HEADER_LINES).groupBy("_file")
    unquoted = heads.agg(F.regexp_replace(header, '"[^"]*+"', "").alias("header"))
    ranked = [
        F.struct(
            (-F.regexp_count("header", F.lit(separator))).alias("rarity"),
            F.lit(preference).alias("preference"),
            F.lit(separator).alias("separator"),
        )
        for preference, separator in enumerate(SEPARATORS)
    ]
    return unquoted.select("_file", F.least(*ranked)["separator"].alias("separator"))


def _detect_encodings(lines: DataFrame) -> DataFrame:
    """Per file, whether it is ``windows_text``: most of its lines beyond ASCII are not UTF-8."""
    is_utf8 = F.is_valid_utf8("value")
    proves_utf8 = is_utf8 & (F.octet_length("value") > F.length("value"))
    windows_text = F.count_if(~is_utf8) > F.count_if(proves_utf8)
    return lines.groupBy("_file").agg(windows_text.alias("windows_text"))


def detect_non_default_dialects(lines: DataFrame) -> dict[Dialect, list[str]]:
    """The files of each dialect but the standard one, from lines with their ``place_in_file``."""
    files = join_on_keys(_detect_separators(lines), _detect_encodings(lines), ["_file"])
    unusual = files.filter(
        (F.col("separator") != DEFAULT_DIALECT.separator) | F.col("windows_text")
    )
    found = unusual.groupBy(*Dialect._fields).agg(F.collect_list("_file")).collect()
    return {Dialect(*dialect): uris for *dialect, uris in found}
