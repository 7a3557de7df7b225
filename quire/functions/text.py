"""Text cleaning and string formatting for catalogue values."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
TITLE_SEPARATOR = " : "
TITLE_LENGTH = 150


def nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC.

    Spark has no built-in for this but bundles the ICU library, which ``reflect`` calls inside the
    JVM. The call is skipped for nulls and ASCII text, which make up most of a catalogue.
    """
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def null_if_empty(text: Column | str) -> Column:
    """Replace ``''`` with null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def normalize_match_key(text: Column) -> Column:
    """Normalise text for matching: apply NFC, lowercase ASCII letters and remove spaces.

    Returns null if the result is empty.
    """
    normalized = F.translate(
        nfc(text), string.ascii_uppercase + " ", string.ascii_lowercase
    )
    return F.when(F.trim(text) != "", normalized)


def join_title_parts(first: Column | str, second: Column | str) -> Column:
    """Join two parts with the title separator, which is kept even if a part is missing."""
    empty = F.lit("")
    return F.concat(
        F.coalesce(first, empty), F.lit(TITLE_SEPARATOR), F.coalesce(second, empty)
    )


def compose_title(
    main: Column | str, subtitle: Column | str, override: Column | str
) -> Column:
    """Build the display title from the override, falling back to the main title and subtitle."""
    return F.substring(
        F.coalesce(override, join_title_parts(main, subtitle)), 1, TITLE_LENGTH
    )


def strip_dangling_separator(title: Column) -> Column:
    """Remove the single trailing separator left by a missing second title part."""
    stripped = F.left(title, F.length(title) - len(TITLE_SEPARATOR))
    return F.when(title.endswith(TITLE_SEPARATOR), stripped).otherwise(title)


def portal_link(idn: Column | str, search_url: str) -> Column:
    """Build a spreadsheet formula that links to a title in the public catalogue."""
    return F.concat_ws(
        "", F.lit(f'=HYPERLINK("{search_url}'), idn, F.lit('", "Portal")')
    )


def note_author(note: Column) -> Column:
    """Extract the author from an ``author:text`` cell note, or null if it has no colon."""
    return F.when(note.contains(":"), F.substring_index(note, ":", 1))


def note_text(note: Column) -> Column:
    """Extract the text from an ``author:text`` cell note, or null if it has no colon."""
    return F.get(F.split(note, ":", 2), 1)
