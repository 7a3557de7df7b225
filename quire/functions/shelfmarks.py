"""Natural sort keys and parsing helpers for shelfmarks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short for "angebunden": the work is bound into a volume after another work.
BOUND_WITH_MARKER = "angeb"

_END_OF_TEXT = "\x00\x00"
_ESCAPED_NUL = "\x00\x01"


def shelf_key(shelfmark: Column | str) -> Column:
    """Build a natural sort key for a shelfmark, so that ``IV 9`` sorts before ``IV 10``.

    Each digit run is stripped of leading zeros and prefixed with a sentinel that sorts before any
    text, one ``#`` per digit, and a ``!``. Longer numbers therefore sort after shorter ones, at
    any length. The key is a single string, so it is cheap to sort, sample and store. Returns null
    for null input.
    """
    escaped = F.replace(shelfmark, F.lit("\x00"), F.lit(_ESCAPED_NUL))
    prefixed = F.regexp_replace(escaped, "0*([0-9]+)", _END_OF_TEXT + "$1!$1")
    return F.regexp_replace(prefixed, r"(?:\G|(?<=\x00\x00))[0-9]", "#")


def volume_shelfmark(shelfmark: Column | str) -> Column:
    """Return the shelfmark of the physical volume: ``IV 7 (angeb. 2)`` becomes ``IV 7``."""
    before_marker = F.get(F.split(shelfmark, f"(?i){BOUND_WITH_MARKER}", 2), 0)
    return F.rtrim(before_marker, F.lit(" ("))
