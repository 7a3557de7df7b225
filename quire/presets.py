"""Default configuration of the digitisation project: its holdings, six collections and rules.

Every job takes these as parameters; the values here are only the defaults.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from quire.functions.dump_format import SubfieldFilter
from quire.functions.logic import (
    IsNull,
    AtMost,
    NotContains,
    NotContainsIgnoreCase,
    NoneOf,
    OneOf,
    StartsWith,
)
from quire.functions.records import (
    FieldPredicate,
    field_matches,
    subfield_equals,
    subfield_matches,
    subfield_startswith,
)
from quire.functions.shelfmarks import BOUND_WITH_MARKER
from quire.rules import Rule, RuleSet

# The library ids under which our own copies are catalogued.
PARENT_LIBRARY = "009030115"
MUSEUM_LIBRARY = "009033645"
# Prefix of the museum's location codes.
MUSEUM_LOCATION = "DBSM"

# A record is held by the museum if it matches any of these: selection code, location or library.
HOLDING_MARKS = (
    SubfieldFilter("017A", "a", "yy", prefix=True),
    SubfieldFilter("209A", "f", MUSEUM_LOCATION, prefix=True),
    SubfieldFilter("247C", "9", MUSEUM_LIBRARY),
)

PORTAL_SEARCH_URL = (
    "https://portal.example.org/opac.htm?method=simpleSearch&cqlMode=true&query=idn%3D"
)

# Subfield x of a shelfmark field distinguishes the current shelfmark from former ones.
CURRENT_SHELFMARK = "00"
FORMER_SHELFMARKS = ("01", "02", "03", "04", "05", "06", "07", "08")

LAST_YEAR_OF_IV = 1785
LAST_YEAR_OF_WRITING_MASTERS = 1830
YEAR_CUT_OFFS = {"iv": LAST_YEAR_OF_IV, "schreibmeister": LAST_YEAR_OF_WRITING_MASTERS}


@dataclass(frozen=True)
class Collection:
    """A collection and the predicates that select its records; their literals must be in NFC.

    ``titles`` selects the records for the title export, ``copies`` those for the copy export and
    ``links`` those for the report of linked editions. ``has_year`` adds the year to the title
    export, and ``lenient_years`` also parses years such as ``[178x]``.
    """

    key: str
    label: str
    titles: FieldPredicate
    copies: FieldPredicate
    links: FieldPredicate
    has_year: bool = False
    lenient_years: bool = False


_BOE_M = subfield_startswith("209A", "ag", "Bö M", "Boe M")
_BOE_INK = subfield_startswith("209A", "ag", "Bö Ink")
_II = subfield_matches("209A", "a", r"\AII[\s0-9]")
_WRITING_MASTERS = subfield_equals("044P", "9", "041799844")

COLLECTIONS = (
    Collection("böm", "Bö M", titles=_BOE_M, copies=_BOE_M, links=_BOE_M),
    Collection("böink", "Bö Ink", titles=_BOE_INK, copies=_BOE_INK, links=_BOE_INK),
    Collection(
        "ii",
        "II",
        titles=_II,
        copies=_II,
        links=subfield_startswith("209A", "a", "II "),
    ),
    Collection(
        "iii",
        "III",
        titles=subfield_startswith("209A", "ag", "III"),
        copies=field_matches(
            "209A", ("a", StartsWith("III")), ("x", OneOf(CURRENT_SHELFMARK))
        ),
        links=subfield_startswith("209A", "a", "III"),
    ),
    Collection(
        "iv",
        "IV",
        titles=subfield_startswith("209A", "ag", "IV"),
        copies=subfield_startswith("209A", "a", "IV"),
        links=subfield_startswith("209A", "a", "IV"),
        has_year=True,
    ),
    Collection(
        "schreibmeister",
        "Schreibmeister",
        titles=_WRITING_MASTERS,
        copies=_WRITING_MASTERS,
        links=_WRITING_MASTERS,
        has_year=True,
        lenient_years=True,
    ),
)


def shelved_under(prefix: str) -> Rule:
    """Require the copy's current shelfmark to start with ``prefix``."""
    return Rule("prefix", "signatur_a", StartsWith(prefix), null_passes=False)


def printed_by(year: int) -> Rule:
    """Require the title to be printed in or before ``year``; an unparseable year fails."""
    return Rule("year", "jahr", AtMost(year), null_passes=False)


def record_type_not(*types: str, null_passes: bool = False) -> Rule:
    """Exclude titles with any of the given record types."""
    return Rule("record_type", "bbg", NoneOf(*types), null_passes)


OWN_LIBRARY = Rule("library", "bibliothek", OneOf(PARENT_LIBRARY, MUSEUM_LIBRARY))
NOT_BOUND_WITH = (
    Rule("bound_with", "signatur_a", NotContainsIgnoreCase(BOUND_WITH_MARKER)),
    Rule("bound_with", "signatur_g", NotContainsIgnoreCase(BOUND_WITH_MARKER)),
)
NOT_EXHIBITED = Rule("exhibition", "standort", NoneOf("DBSM/DA"))
NOT_LOST = Rule("loan_code", "ausleihcode", NotContains("e"))
HAS_TITLE = Rule("no_title", "has_title", OneOf(True), null_passes=False)
NOT_BLOCKED = Rule("blocklist", "blocked", IsNull())
NO_LARGER_UNIT = Rule("larger_unit", "f4241", IsNull())
NO_COMPOSITE = Rule("composite", "f4105_9", IsNull())
NO_PARALLEL_EDITION = Rule("parallel_edition", "f4243", IsNull())
NO_REPRODUCTION = Rule("reproduction", "f4256", IsNull())
NOT_AAQ = Rule("record_type", "bbg", NotContains("Aaq"))

# Order of precedence that the audits use to assign a copy's exclusion reason.
COPY_REASONS = (
    "library",
    "prefix",
    "bound_with",
    "exhibition",
    "loan_code",
    "no_title",
)
TITLE_REASONS = (
    "year",
    "blocklist",
    "larger_unit",
    "composite",
    "parallel_edition",
    "record_type",
)

_SHELF_PREFIXES = {"böm": "Bö", "böink": "Bö", "ii": "II ", "iii": "III", "iv": "IV"}

COPY_RULES: RuleSet = {
    collection: (
        OWN_LIBRARY,
        shelved_under(prefix),
        *NOT_BOUND_WITH,
        NOT_EXHIBITED,
        NOT_LOST,
    )
    for collection, prefix in _SHELF_PREFIXES.items()
}

_TITLE_RULES = (
    HAS_TITLE,
    NOT_BLOCKED,
    NO_LARGER_UNIT,
    NO_COMPOSITE,
    NO_PARALLEL_EDITION,
    record_type_not("Hal", "Hfl", "Pa"),
    NOT_AAQ,
)

SHELFMARK_RULES: RuleSet = {
    **{collection: (*rules, *_TITLE_RULES) for collection, rules in COPY_RULES.items()},
    "iv": (*COPY_RULES["iv"], *_TITLE_RULES, printed_by(LAST_YEAR_OF_IV)),
}

SUBJECT_RULES: RuleSet = {
    "schreibmeister": (
        HAS_TITLE,
        printed_by(LAST_YEAR_OF_WRITING_MASTERS),
        NOT_BLOCKED,
        NO_COMPOSITE,
    )
}

PRODUCTION_RULES: RuleSet = {**SHELFMARK_RULES, **SUBJECT_RULES}

# Shelfmarks manually excluded in the draft and analysis rules.
_III_EXCLUSIONS = NotContains("II 30,13")
_IV_EXCLUSIONS = NotContains("IV 205, 76", "IV 205,76", "IV 114, 15", "IV 114, 13a")
_IV_ONLY_RULES = (
    printed_by(LAST_YEAR_OF_IV),
    Rule("shelfmark", "signatur_a", _IV_EXCLUSIONS),
)

_IN_THE_STACKS = Rule(
    "exhibition", "standort", NoneOf("DBSM/DA", ""), null_passes=False
)
_DRAFT_BASE_RULES = (_IN_THE_STACKS, NOT_BLOCKED, NO_COMPOSITE)
_DRAFT_NUMBERED_RULES = (
    *_DRAFT_BASE_RULES,
    OWN_LIBRARY,
    *NOT_BOUND_WITH,
    NOT_LOST,
    NO_LARGER_UNIT,
)

DRAFT_RULES: RuleSet = {
    "böm": (
        *_DRAFT_BASE_RULES,
        OWN_LIBRARY,
        shelved_under("Bö"),
        NOT_BOUND_WITH[0],
        NO_LARGER_UNIT,
        record_type_not("Hal", "Hfl", "Pa"),
    ),
    "böink": (
        *_DRAFT_BASE_RULES,
        shelved_under("Bö"),
        *NOT_BOUND_WITH,
        NO_PARALLEL_EDITION,
        NOT_AAQ,
    ),
    "ii": (*_DRAFT_NUMBERED_RULES, shelved_under("II ")),
    "iii": (
        *_DRAFT_NUMBERED_RULES,
        shelved_under("III"),
        record_type_not("Hal"),
        NOT_AAQ,
        Rule("shelfmark", "signatur_a", _III_EXCLUSIONS),
    ),
    "iv": (*_DRAFT_NUMBERED_RULES, shelved_under("IV"), *_IV_ONLY_RULES),
    "schreibmeister": (NOT_BLOCKED,),
}

_ANALYSIS_BASE_RULES = (
    NO_COMPOSITE,
    NO_LARGER_UNIT,
    NO_PARALLEL_EDITION,
    NO_REPRODUCTION,
    NOT_EXHIBITED,
)

ANALYSIS_RULES: RuleSet = {
    "böm": (
        *_ANALYSIS_BASE_RULES,
        Rule("bound_with", "signatur_a", NotContains(BOUND_WITH_MARKER)),
        Rule("bound_with", "signatur_g", NotContains(BOUND_WITH_MARKER)),
        record_type_not("Hal", "Hfl", "Pa", null_passes=True),
    ),
    "böink": (*_ANALYSIS_BASE_RULES, *NOT_BOUND_WITH, NOT_AAQ),
    "ii": (
        *_ANALYSIS_BASE_RULES,
        *NOT_BOUND_WITH,
        Rule("loan_code", "ausleihcode", NoneOf("e")),
    ),
    "iii": (
        *_ANALYSIS_BASE_RULES,
        *NOT_BOUND_WITH,
        record_type_not("Hal", null_passes=True),
        NOT_AAQ,
        Rule("shelfmark", "signatur_g", _III_EXCLUSIONS),
    ),
    "iv": (*_ANALYSIS_BASE_RULES, *NOT_BOUND_WITH, *_IV_ONLY_RULES),
}


@dataclass(frozen=True)
class Project:
    """Configuration for an end-to-end run of a digitisation project."""

    holding_marks: Sequence[SubfieldFilter] = HOLDING_MARKS
    collections: Sequence[Collection] = COLLECTIONS
    rules: RuleSet = field(default_factory=lambda: dict(PRODUCTION_RULES))
    portal_search_url: str = PORTAL_SEARCH_URL


DEFAULT_PROJECT = Project()
