"""License detection using the Dice coefficient over word bigrams, in built-in expressions only.

A notice is usually a small part of a document, so every sentence, line and paragraph is compared,
as are runs of consecutive lines and the full text. Templates are embedded in the query plan as
literals, so the scan is a single pass with no shuffle. Three exact bounds prune nearly all
comparisons:

* Sets of sizes ``a`` and ``b`` have a coefficient of at most ``2 * min(a, b) / (a + b)``.
* A match can miss only a limited number of a template's bigrams, so it must contain one of the
  longest. Documents with none of these, for any template, are never split into passages.
* A run of lines cannot share more bigrams with a template than its document does, and a first or
  last line that adds no template bigrams cannot improve its score.

Runs are found with a sliding window over the lines. It holds the most recent distinct bigrams, up
to the size bound, so runtime is linear in the text length however often a notice repeats.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.license_templates import LICENSE_TEMPLATES

# Templates are serialized with every task, so their total length is capped.
MAX_TEMPLATE_CHARS = 5_000_000

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
# Regex replacements that normalize equivalent spellings in lowercased text.
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    r"v(?<![a-z]v)\.? ?(?=[0-9])": "version ",
    "non[- ]commercial": "noncommercial",
    r"no[- ]?deriv(?:s|atives|ative works)": "noderivatives",
    "share[- ]alike": "sharealike",
}
# Keywords and version numbers that change what a license allows, even in a near-identical text.
_CONDITION_KEYWORDS = (
    "nc noncommercial commercial nd noderivatives sa sharealike lesser affero".split()
)
_VERSION_PATTERN = r"\A(version|[0-9]) [0-9]\z"
# Prefix for matches that contain a condition or version missing from their template.
VARIANT_PREFIX = "LicenseRef-Variant-Of-"
# Delimiters for paragraphs (a line with no words, possibly a comment marker), lines and
# sentences. The "v." before a version number does not end a sentence, but a copyright
# statement does.
_PASSAGE_DELIMITERS = (
    r"\n[^\p{L}\p{N}\n]*+\n",
    r"\n",
    r"\n|[.!?]\s(?<!\b[vV]\. )|(?i:copyright|©|\(c\))\W{0,9}[0-9]{4}[^\n.]{0,200}?\p{L}\.?[,;]\s",
)
_TEMPLATE_SETS_SCHEMA = "array<struct<license: string, bigrams: array<string>>>"
_MATCHES_SCHEMA = "array<struct<dice: double, license: string, passage: string>>"
_RUNS_SCHEMA = "array<struct<dice: double, license: string, first: int, last: int>>"
# Sliding window state: the last word seen and its line number; the most recent distinct bigrams,
# newest first, each with the line where it last started; and the matches that could still be the
# best for their license.
_WINDOW_SCHEMA = (
    "struct<word: array<string>, line: int, recent: array<struct<bigram: string, line: int,"
    f" known: boolean>>, runs: {_RUNS_SCHEMA}>"
)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Tokenize text into lowercase words, normalizing spelling and dropping punctuation."""
    text = F.lower(text)
    for pattern, replacement in _SPELLING_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _adjacent_word_pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.greatest(F.array_size(words) - 1, F.lit(0)))
    return F.transform(
        next_words, lambda word, i: F.concat(F.get(words, i), F.lit(" "), word)
    )


def _bigrams(text: Column) -> Column:
    """Return the word bigrams of the text."""
    return _let(_words(text), _adjacent_word_pairs)


def _build_template_sets(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's distinct bigrams with the same expression used for documents."""
    texts = [text for _, text in templates]
    if sum(len(text or "") for text in texts) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    sets_expr = F.transform(
        _typed_literal(texts, "array<string>"), lambda t: F.array_distinct(_bigrams(t))
    )
    (bigram_sets,) = spark.range(1).select(sets_expr).first()
    return [
        {"license": name, "bigrams": b}
        for (name, _), b in zip(templates, bigram_sets)
        if b
    ]


def _select_prefilter_bigrams(template_sets: list[dict], threshold: float) -> list[str]:
    """Select bigrams such that any passage matching a template contains at least one."""
    prefilter_bigrams = set()
    for template in template_sets:
        bigrams = sorted(template["bigrams"], key=len)
        min_overlap = math.ceil(threshold * len(bigrams) / (2 - threshold) - 1e-9)
        prefilter_bigrams.update(bigrams[max(min_overlap, 1) - 1 :])
    return sorted(prefilter_bigrams)


def _deviates_from_template(bigrams: Column, template_bigrams: Column) -> Column:
    """Check whether a passage contains a condition or version missing from the template."""

    def extract_terms(pairs: Column) -> Column:
        keywords = F.array_intersect(
            F.lit(_CONDITION_KEYWORDS), F.split(F.array_join(pairs, " "), " ")
        )
        return F.concat(
            keywords, F.filter(pairs, lambda pair: pair.rlike(_VERSION_PATTERN))
        )

    return (
        F.size(F.array_except(extract_terms(bigrams), extract_terms(template_bigrams)))
        > 0
    )


def _best_match(
    bigrams: Column, templates: Column, threshold: float, **place: Column
) -> Column:
    """Return the best template's ``dice`` and ``license``, plus the ``place`` fields.

    The result is null if no template reaches the threshold.
    """

    def dice(overlap: Column, template: Column) -> Column:
        return 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))

    def passes_size_bound(template: Column) -> Column:
        return (
            dice(F.least(F.size(bigrams), F.size(template["bigrams"])), template)
            >= threshold
        )

    def score_template(template: Column) -> Column:
        score = dice(F.size(F.array_intersect(bigrams, template["bigrams"])), template)
        return F.struct(score.alias("dice"), template.alias("template"))

    def build_match(best: Column) -> Column:
        prefix = F.when(
            _deviates_from_template(bigrams, best["template"]["bigrams"]),
            VARIANT_PREFIX,
        ).otherwise("")
        fields = {
            "dice": best["dice"],
            "license": F.concat(prefix, best["template"]["license"]),
        }
        result = F.struct(
            *[value.alias(name) for name, value in (fields | place).items()]
        )
        return F.when(best["dice"] >= threshold, result)

    return _let(
        F.array_max(
            F.transform(F.filter(templates, passes_size_bound), score_template)
        ),
        build_match,
    )


def _filter_candidate_templates(
    text: Column, template_sets: list[dict], threshold: float
) -> Column:
    """Return the templates that share enough bigrams with the text for a passage to match."""
    vocabulary = sorted(
        {bigram for template in template_sets for bigram in template["bigrams"]}
    )

    def can_reach_threshold(text_bigrams: Column, template: Column) -> Column:
        overlap = F.size(F.array_intersect(template["bigrams"], text_bigrams))
        return (
            _let(overlap, lambda n: 2 * n / (n + F.size(template["bigrams"])))
            >= threshold
        )

    templates = _typed_literal(template_sets, _TEMPLATE_SETS_SCHEMA)
    text_bigrams = F.array_intersect(
        _bigrams(text), _typed_literal(vocabulary, "array<string>")
    )
    return _let(
        text_bigrams,
        lambda bigrams: F.filter(templates, lambda t: can_reach_threshold(bigrams, t)),
    )


def _find_license_extensions(template_sets: list[dict]) -> list[str]:
    """Return space-separated license pairs in which the second adds clauses to the first."""
    sets = [
        (template["license"], set(template["bigrams"])) for template in template_sets
    ]
    return sorted(
        {
            f"{a} {b}"
            for a, base in sets
            for b, extended in sets
            if a != b and base < extended
        }
    )


def _update_run_matches(
    runs: Column, new_runs: Column, extensions: list[str]
) -> Column:
    """Add the matches that end on the current line and prune superseded ones."""

    def is_subsumed(run: Column) -> Column:
        def subsumes(other: Column) -> Column:
            extends = F.concat_ws(" ", run["license"], other["license"]).isin(
                extensions
            )
            ranks_higher = F.struct(other["dice"], other["last"]) > F.struct(
                run["dice"], run["last"]
            )
            return (other["first"] <= run["first"]) & (ranks_higher | extends)

        return F.exists(new_runs, subsumes)

    def is_improvement(run: Column) -> Column:
        def dominates(existing: Column) -> Column:
            starts_no_later = (existing["license"] == run["license"]) & (
                existing["first"] <= run["first"]
            )
            superseded = (existing["first"] == run["first"]) & (
                existing["dice"] == run["dice"]
            )
            return starts_no_later & (existing["dice"] >= run["dice"]) & ~superseded

        return ~F.exists(runs, dominates)

    return F.filter(
        F.concat(runs, F.filter(new_runs, is_improvement)),
        lambda run: ~is_subsumed(run),
    )


def _slide_window(window: Column, line: Column, config: Column) -> Column:
    """Return the window's recent bigrams after advancing by one line."""

    def build_entries(bigrams: Column, line_no: Column) -> Column:
        def build_entry(bigram: Column) -> Column:
            in_vocabulary = F.array_contains(config["wording"], bigram).alias("known")
            return F.struct(
                bigram.alias("bigram"), line_no.alias("line"), in_vocabulary
            )

        return F.transform(bigrams, build_entry)

    def add_line(line_bigrams: Column) -> Column:
        def merge_bigrams(new_bigrams: Column) -> Column:
            older = F.filter(
                window["recent"],
                lambda entry: ~F.array_contains(new_bigrams, entry["bigram"]),
            )
            boundary_entries = build_entries(
                F.array_except(new_bigrams, line_bigrams), window["line"]
            )
            return F.slice(
                F.concat(
                    build_entries(line_bigrams, line["number"]), boundary_entries, older
                ),
                1,
                config["room"],
            )

        boundary_bigram = _let(
            F.concat(window["word"], F.slice(line["words"], 1, 1)), _adjacent_word_pairs
        )
        return _let(F.concat(line_bigrams, boundary_bigram), merge_bigrams)

    return _let(
        F.slice(
            F.array_distinct(_adjacent_word_pairs(line["words"])), 1, config["room"]
        ),
        add_line,
    )


def _find_multiline_matches(
    lines: Column, templates: Column, threshold: float, extensions: list[str]
) -> Column:
    """Find matches that span two or more consecutive lines."""

    def build_next_state(window: Column, line: Column, recent: Column) -> Column:
        def match_run(start_line: Column) -> Column:
            run_bigrams = F.filter(recent, lambda entry: entry["line"] >= start_line)[
                "bigram"
            ]
            span = {"first": start_line, "last": line["number"]}
            return _let(
                run_bigrams,
                lambda bigrams: _best_match(bigrams, templates, threshold, **span),
            )

        candidate_lines = F.filter(recent, lambda entry: entry["known"])["line"]
        start_lines = F.array_remove(F.array_distinct(candidate_lines), line["number"])
        matches = F.array_compact(F.transform(start_lines, match_run))
        runs = _let(
            matches,
            lambda new_runs: _update_run_matches(window["runs"], new_runs, extensions),
        )
        return F.struct(
            F.slice(line["words"], -1, 1).alias("word"),
            line["number"].alias("line"),
            recent.alias("recent"),
            F.when(F.get(candidate_lines, 0) >= window["line"], runs)
            .otherwise(window["runs"])
            .alias("runs"),
        )

    def scan_lines(config: Column) -> Column:
        def step(window: Column, line: Column) -> Column:
            return _let(
                _slide_window(window, line, config),
                lambda recent: build_next_state(window, line, recent),
            )

        def tokenize_line(text: Column, line_no: Column) -> Column:
            return F.struct(_words(text).alias("words"), line_no.alias("number"))

        tokenized = F.transform(lines, tokenize_line)
        initial_state = _typed_literal(
            {"word": [], "line": 0, "recent": [], "runs": []}, _WINDOW_SCHEMA
        )
        return F.aggregate(
            F.filter(tokenized, lambda line: F.size(line["words"]) > 0),
            initial_state,
            step,
        )

    def attach_passage(run: Column) -> Column:
        passage = F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1)
        return run.withField("passage", F.array_join(passage, "\n")).dropFields(
            "first", "last"
        )

    max_template_size = F.array_max(
        F.transform(templates, lambda template: F.size(template["bigrams"]))
    )
    # Hold one more bigram than any match can have, so oversized runs still fail the size bound.
    capacity = F.ceil(max_template_size * (2 - threshold) / threshold).cast("int") + 1
    vocabulary = F.array_distinct(F.flatten(templates["bigrams"]))
    window = _let(
        F.struct(vocabulary.alias("wording"), capacity.alias("room")), scan_lines
    )
    return F.transform(window["runs"], attach_passage)


def _best_per_license(matches: Column) -> Column:
    def deduplicate_by_license(ranked: Column) -> Column:
        return F.transform(
            F.array_distinct(ranked["license"]),
            lambda name: F.get(
                ranked, (F.array_position(ranked["license"], name) - 1).cast("int")
            ),
        )

    return _let(
        F.sort_array(F.array_compact(matches), asc=False), deduplicate_by_license
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``matches`` column, plus the ``license`` and ``dice`` score of the best match.

    ``templates`` holds (license name, license text) pairs. Each passage is assigned only to its
    closest template, with ties going to the name that sorts last. ``matches`` lists the best
    passage for each detected license, highest score first. Null and empty texts have no matches, so
    their ``license`` and ``dice`` are null. Templates shorter than two words never match. Rows are
    scanned independently, and input columns are preserved unless they share a name with one of the
    three output columns, in which case they are overwritten.

    The license name gets ``VARIANT_PREFIX`` if the passage contains a condition or version missing
    from the template, so downstream filters do not mistake a restricted license for a similar
    permissive one. A run of lines is dropped if it lies within a longer run that scores at least as
    high or whose license extends its text: the first clauses of BSD-3-Clause are not reported as
    BSD-2-Clause. Long texts are not truncated, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_sets = _build_template_sets(documents.sparkSession, templates)
    prefilter_bigrams = _select_prefilter_bigrams(template_sets, threshold)
    text = F.nvl("text", F.lit(""))
    no_matches = _typed_literal([], _MATCHES_SCHEMA)
    passages = F.array_distinct(
        F.concat(F.array(text), *[F.split(text, sep) for sep in _PASSAGE_DELIMITERS])
    )

    def find_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            passage_bigrams = F.array_distinct(_bigrams(passage))
            return _let(
                passage_bigrams,
                lambda bigrams: _best_match(
                    bigrams, candidates, threshold, passage=passage
                ),
            )

        extensions = _find_license_extensions(template_sets)
        lines_expr = F.split(text, r"\n")
        runs = _let(
            lines_expr,
            lambda lines: _find_multiline_matches(
                lines, candidates, threshold, extensions
            ),
        )
        matches = _best_per_license(
            F.concat(F.transform(passages, match_passage), runs)
        )
        return F.when(F.size(candidates) > 0, matches).otherwise(no_matches)

    passes_prefilter = F.exists(
        _bigrams(text), lambda bigram: bigram.isin(prefilter_bigrams)
    )
    matches_expr = F.when(
        passes_prefilter,
        _let(_filter_candidate_templates(text, template_sets, threshold), find_matches),
    )
    matches_expr = matches_expr.otherwise(no_matches)
    best = F.get("matches", 0)
    return documents.withColumn("matches", matches_expr).withColumns(
        {"license": best["license"], "dice": best["dice"]}
    )
