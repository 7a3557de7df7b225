"""Test periodic run detection against a brute-force search, and the underlying Re-Pair grammar."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import periodic_runs
from quire.llm.grammar import Grammar, build_re_pair_grammar
from quire.llm.periodic_runs import (
    RunFinder,
    find_periodic_runs,
    remove_repeats,
    strongest_run,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def brute_force_runs(
    words: list[str], finder: RunFinder = RunFinder()
) -> list[tuple[int, int, int]]:
    min_periods = {}
    for period in range(1, len(words) // finder.min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(
                finder.min_words, finder.min_repeats * period
            ):
                min_periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in drop_indices)


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = generate_nested_repeats(rng, depth - 1)
    repeated = (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]
    return repeated + generate_nested_repeats(rng, rng.randrange(depth))


def generate_self_similar_texts() -> list[str]:
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(1024))
    growing_prefixes = "".join("abcdefghijklmnopqrstuvwxyz"[:n] for n in range(27))
    return [
        " ".join(letters)
        for letters in (fibonacci[-1], thue_morse, growing_prefixes, "a" * 101)
    ]


@pytest.mark.parametrize(
    "finder", [RunFinder(), RunFinder(1, 2), RunFinder(6, 3), RunFinder(9, 5)]
)
def test_runs_match_brute_force(finder, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PERIODS_AT_ONCE", 5_000)
    rng = random.Random(finder.min_words)
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randint(0, 3))) for _ in range(300)
    ]
    texts += generate_self_similar_texts()

    detected_runs, collapsed_texts = finder.columns(pa.array(texts))

    for text, runs, collapsed in zip(
        texts, detected_runs.to_pylist(), collapsed_texts.to_pylist()
    ):
        expected = brute_force_runs(text.split(), finder)
        assert [tuple(run.values()) for run in runs] == expected
        assert collapsed == reference_collapse_runs(text.split(), expected)


def expand_symbol(grammar: Grammar, symbol: int) -> list[int]:
    if (rule := symbol - grammar.terminals) < 0:
        return [symbol]
    return expand_symbol(grammar, grammar.left[rule]) + expand_symbol(
        grammar, grammar.right[rule]
    )


def test_rule_expansions_match_input_at_every_occurrence():
    rng = random.Random(0)
    sequences = [
        [ord(letter) for letter in generate_nested_repeats(rng, 3)] for _ in range(20)
    ]
    words = np.concatenate(sequences)
    bounds = np.cumsum([0, *map(len, sequences)])

    grammar = build_re_pair_grammar(words, bounds)

    spans = set()
    for rule, (lo, hi) in enumerate(pairwise(grammar.bounds)):
        expansion = expand_symbol(grammar, grammar.terminals + rule)
        assert len(expand_symbol(grammar, grammar.left[rule])) == grammar.boundary[rule]
        for start in grammar.positions[lo:hi]:
            assert words[start : start + grammar.length[rule]].tolist() == expansion
            spans.add((start, start + len(expansion)))
    assert spans >= set(pairwise(bounds))
    assert len(spans) == len(words) - len(sequences)


def test_replaces_all_occurrences_of_most_frequent_pair():
    words = np.array([int(digit) for digit in "1231245124612731289"])
    grammar = build_re_pair_grammar(words, np.array([0, len(words)]))
    rule_counts = dict(zip(zip(grammar.left, grammar.right), np.diff(grammar.bounds)))
    ((pair, count),) = Counter(pairwise(words)).most_common(1)
    assert rule_counts[pair] == count == 5


def test_long_periodic_input_compresses_to_few_rules():
    words = np.tile(np.arange(7), 20_000)
    assert len(build_re_pair_grammar(words, np.array([0, len(words)])).left) < 40


def test_runs_are_case_sensitive_and_stop_at_document_boundaries(spark):
    rows = [(1, "a b " * 6), (2, "a b " * 6), (3, "a A " * 12), (4, "x\n" * 23)]
    result = (
        find_periodic_runs(make_documents_df(spark, rows, parts=1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.runs for row in result] == [[], [], [(0, 24, 2)], []]


def test_strongest_run_returns_first_on_tie(spark):
    rows = [
        (1, "a b " * 12 + "c d e " * 12),
        (2, "a b " * 12 + "c d e " * 12 + "c"),
        (3, "none"),
    ]
    runs_df = find_periodic_runs(make_documents_df(spark, rows))
    strongest_df = runs_df.select("doc_id", strongest_run(F.col("runs")))
    assert_same_rows(strongest_df, [(1, (0, 24, 2)), (2, (24, 37, 3)), (3, None)])
    assert "Exchange" not in executed_plan(strongest_df)


def test_very_long_texts(spark):
    unit = prose("unit", 40_000)
    rows = [(1, f"before {unit} {unit} {unit} after"), (2, "ha " * 300_000)]
    result = find_periodic_runs(make_documents_df(spark, rows), keep_text=False)
    assert sorted(result.collect()) == [
        (1, [(1, 120_000, 40_000)], f"before {unit} after"),
        (2, [(0, 300_000, 1)], "ha"),
    ]


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result = find_periodic_runs(
        docs_df.withColumns({"runs": F.lit(1), "collapsed": F.lit(2)})
    )
    assert_same_rows(result.drop("runs", "collapsed"), docs_df)
    assert_same_rows(
        result.select("doc_id", F.size("runs"), "collapsed"),
        [(doc_id, 0, " ".join(split_words(text))) for doc_id, text in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "one")]])
def test_empty_null_and_single_word_inputs(spark, rows):
    result = find_periodic_runs(make_documents_df(spark, rows)).collect()
    assert result == [(doc_id, text, [], text or "") for doc_id, text in rows]


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunFinder(min_repeats=1)


def reference_remove_repeats(text: str, finder: RunFinder) -> str:
    runs = brute_force_runs(split_words(text), finder)
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    tokens = re.findall("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    return "".join(token for i, token in enumerate(tokens) if i not in drop_indices)


@pytest.mark.parametrize("finder", [RunFinder(), RunFinder(1, 2)])
def test_removing_repeats_preserves_other_characters(finder):
    rng = random.Random(0)
    replacements = {"a": "é", "b": "𝔄\xa0x", "c": "\x1c"}

    def render_text(words: list[str]) -> str:
        text = "".join(
            rng.choice([" ", "\n", "\t ", "\r\n\f"]) + replacements[w] for w in words
        )
        return rng.choice([text, f"{text}\n", text.lstrip(" \t\r\n\f")])

    texts = [
        "",
        " ",
        *(
            render_text(generate_nested_repeats(rng, rng.randint(0, 3)))
            for _ in range(200)
        ),
        "",
    ]
    cleaned, removed_spans = finder.cleaned(pa.array(["not in the slice", *texts])[1:])

    assert cleaned.to_pylist() == [
        reference_remove_repeats(text, finder) for text in texts
    ]
    for text, cleaned_text, spans in zip(
        texts, cleaned.to_pylist(), removed_spans.to_pylist()
    ):
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["start"] + span["length"] :]
        assert text == cleaned_text


def test_collapses_repeated_line_and_preserves_edge_case_rows(spark):
    repetitive_row = (9, "Title\n\n" + "  the same line\n" * 10 + "\nThe end")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, repetitive_row])
    )
    docs_df = docs_df.withColumn("cleaned", F.lit("mine"))

    result = remove_repeats(docs_df.withColumn("removed", F.lit(1)))

    assert_same_rows(result.drop("text", "removed"), docs_df.drop("text"))
    assert_same_rows(
        result.select("doc_id", "text", F.size("removed")),
        [
            *[(*row, 0) for row in EDGE_CASE_ROWS],
            (9, "Title\n\n  the same line\n\nThe end", 1),
        ],
    )
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
