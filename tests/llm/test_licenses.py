"""Test license scanning against a brute-force comparison of every passage with every template."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from quire.llm import licenses, queries
from quire.llm.license_templates import MIT_GRANT, MIT_TERMS, LICENSE_TEMPLATES
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan


def bigrams(text: str) -> set[tuple[str, str]]:
    normalized = re.sub(r"\bv\.? ?(?=\d)", "version ", text.lower())
    return set(pairwise(re.findall(r"[^\W_]+", normalized)))


def dice_coefficient(left: set, right: set) -> float:
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng, texts = random.Random(0), []
    for _, template in LICENSE_TEMPLATES * 2:
        words = [word for word in re.findall(r"\w+", template) if rng.random() > 0.08]
        texts.append(
            " ".join([*words, *prose(len(texts), rng.choice([0, 0, 2, 9])).split()])
        )
    templates = [(name, bigrams(template)) for name, template in LICENSE_TEMPLATES]
    best = [
        max((dice_coefficient(doc, ref), name) for name, ref in templates)
        for doc in map(bigrams, texts)
    ]

    result = licenses.scan_licenses(
        make_documents_df(spark, enumerate(texts)), threshold=threshold
    )

    expected = [
        (n, *(match if match[0] >= threshold else (None, None)))
        for n, match in enumerate(best)
    ]
    assert 10 < sum(row[1] is None for row in expected) < len(texts) - 10
    base_license = F.replace("license", F.lit(licenses.VARIANT_PREFIX))
    assert_same_rows(result.select("doc_id", "dice", base_license), expected)


def test_detects_notices_as_sentences_lines_paragraphs_and_full_texts(spark):
    comment_header = "".join(
        f"# {line}\n" for line in ["Copyright nobody", "", *MIT_GRANT.split("\n"), ""]
    )
    cases = {
        f"{prose(1)}. Licensed under the Apache License, Version 2.0. {prose(2)}": [
            "Apache-2.0"
        ],
        f"{LONG_TEXT}\nLICENSED UNDER CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        f"{comment_header}{prose(3, 200)}": ["MIT"],
        f"{MIT_GRANT}\n\n{MIT_TERMS}": ["MIT"],
        "Released under the MIT License.\nLicensed under CC BY 4.0": [
            "MIT",
            "CC-BY-4.0",
        ],
        "Released under the MIT Licence": ["MIT"],
        "Licensed under the Apache License v2.0": ["Apache-2.0"],
        "Released under the GNU General Public Licence, v. 2": ["GPL-2.0"],
        "They were released under the bridge, with all rights intact.": [],
    }
    result = sorted(
        licenses.scan_licenses(make_documents_df(spark, enumerate(cases))).collect()
    )
    assert [[match.license for match in row.matches] for row in result] == list(
        cases.values()
    )
    assert result[1].matches[0].passage == "LICENSED UNDER CC BY-NC 4.0"


def test_distinguishes_similar_licenses(spark):
    long_form = "This work is licensed under a Creative Commons Attribution-{} License."
    lgpl_text, *_ = (text for name, text in LICENSE_TEMPLATES if name == "LGPL-2.1")
    cases = {
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
        long_form.format(
            "NonCommercial-ShareAlike 4.0 International"
        ): "CC-BY-NC-SA-4.0",
        long_form.format("Non-Commercial-NoDerivs 3.0 Unported"): "CC-BY-NC-ND-3.0",
        f"{prose(1)}\n{lgpl_text.replace('program', 'library')}\n{prose(2)}": "LGPL-2.1",
        f"GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n{prose(3)}": "LGPL-3.0",
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{prose(4)}": "CC0-1.0",
        "Copyright 2021 Example Press Ltd, all rights reserved": "LicenseRef-All-Rights-Reserved",
        MIT_GRANT.replace(
            "free of charge", "for non-commercial use"
        ): "LicenseRef-Variant-Of-MIT",
        "Licensed under the Apache License, Version 2.1": "LicenseRef-Variant-Of-Apache-2.0",
    }
    result = sorted(
        licenses.scan_licenses(make_documents_df(spark, enumerate(cases))).collect()
    )
    assert [" ".join(match.license for match in row.matches) for row in result] == [
        *cases.values()
    ]


def test_detects_line_wrapped_and_heavily_repeated_licenses(spark):
    wrapped = textwrap.fill(f"{MIT_GRANT} {MIT_TERMS}", 60)
    repeated = "".join(
        f"Released under\n\nthe MIT License\n\nitem {n}\n\n" for n in range(30_000)
    )
    texts = [f"{prose(1, 200)}\n{wrapped}\n{prose(2, 200)}", repeated]
    result = sorted(
        licenses.scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    )
    passages = [wrapped, "Released under\n\nthe MIT License"]
    assert [row.matches for row in result] == [
        [(1.0, "MIT", passage)] for passage in passages
    ]


def bsd_text_with_blank_lines(license_id: str) -> str:
    """Return the longest template for a BSD license, with blank lines between its clauses."""
    template = max(
        (text for name, text in LICENSE_TEMPLATES if name == license_id), key=len
    )
    return re.sub(r"\s(?=[123]\. |THIS SOFTWARE IS)", "\n\n", template)


def test_detects_multi_paragraph_license_in_longer_text(spark):
    bsd2 = bsd_text_with_blank_lines("BSD-2-Clause")
    bsd3 = bsd_text_with_blank_lines("BSD-3-Clause")
    cases = {
        bsd2: ["BSD-2-Clause"],
        "\n#\n\n\n# ".join(bsd2.split()): ["BSD-2-Clause"],
        bsd2.replace("\n\n", "\n\nla la" * 150 + "\n\n"): ["BSD-2-Clause"],
        bsd3.replace("the copyright holder nor", "nobody nor"): ["BSD-3-Clause"],
        f"{bsd2}\n\n{prose(3, 400)}\n\n{bsd3}": ["BSD-3-Clause", "BSD-2-Clause"],
        bsd2.replace("\n\n", f"\n\n{prose(4, 400)}\n\n"): [],
    }
    texts = [f"{prose(1, 200)}\n\n{case}\n\n{prose(2, 200)}" for case in cases]
    result = sorted(
        licenses.scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [[match.license for match in row.matches] for row in result] == list(
        cases.values()
    )
    assert result[0].matches == [(1.0, "BSD-2-Clause", bsd2)]


def test_pruning_preserves_multiline_matches(spark):
    rng, texts, expected = random.Random(0), [], []
    templates = [bigrams(template) for _, template in LICENSE_TEMPLATES]
    for n, (_, template) in enumerate(LICENSE_TEMPLATES[::3]):
        words = [word for word in re.findall(r"\w+", template) if rng.random() > 0.08]
        words = [*prose(n, 20).split(), *words, *prose(-n, 20).split()]
        offsets = [0, *sorted(rng.sample(range(1, len(words)), 14)), len(words)]
        separator = rng.choice(["\n", "\n\n"])
        texts.append(separator.join(" ".join(words[a:b]) for a, b in pairwise(offsets)))
        spans = [bigrams(" ".join(words[a:b])) for a, b in combinations(offsets, 2)]
        candidates = [
            template
            for template in templates
            if 2 * len(template & spans[14]) > len(template)
        ]
        best = max(
            (
                dice_coefficient(span, template)
                for span in spans
                for template in candidates
            ),
            default=0,
        )
        expected.append((n, best if best >= 0.8 else None))

    result = licenses.scan_licenses(make_documents_df(spark, enumerate(texts)))

    assert 3 < sum(best is None for _, best in expected) < len(texts) - 3
    assert_same_rows(result.select("doc_id", "dice"), expected)


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, data_root):
    result = queries.license_scan(spark, f"{data_root}/sf0.001")
    assert not re.search("Exchange|Python|Arrow|Pandas", executed_plan(result))
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    licensed_df = docs_df.where(
        "text RLIKE '(?i)licensed under|released under|rights reserved'"
    )
    assert_same_rows(
        [row[:1] for row in result.collect() if row.license],
        licensed_df.select("doc_id"),
    )


def test_edge_case_rows_and_templates(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (None, "Free to use!")])
    )
    templates = [
        ("A", "free to use"),
        ("B", "Free, to use"),
        ("short", "free"),
        ("none", None),
    ]
    result = licenses.scan_licenses(docs_df, templates)
    assert result.columns == docs_df.columns
    expected = [(doc_id, None, 0) for doc_id, _ in EDGE_CASE_ROWS] + [(None, "B", 1)]
    assert_same_rows(result.selectExpr("doc_id", "license", "size(matches)"), expected)


def test_empty_inputs_and_template_limit(spark):
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []
    assert (
        licenses.scan_licenses(make_documents_df(spark, [(1, "a b")]), [])
        .first()
        .matches
        == []
    )
    with pytest.raises(ValueError, match="at a time"):
        licenses.scan_licenses(make_documents_df(spark, []), [("huge", LONG_TEXT)] * 9)
