"""Test that invalid UTF-8 bytes are treated as U+FFFD. The corrupted texts are synthetic."""

from __future__ import annotations

import pytest

from quire.llm.collocations import mine_collocations
from quire.llm.decontamination import find_contamination
from quire.llm.exact_dedup import exact_duplicate_groups
from quire.llm.frequent_phrases import PhraseMiner
from quire.llm.jaccard_join import similar_groups
from quire.llm.katz import fit_katz, score_documents
from quire.llm.licenses import scan_licenses
from quire.llm.line_dedup import remove_duplicate_lines
from quire.llm.periodic_runs import find_periodic_runs
from quire.llm.quality import fit_quality, score_quality
from quire.llm.queries import checksummed_pieces
from quire.llm.simhash import fingerprinted
from quire.llm.site_templates import extract_main_text
from quire.llm.token_blocks import encode_corpus
from quire.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import prose

INVALID_UTF8_TEXT = prose(0).encode() + b" caf\xe9 \xff " + prose(1).encode()
TEXTS = [INVALID_UTF8_TEXT, INVALID_UTF8_TEXT + b"!", b"\x80", b"Cut \xc3", b"", None]


def language_model(rows):
    corpus = encode_corpus(rows)
    return score_documents(corpus, fit_katz(corpus, order=1))


OPERATORS = {
    "collocations": lambda df: mine_collocations(
        df.selectExpr("text", "'en' AS lang"), PhraseMiner(min_count=2)
    ),
    "contamination": lambda df: find_contamination(df, df.toDF("item_id", "text")),
    "exact": exact_duplicate_groups,
    "jaccard": similar_groups,
    "language model": language_model,
    "licences": scan_licenses,
    "lines": remove_duplicate_lines,
    "pages": lambda df: extract_main_text(
        df.selectExpr("doc_id AS page_id", "'//one.example' AS url", "text AS html")
    ),
    "quality": lambda df: score_quality(df, fit_quality(df, df.limit(0))),
    "runs": find_periodic_runs,
    "simhash": fingerprinted,
    "tokens": checksummed_pieces,
    "toxicity": lambda df: score_toxicity(
        df, fit_toxicity(df, df.selectExpr("doc_id", "0 AS toxic"))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_treated_as_replacement_character(spark, name):
    def run_operator(texts):
        binary_df = spark.createDataFrame(
            enumerate(texts), "doc_id long, text binary"
        ).coalesce(1)
        unvalidated_df = binary_df.selectExpr("doc_id", "string(text) AS text")
        return sorted(OPERATORS[name](unvalidated_df).drop("text").collect())

    sanitized_texts = [
        text and text.decode(errors="replace").encode() for text in TEXTS
    ]
    assert run_operator(TEXTS) == run_operator(sanitized_texts)
