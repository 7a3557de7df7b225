"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.collocations import mine_collocations
from quire.llm.corpus import in_fold, read_corpus_table
from quire.llm.decontamination import find_contamination
from quire.llm.exact_dedup import exact_duplicate_groups
from quire.llm.frequent_phrases import PhraseMiner
from quire.llm.jaccard_join import similar_groups
from quire.llm.katz import fit_katz, score_documents
from quire.llm.licenses import scan_licenses
from quire.llm.line_dedup import remove_duplicate_lines
from quire.llm.packing import VectorBestFit, pack_pieces
from quire.llm.periodic_runs import RunFinder, find_periodic_runs, strongest_run
from quire.llm.quality import fit_quality, featurize_corpus, score_quality
from quire.llm.shingle_sets import ShingleConfig
from quire.llm.simhash import find_near_duplicate_groups
from quire.llm.site_templates import extract_main_text
from quire.llm.token_blocks import encode_corpus
from quire.llm.tokens import tokenize_into_chunks
from quire.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
PACKER = VectorBestFit(max_tokens=2048)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
COLLOCATIONS_PER_LANGUAGE = 2000

# DuckDB SQL equivalent of ``exact_dedup``.
EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

# DuckDB SQL equivalent of ``top_collocations``.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, array_to_string(words[start:start + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 6) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL HAVING f >= 100
),
parts AS (
    SELECT lang, phrase, size, f, first, last,
        array_to_string(string_split(phrase, ' ')[first:last], ' ') AS part
    FROM frequent, range(1, 6) firsts(first), range(1, 6) lasts(last)
    WHERE first <= last AND last <= size AND last - first + 1 < size
),
weakest AS (
    SELECT head.lang, head.phrase, head.f AS a, l.f AS l, r.f AS r, n,
        (1000::HUGEINT * head.f * n // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM parts head
    JOIN frequent l ON l.lang = head.lang AND l.phrase = head.part
    JOIN frequent r ON r.lang = head.lang AND r.phrase = head.phrase[length(head.part) + 2:]
    JOIN totals ON totals.lang = head.lang
    WHERE head.first = 1 AND NOT EXISTS (
        FROM parts longer
        WHERE longer.lang = head.lang AND longer.part = head.phrase AND longer.f >= head.f
    )
    QUALIFY row_number() OVER (PARTITION BY head.lang, head.phrase ORDER BY score, head.last) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _label_is_held_out() -> Column:
    return in_fold(0, 5)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_label_is_held_out())


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = _label_is_held_out().alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted, *extra_columns)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, excluding the 20% holdout."""
    return fit_toxicity(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with its ``ids`` and their CRC-32."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks_df = tokenize_into_chunks(
        documents, str(tokenizer_path), PACKER.max_tokens, END_OF_DOCUMENT, by_word=True
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the benchmark items that it contains, even in a different order."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark_df)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "template_subtrees")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its most similar labelled examples."""
    scored_df = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored_df, TOXICITY_THRESHOLD, "evidence")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a sequence of at most 2,048 tokens."""
    return pack_pieces(
        checksummed_pieces(_read_texts(spark, data_dir)).drop("ids"), PACKER
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    return remove_duplicate_lines(_read_texts(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching passages."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "license", "dice", "matches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without negative labels."""
    texts = _read_texts(spark, data_dir)
    trusted = _read_training_labels(spark, data_dir).filter("quality = 1")
    corpus = featurize_corpus(texts)
    return _select_predictions(
        score_quality(corpus, fit_quality(corpus, trusted)), QUALITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a bigram model trained on 6/7 of the corpus."""
    held_out = in_fold(2, 7)
    corpus = encode_corpus(_read_texts(spark, data_dir), training=~held_out)
    model = fit_katz(corpus, order=2)
    return score_documents(corpus, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.estimator.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_duplicate_groups(_read_texts(spark, data_dir)).drop("recipe")


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count, strongest run, and digests of its runs and collapsed text."""
    finder = RunFinder(min_words=24, min_repeats=3)
    runs_df = find_periodic_runs(
        documents.select("doc_id", "text"), finder, keep_text=False
    )
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return runs_df.withColumn("strongest", strongest_run(F.col("runs"))).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to five words in each language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ranked_df = mine_collocations(documents, PhraseMiner(min_count=100, max_words=5))
    return ranked_df.filter(F.col("rank") <= COLLOCATIONS_PER_LANGUAGE).drop("cut")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its connected component of similar documents.

    Documents are linked when their four-word shingles have a Jaccard similarity of at least 0.85.
    """
    return similar_groups(
        _read_texts(spark, data_dir), ShingleConfig(4, Fraction(85, 100))
    )
