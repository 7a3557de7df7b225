"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory,
which provides the labels and the benchmark. All stages except the last return the ``documents``
schema and drop any extra columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.corpus import read_corpus_table
from quire.llm.decontamination import drop_contaminated
from quire.llm.line_dedup import remove_duplicate_lines
from quire.llm.packing import pack_pieces
from quire.llm.queries import (
    PACKER,
    TOXICITY_THRESHOLD,
    checksummed_pieces,
    toxicity_model,
)
from quire.llm.simhash import drop_near_duplicates
from quire.llm.toxicity import score_toxicity
from quire.sources.scratch import delete_staged, stage_result

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, based on the labelled examples in ``sf_dir``.

    The score depends only on the text, so duplicate rows get the same result. Null and empty
    texts are kept.
    """
    scored_df = score_toxicity(
        docs.select(COLUMNS), toxicity_model(spark, sf_dir), evidence=0
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Rows are kept even if all their lines are removed. Null text stays null, with ``n_chars`` 0.
    """
    deduped_df = remove_duplicate_lines(docs.select(COLUMNS))
    return deduped_df.withColumn("n_chars", F.expr("nvl(length(text), 0L)")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the row with the lowest id in each cluster.

    Exact duplicates share a cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that holds half of a benchmark item or more. Null and empty texts stay."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces and assign each piece a sequence and an offset.

    A null or empty text produces only the end token.
    """
    return pack_pieces(checksummed_pieces(docs), PACKER)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing and reading back each result.

    Once a stage's output is written, its intermediate tables and the previous output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_df = None
    for _, apply_stage in STAGES:
        docs = stage_result(apply_stage, spark, docs, sf_dir)
        if previous_df is not None:
            delete_staged(previous_df)
        previous_df = docs
    return docs
