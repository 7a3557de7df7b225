"""Small test corpora. All texts are synthetic and built from pseudo-words."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é", "ü")
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row item root bucket block group digest kept lines line removed_lines fingerprint score"
    " evidence matches license dice seeds words piece offset sequence_id ids host template chunks"
    " recipe training positive toxic odd.name"
).split()


def prose(seed: object, words: int = 40) -> str:
    """Generate deterministic random text with negligible overlap between seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


LONG_TEXT = prose("long", 150_000)

# Covers null and duplicate IDs, duplicate rows, and null, empty, blank and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, prose("twice")),
    (4, prose("twice")),
    (5, prose("one of two")),
    (5, prose("other of two")),
    (None, prose("without id")),
    (None, None),
    (6, LONG_TEXT),
    (7, "x" * 20_000),
    (8, "𝔄\x00\x01"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], parts: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, with at most ``parts`` partitions."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).coalesce(parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the minimum index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
