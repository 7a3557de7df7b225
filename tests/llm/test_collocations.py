"""Test frequent phrase and collocation mining against in-memory n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import frequent_phrases, queries
from quire.llm.collocations import mine_collocations, score_phrases
from quire.llm.frequent_phrases import PhraseCounts, PhraseMiner
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def count_ngrams(rows: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, percent: int = 100
) -> list[tuple]:
    counts = count_ngrams(rows)
    totals = Counter()
    subsumed = set()
    rows_by_lang = {}
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    for (lang, words), freq in candidates.items():
        subphrases = {words[i:j] for j in range(len(words) + 1) for i in range(j)} - {
            words
        }
        subsumed |= {
            (lang, part)
            for part in subphrases
            if 100 * freq >= percent * counts[lang, part]
        }
    for lang, words in candidates.keys() - subsumed:
        freq, total = counts[lang, words], totals[lang]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, split, *part_counts = min(
            (1000 * freq * total // (x * y), k, x, y) for k, x, y in splits
        )
        rows_by_lang.setdefault(lang, []).append(
            (" ".join(words), freq, *part_counts, total, score, split)
        )
    return [
        (lang, rank, *row)
        for lang, lang_rows in rows_by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
    ]


def generate_random_texts(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "￿",
        "𝔄",
        "new york",
        "x\xa0y",
        "one of a kind too",
    ]
    separators = [*" " * 20, "\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    return [
        (
            rng.choice(["en", "en", "de", "", "und", None]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(60))
            ),
        )
        for _ in range(count)
    ]


def make_texts_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.mark.parametrize(
    ("miner", "percent"),
    [(PhraseMiner(5), 100), (PhraseMiner(8, shard_windows=1_000), 60)],
)
def test_scores_and_ranks_match_reference_regardless_of_sharding(
    spark, in_several_tasks, miner, percent
):
    rows = generate_random_texts(percent, 300)
    expected = reference_collocations(rows, miner.min_count, percent)
    assert len(
        {(lang, freq, score) for lang, _, _, freq, *_, score, _ in expected}
    ) < len(expected)
    assert_same_rows(
        mine_collocations(make_texts_df(spark, rows), miner, percent), expected
    )


def test_counts_are_exact_with_skewed_bigram(spark):
    rng = random.Random(0)
    rows = [
        ("en", " ".join(f"of the w{rng.randrange(40)}" for _ in range(30)))
        for _ in range(90)
    ]
    miner = PhraseMiner(min_count=4, max_words=7, shard_windows=500, family_shards=2)

    phrases_df, totals_df = miner.count(make_texts_df(spark, rows))

    expected = [
        (lang, " ".join(w), n)
        for (lang, w), n in count_ngrams(rows, 7).items()
        if n >= 4
    ]
    assert_same_rows(phrases_df, expected)
    assert_same_rows(totals_df, [("en", 8_100)])


def test_local_support_threshold_is_proportional_to_shard_size():
    batch = pa.record_batch({"lang": ["en"], "text": ["a b." * 25 + "c d." * 24]})
    names = [
        column.split()[0] for column in frequent_phrases._PACKET_SCHEMA.split(", ")
    ]
    packets = pa.table(
        list(frequent_phrases._build_packets(batch, families=1, max_words=5)), names
    )

    def count_candidates(shards: int) -> int:
        shard = packets.append_column(
            "family_windows", [[shards * packets["windows"][0].as_py()]]
        )
        return len(frequent_phrases._find_locally_frequent(shard, min_count=100)[1])

    assert [count_candidates(shards) for shards in (3, 4, 5)] == [0, 3, 6]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**15 + 1
    left = 3 * 10**15 + 7
    right = 7 * 10**15 + 3
    total = 9 * 10**18 + 11
    rows = [("en", "x y", freq), ("en", "x", left), ("en", "y", right)]
    counts = PhraseCounts(
        spark.createDataFrame(rows, "lang string, phrase string, count long"),
        spark.createDataFrame([("en", total)], "lang string, words long"),
    )
    expected = (
        "en",
        "x y",
        freq,
        left,
        right,
        total,
        1000 * freq * total // (left * right),
        1,
    )
    assert_same_rows(score_phrases(counts), [expected])


def test_sample_corpus_matches_duckdb(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.TOP_COLLOCATIONS_SQL)
        columns = expected.columns
        rows = expected.fetchall()
    result = queries.top_collocations(spark, f"{data_root}/sf0.01")
    assert rows and result.columns == columns
    assert_same_rows(result, rows)


def test_handles_edge_case_rows(spark):
    conflicting_columns = {
        name: F.lit("mine") for name in ("phrase", "family", "shard", "count", "rank")
    }
    input_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumns(conflicting_columns)
    result = mine_collocations(
        input_df.withColumn("lang", F.lit(None)), PhraseMiner(min_count=2)
    )
    assert_same_rows(
        result, reference_collocations([(None, t) for _, t in EDGE_CASE_ROWS], 2)
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " . ")], [("en", "too rare")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(make_texts_df(spark, rows).coalesce(1)).collect() == []
