"""Test SimHash clustering against reference fingerprints and pairwise Hamming distances."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from quire.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    components,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ALL_BITS = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_sample_corpus_matches_reference(spark, data_root):
    rows = sorted(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    )
    fingerprints = [reference_simhash(row.text) for row in rows]
    roots = components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 3)
    expected = [
        (r.doc_id, f"{fp:016x}", rows[i].doc_id)
        for r, fp, i in zip(rows, fingerprints, roots)
    ]
    assert len(set(roots)) < len(rows)
    assert_same_rows(queries.simhash_groups(spark, f"{data_root}/sf0.001"), expected)


@pytest.mark.parametrize(("distance", "block_size"), [(0, 4096), (3, 12), (6, 4096)])
def test_clusters_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(300):
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints[:40]) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(enumerate(signed)), "n int, fingerprint long"
    ).coalesce(2)

    result = sorted(simhash.cluster_fingerprints(df, distance, block_size).collect())

    roots = [row.root for row in result]
    expected = components(fingerprints, lambda a, b: (a ^ b).bit_count() <= distance)
    assert [roots.index(root) for root in roots] == expected


def test_outliers_with_single_match_join_large_cluster_in_skewed_bucket(spark):
    rng, members = random.Random(0), [0]
    for _ in range(200):
        flipped_bits = rng.sample([*range(36, 48), *range(52, 63)], 3)
        members.append(members[-1] ^ sum(1 << bit for bit in flipped_bits))
    # Flip one bit in each of three segments so the only shared bucket holds the entire cluster.
    outliers = [
        member ^ sum(1 << segment + rng.randrange(4) for segment in (16, 32, 48))
        for member in members[::5]
    ]
    fingerprints = [*members, *outliers]
    df = spark.createDataFrame(
        list(enumerate(fingerprints)), "n int, fingerprint long"
    ).coalesce(2)

    result = sorted(simhash.cluster_fingerprints(df, block_size=16).collect())

    def is_similar(left: int, right: int) -> bool:
        return (left ^ right).bit_count() <= 3

    roots = [row.root for row in result]
    assert all(
        sum(is_similar(outlier, member) for member in set(members)) == 1
        for outlier in outliers
    )
    assert len(set(roots)) == 1
    assert [roots.index(root) for root in roots] == components(fingerprints, is_similar)


def test_pigeonring_chains_prune_pairs_that_share_a_segment():
    ring = simhash.Pigeonring(3)
    within_limit = 1 << 16 | 1 << 32
    second_over_limit = 3 << 16
    third_over_limit = 1 << 16 | 3 << 32
    differences = np.array(
        [within_limit, second_over_limit, third_over_limit], np.uint64
    )
    assert ring.viable(differences, np.zeros(3, int), ring.chain_masks()).tolist() == [
        0
    ]


def test_edge_case_rows(spark):
    short_rows = [
        (9, "Two words"),
        (10, "two\x0bWORDS"),
        (11, "É two"),
        (12, "é two"),
        (13, "a b c d"),
    ]
    rows = [*EDGE_CASE_ROWS, *short_rows]
    result = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    component_ids = [1, 1, 1, 4, 4, 5, 5, None, 1, 6, 7, 8, 9, 9, 11, 12, 13]
    assert_same_rows(
        [
            (doc_id, fingerprint & ALL_BITS, component)
            for doc_id, fingerprint, component in result
        ],
        [
            (doc_id, reference_simhash(text), component)
            for (doc_id, text), component in zip(rows, component_ids)
        ],
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other = prose(1, 2_000), prose(2)
    rows = [
        (None, text),
        (9, f"{text} more"),
        (3, text),
        (3, text),
        (None, other),
        (None, other),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        deduped_df,
        with_conflicting_columns(make_documents_df(spark, [(3, text), (None, other)])),
    )


def test_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
