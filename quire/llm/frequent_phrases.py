"""Exact frequent-phrase counting with the SON algorithm (Savasere, Omiecinski and Navathe 1995).

The baskets are sliding *windows*: each word plus the next few words. A phrase occurs once for each
window that starts with it. The windows are split into shards that fit in a task's memory.

1. Each shard is mined in full, with the minimum support scaled to its share of the windows. A phrase
   below that local support in every shard cannot reach the global support.
2. The union of the locally frequent phrases is the candidate set.
3. Every shard counts all candidates, and the counts are summed.

With a fixed support and a growing number of shards, the local support would drop to 1 and every
phrase would be a candidate. Phrases are therefore first hash-partitioned into *families* by their
first two words, and each family is mined from its own few shards. A small corpus is one family. A
family skewed by a very frequent bigram gets more shards, at a lower local support.

Candidates are sent to their family's shards as a bounded set of hashes (*marks*). A hash collision
only causes an extra phrase to be counted, because counts are keyed by the phrase text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import (
    sizes_to_bounds,
    factorize,
    to_list_array,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    run_bounds,
    count_value_pairs,
)
from quire.llm.sharded import pack_array, stage_packed, unpack
from quire.llm.tasks import SLICE_BYTES, Columns, map_large_groups, map_text_batches
from quire.llm.words import TokenizedTexts, split_words, texts_to_bytes, bytes_to_texts
from quire.operators.columns import union_by_name
from quire.operators.joins import join_on_keys
from quire.sources.scratch import delete_staged, stage

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_DELIMITER_MASK = bytes(byte in SEGMENT_DELIMITERS for byte in range(256))
_DELIMITERS_TO_SPACES = bytes.maketrans(
    SEGMENT_DELIMITERS, b" " * len(SEGMENT_DELIMITERS)
)
_TYPICAL_WORD_BYTES = 6
_PHRASE_HASH_BITS = 22
# A packet holds the compressed windows of one batch of texts for one family and language.
_PACKET_SCHEMA = (
    "family long, lang string, words long, windows long, text binary, shapes binary"
)


class PhraseCounts(NamedTuple):
    """``phrases`` has ``lang``, ``phrase`` and ``count``; ``totals`` has ``lang`` and ``words``."""

    phrases: DataFrame
    totals: DataFrame


def _tokenize_segments(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized segments, with A-Z lowercased, and each segment's source text index."""
    data, bounds = texts_to_bytes(pc.ascii_lower(texts))
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(data.translate(_DELIMITER_MASK), bool)
    )
    segment_bounds = np.sort(np.concatenate([bounds, delimiter_offsets]))
    segments = split_words(
        bytes_to_texts(data.translate(_DELIMITERS_TO_SPACES), segment_bounds)
    )
    return segments, np.searchsorted(bounds[:-1], segment_bounds[:-1], "right") - 1


def _build_packets(rows: pa.RecordBatch, families: int, max_words: int) -> Columns:
    """Pack a batch's windows into packets. Each unigram is its own window, weighted by its count."""
    segments, text_idx = _tokenize_segments(rows["text"])
    languages = rows["lang"].dictionary_encode()
    segment_idx = bounds_to_row_indices(segments.bounds)
    hashes = segments.vocabulary_hashes()
    lang_codes = languages.indices.to_numpy()[text_idx[segment_idx]]
    unigram_langs, unigrams, unigram_counts = count_value_pairs(
        lang_codes, segments.codes
    )
    remaining_words = segments.bounds[segment_idx + 1] - np.arange(len(segment_idx))
    starts = np.flatnonzero(remaining_words > 1)

    codes = np.concatenate([segments.codes, unigrams])
    keys = (
        np.concatenate(
            [mix64(hashes)[codes[starts]] + hashes[codes[starts + 1]], hashes[unigrams]]
        )
        >> 32
    )
    lang_codes = np.concatenate([lang_codes[starts], unigram_langs])
    order = np.argsort(lang_codes << 32 | keys.view(np.int64))
    sizes = np.concatenate(
        [np.minimum(remaining_words[starts], max_words), np.ones_like(unigrams)]
    )[order]
    weights = np.concatenate([np.ones_like(starts), unigram_counts])[order]
    starts = np.concatenate([starts, len(segment_idx) + np.arange(len(unigrams))])[
        order
    ]
    family_ids = (keys[order] * families >> 32).view(np.int64)
    lang_codes = lang_codes[order]

    empty, space = (pa.scalar(text, segments.vocabulary.type) for text in ("", " "))
    padded_words = pc.binary_join_element_wise(segments.vocabulary, empty, space)
    text, word_bounds = texts_to_bytes(
        padded_words.take(codes[concat_ranges(starts, sizes)])
    )
    bounds = run_bounds(lang_codes, family_ids)
    shapes = weights << 8 | sizes
    byte_ranges = pairwise(word_bounds[sizes_to_bounds(sizes)[bounds]])
    return (
        family_ids[bounds[:-1]],
        languages.dictionary.take(lang_codes[bounds[:-1]]),
        np.diff(sizes_to_bounds(weights * (sizes == 1))[bounds]),
        np.diff(bounds),
        [zstandard.compress(text[start:end], 1) for start, end in byte_ranges],
        [pack_array(shapes[start:end]) for start, end in pairwise(bounds)],
    )


class _PhraseLevel(NamedTuple):
    """Phrases of ``size`` words, each with an example ``window``, ``count`` and hash (``mark``)."""

    size: int
    window: np.ndarray
    count: np.ndarray
    mark: np.ndarray


class _Shard:
    """The windows decoded from one shard's packets."""

    def __init__(self, packets: pa.Table) -> None:
        texts = [zstandard.decompress(text) for text in packets["text"].to_pylist()]
        shapes = np.concatenate(
            [unpack(packed, np.int64) for packed in packets["shapes"].to_pylist()]
        )
        self._words = split_words(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        self._weight = shapes >> 8
        self._size = shapes & 0xFF
        self._start = sizes_to_bounds(self._size)[:-1]
        languages = packets["lang"].combine_chunks().dictionary_encode()
        self._languages = languages.dictionary
        self._language = np.repeat(
            languages.indices.to_numpy(), packets["windows"].to_numpy()
        )

    def __len__(self) -> int:
        return len(self._size)

    def phrases(
        self, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[_PhraseLevel]:
        """Count phrases by increasing length, pruning those that fail ``predicate(counts, marks)``."""
        window_idx = np.arange(len(self))
        phrase_ids = self._language
        hashes = np.zeros(len(self), np.uint64)
        word_hashes = self._words.vocabulary_hashes()
        for size in range(1, self._size.max() + 1):
            word_codes = self._words.codes[self._start[window_idx] + size - 1]
            keys, phrase_ids = factorize(phrase_ids.astype(np.int64) << 32 | word_codes)
            hashes = mix64(hashes[keys >> 32] + word_hashes[keys & 0xFFFFFFFF])
            marks = (hashes >> 64 - _PHRASE_HASH_BITS).astype(np.int32)
            # Skip the first word of a longer window: it is counted as a unigram in its own family.
            weights = self._weight[window_idx] * (size > 1 or self._size == 1)
            counts = np.bincount(phrase_ids, weights).astype(np.int64)
            selected = (counts > 0) & predicate(counts, marks)
            example_windows = np.empty(len(keys), np.int64)
            example_windows[phrase_ids] = window_idx
            yield _PhraseLevel(
                size, example_windows[selected], counts[selected], marks[selected]
            )
            can_extend = (self._size[window_idx] > size) & (
                size == 1 or selected[phrase_ids]
            )
            window_idx = window_idx[can_extend]
            phrase_ids = phrase_ids[can_extend]

    def spelled(self, level: _PhraseLevel) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Decode each phrase in ``level`` to its language, text and count."""
        sizes = np.full(len(level.window), level.size)
        vocabulary = self._words.vocabulary
        words = vocabulary.take(
            self._words.codes[concat_ranges(self._start[level.window], sizes)]
        )
        text = pc.binary_join(
            to_list_array(sizes_to_bounds(sizes), words.cast(pa.string())), " "
        )
        return (
            self._languages.take(self._language[level.window]),
            text,
            pa.array(level.count),
        )


def _find_locally_frequent(packets: pa.Table, min_count: int) -> Columns:
    shard = _Shard(packets)
    family = packets.select(["family", "family_windows"]).to_pylist()[0]
    local_support = -(-min_count * len(shard) // family["family_windows"])
    levels = shard.phrases(lambda counts, _: counts >= local_support)
    marks = np.concatenate([level.mark for level in levels])
    return np.full(len(marks), family["family"]), marks


def _count_candidates(rows: pa.Table) -> Columns:
    shard = _Shard(rows.filter(rows["marks"].is_null()))
    is_candidate = np.zeros(1 << _PHRASE_HASH_BITS, bool)
    is_candidate[pc.list_flatten(rows["marks"]).to_numpy()] = True
    levels = map(shard.spelled, shard.phrases(lambda _, marks: is_candidate[marks]))
    return [pa.chunked_array(column) for column in zip(*levels)]


@dataclass(frozen=True)
class PhraseMiner:
    """Finds phrases of 1 to ``max_words`` words occurring at least ``min_count`` times per language.

    ``shard_windows`` bounds a task's memory, and ``family_shards`` is the number of shards in a
    typical family. Neither affects the result.
    """

    min_count: int = 100
    max_words: int = 5
    shard_windows: int = 500_000
    family_shards: int = 4

    def __post_init__(self) -> None:
        if self.min_count < 1 or not 2 <= self.max_words <= 0xFF:
            raise ValueError("min_count must be positive, and max_words from 2 to 255")

    def _windows(self, documents: DataFrame) -> tuple[DataFrame, int]:
        """Return the staged packets and the number of families."""
        total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_families = 1 + total_bytes // (
            _TYPICAL_WORD_BYTES * self.shard_windows * self.family_shards
        )
        language = F.nvl(
            F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
        )
        texts = documents.select(language.alias("lang"), "text")
        build_packets = partial(
            _build_packets, families=num_families, max_words=self.max_words
        )
        packets = map_text_batches(
            texts, build_packets, _PACKET_SCHEMA, 4 * SLICE_BYTES
        )
        return (
            stage_packed(packets.withColumn("packet", F.monotonically_increasing_id())),
            num_families,
        )

    def count(self, documents: DataFrame) -> PhraseCounts:
        """Count the frequent phrases and total words in ``text`` for each ``lang``.

        Texts are split into segments at ``SEGMENT_DELIMITERS``, then into words at spaces and tabs,
        with A-Z lowercased. Occurrences may overlap. The input is read twice.
        """
        packets, num_families = self._windows(documents)
        family_sizes = stage(
            packets.groupBy("family").agg(F.sum("windows").alias("family_windows"))
        )
        shards_per_family = F.ceil(F.col("family_windows") / self.shard_windows)
        shard_id = F.col("family") + num_families * F.pmod(
            F.xxhash64("packet"), shards_per_family
        )
        sharded = join_on_keys(packets, family_sizes, ["family"]).withColumn(
            "shard", shard_id
        )
        num_shards = family_sizes.agg(F.sum(shards_per_family)).first()[0] or 0

        def map_shards(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
            return map_large_groups(rows, F.col("shard"), num_shards, func, schema)

        mine_shard = partial(_find_locally_frequent, min_count=self.min_count)
        locally_frequent = map_shards(sharded, mine_shard, "family long, mark int")
        candidates = stage(
            locally_frequent.groupBy("family").agg(F.collect_set("mark").alias("marks"))
        )
        shard_candidates = join_on_keys(
            sharded.select("family", "shard").distinct(), candidates, ["family"]
        )
        schema = "lang string, phrase string, count long"
        shard_counts = map_shards(
            union_by_name([sharded, shard_candidates]), _count_candidates, schema
        )
        global_counts = shard_counts.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        result = PhraseCounts(
            stage(global_counts.filter(F.col("count") >= self.min_count)),
            stage(packets.groupBy("lang").agg(F.sum("words").alias("words"))),
        )
        for table in (packets, family_sizes, candidates):
            delete_staged(table)
        return result
