"""Finding benchmark items in documents by greedy string tiling (Wise 1993).

A *seed* is a run of ``min_match`` words. One pass over the corpus keeps the stretches whose seeds
pass a bitmap of the benchmark's. A join on the seeds pairs them with items, and each pair that may
reach the threshold is tiled: the longest common runs are found with running Karp-Rabin hashes and
marked, again and again, without overlap. Tiles may lie in any order, so moving an item's sentences
or putting text between them does not hide it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
)
from quire.llm.corpus import document_key
from quire.llm.tasks import Columns, map_partitions, with_text_columns
from quire.llm.words import split_normalized_words
from quire.operators.joins import lookup, join_on_keys
from quire.sources.scratch import stage

_HASH_BASE = 0x9E3779B97F4A7C15
_INITIAL_SEARCH_LENGTH = 32
# The bitmap is capped at 32 MiB. Past the cap, false positives increase and the join removes them.
_BITS_PER_SEED, _MAX_BITS = 1024, 1 << 28
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"

# Maps the start offset of each word window to its hash.
Windows = dict[int, int]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of every window of ``length`` words."""
    num_windows = max(0, len(words) - length + 1)
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
    np.cumsum(words.view(np.uint64) * powers, out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    return ((prefix_sums[length:] - prefix_sums[:num_windows]) * inverse_powers).view(
        np.int64
    )


def _hash_untiled_windows(
    words: np.ndarray, untiled: np.ndarray, length: int
) -> Windows:
    """Hash the windows of ``length`` words that do not overlap a tile."""
    prefix_sums = sizes_to_bounds(untiled)
    starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
    return dict(zip(starts.tolist(), window_hashes(words, length)[starts].tolist()))


def _find_chain_ends(item: Windows, text: Windows, step: int) -> list[tuple[int, int]]:
    """Return sorted (shift, item start) for window matches that cannot be extended by ``step``."""
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for i, window_hash in item.items():
        starts_by_hash[window_hash][item.get(i + step)].append(i)
    ends = []
    for t, window_hash in text.items():
        for neighbour_hash, starts in starts_by_hash.get(window_hash, {}).items():
            if neighbour_hash is None or neighbour_hash != text.get(t + step):
                ends.extend((t - i, i) for i in starts)
    return sorted(ends)


def _find_maximal_matches(
    item: Windows, text: Windows, length: int
) -> list[tuple[int, int, int]]:
    """Return maximal chains of matching windows as a heap of (-length, item start, text start).

    Only chain ends are visited, which avoids quadratic cost when both sides repeat a word often.
    """
    chains = zip(_find_chain_ends(item, text, -1), _find_chain_ends(item, text, 1))
    return sorted((i - last - length, i, i + shift) for (shift, i), (_, last) in chains)


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, text start, length), longest first, then by start offsets.

    The arrays hold one integer per word. Hash matches are only candidates: the words are compared
    before a tile is added, and the usable parts of a rejected match are requeued.
    """
    item_untiled = np.ones(len(item), bool)
    text_untiled = np.ones(len(text), bool)
    tiles = []
    search_len = max(min_match, _INITIAL_SEARCH_LENGTH)
    while True:
        windows = _hash_untiled_windows(
            item, item_untiled, search_len
        ), _hash_untiled_windows(text, text_untiled, search_len)
        queue = _find_maximal_matches(*windows, search_len)
        while queue and item_untiled.any():
            neg_length, i, t = heapq.heappop(queue)
            item_span = slice(i, i - neg_length)
            text_span = slice(t, t - neg_length)
            if np.count_nonzero(item_untiled[item_span]) < search_len:
                continue
            match_mask = (
                item_untiled[item_span]
                & text_untiled[text_span]
                & (item[item_span] == text[text_span])
            )
            if match_mask.all():
                item_untiled[item_span] = text_untiled[text_span] = False
                tiles.append((i, t, -neg_length))
                continue
            for is_match, run in groupby(match_mask.tolist()):
                length = len(list(run))
                if is_match and length >= search_len:
                    heapq.heappush(queue, (-length, i, t))
                i, t = i + length, t + length
        if search_len == min_match:
            return tiles
        search_len = max(min_match, search_len // 2)


def _hash_words_and_seeds(texts: pa.Array, min_match: int) -> tuple[np.ndarray, ...]:
    """Return the word hashes, per-text bounds, seed hashes and seed start offsets of ``texts``."""
    words = split_normalized_words(texts)
    hashes = words.vocabulary_hashes().view(np.int64)[words.codes]
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_match + 1, 0)
    )
    return hashes, words.bounds, window_hashes(hashes, min_match)[starts], starts


def _encode_items(texts: pa.Array, min_match: int) -> Columns:
    words, bounds, seeds, starts = _hash_words_and_seeds(texts, min_match)
    return to_list_array(bounds, words), to_list_array(
        np.searchsorted(starts, bounds), seeds
    )


def _build_seed_bitmap(items: DataFrame, seed_count: int) -> np.ndarray:
    num_bits = min(_MAX_BITS, _BITS_PER_SEED << seed_count.bit_length())
    seed_bits = items.select(F.explode("seeds").alias("seed")).selectExpr(
        f"seed & {num_bits - 1} AS bit"
    )
    bitmap_bytes = seed_bits.groupBy(F.expr("bit DIV 8")).agg(
        F.expr("bit_or(shiftleft(1, int(bit % 8)))")
    )
    byte_idx, byte_values = (
        column.to_numpy() for column in bitmap_bytes.toArrow().columns
    )
    bitmap = np.zeros(num_bits // 8, np.uint8)
    bitmap[byte_idx] = byte_values
    return bitmap


def _find_candidate_spans(
    texts: pa.Array, bitmap: Broadcast, min_match: int, needed: int
) -> Columns:
    """Return each text's seeds that pass the bitmap, the words they cover and those words' offsets.

    Texts with fewer than ``needed`` covered words get empty lists.
    """
    words, bounds, seeds, starts = _hash_words_and_seeds(texts, min_match)
    bit_idx = seeds & len(bitmap.value) * 8 - 1
    hits = np.flatnonzero(bitmap.value[bit_idx >> 3] >> (bit_idx & 7) & 1)
    seeds = seeds[hits]
    starts = starts[hits]
    text_idx = bounds_to_row_indices(bounds)
    covered = np.unique(starts[:, None] + np.arange(min_match))
    is_candidate = np.bincount(text_idx[covered], minlength=len(texts)) >= needed
    covered = covered[is_candidate[text_idx[covered]]]
    seed_mask = is_candidate[text_idx[starts]]
    covered_bounds = np.searchsorted(covered, bounds)
    return (
        to_list_array(np.searchsorted(starts[seed_mask], bounds), seeds[seed_mask]),
        to_list_array(covered_bounds, words[covered]),
        to_list_array(covered_bounds, covered - bounds[text_idx[covered]]),
    )


def _select_probe_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Select the seeds used as each item's join keys, and the number of words they ``must_cover``.

    Boilerplate shared by many items would join every document containing it to all of those items.
    An item's most common seeds are therefore dropped, as long as they cover too few of its words to
    reach the threshold on their own.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    seeds_with_counts = lookup(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("uses")), ["seed"]
    )
    sorted_seeds = F.sort_array(F.collect_list(F.struct("start", "seed", "uses")))
    covering_seeds = (
        f"slice(seeds, greatest(1, word - {min_match - 1}), least(word, {min_match}))"
    )
    word_positions = f"sequence(1, size(seeds) + {min_match - 1})"
    word_uses = F.expr(
        f"sort_array(transform({word_positions}, word -> array_max({covering_seeds}.uses)), false)"
    )
    ranked = seeds_with_counts.groupBy("item", "needed").agg(
        sorted_seeds.alias("seeds")
    )
    ranked = ranked.withColumn("word_uses", word_uses).selectExpr(
        "item",
        "word_uses[needed - 1] AS most_uses",
        "needed + 1 - array_position(word_uses, word_uses[needed - 1]) AS must_cover",
        "seeds",
    )
    probe_seeds = ranked.selectExpr("* EXCEPT (seeds)", "inline(seeds)").filter(
        "uses <= most_uses"
    )
    return probe_seeds.groupBy("item", "must_cover", "seed").agg(
        F.count("*").alias("repeats")
    )


def _tile_pairs(batches: Iterator[pa.RecordBatch], min_match: int) -> Iterator[Columns]:
    for batch in batches:
        tilings, coverage = [], []
        for row in zip(batch["words"], batch["stretches"], batch["places"]):
            item, words, offsets = (cell.values.to_numpy() for cell in row)
            # Insert a zero sentinel between separate spans so that no tile crosses a gap.
            gaps = np.flatnonzero(np.diff(offsets) > 1) + 1
            tiles = greedy_string_tiling(item, np.insert(words, gaps, 0), min_match)
            offsets = np.insert(offsets, gaps, -1)
            tilings.append(
                [(i, int(offsets[t]), length) for i, t, length in sorted(tiles)]
            )
            coverage.append(sum(length for _, _, length in tiles) / len(item))
        yield batch["row"], batch["item_id"], coverage, tilings


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return each input row's ``key`` and its ``matches``, which is null if there are none."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    encode = partial(_encode_items, min_match=min_match)
    encoded = with_text_columns(
        benchmark.select("item_id", "text"),
        encode,
        "words array<long>, seeds array<long>",
    )
    items = stage(
        encoded.filter("size(seeds) > 0").selectExpr(
            "monotonically_increasing_id() AS item",
            f"int(ceil(size(words) * {threshold}D - 1e-9)) AS needed",
            "* EXCEPT (text)",
        )
    )
    seed_count, min_needed = items.agg(F.sum(F.size("seeds")), F.min("needed")).first()
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(items, seed_count or 0)
    )
    spans = with_text_columns(
        documents.select(document_key().alias("key"), "text"),
        partial(
            _find_candidate_spans,
            bitmap=bitmap,
            min_match=min_match,
            needed=min_needed or 1,
        ),
        "seeds array<long>, stretches array<long>, places array<long>",
        keep_text=False,
    )
    candidates = stage(spans.withColumn("row", F.monotonically_increasing_id()))

    seeds = candidates.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
    hits = seeds.join(stage(_select_probe_seeds(items, min_match)), "seed")
    hit_counts = hits.groupBy("row", "item", "must_cover").agg(
        F.sum("repeats").alias("hits")
    )
    pairs = hit_counts.filter(F.col("hits") * min_match >= F.col("must_cover"))
    pairs = join_on_keys(pairs, items.select("item", "item_id", "words"), ["item"])
    pairs = join_on_keys(
        pairs, candidates.filter("size(seeds) > 0").drop("key", "seeds"), ["row"]
    )
    tile = partial(_tile_pairs, min_match=min_match)
    tiled = map_partitions(
        pairs, tile, f"row long, item_id long, coverage double, tiles {_TILES_SCHEMA}"
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("coverage", "item_id", "tiles")), asc=False
    )
    matches = (
        tiled.filter(F.col("coverage") >= threshold)
        .groupBy("row")
        .agg(sorted_matches.alias("matches"))
    )
    return candidates.select("row", "key").join(matches, "row", "left").drop("row")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the best ``coverage`` and ``matches`` per input row.

    ``benchmark`` has ``item_id`` and ``text``. An item matches if tiles of at least ``min_match``
    words cover at least ``threshold`` of its words, ignoring case and punctuation. ``matches``
    lists those items by descending coverage, then descending id, with their tiles as word offsets.
    ``coverage`` is 0 if nothing matches. Texts and items that are null or shorter than
    ``min_match`` never match. Duplicate rows and rows with a null id are checked like any other,
    and extra columns are ignored. Long texts are not truncated, and empty input gives an empty
    result.
    """
    return _match_benchmark_items(
        documents, benchmark, min_match, threshold
    ).selectExpr(
        "key.doc_id",
        "matches IS NOT NULL AS contaminated",
        "nvl(matches[0].coverage, 0) AS coverage",
        "nvl(matches, array()) AS matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    contaminated = _match_benchmark_items(
        documents, benchmark, min_match, threshold
    ).filter("matches IS NOT NULL")
    keyed_rows = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    return keyed_rows.join(
        stage(contaminated.select("key").distinct()), "key", "left_anti"
    ).select("row.*")
