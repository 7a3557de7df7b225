"""Corpus-wide removal of exact and near-duplicate lines.

Each line gets a MinHash signature over its character shingles, using one-permutation hashing with
optimal densification (Shrivastava 2017), which costs one hash per shingle. Lines that share an LSH
band are candidates, and only their text is fetched to compute exact Jaccard similarity. Union-find
merges the verified pairs into connected components, and the first line of each component is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
)
from quire.llm.buckets import find_linked_components
from quire.llm.corpus import document_key
from quire.llm.jaccard import SetSimilarityGraph
from quire.llm.tasks import Columns, map_groups, map_text_batches
from quire.llm.union_find import STAR_SCHEMA, build_stars
from quire.operators.joins import join_on_keys
from quire.sources.scratch import delete_staged, stage

# Odd multipliers with well-distributed bits, for 32-bit hashing.
_STEP = np.uint32(0x9E3779B1)
_SCRAMBLE = np.uint32(0x85EBCA6B)
_EMPTY_BIN = np.iinfo(np.uint32).max
# Compute signatures on slices that fit in the CPU cache.
_SIGNATURE_SLICE_BYTES = 1 << 18
# Fixed per-line overhead, added to the character count when sizing blocks.
_LINE_WEIGHT = 100


@cache
def _build_probe_order(bins: int) -> np.ndarray:
    """Return a matrix whose column ``b`` is the probe sequence used to fill empty bin ``b``."""
    return np.argsort(mix64(np.arange(bins * bins)).reshape(bins, bins), axis=0)


def _densify(signatures: np.ndarray, bins: int) -> np.ndarray:
    densified = signatures.copy()
    empty = np.flatnonzero(signatures == _EMPTY_BIN)
    for probes in _build_probe_order(bins):
        if not len(empty):
            break
        bin_indices = empty % bins
        probed_values = densified[empty] = signatures[
            empty - bin_indices + probes[bin_indices]
        ]
        empty = empty[probed_values == _EMPTY_BIN]
    return densified


def _dense_encode(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values, returning their integer codes and the distinct count."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for detecting duplicate lines.

    Lines are lowercased and trimmed before comparison. A line shorter than a shingle is treated as
    a single shingle. A pair with similarity ``s`` becomes a candidate with probability about
    ``1 - (1 - s ** band_rows) ** bands``: by default 0.992 at the threshold and 0.9995 at 0.85.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 16
    band_rows: int = 6

    def _characters(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and bounds of the normalized lines, padded to shingle length."""
        lines = pc.utf8_rpad(
            pc.utf8_lower(pc.utf8_trim_whitespace(lines)), self.shingle_chars
        )
        encoded = "".join(lines.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        return np.frombuffer(encoded, np.uint32), sizes_to_bounds(
            pc.utf8_length(lines).to_numpy()
        )

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Compute one 64-bit key per LSH band for each line."""
        code_points, bounds = self._characters(lines)
        bins = self.bands * self.band_rows
        tail_length = self.shingle_chars - 1
        hashes = code_points * _STEP
        for offset in range(1, self.shingle_chars):
            hashes[:-offset] += code_points[offset:]
            hashes *= _STEP
        hashes ^= hashes >> 15
        hashes *= _SCRAMBLE
        bin_indices = np.repeat(np.arange(len(lines)) * bins, np.diff(bounds))
        bin_indices += (hashes >> 16) * bins >> 16
        hashes[
            concat_ranges(bounds[1:] - tail_length, np.full(len(lines), tail_length))
        ] = _EMPTY_BIN

        signatures = np.full(len(lines) * bins, _EMPTY_BIN, np.uint32)
        np.minimum.at(signatures, bin_indices, hashes)
        bands = _densify(signatures, bins).reshape(-1, self.bands, self.band_rows)
        multipliers = (mix64(np.arange(1, bins + 1)) | 1).reshape(
            self.bands, self.band_rows
        )
        return np.einsum("lbr,br->lb", bands, multipliers).view(np.int64)

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and a collision-free integer code for each shingle."""
        code_points, bounds = self._characters(lines)
        char_codes, alphabet_size = _dense_encode(code_points)
        codes, code_limit = char_codes, alphabet_size
        for offset in range(1, self.shingle_chars):
            if code_limit * alphabet_size >= 1 << 63:
                codes, code_limit = _dense_encode(codes)
            codes = codes[:-1] * alphabet_size + char_codes[offset:]
            code_limit = code_limit * alphabet_size
        counts = np.diff(bounds) - self.shingle_chars + 1
        codes, _ = _dense_encode(codes[concat_ranges(bounds[:-1], counts)])
        return bounds_to_row_indices(sizes_to_bounds(counts)), codes

    def link_groups(self, batch: pa.RecordBatch, group_bounds: np.ndarray) -> Columns:
        """Cluster each group's lines by exact Jaccard similarity and return star graph edges."""
        graph = SetSimilarityGraph(*self._shingles(batch["line"]), self.threshold)
        roots = np.concatenate(
            [graph.components(*span) for span in pairwise(group_bounds.tolist())]
        )
        items = batch["item"].to_numpy()
        return build_stars(items, items[roots])


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _has_content(line: Column) -> Column:
    return line.rlike(r"(?U)\S")


def _distinct_lines(documents: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's hash (``item``), ``buckets`` and first occurrence (``place``)."""

    def compute_buckets(batch: pa.RecordBatch) -> Columns:
        keys = similarity.band_keys(batch["line"])
        buckets = to_list_array(
            np.arange(len(batch) + 1) * similarity.bands, keys.ravel()
        )
        weights = pc.utf8_length(batch["line"]).to_numpy() + _LINE_WEIGHT
        return (
            batch["doc_id"],
            batch["digest"],
            batch["line_no"],
            batch["item"],
            weights,
            buckets,
        )

    keyed = documents.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    lines = keyed.select(
        "doc_id", "digest", F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    lines = lines.filter(_has_content(F.col("line"))).withColumn(
        "item", F.xxhash64("line")
    )
    schema = "doc_id long, digest long, line_no int, item long, weight int, buckets array<long>"
    bucketed = map_text_batches(
        lines, compute_buckets, schema, _SIGNATURE_SLICE_BYTES, "line"
    )
    location = F.struct(F.struct("doc_id", "digest").alias("key"), "line_no").alias(
        "place"
    )
    first_occurrence = F.min(F.struct(location, "weight", "buckets"))
    return (
        bucketed.groupBy("item")
        .agg(first_occurrence.alias("first"))
        .select("item", "first.*")
    )


def _candidate_groups(blocks: DataFrame) -> DataFrame:
    """Group items that share a block, using the block's minimum item as the ``pivot``.

    Similar lines share many bands. Blocks with the same pivot are merged so that their text is
    fetched and compared only once.
    """
    # A single numeric key lets Spark use radix sort. A hash collision only makes two blocks share
    # a pivot.
    keyed_blocks = blocks.select(
        F.xxhash64("bucket", "block").alias("cell"), "block", "item"
    )
    pivot = F.min("item").over(Window.partitionBy("cell"))
    pairs = keyed_blocks.select(pivot.alias("pivot"), "block", "item").filter(
        "item != pivot"
    )
    return pairs.selectExpr(
        "pivot", "block", "explode(array(pivot, item)) AS item"
    ).distinct()


def _with_line_text(
    candidates: DataFrame, lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add each candidate's ``line`` text, splitting each source document only once."""
    request = F.struct("pivot", "block", "item", "place.line_no")
    requests_by_doc = candidates.join(lines, "item").groupBy("place.key")
    requests_by_doc = requests_by_doc.agg(F.collect_list(request).alias("requests"))
    texts = join_on_keys(
        documents.select(document_key().alias("key"), "text"), requests_by_doc, ["key"]
    )
    doc_lines = texts.select(
        "requests", F.explode(F.array(_split_lines("text"))).alias("lines")
    )
    resolved = F.transform(
        "requests", lambda r: r.withField("line", F.get("lines", r["line_no"]))
    )
    return doc_lines.select(F.inline(resolved)).drop("line_no").distinct()


def remove_duplicate_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Deduplicate the lines of ``text`` across documents and add a ``removed_lines`` count.

    Each cluster of duplicates keeps its first line in the document with the lowest ``doc_id``
    (nulls first). Lines are split on line feeds, blank lines are always kept, and exact duplicates
    are identified by a 64-bit hash. No rows are dropped, even if their text becomes empty, and null
    text stays null. Rows with the same ID and text are treated as one document and get the same
    result. Other columns are preserved, but an existing ``removed_lines`` column is overwritten.
    Long texts and lines are not truncated, and empty input produces empty output.

    ``block_chars`` limits how much text from one bucket a task compares at a time.
    """
    lines = stage(_distinct_lines(documents, similarity))

    def find_links(blocks: DataFrame) -> DataFrame:
        candidates = _with_line_text(stage(_candidate_groups(blocks)), lines, documents)
        return map_groups(
            candidates, ["pivot", "block"], similarity.link_groups, STAR_SCHEMA, "line"
        )

    item_roots = find_linked_components(lines, find_links, block_chars)
    components = lines.join(item_roots, "item", "left").groupBy(
        F.coalesce("root", "item")
    )
    retained_lines = components.agg(F.min("place").alias("place")).groupBy("place.key")
    retained_lines = stage(
        retained_lines.agg(F.collect_list("place.line_no").alias("kept"))
    )
    delete_staged(lines)

    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    rows = rows.join(retained_lines, "key", "left").withColumn(
        "lines", _split_lines("row.text")
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~_has_content(line), i))
    )
    rows = rows.withColumn(
        "kept", F.sort_array(F.concat(F.nvl("kept", F.array()), blank_indices))
    )
    text = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    removed_count = F.nvl(F.array_size("lines") - F.array_size("kept"), F.lit(0))
    cleaned = (
        F.col("row").withField("text", text).withField("removed_lines", removed_count)
    )
    return rows.select(cleaned.alias("row")).select("row.*")
