"""Exact deduplication by content-defined chunking, using only built-in Spark expressions.

Chunk boundaries depend on the content, so a shared passage yields the same chunks at any offset.
Chunks are identified by a hash and checked for collisions: distinct chunks are shuffled once, and
any that share a hash are disambiguated by a variant number. Documents are then compared by their
recipes, the ordered lists of these chunk ids. Full texts are read in place and are neither shuffled
nor copied to scratch space.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.columns import with_columns_no_pushdown
from quire.operators.joins import lookup, semi_join
from quire.sources.scratch import stage

# A segment (unit) ends at the next full stop or line feed, or after 1,024 characters without one.
_SEGMENT_PATTERN = r"[^.\n]{1,1024}+[.\n]?|[.\n]"
# A chunk ends after a segment whose hash is a multiple of _MEAN_UNITS, or after _MAX_UNITS segments.
_MEAN_UNITS, _MAX_UNITS = 16, 128


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def with_chunks(texts: DataFrame) -> DataFrame:
    """Add a ``chunks`` column of content-defined chunks that concatenate to ``text``."""
    segmented = with_columns_no_pushdown(
        texts, units=F.regexp_extract_all("text", F.lit(_SEGMENT_PATTERN), 0)
    )
    chunk_ends = F.expr(
        f"""array_compact(transform(units, (unit, i) ->
            if(pmod(xxhash64(unit), {_MEAN_UNITS}) = 0 OR i + 1 = size(units), i + 1, null)))"""
    )
    chunks = F.expr(
        f"""flatten(transform(ends, (last, i) -> transform(
            sequence(nvl(get(ends, i - 1), 0) + 1, last, {_MAX_UNITS}),
            first -> concat_ws('', slice(units, first, least({_MAX_UNITS}, last - first + 1))))))"""
    )
    return (
        with_columns_no_pushdown(segmented, ends=chunk_ends)
        .withColumn("chunks", chunks)
        .drop("units", "ends")
    )


def _chunk_documents(documents: DataFrame, hash_bits: int) -> DataFrame:
    """Return each normalised text's SHA-256 digest, ``chunks`` and chunk hashes (``recipe``)."""
    normalised = documents.select("doc_id", F.nvl("text", F.lit("")).alias("raw"))
    normalised = with_columns_no_pushdown(normalised, text=lower_ascii(F.col("raw")))
    return with_chunks(normalised).selectExpr(
        "doc_id",
        "sha2(text, 256) AS text_sha256",
        "chunks",
        f"transform(chunks, c -> shiftrightunsigned(xxhash64(c), {64 - hash_bits})) AS recipe",
    )


def _explode_chunks(documents: DataFrame, hash_bits: int) -> DataFrame:
    hashed_chunk = F.posexplode(F.arrays_zip("recipe", "chunks")).alias(
        "place", "named"
    )
    exploded = _chunk_documents(documents, hash_bits).select(
        "text_sha256", hashed_chunk
    )
    return exploded.selectExpr(
        "text_sha256", "place", "named.recipe AS hash", "named.chunks AS chunk"
    )


def _resolve_hash_collisions(
    documents: DataFrame, recipes: DataFrame, hash_bits: int
) -> DataFrame:
    """Return, per text, the position and variant number of each chunk with a colliding hash."""
    distinct_chunks = (
        _explode_chunks(documents, hash_bits).select("hash", "chunk").distinct()
    )
    collisions = stage(
        distinct_chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    doc_hashes = recipes.select("doc_id", F.explode("recipe").alias("hash"))
    affected_ids = stage(
        doc_hashes.join(collisions, "hash", "left_semi").select("doc_id")
    )
    affected_chunks = _explode_chunks(
        semi_join(documents, affected_ids, ["doc_id"]), hash_bits
    )
    affected_chunks = stage(
        affected_chunks.join(collisions, "hash", "left_semi").distinct()
    )
    variant = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    chunk_variants = (
        affected_chunks.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    variants = F.sort_array(F.collect_list(F.struct("place", "variant"))).alias(
        "variants"
    )
    return (
        lookup(affected_chunks, chunk_variants, ["hash", "chunk"])
        .groupBy("text_sha256")
        .agg(variants)
    )


def exact_duplicate_groups(documents: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, treating null as empty.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and the chunk hashes as
    ``recipe``. Exactly one row per group is kept, even if ids are duplicated or null. Other
    columns are ignored. Fewer ``hash_bits`` cause more collisions but never change the grouping.
    Long texts are not truncated, and empty input gives an empty result.

    The input is read twice, and once more if hashes collide, so it should be a materialised table.
    """
    texts = documents.select("doc_id", "text")
    recipes = _chunk_documents(texts, hash_bits).drop("chunks")
    recipes = stage(recipes.withColumn("row", F.monotonically_increasing_id()))
    recipes = lookup(
        recipes,
        stage(_resolve_hash_collisions(texts, recipes, hash_bits)),
        ["text_sha256"],
    )

    groups = recipes.groupBy("recipe", "variants").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return lookup(recipes, groups, ["recipe", "variants"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
        "recipe",
    )
