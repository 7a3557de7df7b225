"""Encode documents into chunks of token ids with a pretrained tokenizer."""

from __future__ import annotations

import re
import string
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quire.llm.arrays import sizes_to_bounds, to_list_array, bounds_to_row_indices
from quire.llm.tasks import SLICE_BYTES, Columns, map_text_batches
from quire.llm.words import split_words, texts_to_bytes, bytes_to_texts

ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 750_000
_WORDS_PER_CALL = 256
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and following punctuation to reduce the vocabulary size."""
    data, bounds = texts_to_bytes(texts)
    is_letter, is_punct = (
        np.frombuffer(data.translate(t), bool) for t in (_IS_LETTER, _IS_PUNCTUATION)
    )
    insert_positions = np.flatnonzero(is_letter[:-1] & is_punct[1:]) + 1
    spaced = np.insert(np.frombuffer(data, np.uint8), insert_positions, ord(" "))
    return bytes_to_texts(spaced, bounds + np.searchsorted(insert_positions, bounds))


class Encoder:
    """Encodes texts as packed token ids. As in the tokenizer, a literal special token is one id."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_token = "|".join(re.escape(token.content) for token in added_tokens)
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Return each word's packed ids, in a single call if the tokenizer marks word endings."""
        ids = self._ids(" ".join(words))
        end_offsets = (
            (np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
        ).tolist()
        if len(end_offsets) == len(words):
            packed = ids.tobytes()
            return [packed[start:end] for start, end in pairwise([0, *end_offsets])]
        return [self._ids(word).tobytes() for word in words]

    def by_text(self, texts: pa.Array) -> pa.Array:
        encoded = [self._ids(text or "").tobytes() for text in texts.to_pylist()]
        return pa.array(encoded, pa.binary())

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts like ``by_text``, caching the token ids of each distinct word."""
        if not self._added_token:
            return self._by_word(texts)
        # Encode texts with added tokens whole, since word splitting could break those tokens apart.
        has_added_token = pc.match_substring_regex(
            texts, f"(?i){self._added_token}"
        ).fill_null(False)
        return pc.replace_with_mask(
            self._by_word(texts),
            has_added_token,
            self.by_text(texts.filter(has_added_token)),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(_detach_punctuation(texts))
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, vocabulary), object, len(vocabulary))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)[
            cache_misses
        ]
        for indices in np.array_split(
            cache_misses[is_alpha], 1 + len(cache_misses) // _WORDS_PER_CALL
        ):
            ids[indices] = np.fromiter(
                self._word_ids(vocabulary[indices].tolist()), object
            )
        for index in cache_misses[~is_alpha]:
            ids[index] = self._ids(vocabulary[index]).tobytes()
        self._known.update(zip(vocabulary[cache_misses], ids[cache_misses]))
        encoded_words = pa.array(ids, pa.binary()).take(words.codes)
        return pc.binary_join(to_list_array(words.bounds, encoded_words), b"")


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _chunk_token_ids(doc_ids: pa.Array, encoded: pa.Array, max_tokens: int) -> Columns:
    lengths = pc.binary_length(encoded).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    bounds = sizes_to_bounds(-(-lengths // max_tokens))
    doc_indices = bounds_to_row_indices(bounds)
    chunk_indices = np.arange(len(doc_indices)) - bounds[doc_indices]
    chunk_sizes = np.minimum(
        lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    offsets = pa.py_buffer(
        (sizes_to_bounds(chunk_sizes) * ID_TYPE.itemsize).astype(np.int32)
    )
    ids = pa.Array.from_buffers(
        pa.binary(), len(chunk_sizes), [None, offsets, encoded.buffers()[2]]
    )
    return (
        doc_ids.take(doc_indices),
        chunk_indices,
        chunk_indices * max_tokens,
        chunk_sizes,
        ids,
    )


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into chunks of up to ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, packed as little-endian
    unsigned 32-bit integers. Null or empty text produces one chunk containing only ``end_id``.
    Duplicate rows and rows with null ids are encoded normally, and extra columns are ignored. Long
    texts are not truncated, and empty input returns no rows.

    ``tokenizer_path`` points to a ``tokenizers`` definition and is only read on the driver.
    ``by_word`` is much faster, but only correct for tokenizers that discard whitespace and split
    both on whitespace and between a letter and punctuation.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encoder = _get_encoder(broadcast_definition.value)
        encoded = (
            encoder.by_word(batch["text"])
            if by_word
            else encoder.by_text(batch["text"])
        )
        return _chunk_token_ids(
            batch["doc_id"],
            pc.binary_join_element_wise(encoded, end_bytes, b""),
            max_tokens,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        documents.select("doc_id", "text"), encode_batch, schema, 4 * SLICE_BYTES
    )
