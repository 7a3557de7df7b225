"""Batch tokenization of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quire.llm.arrays import sizes_to_bounds

_ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())
_SYMBOLS_TO_SPACES = bytes.maketrans(_ASCII_SYMBOLS, b" " * len(_ASCII_SYMBOLS))
_OTHER_SYMBOLS = r"[^\x00-\x7f\pL\pM\pN]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def texts_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as concatenated UTF-8 bytes plus offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def bytes_to_texts(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``texts_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace without normalizing. Nulls are treated as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    bounds = sizes_to_bounds(non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words. Nulls are treated as empty."""
    data, bounds = texts_to_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SYMBOLS, " ")
    )
    return split_words(bytes_to_texts(data.translate(_SYMBOLS_TO_SPACES), bounds))
