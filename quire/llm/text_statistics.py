"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quire.llm.arrays import mix64, bounds_to_row_indices, count_value_pairs
from quire.llm.words import TokenizedTexts, split_words, texts_to_bytes

# Byte classes whose fractions are measured. Lowercase letters and non-ASCII bytes are not counted.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SHORT_WORD, _LONG_WORD = 3, 15


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, bounds = texts_to_bytes(texts)
    num_classes = len(_BYTE_CLASSES)
    class_ids = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    positions = np.flatnonzero(class_ids < num_classes)
    flat_indices = (
        bounds_to_row_indices(np.searchsorted(positions, bounds)) * num_classes
        + class_ids[positions]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(np.diff(bounds), 1)[:, None]


def compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts | None = None
) -> np.ndarray:
    """Return one row of length, byte class, word shape and repetition features per text.

    Pass ``words`` if the texts are already tokenized.
    """
    words = words or split_words(texts)
    token_rows = bounds_to_row_indices(words.bounds)
    token_counts = np.diff(words.bounds)

    def average_per_word(
        row_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts)) / np.maximum(token_counts, 1)

    word_rows, word_ids, word_freqs = count_value_pairs(token_rows, words.codes)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_features = [np.log(lengths), lengths <= _SHORT_WORD, lengths >= _LONG_WORD]
    for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title):
        word_features.append(predicate(words.vocabulary).to_numpy(zero_copy_only=False))
    max_word_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freqs, word_rows, word_freqs)

    bigram_ends = np.flatnonzero(token_rows[1:] == token_rows[:-1]) + 1
    left = words.codes[bigram_ends - 1].astype(np.int64)
    right = words.codes[bigram_ends]
    bigram_ids = (
        pa.array(mix64(left << 32 | right)).dictionary_encode().indices.to_numpy()
    )
    bigram_rows, _, bigram_freqs = count_value_pairs(
        token_rows[bigram_ends], bigram_ids
    )
    return np.column_stack(
        [
            np.log1p(token_counts),
            _byte_class_fractions(texts),
            *(
                average_per_word(word_rows, word_freqs * feature[word_ids])
                for feature in word_features
            ),
            average_per_word(word_rows),
            max_word_freqs / np.maximum(token_counts, 1),
            average_per_word(token_rows[bigram_ends], left == right),
            average_per_word(bigram_rows, bigram_freqs - 1),
        ]
    )


STATISTIC_COUNT = compute_text_statistics(pa.array([""])).shape[1]
