"""Split batches of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). Null texts produce no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))
