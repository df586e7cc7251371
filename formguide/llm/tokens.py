"""Tokenize documents and split them into pieces that each fit in one sequence."""

import os
import re
import struct
import weakref
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from formguide.llm.expressions import text_or_empty
from formguide.llm.words import split_words
from formguide.llm.workers import (
    Batches,
    expand_runs,
    map_batches,
    lengths_to_offsets,
    text_slices,
)

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40

# Latin-1 letters followed by punctuation, excluding characters that start a contraction or a special token.
_PLAIN_WORD = re.compile('([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?"#$%&()*+/=@^~-]*)')


@dataclass(frozen=True)
class Encoding:
    """Tokenizer settings: the path to a ``tokenizers`` file and the end-of-document token id.

    Set ``word_by_word`` only if the tokenizer drops whitespace and encodes each run of letters or punctuation
    independently. Each distinct word is then encoded once per worker, which produces the same ids much faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False


def word_bpe(end_id: int, directory: str | None = None) -> Encoding:
    """Return the encoding for the lowercasing word BPE tokenizer in ``directory`` (default: ``TOKENIZER_DIR``)."""
    return Encoding(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id,
        True,
    )


class Pieces(NamedTuple):
    """A batch of consecutive document pieces, with their token ids concatenated into one flat array."""

    doc_id: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    ids: np.ndarray


class _Encoder:
    """Tokenizer wrapper with a bounded cache of packed token ids per word.

    The cache is stored in two Arrow arrays, which use far less memory than the equivalent Python objects.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())

    @cached_property
    def alphabet(self) -> dict[int, str]:
        """Map each plain character to its normalized, pre-tokenized form. Those steps cost far more than BPE merges."""
        normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            cp: pre_tokenize(normalize(chr(cp)))[0][0]
            for cp in range(256)
            if _PLAIN_WORD.fullmatch(chr(cp))
        }

    def whole_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        runs = split_words(
            pc.replace_substring_regex(
                words.vocabulary, f"^{_PLAIN_WORD.pattern}$", r"\1 \2"
            )
        )
        parts = pa.LargeListArray.from_arrays(
            runs.offsets, self._packed_ids(runs.vocabulary).take(runs.codes)
        )
        _, offsets_buf, data_buf = (
            pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
            .take(words.codes)
            .buffers()
        )
        offsets = (
            np.frombuffer(offsets_buf, np.int64)[words.offsets] // ID_TYPE.itemsize
        )
        return np.frombuffer(data_buf or b"", ID_TYPE, offsets[-1]), offsets

    def _packed_ids(self, vocabulary: pa.Array) -> pa.Array:
        """Return the packed token ids for each distinct word, tokenizing only the cache misses."""
        vocabulary = vocabulary.cast(pa.large_string())
        vocab_indices = pc.index_in(self.known_words, vocabulary)
        hits = vocab_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(vocabulary)), hits)
        words = vocabulary.take(misses)
        ids = pa.array(
            [self._encode(word) for word in words.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        packed = pa.concat_arrays(
            [self.known_ids.filter(vocab_indices.is_valid()), ids]
        )

        # Frequent words tend to appear first, so skip new words instead of evicting once the cache is full.
        free_slots = _REMEMBERED_WORDS - len(self.known_words)
        if len(
            to_cache := np.flatnonzero(
                pc.utf8_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )[:free_slots]
        ):
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, words.take(to_cache)]),
                pa.concat_arrays([self.known_ids, ids.take(to_cache)]),
            )
        return packed.take(np.argsort(np.concatenate([hits, misses])))

    def _encode(self, word: str) -> bytes:
        """Encode a word as packed token ids, using a fast path for a run of plain letters or plain punctuation."""
        if _PLAIN_WORD.fullmatch(word):
            return _pack_ids(
                [token.id for token in self.merge(word.translate(self.alphabet))]
            )
        return _pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _shared_encoder(definition: Broadcast) -> _Encoder:
    """Return the encoder shared by a worker's tasks. It is released when the broadcast is garbage collected."""
    weakref.finalize(definition, _release_encoder)
    return _encoder(definition.value)


def _release_encoder() -> None:
    _encoder.cache_clear()
    # Return the tokenizer's many small allocations to the OS; the process would otherwise retain them.
    pa.system_memory_pool().release_unused()


def map_pieces(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int,
    func: Callable[[Iterator[Pieces]], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Tokenize ``text``, split documents every ``capacity`` tokens, and apply ``func`` to each partition's pieces."""
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(encoding.path).read_text(encoding="utf-8")
    )

    def iter_pieces(batches: Batches) -> Iterator[Pieces]:
        encoder = _shared_encoder(definition)
        encode = encoder.word_by_word if encoding.word_by_word else encoder.whole_texts
        for batch in text_slices(batches):
            ids, offsets = encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            row, piece = expand_runs(-(-doc_lengths // capacity))
            lengths = np.minimum(doc_lengths[row] - piece * capacity, capacity)
            yield Pieces(
                batch["doc_id"].to_numpy()[row],
                piece,
                lengths,
                np.insert(ids, offsets[1:], encoding.end_id),
            )

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna(subset="doc_id")
    return map_batches(texts, lambda batches: func(iter_pieces(batches)), schema)


def document_pieces(
    docs: DataFrame, encoding: Encoding, capacity: int, *, with_ids: bool = False
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``.

    The end token is appended to every document, so a null or empty text produces a single one-token piece.
    Only documents longer than ``capacity`` are split. The checksum covers the ids as little-endian uint32.
    Duplicate rows produce duplicate pieces, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """

    def to_record_batches(stream: Iterator[Pieces]) -> Batches:
        for pieces in stream:
            checksums = [
                zlib.crc32(ids)
                for ids in np.split(pieces.ids, np.cumsum(pieces.length)[:-1])
            ]
            columns = {
                "doc_id": pieces.doc_id,
                "piece": pieces.piece.astype(np.int32),
                "start": pieces.piece * capacity,
                "length": pieces.length,
                "ids_crc32": checksums,
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    lengths_to_offsets(pieces.length), pieces.ids.astype(np.int32)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_pieces(
        docs,
        encoding,
        capacity,
        to_record_batches,
        f"{schema}, ids array<int>" if with_ids else schema,
    )
