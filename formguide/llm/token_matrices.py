"""Export a corpus as packed token id matrices for training with variable-length attention.

Each task packs its own documents with best-fit decreasing, one bounded window at a time. Token ids are
never shuffled, and a window of thousands of sequences leaves only about one of them partially filled.
"""

import io
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from formguide.llm.tokens import ID_TYPE, Encoding, Pieces, map_pieces
from formguide.llm.workers import Batches, expand_runs, map_batches, lengths_to_offsets
from formguide.runtime import resolve_output_dir

_MATRIX_FIELDS = pa.schema(
    {
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.list_(pa.int32())),
        "doc_ids": pa.list_(pa.list_(pa.int64())),
        "pieces": pa.list_(pa.list_(pa.int32())),
    }
)
_SEGMENT_FIELDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "matrix_id": pa.int64(),
        "matrix_row": pa.int32(),
        "offset": pa.int64(),
        "positions_reset": pa.bool_(),
    }
)

# Each row holds a whole matrix, so use small row groups and pages to limit writer and reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


class CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity, for O(log capacity) best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence)
        self._set(remaining, remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        sequence = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return sequence, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack ``lengths`` and return the indices assigned to each sequence. Equal lengths keep their input order."""
    tree, sequences = CapacityTree(capacity), []
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequence, remaining = tree.take(lengths[index]) or (len(sequences), capacity)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(index)
        tree.add(sequence, remaining - lengths[index])
    return sequences


def write_token_matrices(
    docs: DataFrame,
    encoding: Encoding,
    output: str | None = None,
    *,
    capacity: int = 2048,
    matrix_rows: int = 32,
    window_tokens: int = 8_000_000,
) -> DataFrame:
    """Pack all documents into Parquet files in the new directory ``output`` and return a DataFrame that reads them.

    Each row is one matrix of up to ``matrix_rows`` sequences, with a unique ``matrix_id``:

    * ``input_ids`` and ``position_ids`` are ``.npy`` blobs of shape (sequences, capacity); see ``load_matrix``.
      Positions reset to 0 for every piece. Padding uses the end token id and position 0.
    * ``cu_seqlens`` holds each sequence's cumulative piece lengths, from 0 to the start of its padding.
    * ``doc_ids`` and ``pieces`` give each piece's document and index, so that documents can be reconstructed.

    A null or empty text produces only the end token. Documents longer than ``capacity`` are split, not truncated.
    Duplicate rows are all written, rows with a null ``doc_id`` are dropped, and other columns are ignored. Empty
    input returns an empty DataFrame.
    """

    def pack_partition(stream: Iterator[Pieces]) -> Batches:
        for window in _iter_windows(stream, window_tokens):
            offsets = lengths_to_offsets(window.length)
            for sequences in batched(
                best_fit_decreasing(window.length.tolist(), capacity), matrix_rows
            ):
                yield _build_matrix_batch(
                    window, offsets, sequences, capacity, encoding.end_id
                )

    matrices = map_pieces(
        docs, encoding, capacity, pack_partition, from_arrow_schema(_MATRIX_FIELDS)
    )
    output_dir = resolve_output_dir(docs.sparkSession, output)
    matrices_with_id = matrices.select(
        monotonically_increasing_id().alias("matrix_id"), "*"
    )
    matrices_with_id.write.options(**_PARQUET_OPTIONS).parquet(output_dir)
    return docs.sparkSession.read.schema(matrices_with_id.schema).parquet(output_dir)


def load_matrix(npy_bytes: bytes) -> np.ndarray:
    """Deserialize an ``input_ids`` or ``position_ids`` value. The dtype is uint16, or uint32 if values need it."""
    return np.load(io.BytesIO(npy_bytes))


def stored_pieces(matrices: DataFrame) -> DataFrame:
    """Audit written matrices, returning one row per piece with its location, checksum and position reset flag."""

    def unpack_matrices(batches: Batches) -> Batches:
        for batch in batches:
            for index in range(len(batch)):
                (matrix,) = batch.slice(index, 1).to_pylist()
                yield pa.RecordBatch.from_struct_array(
                    pa.array(_iter_segments(matrix), pa.struct(_SEGMENT_FIELDS))
                )

    return map_batches(matrices, unpack_matrices, from_arrow_schema(_SEGMENT_FIELDS))


def _iter_windows(stream: Iterator[Pieces], window_tokens: int) -> Iterator[Pieces]:
    buffer: list[Pieces] = []
    for pieces in stream:
        if sum(len(part.ids) for part in buffer) >= window_tokens:
            yield Pieces(*map(np.concatenate, zip(*buffer)))
            buffer = []
        buffer.append(pieces)
    if buffer:
        yield Pieces(*map(np.concatenate, zip(*buffer)))


def _build_matrix_batch(
    window: Pieces,
    offsets: np.ndarray,
    sequences: tuple[list[int], ...],
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    piece_indices = np.concatenate(sequences)
    cu_seqlens = [lengths_to_offsets(window.length[sequence]) for sequence in sequences]
    token_mask = np.arange(capacity) < np.array([[bounds[-1]] for bounds in cu_seqlens])
    run_index, position = expand_runs(window.length[piece_indices])
    ids = np.full(token_mask.shape, pad_id, ID_TYPE)
    positions = np.zeros(token_mask.shape, ID_TYPE)
    ids[token_mask], positions[token_mask] = (
        window.ids[offsets[piece_indices][run_index] + position],
        position,
    )
    matrix = {
        "input_ids": _serialize_matrix(ids),
        "position_ids": _serialize_matrix(positions),
        "cu_seqlens": [bounds.tolist() for bounds in cu_seqlens],
        "doc_ids": [window.doc_id[sequence].tolist() for sequence in sequences],
        "pieces": [window.piece[sequence].tolist() for sequence in sequences],
    }
    return pa.RecordBatch.from_pylist([matrix], _MATRIX_FIELDS)


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix.astype("<u2") if matrix.max() < 1 << 16 else matrix)
    return buffer.getvalue()


def _iter_segments(matrix: dict) -> Iterator[tuple]:
    ids = load_matrix(matrix["input_ids"])
    positions = load_matrix(matrix["position_ids"])
    capacity = ids.shape[1]
    for row, (bounds, doc_ids, pieces) in enumerate(
        zip(matrix["cu_seqlens"], matrix["doc_ids"], matrix["pieces"])
    ):
        for start, end, doc_id, piece in zip(bounds, bounds[1:], doc_ids, pieces):
            checksum = zlib.crc32(ids[row, start:end].astype(ID_TYPE))
            is_reset = np.array_equal(positions[row, start:end], np.arange(end - start))
            yield doc_id, piece, piece * capacity, end - start, checksum, matrix[
                "matrix_id"
            ], row, start, is_reset
