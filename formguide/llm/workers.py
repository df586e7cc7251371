"""Helpers for running Arrow batch functions on executors with bounded batch sizes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formguide.runtime import hadoop_path, resolve_output_dir

Batches = Iterable[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[1]
_SLICE_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package through the shared directory, once per application, so executors can import it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    fs, path = hadoop_path(spark, f"{resolve_output_dir(spark)}.zip")
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(fs.makeQualified(path).toString())
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``.

    Also caps the session's Arrow batch size at a few slices, unless a limit is already configured. By default,
    a batch of documents takes tens of megabytes of off-heap memory in both the JVM and Python.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _SLICE_BYTES)
    return df.mapInArrow(func, schema)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose total weight, excluding the last row, is at most ``limit``."""
    if len(weights):
        bucket_ids = (np.cumsum(weights) - weights) // limit
        yield from pairwise(
            [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1).tolist(), len(weights)]
        )


def text_slices(
    batches: Batches, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes, target_bytes):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is already sorted by ``key`` so that no group spans multiple batches."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_index = np.repeat(np.arange(len(lengths)), lengths)
    return run_index, np.arange(len(run_index)) - lengths_to_offsets(lengths)[run_index]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of values in double precision. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums
