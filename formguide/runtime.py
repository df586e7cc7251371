"""Helpers for Spark session setup, shared storage, checkpointing and concurrent job submission."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from py4j.java_gateway import JavaObject
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4


def session_builder(app_name: str = "formguide") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Job results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formguide-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_dir(spark)}/formguide-{uuid.uuid4().hex}"
    )


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_state(spark: SparkSession, state: RDD) -> None:
    """Mark a loop's cached ``state`` for checkpointing. The next job saves it and truncates its lineage."""
    _ensure_checkpoint_dir(spark)
    state.checkpoint()


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect numeric or string aggregates in the same pass, avoiding an extra job.

    ``Observation`` is deliberately avoided. In Spark 4.1 it leaves the session unserializable, after which
    newly fitted logistic models cannot be applied.
    """
    observation_name = uuid.uuid4().hex
    observed = rows.observe(
        observation_name, *[expr.alias(name) for name, expr in metrics.items()]
    )
    materialized = materialize(observed)
    metric_values = (
        observed._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return materialized, {
        name: metric_values.get(index) for index, name in enumerate(metrics)
    }


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back so that Spark estimates their size from the files.

    A checkpoint retains its plan's size estimate. In a long loop, every join multiplies that estimate until
    query planning takes longer than execution.
    """
    output_dir = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item in a bounded thread pool so that short stages do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
