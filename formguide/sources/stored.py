"""Parquet output tables that an interrupted job cannot corrupt."""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from formguide.errors import SourceError
from formguide.runtime import hadoop_path, resolve_output_dir
from formguide.settings import get_task_count

PUBLISHED_FILE = "rows.parquet"


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match a glob pattern, on any Hadoop file system."""
    fs, path = hadoop_path(spark, f"{directory}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


class _Commit(NamedTuple):
    """A committed write. It supersedes all earlier commits numbered ``first`` or higher."""

    number: int
    first: int
    label: str
    path: str


class StoredTable:
    """A single-writer Parquet table at ``<output_dir>/<name>`` with two write modes.

    ``publish`` is for small results consumed downstream. It writes a single file with a fixed name, which the next
    ``publish`` overwrites atomically, so any Parquet reader can open the table's path.

    ``replace`` and ``append`` are for tables of any size. Each write goes to a numbered directory in ``_versions``
    and is committed once Spark writes ``_SUCCESS`` there, so readers never see a partial write. A write may carry
    a ``label``, such as a load id, as an idempotency key: reusing a label is a no-op, which makes retries safe.
    Versions from earlier runs are never deleted here: ``superseded`` lists them for a retention policy, and a
    label counts as committed for as long as its ``_SUCCESS`` marker exists.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.path = f"{resolve_output_dir(spark, output_dir)}/{name}"

    def exists(self) -> bool:
        return bool(self.current())

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._writes(label))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the published files, or the latest replacement and all subsequent appends."""
        paths = self.current()
        if not paths:
            raise SourceError(f"No table has been stored at {self.path}.")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if paths[0].endswith(PUBLISHED_FILE):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` as a single Parquet file, and return it as read back."""
        self._publish_files(df.coalesce(1), ())
        return self.read(df.schema)

    def publish_partitions(
        self, df: DataFrame, column: str, values: Sequence[str] = ()
    ) -> DataFrame:
        """Publish one file per value of ``column``. If ``values`` is given, overwrite only those partitions."""
        selected_df = (
            df.filter(df[column].cast("string").isin(*values)) if values else df
        )
        written = self._publish_files(selected_df.repartition(column), [column])
        existing = {path.split("/")[-2] for path in self._published()}
        for stale_partition in (
            existing & {f"{column}={value}" for value in values} if values else existing
        ) - written:
            StoredTable(self.spark, self.path, stale_partition).publish(
                df.drop(column).limit(0)
            )
        return self.read(df.schema).select(df.columns) if existing else df.limit(0)

    def replace(
        self, df: DataFrame, *, label: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, and return it as read back. ``df`` may derive from the table itself.

        A table written with ``publish`` is republished rather than versioned.
        """
        if find_paths(self.spark, self.path, PUBLISHED_FILE):
            return self.publish(df)
        self._add_version(df, label, lambda version: 0, partition_by)
        return self.read(df.schema).select(df.columns)

    def fold(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        *,
        label: str = "",
    ) -> DataFrame:
        """Merge the aggregates in ``df`` into the stored aggregates by applying ``merge_fn`` to their union."""
        merged_df = (
            merge_fn(df.unionByName(self.read(df.schema))) if self.exists() else df
        )
        return self.replace(merged_df, label=label)

    def append(self, df: DataFrame, *, label: str = "") -> None:
        if self._published():
            raise ValueError(
                f"The table at {self.path} is published, so it can only be replaced."
            )
        self._add_version(df, label, lambda version: version)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the table's rows, if the table exists."""
        return df.unionByName(self.read(df.schema)) if self.exists() else df

    def current(self) -> list[str]:
        """Return the Parquet files or directories of the current snapshot, for readers other than Spark."""
        return self._published() or [
            commit.path for commit in _active_commits(self._writes())
        ]

    def superseded(self) -> list[str]:
        """Return the version directories superseded by a later commit, oldest first."""
        commits = self._writes()
        active = set(_active_commits(commits))
        return [commit.path for commit in commits if commit not in active]

    def _add_version(
        self,
        df: DataFrame,
        label: str,
        get_first_version: Callable[[int], int],
        partition_by: Sequence[str] = (),
    ) -> str | None:
        """Write the next version and return its directory name. Return ``None`` if the label is already committed."""
        if not re.fullmatch(r"[\w-]*", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-', not {label!r}."
            )
        commits = self._writes()
        if label and any(commit.label == label for commit in commits):
            return None
        version = commits[-1].number + 1 if commits else 1
        name = (
            f"{version:08d}.{get_first_version(version)}.{label}.{uuid.uuid4().hex[:8]}"
        )
        self._write(df, f"{self.path}/_versions/{name}", partition_by)
        return name

    def _publish_files(self, df: DataFrame, partition_by: Sequence[str]) -> set[str]:
        """Write to a staging directory that readers ignore, then move each file to its final path."""
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        try:
            self._write(df, staging_dir, partition_by)
            partitions = set()
            for file in find_paths(
                self.spark, staging_dir, "*/" * len(partition_by) + "part-*"
            ):
                partition = file.split("/")[-2] if partition_by else "."
                self._move_over(file, f"{self.path}/{partition}/{PUBLISHED_FILE}")
                partitions.add(partition)
            return partitions
        finally:
            self._remove_own(staging_dir)

    def _move_over(self, source: str, target: str) -> None:
        """Rename a file, overwriting ``target``. Local checksum files are bypassed, as both cannot move atomically."""
        (fs, src_path), (_, dst_path) = hadoop_path(self.spark, source), hadoop_path(
            self.spark, target
        )
        fs.mkdirs(dst_path.getParent())
        if fs.getScheme() == "file":
            if not fs.getRawFileSystem().rename(src_path, dst_path):
                raise OSError(f"Could not publish {target}.")
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            src_path, dst_path, overwrite
        )

    def _remove_own(self, directory: str) -> None:
        """Delete a uniquely named directory that this instance created."""
        fs, path = hadoop_path(self.spark, directory)
        fs.delete(path, True)

    def _write(
        self, df: DataFrame, directory: str, partition_by: Sequence[str]
    ) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(directory, partitionBy=list(partition_by) or None)

    def _published(self) -> list[str]:
        return find_paths(
            self.spark, self.path, f"{{{PUBLISHED_FILE},*=*/{PUBLISHED_FILE}}}"
        )

    def _writes(self, label: str = "*") -> list[_Commit]:
        commits = []
        for marker in find_paths(
            self.spark, self.path, f"_versions/[0-9]*.*.{label}.*/_SUCCESS"
        ):
            version_dir = marker.removesuffix("/_SUCCESS")
            version, first_version, commit_label, _ = version_dir.rsplit("/", 1)[
                1
            ].split(".")
            commits.append(
                _Commit(int(version), int(first_version), commit_label, version_dir)
            )
        return sorted(commits)


class BatchTable(StoredTable):
    """A table that one running job writes repeatedly, with automatic cleanup of superseded versions.

    It deletes only the versions written by this instance, one write after they are superseded, so in-flight reads
    have time to finish. Their labels are deleted too, which is safe for a stream: only its last batch is replayed.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        super().__init__(spark, output_dir, name)
        self._own_versions: set[str] = set()

    def _add_version(
        self,
        df: DataFrame,
        label: str,
        get_first_version: Callable[[int], int],
        partition_by: Sequence[str] = (),
    ) -> str | None:
        obsolete = self._own_versions & {
            path.rsplit("/", 1)[1] for path in self.superseded()
        }
        for name in obsolete:
            self._remove_own(f"{self.path}/_versions/{name}")
        self._own_versions -= obsolete
        if name := super()._add_version(df, label, get_first_version, partition_by):
            self._own_versions.add(name)
        return name


class GameLog(BatchTable):
    """An append log with automatic compaction, optimized for lookups by ``game_id``.

    Each file holds one sorted range of ids, so a lookup skips the other files and pages. Every 8th append compacts
    the previous seven, every 64th compacts everything since the last 64th, and so on. The number of active
    versions and the write amplification therefore grow only logarithmically with the number of appends.
    """

    FAN_IN = 8

    def append(
        self,
        df: DataFrame,
        *,
        label: str = "",
        count: int | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Append ``df``. ``count`` is an estimated row count, used only to size tasks; passing it avoids a count job.

        Set ``in_ranges`` if ``df`` is already range-partitioned by ``game_id``, to avoid a shuffle.
        """
        count = df.count() if count is None else count
        commits = _active_commits(self._writes())
        next_version, span = commits[-1].number + 1 if commits else 1, 1
        while next_version % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        to_compact = [
            commit for commit in commits if commit.number > next_version - span
        ]
        if to_compact:
            existing_df = self.spark.read.schema(df.schema).parquet(
                *[commit.path for commit in to_compact]
            )
            df = df.unionByName(existing_df)
            count = count + existing_df.count()
        # The hash lets rows with the same game_id, including null, span several files.
        sort_keys = ("game_id", xxhash64(*df.columns))
        num_tasks = get_task_count(self.spark, count)
        if in_ranges and not to_compact:
            sorted_df = df.sortWithinPartitions("game_id")
        elif num_tasks:
            sorted_df = df.repartitionByRange(
                num_tasks, *sort_keys
            ).sortWithinPartitions(*sort_keys)
        else:
            sorted_df = df.orderBy(*sort_keys)
        self._add_version(
            sorted_df,
            label,
            lambda version: to_compact[0].first if to_compact else version,
        )


def _active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    active: list[_Commit] = []
    for commit in reversed(commits):
        if not active or commit.number < active[-1].first:
            active.append(commit)
    return active[::-1]
