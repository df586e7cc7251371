"""Readers for raw tables in a Parquet directory, a SQL database, DataFrames, or a combination of these."""

import logging
import os
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from formguide.errors import MissingTableError, SourceError
from formguide.sources import splits
from formguide.sources.schemas import conform_to_schema
from formguide.sources.stored import StoredTable, find_paths

logger = logging.getLogger(__name__)

# SQLSTATE codes for a missing table in PostgreSQL, MySQL and Derby.
_TABLE_NOT_FOUND_STATES = ("42P01", "42S02", "42X05")

# SQLSTATE that Derby returns for a GROUP BY on a large-object (LOB) column.
_UNGROUPABLE_COLUMN_STATE = "X0X67"

_MAX_PARTITION_VALUES = 1_000


class Source(ABC):
    """A set of named input tables."""

    def __init__(self) -> None:
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns (all declared columns by default), validated against the table's schema."""
        return conform_to_schema(self.raw(table), table, columns)

    def raw(self, table: str) -> DataFrame:
        """Return a table without schema validation, including any undeclared columns."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def time_format(self, table: str) -> str | None:
        """Return the datetime pattern for a table's string start times, or None for ISO-8601."""
        return None

    def reopen(self) -> None:
        """Clear cached table lookups so that a long-running job sees new files on its next read."""
        self._opened.clear()

    @abstractmethod
    def _open(self, table: str) -> DataFrame:
        """Load the table, or raise ``MissingTableError``."""


SourceLike = (
    Source | str | os.PathLike | Mapping[str, DataFrame] | Sequence["SourceLike"]
)


class FolderSource(Source):
    """A source backed by a directory of ``<table>.parquet`` files or directories, or ``StoredTable`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _open(self, table: str) -> DataFrame:
        stored_table = StoredTable(self.spark, self.folder, table)
        if stored_table.exists():
            return stored_table.read()
        if not find_paths(self.spark, self.folder, f"{table}.parquet"):
            raise MissingTableError(f"Table {table} is missing from {self.folder}.")
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


class FrameSource(Source):
    """A source backed by caller-provided DataFrames."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        super().__init__()
        self.tables = tables

    def _open(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise MissingTableError(f"Table {table} is missing from the given tables.")
        return self.tables[table]


class JdbcSource(Source):
    """A JDBC source that reads each table using up to ``connections`` parallel connections.

    A table is partitioned by its entry in ``predicates`` (SQL conditions; every row must match exactly one) or by
    its entry in ``split_columns``. Otherwise, the first available strategy is used: numeric ``game_id`` ranges,
    time ranges, or lists of team names. Stat columns are never used because their values are heavily
    skewed. ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        *,
        connections: int = 8,
        split_columns: Mapping[str, str] | None = None,
        predicates: Mapping[str, Sequence[str]] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__()
        self.spark = spark
        self.connections = connections
        self.split_columns = split_columns or {}
        self.predicates = predicates or {}
        self.options = {
            "url": url,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }

    def _open(self, table: str) -> DataFrame:
        try:
            unpartitioned = self._reader(dbtable=table).load()
        except Py4JJavaError as error:
            state = _sql_state(error)
            if state in _TABLE_NOT_FOUND_STATES:
                raise MissingTableError(
                    f"Table {table} is missing from the database."
                ) from error
            raise SourceError(
                f"Table {table} cannot be read from the database (SQLSTATE {state})."
            ) from error
        predicates = self.predicates.get(table) or self._even_split(
            table, unpartitioned.schema
        )
        if not predicates:
            logger.info(
                "Table %s is read over one connection; give predicates to divide it.",
                table,
            )
            return unpartitioned
        return self.spark.read.jdbc(
            self.options["url"],
            table,
            predicates=list(predicates),
            properties=self.options,
        )

    def _even_split(self, table: str, schema: StructType) -> list[str]:
        field = _find_partition_field(schema, self.split_columns.get(table))
        if field is None:
            return []
        quote = (
            "`"
            if self.options["url"].startswith(("jdbc:mysql", "jdbc:mariadb"))
            else '"'
        )
        column = f"{quote}{field.name}{quote}"
        if not isinstance(field.dataType, StringType):
            bounds = self._reader(
                query=f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
            ).load()
            return splits.build_range_predicates(
                column, *bounds.first(), self.connections
            )
        try:
            counts = self._reader(
                query=f"SELECT {column}, COUNT(*) AS n FROM {table} GROUP BY {column}"
            ).load()
        except Py4JJavaError as error:
            if _sql_state(error) != _UNGROUPABLE_COLUMN_STATE:
                raise
            return []
        return splits.build_list_predicates(
            column,
            counts.orderBy(desc("n")).take(_MAX_PARTITION_VALUES),
            self.connections,
        )

    def _reader(self, **options: object) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options, **options)


def _sql_state(error: Py4JJavaError) -> str | None:
    """Return the innermost SQLSTATE in the exception chain, which is the one reported by the database."""
    state, cause = None, error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            state = cause.getSQLState()
        cause = cause.getCause()
    return state


def _find_partition_field(
    schema: StructType, split_column: str | None
) -> StructField | None:
    fields = {field.name.lower(): field for field in schema}
    if split_column:
        if split_column.lower() not in fields:
            raise SourceError(
                f"There is no column {split_column} to divide the table by."
            )
        return fields[split_column.lower()]
    temporal_types = (TimestampNTZType, TimestampType, DateType)
    supported_types = {
        "game_id": IntegralType,
        "commence_time": temporal_types,
        "loaded_at": temporal_types,
    }
    supported_types |= dict.fromkeys(("team", "home_team"), StringType)
    candidates = [
        (fields[name], data_type)
        for name, data_type in supported_types.items()
        if name in fields
    ]
    return next(
        (
            field
            for field, data_type in candidates
            if isinstance(field.dataType, data_type)
        ),
        None,
    )


class LayeredSource(Source):
    """A composite source that reads each table from the first layer containing it."""

    def __init__(
        self, layers: Sequence[Source], time_formats: Mapping[str, str] | None = None
    ):
        super().__init__()
        self.layers = layers
        self.time_formats = time_formats or {}

    def time_format(self, table: str) -> str | None:
        formats = [
            self.time_formats.get(table),
            *(layer.time_format(table) for layer in self.layers),
        ]
        return next(filter(None, formats), None)

    def reopen(self) -> None:
        super().reopen()
        for layer in self.layers:
            layer.reopen()

    def _open(self, table: str) -> DataFrame:
        errors = []
        for layer in self.layers:
            try:
                return layer.raw(table)
            except MissingTableError as error:
                errors.append(error)
        raise MissingTableError(" ".join(map(str, errors))) from errors[-1]


def open_source(
    spark: SparkSession,
    source: SourceLike | None,
    time_formats: Mapping[str, str] | None = None,
) -> Source:
    """Resolve a source from a directory, a ``jdbc:`` URL, a mapping of DataFrames, a ``Source``, or a list of these.

    ``time_formats`` specifies the Spark datetime pattern for ``games`` or ``nfl_games`` when their start times are
    non-ISO-8601 strings, for example ``{"games": "MM/dd/yyyy HH:mm"}``.
    """
    if time_formats:
        if unsupported := set(time_formats) - {"games", "nfl_games"}:
            raise SourceError(
                f"Only games and nfl_games take a time format, not {', '.join(sorted(unsupported))}."
            )
        return LayeredSource([open_source(spark, source)], time_formats)
    if isinstance(source, Source):
        return source
    if not source:
        raise SourceError("No source was given, so nothing was read or written.")
    if isinstance(source, Mapping):
        return FrameSource(source)
    if isinstance(source, (str, os.PathLike)):
        location = os.fspath(source)
        return (
            JdbcSource(spark, location)
            if location.startswith("jdbc:")
            else FolderSource(spark, location)
        )
    return LayeredSource([open_source(spark, layer) for layer in source])
