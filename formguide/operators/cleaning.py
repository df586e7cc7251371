"""Data cleaning: team name normalization, null filtering and start time parsing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull
from pyspark.sql.types import StringType

from formguide.errors import DataError
from formguide.functions.text import strip_space
from formguide.functions.times import (
    parse_formatted_time,
    parse_stripped_time,
    normalize_iso_time,
    time_status,
)
from formguide.operators.joins import broadcast_if_small, text_join_condition


class Aliases:
    """A league's alias lookup table, mapping each ``raw_name`` to one canonical ``team``.

    Names are stripped of whitespace and then matched exactly. Apply the lookup only once: it is not
    idempotent, since a canonical name may not itself be listed as an alias.
    """

    def __init__(self, table: DataFrame):
        self.table = broadcast_if_small(table.select("raw_name", "team"))

    def strict(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map ``columns`` to canonical team names; unmatched names become null."""
        return self._replace(df, columns, lambda canonical, raw: canonical)

    def lenient(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map ``columns`` to canonical team names; unmatched names are left unchanged, including whitespace."""
        return self._replace(df, columns, coalesce)

    def flag_known(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether ``column`` holds a canonical team name."""
        teams = broadcast_if_small(
            self.table.select(col("team").alias("_team")).distinct()
        )
        joined = df.join(teams, col(column) == col("_team"), "left")
        return joined.withColumn(flag_column, col("_team").isNotNull()).drop("_team")

    def _replace(
        self,
        df: DataFrame,
        columns: Sequence[str],
        resolve: Callable[[Column, Column], Column],
    ) -> DataFrame:
        aliases = self.table.toDF("_spelling", "_team")
        join_condition = text_join_condition(col("_stripped"), col("_spelling"))
        for column in columns:
            joined = df.withColumn("_stripped", strip_space(column)).join(
                aliases, join_condition, "left"
            )
            replaced = joined.withColumn(column, resolve(col("_team"), col(column)))
            df = replaced.drop("_stripped", *aliases.columns)
        return df


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any ``required`` column. Unlike ``dropna``, this allows predicate pushdown."""
    for column in required:
        df = df.filter(col(column).isNotNull())
    return df


def require_readable_times(df: DataFrame, table_name: str) -> None:
    """Raise ``DataError`` if any ``commence_time`` string is malformed."""
    _raise_on_malformed_times(
        df.filter(time_status(col("commence_time")) == "malformed"), table_name
    )


def with_start_times(
    games: DataFrame,
    table_name: str,
    strict_where: Column | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Parse ``commence_time`` if it is a string, using the Spark datetime pattern ``time_format`` (default ISO-8601).

    Blank strings become null. Malformed strings raise a ``DataError`` that quotes a raw value. If
    ``strict_where`` is given, only matching rows raise, and malformed values in other rows become null.
    """
    if not isinstance(games.schema["commence_time"].dataType, StringType):
        return games
    text = col("_text")
    parsed = _with_column_evaluated_once(games, "_text", strip_space("commence_time"))
    if time_format:
        parsed = _with_column_evaluated_once(
            parsed, "_time", parse_formatted_time(text, time_format)
        )
    else:
        parsed = _with_column_evaluated_once(parsed, "_text", normalize_iso_time(text))
        parsed = _with_column_evaluated_once(parsed, "_time", parse_stripped_time(text))
    malformed = parsed.filter((text != "") & isnull("_time"))
    _raise_on_malformed_times(
        malformed if strict_where is None else malformed.filter(strict_where),
        table_name,
    )
    return parsed.withColumn("commence_time", col("_time")).select(games.columns)


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column by exploding a single-element array, so the optimizer does not inline ``expr`` at every use."""
    return df.withColumn(name, explode(array(expr)))


def _raise_on_malformed_times(malformed: DataFrame, table_name: str) -> None:
    count, example = malformed.agg(F.count("*"), F.min("commence_time")).first()
    if count:
        raise DataError(
            f"Table {table_name} has {count} malformed commence_time value(s), such as '{example}'."
        )
