"""Operators for ranking teams and preparing rank tables for joins on opponent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from formguide.operators.history import with_row_number
from formguide.operators.series import Series
from formguide.runtime import materialize, materialize_with_metrics
from formguide.settings import TASK_ROWS


def team_rank(order_by: Column, within: Sequence[str] = ()) -> Column:
    """Assign each team a unique rank starting at 1, breaking ties by ascending team name.

    Each window partition is sorted in a single task, so the input should have one row per team in the
    alias table. For arbitrary team names, use ``rank_unbounded_teams``.
    """
    return (
        row_number()
        .over(Window.partitionBy(*within).orderBy(order_by, "team"))
        .cast("long")
    )


def rank_unbounded_teams(
    totals: DataFrame, measures: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add an ascending ``team_rank`` per measure when no alias table bounds the number of teams.

    Counts the rows first and uses a distributed ranking if there are too many for a single task.
    """
    totals, metrics = materialize_with_metrics(totals, rows=count("*"))
    if metrics["rows"] <= TASK_ROWS.of(totals.sparkSession):
        return totals.withColumns(
            {name: team_rank(measure, within) for name, measure in measures.items()}
        )
    rank_series = Series(within, order=("_measure", "team"))
    for name, measure in measures.items():
        totals = materialize(
            with_row_number(
                totals.withColumn("_measure", measure), rank_series, name
            ).drop("_measure")
        )
    return totals


def as_opponent(ranks: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a rank table, renaming the ``team`` join key to ``opponent``."""
    return ranks.select(col("team").alias("opponent"), *columns)
