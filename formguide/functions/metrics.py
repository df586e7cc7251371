"""Metric formulas for rankings and opponent-adjusted form."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

# Added to denominators to avoid division by zero. Published metrics include it: 0 runs in 0 innings gives 0.
EPSILON = 1e-6

# Innings are summed as integer millionths so that summation order cannot affect tied ranks.
UNITS_PER_INNING = 1_000_000


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def inning_units(innings: Column) -> Column:
    """Convert innings to integer millionths, treating 5.1 as a plain decimal rather than five and a third."""
    return rint(innings * UNITS_PER_INNING).cast("long")


def outs_recorded(innings: Column) -> Column:
    """Convert box-score innings to outs. The tenths digit counts outs, so 5.2 gives 17."""
    tenths = rint(innings * 10).cast("long")
    return (tenths / 10).cast("long") * 3 + tenths % 10


def earned_run_average(earned_runs: Column, innings: Column) -> Column:
    """Compute earned runs per nine innings."""
    return earned_runs * 9 / (innings + EPSILON)


def production_score(hits: Column, home_runs: Column, at_bats: Column) -> Column:
    """Compute hits per at-bat, with two extra points for every home run."""
    return (hits + 2 * home_runs) / (at_bats + EPSILON)


def opponent_adjust(value: Column, rank: Column, midpoint: float) -> Column:
    """Weight a value by the opponent's rank: nearly 2 at rank 1, 1 at the midpoint, 0 at twice the midpoint.

    The weight is not clamped, so it turns negative for ranks beyond twice the midpoint.
    """
    return value * (1 + (midpoint - rank) / midpoint)
