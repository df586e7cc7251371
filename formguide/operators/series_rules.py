"""Apply user-defined feature rules to every row of ordered series.

A rule computes a row's feature from the preceding values. A ``WindowRule`` uses a fixed-size
window, while a ``DecayRule`` uses the full history through an exponentially decaying state.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from formguide.operators.history import with_lookback_columns, with_row_number
from formguide.operators.series import Series
from formguide.runtime import materialize

# Limit the chunk size so that dividing by the cumulative decay cannot overflow a double.
_DECAY_PER_CHUNK = 1e-100
_MAX_CHUNK_ROWS = 100_000


@dataclass(frozen=True)
class WindowRule:
    """A rule whose ``feature(value, frame)`` builds an expression over up to ``games`` preceding rows."""

    games: int
    feature: Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class DecayRule:
    """An exponential decay rule that outputs the state before each row.

    The state is initialized to ``start(value)`` and updated to ``keep * state + gain(value)``.
    """

    keep: float
    start: Callable[[Column], Column]
    gain: Callable[[Column], Column]

    def __post_init__(self) -> None:
        if not 0 < self.keep < 1:
            raise ValueError(
                f"keep must lie strictly between 0 and 1, not {self.keep}."
            )


def decayed_mean(alpha: float) -> DecayRule:
    """Build an exponentially weighted moving average rule that gives the latest value weight ``alpha``."""
    return DecayRule(
        1 - alpha, start=lambda value: value, gain=lambda value: alpha * value
    )


def trailing_median(window_size: int) -> WindowRule:
    """Build a rolling median rule over the preceding values, averaging the middle two for an even count."""

    def median(value: Column, frame: WindowSpec) -> Column:
        sorted_values = sort_array(collect_list(value).over(frame))
        count = F.count(value).over(frame)
        return (
            get(sorted_values, ((count - 1) / 2).cast("int"))
            + get(sorted_values, (count / 2).cast("int"))
        ) / 2

    return WindowRule(window_size, median)


def apply_rules(
    df: DataFrame,
    series: Series,
    value_col: str,
    rules: Mapping[str, WindowRule | DecayRule],
    schedule: DataFrame | None = None,
) -> DataFrame:
    """Add one column per rule, computed from the preceding values of ``value_col`` in each series."""
    for name, rule in rules.items():
        if isinstance(rule, DecayRule):
            df = _apply_decay(df, series, col(value_col), name, rule, schedule)
    window_rules = {
        name: rule for name, rule in rules.items() if isinstance(rule, WindowRule)
    }
    if not window_rules:
        return df

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            name: rule.feature(col(value_col), window.rowsBetween(-rule.games, -1))
            for name, rule in window_rules.items()
        }

    return with_lookback_columns(
        df,
        series,
        max(rule.games for rule in window_rules.values()),
        build_features,
        schedule,
    )


def _apply_decay(
    df: DataFrame,
    series: Series,
    value: Column,
    output_col: str,
    rule: DecayRule,
    schedule: DataFrame | None,
) -> DataFrame:
    """Evaluate the decay recurrence in parallel chunks of consecutive rows. Null values contribute nothing.

    Within a chunk, dividing each term by its cumulative decay reduces the state to a running sum. Each
    chunk's total is carried over to subsequent chunks until its decay factor underflows to zero.
    """
    chunk_size = max(
        1, min(int(math.log(_DECAY_PER_CHUNK, rule.keep)), _MAX_CHUNK_ROWS)
    )
    max_chunk_offset = math.ceil(math.log(math.ulp(0.0), rule.keep) / chunk_size)

    index = col("_number") - 1
    step = index % chunk_size + 1
    term = when(index == 0, rule.start(value)).otherwise(rule.gain(value))
    chunked = materialize(with_row_number(df, series, "_number", schedule)).withColumns(
        {
            "_chunk": floor(index / chunk_size),
            "_step": step,
            output_col: term / F.pow(rule.keep, step),
        }
    )

    chunk_totals = chunked.groupBy(*series.keys, "_chunk").agg(
        F.sum(output_col).alias(output_col)
    )
    carryover = chunk_totals.withColumn(
        "_ahead", explode(sequence(lit(1), lit(max_chunk_offset)))
    ).select(
        *series.keys,
        (col("_chunk") + col("_ahead")).alias("_chunk"),
        (-col("_ahead")).alias("_step"),
        (
            col(output_col)
            * rule.keep**chunk_size
            * F.pow(rule.keep, (col("_ahead") - 1) * chunk_size)
        ).alias(output_col),
    )

    frame = (
        Window.partitionBy(*series.keys, "_chunk")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = F.sum(output_col).over(frame) * F.pow(rule.keep, col("_step") - 1)
    with_state = chunked.unionByName(carryover, allowMissingColumns=True).withColumn(
        output_col, state
    )
    return with_state.filter(col("_step") > 0).drop("_number", "_chunk", "_step")
