"""Exact per-row window calculations for series that are too large for one task.

A league has only a few dozen team-and-venue series regardless of the number of games, so a plain
window is limited to a few dozen tasks. These operators split the sort order into ranges of roughly
equal size, process each range independently, and then merge only the state that crosses a range boundary.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    ntile,
    row_number,
    when,
)

from formguide.operators.joins import HotKeys, spread
from formguide.operators.series import Series, sort_key
from formguide.runtime import materialize
from formguide.settings import MIN_CHUNK_ROWS, parallelism

_RANGE_ID = "_stretch"
_RANGES_PER_TASK = 4
_MAX_RANGE_ROWS = 2_000_000
_MAX_SPLIT_DEPTH = 16
_SAMPLES_PER_RANGE = 16


def with_lookback_columns(
    rows: DataFrame,
    series: Series,
    depth: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    schedule: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``depth`` rows.

    Rows whose lookback fits inside their range are computed within it. The first ``depth`` rows of each
    range are computed in a second window over only the first and last ``depth`` rows of every range.

    ``schedule`` is an optional cheaper table with the same order columns, used to sample range boundaries.
    If ``hot`` is given, only the hot keys are split into ranges, and all other keys use a plain window.
    """
    if hot is not None:
        hot_df, regular_df = hot.split(rows) if hot.found else (None, rows)
        df = spread(regular_df, hot.table_rows, *series.keys).withColumns(
            dict(columns(series.oldest_first()))
        )
        return (
            df.unionByName(
                with_lookback_columns(hot_df, series, depth, columns, schedule)
            )
            if hot.found
            else df
        )

    window = series.oldest_first(_RANGE_ID)
    flags = {
        "_head": row_number().over(window) <= depth,
        "_tail": lead(_RANGE_ID, depth).over(window).isNull(),
    }
    ranged_df = in_stretches(rows, series, schedule)
    interior_rows = ranged_df.withColumns({**flags, **columns(window)}).filter(
        ~col("_head")
    )
    boundary_rows = ranged_df.withColumns(flags).filter(col("_head") | col("_tail"))
    head_rows = boundary_rows.withColumns(dict(columns(series.oldest_first()))).filter(
        "_head"
    )
    return interior_rows.unionByName(head_rows).drop(_RANGE_ID, *flags)


def with_running_aggregates(
    rows: DataFrame,
    series: Series,
    *,
    totals: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    schedule: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``totals`` (running sums, starting at 0) and ``lasts`` (last non-null values) over all preceding rows.

    Each range is aggregated before the shuffle and seeded with the aggregates of the preceding ranges.
    Without a ``schedule``, hot keys are detected first, and only their series are split into ranges.
    Pass ``hot`` to reuse hot keys that have already been detected.
    """
    totals, lasts = dict(totals or {}), dict(lasts or {})
    range_keys = [*series.keys, _RANGE_ID]

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{name: coalesce(F.sum(name).over(preceding), lit(0)) for name in totals},
            **{name: last(name, ignorenulls=True).over(preceding) for name in lasts},
        }

    regular_result = None
    if series.keys and schedule is None:
        hot = hot or HotKeys(rows, series.keys)
        rows, regular_df = hot.split(rows) if hot.found else (None, rows)
        regular_result = spread(
            regular_df.withColumns(totals | lasts), hot.table_rows, *series.keys
        )
        regular_result = regular_result.withColumns(
            aggregate_preceding(series.oldest_first())
        )
        if not hot.found:
            return regular_result

    ranged_df = in_stretches(rows, series, schedule).withColumns(totals | lasts)
    order_key = sort_key(series.order)
    summaries = ranged_df.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in totals],
        *[
            max_by(name, when(col(name).isNotNull(), order_key)).alias(name)
            for name in lasts
        ],
    )
    initial_states = summaries.withColumns(
        aggregate_preceding(Window.partitionBy(*series.keys).orderBy(_RANGE_ID))
    )

    # Prepend each range's initial state as a synthetic first row.
    seeded_df = ranged_df.withColumn("_real", lit(True)).unionByName(
        initial_states.withColumn("_real", lit(False)), allowMissingColumns=True
    )
    range_window = Series(range_keys, ("_real", *series.order)).oldest_first()
    ranged_result = (
        seeded_df.withColumns(aggregate_preceding(range_window))
        .filter("_real")
        .drop("_real", _RANGE_ID)
    )
    return (
        ranged_result
        if regular_result is None
        else ranged_result.unionByName(regular_result)
    )


def with_row_number(
    rows: DataFrame, series: Series, name: str, schedule: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based row number within each series. Without keys, the whole table is one series."""
    counted = with_running_aggregates(
        rows, series, totals={name: lit(1)}, schedule=schedule
    )
    return counted.withColumn(name, col(name) + 1)


def join_state_as_of(
    rows: DataFrame,
    events: DataFrame,
    series: Series,
    *,
    totals: Sequence[str] = (),
    lasts: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """As-of join each row to the ``totals`` and ``lasts`` of the strictly earlier events in its series.

    The first order column is the timestamp, and events at a row's own timestamp are excluded. Rows and
    events are unioned into one timeline, so there is no join fan-out when many share a key or timestamp.
    ``hot`` optionally supplies the hot keys, detected over rows and events combined.
    """
    time_column, *tie_breakers = series.order
    timeline = rows.withColumn("_event", lit(False)).unionByName(
        events.select(
            *series.keys, *series.order, *totals, *lasts, lit(True).alias("_event")
        ),
        allowMissingColumns=True,
    )
    aggregated = with_running_aggregates(
        timeline,
        Series(series.keys, (time_column, "_event", *tie_breakers)),
        totals={name: col(name) for name in totals},
        lasts={name: col(name) for name in lasts},
        hot=hot,
    )
    return aggregated.filter(~col("_event")).drop("_event")


def in_stretches(
    rows: DataFrame, series: Series, schedule: DataFrame | None = None
) -> DataFrame:
    """Add the range ID column ``_stretch``: the index of the last range boundary at or before each row.

    Uses a binary search with one broadcast join per step, which keeps thousands of boundaries out of the
    query plan. Boundaries include the tie-break columns, so they also split rows with equal or null timestamps.
    """
    order_columns = [*series.keys, *series.order] if schedule is None else series.order
    sort_keys_df = (rows if schedule is None else schedule).select(*order_columns)
    total = sort_keys_df.count()
    steps = _split_depth(rows.sparkSession, total)
    if steps == 0:
        return rows.withColumn(_RANGE_ID, lit(0))

    # Every search starts at 0. A literal would be constant-folded, leaving the first lookup without a join key.
    rows = rows.withColumn(_RANGE_ID, F.hash(order_columns[-1]).bitwiseAND(0))
    boundaries = broadcast(_sample_range_boundaries(sort_keys_df, total, 2**steps))
    at_or_after = lit(True)
    for name in reversed(order_columns):
        value, bound = col(name), col(f"_cut_{name}")
        at_or_after = when(value.eqNullSafe(bound), at_or_after).otherwise(
            coalesce(value > bound, value.isNull())
        )
    for step in reversed(range(steps)):
        joined = rows.join(
            boundaries, (col("_cut") == col(_RANGE_ID) + 2**step) & at_or_after, "left"
        )
        rows = joined.select(
            *rows.columns[:-1], coalesce("_cut", _RANGE_ID).alias(_RANGE_ID)
        )
    return rows


def _split_depth(spark: SparkSession, total: int) -> int:
    """Return how many times to halve ``total`` rows so that each task gets a few reasonably sized ranges."""
    balanced_size = total / (_RANGES_PER_TASK * parallelism(spark))
    rows_per_range = max(MIN_CHUNK_ROWS.of(spark), min(balanced_size, _MAX_RANGE_ROWS))
    return min(round(math.log2(max(total / rows_per_range, 1))), _MAX_SPLIT_DEPTH)


def _sample_range_boundaries(
    places: DataFrame, total: int, num_ranges: int
) -> DataFrame:
    """Select evenly spaced boundaries, at most one per range, from a bounded sample of the sort keys in ``places``.

    The choice of boundaries does not affect results, provided that every branch of the plan sees the same ones.
    """
    columns = places.columns
    sampled = places.sample(min(1.0, num_ranges * _SAMPLES_PER_RANGE / total), seed=0)
    bucketed = sampled.withColumn(
        "_cut", ntile(num_ranges).over(Series((), columns).oldest_first()) - 1
    )
    lower_bounds = bucketed.groupBy("_cut").agg(F.min(sort_key(columns)).alias("place"))
    return materialize(
        lower_bounds.select(
            "_cut", *[col("place")[name].alias(f"_cut_{name}") for name in columns]
        )
    )
