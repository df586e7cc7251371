"""Ordered series of games, and operators that need only the latest rows of each series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_first,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from formguide.functions.metrics import sum_columns
from formguide.operators.joins import SALT, HotKeys, spread
from formguide.settings import parallelism

GAME_ORDER = ("commence_time", "game_id")


@dataclass(frozen=True)
class Series:
    """A series specification: rows are partitioned by ``keys`` and sorted by ``order``, nulls last.

    The ``order`` columns must uniquely identify each row within a series.
    """

    keys: Sequence[str]
    order: Sequence[str] = GAME_ORDER

    def oldest_first(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(asc_nulls_last, self.order)
        )

    def newest_first(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(desc_nulls_first, self.order)
        )

    def per(self, *extra_keys: str) -> "Series":
        """Return a series with additional partition keys and the same ordering."""
        return Series((*self.keys, *extra_keys), self.order)


@dataclass(frozen=True)
class FormRecipe:
    """Form settings: the number of preceding games to average and the opponent rank with weight 1."""

    window: int
    midpoint: float

    def __post_init__(self) -> None:
        if self.window < 1 or self.midpoint <= 0:
            raise ValueError(f"The window and the midpoint must be positive: {self}.")


def sort_key(order_cols: Sequence[str]) -> Column:
    """Build a struct that sorts by ``order_cols`` with nulls last."""
    return struct(
        [
            field
            for name in order_cols
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        ]
    )


def trailing_means(
    mean_cols: Mapping[str, str], window: WindowSpec, window_size: int
) -> dict[str, Column]:
    """Build rolling means over up to ``window_size`` preceding rows, excluding the current row.

    ``mean_cols`` maps output names to input columns. Nulls count toward the window size but are not averaged.
    """
    frame = window.rowsBetween(-window_size, -1)
    return {name: avg(input_col).over(frame) for name, input_col in mean_cols.items()}


def latest(df: DataFrame, series: Series, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows of each series.

    Spark also applies this limit map-side, so long series are trimmed before the shuffle.
    """
    numbered = df.withColumn("_age", row_number().over(series.newest_first()))
    return numbered.filter(col("_age") <= limit).drop("_age")


def form_window(df: DataFrame, series: Series, window_size: int) -> DataFrame:
    """Return up to ``window_size`` rows preceding each series' latest row, with ``games_back`` starting at 1."""
    numbered = df.withColumn("games_back", row_number().over(series.newest_first()))
    window_rows = numbered.filter(col("games_back").between(2, window_size + 1))
    return window_rows.withColumn("games_back", col("games_back") - 1)


def latest_with_count(
    df: DataFrame,
    series: Series,
    limit: int,
    count_col: str,
    hot_keys: HotKeys | None = None,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``limit`` rows per series and its total row count as ``count_col``, in a single pass.

    Series are salted into buckets that are counted and trimmed independently. If most series are short,
    pass ``hot_keys`` to salt only the skewed ones. Rows that differ only in ``sum_cols`` are first
    summed into one row, within the same shuffle.
    """

    def sum_duplicates(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(input_df.drop(*sum_cols).columns).agg(
                *sum_columns(sum_cols)
            )
            if sum_cols
            else input_df
        )

    order_hash = xxhash64(*series.order)
    if hot_keys is None:
        bucketed = df.withColumn(
            SALT, pmod(order_hash, lit(parallelism(df.sparkSession)))
        )
    elif hot_keys.found:
        bucketed = spread(
            hot_keys.deal(hot_keys.condense(df, sum_duplicates), order_hash),
            hot_keys.table_rows,
            *series.keys,
            SALT,
        )
    else:
        bucketed = spread(df, hot_keys.table_rows, *series.keys)
    window = (
        series.newest_first(SALT) if SALT in bucketed.columns else series.newest_first()
    )
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted = sum_duplicates(bucketed).withColumns(
        {"_place": row_number().over(window), "_size": count("*").over(full_frame)}
    )
    trimmed = counted.filter(col("_place") <= limit)
    if SALT not in bucketed.columns:
        return trimmed.withColumn(count_col, col("_size")).drop("_place", "_size")
    if hot_keys:
        trimmed = spread(trimmed, hot_keys.table_rows, *series.keys)
    total_count = F.sum(when(col("_place") == 1, col("_size"))).over(
        Window.partitionBy(*series.keys)
    )
    return latest(
        trimmed.withColumn(count_col, total_count).drop(SALT, "_place", "_size"),
        series,
        limit,
    )


def null_pattern(columns: Sequence[str]) -> Column:
    """Build a bitmask indicating which of ``columns`` are null."""
    return sum(
        col(column).isNull().cast("int") * 2**bit for bit, column in enumerate(columns)
    )


def trim_for_last_values(
    df: DataFrame, series: Series, window_size: int, nullable: Sequence[str]
) -> DataFrame:
    """Trim each series to the rows needed for ``last_values`` of every column and its trailing mean.

    Keeps the latest ``window_size + 1`` rows per null pattern of the ``nullable`` columns. This covers the
    latest row, its full window, and each column's last non-null values. If that window is all null, the
    last non-null mean depends only on the last value before those nulls, which is also retained.
    """
    return latest(
        df.withColumn("_nulls", null_pattern(nullable)),
        series.per("_nulls"),
        window_size + 1,
    ).drop("_nulls")


def last_values(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Return one row per series with each column's last non-null value. Values may come from different rows."""
    with_sort_key = df.withColumn("_place", sort_key(series.order))
    agg_exprs = [
        max_by(name, when(col(name).isNotNull(), col("_place"))).alias(name)
        for name in columns
    ]
    return with_sort_key.groupBy(*series.keys).agg(*agg_exprs)


def current_form(
    recent: DataFrame,
    series: Series,
    window_size: int,
    mean_cols: Mapping[str, str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per series with the last non-null values of ``keep_cols`` and of the trailing means.

    Each series is processed in a single task, so ``recent`` must already be trimmed, e.g. by ``trim_for_last_values``.
    """
    with_means = recent.withColumns(
        trailing_means(mean_cols, series.oldest_first(), window_size)
    )
    return last_values(with_means, series, [*keep_cols, *mean_cols])
