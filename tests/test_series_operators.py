"""Compare the chunked series operators with pure-Python reference implementations over each full series."""

import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from formguide.operators import history
from formguide.operators.history import (
    with_running_aggregates,
    in_stretches,
    with_lookback_columns,
    with_row_number,
    join_state_as_of,
)
from formguide.operators.joins import HotKeys
from formguide.operators.series import (
    Series,
    current_form,
    trim_for_last_values,
    latest_with_count,
    trailing_means,
)
from formguide.operators.series_rules import (
    DecayRule,
    WindowRule,
    apply_rules,
    decayed_mean,
    trailing_median,
)
from formguide.settings import SHUFFLE_ROWS
from tests.support import assert_same_rows, make_df, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team string, time int, id int, value int"
SERIES = Series(["team"], ["time", "id"])

teams = st.sampled_from(["a", "a", "a", "b", None])
fields = st.tuples(teams, st.none() | st.integers(0, 3), st.none() | st.integers(-9, 9))
rows_strategy = st.lists(fields, max_size=80).map(
    lambda rows: [(team, time, i, value) for i, (team, time, value) in enumerate(rows)]
)
few_examples = settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def make_skewed_rows(num_rows=3_000):
    rng = random.Random(1)
    return [
        (rng.choice("aaaab"), rng.choice([None, 7, 7, i]), i, rng.randint(0, 60))
        for i in range(num_rows)
    ]


def with_earlier_values(rows):
    """Yield each row with the preceding values in its series."""
    values_by_team = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2])):
        yield row, list(values_by_team[row[0]])
        values_by_team[row[0]].append(row[3])


def drop_nulls(values):
    return [value for value in values if value is not None]


def mean(values):
    return statistics.fmean(drop_nulls(values)) if drop_nulls(values) else None


def last(values):
    return drop_nulls(values)[-1] if drop_nulls(values) else None


def make_trailing_means(window_size):
    return lambda window: trailing_means({"mean": "value"}, window, window_size)


def test_nulls_count_toward_window_size_but_not_mean(spark):
    values = [8, None, None, None, None, 2, 4]
    df = make_df(spark, [("a", 0, i, value) for i, value in enumerate(values)], SCHEMA)
    means = (
        with_lookback_columns(df, SERIES, 4, make_trailing_means(4))
        .orderBy("id")
        .collect()
    )
    assert [row.mean for row in means] == [None, 8, 8, 8, 8, None, 2]


@few_examples
@given(rows=rows_strategy, games=st.integers(1, 6))
def test_lookback_across_small_chunks(spark, rows, games):
    expected = [
        (*row, mean(prior[-games:])) for row, prior in with_earlier_values(rows)
    ]
    assert_same_rows(
        with_lookback_columns(
            make_df(spark, rows, SCHEMA), SERIES, games, make_trailing_means(games)
        ),
        expected,
    )


def test_lookback_across_large_chunks_with_boundaries_from_another_table(spark):
    rows = make_skewed_rows()
    expected = [(*row, mean(prior[-10:])) for row, prior in with_earlier_values(rows)]
    boundary_df = make_df(spark, rows[::3], SCHEMA)
    assert_same_rows(
        with_lookback_columns(
            make_df(spark, rows, SCHEMA),
            SERIES,
            10,
            make_trailing_means(10),
            boundary_df,
        ),
        expected,
    )


def test_chunk_size_is_bounded_with_skewed_timestamps(spark):
    chunk_sizes = (
        in_stretches(make_df(spark, make_skewed_rows(), SCHEMA), SERIES)
        .groupBy("_stretch")
        .count()
    )
    assert chunk_sizes.agg(F.max("count")).first()[0] < 3_000 / 8


@few_examples
@given(rows=rows_strategy)
def test_with_running_aggregates(spark, rows):
    expected = [
        (*row, sum(drop_nulls(prior)), last(prior))
        for row, prior in with_earlier_values(rows)
    ]
    value_col = col("value")
    actual = with_running_aggregates(
        make_df(spark, rows, SCHEMA),
        SERIES,
        totals={"sum": value_col},
        lasts={"last": value_col},
    )
    assert_same_rows(actual, expected)


def test_with_row_number(spark):
    rows = make_skewed_rows()
    expected = [(*row, len(prior) + 1) for row, prior in with_earlier_values(rows)]
    assert_same_rows(
        with_row_number(make_df(spark, rows, SCHEMA), SERIES, "number"), expected
    )


def test_as_of_join_excludes_events_with_equal_timestamp(spark):
    events = make_df(
        spark,
        [("a", 1, 1, 10), ("a", 2, 2, 20), ("a", 2, 9, 40), ("b", 1, 4, 80)],
        SCHEMA,
    )
    df = make_df(
        spark, [("a", 1, 5), ("a", 2, 6), ("a", 3, 7), ("c", 3, 8)], SCHEMA
    ).drop("value")
    totals = join_state_as_of(df, events, SERIES, totals=["value"])
    assert_same_rows(totals.select("id", "value"), [(5, 0), (6, 10), (7, 70), (8, 0)])


@few_examples
@given(rows=rows_strategy, games=st.integers(1, 3))
def test_trimming_series_preserves_current_form(spark, rows, games):
    rows_by_team = defaultdict(list)
    for (team, *values), prior in with_earlier_values(rows):
        rows_by_team[team].append((*values, mean(prior[-games:])))
    expected = [
        (team, *map(last, zip(*team_rows))) for team, team_rows in rows_by_team.items()
    ]
    trimmed_df = trim_for_last_values(
        make_df(spark, rows, SCHEMA), SERIES, games, ["time", "value"]
    )
    assert_same_rows(
        current_form(
            trimmed_df, SERIES, games, {"mean": "value"}, ["time", "id", "value"]
        ),
        expected,
    )


def test_latest_with_count(spark):
    rows = make_skewed_rows(300)
    row_counts = {team: sum(row[0] == team for row in rows) for team in "ab"}
    latest_rows = [
        row
        for row, prior in with_earlier_values(rows)
        if row_counts[row[0]] - len(prior) <= 3
    ]
    expected = [(*row, row_counts[row[0]]) for row in latest_rows]
    assert_same_rows(
        latest_with_count(make_df(spark, rows, SCHEMA), SERIES, 3, "length"), expected
    )


@pytest.mark.parametrize("weight", [0.001, 0.25, 0.9])
def test_decayed_mean_is_exact_over_many_chunks(spark, weight):
    rows = make_skewed_rows()
    ewma_by_team = {}
    expected = []
    for row, prior in with_earlier_values(rows):
        team, value = row[0], float(row[3])
        expected.append(
            (
                *row,
                ewma_by_team.get(team),
                float(statistics.median(prior[-4:])) if prior else None,
            )
        )
        ewma_by_team[team] = weight * value + (1 - weight) * ewma_by_team.get(
            team, value
        )
    rules = {"decayed": decayed_mean(weight), "median": trailing_median(4)}
    assert_same_rows(
        apply_rules(make_df(spark, rows, SCHEMA), SERIES, "value", rules),
        expected,
        tolerance=1e-12,
    )


def test_decay_state_propagates_until_underflow(spark):
    df = make_df(spark, [("a", 0, i, int(i == 0)) for i in range(1_000)], SCHEMA)
    halving_rule = DecayRule(0.5, start=lambda value: value, gain=lambda value: value)
    assert (
        apply_rules(df, SERIES, "value", {"state": halving_rule})
        .filter("id = 999")
        .first()
        .state
        == 0.5**998
    )


def test_apply_rules_supports_custom_window_rule(spark):
    rows = make_skewed_rows(200)
    spread_rule = WindowRule(
        3, lambda value, window: F.max(value).over(window) - F.min(value).over(window)
    )
    expected = [
        (*row, max(prior[-3:]) - min(prior[-3:]) if prior else None)
        for row, prior in with_earlier_values(rows)
    ]
    assert_same_rows(
        apply_rules(
            make_df(spark, rows, SCHEMA), SERIES, "value", {"spread": spread_rule}
        ),
        expected,
    )


@pytest.mark.parametrize("long_series", [0, 200])
def test_running_aggregates_chunk_only_long_series(spark, monkeypatch, long_series):
    rows = [
        ("long" if i < long_series else str(i % 100), i % 7, i, i) for i in range(400)
    ]
    chunked_counts = []
    monkeypatch.setattr(
        history,
        "in_stretches",
        lambda *args: chunked_counts.append(args[0].count()) or in_stretches(*args),
    )
    totals = with_running_aggregates(
        make_df(spark, rows, SCHEMA), SERIES, totals={"total": col("value")}
    )
    assert_same_rows(
        totals, [(*row, sum(prior)) for row, prior in with_earlier_values(rows)]
    )
    assert sum(chunked_counts) == long_series


@pytest.mark.parametrize("copies", [1, 500])
def test_many_short_series_are_summed_and_trimmed_in_bounded_partitions(spark, copies):
    games = [
        (str(team), game, game, game) for team in range(200) for game in (1, 2, 3, 3)
    ]
    df = make_df(spark, [*games, *[("copied", None, 9, 1)] * copies], SCHEMA)
    with session_settings(spark, {SHUFFLE_ROWS.key: "40"}):
        latest_df = latest_with_count(
            df, SERIES, 2, "length", HotKeys(df, ["team"]), ["value"]
        )
        expected = [
            (str(team), game, game, total, 3)
            for team in range(200)
            for game, total in ((2, 2), (3, 6))
        ]
        assert_same_rows(latest_df, [*expected, ("copied", None, 9, copies, 1)])
        assert (
            latest_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 50
        )


@pytest.mark.parametrize("long_series", [0, 200])
def test_lookback_chunks_only_hot_keys(spark, monkeypatch, long_series):
    rows = [
        ("long" if i < long_series else str(i % 100), i % 7, i, i) for i in range(400)
    ]
    chunked_counts = []
    df = make_df(spark, rows, SCHEMA)
    monkeypatch.setattr(
        history,
        "in_stretches",
        lambda *args: chunked_counts.append(args[0].count()) or in_stretches(*args),
    )
    means = with_lookback_columns(
        df, SERIES, 2, make_trailing_means(2), hot=HotKeys(df, SERIES.keys)
    )
    assert_same_rows(
        means, [(*row, mean(prior[-2:])) for row, prior in with_earlier_values(rows)]
    )
    assert sum(chunked_counts) == long_series
