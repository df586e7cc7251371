"""Tests for boundaries, tie-breaking and point-in-time correctness on small, hand-computed synthetic datasets."""

from datetime import date

import pytest
from pyspark.sql.functions import avg

from formguide.plans.mlb import form as mlb_form
from formguide.plans.mlb.players import mlb_adjusted_leaders, mlb_pitcher_workload
from formguide.plans.mlb.pregame import mlb_daily_pitching_ranks, mlb_pregame_features
from formguide.plans.mlb.ranks import mlb_season_ranks
from formguide.plans.nfl import form as nfl_form
from formguide.plans.nfl.meetings import nfl_head_to_head_form
from formguide.plans.nfl.ranks import nfl_schedule_strength
from tests.support import assert_same_rows, tables


def make_baseball_source(spark, games, batters=(), pitchers=()):
    """Build an MLB source. Batters are (game, team, player, hits); pitchers are (game, team, player, earned runs, innings)."""
    batter_rows = [
        (game_id, team, player_id, 4, hits, 0, 0, 0)
        for game_id, team, player_id, hits in batters
    ]
    aliases = [(team, team) for team in "ABCD"]
    return tables(
        spark,
        games=games,
        batter_stats=batter_rows,
        pitcher_stats=pitchers,
        mlb_aliases=aliases,
    )


def make_football_source(spark, games):
    return tables(spark, nfl_games=games, nfl_aliases=[])


@pytest.fixture
def three_days(spark):
    """Three days of games: A ranks first in pitching after day 1, then drops below B after the day 2 doubleheader."""
    start_times = [
        "2024-05-01 23:59:59",
        "2024-05-02 00:00:00",
        "2024-05-02 18:00:00",
        "2024-05-03 12:00:00",
    ]
    games = [
        (game_id, start_time, "A", "B")
        for game_id, start_time in enumerate(start_times, start=1)
    ]
    pitchers = [
        (1, "A", 1, 1, 9.0),
        (1, "B", 2, 2, 9.0),
        (2, "A", 1, 9, 9.0),
        (4, "B", 2, 99, 1.0),
    ]
    return make_baseball_source(
        spark,
        games,
        [(1, "A", 1, 5), (2, "A", 1, 1), (3, "A", 1, 2), (4, "A", 1, 50)],
        pitchers,
    )


def test_daily_ranks_use_only_prior_dates(spark, three_days):
    day_2, day_3 = date(2024, 5, 2), date(2024, 5, 3)
    ranks = mlb_daily_pitching_ranks(spark, three_days).select(
        "as_of", "team", "total_er", "pitching_rank"
    )
    assert_same_rows(
        ranks,
        [
            (day_2, "A", 1, 1),
            (day_2, "B", 2, 2),
            (day_3, "A", 10, 2),
            (day_3, "B", 2, 1),
        ],
    )


def test_pregame_features_use_only_prior_dates_and_point_in_time_ranks(
    spark, three_days
):
    features = mlb_pregame_features(spark, three_days).select(
        "game_id", "away_pitching_rank", "home_hits_form"
    )
    last_form = (0 + (1 + 2) * 29 / 15.5) / 3
    assert_same_rows(
        features, [(1, None, None), (2, 2, 0.0), (3, 2, 0.0), (4, 1, last_form)]
    )


def test_workload_includes_168_hour_boundary_and_excludes_simultaneous_games(spark):
    start_times = [
        "2024-05-01 12:00:00",
        "2024-05-08 12:00:00",
        "2024-05-08 12:00:00",
        "2024-05-08 12:00:00.000001",
    ]
    pitchers = [
        (0, "A", 7, 0, 5.2),
        (1, "A", 7, 0, 1.0),
        (1, "A", 7, 0, 1.0),
        (2, "A", 7, 0, 0.1),
        (3, "A", 7, 0, 2.0),
    ]
    workload = mlb_pitcher_workload(
        spark,
        make_baseball_source(spark, list(enumerate(start_times)), pitchers=pitchers),
    )
    assert_same_rows(
        workload,
        [
            (7, 0, 17, 0, 0, None),
            (7, 1, 3, 1, 17, 7),
            (7, 2, 1, 1, 17, 7),
            (7, 3, 6, 2, 4, 0),
        ],
    )


def test_head_to_head_history_excludes_simultaneous_games(spark):
    games = [
        (1, "2024-09-01", "A", "B", 10, 3),
        (2, "2024-09-08", "B", "A", 20, 0),
        (3, "2024-09-08", "A", "B", 6, 6),
        (4, "2024-09-15", "B", "A"),
    ]
    assert_same_rows(
        nfl_head_to_head_form(spark, make_football_source(spark, games)).drop(
            "home_team", "away_team"
        ),
        [
            (1, 0, 0, 0, None),
            (2, 1, 0, 1, -7.0),
            (3, 1, 1, 0, 7.0),
            (4, 3, 1, 1, 13 / 3),
        ],
    )


@pytest.mark.parametrize("split_series", [False, True])
def test_head_to_head_handles_duplicates_partial_scores_and_missing_teams(
    spark, request, split_series
):
    if split_series:
        request.getfixturevalue("as_if_large")
    games = [
        *[(1, "2024-09-01", "B", "A", 10, 3)] * 2,
        (2, "2024-09-08", "A", "B", 20, None),
        (3, None, "A", "B", 50, 0),
        (4, "2024-09-09", None, "B", 50, 0),
        (5, "2024-09-09", "B", "B", 50, 0),
        (6, "2024-09-15", "B", "A", 0, 0),
        (7, "2024-09-22", "", "A"),
    ]
    assert_same_rows(
        nfl_head_to_head_form(spark, make_football_source(spark, games)),
        [
            *[(1, "B", "A", 0, 0, 0, None)] * 2,
            (2, "A", "B", 2, 0, 2, -7.0),
            (6, "B", "A", 2, 2, 0, 7.0),
            (7, "", "A", 0, 0, 0, None),
        ],
    )


def test_leaders_break_exact_ties_by_player_id(spark):
    # B, C and D rank 1, 2 and 3, so hits against them have relative weights 30, 29 and 28: 30 + 28 ties with 2 * 29.
    games = [
        (rank, "2024-05-01", "A", team) for rank, team in enumerate("BCD", start=1)
    ]
    pitchers = [(rank, team, 9, rank, 9.0) for rank, team in enumerate("BCD", start=1)]
    batters = [
        (2, "A", 1, 2),
        (1, "A", 2, 1),
        (3, "A", 2, 1),
        (2, "A", 3, 2),
        (1, "A", 4, 2),
    ]
    leaders = mlb_adjusted_leaders(
        spark, make_baseball_source(spark, games, batters, pitchers)
    )
    assert_same_rows(
        leaders.select("leader_rank", "player_id", "adj_hits"),
        [(1, 4, 60 / 15.5), (2, 1, 58 / 15.5), (3, 2, 58 / 15.5), (4, 3, 58 / 15.5)],
    )


def test_rank_gain_is_null_after_missing_season(spark):
    games = [(year, f"{year}-05-01", "A", "B") for year in (2020, 2021, 2023)]
    earned_runs = {2020: (1, 2), 2021: (2, 1), 2023: (1, 2)}
    pitchers = [
        (year, team, 1, runs, 9.0)
        for year in earned_runs
        for team, runs in zip("AB", earned_runs[year])
    ]
    ranks = mlb_season_ranks(
        spark, make_baseball_source(spark, games, pitchers=pitchers)
    ).filter("team = 'A'")
    assert_same_rows(
        ranks.select("season", "pitching_rank", "pitching_rank_gain"),
        [(2020, 1, None), (2021, 2, -1), (2023, 1, None)],
    )


def test_schedule_strength_skips_opponents_that_played_no_other_team(spark):
    games = [
        (1, "2024-09-01", "A", "B", 7, 0),
        (2, "2024-09-08", "B", "C", 3, 3),
        (3, "2025-01-05", "B", "C", 9, 0),
    ]
    strength = nfl_schedule_strength(spark, make_football_source(spark, games)).select(
        "season", "team", "opponent_win_share"
    )
    assert_same_rows(strength, [(2024, "A", 0.75), (2024, "B", None), (2024, "C", 0.0)])


@pytest.mark.parametrize(
    "form, breakdown, snapshot, at_home",
    [
        (
            mlb_form,
            mlb_form.mlb_form_breakdown,
            mlb_form.mlb_features,
            "location = 'Home'",
        ),
        (nfl_form, nfl_form.nfl_form_breakdown, nfl_form.nfl_features, "is_home_game"),
    ],
    ids=["mlb", "nfl"],
)
def test_breakdown_means_match_snapshot_features(
    spark, messy, form, breakdown, snapshot, at_home
):
    breakdown_df = breakdown(spark, messy)
    snapshot_df = snapshot(spark, messy)
    for venue_filter, feature_cols in (
        (at_home, form.HOME_FEATURES),
        (f"NOT ({at_home})", form.AWAY_FEATURES),
    ):
        means = (
            breakdown_df.filter(venue_filter)
            .groupBy("team")
            .agg(*map(avg, form.MEANS.values()))
            .dropna()
        )
        assert_same_rows(
            means, snapshot_df.select("team", *feature_cols).join(means, "team", "semi")
        )
        assert means.count() > 2
