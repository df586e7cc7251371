"""Test the MLB and NFL snapshots against hand-computed values, using synthetic results for real teams."""

from datetime import datetime

import pytest

from formguide.errors import DataError
from formguide.operators.series import FormRecipe
from formguide.plans.mlb.form import mlb_features
from formguide.plans.mlb.ranks import mlb_hitting_ranks, mlb_pitching_ranks
from formguide.plans.nfl.form import nfl_features
from formguide.plans.nfl.ranks import nfl_team_ranks
from formguide.sources.vocabulary import builtin_aliases
from tests.support import assert_same_rows, make_df

GAME_SCHEMA = "game_id long, commence_time string, home_team string, away_team string"
BATTER_SCHEMA = "game_id long, team string, at_bats int, hits int, home_runs int, walks double, strikeouts int"
PITCHER_SCHEMA = "team string, earned_runs int, innings_pitched double"

GAMES = [
    (1, "2024-04-01", " NYY ", "Boston Red Sox"),
    (2, "2024-04-02", "Yankees", "TBR"),
    (3, "2024-04-03", "BOS", "New York Yankees"),
    (4, "2024-04-04", "NYY", "Red Sox"),
    (5, "2024-04-05", "NYY", "WSH"),
]
PITCHERS = [("NYY", 1, 9.0), ("Tigers", 2, 9.0), ("TB", 3, 9.0), ("BOS", 3, 9.0)]
BATTERS = [
    (1, "NYY", 4, 2, 1, 0, 1),
    (1, "NYY", 4, 1, 0, float("nan"), 2),
    (1, "BOS", 4, 1, 0, 1, 0),
    (2, "NYY", 4, 2, 0, 1, 1),
    (2, "TB", 3, 0, 0, 0, 3),
    (3, "BOS", 4, 3, 1, 0, 0),
    (3, "NYY", 4, 1, 1, 2, 1),
    (4, "NYY", 5, 4, 2, 0, 0),
    (4, "BOS", 4, 2, 0, 0, 1),
    (4, "Astros", 4, 1, 0, 0, 0),
    (5, "NYY", 4, 4, 0, 0, 0),
    (99, "NYY", 4, 4, 0, 0, 0),
]
RESULTS = [
    (1, "2024-09-01", "KC", "BUF", 30, 20),
    (2, "2024-09-08", " KC ", "OAK", 20, 10),
    (3, "2024-09-15", "Buffalo Bills", "LV", 24, 14),
    (4, "2024-09-22", "KC", "LAR", 10, 22),
    (5, "2024-09-29", "KC", None, 28, 7),
    (6, "not yet known", "BUF", "KC", 3, None),
]


def make_baseball_source(spark, games=GAMES, batters=BATTERS, pitchers=PITCHERS):
    return builtin_aliases(spark) | {
        "games": make_df(spark, games, GAME_SCHEMA),
        "batter_stats": make_df(spark, batters, BATTER_SCHEMA),
        "pitcher_stats": make_df(spark, pitchers, PITCHER_SCHEMA),
    }


def make_football_source(spark, results=RESULTS):
    games = make_df(
        spark, results, f"{GAME_SCHEMA}, home_score double, away_score double"
    )
    return builtin_aliases(spark) | {"nfl_games": games}


def test_builtin_aliases_have_unique_raw_names(spark):
    counts = {
        name: (
            df.count(),
            df.select("raw_name").distinct().count(),
            df.select("team").distinct().count(),
        )
        for name, df in builtin_aliases(spark).items()
    }
    assert counts == {"mlb_aliases": (102, 102, 30), "nfl_aliases": (33, 33, 32)}


def test_ranks_include_unknown_teams_and_break_ties_by_name(spark):
    pitching = (
        mlb_pitching_ranks(spark, make_baseball_source(spark))
        .orderBy("pitching_rank")
        .collect()
    )
    hitting = (
        mlb_hitting_ranks(spark, make_baseball_source(spark))
        .orderBy("hitting_rank")
        .collect()
    )
    assert [row.team for row in pitching] == ["NYY", "0", "BOS", "TB"]
    assert [row.team for row in hitting] == ["NYY", "BOS", "0", "TB"]


def test_floating_point_error_in_innings_sum_does_not_affect_ties(spark):
    pitchers = [("TB", 1, 0.1), ("TB", 0, 0.2), ("BOS", 1, 0.3)]
    ranks = mlb_pitching_ranks(spark, make_baseball_source(spark, pitchers=pitchers))
    assert_same_rows(
        ranks.select("team", "total_ip", "pitching_rank"),
        [("BOS", 0.3, 1), ("TB", 0.3, 2)],
        tolerance=0,
    )


def test_baseball_snapshot(spark):
    home_cols = ["game_id_x", "total_adj_hits_x", "rolling_avg_adj_hits_home_perf"]
    away_cols = ["game_id_y", "total_adj_hits_y", "rolling_avg_adj_hits_away_perf"]
    assert_same_rows(
        mlb_features(spark, make_baseball_source(spark)).select(
            "team", *home_cols, *away_cols
        ),
        [
            ("0", None, None, None, 4, 0.0, None),
            ("BOS", 3, 3 * 60 / 31, None, 4, 2 * 60 / 31, 60 / 31),
            ("NYY", 4, 4 * 56 / 31, (3 * 56 + 2 * 54) / 31 / 2, 3, 56 / 31, None),
            ("TB", None, None, None, 2, 0.0, None),
        ],
    )


def test_game_against_unranked_opponent_counts_as_zero(spark):
    snapshot = mlb_features(
        spark, make_baseball_source(spark, pitchers=[("BOS", 3, 9.0)])
    )
    assert snapshot.filter(
        "team = 'NYY'"
    ).first().rolling_avg_adj_hits_home_perf == pytest.approx((3 * 60 / 31 + 0) / 2)


def test_missing_start_times_sort_last_and_last_non_null_time_is_kept(spark):
    games = [
        (50, "2024-04-01", "NYY", "BOS"),
        *[(game_id, "", "NYY", "BOS") for game_id in range(1, 21)],
    ]
    batters = [(game_id, "NYY", 4, game_id, 0, 0, 0) for game_id, *_ in games]
    row = mlb_features(spark, make_baseball_source(spark, games, batters)).first()
    assert (row.game_id_x, row.commence_time_x) == (20, datetime(2024, 4, 1))
    assert row.rolling_avg_adj_hits_home_perf == pytest.approx(14.5 * 56 / 31)


def test_supports_custom_form_config(spark):
    snapshot = mlb_features(
        spark, make_baseball_source(spark), recipe=FormRecipe(window=1, midpoint=4)
    )
    assert snapshot.filter("team = 'NYY'").first().rolling_avg_adj_hits_home_perf == 2.0


def test_supports_string_game_ids(spark):
    source = make_baseball_source(spark)
    for name in ("games", "batter_stats"):
        source[name] = source[name].withColumn(
            "game_id", source[name].game_id.cast("string")
        )
    assert mlb_features(spark, source).filter("team = 'NYY'").first().game_id_x == "4"


def test_football_ranks(spark):
    assert_same_rows(
        nfl_team_ranks(spark, make_football_source(spark)).select(
            "team", "offensive_rank", "defensive_rank"
        ),
        [
            ("Buffalo Bills", 1, 3),
            ("Kansas City Chiefs", 2, 2),
            ("LAR", 3, 1),
            ("Las Vegas Raiders", 4, 4),
        ],
    )


def test_football_snapshot_uses_last_non_null_value_per_column(spark):
    home_cols = [
        "game_id_x",
        "opponent_x",
        "adj_points_scored_x",
        "rolling_avg_adj_pts_scored_home",
    ]
    away_cols = ["game_id_y", "adj_points_scored_y", "rolling_avg_adj_pts_scored_away"]
    assert_same_rows(
        nfl_features(spark, make_football_source(spark)).select(
            "team", *home_cols, "rolling_avg_adj_pts_allowed_home", *away_cols
        ),
        [
            (
                "Buffalo Bills",
                3,
                "Las Vegas Raiders",
                24 * 58 / 33,
                None,
                None,
                1,
                20 * 62 / 33,
                None,
            ),
            (
                "Kansas City Chiefs",
                5,
                "LAR",
                10 * 64 / 33,
                1200 / 33,
                1060 / 33,
                None,
                None,
                None,
            ),
            ("LAR", None, None, None, None, None, 4, 22 * 62 / 33, None),
            (
                "Las Vegas Raiders",
                None,
                None,
                None,
                None,
                None,
                3,
                14 * 60 / 33,
                10 * 62 / 33,
            ),
        ],
    )


def test_form_is_retained_across_many_games_with_null_opponent(spark):
    results = [
        (game_id, "2024-09-01", "KC", "BUF" if game_id <= 8 else None, game_id, 50)
        for game_id in range(1, 30)
    ]
    results.append((30, "2024-09-01", "KC", "BUF", 0, 50))
    row = (
        nfl_features(spark, make_football_source(spark, results))
        .filter("team = 'Kansas City Chiefs'")
        .first()
    )
    assert (row.game_id_x, row.rolling_avg_adj_pts_scored_home) == (
        30,
        pytest.approx(8 * 64 / 33),
    )


def test_nan_score_drops_game_and_padded_full_name_is_distinct_team(spark):
    results = [
        (1, "2024-09-01", "KC", "BUF", float("nan"), 3),
        (2, "2024-09-08", " Buffalo Bills ", "BUF", 0, 0),
    ]
    teams = nfl_features(spark, make_football_source(spark, results)).select("team")
    assert_same_rows(teams, [(" Buffalo Bills ",), ("Buffalo Bills",)])


def test_malformed_timestamp_raises_data_error(spark):
    with pytest.raises(DataError, match="games has 1 malformed.*'soon'"):
        mlb_features(
            spark, make_baseball_source(spark, [*GAMES, (6, "soon", "Nobody", "NYY")])
        )
    with pytest.raises(DataError, match="nfl_games has 1 malformed.*'soon'"):
        nfl_features(
            spark,
            make_football_source(spark, [*RESULTS, (7, "soon", "KC", "BUF", 0, 0)]),
        )
