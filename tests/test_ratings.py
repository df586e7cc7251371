"""Compare the ratings with dense-matrix or per-game reference implementations on the messy test data."""

from collections import defaultdict

import numpy as np
import pytest

from formguide.plans.mlb.sql import BASEBALL_CTES
from formguide.plans.nfl.sql import FOOTBALL_CTES
from formguide.ratings import effects as solver
from formguide.ratings.baseball import mlb_batter_pitcher_effects, mlb_win_strengths
from formguide.ratings.effects import fit_effects
from formguide.ratings.football import nfl_elo_history, nfl_offence_defence_ratings
from formguide.ratings.uncertainty import nfl_rank_uncertainty
from formguide.settings import SHUFFLE_ROWS, TASK_ROWS
from tests.messy_league import MLB_ALIASES
from tests.support import (
    assert_same_rows,
    make_df,
    rows_of,
    run_sql,
    session_settings,
    tables,
)


@pytest.fixture(params=["in_one_task", "distributed"])
def either_solver(request, spark):
    with session_settings(
        spark, {TASK_ROWS.key: "0"} if request.param == "distributed" else {}
    ):
        yield


def dense_effects(observations, penalty):
    """Fit a weighted ridge regression on one-hot encoded entities. Observations are (first, second, weight, value)."""
    entities = sorted({(side, row[side]) for row in observations for side in (0, 1)})
    design_matrix = np.array(
        [[row[side] == entity for side, entity in entities] for row in observations],
        float,
    )
    weights, values = np.array([row[2:] for row in observations], float).T
    normal_matrix = design_matrix.T @ (
        design_matrix * weights[:, None]
    ) + penalty * np.eye(len(entities))
    return dict(
        zip(
            entities,
            np.linalg.solve(
                normal_matrix, design_matrix.T @ (weights * values)
            ).tolist(),
        )
    )


@pytest.mark.usefixtures("either_solver")
def test_offence_and_defence_ratings(spark, messy):
    team_games = run_sql(f"{FOOTBALL_CTES} SELECT * FROM full_sides", messy).to_pandas()
    expected = []
    for season, games in team_games.groupby("season"):
        residuals = games.points_scored - games.groupby(
            "is_home_game"
        ).points_scored.transform("mean")
        effects = dense_effects(
            list(zip(games.team, games.opponent, np.ones(len(games)), residuals)),
            penalty=1,
        )
        mean = float(games.points_scored.mean())
        expected += [
            (
                int(season),
                team,
                int(count),
                mean + effects[0, team],
                mean + effects[1, team],
            )
            for team, count in games.team.value_counts().items()
        ]
    assert_same_rows(nfl_offence_defence_ratings(spark, messy), expected)


@pytest.mark.parametrize("large", [False, True])
def test_elo_history(spark, messy, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    sql = f"{FOOTBALL_CTES} SELECT *, date_trunc('month', commence_time)::DATE AS month FROM full_sides"
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, games in run_sql(sql, messy).to_pandas().groupby("month"):
        residuals_by_team = defaultdict(list)
        for game in games.itertuples():
            outcome = (np.sign(game.points_scored - game.points_allowed) + 1) / 2
            residuals_by_team[game.team].append(
                outcome
                - 1 / (1 + 10 ** ((ratings[game.opponent] - ratings[game.team]) / 400))
            )
        for team, residuals in residuals_by_team.items():
            previous_rating, ratings[team] = ratings[team], ratings[team] + 80 * float(
                np.mean(residuals)
            )
            expected.append(
                (month, team, len(residuals), previous_rating, ratings[team])
            )
    assert_same_rows(nfl_elo_history(spark, messy), expected)


def assert_expected_wins_equal_actual_wins(spark, source):
    sql = f"""{BASEBALL_CTES}
        SELECT year(commence_time), home_team, away_team, home_score > away_score
        FROM kept WHERE commence_time IS NOT NULL AND home_score <> away_score"""
    ratings = {
        (row.season, row.team): row
        for row in mlb_win_strengths(spark, source).collect()
    }
    games = defaultdict(list)
    for season, home, away, home_won in rows_of(run_sql(sql, source)):
        games[season, home].append((ratings[season, away].strength, home_won))
        games[season, away].append((ratings[season, home].strength, not home_won))
    assert games.keys() == ratings.keys()
    for key, row in ratings.items():
        assert (row.wins, row.wins + row.losses) == (
            sum(won for _, won in games[key]),
            len(games[key]),
        )
        opponent_strengths = [strength for strength, _ in games[key]] + [1, 1]
        expected_wins = sum(
            row.strength / (row.strength + strength) for strength in opponent_strengths
        )
        assert expected_wins == pytest.approx(row.wins + 1, abs=1e-8)


def test_win_strengths(spark, messy, sample):
    assert_expected_wins_equal_actual_wins(spark, messy)
    assert_expected_wins_equal_actual_wins(spark, sample)


def test_win_strengths_stay_finite_under_perfect_separation(spark):
    matchups = [("ASH", "BAY"), ("BAY", "COB"), ("COB", "Firs")]
    games = [
        (game_id, "2024-05-01", *matchups[game_id % 3], 1, 0)
        for game_id in range(9_000)
    ]
    source = tables(
        spark, games=games, mlb_aliases=MLB_ALIASES, batter_stats=[], pitcher_stats=[]
    )
    assert_expected_wins_equal_actual_wins(spark, source)


@pytest.mark.parametrize(
    "job, limit",
    [
        (mlb_win_strengths, "baseball._MAX_NEWTON_STEPS"),
        (nfl_offence_defence_ratings, "effects._MAX_STEPS"),
        (mlb_batter_pitcher_effects, "effects._MAX_STEPS"),
    ],
)
def test_solver_raises_on_non_convergence(spark, messy, monkeypatch, job, limit):
    monkeypatch.setattr(f"formguide.ratings.{limit}", 1)
    with pytest.raises(Exception, match="did not settle within 1 steps"):
        job(spark, messy).collect()


def test_batter_and_pitcher_effects(spark, messy):
    sql = f"""{BASEBALL_CTES.replace("coalesce(hits, 0)", "hits")}, leads AS (
        SELECT game_id, opponent AS team, first(player_id ORDER BY innings DESC, player_id) AS pitcher
        FROM game_pitchers WHERE player_id IS NOT NULL GROUP BY ALL
    )
    SELECT player_id, pitcher, at_bats, hits FROM batters JOIN leads USING (game_id, team)
    WHERE player_id IS NOT NULL AND at_bats > 0 AND hits IS NOT NULL"""
    rows = rows_of(run_sql(sql, messy))
    league_average = sum(row[3] for row in rows) / sum(row[2] for row in rows)
    effects = dense_effects(
        [(*row[:3], row[3] / row[2] - league_average) for row in rows], penalty=100
    )
    expected = [
        (
            ("batter", "pitcher")[side],
            player_id,
            sum(row[2] for row in rows if row[side] == player_id),
            league_average + effect,
        )
        for (side, player_id), effect in effects.items()
    ]
    assert_same_rows(mlb_batter_pitcher_effects(spark, messy), expected, tolerance=1e-8)


@pytest.mark.usefixtures("as_if_large")
def test_fit_effects_when_entities_exceed_broadcast_threshold(spark):
    observations = [(1, 1, 3, 0.5), (1, 2, 40, -0.1), (2, 2, 7, 0.3), (3, 9, 1, 2.0)]
    rows = [
        (first, second, weight, weight * value)
        for first, second, weight, value in observations
    ]
    effects_df = fit_effects(
        make_df(spark, rows, "first int, second int, weight int, excess double"),
        penalty=2,
    )
    expected = [
        (side == 0, entity, effect)
        for (side, entity), effect in dense_effects(observations, 2).items()
    ]
    assert_same_rows(effects_df.drop("weight"), expected, tolerance=1e-8)


def test_large_input_is_split_into_tiles_without_changing_effects(spark, monkeypatch):
    rng = np.random.default_rng(0)
    tile_sizes = []
    original_tiles_and_blocks = solver._tiles_and_blocks
    observations = [
        (i // 20, i % 20, 1 + i % 7, float(rng.normal())) for i in range(400) if i % 3
    ]
    rows = [
        (first, second, weight, weight * value)
        for first, second, weight, value in observations
    ]

    def record_tile_sizes(*args):
        tiles, blocks = original_tiles_and_blocks(*args)
        tile_sizes.extend(
            tiles.values().map(lambda tile: len(tile["weight"])).collect()
        )
        return tiles, blocks

    monkeypatch.setattr(solver, "_tiles_and_blocks", record_tile_sizes)
    with session_settings(spark, {SHUFFLE_ROWS.key: "8"}):
        effects_df = fit_effects(
            make_df(spark, rows, "first int, second int, weight int, excess double"),
            penalty=20,
        )
    expected = [
        (side == 0, entity, effect)
        for (side, entity), effect in dense_effects(observations, 20).items()
    ]
    assert_same_rows(effects_df.drop("weight"), expected, tolerance=1e-7)
    assert sum(tile_sizes) == len(rows) and max(tile_sizes) < len(rows) / 4


@pytest.mark.parametrize("tables_used", ["messy", "sample"])
def test_rank_uncertainty_matches_normal_approximation_and_is_deterministic(
    spark, request, tables_used
):
    source = request.getfixturevalue(tables_used)
    sql = f"""{FOOTBALL_CTES}
        SELECT team, count(*), avg(points_scored), stddev_pop(points_scored) FROM sides GROUP BY team"""
    team_stats = rows_of(run_sql(sql, source))
    result = {row.team: row for row in nfl_rank_uncertainty(spark, source).collect()}
    assert len(result) == len(team_stats)
    for rank, (team, game_count, mean, stddev) in enumerate(
        sorted(team_stats, key=lambda row: -row[2]), start=1
    ):
        row, standard_error = result[team], stddev / game_count**0.5
        assert (row.game_count, row.mean_points) == (game_count, pytest.approx(mean))
        assert 1 <= row.rank_low <= rank <= row.rank_high <= len(
            team_stats
        ) and isinstance(row.rank_low, int)
        if game_count >= 30:
            assert row.mean_low == pytest.approx(
                mean - 1.645 * standard_error, abs=0.8 * standard_error
            )
            assert row.mean_high == pytest.approx(
                mean + 1.645 * standard_error, abs=0.8 * standard_error
            )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            nfl_rank_uncertainty(spark, source), result.values(), tolerance=0
        )


@pytest.mark.parametrize(
    "job",
    [
        nfl_offence_defence_ratings,
        nfl_elo_history,
        mlb_win_strengths,
        mlb_batter_pitcher_effects,
        nfl_rank_uncertainty,
    ],
)
def test_empty_input_returns_no_ratings(spark, empty, job):
    assert job(spark, empty).collect() == []
