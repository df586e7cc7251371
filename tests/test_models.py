"""Evaluate the models on holdout games and check for data leakage from the prediction date onward."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from formguide.functions.times import game_day
from formguide.models.baseball import (
    mlb_feature_importance,
    mlb_home_win_model,
    mlb_total_runs_model,
)
from formguide.models.batters import _appearances_with_history, mlb_batter_hit_model
from formguide.models.football import nfl_score_model, nfl_walk_forward_backtest
from formguide.models.forecasts import (
    mlb_upcoming_predictions,
    nfl_upcoming_predictions,
)
from formguide.models.styles import STYLE_RATES, mlb_batter_clusters
from formguide.plans.mlb.league import Baseball
from formguide.plans.mlb.sql import BASEBALL_CTES
from formguide.plans.nfl.sql import FOOTBALL_CTES
from formguide.sources import StoredTable, open_source
from tests.messy_league import MLB_ALIASES
from tests.support import assert_same_rows, data_folder, run_sql, tables

PLAYED_GAMES_FILTER = (
    "WHERE home_score + away_score IS NOT NULL AND commence_time IS NOT NULL"
)


def split(sql, source):
    pdf = run_sql(sql, source).to_pandas()
    is_train = pdf.commence_time < "2022-03-01"
    return pdf[is_train], pdf[~is_train]


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def rmse(actual, predicted):
    return np.sqrt(((actual - predicted) ** 2).to_numpy().mean())


def assert_columns_match(result, expected, *columns):
    assert_same_rows(
        result[list(columns)].itertuples(index=False),
        expected[list(columns)].itertuples(index=False),
    )


def test_total_runs_model_beats_training_mean(spark, sample):
    sql = f"{BASEBALL_CTES} SELECT *, home_score + away_score AS total_runs FROM kept {PLAYED_GAMES_FILTER}"
    train, holdout = split(sql, sample)
    result = mlb_total_runs_model(spark, sample).toPandas()
    assert_columns_match(result, holdout, "game_id", "total_runs")
    assert rmse(result.total_runs, result.predicted_runs) < 0.99 * rmse(
        result.total_runs, train.total_runs.mean()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_batter_hit_model_beats_training_base_rate(spark, scale):
    sample = data_folder(scale)
    sql = f"""{BASEBALL_CTES} SELECT game_id, player_id, commence_time, max(hits) > 0 AS had_hit FROM game_batters
        WHERE opponent IS NOT NULL AND player_id IS NOT NULL AND commence_time IS NOT NULL GROUP BY ALL"""
    train, holdout = split(sql, sample)
    result = mlb_batter_hit_model(spark, sample).toPandas()
    assert_columns_match(result, holdout, "game_id", "player_id", "had_hit")
    assert log_loss(result.had_hit, result.hit_probability) < 0.99 * log_loss(
        result.had_hit, train.had_hit.mean()
    )


@pytest.mark.parametrize("large", [False, True])
def test_batter_history_uses_integer_sums_over_prior_game_days(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    days = [1, 4, 4, 9, 20]
    games = [
        (game_id, datetime(2020, 5, day, game_id), "ASH", "BAY")
        for game_id, day in enumerate(days)
    ]
    batter_rows = [
        (game_id, "ASH", 1, 20, 2**game_id) for game_id in (0, 0, 1, 2, 3, 4)
    ] + [(3, "BAY", 2, 4, 1)]
    league = Baseball(
        spark,
        tables(spark, games=games, batter_stats=batter_rows, mlb_aliases=MLB_ALIASES),
    )
    history_df = _appearances_with_history(league, recent_days=2)
    assert "double" not in dict(history_df.dtypes).values()
    assert_same_rows(
        history_df.select(
            "player_id", "game_id", "overall_hits", "recent_hits", "recent_games"
        ),
        [
            (1, 0, 0, 0, 0),
            (1, 1, 2, 2, 1),
            (1, 2, 2, 2, 1),
            (1, 3, 8, 8, 3),
            (1, 4, 16, 14, 3),
            (2, 3, 0, 0, 0),
        ],
    )


def test_score_model_beats_training_means(spark, sample):
    train, holdout = split(
        f"{FOOTBALL_CTES} SELECT * FROM fixtures {PLAYED_GAMES_FILTER}", sample
    )
    result = nfl_score_model(spark, sample).toPandas()
    assert_columns_match(result, holdout, "game_id", "home_score", "away_score")
    for column in ("home_score", "away_score"):
        assert rmse(result[column], result[f"predicted_{column}"]) < 0.98 * rmse(
            result[column], train[column].mean()
        )


def test_backtest_beats_mean_of_prior_seasons(spark, sample, folder):
    sql = f"{FOOTBALL_CTES} SELECT *, points_scored - points_allowed AS margin FROM full_sides WHERE is_home_game"
    games = run_sql(sql, sample).to_pandas()
    baselines = {
        season: games.margin[games.season < season].mean()
        for season in games.season.unique()
    }
    expected = games.assign(baseline_margin=games.season.map(baselines)).dropna()
    result = nfl_walk_forward_backtest(spark, sample, folder).toPandas()
    assert_columns_match(
        result, expected, "game_id", "season", "margin", "baseline_margin"
    )
    assert rmse(result.margin, result.predicted_margin) < 0.97 * rmse(
        result.margin, result.baseline_margin
    )
    assert_same_rows(
        StoredTable(spark, folder, "backtest_errors").read(),
        [
            (
                int(season),
                len(group),
                rmse(group.margin, group.predicted_margin),
                rmse(group.margin, group.baseline_margin),
            )
            for season, group in result.groupby("season")
        ],
    )


def test_forecasts_correlate_with_recent_margins_and_match_stored_model(
    spark, sample, folder
):
    _, recent_games = split(f"{FOOTBALL_CTES} SELECT * FROM full_sides", sample)
    mean_margins = (
        (recent_games.points_scored - recent_games.points_allowed)
        .groupby(recent_games.team)
        .mean()
    )
    unplayed_games = run_sql(
        f"{FOOTBALL_CTES} FROM fixtures WHERE coalesce(home_score, away_score) IS NULL",
        sample,
    )
    forecasts_df = nfl_upcoming_predictions(spark, sample, folder)
    result = forecasts_df.toPandas()
    assert_columns_match(
        result, unplayed_games.to_pandas(), "game_id", "home_team", "away_team"
    )
    margin_diff = result.home_team.map(mean_margins).fillna(0) - result.away_team.map(
        mean_margins
    ).fillna(0)
    assert (
        margin_diff.corr(result.predicted_margin) > 0.5
        and margin_diff.corr(result.home_win_probability) > 0.5
    )
    assert_same_rows(
        nfl_upcoming_predictions(spark, sample, folder, retrain=False), forecasts_df
    )


def test_baseball_forecasts_beat_neutral_baseline_on_masked_scores(spark, sample):
    games_df = open_source(spark, sample).read("games")
    is_holdout = year("commence_time") == 2024
    masked_df = games_df.withColumns(
        {
            column: when(~is_holdout, col(column))
            for column in ("home_score", "away_score")
        }
    )
    outcomes_df = games_df.where(
        is_holdout & (games_df.home_score != games_df.away_score)
    ).drop("home_team", "away_team")
    result = (
        mlb_upcoming_predictions(spark, [{"games": masked_df}, sample])
        .join(outcomes_df, "game_id")
        .toPandas()
    )
    margin = result.home_score - result.away_score
    assert log_loss(margin > 0, result.home_win_probability) < 0.99 * np.log(2)
    assert rmse(margin, result.predicted_margin) < 0.99 * rmse(margin, 0)


@pytest.mark.parametrize(
    "job, estimates",
    [
        (mlb_home_win_model, ["home_win_probability"]),
        (mlb_total_runs_model, ["predicted_runs"]),
        (mlb_batter_hit_model, ["player_id", "hit_probability"]),
        (nfl_score_model, ["predicted_home_score", "predicted_away_score"]),
        (nfl_walk_forward_backtest, ["predicted_margin"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_same_day_and_future_results_do_not_leak_into_predictions(
    spark, messy, job, estimates
):
    source = open_source(spark, messy)
    games_df = source.read("games" if job.__name__.startswith("mlb") else "nfl_games")
    predictions_df = job(spark, source).join(
        games_df.select("game_id", game_day().alias("day")), "game_id"
    )
    cutoff_day = predictions_df.agg(F.min("day")).first()[0]

    is_holdout = game_day() >= cutoff_day
    in_holdout_game = col("game_id").isin(
        [row.game_id for row in source.read("games").where(is_holdout).collect()]
    )
    perturbations = {
        "games": (is_holdout, ["home_score", "away_score"]),
        "nfl_games": (is_holdout, ["home_score", "away_score"]),
        "batter_stats": (in_holdout_game, ["hits", "at_bats", "walks"]),
        "pitcher_stats": (in_holdout_game, ["earned_runs"]),
    }
    perturbed_tables = {
        table: source.read(table).withColumns(
            {
                column: when(condition, 50 - 7 * col(column)).otherwise(col(column))
                for column in columns
            }
        )
        for table, (condition, columns) in perturbations.items()
    }
    expected, actual = (
        df.join(games_df.where(game_day() == cutoff_day), "game_id", "semi")
        .select("game_id", *estimates)
        .collect()
        for df in (predictions_df, job(spark, [perturbed_tables, source]))
    )
    assert expected and np.isfinite(np.array(expected, float)).all()
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_model_without_training_data_predicts_even_odds(spark, messy):
    probabilities_df = (
        mlb_home_win_model(spark, messy, holdout_start="1900-01-01")
        .select("home_win_probability")
        .distinct()
    )
    assert_same_rows(probabilities_df, [(0.5,)])


@pytest.mark.parametrize(
    "job",
    [
        mlb_total_runs_model,
        mlb_batter_clusters,
        mlb_feature_importance,
        nfl_walk_forward_backtest,
        nfl_upcoming_predictions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_clusters_are_compact_and_assign_players_to_nearest_centroid(
    spark, sample, folder
):
    result = mlb_batter_clusters(spark, sample, folder).toPandas()
    sql = f"""{BASEBALL_CTES} SELECT player_id, sum(walks) / sum(at_bats) AS walk_rate
        FROM batters WHERE player_id IS NOT NULL GROUP BY player_id HAVING sum(at_bats) >= 30"""
    assert_columns_match(
        result, run_sql(sql, sample).to_pandas(), "player_id", "walk_rate"
    )

    rates = result[list(STYLE_RATES)]
    scaled_rates = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = scaled_rates.groupby(result.cluster_id).mean()
    squared_distances = (
        (scaled_rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(result)), result.cluster_id].sum()
        <= 0.55 * (scaled_rates**2).to_numpy().sum()
    )
    stored_df = (
        StoredTable(spark, folder, "batter_cluster_centres").read().drop("player_count")
    )
    assert_same_rows(stored_df, rates.groupby(result.cluster_id).mean().itertuples())


@pytest.mark.parametrize(
    "hits, styles",
    [
        ([9], 1),
        ([9] * 50 + [3], 2),
        ([3, 9, 20], 3),
        ([9] * 500 + [10, 11, 30], 4),
        ([9] * 50 + [10, 300, 90_000], 4),
    ],
)
def test_cluster_count_with_few_distinct_feature_vectors(spark, hits, styles):
    batter_rows = [
        (1, "ASH", player_id, 30, hit_count, 0, 0, 0)
        for player_id, hit_count in enumerate(hits)
    ]
    clustered_df = mlb_batter_clusters(spark, tables(spark, batter_stats=batter_rows))
    assert clustered_df.select("cluster_id").distinct().count() == styles


def test_pitching_ranks_have_highest_feature_importance(spark, sample):
    result = mlb_feature_importance(spark, sample).orderBy("importance_rank").collect()
    assert [row.importance_rank for row in result] == list(range(1, 11))
    assert {row.feature for row in result[:2] if row.is_useful} == {
        "home_pitching_rank",
        "away_pitching_rank",
    }
    assert result[0].model_log_loss < np.log(2) and not result[-1].is_useful


def test_feature_importance_detects_synthetic_signal(spark):
    """Teams alternate 150-day hot and cold batting streaks, and the home team wins exactly when it is hot."""
    rng = random.Random(0)
    teams = ["ASH", "BAY", "COB", None]
    games, batter_rows = [], []
    for day in range(1_200):
        home, away = rng.sample(teams, 2)
        on_hot_streak = {
            team: (day // 150 + teams.index(team)) % 2 for team in (home, away)
        }
        games.append(
            (
                day,
                datetime(2020, 1, 1) + timedelta(day),
                home,
                away,
                2 * on_hot_streak[home],
                1,
            )
        )
        for team, is_hot in on_hot_streak.items():
            batter_rows.append(
                (day, team, 1, 30, 3 + 6 * is_hot, None, *rng.sample(range(9), 2))
            )
    pitcher_rows = [(game_id, team, 1, 3, 9.0) for game_id, team, *_ in batter_rows]
    source = tables(
        spark,
        games=games,
        batter_stats=batter_rows,
        pitcher_stats=pitcher_rows,
        mlb_aliases=MLB_ALIASES,
    )
    result = {
        row.feature: row for row in mlb_feature_importance(spark, source).collect()
    }
    assert (
        result["home_hits_form"].importance_rank,
        result["home_hits_form"].is_useful,
    ) == (1, True)
    assert (
        result["home_homers_form"].loss_increase,
        result["home_homers_form"].is_useful,
    ) == (0, False)


def test_forecasts_include_teams_without_history(spark, messy):
    new_team_tables = tables(
        spark,
        nfl_games=[
            (-1, "2010-01-01", "New", "Newer"),
            (-2, "2030-01-01", "New", "ASH"),
        ],
    )
    games_df = (
        open_source(spark, messy).read("nfl_games").union(new_team_tables["nfl_games"])
    )
    result = nfl_upcoming_predictions(
        spark, [{"nfl_games": games_df}, messy]
    ).toPandas()
    assert {-1, -2} < set(result.game_id) and np.isfinite(result.predicted_margin).all()
    assert result.home_win_probability.between(0, 1, inclusive="neither").all()
