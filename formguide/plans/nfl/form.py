"""NFL team form: rolling averages of points adjusted for opponent rank.

Ranks are computed over the full table, so historical games are weighted using later results. This is
fine for a current snapshot, but models and backtests should use ``pregame`` to avoid data leakage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
)

from formguide.operators.history import with_lookback_columns
from formguide.operators.joins import join_lookup
from formguide.operators.matchups import upcoming_with_form, pivot_by_venue
from formguide.operators.ranking import as_opponent
from formguide.operators.series import (
    FormRecipe,
    current_form,
    trim_for_last_values,
    form_window,
    trailing_means,
)
from formguide.operators.series_rules import apply_rules, decayed_mean, trailing_median
from formguide.plans.nfl.league import (
    POINTS,
    FORM_CONFIG,
    TEAM_VENUE_SERIES,
    FootballLeague,
)
from formguide.plans.nfl.ranks import (
    RANKS,
    adjusted_points,
    rank_scoring,
    scoring_totals,
)
from formguide.runtime import materialize
from formguide.sources import SourceLike, StoredTable

SNAPSHOT_TABLE = "latest_nfl_features"

MEANS = {
    "rolling_avg_adj_pts_scored": "adj_points_scored",
    "rolling_avg_adj_pts_allowed": "adj_points_allowed",
}
HOME_FEATURES = [f"{mean}_home" for mean in MEANS]
AWAY_FEATURES = [f"{mean}_away" for mean in MEANS]

# These can be null for a played game; the snapshot forward-fills them from an earlier game.
NULLABLE_COLUMNS = ("commence_time", "opponent")

_LAST_GAME_COLUMNS = ("game_id", *NULLABLE_COLUMNS, *POINTS, *RANKS, *MEANS.values())


def adjusted_team_games(
    league: FootballLeague, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return each team's games with opponent ranks and adjusted points, which are null if the opponent is missing."""
    team_games = league.team_games()
    opponent_ranks = materialize(
        as_opponent(rank_scoring(scoring_totals(team_games)), *RANKS)
    )
    return join_lookup(team_games, opponent_ranks, ["opponent"]).withColumns(
        adjusted_points(recipe.midpoint)
    )


def build_snapshot(
    team_games: DataFrame, totals: DataFrame, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Build one row per team, with home values in ``*_x`` and ``*_home`` and away values in ``*_y`` and ``*_away``.

    ``team_games`` only needs the most recent games, but ``totals`` must cover the full history. The rank
    columns refer to the most recent opponent, not the team itself.
    """
    recent_games = trim_for_last_values(
        team_games, TEAM_VENUE_SERIES, recipe.window, NULLABLE_COLUMNS
    )
    ranked = recent_games.join(
        as_opponent(rank_scoring(totals), *RANKS), "opponent", "left"
    )
    adjusted = ranked.withColumns(adjusted_points(recipe.midpoint))
    form = current_form(
        adjusted.repartition("team"),
        TEAM_VENUE_SERIES,
        recipe.window,
        MEANS,
        _LAST_GAME_COLUMNS,
    )
    shared_columns = (*_LAST_GAME_COLUMNS, "is_home_game")
    home_aliases = {column: f"{column}_x" for column in shared_columns} | dict(
        zip(MEANS, HOME_FEATURES)
    )
    away_aliases = {column: f"{column}_y" for column in shared_columns} | dict(
        zip(MEANS, AWAY_FEATURES)
    )
    return pivot_by_venue(form, col("is_home_game"), home_aliases, away_aliases)


def snapshot(league: FootballLeague, recipe: FormRecipe = FORM_CONFIG) -> DataFrame:
    """Build the snapshot from the full source, shuffling only team totals and each task's most recent games."""
    team_games = league.team_games()
    return build_snapshot(team_games, scoring_totals(team_games), recipe)


def nfl_features(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    recipe: FormRecipe = FORM_CONFIG,
) -> DataFrame:
    """Rebuild each team's home and away scoring form, and store it as ``latest_nfl_features``."""
    return StoredTable(spark, output_dir, SNAPSHOT_TABLE).publish(
        snapshot(FootballLeague(spark, source), recipe)
    )


def nfl_upcoming_matchups(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Return unplayed games with the home team's home form and the away team's away form.

    Form is read from ``latest_nfl_features`` in ``output_dir``. The table is built first if it does not exist.
    """
    league = FootballLeague(spark, source)
    table = StoredTable(spark, output_dir, SNAPSHOT_TABLE)
    features = table.read() if table.exists() else table.publish(snapshot(league))
    return upcoming_with_form(league.schedule(), features, HOME_FEATURES, AWAY_FEATURES)


def nfl_form_history(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return one row per played game and team, with adjusted points and the team's form before that game."""
    league = FootballLeague(spark, source)
    history = with_lookback_columns(
        adjusted_team_games(league, recipe),
        TEAM_VENUE_SERIES,
        recipe.window,
        lambda window: trailing_means(MEANS, window, recipe.window),
        schedule=league.raw_games,
    )
    game_columns = ("game_id", "team", "opponent", "commence_time", "is_home_game")
    return history.select(*game_columns, *POINTS, *RANKS, *MEANS.values(), *MEANS)


def nfl_form_breakdown(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return the games in the lookback window before each team's latest game, with raw and adjusted points.

    Their mean equals the published form, unless every opponent is null and the snapshot forward-fills an older value.
    """
    team_games = FootballLeague(spark, source).team_games()
    opponent_ranks = as_opponent(rank_scoring(scoring_totals(team_games)), *RANKS)
    ranked = form_window(team_games, TEAM_VENUE_SERIES, recipe.window).join(
        opponent_ranks, "opponent", "left"
    )
    game_columns = (
        "games_back",
        "game_id",
        "commence_time",
        "opponent",
        *RANKS,
        *POINTS,
    )
    return ranked.select(*TEAM_VENUE_SERIES.keys, *game_columns).withColumns(
        adjusted_points(recipe.midpoint)
    )


def nfl_custom_series_form(
    spark: SparkSession, source: SourceLike, weight: float = 0.25, games: int = 4
) -> DataFrame:
    """Compute an exponentially weighted mean and a trailing median of points scored before each game."""
    league = FootballLeague(spark, source)
    rules = {
        "decayed_mean": decayed_mean(weight),
        "trailing_median": trailing_median(games),
    }
    scores = league.team_games().select(
        "game_id", *TEAM_VENUE_SERIES.keys, "points_scored", "commence_time"
    )
    return apply_rules(
        scores, TEAM_VENUE_SERIES, "points_scored", rules, league.raw_games
    ).drop("commence_time")


def nfl_form_window_comparison(
    spark: SparkSession,
    source: SourceLike,
    windows: Sequence[int] = (1, 2, 4, 8, 16, 32),
) -> DataFrame:
    """Evaluate how well raw and adjusted form predict a team's next score for each window size."""
    league = FootballLeague(spark, source)
    basis_columns = {"raw": "points_scored", "adjusted": "adj_points_scored"}
    trials = [
        (basis, window_size) for basis in basis_columns for window_size in windows
    ]

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        return {
            "forms": array(
                [
                    avg(basis_columns[basis]).over(window.rowsBetween(-window_size, -1))
                    for basis, window_size in trials
                ]
            )
        }

    history = with_lookback_columns(
        adjusted_team_games(league),
        TEAM_VENUE_SERIES,
        max(windows),
        build_rolling_means,
        league.raw_games,
    )
    points = col("points_scored")
    form = col("form")
    metrics = (
        history.select(points, posexplode("forms").alias("trial", "form"))
        .filter(form.isNotNull())
        .groupBy("trial")
        .agg(
            count("*").alias("row_count"),
            avg(F.abs(form - points)).alias("mean_abs_error"),
            try_divide(
                covar_pop(form, points), stddev_pop(form) * stddev_pop(points)
            ).alias("correlation"),
        )
    )
    trial_labels = [
        struct(
            lit(trial).alias("trial"),
            lit(basis).alias("basis"),
            lit(window_size).alias("window_games"),
        )
        for trial, (basis, window_size) in enumerate(trials)
    ]
    return (
        spark.tvf.inline(array(trial_labels))
        .join(metrics, "trial", "left")
        .drop("trial")
        .fillna({"row_count": 0})
    )
