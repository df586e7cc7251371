"""Reshaping between one row per game and one row per team per game."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from formguide.operators.joins import join_lookup


def has_distinct_teams() -> Column:
    """True for a game whose teams are non-null and different."""
    return col("home_team") != col("away_team")


def is_timed() -> Column:
    return col("commence_time").isNotNull()


def is_played() -> Column:
    """True for a game with both scores."""
    return col("home_score").isNotNull() & col("away_score").isNotNull()


def is_unplayed() -> Column:
    """True for a game with neither score. A game with one score is neither played nor unplayed."""
    return col("home_score").isNull() & col("away_score").isNull()


def plays_at_home() -> Column:
    """True if ``team`` is the game's home team; false if either is null."""
    return coalesce(col("team") == col("home_team"), lit(False))


def location(is_home: Column) -> Column:
    return when(is_home, "Home").otherwise("Away")


def opponent() -> Column:
    """Return the opposing team; null if ``team`` matches neither side or both."""
    team = col("team")
    home = col("home_team")
    away = col("away_team")
    return when(has_distinct_teams(), when(team == home, away).when(team == away, home))


def explode_home_away(games: DataFrame) -> DataFrame:
    """Explode each game into two rows with ``team``, ``opponent`` and ``is_home_game``, in a single scan.

    Scores, if present, become ``points_scored`` and ``points_allowed``. Other columns are kept.
    """
    column_pairs = {("team", "opponent"): ("home_team", "away_team")}
    if "home_score" in games.columns:
        column_pairs["points_scored", "points_allowed"] = ("home_score", "away_score")
    is_home = col("is_home_game")
    team_games = games.withColumn("is_home_game", explode(array(lit(True), lit(False))))
    for (team_column, opponent_column), (
        home_column,
        away_column,
    ) in column_pairs.items():
        team_exprs = {
            team_column: when(is_home, col(home_column)).otherwise(col(away_column)),
            opponent_column: when(is_home, col(away_column)).otherwise(
                col(home_column)
            ),
        }
        team_games = team_games.withColumns(team_exprs).drop(home_column, away_column)
    return team_games


def pivot_by_venue(
    df: DataFrame,
    is_home: Column,
    home_names: Mapping[str, str],
    away_names: Mapping[str, str],
) -> DataFrame:
    """Pivot one row per team and venue into one row per team, renaming each venue's columns.

    Equivalent to a full outer join of the home and away rows, but scans the input only once.
    """
    home_aggs = [
        F.max(when(is_home, col(column))).alias(name)
        for column, name in home_names.items()
    ]
    away_aggs = [
        F.max(when(~is_home, col(column))).alias(name)
        for column, name in away_names.items()
    ]
    return df.groupBy("team").agg(*home_aggs, *away_aggs)


def join_home_away(
    games: DataFrame, home_df: DataFrame, away_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join each game to ``home_df`` on its home team and to ``away_df`` on its away team.

    Both lookups must be unique on ``team`` and ``keys``; unmatched teams get nulls.
    """
    for team_column, lookup in (("home_team", home_df), ("away_team", away_df)):
        games = join_lookup(
            games, lookup.withColumnRenamed("team", team_column), [team_column, *keys]
        )
    return games


def upcoming_with_form(
    schedule: DataFrame,
    snapshot: DataFrame,
    home_features: Sequence[str],
    away_features: Sequence[str],
) -> DataFrame:
    """Return unplayed games with both teams' features; ``is_complete`` is true if no feature is null."""
    features = [*home_features, *away_features]
    games = join_home_away(
        schedule.filter(is_unplayed()),
        snapshot.select("team", *home_features),
        snapshot.select("team", *away_features),
    )
    is_complete = least(*[col(feature).isNotNull() for feature in features])
    game_columns = ("game_id", "commence_time", "home_team", "away_team")
    return games.select(*game_columns, *features, is_complete.alias("is_complete"))
