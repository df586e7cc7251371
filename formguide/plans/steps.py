"""Intermediate tables between the raw results and the snapshots, for downstream use and tracing feature values."""

from pyspark.sql import DataFrame, SparkSession

from formguide.operators.matchups import explode_home_away
from formguide.plans.mlb.form import (
    TOTALS,
    adjusted_batting_by_game,
    batting_by_game,
    recent_batting,
    venue_form,
)
from formguide.plans.mlb.league import FORM_STATS, Baseball
from formguide.plans.mlb.ranks import pitching_ranks
from formguide.plans.nfl.league import POINTS, FootballLeague
from formguide.sources import SourceLike
from formguide.sources.schemas import FIXTURE_COLUMNS, PITCHING_STATS


def mlb_clean_pitcher_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the pitcher lines used for ranking, with canonical teams (``0`` if unmapped) and missing stats as 0."""
    lines = Baseball(spark, source).pitcher_lines("game_id", "player_id")
    return lines.select("game_id", "player_id", "team", *PITCHING_STATS)


def mlb_opponent_pairs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a home row and an away row for every baseball game. Unmapped teams are null."""
    return explode_home_away(Baseball(spark, source).schedule()).select(
        "game_id", "team", "opponent", "is_home_game"
    )


def mlb_team_games(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each team's raw and adjusted batting totals for every game between known teams."""
    totals = adjusted_batting_by_game(Baseball(spark, source))
    return totals.select(
        *FIXTURE_COLUMNS,
        "team",
        "location",
        "opponent",
        "pitching_rank",
        *FORM_STATS,
        *TOTALS
    )


def mlb_venue_form(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the baseball snapshot with one row per team and location, before pivoting to home and away columns."""
    league = Baseball(spark, source)
    return venue_form(recent_batting(batting_by_game(league)), pitching_ranks(league))


def nfl_clean_schedule(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every football game with canonical team names. Unmapped names are left unchanged."""
    return FootballLeague(spark, source).schedule()


def nfl_team_games(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per played football game and non-null team."""
    team_games = FootballLeague(spark, source).team_games()
    return team_games.select(
        "game_id", "team", "opponent", "commence_time", "is_home_game", *POINTS
    )
