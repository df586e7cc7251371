"""Point-in-time baseball ranks and form as of the start of each game day, with no look-ahead bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from formguide.functions.metrics import sum_columns
from formguide.functions.times import game_day
from formguide.operators.calendar import Calendar
from formguide.operators.matchups import join_home_away, explode_home_away, is_timed
from formguide.operators.ranking import as_opponent
from formguide.operators.series import FormRecipe, Series
from formguide.plans.mlb.league import (
    FORM_STATS,
    FORM_CONFIG,
    Baseball,
    adjusted_totals,
)
from formguide.plans.mlb.ranks import PITCHING_SUMS, rank_pitching
from formguide.runtime import materialize
from formguide.sources import SourceLike

FORMS = {f"{label}_form": stat for stat, label in FORM_STATS.items()}

_GAME_TEAM_KEYS = ["game_id", "team"]
_TEAM_VENUE_SERIES = Series(("team", "is_home_game"))


def mlb_daily_pitching_ranks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank all teams by pitching for each game day, using only games from earlier dates."""
    league = Baseball(spark, source)
    games = league.start_times().filter(is_timed())
    per_game = (
        league.pitcher_lines("game_id")
        .groupBy(*_GAME_TEAM_KEYS)
        .agg(*sum_columns(PITCHING_SUMS))
        .join(games, "game_id")
    )
    totals = Calendar.game_days(games).totals(per_game, ["team"], PITCHING_SUMS)
    return rank_pitching(totals, ["as_of"]).withColumnRenamed("season_era", "era")


def daily_ranks(league: Baseball, calendar: Calendar) -> DataFrame:
    """Return each team's pitching rank per ``as_of`` date, using its own lines in games between two known teams."""
    pitching = _game_team_totals(league, league.pitcher_lines("game_id"), PITCHING_SUMS)
    return rank_pitching(calendar.totals(pitching, ["team"], PITCHING_SUMS), ["as_of"])


def daily_team_features(
    league: Baseball, calendar: Calendar, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return one row per ``as_of`` date and team with its pitching rank and home and away batting form.

    Each past game is weighted by the opponent's rank as of the day it was played.
    """
    ranks = materialize(
        daily_ranks(league, calendar).select("as_of", "team", "pitching_rank")
    )
    batting = _game_team_totals(
        league, league.batter_lines("game_id", *FORM_STATS), tuple(FORM_STATS)
    )
    adjusted = (
        calendar.trim(batting, _TEAM_VENUE_SERIES, recipe.window)
        .withColumn("as_of", game_day())
        .join(
            as_opponent(ranks, "as_of", "pitching_rank"), ["opponent", "as_of"], "left"
        )
        .withColumns(adjusted_totals(FORMS, "pitching_rank", recipe.midpoint))
        .drop("as_of", "pitching_rank")
    )
    is_home = col("is_home_game")
    mean_exprs = [
        avg(when(is_at_venue, col(form))).alias(f"{venue}_{form}")
        for venue, is_at_venue in (("home", is_home), ("away", ~is_home))
        for form in FORMS
    ]
    recent = calendar.latest(adjusted, _TEAM_VENUE_SERIES, recipe.window).unionByName(
        ranks, allowMissingColumns=True
    )
    return recent.groupBy("as_of", "team").agg(
        F.max("pitching_rank").alias("pitching_rank"), *mean_exprs
    )


def mlb_pregame_features(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return both teams' pitching rank and batting form for each game, using only earlier dates.

    Includes played and unplayed games that have a start time.
    """
    league = Baseball(spark, source)
    daily_features = materialize(
        daily_team_features(league, Calendar.game_days(league.start_times()), recipe)
    )
    form_cols = {
        side: [f"{side}_{form}" for form in FORMS] for side in ("home", "away")
    }
    home, away = (
        daily_features.select(
            "as_of",
            "team",
            col("pitching_rank").alias(f"{side}_pitching_rank"),
            *form_cols[side],
        )
        for side in form_cols
    )
    games = join_home_away(
        league.games().filter(is_timed()).withColumn("as_of", game_day()),
        home,
        away,
        ["as_of"],
    )
    return games.select(
        "game_id",
        "home_pitching_rank",
        "away_pitching_rank",
        *form_cols["home"],
        *form_cols["away"],
    )


def _game_team_totals(
    league: Baseball, lines: DataFrame, stat_cols: tuple[str, ...]
) -> DataFrame:
    """Sum ``stat_cols`` per side of each game with a start time. The join reuses the aggregation's partitioning."""
    return (
        lines.groupBy(*_GAME_TEAM_KEYS)
        .agg(*sum_columns(stat_cols))
        .join(explode_home_away(league.games().filter(is_timed())), _GAME_TEAM_KEYS)
    )
