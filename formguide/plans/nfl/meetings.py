"""Previous-game and head-to-head features for NFL games."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, datediff, greatest, least, lit, struct, when

from formguide.functions.times import game_day
from formguide.operators.history import (
    with_running_aggregates,
    with_lookback_columns,
    join_state_as_of,
)
from formguide.operators.joins import HotKeys
from formguide.operators.matchups import is_played
from formguide.operators.series import Series
from formguide.plans.nfl.league import POINTS, FootballLeague
from formguide.runtime import materialize
from formguide.sources import SourceLike
from formguide.sources.schemas import TEAMS

_TEAM_PAIR_SERIES = Series(("first_team", "second_team"))


def nfl_previous_game(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each team game with the previous game at the same venue and rest days since the last game at any venue."""
    league = FootballLeague(spark, source)
    fields = ("game_id", "opponent", *POINTS)
    is_home = col("is_home_game")
    game_struct = struct(*fields)

    # Null start times sort last, so a game with a start time never follows one with a null date.
    last_value_exprs = {
        "last_home": when(is_home, game_struct),
        "last_away": when(~is_home, game_struct),
        "last_day": game_day(),
    }
    history = with_running_aggregates(
        league.team_games(),
        Series(("team",)),
        lasts=last_value_exprs,
        schedule=league.raw_games,
    )
    previous_game = when(is_home, col("last_home")).otherwise(col("last_away"))
    return history.select(
        "game_id",
        "team",
        "is_home_game",
        *[previous_game[field].alias(f"previous_{field}") for field in fields],
        datediff(game_day(), "last_day").alias("rest_days"),
    )


def nfl_head_to_head_form(
    spark: SparkSession, source: SourceLike, recent: int = 4
) -> DataFrame:
    """Return each fixture with the teams' head-to-head record from strictly earlier games at either venue.

    ``recent_margin`` is the current home team's mean margin over the last ``recent`` head-to-head games.
    """
    league = FootballLeague(spark, source)
    home_sorts_first = col("home_team") == least(*TEAMS)
    home_margin = col("home_score") - col("away_score")
    fixtures = materialize(
        league.fixtures().select(
            least(*TEAMS).alias("first_team"),
            greatest(*TEAMS).alias("second_team"),
            *_TEAM_PAIR_SERIES.order,
            home_sorts_first.alias("first_is_home"),
            when(
                is_played(), when(home_sorts_first, home_margin).otherwise(-home_margin)
            ).alias("margin"),
        )
    )
    first_is_home = col("first_is_home")
    margin = col("margin")
    played_games = fixtures.filter(margin.isNotNull())
    hot_keys = HotKeys(fixtures.unionByName(played_games), _TEAM_PAIR_SERIES.keys)

    results = with_lookback_columns(
        played_games.drop("first_is_home"),
        _TEAM_PAIR_SERIES,
        recent,
        lambda window: {
            "first_margin": avg(margin).over(
                window.rowsBetween(1 - recent, Window.currentRow)
            )
        },
        hot=hot_keys,
    )
    # The results are read more than once only when hot keys are split into ranges, so materialize only then.
    results = materialize(results) if hot_keys.found else results
    count_exprs = {
        "meetings": lit(1),
        "first_wins": (margin > 0).cast("int"),
        "second_wins": (margin < 0).cast("int"),
    }
    head_to_head = join_state_as_of(
        fixtures.drop("margin"),
        results.withColumns(count_exprs),
        _TEAM_PAIR_SERIES,
        totals=list(count_exprs),
        lasts=["first_margin"],
        hot=hot_keys,
    )
    home_away_exprs = {
        "home_team": (col("first_team"), col("second_team")),
        "away_team": (col("second_team"), col("first_team")),
        "home_team_wins": (col("first_wins"), col("second_wins")),
        "away_team_wins": (col("second_wins"), col("first_wins")),
        "recent_margin": (col("first_margin"), 0 - col("first_margin")),
    }
    matchups = head_to_head.withColumns(
        {
            name: when(first_is_home, original).otherwise(swapped)
            for name, (original, swapped) in home_away_exprs.items()
        }
    )
    return matchups.select(
        "game_id",
        *TEAMS,
        "meetings",
        "home_team_wins",
        "away_team_wins",
        "recent_margin",
    )
