"""Cleaned NFL data at game and team-game grain."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formguide.operators.cleaning import Aliases, with_start_times
from formguide.operators.matchups import (
    explode_home_away,
    is_played,
    is_timed,
    has_distinct_teams,
)
from formguide.operators.series import FormRecipe, Series
from formguide.sources import SourceLike, open_source
from formguide.sources.schemas import TEAMS

# Form uses a four-game window; the midpoint is the median rank of 32 teams.
FORM_CONFIG = FormRecipe(window=4, midpoint=16.5)

POINTS = ("points_scored", "points_allowed")

TEAM_VENUE_SERIES = Series(("team", "is_home_game"))


class FootballLeague:
    """Reader for a source's NFL games. Names missing from the alias table pass through as separate teams."""

    def __init__(self, spark: SparkSession, source: SourceLike):
        self.source = open_source(spark, source)

    @cached_property
    def aliases(self) -> Aliases:
        return Aliases(self.source.read("nfl_aliases"))

    @cached_property
    def raw_games(self) -> DataFrame:
        """All games with raw team names. A malformed timestamp fails the job only if the game was played."""
        games = self.source.read("nfl_games")
        return with_start_times(
            games, "nfl_games", is_played(), self.source.time_format("nfl_games")
        )

    def schedule(self) -> DataFrame:
        """Return all games with canonical team names."""
        return self.aliases.lenient(self.raw_games, *TEAMS)

    def fixtures(self) -> DataFrame:
        """Return played and unplayed games that have a start time and two distinct, non-null teams."""
        return self.schedule().filter(is_timed() & has_distinct_teams())

    def results(self) -> DataFrame:
        """Return the fixtures that have both scores."""
        return self.fixtures().filter(is_played())

    def team_games(self) -> DataFrame:
        return played_team_games(self.schedule())


def played_team_games(schedule: DataFrame) -> DataFrame:
    """Return one row per played game and non-null team. The opponent or start time may be null."""
    played_games = schedule.filter(
        is_played() & ~col("home_team").eqNullSafe(col("away_team"))
    )
    return explode_home_away(played_games).filter(col("team").isNotNull())
