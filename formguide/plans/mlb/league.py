"""Cleaned baseball tables and transformations shared by the baseball jobs."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from formguide.functions.metrics import inning_units, opponent_adjust, sum_columns
from formguide.operators.cleaning import Aliases, with_start_times
from formguide.operators.joins import join_lookup
from formguide.operators.matchups import (
    location,
    opponent,
    plays_at_home,
    has_distinct_teams,
)
from formguide.operators.series import FormRecipe, Series
from formguide.sources import SourceLike, open_source
from formguide.sources.schemas import (
    BATTING_STATS,
    FIXTURE_COLUMNS,
    PITCHING_STATS,
    TEAMS,
)

# Form uses a ten-game window; the midpoint is the median rank of 30 teams.
FORM_CONFIG = FormRecipe(window=10, midpoint=15.5)

# Lines with a null or unmapped team are grouped under this placeholder, which is ranked like any other team.
UNKNOWN_TEAM = "0"

# Batting stats used for form, mapped to their labels in output column names.
FORM_STATS = {
    "hits": "hits",
    "home_runs": "homers",
    "walks": "walks",
    "strikeouts": "strikeouts",
}

TEAM_VENUE_SERIES = Series(("team", "location"))


class Baseball:
    """Reader for a source's baseball tables with canonical team names. Only requested columns must exist."""

    def __init__(self, spark: SparkSession, source: SourceLike):
        self.source = open_source(spark, source)

    @cached_property
    def aliases(self) -> Aliases:
        return Aliases(self.source.read("mlb_aliases"))

    def raw_games(self, *columns: str) -> DataFrame:
        """Return all games with raw team names and parsed start times."""
        games = self.source.read("games", *columns)
        return with_start_times(
            games, "games", time_format=self.source.time_format("games")
        )

    def schedule(self, *extra_cols: str) -> DataFrame:
        """Return all games with canonical team names; unmapped teams are null."""
        return self.aliases.strict(
            self.raw_games(*FIXTURE_COLUMNS, *extra_cols), *TEAMS
        )

    def games(self, *extra_cols: str) -> DataFrame:
        """Return the games between two known, distinct teams."""
        return self.schedule(*extra_cols).filter(has_distinct_teams())

    def start_times(self) -> DataFrame:
        """Return the id and start time of every game, regardless of its teams."""
        return self.raw_games("game_id", "commence_time")

    def batter_lines(self, *columns: str) -> DataFrame:
        return self.clean_lines(self.source.read("batter_stats", "team", *columns))

    def pitcher_lines(self, *columns: str) -> DataFrame:
        return self.clean_lines(
            self.source.read("pitcher_stats", "team", *PITCHING_STATS, *columns)
        )

    def clean_lines(self, lines: DataFrame) -> DataFrame:
        """Canonicalize team names and fill null stats with 0 in a batch or streaming DataFrame.

        Pitcher lines also get ``inning_units``, a representation of innings that sums without rounding error.
        """
        stat_cols = [
            column
            for column in lines.columns
            if column in BATTING_STATS + PITCHING_STATS
        ]
        filled = self.aliases.strict(lines, "team").fillna(
            {"team": UNKNOWN_TEAM, **dict.fromkeys(stat_cols, 0)}
        )
        if "innings_pitched" in stat_cols:
            return filled.withColumn(
                "inning_units", inning_units(col("innings_pitched"))
            )
        return filled


def with_venue(df: DataFrame) -> DataFrame:
    """Add ``location`` and ``opponent``. A team matching neither side is treated as away, with a null opponent."""
    return df.withColumns(
        {"location": location(plays_at_home()), "opponent": opponent()}
    )


def team_games(
    lines: DataFrame, games: DataFrame, stat_cols: Sequence[str]
) -> DataFrame:
    """Sum ``stat_cols`` per game and team, then join the game's columns.

    Aggregating first shrinks the join input about tenfold and limits each game to one row per team.
    """
    return with_venue(
        lines.groupBy("game_id", "team")
        .agg(*sum_columns(stat_cols))
        .join(games, "game_id")
    )


def join_player_lines_to_games(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Join lines to ``games``, keeping those with a non-null player id and a team that played in the game."""
    valid_lines = lines.filter(
        col("player_id").isNotNull() & col("game_id").isNotNull()
    )
    return with_venue(join_lookup(valid_lines, games, ["game_id"], "inner")).filter(
        col("opponent").isNotNull()
    )


def adjusted_totals(
    total_cols: Mapping[str, str], rank_col: str, midpoint: float
) -> dict[str, Column]:
    """Map each output column to its stat weighted by the opponent's rank, or 0 without a ranked opponent."""
    return {
        name: coalesce(opponent_adjust(col(stat), col(rank_col), midpoint), lit(0.0))
        for name, stat in total_cols.items()
    }
