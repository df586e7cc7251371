"""NFL team rankings by points scored and allowed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from formguide.functions.metrics import opponent_adjust, sum_columns
from formguide.functions.times import football_season
from formguide.operators.matchups import explode_home_away
from formguide.operators.ranking import as_opponent, rank_unbounded_teams
from formguide.plans.nfl.league import POINTS, FootballLeague
from formguide.runtime import materialize
from formguide.sources import SourceLike

RANKS = ("offensive_rank", "defensive_rank")
SCORING_SUMS = ("game_count", *POINTS)


def scoring_totals(team_games: DataFrame) -> DataFrame:
    return team_games.groupBy("team").agg(
        count("*").alias("game_count"), *sum_columns(POINTS)
    )


def rank_scoring(totals: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Convert point totals to per-game means and rank teams by points scored (descending) and allowed (ascending)."""
    means = totals.withColumns(
        {f"mean_{column}": col(column) / col("game_count") for column in POINTS}
    )
    sort_keys = {
        "offensive_rank": -col("mean_points_scored"),
        "defensive_rank": col("mean_points_allowed"),
    }
    return rank_unbounded_teams(means.drop(*POINTS), sort_keys, partition_by)


def adjusted_points(midpoint: float) -> dict[str, Column]:
    """Weight points scored by the opponent's defensive rank and points allowed by its offensive rank."""
    return {
        "adj_points_scored": opponent_adjust(
            col("points_scored"), col("defensive_rank"), midpoint
        ),
        "adj_points_allowed": opponent_adjust(
            col("points_allowed"), col("offensive_rank"), midpoint
        ),
    }


def nfl_team_ranks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each team's offensive and defensive ranks across all seasons, with mean points scored and allowed."""
    return rank_scoring(scoring_totals(FootballLeague(spark, source).team_games()))


def nfl_schedule_strength(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each team's season record with its opponents' mean ranks and win share.

    An opponent's win share counts each draw as half a win and excludes its games against this team.
    """
    margin = col("points_scored") - col("points_allowed")
    outcomes = {"wins": margin > 0, "losses": margin < 0, "draws": margin == 0}
    matchup_totals = materialize(
        explode_home_away(FootballLeague(spark, source).results())
        .groupBy(football_season().alias("season"), "team", "opponent")
        .agg(
            count("*").alias("game_count"),
            *sum_columns(POINTS),
            *[
                count_if(condition).alias(outcome)
                for outcome, condition in outcomes.items()
            ],
        )
    )
    ranked_teams = rank_scoring(
        matchup_totals.groupBy("season", "team").agg(
            *sum_columns([*SCORING_SUMS, *outcomes])
        ),
        ["season"],
    )
    season_records = ranked_teams.withColumns(
        {"its_games": col("game_count"), "its_wins": col("wins") + col("draws") / 2}
    )
    with_opponent_stats = matchup_totals.join(
        as_opponent(season_records, "season", *RANKS, "its_games", "its_wins"),
        ["season", "opponent"],
    )

    def mean_per_game(value: Column) -> Column:
        return F.sum(value * col("game_count")) / F.sum(
            when(value.isNotNull(), col("game_count"))
        )

    opponent_wins_vs_others = col("its_wins") - col("losses") - col("draws") / 2
    opponent_win_share = try_divide(
        opponent_wins_vs_others, col("its_games") - col("game_count")
    )
    return with_opponent_stats.groupBy("season", "team").agg(
        *sum_columns(outcomes),
        *[mean_per_game(col(rank)).alias(f"mean_opponent_{rank}") for rank in RANKS],
        mean_per_game(opponent_win_share).alias("opponent_win_share"),
    )
