"""Football ratings: per-season offence and defence ratings in points, and a monthly Elo history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    signum,
    struct,
    trunc,
    when,
)

from formguide.functions.metrics import sum_columns
from formguide.functions.times import football_season, game_day
from formguide.operators.joins import is_small, join_lookup
from formguide.operators.matchups import explode_home_away
from formguide.plans.nfl.league import FootballLeague
from formguide.ratings.effects import fit_effects_per_group
from formguide.runtime import materialize, resolve_output_dir
from formguide.sources import SourceLike
from formguide.sources.schemas import SCORES, TEAMS

INITIAL_RATING = 1500.0

# Rating difference at which a team's expected score is ten times its opponent's.
_ELO_SCALE = 400.0

_ELO_SCHEMA = "month_start date, team string, game_count bigint, rating_before double, rating_after double"


def nfl_offence_defence_ratings(
    spark: SparkSession, source: SourceLike, penalty: float = 1.0
) -> DataFrame:
    """Estimate, for each season, the points each team would score and allow against an average opponent.

    Scores are modelled as the season's home or away mean plus an offence and a defence effect.
    A lower ``defence_rating`` is better.
    """
    fixtures = materialize(
        FootballLeague(spark, source)
        .results()
        .groupBy(football_season().alias("season"), *TEAMS)
        .agg(count("*").alias("games"), *sum_columns(SCORES))
    )
    mean_exprs = [
        (F.sum(score) / F.sum("games")).alias(f"mean_{score}") for score in SCORES
    ]
    season_means = fixtures.groupBy("season").agg(*mean_exprs)
    baseline = when(col("is_home_game"), col("mean_home_score")).otherwise(
        col("mean_away_score")
    )
    pairings = (
        explode_home_away(fixtures)
        .join(season_means, "season")
        .select(
            "season",
            col("team").alias("first"),
            col("opponent").alias("second"),
            col("games").alias("weight"),
            (col("points_scored") - col("games") * baseline).alias("excess"),
        )
    )
    rating = (col("mean_home_score") + col("mean_away_score")) / 2 + col("effect")
    return (
        fit_effects_per_group(pairings, penalty, ["season"])
        .join(season_means, "season")
        .groupBy("season", col("party").alias("team"))
        .agg(
            F.max("weight").cast("long").alias("game_count"),
            F.max(when(col("is_first"), rating)).alias("offence_rating"),
            F.max(when(~col("is_first"), rating)).alias("defence_rating"),
        )
    )


def nfl_elo_history(
    spark: SparkSession, source: SourceLike, k_factor: float = 80.0
) -> DataFrame:
    """Return each team's Elo rating before and after every month in which it played.

    All games in a month use the start-of-month ratings. Each rating then changes by ``k_factor`` times the
    mean of actual minus expected results, so only each pairing's monthly totals are needed. Each month runs as
    one Spark query that reads the month's totals and the current ratings, then writes the updated ratings.
    """
    first = least(*TEAMS)
    second = greatest(*TEAMS)
    home_result = (signum(col("home_score") - col("away_score")) + 1) / 2
    first_result = when(col("home_team") == first, home_result).otherwise(
        1 - home_result
    )
    pairings = (
        FootballLeague(spark, source)
        .results()
        .groupBy(
            trunc(game_day(), "month").alias("month_start"),
            first.alias("first"),
            second.alias("second"),
        )
        .agg(count("*").alias("game_count"), F.sum(first_result).alias("first_result"))
    )
    folder = resolve_output_dir(spark)
    pairings.write.parquet(f"{folder}/pairings", partitionBy="month_start")
    stored_pairings = spark.read.schema(pairings.schema).parquet(f"{folder}/pairings")
    teams = stored_pairings.select(
        explode(array("first", "second")), lit(INITIAL_RATING)
    ).distinct()
    can_broadcast = is_small(teams.toDF("team", "rating"))

    # Write each month to Parquet, because a checkpoint would retain the plan's ever-growing size estimate.
    paths = [f"{folder}/start"]
    spark.createDataFrame([], _ELO_SCHEMA).limit(0).write.parquet(paths[0])
    for (month,) in sorted(stored_pairings.select("month_start").distinct().collect()):
        ratings = (
            spark.read.schema(_ELO_SCHEMA)
            .parquet(paths[-1])
            .select("team", "rating_after")
        )
        totals = spark.read.schema(pairings.drop("month_start").schema).parquet(
            f"{folder}/pairings/month_start={month}"
        )
        paths.append(f"{folder}/ratings/month_start={month}")
        _update_monthly_elo(totals, ratings, k_factor, can_broadcast).write.parquet(
            paths[-1]
        )
    history = spark.read.schema(_ELO_SCHEMA).parquet(
        f"{folder}/ratings" if paths[1:] else paths[0]
    )
    return history.dropna(subset="game_count").select(
        "month_start", *history.drop("month_start").columns
    )


def _update_monthly_elo(
    totals: DataFrame, ratings: DataFrame, k_factor: float, can_broadcast: bool
) -> DataFrame:
    """Update ratings from a month's pairing totals. Inactive teams keep their rating and get a null ``game_count``."""
    for side in ("first", "second"):
        lookup = ratings.toDF(side, f"{side}_rating")
        totals = (
            totals.join(broadcast(lookup), side, "left")
            if can_broadcast
            else join_lookup(totals, lookup, [side])
        )
    expected = 1 / (
        1 + F.pow(10.0, (col("second_rating") - col("first_rating")) / _ELO_SCALE)
    )
    first_residual = col("first_result") - col("game_count") * expected
    team_structs = [
        struct(
            col(side).alias("team"),
            col(f"{side}_rating").alias("rating_before"),
            residual.alias("surprise"),
        )
        for side, residual in (("first", first_residual), ("second", -first_residual))
    ]
    rating_delta = coalesce(k_factor * col("surprise") / col("game_count"), lit(0.0))
    return (
        totals.fillna(INITIAL_RATING, ["first_rating", "second_rating"])
        .select("game_count", inline(array(team_structs)))
        .unionByName(ratings.toDF("team", "rating_before"), allowMissingColumns=True)
        .groupBy("team", "rating_before")
        .agg(
            F.sum("game_count").alias("game_count"), F.sum("surprise").alias("surprise")
        )
        .select(
            "team",
            "game_count",
            "rating_before",
            (col("rating_before") + rating_delta).alias("rating_after"),
        )
    )
