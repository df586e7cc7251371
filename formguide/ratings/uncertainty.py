"""Bootstrap confidence intervals for offensive ranks. A rank change of one reweights every game against that team."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from formguide.operators.ranking import rank_unbounded_teams
from formguide.plans.nfl.league import FootballLeague
from formguide.sources import SourceLike

_LOW, _HIGH = 0.05, 0.95


def nfl_rank_uncertainty(
    spark: SparkSession, source: SourceLike, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Bootstrap the 5th and 95th percentiles of each team's mean points and offensive rank.

    Sampling n of a team's n games with replacement is a multinomial draw over its distinct scores.
    Spark therefore counts the scores once, and the resampling cost is independent of the number of games.
    """

    # Nested so that it is serialized by value and executors do not need this package installed.
    def resample(key: tuple, score_counts: pd.DataFrame) -> pd.DataFrame:
        points, counts = (
            score_counts.sort_values("points_scored")[["points_scored", "count"]]
            .to_numpy()
            .T
        )
        games = counts.sum()
        draws = np.random.default_rng([seed, zlib.crc32(key[0].encode())]).multinomial(
            games, counts / games, resamples
        )
        observed_stats = {
            "team": key[0],
            "game_count": games,
            "mean_points": counts @ points / games,
        }
        return pd.DataFrame(
            {
                **observed_stats,
                "resample": np.arange(resamples),
                "mean": draws @ points / games,
            }
        )

    def percentile(column: str, quantile: float) -> Column:
        return expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {column})")

    bootstrap_means = (
        FootballLeague(spark, source)
        .team_games()
        .groupBy("team", "points_scored")
        .count()
        .groupBy("team")
        .applyInPandas(
            resample,
            "team string, game_count bigint, mean_points double, resample bigint, mean double",
        )
    )
    interval_bounds = [
        percentile(column, quantile).cast(data_type).alias(f"{column}_{bound}")
        for column, data_type in (("mean", "double"), ("rank", "long"))
        for bound, quantile in (("low", _LOW), ("high", _HIGH))
    ]
    ranked = rank_unbounded_teams(
        bootstrap_means, {"rank": -col("mean")}, within=["resample"]
    )
    return ranked.groupBy("team", "game_count", "mean_points").agg(*interval_bounds)
