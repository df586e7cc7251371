"""Baseball ratings: Bradley-Terry team strengths and opponent-adjusted batter and pitcher effects."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from formguide.functions.metrics import sum_columns
from formguide.functions.times import baseball_season
from formguide.operators.cleaning import drop_incomplete
from formguide.operators.joins import HotKeys, join_lookup, spread
from formguide.operators.matchups import explode_home_away, is_timed
from formguide.plans.mlb.league import Baseball
from formguide.ratings.effects import fit_effects
from formguide.runtime import materialize_as_parquet
from formguide.sources import SourceLike
from formguide.sources.schemas import SCORES

_MAX_NEWTON_STEPS = 500
_LOG_STRENGTH_TOLERANCE = 1e-11


def mlb_win_strengths(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Fit Bradley-Terry strengths per season, where strength ``a`` beats ``b`` with probability ``a / (a + b)``.

    As a prior, each team gets one win and one loss against a dummy team of strength 1, which fixes the
    scale and keeps the strengths of unbeaten teams finite. Spark aggregates head-to-head wins, then one task
    solves each season. The size of a season's win matrix is bounded by the teams in the alias table.
    """

    # Nested so that it is serialized by value and executors do not need this package installed.
    def fit_season(key: tuple, win_counts: pd.DataFrame) -> pd.DataFrame:
        codes, teams = pd.factorize(
            pd.concat([win_counts["team"], win_counts["opponent"]]), sort=True
        )
        wins = np.zeros((len(teams), len(teams)))
        wins[codes[: len(win_counts)], codes[len(win_counts) :]] = win_counts["count"]
        log_strength = np.zeros(len(teams))
        for _ in range(_MAX_NEWTON_STEPS):
            win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
            prior_win_prob = 1 / (1 + np.exp(-log_strength))
            gradient = (
                (wins * win_prob.T - wins.T * win_prob).sum(axis=1)
                + 1
                - 2 * prior_win_prob
            )
            variance = (wins + wins.T) * win_prob * win_prob.T
            neg_hessian = (
                np.diag(
                    variance.sum(axis=1) + 2 * prior_win_prob * (1 - prior_win_prob)
                )
                - variance
            )
            step = np.linalg.solve(neg_hessian, gradient)
            # Damp large Newton steps to prevent overshooting; small steps are almost unchanged.
            log_strength += step / (1 + 2 * np.abs(step).max())
            if np.abs(step).max() < _LOG_STRENGTH_TOLERANCE:
                break
        else:
            raise RuntimeError(
                f"The strengths of {key[0]} did not settle within {_MAX_NEWTON_STEPS} steps."
            )
        record = {
            "wins": wins.sum(axis=1).astype("int64"),
            "losses": wins.sum(axis=0).astype("int64"),
        }
        return pd.DataFrame(
            {
                "season": key[0],
                "team": teams,
                **record,
                "strength": np.exp(log_strength),
            }
        )

    team_games = explode_home_away(
        Baseball(spark, source).games(*SCORES).where(is_timed())
    )
    winners = team_games.where(col("points_scored") > col("points_allowed"))
    return (
        winners.groupBy(baseball_season().alias("season"), "team", "opponent")
        .count()
        .groupBy("season")
        .applyInPandas(
            fit_season,
            "season int, team string, wins bigint, losses bigint, strength double",
        )
    )


def mlb_batter_pitcher_effects(
    spark: SparkSession, source: SourceLike, penalty: float = 100.0
) -> DataFrame:
    """Estimate each batter's average and each pitcher's average allowed against a league-average opponent.

    A batter's stat line is attributed to the opposing team's lead pitcher, the one with the most innings.
    ``penalty`` shrinks each player towards the league average, like adding that many league-average at-bats.
    """
    league = Baseball(spark, source)
    raw = league.source.read(
        "batter_stats", "game_id", "team", "player_id", "at_bats", "hits"
    )
    lines = league.clean_lines(
        drop_incomplete(raw, ["game_id", "player_id", "hits"]).where(col("at_bats") > 0)
    )
    matchups = join_lookup(
        lines,
        materialize_as_parquet(_opposing_lead_pitchers(league)),
        ["game_id", "team"],
        "inner",
    )
    pair_keys = ["player_id", "pitcher_id"]

    def sum_by_pair(df: DataFrame) -> DataFrame:
        return df.groupBy(pair_keys).agg(*sum_columns(["at_bats", "hits"]))

    hot_keys = HotKeys(drop_incomplete(raw, ["player_id"]), ["player_id"])
    totals = materialize_as_parquet(
        sum_by_pair(
            spread(
                hot_keys.condense(matchups, sum_by_pair),
                hot_keys.table_rows,
                *pair_keys,
            )
        )
    )
    totals = totals.toDF("first", "second", "weight", "hits")
    league_average = totals.agg(F.sum("hits") / F.sum("weight")).first()[0] or 0.0
    effects = fit_effects(
        totals.withColumn("excess", col("hits") - league_average * col("weight")),
        penalty,
    )
    return effects.select(
        when(col("is_first"), "batter").otherwise("pitcher").alias("player_role"),
        col("party").alias("player_id"),
        col("weight").cast("long").alias("at_bats"),
        (league_average + col("effect")).alias("adjusted_average"),
    )


def _opposing_lead_pitchers(league: Baseball) -> DataFrame:
    """Return the opposing pitcher with the most innings per game and batting team, breaking ties by lowest ID."""
    lines = drop_incomplete(
        league.pitcher_lines("game_id", "player_id"), ["game_id", "player_id"]
    )
    top_by_innings = F.min(struct(-col("innings_pitched"), "player_id"))
    lead_pitchers = lines.groupBy("game_id", "team").agg(
        top_by_innings["player_id"].alias("pitcher_id")
    )
    with_opponents = lead_pitchers.join(
        explode_home_away(league.games()), ["game_id", "team"]
    )
    return with_opponents.select("game_id", col("opponent").alias("team"), "pitcher_id")
