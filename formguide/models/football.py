"""Football models: home and away score prediction, and a walk-forward backtest of the margin by season."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from formguide.functions.times import football_season
from formguide.models.features import (
    FOOTBALL_FEATURES,
    as_duels,
    football_games,
    of_both_sides,
)
from formguide.models.training import (
    HOLDOUT_START,
    StoredModel,
    fit,
    not_negative,
    regression,
    root_mean_square,
    split_at,
)
from formguide.operators.matchups import is_played
from formguide.plans.nfl.league import FootballLeague
from formguide.runtime import map_concurrently, materialize, resolve_output_dir
from formguide.sources import SourceLike, StoredTable
from formguide.sources.schemas import SCORES

logger = logging.getLogger(__name__)

BACKTEST_TABLE = "backtest_predictions"
BACKTEST_ERRORS_TABLE = "backtest_errors"


def nfl_score_model(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Fit home and away score ridge regressions, save them as ``score_model``, and return holdout predictions."""
    features = of_both_sides(FOOTBALL_FEATURES)
    games = football_games(FootballLeague(spark, source)).filter(is_played())
    dataset = materialize(games.select("game_id", "commence_time", *SCORES, *features))
    training, holdout = split_at(dataset, holdout_start)
    model = fit(
        training,
        features,
        *[regression(score, f"predicted_{score}") for score in SCORES],
    )
    StoredModel(spark, output_dir, "score_model").replace(model)
    predicted_scores = [not_negative(f"predicted_{score}") for score in SCORES]
    return model.transform(holdout).select("game_id", *SCORES, *predicted_scores)


def nfl_walk_forward_backtest(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Predict each season's margins with a model fitted on the seasons before it.

    The baseline is the mean margin of those seasons. Model and baseline RMSE are logged for each
    season and saved as ``backtest_errors``.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    played = as_duels(
        football_games(FootballLeague(spark, source)), FOOTBALL_FEATURES
    ).filter(is_played())

    # Partition by season so that each fit and each prediction reads only the partitions it needs.
    games = StoredTable(spark, None, "backtest_cases").replace(
        played.select(
            "game_id", football_season().alias("season"), "margin", *FOOTBALL_FEATURES
        ),
        partition_by=["season"],
    )
    per_season = games.groupBy("season").agg(
        count("*").alias("games"), F.sum("margin").alias("margin")
    )
    seasons = sorted(per_season.collect())

    def predict_season(index: int) -> DataFrame:
        season = seasons[index].season
        prior_seasons = seasons[:index]
        model = fit(
            games.filter(col("season") < season),
            FOOTBALL_FEATURES,
            regression("margin", "predicted_margin"),
        )
        baseline = sum(row.margin for row in prior_seasons) / sum(
            row.games for row in prior_seasons
        )
        return model.transform(games.filter(col("season") == season)).withColumn(
            "baseline_margin", lit(baseline)
        )

    prediction_columns = ("baseline_margin", "predicted_margin")
    season_dfs = map_concurrently(spark, predict_season, range(1, len(seasons)))
    season_dfs = season_dfs or [
        games.filter(lit(False)).withColumns(
            dict.fromkeys(prediction_columns, lit(0.0))
        )
    ]
    predictions = StoredTable(spark, resolved_dir, BACKTEST_TABLE).replace(
        reduce(DataFrame.unionByName, season_dfs).select(
            "game_id", "season", "margin", *prediction_columns
        )
    )

    errors = predictions.groupBy("season").agg(
        count("*").alias("game_count"),
        root_mean_square(col("predicted_margin") - col("margin")).alias("model_rmse"),
        root_mean_square(col("baseline_margin") - col("margin")).alias("baseline_rmse"),
    )
    for row in sorted(
        StoredTable(spark, resolved_dir, BACKTEST_ERRORS_TABLE)
        .publish(errors)
        .collect()
    ):
        logger.info("Season %d, %d games: error %.2f against a baseline of %.2f.", *row)
    return predictions
