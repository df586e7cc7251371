"""Forecasts for unplayed games, generated with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formguide.models.features import (
    BASEBALL_FEATURES,
    FOOTBALL_FEATURES,
    as_duels,
    baseball_games,
    football_games,
)
from formguide.models.training import (
    StoredModel,
    classifier,
    fit,
    probability,
    regression,
)
from formguide.operators.matchups import is_played, is_unplayed
from formguide.plans.mlb.league import Baseball
from formguide.plans.nfl.league import FootballLeague
from formguide.runtime import materialize, resolve_output_dir
from formguide.sources import SourceLike, StoredTable
from formguide.sources.schemas import TEAMS


def nfl_upcoming_predictions(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Overwrite ``nfl_forecasts`` with the predicted margin and home win probability of every unplayed game.

    If ``retrain`` is true, ``nfl_forecast_model`` is first retrained on all played games.
    """
    return _forecast(
        "nfl",
        football_games(FootballLeague(spark, source)),
        FOOTBALL_FEATURES,
        output_dir,
        retrain,
    )


def mlb_upcoming_predictions(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Overwrite ``mlb_forecasts`` with the predicted margin and home win probability of every unplayed game.

    If ``retrain`` is true, ``mlb_forecast_model`` is first retrained on all played games.
    """
    return _forecast(
        "mlb",
        baseball_games(Baseball(spark, source)),
        BASEBALL_FEATURES,
        output_dir,
        retrain,
    )


def _forecast(
    league: str,
    games: DataFrame,
    features: Sequence[str],
    out_dir: str | None,
    retrain: bool,
) -> DataFrame:
    spark = games.sparkSession
    out_dir = resolve_output_dir(spark, out_dir)
    dataset = materialize(as_duels(games, features))
    model = StoredModel(spark, out_dir, f"{league}_forecast_model")
    if retrain:
        estimators = regression("margin", "predicted_margin"), classifier("home_won")
        model.replace(fit(dataset.filter(is_played()), features, *estimators))
    predictions = model.load().transform(dataset.filter(is_unplayed()))
    forecasts = predictions.select(
        "game_id",
        *TEAMS,
        "predicted_margin",
        probability().alias("home_win_probability"),
    )
    return StoredTable(spark, out_dir, f"{league}_forecasts").replace(forecasts)
