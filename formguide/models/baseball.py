"""Baseball game models: home win probability, total runs, and permutation feature importance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lead,
    lit,
    pmod,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from formguide.models.features import (
    BASEBALL_FEATURES,
    as_duels,
    baseball_games,
    of_both_sides,
)
from formguide.models.training import (
    HOLDOUT_START,
    StoredModel,
    classifier,
    fit,
    log_loss,
    not_negative,
    probability,
    regression,
    split_at,
)
from formguide.operators.matchups import is_played
from formguide.plans.mlb.league import Baseball
from formguide.plans.mlb.pregame import FORMS
from formguide.runtime import materialize
from formguide.sources import SourceLike

# Target number of games per bucket when permuting feature values to measure importance.
_GAMES_PER_SHUFFLE = 1_000


def mlb_home_win_model(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Fit a home-win logistic regression, save it as ``home_win_model``, and score the decided holdout games."""
    games = as_duels(_decided_games(Baseball(spark, source)), BASEBALL_FEATURES)
    dataset = materialize(
        games.select("game_id", "commence_time", "home_won", *BASEBALL_FEATURES)
    )
    training, holdout = split_at(dataset, holdout_start)
    model = fit(training, BASEBALL_FEATURES, classifier("home_won"))
    StoredModel(spark, output_dir, "home_win_model").replace(model)
    return model.transform(holdout).select(
        "game_id",
        col("home_won").cast("boolean"),
        probability().alias("home_win_probability"),
    )


def mlb_total_runs_model(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Fit a total-runs ridge regression, save it as ``total_runs_model``, and score the holdout games."""
    feature_sums = [
        (col(f"home_{name}") + col(f"away_{name}")).alias(name)
        for name in BASEBALL_FEATURES
    ]
    total_runs = (col("home_score") + col("away_score")).alias("total_runs")
    games = baseball_games(Baseball(spark, source)).filter(is_played())
    dataset = materialize(
        games.select("game_id", "commence_time", total_runs, *feature_sums)
    )
    training, holdout = split_at(dataset, holdout_start)
    model = fit(training, BASEBALL_FEATURES, regression("total_runs", "predicted_runs"))
    StoredModel(spark, output_dir, "total_runs_model").replace(model)
    return model.transform(holdout).select(
        "game_id", "total_runs", not_negative("predicted_runs")
    )


def mlb_feature_importance(
    spark: SparkSession, source: SourceLike, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Compute permutation importance for a home-win model trained on snapshot-style features.

    ``loss_increase`` is the increase in holdout log loss when a feature's values are permuted across
    games. A feature ``is_useful`` if that increase is more than twice its ``standard_error``.
    """
    features = of_both_sides([*FORMS, "pitching_rank"])
    games = _decided_games(Baseball(spark, source)).select(
        "game_id", "commence_time", "home_won", *features
    )
    training, holdout = split_at(materialize(games), holdout_start)
    model = fit(training, features, classifier("home_won"))
    loss = log_loss(col("home_won"), probability())

    # Permute within hash buckets: each game takes the next game's values, and the last wraps around to the first.
    bucket = pmod(xxhash64("game_id"), lit(holdout.count() // _GAMES_PER_SHUFFLE + 1))
    bucket_window = Window.partitionBy(bucket).orderBy(
        xxhash64("game_id", lit("order")), "game_id"
    )
    values = struct(*features)
    permuted_values = coalesce(
        lead(values).over(bucket_window), first(values).over(bucket_window)
    )
    permuted_df = (
        model.transform(holdout)
        .select(*holdout.columns, loss.alias("base_loss"))
        .withColumn("borrowed", permuted_values)
        .withColumn("feature", explode(lit(features)))
        .withColumns(
            {
                name: when(col("feature") == name, col("borrowed")[name]).otherwise(
                    col(name)
                )
                for name in features
            }
        )
    )
    increase = col("increase")
    summary = (
        model.transform(permuted_df)
        .withColumn("increase", loss - col("base_loss"))
        .groupBy("feature")
        .agg(
            count("*").alias("game_count"),
            avg("base_loss").alias("model_log_loss"),
            avg(increase).alias("loss_increase"),
            (stddev_pop(increase) / sqrt(count("*"))).alias("standard_error"),
        )
    )
    return summary.withColumns(
        {
            "importance_rank": row_number().over(
                Window.orderBy(desc("loss_increase"), "feature")
            ),
            "is_useful": col("loss_increase") > 2 * col("standard_error"),
        }
    )


def _decided_games(league: Baseball) -> DataFrame:
    games = baseball_games(league).filter(col("home_score") != col("away_score"))
    return games.withColumn(
        "home_won", (col("home_score") > col("away_score")).cast("int")
    )
