"""K-means clustering of batters by batting style."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from formguide.functions.metrics import sum_columns
from formguide.operators.cleaning import drop_incomplete
from formguide.runtime import map_concurrently, materialize
from formguide.sources import SourceLike, StoredTable, open_source
from formguide.sources.schemas import BATTING_STATS

CENTRES_TABLE = "batter_cluster_centres"

STYLE_RATES = {
    "hit_rate": "hits",
    "home_run_rate": "home_runs",
    "walk_rate": "walks",
    "strikeout_rate": "strikeouts",
}

_KMEANS_STARTS = 4


def mlb_batter_clusters(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    styles: int = 4,
    min_at_bats: int = 30,
) -> DataFrame:
    """Group qualifying batters into ``styles`` clusters by k-means on their standardised rates per at-bat.

    The best of several initialisations is kept, and its mean rates are saved as ``batter_cluster_centres``.
    """
    lines = drop_incomplete(
        open_source(spark, source).read("batter_stats", "player_id", *BATTING_STATS),
        ["player_id"],
    )
    totals = (
        lines.fillna(0)
        .groupBy("player_id")
        .agg(*sum_columns(BATTING_STATS))
        .filter(col("at_bats") >= min_at_bats)
    )
    rates = [
        (col(stat) / col("at_bats")).alias(rate) for rate, stat in STYLE_RATES.items()
    ]
    players = materialize(
        totals.select("player_id", "at_bats", *rates).sortWithinPartitions("player_id")
    )

    # k-means fails if there are fewer distinct points than clusters.
    styles = min(styles, players.select(*STYLE_RATES).distinct().count())
    if styles > 1:
        clustered = (
            _fit_styles(players, styles)
            .transform(players)
            .select(*players.columns, "cluster_id")
        )
    else:
        clustered = players.withColumn("cluster_id", lit(0))
    centres = [avg(rate).alias(rate) for rate in STYLE_RATES]
    StoredTable(spark, output_dir, CENTRES_TABLE).publish(
        clustered.groupBy("cluster_id").agg(count("*").alias("player_count"), *centres)
    )
    return clustered


def _fit_styles(players: DataFrame, styles: int) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(STYLE_RATES), outputCol="rates")
    scaler = StandardScaler(inputCol="rates", outputCol="features", withMean=True).fit(
        assembler.transform(players)
    )
    scaled_df = scaler.transform(assembler.transform(players))
    params = {
        "k": styles,
        "initSteps": styles + 1,
        "maxIter": 100,
        "tol": 5e-3,
        "predictionCol": "cluster_id",
    }
    estimators = [KMeans(seed=seed, **params) for seed in range(_KMEANS_STARTS)]
    models = map_concurrently(
        players.sparkSession, lambda estimator: estimator.fit(scaled_df), estimators
    )
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return PipelineModel([assembler, scaler, best_model])
