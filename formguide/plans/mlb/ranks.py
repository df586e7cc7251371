"""Rank baseball teams by pitching and hitting: overall, per season, and from a sample."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    rand,
    shiftrightunsigned,
    when,
    xxhash64,
)

from formguide.functions.metrics import (
    UNITS_PER_INNING,
    earned_run_average,
    production_score,
    sum_columns,
)
from formguide.functions.times import baseball_season
from formguide.operators.joins import join_lookup
from formguide.operators.matchups import is_timed
from formguide.operators.ranking import as_opponent, team_rank
from formguide.plans.mlb.league import Baseball
from formguide.runtime import materialize
from formguide.sources import SourceLike

PITCHING_SUMS = ("earned_runs", "inning_units")
HITTING_SUMS = ("hits", "home_runs", "at_bats")


def pitching_totals(lines: DataFrame) -> DataFrame:
    """Sum earned runs and innings per team. The output can be re-aggregated with new lines."""
    return lines.groupBy("team").agg(*sum_columns(PITCHING_SUMS))


def hitting_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("team").agg(*sum_columns(HITTING_SUMS))


def rank_pitching(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank team totals by earned run average, lowest first."""
    innings = col("inning_units") / UNITS_PER_INNING
    return totals.select(
        *within,
        "team",
        col("earned_runs").alias("total_er"),
        innings.alias("total_ip"),
        earned_run_average(col("earned_runs"), innings).alias("season_era"),
    ).withColumn("pitching_rank", team_rank(asc("season_era"), within))


def rank_hitting(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank team totals by production score, highest first."""
    return totals.select(
        *within,
        "team",
        col("hits").alias("total_hits"),
        col("home_runs").alias("total_homers"),
        col("at_bats").alias("total_at_bats"),
        production_score(*map(col, HITTING_SUMS)).alias("production_score"),
    ).withColumn("hitting_rank", team_rank(desc("production_score"), within))


def pitching_ranks(league: Baseball) -> DataFrame:
    return rank_pitching(pitching_totals(league.pitcher_lines()))


def hitting_ranks(league: Baseball) -> DataFrame:
    return rank_hitting(hitting_totals(league.batter_lines(*HITTING_SUMS)))


def with_opposing_pitching(df: DataFrame, league: Baseball) -> DataFrame:
    """Join the opponent's ``pitching_rank`` onto a large table; unmatched rows get null."""
    return join_lookup(
        df,
        materialize(as_opponent(pitching_ranks(league), "pitching_rank")),
        ["opponent"],
    )


def mlb_pitching_ranks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each team's earned run average over all seasons and the rank used for opponent adjustments."""
    return pitching_ranks(Baseball(spark, source))


def mlb_hitting_ranks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each team's batting production and hitting rank over all seasons."""
    return hitting_ranks(Baseball(spark, source))


def mlb_season_ranks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return pitching and hitting ranks per season, with rank gains over the previous calendar year."""
    league = Baseball(spark, source)
    seasons = (
        league.start_times()
        .filter(is_timed())
        .select("game_id", baseball_season().alias("season"))
    )

    def aggregate_by_season(lines: DataFrame, stat_cols: Sequence[str]) -> DataFrame:
        per_game = lines.groupBy("game_id", "team").agg(*sum_columns(stat_cols))
        return (
            per_game.join(seasons, "game_id")
            .groupBy("season", "team")
            .agg(*sum_columns(stat_cols))
        )

    pitching = rank_pitching(
        aggregate_by_season(league.pitcher_lines("game_id"), PITCHING_SUMS), ["season"]
    )
    hitting = rank_hitting(
        aggregate_by_season(
            league.batter_lines("game_id", *HITTING_SUMS), HITTING_SUMS
        ),
        ["season"],
    )
    prior_year_frame = Window.partitionBy("team").orderBy("season").rangeBetween(-1, -1)
    rank_cols = ("pitching_rank", "hitting_rank")
    rank_gains = [
        (F.max(rank).over(prior_year_frame) - col(rank)).alias(f"{rank}_gain")
        for rank in rank_cols
    ]
    joined = pitching.join(hitting, ["season", "team"], "full")
    return joined.select(
        "season", "team", "season_era", "production_score", *rank_cols, *rank_gains
    )


def sampled_hitting_ranks(
    spark: SparkSession, source: SourceLike, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate hitting ranks from a reproducible random sample of batter lines, with sampling fraction ``share``."""
    league = Baseball(spark, source)
    raw = league.source.read("batter_stats", "team", *HITTING_SUMS)
    lines = league.clean_lines(
        raw.withColumn("sampled", _deterministic_rand(raw, seed) < share)
    )
    totals = lines.groupBy("team").agg(
        count("*").alias("line_count"),
        count_if("sampled").alias("sampled_lines"),
        *[
            F.sum(when(col("sampled"), col(stat)).otherwise(0)).alias(stat)
            for stat in HITTING_SUMS
        ],
    )
    return totals.select(
        "team",
        "line_count",
        "sampled_lines",
        col("at_bats").alias("sampled_at_bats"),
        when(col("at_bats") > 0, production_score(*map(col, HITTING_SUMS))).alias(
            "production_score"
        ),
    ).withColumn("hitting_rank", team_rank(desc_nulls_last("production_score")))


def _deterministic_rand(df: DataFrame, seed: int) -> Column:
    """Generate a pseudorandom number in [0, 1) per row, independently even for duplicate rows.

    Parquet rows are hashed by file and row index, so the result does not depend on how the scan is split.
    Other sources fall back to ``F.rand``, which is reproducible only with the same partitioning and row order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        row_hash = xxhash64(
            metadata["file_name"],
            metadata["file_size"],
            metadata["row_index"],
            lit(seed),
        )
        df.select(row_hash)
    except AnalysisException:
        return rand(seed)
    return shiftrightunsigned(row_hash, 11) / 2.0**53
