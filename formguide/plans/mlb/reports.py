"""MLB batting reports: home/away splits, hit percentiles, distinct batter counts and fitted opponent weights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from formguide.functions.metrics import production_score, sum_columns
from formguide.functions.times import baseball_season
from formguide.operators.cleaning import drop_incomplete
from formguide.operators.joins import join_lookup
from formguide.operators.matchups import is_timed
from formguide.operators.ranking import as_opponent
from formguide.operators.series import FormRecipe
from formguide.plans.mlb.form import adjusted_batting_by_game, batting_by_game
from formguide.plans.mlb.league import FORM_STATS, FORM_CONFIG, Baseball, team_games
from formguide.plans.mlb.ranks import HITTING_SUMS, pitching_ranks
from formguide.sources import SourceLike, StoredTable
from formguide.sources.schemas import BATTING_STATS

BATTER_SKETCH_TABLE = "batter_sketches"

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Limits the relative rank error of each quantile to 0.1 percent.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def mlb_venue_splits(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate batting over a cube of season, team and location, labeling rolled-up dimensions ``all``."""
    league = Baseball(spark, source)
    lines = league.batter_lines("game_id", *BATTING_STATS)
    batting = team_games(lines, league.games().filter(is_timed()), BATTING_STATS)

    # Flag one row per game to count unique games without a distinct count for each subtotal.
    is_first_side = (
        row_number().over(Window.partitionBy("game_id").orderBy("location")) == 1
    )
    dimensions = ("season", "team", "location")
    base_totals = (
        batting.filter(col("opponent").isNotNull())
        .withColumns(
            {"season": baseball_season().cast("string"), "is_first_side": is_first_side}
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("sides"),
            count_if("is_first_side").alias("games"),
            *sum_columns(BATTING_STATS),
        )
    )
    has_both_sides = col("team").isNull() & col("location").isNull()
    return (
        base_totals.cube(*dimensions)
        .agg(*sum_columns(["sides", "games", *BATTING_STATS]))
        .select(
            *map(_coalesce_to_all, dimensions),
            when(has_both_sides, col("games"))
            .otherwise(col("sides"))
            .alias("game_count"),
            *BATTING_STATS,
            production_score(*map(col, HITTING_SUMS)).alias("production_score"),
        )
    )


def approx_adjusted_hit_quantiles(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Estimate percentiles of adjusted hits per game by team and location, as a baseline for spotting unusual form."""
    totals = adjusted_batting_by_game(Baseball(spark, source), recipe)
    quantiles = percentile_approx(
        "total_adj_hits", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return totals.groupBy("team", "location").agg(
        F.count("*").alias("game_count"), *quantile_columns
    )


def approx_distinct_batters(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct batter counts by season and team, including all subtotals.

    Writes one HyperLogLog sketch per season and team to ``batter_sketches`` and derives the result from that table.
    """
    league = Baseball(spark, source)
    id_columns = ("game_id", "player_id")
    seasons = (
        league.start_times()
        .filter(is_timed())
        .select("game_id", baseball_season().alias("season"))
    )
    lines = join_lookup(
        drop_incomplete(league.batter_lines(*id_columns), id_columns),
        seasons,
        ["game_id"],
        "inner",
    )

    # Pre-aggregating by player uses codegen and reduces the input to the slower sketch aggregation.
    player_counts = lines.groupBy("season", "team", "player_id").count()
    sketches = player_counts.groupBy("season", "team").agg(
        F.sum("count").alias("line_count"),
        hll_sketch_agg("player_id", _SKETCH_BITS).alias("batters"),
    )
    return merge_batter_sketches(
        StoredTable(spark, output_dir, BATTER_SKETCH_TABLE).replace(sketches)
    )


def merge_batter_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored sketches into line counts and distinct batter estimates, with all subtotals."""
    batter_count = hll_sketch_estimate(hll_union_agg("batters")).alias("batter_count")
    merged = sketches.cube("season", "team").agg(
        *sum_columns(["line_count"]), batter_count
    )
    return merged.select(
        _coalesce_to_all("season"),
        _coalesce_to_all("team"),
        "line_count",
        "batter_count",
    )


def mlb_fitted_opponent_weights(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Regress each stat's game total on the opponent's pitching rank to evaluate the fixed weights.

    ``weight_rank_1`` and ``weight_rank_30`` scale the fitted totals at those ranks to the fitted midpoint total.
    """
    league = Baseball(spark, source)
    opponent_totals = (
        batting_by_game(league)
        .groupBy("opponent")
        .agg(F.count("*").alias("games"), *sum_columns(FORM_STATS))
    )
    ranked = opponent_totals.join(
        as_opponent(pitching_ranks(league), "pitching_rank"), "opponent"
    )

    x = col("pitching_rank") - recipe.midpoint
    count = F.sum("games")
    sum_x = F.sum(col("games") * x)
    sum_xx = F.sum(col("games") * x * x)
    denominator = when(F.count("*") >= 2, count * sum_xx - sum_x * sum_x)

    def fit_least_squares(stat: str) -> Column:
        sum_y = F.sum(stat)
        sum_xy = F.sum(col(stat) * x)
        intercept_numerator = when(
            denominator.isNotNull(), sum_y * sum_xx - sum_x * sum_xy
        )
        slope_numerator = count * sum_xy - sum_x * sum_y
        return struct(
            lit(stat).alias("stat"),
            coalesce(count, lit(0)).alias("observation_count"),
            (intercept_numerator / denominator).alias("midpoint_total"),
            (slope_numerator / denominator).alias("slope"),
            *[
                try_divide(
                    intercept_numerator,
                    intercept_numerator + slope_numerator * (rank - recipe.midpoint),
                ).alias(f"weight_rank_{rank}")
                for rank in (1, 30)
            ],
        )

    return ranked.agg(array(*map(fit_least_squares, FORM_STATS)).alias("fits")).select(
        inline("fits")
    )


def _coalesce_to_all(dimension: str) -> Column:
    return coalesce(col(dimension).cast("string"), lit("all")).alias(dimension)
