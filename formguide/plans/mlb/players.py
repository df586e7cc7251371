"""Player-level baseball form, leaderboards and workload."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from formguide.functions.metrics import outs_recorded, sum_columns
from formguide.functions.times import baseball_season, game_day
from formguide.operators.cleaning import drop_incomplete
from formguide.operators.history import join_state_as_of
from formguide.operators.joins import HotKeys, join_lookup, spread
from formguide.operators.matchups import is_timed
from formguide.operators.series import (
    GAME_ORDER,
    FormRecipe,
    Series,
    current_form,
    latest_with_count,
)
from formguide.plans.mlb.form import MEANS, TOTALS
from formguide.plans.mlb.league import (
    FORM_STATS,
    FORM_CONFIG,
    Baseball,
    adjusted_totals,
    join_player_lines_to_games,
)
from formguide.plans.mlb.ranks import with_opposing_pitching
from formguide.runtime import materialize_as_parquet
from formguide.sources import SourceLike

_PLAYER_SERIES = Series(("player_id",))
_PLAYER_VENUE_SERIES = _PLAYER_SERIES.per("location")


def mlb_batter_form(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return each batter's current opponent-adjusted form at home and away, across teams and seasons."""
    league = Baseball(spark, source)
    lines = join_player_lines_to_games(
        league.batter_lines("game_id", "player_id", *FORM_STATS), league.games()
    )
    games = lines.select(
        *_PLAYER_VENUE_SERIES.keys, *GAME_ORDER, "team", "opponent", *FORM_STATS
    )
    hot_keys = HotKeys(league.source.read("batter_stats", "player_id"), ["player_id"])
    recent = latest_with_count(
        games,
        _PLAYER_VENUE_SERIES,
        recipe.window + 1,
        "game_count",
        hot_keys,
        list(FORM_STATS),
    )
    ranked = with_opposing_pitching(recent, league)
    adjusted = ranked.withColumns(
        adjusted_totals(TOTALS, "pitching_rank", recipe.midpoint)
    )
    return current_form(
        adjusted,
        _PLAYER_VENUE_SERIES,
        recipe.window,
        MEANS,
        ["team", "game_count", "game_id"],
    )


def mlb_adjusted_leaders(
    spark: SparkSession,
    source: SourceLike,
    places: int = 5,
    recipe: FormRecipe = FORM_CONFIG,
) -> DataFrame:
    """Return the top ``places`` batters per team and season by adjusted hits, breaking ties by lowest player id."""
    league = Baseball(spark, source)
    lines = join_player_lines_to_games(
        league.batter_lines("game_id", "player_id", "hits"),
        league.games().filter(is_timed()),
    )

    # The weight is (2 * midpoint - rank) / midpoint. Divide last to keep the sums integral, so ties are exact.
    weighted_hits = col("hits") * (2 * recipe.midpoint - col("pitching_rank"))
    totals = (
        with_opposing_pitching(lines, league)
        .groupBy(baseball_season().alias("season"), "team", "player_id")
        .agg(
            *sum_columns(["hits"]),
            (coalesce(F.sum(weighted_hits), lit(0.0)) / recipe.midpoint).alias(
                "adj_hits"
            )
        )
    )
    rank_window = Window.partitionBy("season", "team").orderBy(
        desc("adj_hits"), "player_id"
    )
    leaders = totals.withColumn("leader_rank", row_number().over(rank_window)).filter(
        col("leader_rank") <= places
    )
    return leaders.select(
        "season",
        "team",
        col("leader_rank").cast("long"),
        "player_id",
        "hits",
        "adj_hits",
    )


def mlb_pitcher_workload(
    spark: SparkSession, source: SourceLike, span: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return each pitcher appearance with its days of rest and the games and outs in the preceding ``span``."""
    league = Baseball(spark, source)
    key_cols = ["player_id", "game_id"]
    lines = drop_incomplete(
        league.source.read("pitcher_stats", *key_cols, "innings_pitched"), key_cols
    ).fillna(0)
    timed_lines = join_lookup(
        lines, league.start_times().filter(is_timed()), ["game_id"], "inner"
    )
    outs = timed_lines.select(
        *key_cols, "commence_time", outs_recorded(col("innings_pitched")).alias("outs")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols, "commence_time").agg(F.max("outs").alias("outs"))

    hot_keys = HotKeys(lines, ["player_id"])
    appearances = materialize_as_parquet(
        deduplicate(
            spread(hot_keys.condense(outs, deduplicate), hot_keys.table_rows, *key_cols)
        )
    )

    # Emit two deltas per appearance: add it to the workload at its start time and subtract it one span later.
    sign = col("sign")
    deltas = appearances.withColumn(
        "sign", explode(array(lit(1), lit(-1)))
    ).withColumns(
        {
            "commence_time": when(sign > 0, col("commence_time")).otherwise(
                col("commence_time") + lit(span)
            ),
            "prior_games": sign,
            "prior_outs": sign * col("outs"),
            "last_day": when(sign > 0, game_day()),
        }
    )
    workloads = join_state_as_of(
        appearances,
        deltas,
        _PLAYER_SERIES,
        totals=["prior_games", "prior_outs"],
        lasts=["last_day"],
    )
    rest_days = datediff(game_day(), "last_day").alias("rest_days")
    return workloads.select(*key_cols, "outs", "prior_games", "prior_outs", rest_days)
