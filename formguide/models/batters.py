"""Model of the probability that a batter gets a hit in a game."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from formguide.functions.metrics import sum_columns
from formguide.functions.times import game_day
from formguide.models.training import (
    HOLDOUT_START,
    StoredModel,
    classifier,
    fit,
    probability,
    split_at,
)
from formguide.operators.calendar import Calendar
from formguide.operators.joins import HotKeys, join_lookup, spread
from formguide.operators.matchups import is_timed, plays_at_home
from formguide.operators.ranking import as_opponent
from formguide.plans.mlb.league import FORM_CONFIG, Baseball, join_player_lines_to_games
from formguide.plans.mlb.pregame import daily_ranks
from formguide.runtime import materialize, materialize_as_parquet
from formguide.sources import SourceLike
from formguide.sources.schemas import BATTING_STATS, FIXTURE_COLUMNS


class _Rate(NamedTuple):
    """The ratio ``sum(of) / sum(per)``, shrunk towards ``typical`` with a weight of ``prior`` units of ``per``."""

    of: str
    per: str
    typical: float = 0.0
    prior: float = 1.0


_BATTER_RATES = {
    "hit_game_share": _Rate("had_hit", "games"),
    "average": _Rate("hits", "at_bats"),
    "strikeout_rate": _Rate("strikeouts", "at_bats"),
    "at_bats_per_game": _Rate("at_bats", "games"),
    "substitute_share": _Rate("was_substitute", "games"),
}
_OPPONENT_RATES = {"average_allowed": _Rate("hits", "at_bats")}
_SPANS = ("overall", "recent")

# A batter with fewer plate appearances than this is unlikely to have played the full game.
_FULL_GAME_PLATE_APPEARANCES = 3


def mlb_batter_hit_model(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Fit a classifier for at least one hit, save it as ``batter_hit_model``, and score the holdout games."""
    league = Baseball(spark, source)
    appearances = materialize_as_parquet(
        _appearances_with_history(league, recent_days=10)
    )
    history, _ = split_at(appearances, holdout_start)
    batter_features = _centred_rates(_with_priors(history, "player_id", _BATTER_RATES))
    opponents = materialize(
        _opposing_pitching(
            league, appearances, _with_priors(history, "opponent", _OPPONENT_RATES)
        )
    )
    dataset = join_lookup(appearances, opponents, ["opponent", "as_of"]).withColumns(
        batter_features
    )
    features = [
        "is_home_game",
        *[column for column in dataset.columns if column not in appearances.columns],
    ]
    dataset = dataset.select(
        "game_id", "player_id", "commence_time", "had_hit", *features
    ).fillna(0.0, features)
    training, holdout = split_at(dataset, holdout_start)
    model = fit(training, features, classifier("had_hit"))
    StoredModel(spark, output_dir, "batter_hit_model").replace(model)
    return model.transform(holdout).select(
        "game_id",
        "player_id",
        col("had_hit").cast("boolean"),
        probability().alias("hit_probability"),
    )


def _appearances_with_history(league: Baseball, recent_days: int) -> DataFrame:
    """Return each appearance with the batter's historical sums, which are small integers and cheap to store.

    Rows are partitioned by batter. Only the hot keys are pre-aggregated by day and joined back.
    """
    lines = league.batter_lines("game_id", "player_id", *BATTING_STATS)
    lines = join_player_lines_to_games(lines, league.games().filter(is_timed()))
    hot_keys = HotKeys(
        league.source.read("batter_stats", "player_id").dropna(), ["player_id"]
    )
    hot_lines, regular_lines = (
        hot_keys.split(lines) if hot_keys.found else (None, lines)
    )
    measures = _measures(_BATTER_RATES)
    regular_df = _appearances(spread(regular_lines, hot_keys.table_rows, "player_id"))
    regular_df = _with_historical_sums(regular_df, "player_id", measures, recent_days)
    if not hot_keys.found:
        return regular_df
    hot_df = materialize_as_parquet(_appearances(hot_lines))
    daily_history = materialize(
        _daily_historical_sums(hot_df, "player_id", measures, recent_days)
    )
    return regular_df.unionByName(
        join_lookup(hot_df, daily_history, ["player_id", "as_of"])
    )


def _appearances(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per player and game. A player listed for both teams is assigned to the home team."""
    per_game = lines.groupBy(*FIXTURE_COLUMNS, "player_id").agg(
        F.max((col("hits") > 0).cast("int")).alias("had_hit"),
        F.max(plays_at_home().cast("int")).alias("is_home_game"),
        (F.sum("at_bats") + F.sum("walks") < _FULL_GAME_PLATE_APPEARANCES)
        .cast("int")
        .alias("was_substitute"),
        *sum_columns(["at_bats", "hits", "strikeouts"]),
    )
    opponent = when(col("is_home_game") == 1, col("away_team")).otherwise(
        col("home_team")
    )
    enriched = per_game.withColumns(
        {"opponent": opponent, "as_of": game_day(), "games": lit(1)}
    )
    return enriched.drop("home_team", "away_team")


def _with_priors(
    training: DataFrame, key: str, rates: Mapping[str, _Rate]
) -> dict[str, _Rate]:
    """Estimate each rate's mean and prior weight from the training data, following Bühlmann and Straub (1970).

    The prior weight is the game-to-game variance within a ``key`` divided by the variance between keys.
    """
    observations = [
        struct(
            lit(name).alias("name"),
            (1.0 * col(rate.of)).alias("of"),
            (1.0 * col(rate.per)).alias("per"),
        )
        for name, rate in rates.items()
    ]
    numer = col("of")
    denom = col("per")
    key_count = count("*")
    per_key = (
        training.select(key, inline(array(observations)))
        .filter(denom > 0)
        .groupBy("name", key)
        .agg(
            *sum_columns(["of", "per"]),
            F.sum(numer * numer / denom).alias("squares"),
            count("*").alias("rows"),
        )
    )
    mean = F.sum(numer) / F.sum(denom)
    explained = F.sum(numer * numer / denom)
    within = try_divide(F.sum("squares") - explained, F.sum("rows") - key_count)
    between = try_divide(
        explained - mean * F.sum(numer) - (key_count - 1) * within,
        F.sum(denom) - F.sum(denom * denom) / F.sum(denom),
    )
    prior_weight = when(
        between > 0, greatest(try_divide(within, between), lit(1.0))
    ).otherwise(F.sum(denom))
    estimates = (
        per_key.groupBy("name")
        .agg(mean.alias("typical"), prior_weight.alias("prior"))
        .collect()
    )
    return {
        **rates,
        **{
            row.name: rates[row.name]._replace(typical=row.typical, prior=row.prior)
            for row in estimates
        },
    }


def _measures(rates: Mapping[str, _Rate]) -> list[str]:
    return sorted({name for rate in rates.values() for name in (rate.of, rate.per)})


def _with_historical_sums(
    df: DataFrame, key: str, measures: Sequence[str], recent_days: int
) -> DataFrame:
    """Add per-``key`` sums of ``measures`` over all game days before ``as_of`` and the last ``recent_days`` of them."""
    numbered = df.withColumn(
        "_day", dense_rank().over(Window.partitionBy(key).orderBy("as_of"))
    )

    def cumulative_sum(name: str, lag_days: int) -> Column:
        window = (
            Window.partitionBy(key)
            .orderBy("_day")
            .rangeBetween(Window.unboundedPreceding, -lag_days)
        )
        return coalesce(F.sum(name).over(window), lit(0))

    overall = {f"overall_{name}": cumulative_sum(name, 1) for name in measures}
    before_recent = {
        f"recent_{name}": cumulative_sum(name, recent_days + 1) for name in measures
    }
    recent = {
        f"recent_{name}": col(f"overall_{name}") - col(f"recent_{name}")
        for name in measures
    }
    return (
        numbered.withColumns(overall | before_recent).withColumns(recent).drop("_day")
    )


def _daily_historical_sums(
    appearances: DataFrame, key: str, measures: Sequence[str], recent_days: int
) -> DataFrame:
    """Return historical sums per ``key`` and ``as_of``. Pre-aggregating limits each key to one row per day."""
    daily_totals = appearances.groupBy(key, "as_of").agg(*sum_columns(measures))
    return _with_historical_sums(daily_totals, key, measures, recent_days).drop(
        *measures
    )


def _centred_rates(rates: Mapping[str, _Rate]) -> dict[str, Column]:
    """Build smoothed, mean-centred rate expressions from the overall and recent historical sums."""
    features = {}
    for span in _SPANS:
        for name, rate in rates.items():
            numer = col(f"{span}_{rate.of}")
            denom = greatest(col(f"{span}_{rate.per}"), lit(0))
            features[f"{span}_{name}"] = (numer - rate.typical * denom) / (
                denom + rate.prior
            )
    return features


def _historical_rates(
    appearances: DataFrame, key: str, rates: Mapping[str, _Rate], recent_days: int
) -> DataFrame:
    """Return the overall and recent mean-centred rates per ``key`` and ``as_of``, using only earlier game days."""
    features = _centred_rates(rates)
    daily_history = _daily_historical_sums(
        appearances, key, _measures(rates), recent_days
    )
    return daily_history.withColumns(features).select(key, "as_of", *features)


def _opposing_pitching(
    league: Baseball, appearances: DataFrame, rates: Mapping[str, _Rate]
) -> DataFrame:
    ranks = daily_ranks(league, Calendar.game_days(league.start_times()))
    centred_ranks = ranks.withColumn(
        "pitching_rank", col("pitching_rank") - FORM_CONFIG.midpoint
    )
    allowed_rates = _historical_rates(appearances, "opponent", rates, recent_days=60)
    return allowed_rates.join(
        as_opponent(centred_ranks, "as_of", "pitching_rank"),
        ["opponent", "as_of"],
        "left",
    )
