"""Baseball team form: game totals weighted by the opponent's rank, averaged over recent games.

Ranks are computed over the whole table, so the weights of past games have look-ahead bias. This is
fine for a current snapshot; models and backtests should use ``pregame`` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formguide.functions.metrics import opponent_adjust
from formguide.operators.history import with_lookback_columns
from formguide.operators.joins import join_lookup
from formguide.operators.matchups import opponent, upcoming_with_form, pivot_by_venue
from formguide.operators.ranking import as_opponent
from formguide.operators.series import (
    FormRecipe,
    current_form,
    trim_for_last_values,
    form_window,
    latest_with_count,
    trailing_means,
)
from formguide.plans.mlb.league import (
    FORM_STATS,
    FORM_CONFIG,
    TEAM_VENUE_SERIES,
    Baseball,
    adjusted_totals,
    team_games,
)
from formguide.plans.mlb.ranks import (
    hitting_ranks,
    pitching_ranks,
    with_opposing_pitching,
)
from formguide.sources import SourceLike, StoredTable
from formguide.sources.schemas import SCORES, TEAMS

SNAPSHOT_TABLE = "latest_features"

TOTALS = {f"total_adj_{label}": stat for stat, label in FORM_STATS.items()}
MEANS = {
    f"rolling_avg_adj_{label}": f"total_adj_{label}" for label in FORM_STATS.values()
}
HOME_FEATURES = [f"{mean}_home_perf" for mean in MEANS]
AWAY_FEATURES = [f"{mean}_away_perf" for mean in MEANS]

_LAST_GAME_COLUMNS = ("game_id", *TEAMS, *TOTALS, "commence_time")


def batting_by_game(league: Baseball) -> DataFrame:
    """Return unadjusted batting totals per team and game, for games between two known teams."""
    return team_games(
        league.batter_lines("game_id", *FORM_STATS), league.games(), FORM_STATS
    )


def adjusted_batting_by_game(
    league: Baseball, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    ranked = with_opposing_pitching(batting_by_game(league), league)
    return ranked.withColumns(adjusted_totals(TOTALS, "pitching_rank", recipe.midpoint))


def recent_batting(batting: DataFrame, recipe: FormRecipe = FORM_CONFIG) -> DataFrame:
    """Keep the games per team and venue needed to compute current form, independent of the ranks."""
    return trim_for_last_values(
        batting, TEAM_VENUE_SERIES, recipe.window, nullable=["commence_time"]
    )


def venue_form(
    recent: DataFrame, ranks: DataFrame, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return one row per team and location with its latest game and its form over the preceding games."""
    ranked = recent.join(as_opponent(ranks, "pitching_rank"), "opponent", "left")
    adjusted = ranked.withColumns(
        adjusted_totals(TOTALS, "pitching_rank", recipe.midpoint)
    )
    return current_form(
        adjusted.repartition("team"),
        TEAM_VENUE_SERIES,
        recipe.window,
        MEANS,
        _LAST_GAME_COLUMNS,
    )


def build_snapshot(
    recent: DataFrame, ranks: DataFrame, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Pivot form to one row per team: home values in ``*_x`` and ``*_home_perf``, away in ``*_y`` and ``*_away_perf``."""
    shared_cols = (*_LAST_GAME_COLUMNS, "location")
    home_aliases = {column: f"{column}_x" for column in shared_cols} | dict(
        zip(MEANS, HOME_FEATURES)
    )
    away_aliases = {column: f"{column}_y" for column in shared_cols} | dict(
        zip(MEANS, AWAY_FEATURES)
    )
    return pivot_by_venue(
        venue_form(recent, ranks, recipe),
        col("location") == "Home",
        home_aliases,
        away_aliases,
    )


def snapshot(league: Baseball, recipe: FormRecipe = FORM_CONFIG) -> DataFrame:
    """Build the full snapshot as a single query plan that scans each source table once."""
    return build_snapshot(
        recent_batting(batting_by_game(league), recipe), pitching_ranks(league), recipe
    )


def mlb_features(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    recipe: FormRecipe = FORM_CONFIG,
) -> DataFrame:
    """Rebuild each team's home and away batting form and write it to ``latest_features``."""
    return StoredTable(spark, output_dir, SNAPSHOT_TABLE).publish(
        snapshot(Baseball(spark, source), recipe)
    )


def mlb_upcoming_matchups(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Return each unplayed game with the home team's home form and the away team's away form.

    Form is read from ``latest_features`` in ``output_dir``, which is built first if it does not exist.
    """
    league = Baseball(spark, source)
    table = StoredTable(spark, output_dir, SNAPSHOT_TABLE)
    features = table.read() if table.exists() else table.publish(snapshot(league))
    return upcoming_with_form(
        league.schedule(*SCORES), features, HOME_FEATURES, AWAY_FEATURES
    )


def mlb_form_history(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return the adjusted totals for each team and game, with the team's form going into that game."""
    league = Baseball(spark, source)
    history = with_lookback_columns(
        adjusted_batting_by_game(league, recipe),
        TEAM_VENUE_SERIES,
        recipe.window,
        lambda window: trailing_means(MEANS, window, recipe.window),
        schedule=league.start_times(),
    )
    return history.select(
        "game_id", "team", "location", "commence_time", *TOTALS, *MEANS
    )


def mlb_form_breakdown(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return the games averaged in each team's published form, with their raw and adjusted totals."""
    league = Baseball(spark, source)
    games = form_window(batting_by_game(league), TEAM_VENUE_SERIES, recipe.window)
    ranked = games.join(
        as_opponent(pitching_ranks(league), "pitching_rank"), "opponent", "left"
    )
    adjusted = ranked.withColumns(
        adjusted_totals(TOTALS, "pitching_rank", recipe.midpoint)
    )
    game_cols = ("games_back", "game_id", "commence_time", "opponent", "pitching_rank")
    return adjusted.select(*TEAM_VENUE_SERIES.keys, *game_cols, *FORM_STATS, *TOTALS)


def mlb_adjusted_batter_lines(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return every batter line with its opponent and adjusted stats, which are null without a ranked opponent."""
    league = Baseball(spark, source)
    lines = league.batter_lines("game_id", "player_id", *FORM_STATS)
    with_teams = join_lookup(
        lines, league.games().select("game_id", *TEAMS), ["game_id"]
    )
    ranked = with_opposing_pitching(
        with_teams.withColumn("opponent", opponent()), league
    )
    rank = col("pitching_rank")
    adjusted_cols = [
        opponent_adjust(col(stat), rank, recipe.midpoint).alias(f"adj_{stat}")
        for stat in FORM_STATS
    ]
    return ranked.select(
        "game_id", "player_id", "team", "opponent", rank, *adjusted_cols
    )


def mlb_pitching_form(
    spark: SparkSession, source: SourceLike, recipe: FormRecipe = FORM_CONFIG
) -> DataFrame:
    """Return each team's recent earned runs at home and away, weighted by the opponent's hitting rank."""
    league = Baseball(spark, source)
    pitching = team_games(
        league.pitcher_lines("game_id"), league.games(), ["earned_runs"]
    )
    recent = latest_with_count(
        pitching, TEAM_VENUE_SERIES, recipe.window + 1, "game_count"
    )
    ranked = recent.join(
        as_opponent(hitting_ranks(league), "hitting_rank"), "opponent", "left"
    )
    total_col = "total_adj_earned_runs"
    adjusted = ranked.withColumns(
        adjusted_totals({total_col: "earned_runs"}, "hitting_rank", recipe.midpoint)
    )
    mean_cols = {"rolling_avg_adj_earned_runs": total_col}
    return current_form(
        adjusted,
        TEAM_VENUE_SERIES,
        recipe.window,
        mean_cols,
        ["game_count", "game_id", total_col],
    )
