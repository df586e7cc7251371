"""Incremental updates to the MLB snapshot from loads containing both schedule changes and player lines.

A game may arrive after its lines, be postponed, or have its teams changed. To handle this, each load is
appended to two logs: one for game rows and one for batting totals per game and team. A load reads back only
the affected games and updates the most recent games per team and venue. That state is fully recomputed from
the logs only when one of its games changes start time or home/away teams, since an older game may replace it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from formguide.functions.metrics import sum_columns
from formguide.operators.matchups import has_distinct_teams
from formguide.operators.series import FormRecipe, Series, latest
from formguide.operators.touched import AffectedGames
from formguide.plans.mlb.form import SNAPSHOT_TABLE, recent_batting, build_snapshot
from formguide.plans.mlb.incremental import PITCHING_TOTALS_TABLE, RECENT_BATTING_TABLE
from formguide.plans.mlb.league import FORM_STATS, FORM_CONFIG, Baseball, with_venue
from formguide.plans.mlb.ranks import pitching_totals, rank_pitching
from formguide.plans.quality.validation import require_unique_game_ids
from formguide.runtime import materialize
from formguide.sources import SourceLike, StoredTable
from formguide.sources.stored import GameLog

SCHEDULE_LOG_TABLE = "schedule_log"
BATTING_LOG_TABLE = "batting_log"
PENDING_LINES_TABLE = "waiting_lines"

_TOTALS = (*FORM_STATS, "lines")
_GAME_VERSIONS = Series(("game_id",), order=("load_number",))
_TEAM_GAME_COLUMNS = ("game_id", "team", "location", "commence_time")


def apply_schedule_load(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str,
    load_number: int,
    recipe: FormRecipe = FORM_CONFIG,
) -> DataFrame:
    """Apply one load of new or updated games and player lines, then overwrite ``latest_features``.

    The three ``source`` tables contain only this load; each game uses its row with the highest ``load_number``.
    ``waiting_lines`` counts, per game and team, the batter lines whose game has not arrived. Loads are
    idempotent, so a completed load can be replayed. An interrupted load must be retried before the next one.
    """
    league = Baseball(spark, source)
    label = f"load-{load_number}"
    require_unique_game_ids(league.source.read("games", "game_id"), "games")
    games = league.schedule().withColumn("load_number", lit(load_number).cast("long"))
    totals = materialize(
        _sum_by_team_game(
            league.batter_lines("game_id", *FORM_STATS)
            .withColumn("lines", lit(1))
            .dropna()
        )
    )

    schedule_log, batting_log = (
        GameLog(spark, output_dir, name)
        for name in (SCHEDULE_LOG_TABLE, BATTING_LOG_TABLE)
    )
    schedule_log.append(games, label=label)
    batting_log.append(totals, label=label)
    log_dfs = batting_log.read(totals.schema), schedule_log.read(games.schema)

    affected_games = AffectedGames(
        games.select("game_id").union(totals.select("game_id"))
    )
    updates = materialize(_join_latest_games(*map(affected_games.rows_of, log_dfs)))
    pending_table, state_table = (
        StoredTable(spark, output_dir, name)
        for name in (PENDING_LINES_TABLE, RECENT_BATTING_TABLE)
    )
    unmatched_lines = updates.filter(isnull("load_number")).select(
        "game_id", "team", "lines"
    )
    pending_table.replace(
        affected_games.other_rows_of(
            pending_table.with_stored(unmatched_lines.limit(0))
        ).union(unmatched_lines),
        label=label,
    )

    if not state_table.holds(label):
        valid_updates = _valid_team_games(updates)
        current_state = state_table.with_stored(valid_updates.limit(0))
        stale_rows = (
            affected_games.rows_of(current_state)
            .select(*_TEAM_GAME_COLUMNS)
            .subtract(valid_updates.select(*_TEAM_GAME_COLUMNS))
        )
        candidates = affected_games.other_rows_of(current_state).unionByName(
            valid_updates
        )
        if not stale_rows.isEmpty():
            candidates = _valid_team_games(_join_latest_games(*log_dfs))
        state_table.replace(recent_batting(candidates, recipe), label=label)

    pitching_table = StoredTable(spark, output_dir, PITCHING_TOTALS_TABLE)
    ranks = rank_pitching(
        pitching_table.fold(
            pitching_totals(league.pitcher_lines()), pitching_totals, label=label
        )
    )
    return StoredTable(spark, output_dir, SNAPSHOT_TABLE).publish(
        build_snapshot(state_table.read(), ranks, recipe)
    )


def _sum_by_team_game(df: DataFrame) -> DataFrame:
    return df.groupBy("game_id", "team").agg(*sum_columns(_TOTALS))


def _join_latest_games(totals: DataFrame, games: DataFrame) -> DataFrame:
    return _sum_by_team_game(totals).join(
        latest(games, _GAME_VERSIONS, 1), "game_id", "left"
    )


def _valid_team_games(team_games: DataFrame) -> DataFrame:
    return with_venue(
        team_games.filter(has_distinct_teams()).drop("lines", "load_number")
    )
