"""Update the baseball snapshot incrementally, without rereading historical player lines.

State is stored in two small tables: each team's pitching totals, and the unadjusted batting totals
of the latest games per team and venue. Lines are append-only, so a game evicted by newer ones is
never needed again, and every game that is still needed has been retained.
Weights are recomputed after each load, so rank changes also apply to older games.

Totals for games not yet in the schedule stay pending in the batting table until a load includes the game.

Retained games keep their original start time and teams. If those can change, use ``rescheduling``
instead. To increase the window size, rebuild in a new output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from formguide.functions.metrics import sum_columns
from formguide.operators.matchups import has_distinct_teams
from formguide.operators.series import FormRecipe
from formguide.operators.touched import AffectedGames
from formguide.plans.mlb.form import SNAPSHOT_TABLE, recent_batting, build_snapshot
from formguide.plans.mlb.league import FORM_STATS, FORM_CONFIG, Baseball, with_venue
from formguide.plans.mlb.ranks import pitching_totals, rank_pitching
from formguide.runtime import materialize
from formguide.sources import SourceLike, StoredTable

RECENT_BATTING_TABLE = "recent_batting"
PITCHING_TOTALS_TABLE = "pitching_totals"


def merge_batting_batch(
    state: StoredTable,
    batch_id: str,
    lines: DataFrame,
    schedule: DataFrame,
    recipe: FormRecipe = FORM_CONFIG,
) -> DataFrame:
    """Merge cleaned batter ``lines`` into the state table, once per ``batch_id``, and return its recent games.

    Recent games and unmatched totals are committed in one write, so a failure cannot double-count a line.
    """
    is_unmatched = isnull("is_listed")

    def sum_stats(df: DataFrame) -> DataFrame:
        return df.groupBy(df.drop(*FORM_STATS).columns).agg(*sum_columns(FORM_STATS))

    if not state.holds(batch_id):
        stored = state.read() if state.exists() else None
        pending = lines.select("game_id", "team", *FORM_STATS).dropna(subset="game_id")
        if stored:
            pending = pending.unionByName(
                stored.filter(is_unmatched).select(pending.columns)
            )
        pending = materialize(sum_stats(pending))
        games = (
            AffectedGames(pending).rows_of(schedule).withColumn("is_listed", lit(True))
        )
        joined = with_venue(pending.join(games, "game_id", "left"))
        recent = recent_batting(joined.filter(has_distinct_teams()), recipe)
        if stored:
            recent = recent_batting(
                sum_stats(
                    recent.unionByName(stored.filter(~is_unmatched)).repartition("team")
                ),
                recipe,
            )
        state.replace(recent.unionByName(joined.filter(is_unmatched)), label=batch_id)
    return state.read().filter(~is_unmatched).drop("is_listed")


def apply_load(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str,
    load_id: str,
    recipe: FormRecipe = FORM_CONFIG,
) -> DataFrame:
    """Apply an incremental load of player lines and overwrite ``latest_features``.

    In ``source``, ``batter_stats`` and ``pitcher_stats`` contain only this load, while ``games`` contains all
    known games. Loads are idempotent per ``load_id``, so a completed or interrupted load can safely be retried.
    """
    if not load_id:
        raise ValueError("A load needs an id, so that it cannot be counted twice.")
    league = Baseball(spark, source)
    batting_state = StoredTable(spark, output_dir, RECENT_BATTING_TABLE)
    pitching_state = StoredTable(spark, output_dir, PITCHING_TOTALS_TABLE)
    recent = merge_batting_batch(
        batting_state,
        load_id,
        league.batter_lines("game_id", *FORM_STATS),
        league.schedule(),
        recipe,
    )
    totals = pitching_state.fold(
        pitching_totals(league.pitcher_lines()), pitching_totals, label=load_id
    )
    snapshot = build_snapshot(recent, rank_pitching(totals), recipe)
    return StoredTable(spark, output_dir, SNAPSHOT_TABLE).publish(snapshot)
