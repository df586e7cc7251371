"""Incrementally update the football snapshot from a stream of results, corrections and deletions.

The state has one row per team, venue and null pattern. It holds the scoring totals used for ranking
and a buffer of the most recent games. A batch retracts the old version of each affected game from
both and adds the new version, so its cost scales with the batch size rather than the history. The
state is rebuilt from all games only when deletions leave a buffer with too few games.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from formguide.functions.metrics import sum_columns
from formguide.operators.series import FormRecipe, latest, null_pattern, sort_key
from formguide.operators.touched import AffectedGames
from formguide.plans.nfl.form import NULLABLE_COLUMNS, SNAPSHOT_TABLE, build_snapshot
from formguide.plans.nfl.league import (
    POINTS,
    FORM_CONFIG,
    TEAM_VENUE_SERIES,
    FootballLeague,
    played_team_games,
)
from formguide.plans.nfl.ranks import SCORING_SUMS
from formguide.plans.nfl.updates import (
    apply_patches,
    combine_patches,
    merge_updates_into_patches,
    merge_patches,
)
from formguide.runtime import materialize
from formguide.sources import SourceLike, StoredTable
from formguide.sources.schemas import TEAMS, conform_to_schema
from formguide.sources.stored import BatchTable, GameLog
from formguide.streaming.runner import start_foreach_batch

STATE_TABLE = "nfl_form_state"
PATCH_LOG_TABLE = "nfl_patch_log"

_STATE_SERIES = TEAM_VENUE_SERIES.per("nulls")
_KEYS = list(_STATE_SERIES.keys)


def start_nfl_features(
    updates: DataFrame,
    source: SourceLike,
    output_dir: str,
    every: str | None = None,
    recipe: FormRecipe = FORM_CONFIG,
    spare_games: int = 50,
) -> StreamingQuery:
    """Overwrite ``latest_nfl_features`` after each batch of updates to the source's ``nfl_games``.

    The source table must not be modified; all changes go through the stream. ``spare_games`` is the
    number of games each buffer keeps beyond those required to compute form.
    """
    spark = updates.sparkSession
    league = FootballLeague(spark, source)
    state = BatchTable(spark, output_dir, STATE_TABLE)
    patch_log = GameLog(spark, output_dir, PATCH_LOG_TABLE)
    snapshot_table = StoredTable(spark, output_dir, SNAPSHOT_TABLE)
    required_games = recipe.window + 1
    reserve = required_games + spare_games

    def compute_next_state(patches: DataFrame) -> DataFrame:
        if not state.exists():
            return _rebuild(league, patches, reserve)
        prior_patches = patch_log.read(patches.schema)
        updated_state = materialize(
            _update_state(league, state.read(), prior_patches, patches, reserve)
        )
        buffered_count = coalesce(array_size("newest"), lit(0))
        if updated_state.filter(
            buffered_count < least("game_count", lit(required_games))
        ).isEmpty():
            return updated_state
        return _rebuild(
            league,
            materialize(combine_patches(prior_patches.unionByName(patches))),
            reserve,
        )

    # Write the patch log after the state, so a replayed batch still sees the old versions of its games.
    def process_batch(batch_df: DataFrame, label: str) -> None:
        patches = materialize(merge_updates_into_patches(batch_df))
        current_state = (
            state.read()
            if state.holds(label)
            else state.replace(compute_next_state(patches), label=label)
        )
        patch_log.append(patches, label=label)
        totals = current_state.groupBy("team").agg(*sum_columns(SCORING_SUMS))
        snapshot_table.publish(
            build_snapshot(_buffered_games(current_state), totals, recipe)
        )

    return start_foreach_batch(
        conform_to_schema(updates, "nfl_game_updates"),
        output_dir,
        SNAPSHOT_TABLE,
        process_batch,
        every,
    )


def _rebuild(league: FootballLeague, patches: DataFrame, reserve: int) -> DataFrame:
    team_games = _team_games(league, apply_patches(league.raw_games, patches))
    return _build_state(
        team_games.withColumn("game_count", lit(1)),
        latest(team_games, _STATE_SERIES, reserve),
        reserve,
    )


def _update_state(
    league: FootballLeague,
    state: DataFrame,
    prior_patches: DataFrame,
    patches: DataFrame,
    reserve: int,
) -> DataFrame:
    affected = AffectedGames(patches)
    games = materialize(affected.rows_of(league.raw_games))
    prior_patches = affected.rows_of(prior_patches)
    old_df = _team_games(league, merge_patches(games, combine_patches(prior_patches)))
    new_df = materialize(
        _team_games(
            league,
            merge_patches(games, combine_patches(prior_patches.unionByName(patches))),
        )
    )

    def to_deltas(team_games: DataFrame, sign: int) -> DataFrame:
        return team_games.select(
            *_KEYS,
            lit(sign).alias("game_count"),
            *[(sign * col(p)).alias(p) for p in POINTS]
        )

    totals = (
        state.drop("newest")
        .unionByName(to_deltas(old_df, -1))
        .unionByName(to_deltas(new_df, 1))
    )

    # A truncated buffer omits games before its oldest entry, so adding an older game could leave a gap.
    truncated = state.filter(array_size("newest") < col("game_count"))
    lower_bounds = truncated.select(*_KEYS, array_min("newest")["place"].alias("floor"))
    candidates = latest(new_df, _STATE_SERIES, reserve).join(
        lower_bounds, _KEYS, "left"
    )
    eligible_games = candidates.filter(
        isnull("floor") | (_place() >= col("floor"))
    ).drop("floor")
    return _build_state(
        totals,
        affected.other_rows_of(_buffered_games(state)).unionByName(eligible_games),
        reserve,
    )


def _team_games(league: FootballLeague, games: DataFrame) -> DataFrame:
    team_games = played_team_games(
        league.aliases.lenient(games.drop("last_update_id"), *TEAMS)
    )
    return team_games.withColumn("nulls", null_pattern(NULLABLE_COLUMNS))


def _build_state(totals: DataFrame, recent_games: DataFrame, reserve: int) -> DataFrame:
    """Sum ``totals`` per key and attach the latest games. ``recent_games`` has at most ``2 * reserve`` rows per key."""
    game = struct(_place().alias("place"), "game_id", *NULLABLE_COLUMNS, *POINTS)
    game_buffer = F.slice(sort_array(collect_list(game), asc=False), 1, reserve)
    group_totals = (
        totals.groupBy(_KEYS)
        .agg(*sum_columns(SCORING_SUMS))
        .filter(col("game_count") > 0)
    )
    return group_totals.join(
        recent_games.groupBy(_KEYS).agg(game_buffer.alias("newest")), _KEYS, "left"
    )


def _buffered_games(state: DataFrame) -> DataFrame:
    return state.select(*_KEYS, inline("newest")).drop("place")


def _place() -> Column:
    return sort_key(_STATE_SERIES.order)
