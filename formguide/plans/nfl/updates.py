"""Merge late-arriving results, corrections, inserts and deletes into the football games table.

Updates are partial: each sets some fields of a game and leaves the others null. A game's updates are
aggregated into one patch that records which update set each field. Combining patches is idempotent
and order-independent, so a late or duplicate update cannot overwrite a newer one.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, when

from formguide.functions.times import parse_time, time_status
from formguide.operators.changes import changed_features
from formguide.operators.cleaning import require_readable_times
from formguide.operators.joins import broadcast_if_small, is_small
from formguide.operators.series import Series, latest
from formguide.plans.nfl.form import AWAY_FEATURES, HOME_FEATURES, snapshot
from formguide.plans.nfl.league import FootballLeague
from formguide.runtime import materialize, resolve_output_dir
from formguide.sources import SourceLike, StoredTable, open_source
from formguide.sources.schemas import SCORES, TEAMS

logger = logging.getLogger(__name__)

MERGED_TABLE = "nfl_games"
PATCH_TABLE = "nfl_game_patches"
DELETED_GAMES_TABLE = "withdrawn_nfl_games"
MALFORMED_TABLE = "malformed_nfl_updates"

FIELDS = ("commence_time", *TEAMS, *SCORES)


def parse_start_times(
    spark: SparkSession, source: SourceLike, strict: bool = False
) -> DataFrame:
    """Parse each update's start time to UTC, with a status of ``ok``, ``missing`` or ``malformed``.

    If ``strict`` is set, a malformed timestamp raises ``DataError`` instead.
    """
    updates = open_source(spark, source).read(
        "nfl_game_updates", "update_id", "commence_time"
    )
    if strict:
        require_readable_times(updates, "nfl_game_updates")
    raw_time = col("commence_time")
    return updates.distinct().select(
        "update_id",
        raw_time.alias("raw_time"),
        time_status(raw_time).alias("status"),
        parse_time(raw_time).alias("start_utc"),
    )


def merge_updates_into_patches(updates: DataFrame) -> DataFrame:
    """Aggregate raw ``updates`` into one patch per game. Malformed timestamps are treated as unset."""
    parsed = updates.withColumn("commence_time", parse_time(col("commence_time")))
    patches = parsed.select(
        "game_id",
        *FIELDS,
        *[
            when(col(field).isNotNull(), col("update_id")).alias(f"{field}_set_by")
            for field in FIELDS
        ],
        "is_deleted",
        col("update_id").alias("last_update_id"),
    )
    return combine_patches(patches)


def combine_patches(patches: DataFrame) -> DataFrame:
    """Return one patch per game, taking each field from the highest ``update_id`` that set it."""
    return patches.groupBy("game_id").agg(
        *[max_by(field, f"{field}_set_by").alias(field) for field in FIELDS],
        *[F.max(f"{field}_set_by").alias(f"{field}_set_by") for field in FIELDS],
        max_by("is_deleted", "last_update_id").alias("is_deleted"),
        F.max("last_update_id").alias("last_update_id"),
    )


def apply_patches(games: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the patched games with ``last_update_id``. ``patches`` should be stored or materialized.

    If the patched ids are small enough to broadcast, unpatched games pass through without a shuffle.
    """
    patched_ids = patches.select("game_id")
    if not is_small(patched_ids):
        return merge_patches(games, patches)
    unmatched, matched = (
        games.join(broadcast(patched_ids), "game_id", how) for how in ("anti", "semi")
    )
    return merge_patches(matched, patches).unionByName(
        unmatched, allowMissingColumns=True
    )


def merge_patches(games: DataFrame, patches: DataFrame) -> DataFrame:
    """Upsert ``patches`` into ``games`` and drop the games marked as deleted."""
    joined = games.alias("game").join(patches.alias("patch"), "game_id", "full")
    fields = [
        coalesce(f"patch.{field}", f"game.{field}").alias(field) for field in FIELDS
    ]
    return joined.filter(~col("is_deleted").eqNullSafe(True)).select(
        "game_id", *fields, "last_update_id"
    )


def nfl_games_upsert(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Apply ``nfl_game_updates`` to the source's games and store the result as ``nfl_games``.

    Updates previously merged into the same ``output_dir`` remain applied. Updates with a malformed
    timestamp are logged and written to ``malformed_nfl_updates``; their other fields still apply. The last
    row of a deleted game is archived in ``withdrawn_nfl_games``, so a later update restores the game with
    its values, even if the merged table itself has become the source.
    """
    league = FootballLeague(spark, source)
    resolved_dir = resolve_output_dir(spark, output_dir)
    updates = league.source.read("nfl_game_updates")

    malformed_updates = updates.filter(
        time_status(col("commence_time")) == "malformed"
    ).distinct()
    malformed_table = StoredTable(spark, resolved_dir, MALFORMED_TABLE)
    if count := malformed_table.replace(malformed_updates).count():
        logger.warning(
            "%d update(s) have a malformed time; they are listed in %s.",
            count,
            malformed_table.path,
        )

    patches = StoredTable(spark, resolved_dir, PATCH_TABLE).fold(
        merge_updates_into_patches(updates), combine_patches
    )
    games = _archive_and_restore_deleted_games(
        league.raw_games, patches, StoredTable(spark, resolved_dir, DELETED_GAMES_TABLE)
    )
    return StoredTable(spark, resolved_dir, MERGED_TABLE).replace(
        apply_patches(games, patches)
    )


def _archive_and_restore_deleted_games(
    games: DataFrame, patches: DataFrame, archive_table: StoredTable
) -> DataFrame:
    """Archive the games about to be deleted, and restore archived games that are missing from ``games``."""
    archived = archive_table.with_stored(games.limit(0))
    deleted_ids = (
        patches.filter("is_deleted").select("game_id").union(archived.select("game_id"))
    )
    source_rows = games.join(
        broadcast_if_small(deleted_ids), "game_id", "semi"
    ).withColumn("in_source", lit(True))
    combined = source_rows.unionByName(archived.withColumn("in_source", lit(False)))
    updated_archive = archive_table.replace(
        latest(combined, Series(("game_id",), order=("in_source",)), 1)
    )
    return games.unionByName(
        updated_archive.filter(~col("in_source")).drop("in_source")
    )


def nfl_snapshot_changes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the published features that the pending updates would add, remove or change."""
    before = FootballLeague(spark, source)
    patches = materialize(
        merge_updates_into_patches(before.source.read("nfl_game_updates"))
    )
    after = FootballLeague(
        spark, [{"nfl_games": apply_patches(before.raw_games, patches)}, before.source]
    )
    return changed_features(
        snapshot(before), snapshot(after), [*HOME_FEATURES, *AWAY_FEATURES]
    )
