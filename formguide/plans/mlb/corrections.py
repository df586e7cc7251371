"""Merge scorer corrections into the batter lines."""

from pyspark.sql import DataFrame, SparkSession

from formguide.operators.changes import changed_features
from formguide.operators.joins import join_lookup
from formguide.operators.series import Series, latest
from formguide.plans.mlb.form import AWAY_FEATURES, HOME_FEATURES, snapshot
from formguide.plans.mlb.league import Baseball
from formguide.runtime import materialize, resolve_output_dir
from formguide.sources import SourceLike, StoredTable, open_source

MERGED_TABLE = "batter_stats"
WINNERS_TABLE = "winning_corrections"

_CORRECTION_SERIES = Series(("game_id", "player_id"), order=("correction_id",))


def winning(corrections: DataFrame) -> DataFrame:
    """Deduplicate corrections, keeping the highest id per game and player regardless of arrival order."""
    return latest(corrections, _CORRECTION_SERIES, 1)


def apply_corrections(lines: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Upsert corrections, replacing all lines for the same game and player.

    Uncorrected lines get a null ``correction_id``.
    """
    join_keys = _CORRECTION_SERIES.keys
    uncorrected = join_lookup(
        lines, latest_corrections.select(*join_keys), join_keys, "anti"
    ).select(lines.columns)
    return uncorrected.unionByName(latest_corrections, allowMissingColumns=True)


def batter_corrections_merge(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Apply ``batter_corrections`` to the source's lines and write the result to ``batter_stats``.

    Corrections previously merged into the same ``output_dir`` still apply, so batches can be replayed
    or arrive out of order. To refresh from the result, list ``output_dir`` first in the source.
    """
    tables = open_source(spark, source)
    resolved_dir = resolve_output_dir(spark, output_dir)
    latest_corrections = StoredTable(spark, resolved_dir, WINNERS_TABLE).fold(
        winning(tables.read("batter_corrections")), winning
    )
    return StoredTable(spark, resolved_dir, MERGED_TABLE).replace(
        apply_corrections(tables.read("batter_stats"), latest_corrections)
    )


def mlb_snapshot_changes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the published features that the pending corrections would add, remove or change."""
    before = Baseball(spark, source)
    latest_corrections = materialize(winning(before.source.read("batter_corrections")))
    corrected = apply_corrections(
        before.source.read("batter_stats"), latest_corrections
    )
    after = Baseball(spark, [{"batter_stats": corrected}, before.source])
    return changed_features(
        snapshot(before), snapshot(after), [*HOME_FEATURES, *AWAY_FEATURES]
    )
