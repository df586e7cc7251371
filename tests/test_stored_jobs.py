"""Tests for jobs that persist tables between runs: idempotency, out-of-order batches, failures and restarts."""

import json
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from formguide.errors import DataError, SourceError
from formguide.plans.mlb import sql as mlb_sql
from formguide.plans.mlb.corrections import batter_corrections_merge
from formguide.plans.mlb.form import mlb_features
from formguide.plans.mlb.incremental import apply_load
from formguide.plans.mlb.rescheduling import apply_schedule_load
from formguide.plans.nfl import sql as nfl_sql
from formguide.plans.nfl.form import nfl_features, nfl_upcoming_matchups
from formguide.plans.nfl.updates import (
    nfl_games_upsert,
    nfl_snapshot_changes,
    parse_start_times,
)
from formguide.plans.quality.validation import validate_sources
from formguide.plans.refresh import RefreshError, refresh
from formguide.sources import StoredTable, open_source
from formguide.sources.schemas import COLUMNS
from tests.messy_league import MLB_ALIASES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_before_writing,
    make_df,
    rows_of,
    session_settings,
    tables,
)


@pytest.fixture
def whole(spark, messy):
    source = open_source(spark, messy)
    return {name: source.read(name) for name in COLUMNS}


def filter_tables(source, condition, *table_names):
    return source | {name: source[name].where(condition) for name in table_names}


def test_refresh_without_source_writes_nothing(spark, folder):
    with pytest.raises(SourceError, match="nothing was read or written"):
        refresh(spark, None, folder)
    assert not Path(folder).exists()


def test_failed_league_keeps_previous_snapshot_and_recovers_on_rerun(
    spark, messy, whole, folder
):
    mlb_table, nfl_table = (
        StoredTable(spark, folder, name)
        for name in ("latest_features", "latest_nfl_features")
    )
    refresh(spark, filter_tables(whole, "game_id < 100", "games", "nfl_games"), folder)
    previous_rows = rows_of(mlb_table.read())

    with pytest.raises(
        RefreshError, match="mlb failed: Table pitcher_stats is missing"
    ) as exc_info:
        refresh(
            spark,
            {name: df for name, df in whole.items() if name != "pitcher_stats"},
            folder,
        )
    assert {outcome.league: outcome.status for outcome in exc_info.value.outcomes} == {
        "mlb": "failed",
        "nfl": "ok",
    }
    assert_same_rows(mlb_table.read(), previous_rows)
    assert_matches_sql(nfl_table.read(), nfl_sql.SNAPSHOT_SQL, messy)

    outcomes = refresh(spark, whole, folder)
    assert_matches_sql(mlb_table.read(), mlb_sql.SNAPSHOT_SQL, messy)
    self_games = (
        validate_sources(spark, whole)
        .where("problem = 'self_game'")
        .orderBy("table_name")
        .collect()
    )
    assert [outcome.self_games for outcome in outcomes] == [
        row.row_count for row in self_games
    ]


@pytest.mark.parametrize("game_id", [None, 2])
def test_null_or_duplicate_game_id_fails_only_affected_league(
    spark, whole, folder, game_id
):
    source = whole | {
        "nfl_games": whole["nfl_games"].union(make_df(spark, [(game_id,)], "nfl_games"))
    }
    with pytest.raises(RefreshError, match="nfl failed.*null or repeated game_id"):
        refresh(spark, source, folder)
    assert [path.name for path in Path(folder).iterdir()] == ["latest_features"]
    with pytest.raises(DataError, match="nfl_games"):
        validate_sources(spark, source)


def test_duplicate_rows_are_quarantined_with_raw_values(spark, whole, folder):
    batter_df = make_df(
        spark, [(1, " ASH", 5, 4, 1, 0, 0, 0, "2024-01-01")], "batter_stats"
    )
    duplicated_df = batter_df.withColumn(
        "copy", explode(sequence(lit(1), lit(20_002)))
    ).drop("copy")
    validate_sources(spark, whole | {"batter_stats": duplicated_df}, folder)
    quarantine_df = (
        StoredTable(spark, folder, "quarantine")
        .read()
        .where("table_name = 'batter_stats'")
    )
    [(problem, raw_row, count)] = (
        quarantine_df.groupBy("problem", "raw_row").count().collect()
    )
    assert (problem, json.loads(raw_row)["team"], count) == (
        "repeated_row",
        " ASH",
        20_001,
    )


def test_matchups_use_stored_snapshot(spark, whole, folder):
    sentinel_snapshot = nfl_features(spark, whole, folder).withColumn(
        "rolling_avg_adj_pts_scored_home", lit(99.0)
    )
    StoredTable(spark, folder, "latest_nfl_features").replace(sentinel_snapshot)
    matchups = nfl_upcoming_matchups(spark, whole, folder).where(
        "home_team IS NOT NULL"
    )
    assert_same_rows(
        matchups.select("rolling_avg_adj_pts_scored_home").distinct(), [(99.0,)]
    )


@pytest.mark.parametrize(
    "merge, changes, number, target, sql",
    [
        (
            nfl_games_upsert,
            "nfl_game_updates",
            "update_id",
            "nfl_games",
            nfl_sql.MERGED_GAMES_SQL,
        ),
        (
            batter_corrections_merge,
            "batter_corrections",
            "correction_id",
            "batter_stats",
            mlb_sql.CORRECTED_BATTER_LINES_SQL,
        ),
    ],
    ids=["football_updates", "batter_corrections"],
)
def test_merge_handles_out_of_order_batches_crashes_and_replays(
    spark, messy, whole, folder, merge, changes, number, target, sql
):
    batches = [
        filter_tables(whole, col(number) % 3 == remainder, changes)
        for remainder in (2, 0, 1)
    ]
    initial_rows = rows_of(merge(spark, batches[0], folder))
    with crash_before_writing(target):
        merge(spark, batches[1], folder)
    assert_same_rows(StoredTable(spark, folder, target).read(), initial_rows)
    for batch in (batches[1], batches[2], batches[0]):
        merged = merge(spark, batch, folder)
    assert_matches_sql(merged, sql, messy)


def test_subsequent_merge_includes_new_source_rows(spark, messy, whole, folder):
    batter_corrections_merge(
        spark, filter_tables(whole, "year(loaded_at) = 2022", "batter_stats"), folder
    )
    merged = batter_corrections_merge(
        spark, filter_tables(whole, "false", "batter_corrections"), folder
    )
    assert_matches_sql(merged, mlb_sql.CORRECTED_BATTER_LINES_SQL, messy)


def test_upsert_output_is_readable_as_source_and_malformed_updates_are_reported(
    spark, messy, folder, caplog
):
    nfl_games_upsert(spark, messy, folder)
    assert_matches_sql(
        nfl_features(spark, [folder, messy]), nfl_sql.MERGED_SNAPSHOT_SQL, messy
    )
    malformed = parse_start_times(spark, messy).where("status = 'malformed'")
    reported = StoredTable(spark, folder, "malformed_nfl_updates").read()
    assert_same_rows(reported.select("update_id"), malformed.select("update_id"))
    assert f"{malformed.count()} update(s) have a malformed time" in caplog.text


def test_strict_parsing_fails_only_on_malformed_timestamps(spark, whole):
    with pytest.raises(DataError, match="malformed"):
        parse_start_times(spark, whole, strict=True)
    valid_source = filter_tables(
        whole, "commence_time IN ('', '2024-01-07')", "nfl_game_updates"
    )
    assert parse_start_times(spark, valid_source, strict=True).count()


def test_snapshot_changes_are_empty_without_updates(spark, whole):
    assert nfl_snapshot_changes(
        spark, filter_tables(whole, "false", "nfl_game_updates")
    ).isEmpty()


def test_incremental_loads_match_full_rebuild(spark, whole, folder):
    stat_tables = ("batter_stats", "pitcher_stats")
    load_year = F.year("loaded_at")
    loads = {
        year: filter_tables(whole, load_year == year, *stat_tables)
        for year in (2022, 2023, 2024)
    }
    apply_load(spark, loads[2024], folder, "2024")
    with crash_before_writing("pitching_totals"):
        apply_load(spark, loads[2022], folder, "2022")
    resumed_snapshot = apply_load(spark, loads[2022], folder, "2022")
    assert_same_rows(
        resumed_snapshot,
        mlb_features(spark, filter_tables(whole, load_year != 2023, *stat_tables)),
    )
    apply_load(spark, loads[2023], folder, "2023")
    assert_same_rows(
        apply_load(spark, loads[2024], folder, "2024"), mlb_features(spark, whole)
    )


def test_plain_parquet_readers_see_only_latest_snapshot(spark, messy, whole, folder):
    refresh(spark, filter_tables(whole, "game_id < 100", "games"), folder)
    refresh(spark, whole, folder)
    published = spark.read.parquet(f"{folder}/latest_features")
    assert_matches_sql(published, mlb_sql.SNAPSHOT_SQL, messy)
    assert pd.read_parquet(f"{folder}/latest_features").shape == (published.count(), 27)
    assert [path.name for path in Path(folder, "latest_features").rglob("*")] == [
        "rows.parquet"
    ]


def test_undeleted_game_retains_values_when_merged_table_is_source(spark, folder):
    raw_source = tables(spark, nfl_games=[(1, "2024-01-01", "A", "B", 10, 7)])
    for update_id, score, is_deleted in [
        (1, None, True),
        (2, None, True),
        (3, 21, False),
    ]:
        updates = tables(
            spark,
            nfl_game_updates=[
                (update_id, 1, None, None, None, score, None, is_deleted)
            ],
        )
        merged = nfl_games_upsert(spark, [updates, folder, raw_source], folder)
        assert_same_rows(
            merged,
            [] if is_deleted else [(1, datetime(2024, 1, 1), "A", "B", 21, 7, 3)],
        )


@pytest.mark.parametrize("order", [(2, 0, 1), (1, 2, 0)])
def test_upsert_into_previous_output_is_order_independent(
    spark, messy, whole, folder, order
):
    for remainder in order:
        batch = filter_tables(
            whole, col("update_id") % 3 == remainder, "nfl_game_updates"
        )
        merged = nfl_games_upsert(spark, [folder, batch], folder)
    assert_matches_sql(merged, nfl_sql.MERGED_GAMES_SQL, messy)


def test_unmatched_stats_are_included_once_game_arrives(spark, whole, folder):
    apply_load(
        spark,
        filter_tables(whole, "year(commence_time) < 2023", "games"),
        folder,
        "early",
    )
    for load_id in ("late", "later"):
        snapshot = apply_load(
            spark,
            filter_tables(whole, "false", "batter_stats", "pitcher_stats"),
            folder,
            load_id,
        )
    assert_same_rows(snapshot, mlb_features(spark, whole))


def test_schedule_loads_match_full_rebuild_with_rescheduled_and_late_arriving_games(
    spark, folder
):
    games = {day: (day, f"2024-05-{day:02d}", "ASH", "BAY") for day in range(1, 15)}
    batters = [
        (day, team, 1, 4, day, 0, 0, 0)
        for day in range(1, 16)
        for team in ("ASH", "BAY")
    ]
    stat_tables = tables(
        spark,
        batter_stats=batters,
        pitcher_stats=[(1, "ASH", 1, 1, 9.0), (1, "BAY", 2, 5, 9.0)],
    )
    base_tables = tables(
        spark, mlb_aliases=MLB_ALIASES, batter_stats=[], pitcher_stats=[]
    )
    first_load = base_tables | stat_tables | tables(spark, games=games.values())
    apply_schedule_load(spark, first_load, folder, 1)
    assert_same_rows(
        StoredTable(spark, folder, "waiting_lines").read(),
        [(15, "ASH", 1), (15, "BAY", 1)],
    )

    changes = [
        (15, "2024-05-15", "ASH", "BAY"),
        (14, "2024-04-01", "ASH", "BAY"),
        (13, "2024-05-13", "BAY", "ASH"),
    ]
    changes += [(12, "2024-05-12", "ASH", None)]
    second_load = base_tables | tables(spark, games=changes)
    with crash_before_writing("recent_batting"):
        apply_schedule_load(spark, second_load, folder, 2)
    expected = mlb_features(
        spark,
        first_load
        | tables(spark, games=(games | {game[0]: game for game in changes}).values()),
    )
    assert_same_rows(apply_schedule_load(spark, second_load, folder, 2), expected)
    assert_same_rows(apply_schedule_load(spark, first_load, folder, 1), expected)
    assert StoredTable(spark, folder, "waiting_lines").read().isEmpty()


@pytest.mark.parametrize("job", [mlb_features, nfl_features])
def test_string_timestamps_parse_without_codegen_fallback(spark, whole, tmp_path, job):
    for name in ("games", "nfl_games"):
        string_time_df = whole[name].withColumn(
            "commence_time", col("commence_time").cast("string")
        )
        string_time_df.write.parquet(f"{tmp_path}/{name}.parquet")
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        actual = rows_of(job(spark, [tmp_path, whole]))
    assert_same_rows(actual, job(spark, whole))
