from datetime import datetime
from pathlib import Path

import pytest

from formguide.cli import main
from formguide.plans.mlb import sql as mlb_sql
from formguide.sources import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_writes_both_snapshots(messy, folder):
    assert main(["refresh_features", "--source", messy, "--output", folder]) == 0
    assert {path.name for path in Path(folder).iterdir()} == {
        "latest_features",
        "latest_nfl_features",
    }


def test_report_applies_options_and_writes_table_named_after_job(spark, messy, folder):
    assert (
        main(
            [
                "mlb_adjusted_leaders",
                "--source",
                messy,
                "--output",
                folder,
                "--places",
                "2",
            ]
        )
        == 0
    )
    assert (
        StoredTable(spark, folder, "mlb_adjusted_leaders")
        .read()
        .groupBy()
        .max("leader_rank")
        .first()[0]
        == 2
    )


def test_stream_processes_available_data_and_stops(spark, messy, folder, tmp_path):
    spark.read.parquet(f"{messy}/pitcher_stats.parquet").write.parquet(
        f"{tmp_path}/pitcher_stats"
    )
    assert (
        main(
            [
                "start_pitching_ranks",
                "--source",
                messy,
                "--arrivals",
                str(tmp_path),
                "--output",
                folder,
            ]
        )
        == 0
    )
    assert_matches_sql(
        StoredTable(spark, folder, "pitching_ranks").read(),
        mlb_sql.PITCHING_RANKS_SQL,
        messy,
    )


def test_time_format_option_parses_custom_start_times(
    spark, messy, folder, tmp_path, caplog
):
    # 02:30 falls in New York's DST gap on that date. The unplayed game's timestamp never needs to be parsed.
    games = [
        (1, "\xa010 Mar 2024 2:30 AM", "ASH", "BAY", 1, 0),
        (2, "soon", "ASH", "BAY"),
        (3, "", "COB", "BAY", 1, 0),
    ]
    schema = "game_id long, commence_time string, home_team string, away_team string, home_score long, away_score long"
    make_df(spark, games, schema).write.parquet(f"{tmp_path}/nfl_games.parquet")
    command = [
        "nfl_features",
        "--source",
        str(tmp_path),
        "--source",
        messy,
        "--output",
        folder,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert main([*command, "--time-format", "nfl_games", "d MMM yyyy h:mm a"]) == 0
    stored_df = (
        StoredTable(spark, folder, "latest_nfl_features")
        .read()
        .select("game_id_x", "commence_time_x")
    )
    assert_same_rows(
        stored_df, [(1, datetime(2024, 3, 10, 2, 30)), (3, None), (None, None)]
    )
    assert (
        main(command)
        == main([*command, "--time-format", "nfl_games", "MM/dd/yyyy HH:mm"])
        == 1
    )
    assert caplog.text.count("such as '\xa010 Mar 2024 2:30 AM'") == 2


def test_missing_source_logs_error_and_fails(folder, caplog):
    assert main(["refresh_features", "--output", folder, "--builtin-aliases"]) == 1
    assert "No source was given" in caplog.text and not Path(folder).exists()
