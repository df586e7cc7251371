"""Test streaming jobs with out-of-order input, mid-batch failures and restarts."""

from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, input_file_name, udf

from formguide.operators.series import latest
from formguide.plans.mlb import sql as mlb_sql
from formguide.plans.mlb.form import mlb_form_history
from formguide.plans.mlb.league import TEAM_VENUE_SERIES
from formguide.plans.nfl import sql as nfl_sql
from formguide.settings import SHUFFLE_ROWS
from formguide.sources import StoredTable, open_source
from formguide.sources.stored import GameLog
from formguide.streaming import baseball, feed, football
from formguide.streaming.runner import read_file_stream
from tests.messy_league import MLB_ALIASES, NFL_ALIASES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_before_writing,
    make_df,
    session_settings,
    tables,
)


class Feed:
    """Test harness for a streaming job and its landing directory."""

    def __init__(self, spark, tmp_path, start, source, *stream_tables, **options):
        self.spark = spark
        self.landing = tmp_path / "landing"
        self.output = str(tmp_path / "output")
        self.start = start
        self.source = source
        self.streamed = stream_tables
        self.options = options
        for table in stream_tables:
            (self.landing / table).mkdir(parents=True)

    def deliver(self, rows, table=None):
        table = table or self.streamed[0]
        rows = make_df(self.spark, rows, table) if isinstance(rows, list) else rows
        rows.coalesce(1).write.mode("append").parquet(str(self.landing / table))

    def query(self, **options):
        streams = [
            read_file_stream(self.spark, table, str(self.landing / table), 1)
            for table in self.streamed
        ]
        return self.start(*streams, self.source, self.output, **self.options, **options)

    def run(self, stop_at=None):
        if stop_at:
            with crash_before_writing(stop_at):
                self.run()
        self.query().awaitTermination()

    def replay(self, stop_at):
        source_df = open_source(self.spark, self.source).read(self.streamed[0])
        self.deliver(source_df.filter(F.year("loaded_at") == 2024))
        self.run()
        for year in (2022, 1999, 2023):
            self.deliver(source_df.filter(F.year("loaded_at") == year))
        self.run(stop_at)

    def stored(self, table):
        return StoredTable(self.spark, self.output, table).read()


def make_batter_line(game_id, team, load_day, player=1, hits=1):
    return game_id, team, player, 4, hits, 0, 0, 0, f"2024-05-{load_day}"


def make_pitcher_line(game_id, team, load_day):
    return game_id, team, 1, 0, 9.0, f"2024-05-{load_day}"


@pytest.fixture
def two_games(spark):
    games = [
        (1, "2024-05-01", "ASH", "BAY"),
        (2, None, "Ashes", "COB"),
        (3, "2024-05-01", "ASH", "Ashes"),
    ]
    return tables(spark, games=games, mlb_aliases=MLB_ALIASES)


def test_pitching_ranks(spark, tmp_path, messy):
    job = Feed(spark, tmp_path, baseball.start_pitching_ranks, messy, "pitcher_stats")
    job.replay(stop_at="pitching_ranks")
    assert_matches_sql(job.stored("pitching_ranks"), mlb_sql.PITCHING_RANKS_SQL, messy)


def test_team_form(spark, tmp_path, messy):
    job = Feed(spark, tmp_path, baseball.start_team_form, messy, "batter_stats")
    job.replay(stop_at="team_form")
    form_df = job.stored("team_form")
    assert_same_rows(
        form_df,
        latest(mlb_form_history(spark, messy), TEAM_VENUE_SERIES, 1).select(
            form_df.columns
        ),
    )


@pytest.mark.parametrize(
    "spare_games, stop_at", [(0, "nfl_patch_log"), (4, "latest_nfl_features")]
)
def test_football_snapshot(spark, tmp_path, messy, spare_games, stop_at):
    job = Feed(
        spark,
        tmp_path,
        football.start_nfl_features,
        messy,
        "nfl_game_updates",
        spare_games=spare_games,
    )
    job.replay(stop_at)
    assert_matches_sql(
        job.stored("latest_nfl_features"), nfl_sql.MERGED_SNAPSHOT_SQL, messy
    )


def test_football_state_is_rebuilt_only_when_spare_games_are_exhausted(
    spark, tmp_path, monkeypatch
):
    games = [(day, f"2024-09-{day:02d}", "ASH", "BAY", day, 3) for day in range(1, 21)]
    source = tables(spark, nfl_games=games, nfl_aliases=NFL_ALIASES)
    rebuild_calls = []
    original_rebuild = football._rebuild
    monkeypatch.setattr(
        football,
        "_rebuild",
        lambda *args: rebuild_calls.append(1) or original_rebuild(*args),
    )
    job = Feed(
        spark,
        tmp_path,
        football.start_nfl_features,
        source,
        "nfl_game_updates",
        spare_games=2,
    )

    def make_update(update_id, game_id, score=None, is_deleted=False):
        return (
            update_id,
            game_id,
            None,
            None,
            None,
            score,
            None,
            is_deleted,
            "2024-10-01",
        )

    batches = [
        ([make_update(1, 20, score=30)], 1),
        (
            [
                make_update(2, 19, is_deleted=True),
                make_update(3, 18, is_deleted=True),
                make_update(4, 2, score=50),
            ],
            1,
        ),
        ([make_update(5, 17, is_deleted=True), make_update(6, 3, score=60)], 2),
    ]
    applied_updates = []
    for batch, expected_rebuilds in batches:
        job.deliver(batch)
        job.run()
        applied_updates += batch
        merged_source = source | tables(spark, nfl_game_updates=applied_updates)
        assert_matches_sql(
            job.stored("latest_nfl_features"),
            nfl_sql.MERGED_SNAPSHOT_SQL,
            merged_source,
        )
        assert len(rebuild_calls) == expected_rebuilds


def test_ingest_deduplicates_lines_and_rejects_missing_ids(spark, tmp_path, two_games):
    job = Feed(spark, tmp_path, feed.start_batter_ingest, two_games, "batter_stats")
    job.deliver(
        [
            make_batter_line(1, "ASH", "01", hits=None),
            make_batter_line(1, "ASH", "01", hits=None),
            make_batter_line(None, "ASH", "01"),
        ]
    )
    job.run()
    job.deliver(
        [
            make_batter_line(1, " Ashes", "30", hits=0),
            make_batter_line(1, "ASH", "30", hits=9),
            make_batter_line(8, "ash", "02"),
        ]
    )
    job.deliver([make_batter_line(1, "BAY", "03", player=None)])
    job.run(stop_at="clean_batter_lines")
    clean_df = job.stored("clean_batter_lines").select("game_id", "team", "hits")
    assert_same_rows(clean_df, [(1, "ASH", 0), (1, "ASH", 9), (8, "0", 1)])
    assert_same_rows(
        job.stored("rejected_batter_lines")[["reason"]],
        [("missing_game_id",), ("missing_player_id",)],
    )


def test_game_completes_on_fourth_section_and_updates_on_late_data(
    spark, tmp_path, two_games
):
    job = Feed(
        spark,
        tmp_path,
        feed.start_completed_games,
        two_games,
        "batter_stats",
        "pitcher_stats",
    )
    job.deliver(
        [
            make_batter_line(game_id, team, "03")
            for game_id in (1, 2, 3)
            for team in ("ASH", "BAY")
        ]
    )
    job.deliver(
        [
            make_pitcher_line(game_id, team, "04")
            for game_id in (1, 2, 3)
            for team in ("ASH", "COB")
        ],
        "pitcher_stats",
    )
    job.run()
    assert feed.read_completed_games(spark, job.output).isEmpty()

    job.deliver([make_pitcher_line(1, "BAY", "09")], "pitcher_stats")
    job.run(stop_at="completed_games")
    may_9 = datetime(2024, 5, 9)
    assert_same_rows(
        feed.read_completed_games(spark, job.output), [(1, may_9, may_9, 2, 2)]
    )

    job.deliver([make_pitcher_line(1, "BAY", "02")], "pitcher_stats")
    job.run()
    assert_same_rows(
        feed.read_completed_games(spark, job.output),
        [(1, datetime(2024, 5, 4), may_9, 2, 3)],
    )


def test_load_monitor_counts_lines_in_all_overlapping_windows(
    spark, tmp_path, two_games
):
    job = Feed(
        spark,
        tmp_path,
        feed.start_load_monitor,
        two_games,
        "batter_stats",
        window_days=2,
    )
    job.deliver(
        [
            make_batter_line(2, None, "03"),
            make_batter_line(None, "ASH", "03"),
            make_batter_line(9, "ASH", "03"),
        ]
    )
    job.run()
    job.deliver(
        [
            make_batter_line(1, "ASH", "02"),
            make_batter_line(1, "ASH", "02 00:00:00.000001"),
        ]
    )
    job.run(stop_at="load_monitor")
    assert_same_rows(
        job.stored("load_monitor"),
        [
            (datetime(2024, 5, 1), 2, 0, 0, 1),
            (datetime(2024, 5, 2), 5, 1, 2, 1),
            (datetime(2024, 5, 3), 3, 1, 2, 0),
        ],
    )


def test_running_query_reads_games_added_after_start(spark, tmp_path, two_games):
    games_table = StoredTable(spark, str(tmp_path / "static"), "games")
    games_table.replace(two_games["games"])
    source = [tmp_path / "static", two_games]
    job = Feed(
        spark, tmp_path, feed.start_load_monitor, source, "batter_stats", window_days=1
    )
    job.deliver([make_batter_line(9, "ASH", "01")])
    query = job.query(every="100 milliseconds")
    try:
        query.processAllAvailable()
        games_table.append(make_df(spark, [(9, "2024-05-02", "ASH", "BAY")], "games"))
        job.deliver([make_batter_line(9, "ASH", "02")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        row.no_game_lines
        for row in job.stored("load_monitor").orderBy("window_start").collect()
    ] == [1, 0]


def test_game_completes_when_game_record_arrives_late(spark, tmp_path, two_games):
    job = Feed(
        spark,
        tmp_path,
        feed.start_completed_games,
        two_games,
        "batter_stats",
        "pitcher_stats",
    )
    job.deliver([make_batter_line(9, team, "03") for team in ("ASH", "BAY")])
    job.deliver(
        [make_pitcher_line(9, team, "04") for team in ("ASH", "BAY")], "pitcher_stats"
    )
    job.run()
    assert_same_rows(job.stored("unlisted_games"), [(9,)])

    job.source = two_games | tables(spark, games=[(9, "2024-05-02", "ASH", "BAY")])
    job.deliver([make_batter_line(None, "ASH", "05")])
    job.run(stop_at="unlisted_games")
    may_4 = datetime(2024, 5, 4)
    assert_same_rows(
        feed.read_completed_games(spark, job.output), [(9, may_4, may_4, 2, 2)]
    )
    assert job.stored("unlisted_games").isEmpty()


def test_new_batches_are_not_skipped_after_checkpoint_loss(spark, tmp_path, two_games):
    job = Feed(spark, tmp_path, feed.start_batter_ingest, two_games, "batter_stats")
    job.deliver([make_batter_line(1, "ASH", "01")])
    job.run()
    (tmp_path / "output" / "_progress").rename(tmp_path / "lost")
    job.deliver([make_batter_line(2, "ASH", "02")])
    stream = read_file_stream(spark, "batter_stats", str(job.landing / "batter_stats"))
    feed.start_batter_ingest(stream, two_games, job.output).awaitTermination()
    assert_same_rows(job.stored("clean_batter_lines").select("game_id"), [(1,), (2,)])


@pytest.mark.usefixtures("as_if_large")
def test_ingest_bounds_partition_size_for_large_batches(spark, tmp_path):
    lines = [(i // 5, "ASH", i, 4, 1, 0, 0, 2) for i in range(1_500)]
    job = Feed(
        spark,
        tmp_path,
        feed.start_batter_ingest,
        tables(spark, mlb_aliases=MLB_ALIASES),
        "batter_stats",
    )
    job.deliver(lines[:1_000] + lines[:1] * 300)
    job.deliver(lines[500:])
    with session_settings(spark, {SHUFFLE_ROWS.key: "100"}):
        job.run()
    clean_df = StoredTable(spark, job.output, feed.CLEAN_LINES_TABLE).read()
    assert_same_rows(
        clean_df.drop("team"), [(game_id, *rest) for game_id, _, *rest in lines]
    )
    assert (
        clean_df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_ingest_scans_each_batch_four_times_and_shuffles_once(
    spark, tmp_path, two_games, monkeypatch, capsys
):
    original_write = StoredTable._write

    def explain_and_write(table, df, *args):
        if table.path.endswith(feed.CLEAN_LINES_TABLE):
            df.explain()
        original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", explain_and_write)
    job = Feed(spark, tmp_path, feed.start_batter_ingest, two_games, "batter_stats")
    for start_id in (0, 50):
        job.deliver(
            [
                make_batter_line(None, "ASH", "01"),
                *[
                    make_batter_line(game_id, "ASH", "01")
                    for game_id in range(start_id, start_id + 99)
                ],
            ]
        )
    query = job.query()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [400, 400]
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert [(plan.count(" Exchange "), plan.count(" Sort ")) for plan in plans] == [
        (1, 1),
        (1, 1),
    ]
    assert_same_rows(
        job.stored("clean_batter_lines").select("game_id"),
        [(game_id,) for game_id in range(149)],
    )


def test_ingest_handles_edge_case_batches_and_writes_range_partitioned_files(
    spark, tmp_path, two_games, monkeypatch
):
    monkeypatch.setattr(GameLog, "FAN_IN", 3)
    job = Feed(spark, tmp_path, feed.start_batter_ingest, two_games, "batter_stats")
    invalid_lines = [make_batter_line(None, " Ashes", "01", player=None)] * 2 + [
        make_batter_line(3, None, "01", player=None)
    ]
    job.deliver(
        [make_batter_line(game_id, None, "01", hits=None) for game_id in range(-5, 20)]
    )
    job.deliver(invalid_lines)
    job.deliver(
        [
            make_batter_line(game_id, "unknown", "02", hits=0)
            for game_id in range(10, 30)
        ]
        * 2
    )
    job.deliver([])
    job.deliver(
        [make_batter_line(game_id, "", "03", hits=0) for game_id in range(59, -6, -1)]
    )
    with session_settings(spark, {SHUFFLE_ROWS.key: "10"}):
        job.run()
    clean_table = StoredTable(spark, job.output, feed.CLEAN_LINES_TABLE)
    assert_same_rows(
        clean_table.read(),
        [(game_id, 1, "0", 4, 0, 0, 0, 0) for game_id in range(-5, 60)],
    )
    assert_same_rows(
        job.stored("rejected_batter_lines").select("game_id", "team", "reason"),
        [(None, " Ashes", "missing_game_id")] * 2 + [(3, None, "missing_player_id")],
    )
    for data_dir in clean_table.current():
        ids_by_file_df = (
            spark.read.parquet(data_dir)
            .groupBy(input_file_name())
            .agg(collect_list("game_id").alias("ids"))
        )
        game_ids = [
            game_id
            for file_game_ids in sorted(row.ids for row in ids_by_file_df.collect())
            for game_id in file_game_ids
        ]
        assert all(prev_id < next_id for prev_id, next_id in pairwise(game_ids))


def test_section_lookup_scans_only_prior_batches_once(
    spark, tmp_path, two_games, monkeypatch
):
    original_read, scan_counters = GameLog.read, []

    def read_with_counter(game_log, *args):
        rows_scanned = spark.sparkContext.accumulator(0)
        scan_counters.append(rows_scanned)
        return original_read(game_log, *args).filter(
            udf(lambda: rows_scanned.add(1) or True, "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(GameLog, "read", read_with_counter)
    job = Feed(
        spark,
        tmp_path,
        feed.start_completed_games,
        two_games,
        "batter_stats",
        "pitcher_stats",
    )
    job.deliver([make_batter_line(1, team, "03") for team in ("ASH", "BAY")])
    job.run()
    job.deliver(
        [make_pitcher_line(1, team, "04") for team in ("ASH", "BAY")], "pitcher_stats"
    )
    job.run()
    assert [counter.value for counter in scan_counters] == [2]
    may_4 = datetime(2024, 5, 4)
    assert_same_rows(
        feed.read_completed_games(spark, job.output), [(1, may_4, may_4, 2, 2)]
    )


def test_game_completion_counts_only_home_and_away_team_lines(spark, tmp_path):
    games = [(1, None, "ASH", "BAY")] * 2 + [
        (2, None, "ASH", "ASH"),
        (3, None, "ASH", None),
        (4, None, None, None),
    ]
    source = tables(spark, games=games, mlb_aliases=MLB_ALIASES)
    job = Feed(
        spark,
        tmp_path,
        feed.start_completed_games,
        source,
        "batter_stats",
        "pitcher_stats",
    )
    game_team_keys = [
        (game_id, team) for game_id in (1, 2, 3, 4, 5, None) for team in ("ASH", "BAY")
    ]
    job.deliver(
        [make_batter_line(*key, "03") for key in game_team_keys] * 2
        + [make_batter_line(1, "COB", "20"), make_batter_line(6, None, "20")]
    )
    job.deliver(
        [make_pitcher_line(*key, "02")[:-1] for key in game_team_keys], "pitcher_stats"
    )
    job.deliver([], "pitcher_stats")
    job.run(stop_at="completed_games")
    may_3 = datetime(2024, 5, 3)
    assert_same_rows(job.stored("completed_games"), [(1, may_3, may_3, 4, 2)])
    assert_same_rows(job.stored("unlisted_games"), [(5,)])
