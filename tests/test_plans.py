"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from formguide.plans.mlb import form as mlb_form
from formguide.plans.mlb.league import Baseball
from formguide.plans.mlb.players import mlb_pitcher_workload
from formguide.plans.nfl import form as nfl_form
from formguide.plans.nfl.league import FootballLeague
from formguide.plans.nfl.meetings import nfl_head_to_head_form
from formguide.plans.quality.spellings import suggest_team_aliases
from tests.support import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_baseball_snapshot_scans_each_table_once_with_column_pruning(
    spark, sample, plan_of
):
    scans = re.findall(
        r"/(\w+)\.parquet\].*ReadSchema: (.*)",
        plan_of(mlb_form.snapshot(Baseball(spark, sample))),
    )
    assert sorted(
        (table, re.findall(r"(\w+):", schema))
        for table, schema in scans
        if table != "mlb_aliases"
    ) == [
        (
            "batter_stats",
            ["game_id", "team", "hits", "home_runs", "walks", "strikeouts"],
        ),
        ("games", ["game_id", "commence_time", "home_team", "away_team"]),
        ("pitcher_stats", ["team", "earned_runs", "innings_pitched"]),
    ]


def test_football_snapshot_pushes_down_played_games_filter(spark, sample, plan_of):
    scans = re.findall(
        r"nfl_games\.parquet.*PushedFilters: (.*)",
        plan_of(nfl_form.snapshot(FootballLeague(spark, sample))),
    )
    assert scans and all(
        "IsNotNull(home_score), IsNotNull(away_score)" in filters for filters in scans
    )


@pytest.mark.parametrize(
    "form, league",
    [(mlb_form, Baseball), (nfl_form, FootballLeague)],
    ids=["mlb", "nfl"],
)
def test_snapshots_apply_window_group_limit_before_shuffle(
    spark, sample, plan_of, form, league
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(form.snapshot(league(spark, sample)))
    )


def test_split_window_reuses_shuffle_exchange(spark, sample, plan_of):
    history_df = mlb_form.mlb_form_history(spark, sample)
    history_df.collect()
    assert re.search(
        r"ReusedExchange .* hashpartitioning\(team#\d+, location#\d+, _stretch",
        plan_of(history_df),
    )


@pytest.mark.parametrize(
    "job",
    [
        mlb_pitcher_workload,
        nfl_head_to_head_form,
        nfl_form.nfl_custom_series_form,
        suggest_team_aliases,
    ],
)
def test_range_and_similarity_jobs_avoid_nested_loop_joins_and_python_udfs(
    spark, sample, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", plan_of(job(spark, sample))
    )


def test_short_head_to_head_series_avoid_rescans_and_window_splitting(
    spark, sample, plan_of
):
    plan = plan_of(nfl_head_to_head_form(spark, sample))
    assert not re.search("nfl_games|nfl_aliases|_stretch|Join", plan)
    assert plan.count(" Window ") == 2
