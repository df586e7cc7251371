"""Compare approximate and sampled results with exact results."""

import pytest
from pyspark.sql.functions import desc

from formguide.plans.mlb.ranks import mlb_hitting_ranks, sampled_hitting_ranks
from formguide.plans.mlb.reports import (
    approx_adjusted_hit_quantiles,
    approx_distinct_batters,
    merge_batter_sketches,
)
from formguide.plans.mlb.sql import BASEBALL_CTES
from formguide.sources import StoredTable
from tests.messy_league import MLB_ALIASES, write_tables
from tests.support import (
    assert_same_rows,
    data_folder,
    rows_of,
    run_sql,
    session_settings,
    tables,
)


@pytest.fixture(params=["messy", "sf0.1"])
def source(request, messy):
    return messy if request.param == "messy" else data_folder(request.param)


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, source):
    sql = f"{BASEBALL_CTES} SELECT team, location, list(total_adj_hits) FROM totals GROUP BY ALL"
    exact_totals = {
        (team, location): totals
        for team, location, totals in rows_of(run_sql(sql, source))
    }
    result = approx_adjusted_hit_quantiles(spark, source).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(totals)) for key, totals in exact_totals.items()],
    )
    for row in result:
        totals, rank_tolerance = (
            exact_totals[row.team, row.location],
            0.01 * row.game_count + 1,
        )
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = sum(total < value - 1e-9 for total in totals) + 1
            max_rank = sum(total < value + 1e-9 for total in totals)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * row.game_count
                <= max_rank + rank_tolerance
            )


def test_approx_distinct_batters_is_within_tolerance_and_matches_stored_sketches(
    spark, source, folder
):
    sql = f"""{BASEBALL_CTES}
        SELECT coalesce(season, 'all'), coalesce(team, 'all'), count(*), count(DISTINCT player_id)
        FROM batters JOIN (SELECT game_id, year(commence_time)::VARCHAR AS season FROM schedule) g USING (game_id)
        WHERE player_id IS NOT NULL AND season IS NOT NULL GROUP BY CUBE (season, team)"""
    exact_counts = {row[:3]: row[3] for row in rows_of(run_sql(sql, source))}
    result = rows_of(approx_distinct_batters(spark, source, folder))
    assert {row[:3]: row[3] for row in result} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )
    assert_same_rows(
        merge_batter_sketches(StoredTable(spark, folder, "batter_sketches").read()),
        result,
    )


def test_sampled_scores_are_within_tolerance_and_independent_of_partitioning(
    spark, source
):
    exact_scores = {
        row.team: row.production_score
        for row in mlb_hitting_ranks(spark, source).collect()
    }
    result = (
        sampled_hitting_ranks(spark, source)
        .orderBy(desc("production_score"), "team")
        .collect()
    )
    assert [row.hitting_rank for row in result] == list(range(1, len(exact_scores) + 1))
    for row in result:
        assert row.sampled_lines == pytest.approx(
            row.line_count / 10, abs=2 * row.line_count**0.5 + 1
        )
        assert row.production_score == pytest.approx(
            exact_scores[row.team], abs=4 / row.sampled_at_bats**0.5
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        assert_same_rows(sampled_hitting_ranks(spark, source), result, tolerance=0)


@pytest.mark.parametrize("from_files", [True, False])
def test_duplicate_rows_are_sampled_independently(spark, tmp_path, from_files):
    rows_by_table = {
        "batter_stats": [(1, "ASH", 1, 4, 1, 0)] * 10_000 + [(1, "BAY", 1, 0, 0, 0)],
        "mlb_aliases": MLB_ALIASES,
    }
    source = (
        write_tables(tmp_path, rows_by_table)
        if from_files
        else tables(spark, **rows_by_table)
    )
    duplicated_team, single_row_team = (
        sampled_hitting_ranks(spark, source).orderBy("hitting_rank").collect()
    )
    assert duplicated_team.sampled_lines == pytest.approx(1_000, abs=200)
    assert (
        single_row_team.team,
        single_row_team.sampled_at_bats,
        single_row_team.production_score,
    ) == ("BAY", 0, None)
