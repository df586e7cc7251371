"""Run any job from the command line: ``python -m formguide JOB --source ... --output ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from formguide.errors import DataError, SourceError
from formguide.models import baseball as baseball_models
from formguide.models import batters as batter_models
from formguide.models import football as football_models
from formguide.models import forecasts, styles, tuning
from formguide.operators.series import FormRecipe
from formguide.plans import steps
from formguide.plans.mlb import (
    corrections,
    incremental,
    players,
    reports,
    rescheduling,
    schedule,
)
from formguide.plans.mlb import form as mlb_form
from formguide.plans.mlb import pregame as mlb_pregame
from formguide.plans.mlb import ranks as mlb_ranks
from formguide.plans.nfl import form as nfl_form
from formguide.plans.nfl import meetings, updates
from formguide.plans.nfl import pregame as nfl_pregame
from formguide.plans.nfl import ranks as nfl_ranks
from formguide.plans.quality import spellings, validation
from formguide.plans.refresh import RefreshError, refresh_features
from formguide.ratings import baseball as baseball_ratings
from formguide.ratings import football as football_ratings
from formguide.ratings import uncertainty
from formguide.runtime import session_builder
from formguide.sources import JdbcSource, Source, StoredTable, open_source
from formguide.sources.export import export_tables
from formguide.sources.vocabulary import builtin_aliases
from formguide.streaming import baseball as baseball_streams
from formguide.streaming import feed
from formguide.streaming import football as football_streams
from formguide.streaming.runner import read_file_stream

logger = logging.getLogger("formguide")

# Jobs that write their own output.
PUBLISHERS = (
    refresh_features,
    mlb_form.mlb_features,
    nfl_form.nfl_features,
    incremental.apply_load,
    rescheduling.apply_schedule_load,
    corrections.batter_corrections_merge,
    updates.nfl_games_upsert,
    nfl_pregame.nfl_snapshot_backfill,
    football_models.nfl_walk_forward_backtest,
    forecasts.nfl_upcoming_predictions,
    forecasts.mlb_upcoming_predictions,
    tuning.nfl_model_tuning,
)

# Jobs whose result the CLI writes to a table named after the job.
REPORTS = (
    export_tables,
    validation.validate_sources,
    validation.mlb_box_score_coverage,
    spellings.unmapped_team_names,
    spellings.suggest_team_aliases,
    updates.parse_start_times,
    updates.nfl_snapshot_changes,
    corrections.mlb_snapshot_changes,
    steps.mlb_clean_pitcher_lines,
    steps.mlb_opponent_pairs,
    steps.mlb_team_games,
    steps.mlb_venue_form,
    steps.nfl_clean_schedule,
    steps.nfl_team_games,
    schedule.mlb_ordered_schedule,
    mlb_ranks.mlb_pitching_ranks,
    mlb_ranks.mlb_hitting_ranks,
    mlb_ranks.mlb_season_ranks,
    mlb_ranks.sampled_hitting_ranks,
    mlb_form.mlb_adjusted_batter_lines,
    mlb_form.mlb_form_history,
    mlb_form.mlb_form_breakdown,
    mlb_form.mlb_pitching_form,
    mlb_form.mlb_upcoming_matchups,
    mlb_pregame.mlb_daily_pitching_ranks,
    mlb_pregame.mlb_pregame_features,
    players.mlb_batter_form,
    players.mlb_adjusted_leaders,
    players.mlb_pitcher_workload,
    reports.mlb_venue_splits,
    reports.mlb_fitted_opponent_weights,
    reports.approx_adjusted_hit_quantiles,
    reports.approx_distinct_batters,
    nfl_ranks.nfl_team_ranks,
    nfl_ranks.nfl_schedule_strength,
    nfl_form.nfl_form_history,
    nfl_form.nfl_form_breakdown,
    nfl_form.nfl_custom_series_form,
    nfl_form.nfl_form_window_comparison,
    nfl_form.nfl_upcoming_matchups,
    nfl_pregame.nfl_pregame_features,
    meetings.nfl_previous_game,
    meetings.nfl_head_to_head_form,
    baseball_ratings.mlb_win_strengths,
    baseball_ratings.mlb_batter_pitcher_effects,
    football_ratings.nfl_offence_defence_ratings,
    football_ratings.nfl_elo_history,
    uncertainty.nfl_rank_uncertainty,
    baseball_models.mlb_home_win_model,
    baseball_models.mlb_total_runs_model,
    baseball_models.mlb_feature_importance,
    batter_models.mlb_batter_hit_model,
    styles.mlb_batter_clusters,
    football_models.nfl_score_model,
)

# Streaming jobs, mapped to the tables they read as streams.
STREAMS = {
    football_streams.start_nfl_features: ("nfl_game_updates",),
    baseball_streams.start_team_form: ("batter_stats",),
    baseball_streams.start_pitching_ranks: ("pitcher_stats",),
    feed.start_batter_ingest: ("batter_stats",),
    feed.start_completed_games: ("batter_stats", "pitcher_stats"),
    feed.start_load_monitor: ("batter_stats",),
}

# argparse keyword arguments for each supported job parameter type.
_OPTION_STYLES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if its input is invalid or a league's refresh fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = session_builder(f"formguide {args.job.__name__}").getOrCreate()
    try:
        _run(spark, args)
    except (SourceError, DataError, RefreshError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job, source = args.job, _source(spark, args)
    options = {name: getattr(args, name) for name in _get_job_parameters(job)}
    if "window" in args:
        options["recipe"] = FormRecipe(args.window, args.midpoint)
    if job in STREAMS:
        streams = [
            read_file_stream(
                spark, table, f"{args.arrivals}/{table}", args.files_per_batch
            )
            for table in STREAMS[job]
        ]
        job(*streams, source, args.output, args.every, **options).awaitTermination()
        return
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output
    result = job(spark, source, **options)
    if job in REPORTS:
        StoredTable(spark, args.output, job.__name__).replace(result)
    logger.info("%s finished; its tables are in %s.", job.__name__, args.output)


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else None
    sources = [
        (
            JdbcSource(spark, location, options=options)
            if location.startswith("jdbc:")
            else location
        )
        for location in args.source
    ]
    if sources and args.builtin_aliases:
        sources.append(builtin_aliases(spark))
    return open_source(spark, sources, dict(args.time_format))


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job parameters that map directly to CLI options."""
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.annotation in _OPTION_STYLES and name != "output_dir"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formguide", description="Opponent-adjusted team form on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*PUBLISHERS, *REPORTS, *STREAMS):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    option = parser.add_argument
    option(
        "--source",
        action="append",
        default=[],
        help="a folder or jdbc: address; repeat to add fallbacks",
    )
    option("--output", required=True, help="the folder in which results are stored")
    option(
        "--builtin-aliases",
        action="store_true",
        help="use the real leagues' spellings if a source has none",
    )
    option(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with JDBC options such as user and password",
    )
    option(
        "--time-format",
        action="append",
        default=[],
        nargs=2,
        metavar=("TABLE", "PATTERN"),
        help='how a games table writes its start times, such as games "MM/dd/yyyy HH:mm"; default: ISO-8601',
    )
    if job in STREAMS:
        option(
            "--arrivals",
            required=True,
            help=f"the folder holding {' and '.join(STREAMS[job])}",
        )
        option(
            "--every",
            help='keep running at an interval such as "5 minutes" instead of catching up once',
        )
        option(
            "--files-per-batch",
            type=int,
            help="the most new files to take in one batch",
        )
    if config := inspect.signature(job).parameters.get("recipe"):
        option(
            "--window",
            type=int,
            default=config.default.window,
            help="games of form; default: %(default)s",
        )
        option(
            "--midpoint",
            type=float,
            default=config.default.midpoint,
            help="rank of weight 1; default: %(default)s",
        )
    for name, parameter in _get_job_parameters(job).items():
        flag = "--" + name.replace("_", "-")
        kwargs = _OPTION_STYLES[parameter.annotation]
        if parameter.default is parameter.empty:
            option(flag, required=True, **kwargs)
        else:
            option(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
