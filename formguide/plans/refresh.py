"""The main job: rebuild and replace the snapshots of both leagues from one source."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from formguide.operators.matchups import has_distinct_teams
from formguide.plans.mlb import form as mlb_form
from formguide.plans.mlb.league import Baseball
from formguide.plans.nfl import form as nfl_form
from formguide.plans.nfl.league import FootballLeague
from formguide.plans.quality.validation import require_unique_game_ids
from formguide.runtime import map_concurrently, resolve_output_dir
from formguide.sources import Source, SourceLike, StoredTable, open_source

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeagueJob:
    """Configuration for refreshing one league."""

    name: str
    games_table: str
    snapshot_table: str
    open: Callable[[SparkSession, Source], Baseball | FootballLeague]
    build: Callable[..., DataFrame]
    home_features: Sequence[str]
    away_features: Sequence[str]


LEAGUES = tuple(
    LeagueJob(
        name,
        games_table,
        form.SNAPSHOT_TABLE,
        league_cls,
        form.snapshot,
        form.HOME_FEATURES,
        form.AWAY_FEATURES,
    )
    for name, games_table, league_cls, form in (
        ("mlb", "games", Baseball, mlb_form),
        ("nfl", "nfl_games", FootballLeague, nfl_form),
    )
)


@dataclass(frozen=True)
class RefreshResult:
    """Result of one league's refresh. ``self_games`` counts games excluded for having the same home and away team."""

    league: str
    self_games: int | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "ok" if self.error is None else "failed"


class RefreshError(RuntimeError):
    """Raised when any league fails and keeps its previous snapshot. ``outcomes`` holds every league's result."""

    def __init__(self, outcomes: Sequence[RefreshResult]):
        self.outcomes = list(outcomes)
        super().__init__(
            " ".join(
                f"{outcome.league} failed: {outcome.error}"
                for outcome in outcomes
                if outcome.error
            )
        )


def refresh(
    spark: SparkSession,
    source: SourceLike | None,
    output_dir: str,
    time_formats: Mapping[str, str] | None = None,
    leagues: Sequence[LeagueJob] = LEAGUES,
) -> list[RefreshResult]:
    """Validate and rebuild each league independently, then raise ``RefreshError`` if any failed.

    A league's snapshot is replaced only once the new one is complete, so recovering from a failure
    only requires fixing the source and rerunning. See ``open_source`` for ``time_formats``.
    """
    tables = open_source(spark, source, time_formats)

    def try_refresh_league(job: LeagueJob) -> RefreshResult:
        try:
            return _refresh_league(spark, tables, output_dir, job)
        except Exception as error:
            logger.error(
                "The %s refresh failed, and its earlier snapshot stays in place: %s",
                job.name,
                error,
            )
            return RefreshResult(job.name, error=error)

    outcomes = map_concurrently(spark, try_refresh_league, leagues)
    if errors := [outcome.error for outcome in outcomes if outcome.error]:
        raise RefreshError(outcomes) from errors[0]
    return outcomes


def refresh_features(
    spark: SparkSession,
    source: SourceLike | None,
    output_dir: str | None = None,
    time_formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Refresh both leagues and return the published features, one row per league, team and feature."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    refresh(spark, source, resolved_dir, time_formats)
    return reduce(
        DataFrame.unionByName, [_published(spark, resolved_dir, job) for job in LEAGUES]
    )


def _refresh_league(
    spark: SparkSession, source: Source, output_dir: str, job: LeagueJob
) -> RefreshResult:
    league = job.open(spark, source)
    require_unique_game_ids(source.read(job.games_table, "game_id"), job.games_table)
    self_game_count, example_id = (
        league.schedule()
        .filter(~has_distinct_teams())
        .agg(count("*"), F.min("game_id"))
        .first()
    )
    if self_game_count:
        logger.warning(
            "Left out %d %s game(s) of a team against itself, such as %s.",
            self_game_count,
            job.name,
            example_id,
        )
    StoredTable(spark, output_dir, job.snapshot_table).publish(job.build(league))
    return RefreshResult(job.name, self_game_count)


def _published(spark: SparkSession, output_dir: str, job: LeagueJob) -> DataFrame:
    feature_structs = [
        struct(
            lit(feature).alias("feature"),
            col(game_id_column).alias("game_id"),
            col(feature).alias("feature_value"),
        )
        for game_id_column, features in (
            ("game_id_x", job.home_features),
            ("game_id_y", job.away_features),
        )
        for feature in features
    ]
    snapshot = StoredTable(spark, output_dir, job.snapshot_table).read()
    return snapshot.select(
        lit(job.name).alias("league"), "team", inline(array(feature_structs))
    )
