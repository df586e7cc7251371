"""Detect source rows that the feature jobs would silently drop, group together or miscount."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from formguide.errors import DataError
from formguide.functions.metrics import sum_columns
from formguide.operators.joins import join_lookup
from formguide.operators.matchups import explode_home_away, is_played, is_timed
from formguide.plans.mlb.league import Baseball
from formguide.plans.nfl.league import FootballLeague
from formguide.runtime import map_concurrently, materialize
from formguide.sources import SourceLike, StoredTable, open_source
from formguide.sources.schemas import BATTING_STATS, PITCHING_STATS, SCORES, TEAMS

QUARANTINE_TABLE = "quarantine"

_GAME_PROBLEMS = ("missing_time", "missing_score", "unknown_team", "self_game")
_LINE_PROBLEMS = (
    "unknown_team",
    "no_game",
    "wrong_team",
    "missing_stat",
    "repeated_row",
)
PROBLEMS = {
    "games": _GAME_PROBLEMS,
    "nfl_games": _GAME_PROBLEMS,
    "batter_stats": _LINE_PROBLEMS,
    "pitcher_stats": _LINE_PROBLEMS,
}

# Maximum number of copies of one duplicate row that a single task writes.
_COPIES_PER_TASK = 10_000


def require_unique_game_ids(games: DataFrame, table: str) -> None:
    """Raise ``DataError`` on a null or duplicate ``game_id``, which would fan out joins and inflate totals."""
    id_counts = games.groupBy("game_id").count()
    invalid_ids = id_counts.filter(col("game_id").isNull() | (col("count") > 1))
    row_count, example_id = invalid_ids.agg(F.sum("count"), F.min("game_id")).first()
    if row_count:
        display_id = "null" if example_id is None else example_id
        raise DataError(
            f"Table {table} has {row_count} row(s) with a null or repeated game_id, such as {display_id}."
        )


def validate_sources(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Write invalid raw rows and their problems to ``quarantine``, and return row counts per problem.

    A row is written once for each check it fails. A missing column, or a null or duplicate id in a
    games table, raises an error instead.
    """
    tables = open_source(spark, source)
    baseball = Baseball(spark, tables)
    football = FootballLeague(spark, tables)
    validators = {
        "games": lambda: _invalid_baseball_games(baseball),
        "nfl_games": lambda: _invalid_football_games(football),
        "batter_stats": lambda: _invalid_lines(
            baseball, tables.read("batter_stats"), BATTING_STATS
        ),
        "pitcher_stats": lambda: _invalid_lines(
            baseball, tables.read("pitcher_stats"), PITCHING_STATS
        ),
    }

    def validate_table(table: str) -> DataFrame:
        if PROBLEMS[table] == _GAME_PROBLEMS:
            require_unique_game_ids(tables.read(table), table)
        return _to_quarantine_records(table, validators[table]())

    invalid_records = reduce(
        DataFrame.unionByName, map_concurrently(spark, validate_table, validators)
    )
    quarantine = StoredTable(spark, output_dir, QUARANTINE_TABLE).replace(
        invalid_records
    )

    counts = quarantine.groupBy("table_name", "problem").agg(
        count("*").alias("row_count"), count_distinct("game_id").alias("game_count")
    )
    checks = [
        struct(lit(table).alias("table_name"), lit(problem).alias("problem"))
        for table, problems in PROBLEMS.items()
        for problem in problems
    ]
    return (
        spark.tvf.inline(array(checks))
        .join(counts, ["table_name", "problem"], "left")
        .fillna(0)
    )


def mlb_box_score_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile the score of every played baseball game with each team's player stat lines."""
    league = Baseball(spark, source)
    join_keys = ["game_id", "team"]
    batting = league.batter_lines("game_id", "home_runs").groupBy(join_keys)
    pitching = league.pitcher_lines("game_id").groupBy(join_keys)
    metric_columns = ["batter_lines", "pitcher_lines", "home_runs", "earned_runs"]
    team_games = (
        explode_home_away(league.games(*SCORES).filter(is_played()))
        .withColumnsRenamed(
            {"points_scored": "runs_scored", "points_allowed": "runs_allowed"}
        )
        .join(
            batting.agg(count("*").alias("batter_lines"), *sum_columns(["home_runs"])),
            join_keys,
            "left",
        )
        .join(
            pitching.agg(
                count("*").alias("pitcher_lines"), *sum_columns(["earned_runs"])
            ),
            join_keys,
            "left",
        )
        .fillna(0, metric_columns)
    )
    status = (
        when(col("batter_lines") == 0, "no_batters")
        .when(col("pitcher_lines") == 0, "no_pitchers")
        .when(col("home_runs") > col("runs_scored"), "too_many_home_runs")
        .when(col("earned_runs") > col("runs_allowed"), "too_many_earned_runs")
        .otherwise("ok")
    )
    return team_games.select(
        *join_keys,
        *metric_columns,
        "runs_scored",
        "runs_allowed",
        status.alias("status"),
    )


def _invalid_baseball_games(league: Baseball) -> DataFrame:
    games = league.raw_games()
    mapped = league.aliases.strict(_copy_team_names(games), "_home", "_away")
    return _invalid_games(
        mapped, games.columns, col("_home").isNotNull() & col("_away").isNotNull()
    )


def _invalid_football_games(league: FootballLeague) -> DataFrame:
    mapped = league.aliases.lenient(
        _copy_team_names(league.raw_games), "_home", "_away"
    )
    for team_column in ("_home", "_away"):
        mapped = league.aliases.flag_known(mapped, team_column, f"{team_column}_known")
    return _invalid_games(
        mapped, league.raw_games.columns, col("_home_known") & col("_away_known")
    )


def _copy_team_names(games: DataFrame) -> DataFrame:
    """Copy the team columns for alias mapping, preserving the raw values for quarantine."""
    return games.withColumns({"_home": col("home_team"), "_away": col("away_team")})


def _invalid_games(
    games: DataFrame, columns: Sequence[str], both_teams_known: Column
) -> DataFrame:
    checks = {
        "missing_time": ~is_timed(),
        "missing_score": ~is_played(),
        "unknown_team": ~both_teams_known,
        "self_game": col("_home") == col("_away"),
    }
    return _explode_failed_checks(games, columns, checks)


def _invalid_lines(
    league: Baseball, lines: DataFrame, stat_columns: Sequence[str]
) -> DataFrame:
    """Return invalid stat lines. Finding candidates shuffles only distinct (game, team) keys and row hashes."""
    team = col("_mapped")
    game_team_keys = ["game_id", "_mapped"]
    mapped = league.aliases.strict(lines.withColumn("_mapped", col("team")), "_mapped")
    games = league.schedule().select("game_id", *TEAMS, lit(True).alias("has_game"))
    is_wrong_team = (team != col("home_team")) & (team != col("away_team"))
    problem = when(isnull("has_game"), "no_game").when(is_wrong_team, "wrong_team")
    team_games = mapped.select(game_team_keys).distinct().join(games, "game_id", "left")

    # Null join keys never match, so encode an unknown team as a flag plus an empty string.
    null_safe_keys = {"_unknown": team.isNull(), "_mapped": coalesce(team, lit(""))}
    invalid_team_games = materialize(
        team_games.select(*game_team_keys, problem.alias("_fault"))
        .dropna(subset="_fault")
        .withColumns(null_safe_keys)
    )
    joined = join_lookup(
        mapped.withColumns(null_safe_keys),
        invalid_team_games,
        ["game_id", *null_safe_keys],
    )
    checks = {
        "unknown_team": col("_unknown"),
        "no_game": isnull("game_id") | (col("_fault") == "no_game"),
        "wrong_team": col("_fault") == "wrong_team",
        "missing_stat": greatest(
            *[isnull(stat) | isnan(stat) for stat in stat_columns]
        ),
    }
    return _explode_failed_checks(joined, lines.columns, checks).unionByName(
        _duplicate_rows(lines)
    )


def _explode_failed_checks(
    df: DataFrame, columns: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per failed check. A check fails when its condition is true."""
    problems = array(
        [when(condition, problem) for problem, condition in checks.items()]
    )
    invalid_rows = df.filter(greatest(*checks.values())).select(
        *columns, explode(problems).alias("problem")
    )
    return invalid_rows.filter(col("problem").isNotNull())


def _duplicate_rows(lines: DataFrame) -> DataFrame:
    """Return every copy of a row after the first. Hash matches are compared exactly and expanded in batches."""
    hashed = lines.withColumn("_hash", xxhash64(*lines.columns))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    candidates = join_lookup(hashed, duplicate_hashes, ["_hash"], "semi")
    duplicate_count = col("_copies") - 1
    duplicates = (
        candidates.groupBy(lines.columns)
        .agg(count("*").alias("_copies"))
        .filter(duplicate_count > 0)
    )
    batches = duplicates.withColumn(
        "_from", explode(sequence(lit(1), duplicate_count, lit(_COPIES_PER_TASK)))
    )
    copy_index = explode(
        sequence("_from", least(col("_from") + (_COPIES_PER_TASK - 1), duplicate_count))
    )
    copies = batches.repartition(*lines.columns, "_from").withColumn(
        "_copy", copy_index
    )
    return copies.select(*lines.columns, lit("repeated_row").alias("problem"))


def _to_quarantine_records(table: str, df: DataFrame) -> DataFrame:
    """Convert rows from any table to the quarantine schema, serializing the raw values as JSON."""
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    raw_row = to_json(
        struct(*[column for column in df.columns if column != "problem"]), json_options
    )
    return df.select(
        lit(table).alias("table_name"),
        "problem",
        col("game_id").cast("string"),
        raw_row.alias("raw_row"),
    )
