"""Streaming jobs that ingest player stat lines, monitor data quality and detect completed games."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    make_dt_interval,
    row_number,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from formguide.functions.metrics import sum_columns
from formguide.operators.joins import HotKeys, join_lookup, spread
from formguide.operators.matchups import explode_home_away, has_distinct_teams
from formguide.operators.touched import AffectedGames
from formguide.plans.mlb.league import Baseball
from formguide.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from formguide.settings import get_task_count
from formguide.sources import SourceLike, StoredTable
from formguide.sources.schemas import BATTING_STATS, conform_to_schema
from formguide.sources.stored import BatchTable, GameLog
from formguide.streaming.runner import start_foreach_batch

CLEAN_LINES_TABLE = "clean_batter_lines"
REJECTED_LINES_TABLE = "rejected_batter_lines"
COMPLETED_GAMES_TABLE = "completed_games"
SECTIONS_TABLE = "box_score_sections"
UNLISTED_GAMES_TABLE = "unlisted_games"
LOAD_MONITOR_TABLE = "load_monitor"

# One batting and one pitching section for each of the two teams.
_SECTIONS_PER_GAME = 4


def start_batter_ingest(
    batter_lines: DataFrame,
    source: SourceLike,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append cleaned lines to ``clean_batter_lines``, dropping duplicates no matter how late they arrive.

    Lines with a null game id or player id go to ``rejected_batter_lines`` unchanged, with a ``reason`` column.
    """
    spark = batter_lines.sparkSession
    league = Baseball(spark, source)
    clean_log = GameLog(spark, output_dir, CLEAN_LINES_TABLE)
    rejected_log = GameLog(spark, output_dir, REJECTED_LINES_TABLE)
    has_null_id = isnull("game_id") | isnull("player_id")
    reason = when(isnull("game_id"), "missing_game_id").when(
        isnull("player_id"), "missing_player_id"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rejected_df, rejected_count = materialize_with_count(
            batch_df.filter(has_null_id).withColumn("reason", reason)
        )
        rejected_log.append(rejected_df, label=label, count=rejected_count)
        valid_df = batch_df.filter(~has_null_id).select(
            "game_id", "player_id", "team", *BATTING_STATS
        )
        game_counts = materialize(valid_df.groupBy("game_id").count())
        hot_keys = HotKeys(game_counts, ["game_id"], counted="count")
        lines = league.clean_lines(valid_df)
        stored_df = (
            AffectedGames(game_counts).rows_of(clean_log.read(lines.schema))
            if clean_log.exists()
            else None
        )
        new_df = _deduplicate_new_lines(
            hot_keys.condense(lines, lambda df: df.distinct()),
            hot_keys.table_rows,
            stored_df,
        )
        clean_log.append(new_df, label=label, count=hot_keys.table_rows, in_ranges=True)

    return start_foreach_batch(
        conform_to_schema(batter_lines, "batter_stats"),
        output_dir,
        CLEAN_LINES_TABLE,
        process_batch,
        every,
    )


def _deduplicate_new_lines(
    lines: DataFrame, count: int, stored_df: DataFrame | None
) -> DataFrame:
    """Return the distinct ``lines`` that are not in ``stored_df``, range-partitioned by ``game_id``.

    ``count`` is the estimated number of lines. Sorting by all columns makes duplicates adjacent, with any stored
    row first. The log needs the same sort order, so one shuffle serves both.
    """
    dedup_keys = ["game_id", *lines.drop("game_id").columns]
    combined_df = lines.withColumn("is_stored", lit(False))
    if stored_df is not None:
        stored_df, stored_count = materialize_with_count(stored_df)
        # Coalesce the lookup's many empty partitions; otherwise Spark would sample the batch's partitions twice.
        stored_df = stored_df.coalesce(
            get_task_count(lines.sparkSession, stored_count) or 1
        )
        combined_df = combined_df.unionByName(
            stored_df.withColumn("is_stored", lit(True))
        )
        count = count + stored_count
    row_num = row_number().over(
        Window.partitionBy(*dedup_keys).orderBy(desc("is_stored"))
    )
    deduped_df = (
        spread(combined_df, count, *dedup_keys, in_ranges=True)
        .withColumn("place", row_num)
        .filter(col("place") == 1)
    )
    return deduped_df.filter(~col("is_stored")).select(lines.columns)


def start_completed_games(
    batter_lines: DataFrame,
    pitcher_lines: DataFrame,
    source: SourceLike,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each game that has batter and pitcher lines for both teams to ``completed_games``.

    The table is a change log: a game is appended when it completes and again when more lines arrive, so
    a batch writes only the affected games. ``read_completed_games`` returns the current rows.
    Games not yet in the source are held in ``unlisted_games`` and retried in every later batch.
    """
    spark = batter_lines.sparkSession
    league = Baseball(spark, source)
    sections_log = GameLog(spark, output_dir, SECTIONS_TABLE)
    completed_log = GameLog(spark, output_dir, COMPLETED_GAMES_TABLE)
    unlisted_table = BatchTable(spark, output_dir, UNLISTED_GAMES_TABLE)
    section_keys = ("game_id", "team", "is_batter")
    batters, pitchers = (
        conform_to_schema(lines, table, ["game_id", "team", "loaded_at"]).withColumn(
            "is_batter", lit(table == "batter_stats")
        )
        for table, lines in (
            ("batter_stats", batter_lines),
            ("pitcher_stats", pitcher_lines),
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        league.source.reopen()
        aggs = (
            F.min("loaded_at").alias("first_at"),
            F.max("loaded_at").alias("last_at"),
            F.count("*").alias("lines"),
        )
        new_sections, new_count = materialize_with_count(
            batch_df.dropna(subset=section_keys).groupBy(*section_keys).agg(*aggs)
        )
        affected = AffectedGames(
            unlisted_table.with_stored(new_sections.select("game_id"))
        )

        # A replayed batch may have already committed its sections to the log.
        sections = new_sections.limit(0) if sections_log.holds(label) else new_sections
        if sections_log.exists():
            sections = sections.unionByName(
                affected.rows_of(sections_log.read(new_sections.schema))
            )
        is_complete = col("sections") == _SECTIONS_PER_GAME
        games, metrics = materialize_with_metrics(
            _aggregate_box_scores(sections, affected.rows_of(league.schedule())),
            complete=count_if(is_complete),
        )
        sections_log.append(new_sections, label=label, count=new_count)
        completed_log.append(
            games.filter(is_complete).drop("sections", "is_listed"),
            label=label,
            count=metrics["complete"],
        )
        unlisted_table.replace(
            games.filter(~col("is_listed")).select("game_id"), label=label
        )

    lines = league.aliases.strict(batters.unionByName(pitchers), "team")
    return start_foreach_batch(
        lines, output_dir, COMPLETED_GAMES_TABLE, process_batch, every
    )


def _aggregate_box_scores(sections: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per game with an ``is_listed`` flag and the count and aggregates of its two teams' ``sections``.

    The scheduled teams are unioned with the sections before grouping, so one shuffle serves both aggregations.
    """
    game_id = col("game_id").cast(sections.schema["game_id"].dataType)
    scheduled_teams = explode_home_away(
        schedule.withColumn("plays", coalesce(has_distinct_teams(), lit(False)))
    )
    is_batter = col("is_batter")
    plays = col("plays")
    first_at = col("first_at")
    last_at = col("last_at")
    lines = col("lines")
    team_totals = (
        sections.unionByName(
            scheduled_teams.select(game_id, "team", "plays"), allowMissingColumns=True
        )
        .repartition("game_id")
        .withColumns(
            {
                "batter_lines": when(is_batter, lines),
                "pitcher_lines": when(~is_batter, lines),
            }
        )
        .groupBy("game_id", "team")
        .agg(
            F.max(plays).alias("plays"),
            greatest(
                F.min(when(is_batter, first_at)), F.min(when(~is_batter, first_at))
            ).alias("ready_at"),
            F.max(last_at).alias("last_loaded_at"),
            *sum_columns(["batter_lines", "pitcher_lines"]),
        )
    )
    batter_line_count = when(plays, col("batter_lines"))
    pitcher_line_count = when(plays, col("pitcher_lines"))
    return team_totals.groupBy("game_id").agg(
        (F.count(plays) > 0).alias("is_listed"),
        (F.count(batter_line_count) + F.count(pitcher_line_count)).alias("sections"),
        *[
            F.max(when(plays, col(name))).alias(name)
            for name in ("ready_at", "last_loaded_at")
        ],
        F.sum(batter_line_count).alias("batter_lines"),
        F.sum(pitcher_line_count).alias("pitcher_lines"),
    )


def read_completed_games(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per completed game. New lines can only decrease ``ready_at`` and increase the other values."""
    max_aggs = [
        F.max(name).alias(name)
        for name in ("last_loaded_at", "batter_lines", "pitcher_lines")
    ]
    change_log = StoredTable(spark, output_dir, COMPLETED_GAMES_TABLE).read()
    return change_log.groupBy("game_id").agg(
        F.min("ready_at").alias("ready_at"), *max_aggs
    )


def start_load_monitor(
    batter_lines: DataFrame,
    source: SourceLike,
    output_dir: str,
    every: str | None = None,
    window_days: int = 7,
    late_after_hours: int = 24,
) -> StreamingQuery:
    """Update ``load_monitor`` with line counts and data quality metrics over sliding windows starting each midnight.

    A line is late if it was loaded more than ``late_after_hours`` after its game began.
    """
    spark = batter_lines.sparkSession
    league = Baseball(spark, source)
    table = BatchTable(spark, output_dir, LOAD_MONITOR_TABLE)
    metric_conditions = {
        "line_count": lit(True),
        "unknown_team_lines": isnull("team"),
        "no_game_lines": isnull("has_game"),
        "late_lines": col("loaded_at")
        > col("commence_time") + make_dt_interval(hours=lit(late_after_hours)),
    }

    def sum_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(*sum_columns(metric_conditions))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        league.source.reopen()
        games = (
            AffectedGames(batch_df)
            .rows_of(league.start_times())
            .withColumn("has_game", lit(True))
        )

        # Pre-aggregate by day so that only the daily counts are exploded into the overlapping windows.
        daily_counts = (
            join_lookup(batch_df, games, ["game_id"])
            .groupBy(col("loaded_at").cast("date").alias("day"))
            .agg(
                *[
                    count_if(condition).alias(name)
                    for name, condition in metric_conditions.items()
                ]
            )
        )
        window_starts = sequence(date_sub("day", window_days - 1), "day").cast(
            "array<timestamp_ntz>"
        )
        table.fold(
            sum_by_window(
                daily_counts.withColumn("window_start", explode(window_starts))
            ),
            sum_by_window,
            label=label,
        )

    lines = league.aliases.strict(
        conform_to_schema(
            batter_lines, "batter_stats", ["game_id", "team", "loaded_at"]
        ),
        "team",
    )
    return start_foreach_batch(
        lines, output_dir, LOAD_MONITOR_TABLE, process_batch, every
    )
