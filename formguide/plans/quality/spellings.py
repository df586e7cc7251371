"""Find team names missing from the alias tables and suggest mappings for them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from formguide.functions.text import strip_space
from formguide.operators.cleaning import Aliases
from formguide.operators.joins import broadcast_if_small
from formguide.plans.mlb.league import Baseball
from formguide.plans.nfl.league import FootballLeague
from formguide.sources import Source, SourceLike, open_source
from formguide.sources.schemas import TEAMS

_NAME_COLUMNS = {
    "games": TEAMS,
    "batter_stats": ("team",),
    "pitcher_stats": ("team",),
    "nfl_games": TEAMS,
}
_BASEBALL_TABLES = ("games", "batter_stats", "pitcher_stats")


def unmapped_team_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the occurrences and distinct games of each unmapped team name, per table."""
    tables = open_source(spark, source)
    nfl_aliases = FootballLeague(spark, tables).aliases
    nfl_unmapped = nfl_aliases.flag_known(
        _unmapped_names(tables, "nfl_games", nfl_aliases), "raw_name", "is_full_name"
    )
    mentions = _unmapped_baseball_names(Baseball(spark, tables)).unionByName(
        nfl_unmapped.filter(~col("is_full_name")).drop("is_full_name")
    )
    return mentions.groupBy("table_name", "raw_name").agg(
        count("*").alias("mention_count"), count_distinct("game_id").alias("game_count")
    )


def suggest_team_aliases(
    spark: SparkSession, source: SourceLike, max_edits: int = 2
) -> DataFrame:
    """Return each unmapped baseball team name with its closest alias, if any, ignoring case.

    A match requires a Levenshtein distance of at most ``max_edits`` and less than half the name's length.
    """
    league = Baseball(spark, source)
    name = col("unknown_name")
    unmapped_names = (
        _unmapped_baseball_names(league)
        .groupBy(strip_space("raw_name").alias("unknown_name"))
        .agg(count("*").alias("mention_count"))
        .filter(name != "")
        .withColumn("folded_name", lower(name))
    )

    # Each edit changes the length by at most one, so blocking on length drops no valid candidates.
    alias_length = length("folded_alias")
    aliases_by_length = league.aliases.table.withColumn(
        "folded_alias", lower("raw_name")
    ).withColumn(
        "length", explode(sequence(alias_length - max_edits, alias_length + max_edits))
    )
    candidates = unmapped_names.join(
        broadcast_if_small(aliases_by_length),
        length("folded_name") == col("length"),
        "left",
    )

    distance = col("edit_distance")
    match = struct(
        distance,
        col("raw_name").alias("nearest_alias"),
        col("team").alias("suggested_team"),
    )
    return (
        candidates.withColumn(
            "edit_distance", levenshtein("folded_name", "folded_alias")
        )
        .groupBy(name, "mention_count")
        .agg(
            F.min(
                when((distance <= max_edits) & (2 * distance < length(name)), match)
            ).alias("best")
        )
        .select(
            name,
            "mention_count",
            "best.nearest_alias",
            "best.suggested_team",
            "best.edit_distance",
        )
    )


def _unmapped_baseball_names(league: Baseball) -> DataFrame:
    mentions = [
        _unmapped_names(league.source, table, league.aliases)
        for table in _BASEBALL_TABLES
    ]
    return reduce(DataFrame.unionByName, mentions)


def _unmapped_names(source: Source, table: str, aliases: Aliases) -> DataFrame:
    """Return one row per occurrence in ``table`` of a team name that matches no alias."""
    columns = _NAME_COLUMNS[table]
    mentions = source.read(table, "game_id", *columns).select(
        "game_id", explode(array(*columns)).alias("raw_name")
    )
    mapped = aliases.strict(mentions.withColumn("team", col("raw_name")), "team")
    unmapped = mapped.filter(col("raw_name").isNotNull() & col("team").isNull())
    return unmapped.select(
        lit(table).alias("table_name"), "raw_name", col("game_id").cast("string")
    )
