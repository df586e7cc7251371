"""The MLB schedule in chronological order."""

from pyspark.sql import DataFrame, SparkSession

from formguide.operators.history import with_row_number
from formguide.operators.series import Series
from formguide.plans.mlb.league import Baseball
from formguide.sources import SourceLike
from formguide.sources.schemas import TEAMS


def mlb_ordered_schedule(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all games with canonical team names, numbered by start time (nulls last) and game ID."""
    league = Baseball(spark, source)
    numbered = with_row_number(
        league.schedule(), Series(keys=()), "game_number", schedule=league.start_times()
    )
    return numbered.select("game_id", "game_number", "commence_time", *TEAMS)
