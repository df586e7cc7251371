"""Streaming jobs that update baseball ranks and form from player stat lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formguide.operators.series import FormRecipe
from formguide.plans.mlb.form import MEANS, venue_form
from formguide.plans.mlb.incremental import merge_batting_batch
from formguide.plans.mlb.league import FORM_STATS, FORM_CONFIG, Baseball
from formguide.plans.mlb.ranks import pitching_ranks, pitching_totals, rank_pitching
from formguide.runtime import materialize
from formguide.sources import SourceLike, StoredTable
from formguide.sources.schemas import PITCHING_STATS, conform_to_schema
from formguide.sources.stored import BatchTable
from formguide.streaming.runner import start_foreach_batch

PITCHING_RANKS_TABLE = "pitching_ranks"
TEAM_FORM_TABLE = "team_form"


def start_pitching_ranks(
    pitcher_lines: DataFrame,
    source: SourceLike,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite ``pitching_ranks`` after each batch. The state store holds one row of totals per team."""
    spark = pitcher_lines.sparkSession
    lines = Baseball(spark, source).clean_lines(
        conform_to_schema(pitcher_lines, "pitcher_stats", ["team", *PITCHING_STATS])
    )
    table = StoredTable(spark, output_dir, PITCHING_RANKS_TABLE)

    # Rewrite a replayed batch instead of skipping it: Spark commits its state only when the batch is consumed.
    def publish_ranks(totals: DataFrame, label: str) -> None:
        table.publish(rank_pitching(totals))

    return start_foreach_batch(
        pitching_totals(lines),
        output_dir,
        PITCHING_RANKS_TABLE,
        publish_ranks,
        every,
        "complete",
    )


def start_team_form(
    batter_lines: DataFrame,
    source: SourceLike,
    output_dir: str,
    every: str | None = None,
    recipe: FormRecipe = FORM_CONFIG,
) -> StreamingQuery:
    """Overwrite ``team_form`` after each batch with each team's latest game and batting form per location.

    The state holds the most recent games per team and location, plus totals for games not yet in the source,
    which are included from the first batch that finds them there. If ``start_pitching_ranks`` writes to the same
    directory, each batch uses its current ranks; otherwise ranks are computed from the source at query start.
    """
    spark = batter_lines.sparkSession
    league = Baseball(spark, source)
    lines = league.clean_lines(
        conform_to_schema(
            batter_lines, "batter_stats", ["game_id", "team", *FORM_STATS]
        )
    )
    initial_ranks = materialize(pitching_ranks(league))
    ranks_table = StoredTable(spark, output_dir, PITCHING_RANKS_TABLE)
    state_table = BatchTable(spark, output_dir, f"{TEAM_FORM_TABLE}_state")
    form_table = StoredTable(spark, output_dir, TEAM_FORM_TABLE)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        league.source.reopen()
        recent_games = merge_batting_batch(
            state_table, label, batch_df, league.schedule(), recipe
        )
        ranks = (
            materialize(ranks_table.read()) if ranks_table.exists() else initial_ranks
        )
        form_table.publish(
            venue_form(recent_games, ranks, recipe).select(
                "team", "location", "game_id", *MEANS
            )
        )

    return start_foreach_batch(lines, output_dir, TEAM_FORM_TABLE, process_batch, every)
