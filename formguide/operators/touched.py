"""Prune scans of large tables to the games affected by a batch of changes."""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit
from pyspark.sql.types import StringType

from formguide.operators.joins import is_small, join_lookup
from formguide.runtime import materialize_with_metrics

_BUCKETS = 4_096
_RANGES = 64


class AffectedGames:
    """The distinct games referenced by a batch.

    Game ids are summarized as a few range predicates that are pushed down to the scan. Parquet then skips
    the files and pages between ranges, so a late-arriving row only requires reading nearby ids rather than
    every subsequent game.
    """

    def __init__(self, batch: DataFrame):
        ids, metrics = materialize_with_metrics(
            batch.select("game_id").distinct(),
            low=F.min("game_id"),
            high=F.max("game_id"),
            games=count("game_id"),
        )
        self._ids, self._are_few = ids, is_small(ids)
        if not metrics["games"]:
            self.ranges = []
        elif not isinstance(ids.schema["game_id"].dataType, StringType):
            self.ranges = _covering_id_ranges(
                ids, (metrics["high"] - metrics["low"]) // _BUCKETS + 1
            )
        elif metrics["games"] <= _RANGES:
            self.ranges = [(game_id, game_id) for (game_id,) in ids.dropna().collect()]
        else:
            self.ranges = [(metrics["low"], metrics["high"])]

    def rows_of(self, df: DataFrame) -> DataFrame:
        return self._join(df.filter(self.in_ranges), "semi")

    def other_rows_of(self, df: DataFrame) -> DataFrame:
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._are_few:
            return df.join(broadcast(self._ids), "game_id", how)
        return join_lookup(df, self._ids, ["game_id"], how)

    @cached_property
    def in_ranges(self) -> Column:
        return _in_any_range(self.ranges) if self.ranges else lit(False)


def _covering_id_ranges(ids: DataFrame, bucket_width: int) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover all ids, split at the largest gaps."""
    buckets = (
        ids.dropna()
        .groupBy(floor(col("game_id") / bucket_width))
        .agg(F.min("game_id"), F.max("game_id"))
    )
    _, min_ids, max_ids = zip(*sorted(buckets.collect()))
    split_indices = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )[: _RANGES - 1]
    return [
        (min_ids[start], max_ids[end - 1])
        for start, end in pairwise([0, *sorted(split_indices), len(min_ids)])
    ]


def _in_any_range(ranges: Sequence[tuple]) -> Column:
    if len(ranges) == 1:
        return col("game_id").between(*ranges[0])
    return _in_any_range(ranges[: len(ranges) // 2]) | _in_any_range(
        ranges[len(ranges) // 2 :]
    )
