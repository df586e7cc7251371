"""Predicates that partition a JDBC read evenly across connections. Each row matches exactly one predicate."""

import re
from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

# Only matching values are interpolated into SQL. All others are read by the catch-all partition.
_SAFE_VALUE_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9 .-]{0,60}")


def build_range_predicates(
    column: str, low: int | date | None, high: int | date | None, partitions: int
) -> list[str]:
    """Build equal-width range predicates for an integer, date or timestamp column.

    The first and last ranges are open-ended, and the first also includes nulls.
    """
    if low == high or partitions < 2:
        return []
    bounds = list(
        dict.fromkeys(
            _sql_literal(low + (high - low) * i // partitions)
            for i in range(1, partitions)
        )
    )
    inner_ranges = [
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def build_list_predicates(
    column: str, counts: Sequence[tuple[str | None, int]], partitions: int
) -> list[str]:
    """Build ``IN`` predicates balanced by the row counts of the most frequent values, plus a catch-all predicate."""
    safe_counts = {
        name: count
        for name, count in counts
        if name and _SAFE_VALUE_PATTERN.fullmatch(name)
    }
    bucket_sizes = [sum(count for name, count in counts if name not in safe_counts)] + [
        0
    ] * (partitions - 1)
    buckets: list[list[str]] = [[] for _ in bucket_sizes]
    for name in sorted(safe_counts, key=lambda name: (-safe_counts[name], name)):
        smallest_index = bucket_sizes.index(min(bucket_sizes))
        bucket_sizes[smallest_index] += safe_counts[name]
        buckets[smallest_index].append(f"'{name}'")
    in_lists = [", ".join(names) for names in buckets[1:] if names]
    if not in_lists:
        return []
    return [
        f"{column} NOT IN ({', '.join(in_lists)}) OR {column} IS NULL",
        *(f"{column} IN ({names})" for names in in_lists),
    ]


def _sql_literal(value: int | date) -> str:
    if isinstance(value, datetime):
        return f"{{ts '{value:%Y-%m-%d %H:%M:%S}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)
