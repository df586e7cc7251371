"""Synthetic MLB and NFL test data with a high rate of dirty values and skewed keys.

About a third of the rows share the same team, game, player or start time.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from formguide.sources.schemas import COLUMNS, declared_schema
from tests.support import arrow_table

# FIR is a canonical team name but not a listed alias. Its pitcher rows use FIR, so it has no pitching rank.
MLB_ALIASES = [
    ("ASH", "ASH"),
    ("Ashes", "ASH"),
    ("BAY", "BAY"),
    ("Béys", "BAY"),
    ("COB", "COB"),
    ("Firs", "FIR"),
]
NFL_ALIASES = [
    ("ASH", "Ash Axes"),
    ("AX", "Ash Axes"),
    ("BAY", "Bay Bells"),
    ("COB", "Cob Crows"),
]

_KNOWN_MLB_NAMES = ["ASH", "ASH", "Ashes", "\tASH\xa0", "BAY", " Béys", "COB", "COB"]
_UNKNOWN_MLB_NAMES = [None, "", "ash", "FIR", "Beys", "\N{ZERO WIDTH SPACE}COB"]
_NFL_NAMES = [
    "ASH",
    " AX ",
    "Ash Axes",
    "BAY",
    "BAY",
    "COB",
    " Cob Crows",
    "Élan",
    "\N{GRINNING FACE}",
    "ｚ",
    None,
    None,
]
_UPDATE_TIMES = [
    *(None, None, None, "", " ", "soon", "2024-02-30", "2024-01-07T24:00:00"),
    *(
        "2024-01-07",
        "2024-01-07 17:00:00",
        " 2024-01-07T12:00:00-05:00\t",
        "2025-01-01T00:30:00.25+01:00",
    ),
]


def build_tables(seed: int = 0, num_games: int = 240) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def random_start_time():
        if rng.random() < 0.3:
            return datetime(2022, 1, 9, 17)
        day = datetime(
            *map(
                rng.choice, ([2019, 2021, 2022, 2023, 2024], [1, 2, 3, 9], [1, 2, 8, 9])
            )
        )
        return maybe_null(
            day
            + rng.choice(
                [timedelta(0), timedelta(hours=17), timedelta(hours=17, microseconds=1)]
            )
        )

    def random_load_time():
        return datetime(
            rng.choice([2022, 2023, 2024]),
            rng.choice([1, 7, 9]),
            rng.choice([1, 10, 11]),
            17,
        )

    def random_mlb_team(known_names):
        return rng.choice(known_names if rng.random() < 0.88 else _UNKNOWN_MLB_NAMES)

    def random_stat_keys(known_names):
        game_id = 1 if rng.random() < 0.3 else rng.randint(1, num_games + 5)
        player_id = 1 if rng.random() < 0.3 else rng.randint(1, 14)
        return (
            maybe_null(game_id, 0.05),
            random_mlb_team(known_names),
            maybe_null(player_id, 0.05),
        )

    def random_batting_stats():
        return tuple(
            maybe_null(rng.randint(low, high))
            for low, high in ((0, 5), (0, 3), (0, 1), (-1, 2), (0, 3))
        )

    def random_scores(max_score):
        return (
            (None, None)
            if rng.random() < 0.12
            else tuple(maybe_null(rng.randint(0, max_score), 0.04) for _ in range(2))
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30

    def random_innings():
        return rng.choice([None, float("nan"), 0.0, 0.1, 1.2, 5.1, 5.1, 9.0])

    teams = [*_KNOWN_MLB_NAMES, "Firs", "Firs"]
    game_ids = rng.sample(range(2, num_games + 1), num_games - 1)
    return {
        "games": [(1, datetime(2022, 1, 9, 17), "ASH", "BAY", 3, 2)]
        + [
            (
                game_id,
                random_start_time(),
                random_mlb_team(teams),
                random_mlb_team(teams),
                *random_scores(6),
            )
            for game_id in game_ids
        ],
        "batter_stats": add_duplicates(
            [
                (*random_stat_keys(teams), *random_batting_stats(), random_load_time())
                for _ in range(num_games * 10)
            ]
        ),
        "pitcher_stats": add_duplicates(
            [
                (
                    *random_stat_keys(_KNOWN_MLB_NAMES),
                    maybe_null(rng.randint(0, 4)),
                    random_innings(),
                    random_load_time(),
                )
                for _ in range(num_games * 6)
            ]
        ),
        "nfl_games": [
            (
                game_id,
                random_start_time(),
                rng.choice(_NFL_NAMES),
                rng.choice(_NFL_NAMES),
                *random_scores(9),
            )
            for game_id in game_ids
        ],
        "mlb_aliases": MLB_ALIASES,
        "nfl_aliases": NFL_ALIASES,
        "batter_corrections": add_duplicates(
            [
                (
                    correction_id,
                    rng.randint(1, 12),
                    random_mlb_team(teams),
                    rng.randint(1, 5),
                    *random_batting_stats(),
                    random_load_time(),
                )
                for correction_id in range(num_games // 3)
            ]
        ),
        "nfl_game_updates": add_duplicates(
            [
                (
                    update_id,
                    2 if rng.random() < 0.3 else rng.randint(1, num_games + 20),
                    rng.choice(_UPDATE_TIMES),
                    *[maybe_null(rng.choice(_NFL_NAMES), 0.5) for _ in range(2)],
                    *[maybe_null(rng.randint(0, 9), 0.4) for _ in range(2)],
                    rng.random() < 0.25,
                    random_load_time(),
                )
                for update_id in range(num_games)
            ]
        ),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every declared table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in COLUMNS:
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), declared_schema(name)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
