"""Reference DuckDB SQL for the refresh job and its steps. Tests compare each job's output with these queries."""

from formguide.functions.sql import format_list
from formguide.plans.mlb.sql import BASEBALL_CTES
from formguide.plans.mlb.sql import SNAPSHOT_SQL as BASEBALL_SNAPSHOT_SQL
from formguide.plans.nfl.sql import FOOTBALL_CTES
from formguide.plans.nfl.sql import SNAPSHOT_SQL as FOOTBALL_SNAPSHOT_SQL

_BATTING = ("hits", "homers", "walks", "strikeouts")
_LAST_NON_NULL = "arg_max({0}, place) FILTER ({0} IS NOT NULL) AS {0}"


def _features_sql(
    league: str, snapshot_sql: str, name_template: str, stats: tuple[str, ...]
) -> str:
    venue_suffixes = {"home": "x", "away": "y"}
    features = [
        (name_template.format(stat, venue), suffix)
        for venue, suffix in venue_suffixes.items()
        for stat in stats
    ]
    return f"""
SELECT '{league}' AS league, team, unnest([{format_list("'{0}'", *features)}]) AS feature,
    unnest([{format_list("game_id_{1}", *features)}]) AS game_id, unnest([{format_list("{0}", *features)}]) AS feature_value
FROM ({snapshot_sql})"""


PUBLISHED_FEATURES_SQL = (
    _features_sql("mlb", BASEBALL_SNAPSHOT_SQL, "rolling_avg_adj_{}_{}_perf", _BATTING)
    + " UNION ALL "
    + _features_sql(
        "nfl", FOOTBALL_SNAPSHOT_SQL, "rolling_avg_adj_pts_{}_{}", ("scored", "allowed")
    )
)

CLEAN_PITCHER_LINES_SQL = f"""{BASEBALL_CTES}
SELECT game_id, player_id, team, earned_runs, innings::DOUBLE AS innings_pitched FROM pitchers"""

OPPONENT_PAIRS_SQL = f"""{BASEBALL_CTES}
SELECT game_id, home_team AS team, away_team AS opponent, true AS is_home_game FROM schedule
UNION ALL SELECT game_id, away_team, home_team, false FROM schedule"""

BASEBALL_TEAM_GAMES_SQL = f"""{BASEBALL_CTES}
SELECT game_id, commence_time, home_team, away_team, team, location, opponent, pitching_rank,
    {format_list("{0}::BIGINT AS {0}", "hits", "home_runs", "walks", "strikeouts")}, {format_list("total_adj_{0}", *_BATTING)}
FROM totals"""

VENUE_FORM_SQL = f"""{BASEBALL_CTES}
SELECT team, location, {format_list(_LAST_NON_NULL, "game_id", "home_team", "away_team")},
    {format_list(_LAST_NON_NULL, *["total_adj_" + stat for stat in _BATTING], "commence_time")},
    {format_list(_LAST_NON_NULL, *["rolling_avg_adj_" + stat for stat in _BATTING])}
FROM history GROUP BY team, location"""

FOOTBALL_SCHEDULE_SQL = f"{FOOTBALL_CTES} SELECT * FROM schedule"

FOOTBALL_TEAM_GAMES_SQL = f"{FOOTBALL_CTES} SELECT * FROM sides"
