"""Reference DuckDB SQL for the data quality checks. Tests compare each job's output with these queries."""

from formguide.functions.sql import stripped
from formguide.plans.mlb.sql import BASEBALL_CTES
from formguide.plans.nfl.sql import FOOTBALL_CTES


def _problem_counts_sql(table: str, relation: str, checks: dict[str, str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{problem}' AS problem, count(*) AS row_count, count(DISTINCT game_id) AS game_count
FROM {relation} WHERE {condition}""" for problem, condition in checks.items())


def _game_problems_sql(table: str, alias_table: str) -> str:
    in_known_teams = f"IN (SELECT team FROM {alias_table})"
    checks = {
        "missing_time": "commence_time IS NULL",
        "missing_score": "home_score IS NULL OR away_score IS NULL",
        "unknown_team": f"(home_team {in_known_teams} AND away_team {in_known_teams}) IS NOT TRUE",
        "self_game": "home_team = away_team",
    }
    return _problem_counts_sql(table, "schedule", checks)


def _line_problems_sql(table: str, missing_stat_condition: str) -> str:
    lines = f"""(
    SELECT l.*, a.team AS known_team, g.game_id AS found_game, home_team, away_team
    FROM {table} l
    LEFT JOIN mlb_aliases a ON a.raw_name = {stripped("l.team")}
    LEFT JOIN schedule g ON g.game_id = l.game_id
)"""
    checks = {
        "unknown_team": "known_team IS NULL",
        "no_game": "found_game IS NULL",
        "wrong_team": "known_team NOT IN (home_team, away_team)",
        "missing_stat": missing_stat_condition,
    }
    duplicates = f"(SELECT * FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table})"
    return f"{_problem_counts_sql(table, lines, checks)} UNION ALL {_problem_counts_sql(table, duplicates, {'repeated_row': 'true'})}"


SOURCE_PROBLEMS_SQL = f"""
SELECT * FROM (
    {BASEBALL_CTES} {_game_problems_sql("games", "mlb_aliases")}
    UNION ALL {_line_problems_sql("batter_stats", "at_bats + hits + home_runs + walks + strikeouts IS NULL")}
    UNION ALL {_line_problems_sql("pitcher_stats", "earned_runs + innings_pitched IS NULL OR isnan(innings_pitched)")}
)
UNION ALL SELECT * FROM ({FOOTBALL_CTES} {_game_problems_sql("nfl_games", "nfl_aliases")})"""

BOX_SCORE_COVERAGE_SQL = f"""{BASEBALL_CTES}, sides AS (
    SELECT game_id, unnest([home_team, away_team]) AS team,
        unnest([home_score, away_score]) AS runs_scored, unnest([away_score, home_score]) AS runs_allowed
    FROM kept WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), figures AS (
    SELECT game_id, team, coalesce(b.lines, 0) AS batter_lines, coalesce(p.lines, 0) AS pitcher_lines,
        coalesce(b.total, 0)::BIGINT AS home_runs, coalesce(p.total, 0)::BIGINT AS earned_runs,
        runs_scored, runs_allowed
    FROM sides
    LEFT JOIN (SELECT game_id, team, count(*) AS lines, sum(home_runs) AS total FROM batters GROUP BY ALL) b
        USING (game_id, team)
    LEFT JOIN (SELECT game_id, team, count(*) AS lines, sum(earned_runs) AS total FROM pitchers GROUP BY ALL) p
        USING (game_id, team)
)
SELECT *,
    CASE
        WHEN batter_lines = 0 THEN 'no_batters'
        WHEN pitcher_lines = 0 THEN 'no_pitchers'
        WHEN home_runs > runs_scored THEN 'too_many_home_runs'
        WHEN earned_runs > runs_allowed THEN 'too_many_earned_runs'
        ELSE 'ok'
    END AS status
FROM figures"""

_UNMAPPED_BASEBALL_NAMES = f"""(
    SELECT * FROM (
        SELECT 'games' AS table_name, game_id, unnest([home_team, away_team]) AS name FROM games
        UNION ALL SELECT 'batter_stats', game_id, team FROM batter_stats
        UNION ALL SELECT 'pitcher_stats', game_id, team FROM pitcher_stats
    ) WHERE name IS NOT NULL AND {stripped("name")} NOT IN (SELECT raw_name FROM mlb_aliases)
)"""

UNMAPPED_NAMES_SQL = f"""
SELECT table_name, name AS raw_name, count(*) AS mention_count, count(DISTINCT game_id) AS game_count
FROM (
    {_UNMAPPED_BASEBALL_NAMES}
    UNION ALL
    SELECT * FROM (SELECT 'nfl_games', game_id, unnest([home_team, away_team]) AS name FROM nfl_games)
    WHERE name IS NOT NULL AND {stripped("name")} NOT IN (SELECT raw_name FROM nfl_aliases)
        AND name NOT IN (SELECT team FROM nfl_aliases)
) GROUP BY ALL"""

# DuckDB measures edit distance in bytes, so each pair's characters are first mapped to single-byte ASCII.
_ASCII_CHARACTERS = (
    "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
)

ALIAS_SUGGESTIONS_SQL = f"""
WITH names AS (
    SELECT unknown_name, count(*) AS mention_count
    FROM (SELECT {stripped("name")} AS unknown_name FROM {_UNMAPPED_BASEBALL_NAMES})
    WHERE unknown_name <> '' GROUP BY unknown_name
), pairs AS (
    SELECT unknown_name, raw_name, team,
        array_to_string(list_distinct(string_split(lower(unknown_name || raw_name), '')), '') AS letters,
        levenshtein(
            translate(lower(unknown_name), letters, {_ASCII_CHARACTERS}),
            translate(lower(raw_name), letters, {_ASCII_CHARACTERS})
        )::INT AS edit_distance
    FROM names JOIN mlb_aliases ON abs(length(unknown_name) - length(raw_name)) <= 2
), nearest AS (
    SELECT unknown_name, raw_name AS nearest_alias, team AS suggested_team, edit_distance
    FROM pairs WHERE edit_distance <= 2 AND 2 * edit_distance < length(unknown_name)
    QUALIFY row_number() OVER (PARTITION BY unknown_name ORDER BY edit_distance, raw_name) = 1
)
SELECT * FROM names LEFT JOIN nearest USING (unknown_name)"""
