"""Reference DuckDB SQL for the football jobs. Tests compare each job's output with these queries."""

from formguide.functions.sql import format_list, feature_changes, parsed_time, stripped

_FIELDS = ("commence_time", "home_team", "away_team", "home_score", "away_score")
_FEATURES = [
    f"rolling_avg_adj_pts_{kind}_{venue}"
    for venue in ("home", "away")
    for kind in ("scored", "allowed")
]

_ORDER = "ORDER BY commence_time NULLS LAST, game_id"
_SCORED = "points_scored * (1 + (16.5e0 - r.defensive_rank) / 16.5e0)"
_ALLOWED = "points_allowed * (1 + (16.5e0 - r.offensive_rank) / 16.5e0)"


def _ranks_sql(partition_clause: str = "") -> str:
    return f"""row_number() OVER ({partition_clause} ORDER BY sum(points_scored) / count(*) DESC, team) AS offensive_rank,
        row_number() OVER ({partition_clause} ORDER BY sum(points_allowed) / count(*), team) AS defensive_rank"""


def build_football_ctes(games_table: str = "nfl_games") -> str:
    """Build a WITH clause defining the cleaned games, overall ranks and per-game form."""
    return f"""
WITH schedule AS (
    SELECT game_id, commence_time, coalesce(h.team, g.home_team) AS home_team,
        coalesce(a.team, g.away_team) AS away_team, home_score, away_score
    FROM {games_table} g
    LEFT JOIN nfl_aliases h ON h.raw_name = {stripped("g.home_team")}
    LEFT JOIN nfl_aliases a ON a.raw_name = {stripped("g.away_team")}
), fixtures AS (
    SELECT *, commence_time::DATE AS as_of FROM schedule WHERE commence_time IS NOT NULL AND home_team <> away_team
), sides AS (
    SELECT * FROM (
        SELECT game_id, home_team AS team, away_team AS opponent, commence_time, true AS is_home_game,
            home_score AS points_scored, away_score AS points_allowed
        FROM schedule
        UNION ALL
        SELECT game_id, away_team, home_team, commence_time, false, away_score, home_score FROM schedule
    ) WHERE points_scored + points_allowed IS NOT NULL AND team IS NOT NULL AND team IS DISTINCT FROM opponent
), full_sides AS (
    SELECT *, (year(commence_time) - if(month(commence_time) <= 2, 1, 0))::INT AS season
    FROM sides WHERE commence_time IS NOT NULL AND opponent IS NOT NULL
), ranks AS (
    SELECT team, count(*) AS game_count, avg(points_scored) AS mean_points_scored,
        avg(points_allowed) AS mean_points_allowed, {_ranks_sql()}
    FROM sides GROUP BY team
), adjusted AS (
    SELECT s.*, offensive_rank, defensive_rank, {_SCORED} AS adj_points_scored, {_ALLOWED} AS adj_points_allowed
    FROM sides s LEFT JOIN ranks r ON r.team = s.opponent
), history AS (
    SELECT *, {format_list("avg(adj_points_{0}) OVER w AS rolling_avg_adj_pts_{0}", "scored", "allowed")},
        row_number() OVER w AS place
    FROM adjusted
    WINDOW w AS (PARTITION BY team, is_home_game {_ORDER} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)"""


def build_football_snapshot_sql(ctes: str) -> str:
    """Build the snapshot query on top of a WITH clause from ``build_football_ctes``."""
    last_game_columns = (
        "game_id commence_time opponent points_scored points_allowed offensive_rank defensive_rank "
        "adj_points_scored adj_points_allowed is_home_game"
    )

    def build_venue_subquery(venue: str, suffix: str) -> str:
        column_aliases = [
            (column, f"{column}_{suffix}") for column in last_game_columns.split()
        ]
        column_aliases += [
            (feature.removesuffix(f"_{venue}"), feature)
            for feature in _FEATURES
            if feature.endswith(venue)
        ]
        select_list = format_list(
            "arg_max({0}, place) FILTER ({0} IS NOT NULL) AS {1}", *column_aliases
        )
        return f"(SELECT team, {select_list} FROM history WHERE is_home_game = {venue == 'home'} GROUP BY team)"

    return f"{ctes}\nSELECT * FROM {build_venue_subquery('home', 'x')} h FULL JOIN {build_venue_subquery('away', 'y')} a USING (team)"


FOOTBALL_CTES = build_football_ctes()

SNAPSHOT_SQL = build_football_snapshot_sql(FOOTBALL_CTES)

TEAM_RANKS_SQL = f"{FOOTBALL_CTES} SELECT * FROM ranks"

FORM_HISTORY_SQL = f"{FOOTBALL_CTES} SELECT * EXCLUDE (place) FROM history"

FORM_BREAKDOWN_SQL = f"""{FOOTBALL_CTES}
SELECT team, is_home_game, (max(place) OVER (PARTITION BY team, is_home_game) - place)::INT AS games_back,
    game_id, commence_time, opponent, offensive_rank, defensive_rank,
    points_scored, points_allowed, adj_points_scored, adj_points_allowed
FROM history QUALIFY games_back BETWEEN 1 AND 4"""

_MATCHUP_FEATURES = (
    f"{format_list('h.{0}', *_FEATURES[:2])}, {format_list('a.{0}', *_FEATURES[2:])}"
)

UPCOMING_MATCHUPS_SQL = f"""{FOOTBALL_CTES}, published AS ({SNAPSHOT_SQL})
SELECT game_id, commence_time, home_team, away_team, {_MATCHUP_FEATURES},
    list_count([{_MATCHUP_FEATURES}]) = 4 AS is_complete
FROM schedule LEFT JOIN published h ON h.team = home_team LEFT JOIN published a ON a.team = away_team
WHERE home_score IS NULL AND away_score IS NULL"""

PREVIOUS_GAME_SQL = f"""{FOOTBALL_CTES}
SELECT game_id, team, is_home_game,
    {format_list("lag({0}) OVER w AS previous_{0}", "game_id", "opponent", "points_scored", "points_allowed")},
    (commence_time::DATE - lag(commence_time::DATE) OVER (PARTITION BY team {_ORDER}))::INT AS rest_days
FROM sides WINDOW w AS (PARTITION BY team, is_home_game {_ORDER})"""

DECAYED_MEAN_AND_MEDIAN_SQL = f"""{FOOTBALL_CTES}
SELECT game_id, team, is_home_game, points_scored,
    list_reduce(
        list(points_scored::DOUBLE) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        lambda state, points: 0.75e0 * state + 0.25e0 * points
    ) AS decayed_mean,
    median(points_scored::DOUBLE) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS trailing_median
FROM sides WINDOW w AS (PARTITION BY team, is_home_game {_ORDER})"""

FORM_WINDOW_COMPARISON_SQL = FOOTBALL_CTES + " UNION ALL ".join(
    f"""
SELECT '{basis}' AS basis, {window_size} AS window_games, count(form) AS row_count,
    avg(abs(form - points_scored)) AS mean_abs_error,
    if(isfinite(corr(form, points_scored)), corr(form, points_scored), NULL) AS correlation
FROM (
    SELECT points_scored,
        avg({column}) OVER (PARTITION BY team, is_home_game {_ORDER} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)
    FROM adjusted
) forms (points_scored, form)"""
    for basis, column in (("raw", "points_scored"), ("adjusted", "adj_points_scored"))
    for window_size in (1, 2, 4, 8, 16, 32)
)

HEAD_TO_HEAD_SQL = f"""{FOOTBALL_CTES}, earlier AS (
    SELECT g.game_id, home_team, away_team, points_scored - points_allowed AS margin,
        row_number() OVER (PARTITION BY g.game_id ORDER BY s.commence_time DESC, s.game_id DESC) AS age
    FROM fixtures g
    LEFT JOIN full_sides s ON s.team = home_team AND s.opponent = away_team AND s.commence_time < g.commence_time
)
SELECT game_id, home_team, away_team, count(margin) AS meetings, count(*) FILTER (margin > 0) AS home_team_wins,
    count(*) FILTER (margin < 0) AS away_team_wins, avg(margin) FILTER (age <= 4) AS recent_margin
FROM earlier GROUP BY ALL"""

SCHEDULE_STRENGTH_SQL = f"""{FOOTBALL_CTES}, season_ranks AS (
    SELECT season, team, {_ranks_sql("PARTITION BY season")} FROM full_sides GROUP BY season, team
), elsewhere AS (
    SELECT p.season, p.team, p.opponent, avg((sign(points_scored - points_allowed) + 1) / 2) AS share
    FROM (SELECT DISTINCT season, team, opponent FROM full_sides) p
    JOIN full_sides o ON o.season = p.season AND o.team = p.opponent AND o.opponent <> p.team
    GROUP BY ALL
)
SELECT s.season, s.team, count(*) FILTER (points_scored > points_allowed) AS wins,
    count(*) FILTER (points_scored < points_allowed) AS losses,
    count(*) FILTER (points_scored = points_allowed) AS draws,
    {format_list("avg({0}_rank) AS mean_opponent_{0}_rank", "offensive", "defensive")}, avg(share) AS opponent_win_share
FROM full_sides s
LEFT JOIN elsewhere USING (season, team, opponent)
JOIN season_ranks r ON r.season = s.season AND r.team = s.opponent
GROUP BY s.season, s.team"""


def _pregame_form_sql(venue: str) -> str:
    return f"""(
    SELECT game_id, avg({_SCORED}) AS {venue}_scored_form, avg({_ALLOWED}) AS {venue}_allowed_form
    FROM (
        SELECT g.game_id, as_of, opponent, points_scored, points_allowed
        FROM fixtures g JOIN full_sides s ON s.team = g.{venue}_team AND s.commence_time < as_of
        WHERE is_home_game = {venue == "home"}
        QUALIFY row_number() OVER (PARTITION BY g.game_id ORDER BY s.commence_time DESC, s.game_id DESC) <= 4
    ) recent JOIN daily r ON r.as_of = recent.as_of AND r.team = opponent
    GROUP BY game_id
)"""


PREGAME_FEATURES_SQL = f"""{FOOTBALL_CTES}, daily AS (
    SELECT as_of, team, {_ranks_sql("PARTITION BY as_of")}
    FROM (SELECT DISTINCT as_of FROM fixtures) days JOIN full_sides ON commence_time < as_of
    GROUP BY as_of, team
)
SELECT game_id, {format_list("h.{0}_rank AS home_{0}_rank", "offensive", "defensive")},
    {format_list("a.{0}_rank AS away_{0}_rank", "offensive", "defensive")},
    home_scored_form, home_allowed_form, away_scored_form, away_allowed_form
FROM fixtures g
LEFT JOIN daily h ON h.as_of = g.as_of AND h.team = home_team
LEFT JOIN daily a ON a.as_of = g.as_of AND a.team = away_team
LEFT JOIN {_pregame_form_sql("home")} home_form USING (game_id)
LEFT JOIN {_pregame_form_sql("away")} away_form USING (game_id)"""

MONTHLY_SNAPSHOTS_SQL = f"""{FOOTBALL_CTES}, seen AS (
    SELECT * FROM (SELECT DISTINCT last_day(commence_time) + 1 AS as_of FROM sides) months
    JOIN sides ON commence_time < as_of
), monthly AS (
    SELECT as_of, team, {_ranks_sql("PARTITION BY as_of")} FROM seen GROUP BY as_of, team
), forms AS (
    SELECT s.as_of, s.team, is_home_game, game_id, row_number() OVER w AS place,
        avg({_SCORED}) OVER w AS form_scored, avg({_ALLOWED}) OVER w AS form_allowed
    FROM seen s LEFT JOIN monthly r ON r.as_of = s.as_of AND r.team = s.opponent
    WINDOW w AS (PARTITION BY s.as_of, s.team, is_home_game {_ORDER} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT as_of, team, is_home_game,
    {format_list("arg_max({0}, place) FILTER ({0} IS NOT NULL) AS {0}", "game_id", "form_scored", "form_allowed")}
FROM forms GROUP BY as_of, team, is_home_game"""

START_TIMES_SQL = f"""
SELECT DISTINCT update_id, commence_time AS raw_time,
    CASE
        WHEN coalesce({stripped("commence_time")}, '') = '' THEN 'missing'
        WHEN parsed IS NULL THEN 'malformed'
        ELSE 'ok'
    END AS status,
    parsed AS start_utc
FROM (SELECT *, {parsed_time("commence_time")} AS parsed FROM nfl_game_updates)"""

MERGED_GAMES_SQL = f"""
SELECT game_id, {format_list("last({0} ORDER BY update_id NULLS FIRST) FILTER ({0} IS NOT NULL) AS {0}", *_FIELDS)},
    max(update_id) AS last_update_id
FROM (
    SELECT *, false AS is_deleted FROM nfl_games
    UNION ALL BY NAME
    SELECT * REPLACE ({parsed_time("commence_time")} AS commence_time) FROM nfl_game_updates
)
GROUP BY game_id HAVING NOT last(is_deleted ORDER BY update_id NULLS FIRST)"""

MERGED_SNAPSHOT_SQL = build_football_snapshot_sql(
    build_football_ctes(f"({MERGED_GAMES_SQL})")
)

SNAPSHOT_CHANGES_SQL = feature_changes(SNAPSHOT_SQL, MERGED_SNAPSHOT_SQL, _FEATURES)
