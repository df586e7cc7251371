"""DuckDB reference queries that the tests use to verify the output of the MLB jobs."""

from formguide.functions.sql import format_list, feature_changes, stripped

_STATS = (
    ("hits", "hits"),
    ("home_runs", "homers"),
    ("walks", "walks"),
    ("strikeouts", "strikeouts"),
)
_COUNTS = ("at_bats", "hits", "home_runs", "walks", "strikeouts")

_ERA = "9 * sum(earned_runs) / (sum(innings)::DOUBLE + 1e-6)"
_PRODUCTION = "(sum(hits) + 2 * sum(home_runs)) / (sum(at_bats) + 1e-6)"
_WEIGHT = "(1 + (15.5e0 - r.pitching_rank) / 15.5e0)"
_VENUE_AND_OPPONENT = """if(l.team = home_team, 'Home', 'Away') AS location,
        CASE l.team WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent"""


def build_baseball_ctes(
    games: str = "games", batters: str = "batter_stats", pitchers: str = "pitcher_stats"
) -> str:
    """Build a WITH clause defining the cleaned tables, overall ranks and per-game form history."""
    return f"""
WITH schedule AS (
    SELECT game_id, commence_time, h.team AS home_team, a.team AS away_team, home_score, away_score
    FROM {games} g
    LEFT JOIN mlb_aliases h ON h.raw_name = {stripped("g.home_team")}
    LEFT JOIN mlb_aliases a ON a.raw_name = {stripped("g.away_team")}
), kept AS (
    SELECT * FROM schedule WHERE home_team <> away_team
), batters AS (
    SELECT game_id, player_id, coalesce(a.team, '0') AS team, loaded_at, {format_list("coalesce({0}, 0) AS {0}", *_COUNTS)}
    FROM {batters} b LEFT JOIN mlb_aliases a ON a.raw_name = {stripped("b.team")}
), pitchers AS (
    SELECT game_id, player_id, coalesce(a.team, '0') AS team, loaded_at, coalesce(earned_runs, 0) AS earned_runs,
        if(NOT isnan(innings_pitched), innings_pitched, 0)::DECIMAL(18, 6) AS innings
    FROM {pitchers} p LEFT JOIN mlb_aliases a ON a.raw_name = {stripped("p.team")}
), pitching AS (
    SELECT team, sum(earned_runs)::BIGINT AS total_er, sum(innings)::DOUBLE AS total_ip, {_ERA} AS season_era,
        row_number() OVER (ORDER BY {_ERA}, team) AS pitching_rank
    FROM pitchers GROUP BY team
), hitting AS (
    SELECT team, sum(hits)::BIGINT AS total_hits, sum(home_runs)::BIGINT AS total_homers,
        sum(at_bats)::BIGINT AS total_at_bats, {_PRODUCTION} AS production_score,
        row_number() OVER (ORDER BY {_PRODUCTION} DESC, team) AS hitting_rank
    FROM batters GROUP BY team
), game_batters AS (
    SELECT *, {_VENUE_AND_OPPONENT} FROM batters l JOIN kept USING (game_id)
), game_pitchers AS (
    SELECT *, {_VENUE_AND_OPPONENT} FROM pitchers l JOIN kept USING (game_id)
), totals AS (
    SELECT game_id, l.team, location, opponent, home_team, away_team, commence_time, r.pitching_rank,
        {format_list("sum({0}) AS {0}, coalesce(sum({0}) * " + _WEIGHT + ", 0) AS total_adj_{1}", *_STATS)}
    FROM game_batters l LEFT JOIN pitching r ON r.team = l.opponent
    GROUP BY game_id, l.team, location, opponent, home_team, away_team, commence_time, r.pitching_rank
), history AS (
    SELECT *, row_number() OVER w AS place,
        {format_list("avg(total_adj_{1}) OVER w AS rolling_avg_adj_{1}", *_STATS)}
    FROM totals
    WINDOW w AS (
        PARTITION BY team, location ORDER BY commence_time NULLS LAST, game_id
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
    )
)"""


def build_baseball_snapshot_sql(ctes: str) -> str:
    """Build the snapshot query on top of a WITH clause from ``build_baseball_ctes``."""
    last_game_columns = [
        "game_id",
        "home_team",
        "away_team",
        *[f"total_adj_{stat}" for _, stat in _STATS],
    ]

    def build_venue_sql(location: str, suffix: str) -> str:
        aliases = [
            (name, f"{name}_{suffix}")
            for name in (*last_game_columns, "commence_time", "location")
        ]
        aliases += [
            (
                f"rolling_avg_adj_{stat}",
                f"rolling_avg_adj_{stat}_{location.lower()}_perf",
            )
            for _, stat in _STATS
        ]
        select_list = format_list(
            "arg_max({0}, place) FILTER ({0} IS NOT NULL) AS {1}", *aliases
        )
        return f"(SELECT team, {select_list} FROM history WHERE location = '{location}' GROUP BY team)"

    return f"{ctes}\nSELECT * FROM {build_venue_sql('Home', 'x')} h FULL JOIN {build_venue_sql('Away', 'y')} a USING (team)"


BASEBALL_CTES = build_baseball_ctes()

SNAPSHOT_SQL = build_baseball_snapshot_sql(BASEBALL_CTES)

PITCHING_RANKS_SQL = f"{BASEBALL_CTES} SELECT * FROM pitching"

HITTING_RANKS_SQL = f"{BASEBALL_CTES} SELECT * FROM hitting"

ORDERED_SCHEDULE_SQL = f"""{BASEBALL_CTES}
SELECT game_id, row_number() OVER (ORDER BY commence_time NULLS LAST, game_id) AS game_number,
    commence_time, home_team, away_team
FROM schedule"""

FORM_HISTORY_SQL = f"""{BASEBALL_CTES}
SELECT game_id, team, location, commence_time, {format_list("total_adj_{1}", *_STATS)}, {format_list("rolling_avg_adj_{1}", *_STATS)}
FROM history"""

FORM_BREAKDOWN_SQL = f"""{BASEBALL_CTES}
SELECT team, location, (max(place) OVER (PARTITION BY team, location) - place)::INT AS games_back,
    game_id, commence_time, opponent, pitching_rank,
    {format_list("{0}::BIGINT AS {0}", *_STATS)}, {format_list("total_adj_{1}", *_STATS)}
FROM history QUALIFY games_back BETWEEN 1 AND 10"""

ADJUSTED_BATTER_LINES_SQL = f"""{BASEBALL_CTES}
SELECT game_id, player_id, l.team, opponent, pitching_rank, {format_list("{0} * " + _WEIGHT + " AS adj_{0}", *_STATS)}
FROM (SELECT *, {_VENUE_AND_OPPONENT} FROM batters l LEFT JOIN kept USING (game_id)) l
LEFT JOIN pitching r ON r.team = l.opponent"""

_MATCHUP_FEATURES = f"{format_list('h.rolling_avg_adj_{1}_home_perf', *_STATS)}, {format_list('a.rolling_avg_adj_{1}_away_perf', *_STATS)}"

UPCOMING_MATCHUPS_SQL = f"""{BASEBALL_CTES}, published AS ({SNAPSHOT_SQL})
SELECT game_id, commence_time, home_team, away_team, {_MATCHUP_FEATURES},
    list_count([{_MATCHUP_FEATURES}]) = 8 AS is_complete
FROM schedule LEFT JOIN published h ON h.team = home_team LEFT JOIN published a ON a.team = away_team
WHERE home_score IS NULL AND away_score IS NULL"""

PITCHING_FORM_SQL = f"""{BASEBALL_CTES}, allowed AS (
    SELECT game_id, l.team, location, commence_time,
        coalesce(sum(earned_runs * (1 + (15.5e0 - hitting_rank) / 15.5e0)), 0) AS total_adj_earned_runs
    FROM game_pitchers l LEFT JOIN hitting r ON r.team = l.opponent GROUP BY ALL
)
SELECT team, location, count(*) OVER (PARTITION BY team, location) AS game_count, game_id, total_adj_earned_runs,
    avg(total_adj_earned_runs) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_avg_adj_earned_runs
FROM allowed
WINDOW w AS (PARTITION BY team, location ORDER BY commence_time NULLS LAST, game_id)
QUALIFY row_number() OVER w = game_count"""

BATTER_FORM_SQL = f"""{BASEBALL_CTES}, player_games AS (
    SELECT player_id, location, game_id, l.team, commence_time,
        {format_list("coalesce(sum({0} * " + _WEIGHT + "), 0) AS adj_{1}", *_STATS)}
    FROM game_batters l LEFT JOIN pitching r ON r.team = l.opponent
    WHERE player_id IS NOT NULL AND opponent IS NOT NULL GROUP BY ALL
)
SELECT player_id, location, team, count(*) OVER (PARTITION BY player_id, location) AS game_count, game_id,
    {format_list("avg(adj_{1}) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_avg_adj_{1}", *_STATS)}
FROM player_games
WINDOW w AS (PARTITION BY player_id, location ORDER BY commence_time NULLS LAST, game_id)
QUALIFY row_number() OVER w = game_count"""

ADJUSTED_LEADERS_SQL = f"""{BASEBALL_CTES}, seasons AS (
    SELECT year(commence_time)::INT AS season, l.team, player_id, sum(hits)::BIGINT AS season_hits,
        coalesce(sum(hits * {_WEIGHT}), 0) AS adj_hits, coalesce(sum(hits * (31 - pitching_rank)), 0) AS exact
    FROM game_batters l LEFT JOIN pitching r ON r.team = l.opponent
    WHERE player_id IS NOT NULL AND opponent IS NOT NULL AND commence_time IS NOT NULL GROUP BY ALL
)
SELECT season, team, row_number() OVER (PARTITION BY season, team ORDER BY exact DESC, player_id) AS leader_rank,
    player_id, season_hits AS hits, adj_hits
FROM seasons QUALIFY leader_rank <= 5"""

PITCHER_WORKLOAD_SQL = f"""{BASEBALL_CTES}, appearances AS (
    SELECT player_id, game_id, commence_time, max(3 * floor(innings) + innings % 1 * 10)::BIGINT AS outs
    FROM pitchers JOIN schedule USING (game_id)
    WHERE player_id IS NOT NULL AND commence_time IS NOT NULL GROUP BY ALL
)
SELECT a.player_id, a.game_id, a.outs,
    count(*) FILTER (b.commence_time >= a.commence_time - INTERVAL 168 HOUR) AS prior_games,
    coalesce(sum(b.outs) FILTER (b.commence_time >= a.commence_time - INTERVAL 168 HOUR), 0)::BIGINT AS prior_outs,
    (a.commence_time::DATE - max(b.commence_time)::DATE)::INT AS rest_days
FROM appearances a LEFT JOIN appearances b ON a.player_id = b.player_id AND b.commence_time < a.commence_time
GROUP BY a.player_id, a.game_id, a.outs, a.commence_time"""

SEASON_RANKS_SQL = f"""{BASEBALL_CTES}, seasons AS (
    SELECT game_id, year(commence_time)::INT AS season FROM schedule WHERE commence_time IS NOT NULL
), ranked AS (
    SELECT * FROM (
        SELECT season, team, {_ERA} AS season_era,
            row_number() OVER (PARTITION BY season ORDER BY {_ERA}, team) AS pitching_rank
        FROM pitchers JOIN seasons USING (game_id) GROUP BY season, team
    ) p FULL JOIN (
        SELECT season, team, {_PRODUCTION} AS production_score,
            row_number() OVER (PARTITION BY season ORDER BY {_PRODUCTION} DESC, team) AS hitting_rank
        FROM batters JOIN seasons USING (game_id) GROUP BY season, team
    ) h USING (season, team)
)
SELECT a.season, a.team, a.season_era, a.production_score, a.pitching_rank, a.hitting_rank,
    b.pitching_rank - a.pitching_rank AS pitching_rank_gain, b.hitting_rank - a.hitting_rank AS hitting_rank_gain
FROM ranked a LEFT JOIN ranked b ON a.team = b.team AND b.season = a.season - 1"""

DAILY_PITCHING_RANKS_SQL = f"""{BASEBALL_CTES}
SELECT as_of, team, sum(earned_runs)::BIGINT AS total_er, sum(innings)::DOUBLE AS total_ip, {_ERA} AS era,
    row_number() OVER (PARTITION BY as_of ORDER BY {_ERA}, team) AS pitching_rank
FROM (SELECT DISTINCT commence_time::DATE AS as_of FROM schedule) days
JOIN (
    SELECT team, commence_time::DATE AS played_on, sum(earned_runs) AS earned_runs, sum(innings) AS innings
    FROM pitchers JOIN schedule USING (game_id) GROUP BY ALL
) lines ON played_on < as_of
GROUP BY as_of, team"""


def _pregame_form_sql(side: str) -> str:
    return f"""(
    SELECT game_id, {format_list("avg(adj_{1}) AS " + side + "_{1}_form", *_STATS)}
    FROM (
        SELECT g.game_id, {format_list("adj_{1}", *_STATS)}
        FROM timed g JOIN weighted t ON t.team = g.{side}_team AND t.played_on < g.as_of
        WHERE lower(t.location) = '{side}'
        QUALIFY row_number() OVER (PARTITION BY g.game_id ORDER BY t.commence_time DESC, t.game_id DESC) <= 10
    ) GROUP BY game_id
)"""


PREGAME_FEATURES_SQL = f"""{BASEBALL_CTES}, timed AS (
    SELECT *, commence_time::DATE AS as_of FROM kept WHERE commence_time IS NOT NULL
), daily AS (
    SELECT as_of, team, row_number() OVER (PARTITION BY as_of ORDER BY {_ERA}, team) AS pitching_rank
    FROM (SELECT DISTINCT as_of FROM timed) days
    JOIN (
        SELECT team, commence_time::DATE AS played_on, sum(earned_runs) AS earned_runs, sum(innings) AS innings
        FROM game_pitchers WHERE opponent IS NOT NULL GROUP BY ALL
    ) lines ON played_on < as_of
    GROUP BY as_of, team
), weighted AS (
    SELECT game_id, t.team, location, commence_time, commence_time::DATE AS played_on,
        {format_list("coalesce({0} * " + _WEIGHT + ", 0) AS adj_{1}", *_STATS)}
    FROM totals t LEFT JOIN daily r ON r.team = t.opponent AND r.as_of = t.commence_time::DATE
    WHERE opponent IS NOT NULL
)
SELECT game_id, h.pitching_rank AS home_pitching_rank, a.pitching_rank AS away_pitching_rank,
    {format_list("home_{1}_form", *_STATS)}, {format_list("away_{1}_form", *_STATS)}
FROM timed g
LEFT JOIN daily h ON h.as_of = g.as_of AND h.team = home_team
LEFT JOIN daily a ON a.as_of = g.as_of AND a.team = away_team
LEFT JOIN {_pregame_form_sql("home")} home_form USING (game_id)
LEFT JOIN {_pregame_form_sql("away")} away_form USING (game_id)"""

VENUE_SPLITS_SQL = f"""{BASEBALL_CTES}, lines AS (
    SELECT *, year(commence_time)::VARCHAR AS season
    FROM game_batters WHERE opponent IS NOT NULL AND commence_time IS NOT NULL
)
SELECT {format_list("coalesce(lines.{0}, 'all') AS {0}", "season", "team", "location")}, count(DISTINCT game_id) AS game_count,
    {format_list("sum({0})::BIGINT AS {0}", *_COUNTS)}, {_PRODUCTION} AS production_score
FROM lines GROUP BY CUBE (lines.season, lines.team, lines.location) HAVING count(*) > 0"""

FITTED_OPPONENT_WEIGHTS_SQL = f"""{BASEBALL_CTES}, fits AS (
    SELECT stat, count(x) AS observation_count,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS midpoint_total,
        if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
    FROM (SELECT unnest([{format_list("'{0}'", *_STATS)}]) AS stat) stats
    LEFT JOIN (
        SELECT unnest([{format_list("'{0}'", *_STATS)}]) AS stat, unnest([{format_list("{0}", *_STATS)}]) AS y,
            pitching_rank - 15.5e0 AS x
        FROM totals WHERE pitching_rank IS NOT NULL
    ) observations USING (stat)
    GROUP BY stat
)
SELECT *, {format_list("midpoint_total / nullif(midpoint_total + slope * ({0} - 15.5e0), 0) AS weight_rank_{0}", 1, 30)}
FROM fits"""

CORRECTED_BATTER_LINES_SQL = f"""
WITH winners AS (
    SELECT * FROM batter_corrections
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY correction_id DESC) = 1
)
SELECT game_id, team, player_id, {format_list("{0}", *_COUNTS)}, loaded_at, correction_id FROM winners
UNION ALL
SELECT game_id, team, player_id, {format_list("{0}", *_COUNTS)}, loaded_at, NULL
FROM batter_stats ANTI JOIN winners USING (game_id, player_id)"""

SNAPSHOT_CHANGES_SQL = feature_changes(
    SNAPSHOT_SQL,
    build_baseball_snapshot_sql(
        build_baseball_ctes(batters=f"({CORRECTED_BATTER_LINES_SQL})")
    ),
    [
        f"rolling_avg_adj_{stat}_{venue}_perf"
        for venue in ("home", "away")
        for _, stat in _STATS
    ],
)
