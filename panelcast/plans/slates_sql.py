"""DuckDB reference queries for the slate jobs."""

from panelcast.plans.shared_sql import (
    FEATURE_KEYS,
    FULL_CONTEXT,
    HISTORY_AND_SLATE,
    JOIN_DATED_DEFENSE,
    JOIN_SCHEDULE,
    NO_CONTEXT,
    SEASON_AND_SLATE,
    SLATE_FORM,
    form_columns,
    comma_separated,
)

UPCOMING_GAMES = """
    WITH games AS (
        SELECT season, game_id, game_date, home_team, away_team,
               coalesce(game_date > (SELECT max(game_date) FROM player_stats s WHERE s.season = g.season), false)
                   AS ahead
        FROM game_schedule g)
    SELECT * EXCLUDE (ahead), if(ahead, 'future', 'fallback') AS reason FROM games
    WINDOW same_season AS (PARTITION BY season)
    QUALIFY if(bool_or(ahead) OVER same_season, ahead, game_date = min(game_date) OVER same_season)"""

RECENT_ROSTER = """
    SELECT row_id, season, player_id, player_name, game_date, team FROM player_stats
    QUALIFY game_date = max(game_date) OVER (PARTITION BY season)"""


def _slate_without_sampled_names(games_table: str, season: int) -> str:
    return f"""
        WITH roster AS (FROM ({RECENT_ROSTER}) WHERE season = {season}),
        listed AS (SELECT DISTINCT game_id, game_date, home_team, away_team FROM {games_table} WHERE season = {season}),
        ahead AS (FROM listed WHERE game_date > (SELECT max(game_date) FROM roster)),
        chosen AS (
            FROM ahead UNION ALL
            FROM listed WHERE game_date = (SELECT min(game_date) FROM listed) AND NOT EXISTS (FROM ahead)),
        games AS (
            SELECT game_id, game_date, home_team AS team, away_team AS opp,
                   CASE WHEN home_team IN (SELECT team FROM roster) THEN 'home'
                        WHEN away_team IN (SELECT team FROM roster) THEN 'away' ELSE 'sample' END AS source
            FROM chosen)
        SELECT player_id, player_name, g.*, row_id AS roster_row_id
        FROM games g JOIN roster r ON r.team = if(source = 'home', g.team, g.opp)
        UNION ALL
        SELECT NULL, NULL, g.*, NULL FROM games g JOIN (FROM roster LIMIT 3) ON source = 'sample'"""


# SQL cannot reproduce the random sample, so these two queries leave the player columns null on sampled rows.
SLATE_WITHOUT_SAMPLED_NAMES = _slate_without_sampled_names("game_schedule", 2023)
PLAYS_SLATE_WITHOUT_SAMPLED_NAMES = _slate_without_sampled_names("play_by_play", 2021)

TWO_SIDED_SLATE = """
    WITH stats AS (FROM player_stats WHERE season = 2023),
    latest AS (FROM stats QUALIFY game_date = max(game_date) OVER (PARTITION BY team)),
    rosters AS (
        FROM latest WHERE player_id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY team, player_id)),
    games AS (FROM game_schedule WHERE season = 2023 AND game_date > (SELECT max(game_date) FROM stats)),
    sides AS (
        SELECT game_id, game_date, home_team AS team, away_team AS opp, 'home' AS side FROM games
        UNION ALL SELECT game_id, game_date, away_team, home_team, 'away' FROM games)
    SELECT player_id, player_name, sides.* FROM sides JOIN rosters ON rosters.team = sides.team"""

FIRST_FUTURE_GAMES = """
    SELECT *, count(*) OVER (PARTITION BY player_id) - 1 AS n_dropped FROM next_games
    WHERE player_id IS NOT NULL AND game_date > (SELECT max(game_date) FROM player_stats WHERE season = 2023)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date, slate_id) = 1"""

HISTORY_WITH_SLATE = f"SELECT * FROM {HISTORY_AND_SLATE}"

SLATE_FEATURES = f"SELECT source, source_id, {form_columns()}, {NO_CONTEXT}, {FEATURE_KEYS} FROM {SLATE_FORM} f"

SLATE_FEATURES_WITH_CONTEXT = f"""
    SELECT source, source_id, {form_columns()}, {FULL_CONTEXT}, {FEATURE_KEYS}
    FROM {SLATE_FORM} f {JOIN_DATED_DEFENSE} {JOIN_SCHEDULE}"""

_REAL_GAMES = comma_separated(
    f"count(is_real) OVER (games ROWS BETWEEN {width - 1} PRECEDING AND 1 PRECEDING)::INT AS real_{width}"
    for width in (3, 5, 8)
)

HISTORY_DEPTH = f"""
    SELECT source_id AS slate_id, player_id, game_id, count(is_real) OVER games AS n_history, {_REAL_GAMES}
    FROM (SELECT *, CASE WHEN source = 'history' THEN player_id END AS is_real FROM {SEASON_AND_SLATE})
    WINDOW games AS (PARTITION BY player_id ORDER BY game_date NULLS LAST, source, source_id)
    QUALIFY source = 'slate'"""
