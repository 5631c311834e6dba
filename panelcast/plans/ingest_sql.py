"""DuckDB reference queries for the ingest jobs."""

from panelcast.plans.shared_sql import (
    LOGS,
    SCOUT_DATES,
    SCOUT_LOGS,
    SLATE_COLUMNS,
    STAT_COLUMNS,
    comma_separated,
    number,
)


def _numeric_columns_sql(column_names: str) -> str:
    return comma_separated(f"{number(name)} AS {name}" for name in column_names.split())


SEASON_STATS = f"""
    SELECT * REPLACE (
        {_numeric_columns_sql("targets receptions receiving_yards receiving_tds carries rushing_yards snap_count snap_pct routes")})
    FROM player_stats WHERE season = 2023"""

SEASON_PLAYS = f"""
    SELECT * REPLACE ({_numeric_columns_sql("yards_gained yards_after_catch epa")}) FROM play_by_play WHERE season = 2023"""

GAMES_IN_PLAYS = (
    "SELECT DISTINCT game_id, game_date, home_team, away_team FROM play_by_play"
)

PUBLISHED_OR_DERIVED_SCHEDULE = f"""
    SELECT season, 'schedule' AS source, game_id, game_date, home_team, away_team,
           {_numeric_columns_sql("total spread pace plays weather_wind team_implied_total")}
    FROM game_schedule
    UNION ALL BY NAME
    SELECT DISTINCT season, 'plays' AS source, game_id, game_date, home_team, away_team
    FROM play_by_play WHERE season NOT IN (SELECT season FROM game_schedule)"""

PARSED_DATES = f"SELECT line_id, game_date AS raw_date, parsed AS game_date, status FROM {SCOUT_DATES}"

NORMALIZED_SCOUT_FEED = f"SELECT * FROM {SCOUT_LOGS}"

MERGED_FEEDS = f"""
    SELECT 'main' AS source, row_id AS source_id, {SLATE_COLUMNS}, {STAT_COLUMNS} FROM {LOGS}
    UNION ALL
    SELECT 'scout', line_id, {SLATE_COLUMNS}, {STAT_COLUMNS}
    FROM {SCOUT_LOGS} ANTI JOIN player_stats USING (player_id, game_id)
    WHERE player_id IS NOT NULL AND game_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY player_id, game_id)"""

LATEST_LINES = f"""
    SELECT row_id, season, {SLATE_COLUMNS}, {STAT_COLUMNS}, loaded_at FROM {LOGS}
    WHERE player_id IS NOT NULL AND game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY loaded_at DESC, row_id DESC) = 1"""

STATS_AFTER_RELOAD = f"""
    SELECT row_id, season, player_id, game_id, game_date, {_numeric_columns_sql("targets receptions receiving_yards")}, loaded_at
    FROM player_stats WHERE season = 2023 OR loaded_at < '2023-11-01'"""
