"""DuckDB reference queries for the streaming jobs' output after a full table replay."""

from panelcast.plans.shared_sql import (
    FORM,
    JOIN_RATINGS,
    JOIN_SCHEDULE,
    LOGS,
    SLATE_COLUMNS,
    STAT_COLUMNS,
    fill_zero_sql,
)

INGESTED_LOGS = (
    f"SELECT row_id, season, {SLATE_COLUMNS}, {STAT_COLUMNS}, loaded_at FROM {LOGS}"
)

ROWS_WITH_CONTEXT = f"""
    SELECT row_id, player_id, f.game_id, opp, {fill_zero_sql("team_implied_total")} AS team_implied_total,
           {fill_zero_sql("pace")} AS pace, {fill_zero_sql("weather_wind")} AS weather_wind,
           {fill_zero_sql("epa_per_def_play")} AS opp_def_epa_per_play, {fill_zero_sql("avg_yac")} AS opp_yac_allowed
    FROM player_stats f {JOIN_RATINGS} {JOIN_SCHEDULE}"""

CURRENT_FORM = f"""
    SELECT player_id, game_no AS n_rows, max(game_date) OVER (PARTITION BY player_id) AS last_game_date,
           targets_roll5_mean, targets_ewm5, receptions_roll5_mean, receptions_ewm5,
           rec_yards_roll5_mean, rec_yards_ewm5
    FROM {FORM} QUALIFY game_no = max(game_no) OVER (PARTITION BY player_id)"""

WEEKLY_ERROR = f"""
    WITH forecasts AS (SELECT player_id, avg(receptions) AS forecast FROM {LOGS} WHERE season < 2023 GROUP BY ALL)
    SELECT date_trunc('week', game_date)::DATE AS week_start, count(*) AS n_rows,
           avg(abs(forecast - coalesce(receptions, 0))) AS mae, avg(forecast - coalesce(receptions, 0)) AS bias
    FROM {LOGS} JOIN forecasts USING (player_id)
    WHERE season = 2023 AND game_date IS NOT NULL AND forecast IS NOT NULL GROUP BY ALL"""
