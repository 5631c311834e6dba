"""DuckDB reference queries for the context jobs."""

from panelcast.plans.shared_sql import (
    JOIN_DATED_DEFENSE,
    JOIN_LINES,
    JOIN_RATINGS,
    JOIN_SCHEDULE,
    LOGS,
    SLATE_COLUMNS,
    STAT_COLUMNS,
    comma_separated,
    number,
)

WITH_DATED_DEFENSE = f"""
    SELECT row_id, f.game_date, f.team, opp, f.targets, d.team AS team_def, {number("d.targets")} AS targets_def,
           {number("def_epa")} AS opp_def_epa_per_play, {number("yac_allowed")} AS opp_yac_allowed,
           pass_rank AS opp_pass_def_rank, run_rank AS opp_run_def_rank
    FROM {LOGS} f {JOIN_DATED_DEFENSE}"""

WITH_DEFENSE_RATINGS = f"""
    SELECT row_id, f.team, opp, d.team AS team_def, {number("epa_per_def_play")} AS opp_def_epa_per_play,
           {number("avg_yac")} AS opp_yac_allowed, rank_vs_pass AS opp_pass_def_rank, rush_rank
    FROM player_stats f {JOIN_RATINGS}"""

WITH_SCHEDULE = f"""
    SELECT row_id, f.game_id, f.game_date, f.season, f.week_no, g.season AS season_g, g.week_no AS week_no_g,
           home_team, away_team, {number("total")} AS game_total, {number("spread")} AS game_spread,
           {comma_separated(f"{number(name)} AS {name}" for name in ("pace", "plays", "weather_wind", "team_implied_total"))}
    FROM player_stats f {JOIN_SCHEDULE}"""

WITH_GAME_LINES = f"""
    SELECT row_id, player_id, f.game_id, game_date,
           {number("total")} AS game_total, {number("spread")} AS game_spread, {number("plays")} AS pace
    FROM player_stats f {JOIN_LINES}"""

_PLACEHOLDERS = (
    """opp_def_epa_per_play opp_yac_allowed opp_pass_def_rank opp_run_def_rank
                   game_total game_spread pace weather_wind""".split()
)

FILLED_LOGS = f"""
    SELECT row_id, coalesce(week_no, 0) AS week_no, {SLATE_COLUMNS},
           {comma_separated(f"coalesce({stat}, 0) AS {stat}" for stat in STAT_COLUMNS.split(", "))},
           coalesce(is_starter, 0) AS is_starter, {comma_separated(f"0::DOUBLE AS {name}" for name in _PLACEHOLDERS)}
    FROM {LOGS}"""

_SAME_DATE = "c.game_date IS NOT DISTINCT FROM f.game_date"
_MATCH_COUNTS = " UNION ALL ".join(
    f"SELECT season, '{table}' AS context_table, (SELECT count(*) FROM {table} c WHERE {join_condition}) AS n FROM player_stats f"
    for table, join_condition in {
        "team_defense": f"c.team IS NOT DISTINCT FROM f.opp AND {_SAME_DATE}",
        "defense_ratings": "c.team IS NOT DISTINCT FROM f.opp",
        "game_schedule": f"c.game_id IS NOT DISTINCT FROM f.game_id AND {_SAME_DATE}",
        "game_lines": "c.game_id IS NOT DISTINCT FROM f.game_id",
    }.items()
)

JOIN_AUDIT = f"""
    SELECT season, context_table, count(*) AS n_rows, count(*) FILTER (n = 0) AS n_unmatched,
           count(*) FILTER (n > 1) AS n_multiplied, sum(greatest(n, 1))::BIGINT AS n_rows_after
    FROM ({_MATCH_COUNTS}) GROUP BY ALL"""

DEFENSE_BY_DATE = f"""
    WITH plays AS (
        SELECT DISTINCT * REPLACE ({number("yards_gained")} AS yards_gained, {number("epa")} AS epa,
                                   {number("yards_after_catch")} AS yards_after_catch)
        FROM play_by_play WHERE def_team IS NOT NULL AND game_date IS NOT NULL AND play_type IN ('pass', 'run')),
    ratings AS (
        SELECT def_team AS team, game_date, count(*) AS n_plays, avg(epa) AS def_epa_per_play,
               sum(yards_after_catch) AS yac_total, avg(yards_gained) FILTER (play_type = 'pass') AS by_pass,
               avg(yards_gained) FILTER (play_type = 'run') AS by_run
        FROM plays GROUP BY ALL)
    SELECT * EXCLUDE (by_pass, by_run),
           if(by_pass IS NULL, NULL, rank() OVER (PARTITION BY game_date ORDER BY by_pass))::INT AS pass_yards_rank,
           if(by_run IS NULL, NULL, rank() OVER (PARTITION BY game_date ORDER BY by_run))::INT AS run_yards_rank
    FROM ratings"""

DEFENSE_BEFORE_DATE = f"""
    SELECT team, game_date, avg(def_epa_per_play) OVER earlier AS def_epa, avg(yac_total) OVER earlier AS yac_allowed
    FROM ({DEFENSE_BY_DATE})
    WINDOW earlier AS (PARTITION BY team ORDER BY game_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

YARDS_ALLOWED = f"""
    SELECT *, avg(rec_yards_allowed) OVER earlier AS rec_yards_prior5,
           avg(rush_yards_allowed) OVER earlier AS rush_yards_prior5
    FROM (SELECT opp AS team, game_id, game_date,
                 sum(rec_yards) AS rec_yards_allowed, sum(rush_yards) AS rush_yards_allowed
          FROM {LOGS} WHERE opp IS NOT NULL AND game_id IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

_ITERATION_CTES = comma_separated(
    f"""
    players{iteration} AS MATERIALIZED (
        SELECT player_id, sum(y - d) / (count(*) + 5) AS p FROM games JOIN teams{iteration - 1} USING (opp) GROUP BY ALL),
    teams{iteration} AS MATERIALIZED (
        SELECT opp, count(*) AS n, sum(y - p) / (count(*) + 5) AS d
        FROM games JOIN players{iteration} USING (player_id) GROUP BY ALL)"""
    for iteration in range(1, 11)
)

ADJUSTED_DEFENSE = f"""
    WITH games AS MATERIALIZED (
        SELECT player_id, opp, rec_yards - avg(rec_yards) OVER () AS y
        FROM {LOGS} WHERE player_id IS NOT NULL AND opp IS NOT NULL AND rec_yards IS NOT NULL),
    teams0 AS (SELECT DISTINCT opp, 0 AS d FROM games),
    {_ITERATION_CTES}
    SELECT opp AS team, n AS n_rows, d AS yards_effect FROM teams10"""
