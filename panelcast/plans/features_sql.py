"""DuckDB reference queries for the feature jobs."""

from panelcast.plans.shared_sql import (
    FEATURE_KEYS,
    FORM,
    FULL_CONTEXT,
    JOIN_DATED_DEFENSE,
    JOIN_LINES,
    JOIN_RATINGS,
    JOIN_SCHEDULE,
    NO_CONTEXT,
    SCOUT_LOGS,
    fill_zero_sql,
    form_columns,
    with_form,
)

DEFAULT_FEATURES = (
    f"SELECT row_id, {form_columns()}, {NO_CONTEXT}, {FEATURE_KEYS} FROM {FORM} f"
)

FEATURES_WITH_CONTEXT = f"""
    SELECT row_id, {form_columns()}, {FULL_CONTEXT}, {FEATURE_KEYS}
    FROM {FORM} f {JOIN_DATED_DEFENSE} {JOIN_SCHEDULE}"""

PREGAME_FEATURES = (
    f"SELECT row_id, {form_columns('pre_')}, {FEATURE_KEYS} FROM {FORM} f"
)

SCOUT_FEATURES = f"""
    SELECT line_id, {form_columns()}, {fill_zero_sql("plays")} AS pace, {fill_zero_sql("epa_per_def_play")} AS opp_def_epa_per_play,
           {fill_zero_sql("avg_yac")} AS opp_yac_allowed, {FEATURE_KEYS}
    FROM {with_form(SCOUT_LOGS, ties="line_id")} f {JOIN_RATINGS} {JOIN_LINES}"""

_ROUTES_X_SNAP = "coalesce(routes_roll3_mean * snap_pct_roll3_mean, 0) AS routes_x_snap"

INTERACTIONS = f"""
    SELECT row_id, player_id, f.game_id, {fill_zero_sql("team_implied_total")} AS team_implied_total,
           {fill_zero_sql("targets_roll3_mean * g.team_implied_total")} AS targets_x_team_total, {_ROUTES_X_SNAP}
    FROM {FORM} f {JOIN_SCHEDULE}"""

CUSTOM_FEATURES = f"""
    SELECT row_id, {fill_zero_sql("rec_yards_roll5_std")} AS rec_yards_roll5_std, {fill_zero_sql("targets_ewm3")} AS targets_ewm3,
           {_ROUTES_X_SNAP}, {fill_zero_sql("snaps")} AS snaps, {fill_zero_sql("total")} AS game_total,
           {fill_zero_sql("spread")} AS game_spread, coalesce(rank_vs_pass, 0)::DOUBLE AS opp_pass_def_rank, {FEATURE_KEYS}
    FROM {FORM} f {JOIN_RATINGS} {JOIN_SCHEDULE}"""

REFRESHED_FEATURES = f"""
    SELECT row_id, {form_columns()}, {FEATURE_KEYS},
           CASE WHEN loaded_at >= '2023-11-01' THEN 'new'
                WHEN player_id IS NULL THEN 'kept'
                WHEN max(loaded_at) OVER (PARTITION BY player_id ORDER BY game_no) >= '2023-11-01' THEN 'revised'
                ELSE 'kept' END AS status
    FROM {FORM} f"""
