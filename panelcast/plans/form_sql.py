"""DuckDB reference queries for the form jobs."""

from collections.abc import Sequence

from panelcast.plans.shared_sql import (
    FORM,
    FORM_FEATURES,
    LOGS,
    WIDTHS,
    WINDOW_STATS,
    comma_separated,
    with_form,
)


def _window_columns_sql(*suffixes: str, widths: Sequence[int] = WIDTHS) -> str:
    return comma_separated(
        stat + suffix.format(width)
        for width in widths
        for stat in WINDOW_STATS
        for suffix in suffixes
    )


GAME_NUMBERS = f"SELECT row_id, player_id, game_id, game_date, game_no FROM {FORM}"

ROLLING_MEANS = f"SELECT row_id, player_id, game_date, {_window_columns_sql('_roll{}_mean')} FROM {FORM}"

ROLLING_DEVIATIONS = f"SELECT row_id, player_id, game_date, {_window_columns_sql('_roll{}_std')} FROM {FORM}"

WEIGHTED_MEANS = (
    f"SELECT row_id, player_id, game_date, {_window_columns_sql('_ewm{}')} FROM {FORM}"
)

TEAM_FORM = f"""
    SELECT row_id, team, game_date, {_window_columns_sql("_roll{}_mean", "_roll{}_std", "_ewm{}", widths=(10, 50))}
    FROM {with_form(LOGS, group="team", widths=(10, 50))}"""

LATEST_FORM = f"""
    SELECT player_id, game_no AS n_rows, row_id, player_name, team, game_date, {comma_separated(FORM_FEATURES)}
    FROM {FORM} QUALIFY game_no = max(game_no) OVER (PARTITION BY player_id)"""
