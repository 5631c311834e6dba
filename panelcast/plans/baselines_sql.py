"""DuckDB reference queries for the baseline forecasts and their metrics over explicit feature-label pairs."""

from panelcast.plans.shared_sql import FOLDED_PAIRS, LOGS


def _trailing_mean_sql(stat: str, n_games: int) -> str:
    return f"""
        CASE WHEN player_id IS NOT NULL THEN avg({stat}) OVER (
            PARTITION BY player_id ORDER BY game_date NULLS LAST, row_id
            ROWS BETWEEN {n_games} PRECEDING AND 1 PRECEDING) END"""


def _auc_sql(relation: str, group_col: str) -> str:
    """Build a query that computes ROC AUC per group from the midranks of the positive examples."""
    return f"""
        SELECT {group_col}, count(*) FILTER (hit) AS n_positive, count(*) FILTER (NOT hit) AS n_negative,
               (sum(place) FILTER (hit) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT {group_col}, is_starter IS NOT DISTINCT FROM 1 AS hit,
                     (rank() OVER by_score + count(*) OVER by_score) / 2 AS place
              FROM {relation} WINDOW by_score AS (PARTITION BY {group_col} ORDER BY score))
        WHERE {group_col} IS NOT NULL GROUP BY {group_col}"""


EXPORTED_FORECASTS = f"""
    SELECT row_id, nullif(player_id, '') AS player_id, nullif(player_name, '') AS player_name,
           nullif(game_id, '') AS game_id, game_date,
           if(caught < 0, 0, caught) AS pred_rec_yards, if(run < 0, 0, run) AS pred_rush_yards
    FROM (SELECT *, {_trailing_mean_sql("rec_yards", 3)} AS caught, {_trailing_mean_sql("rush_yards", 3)} AS run FROM {LOGS})"""

FORECAST_PREVIEW = f"""
    SELECT slate_id, player_id, player_name, game_id, game_date, greatest(average, 0) AS pred_rec_yards
    FROM next_games
    LEFT JOIN (SELECT player_id, avg(rec_yards) AS average FROM {LOGS} WHERE season = 2023 GROUP BY ALL)
        USING (player_id)
    ORDER BY player_id NULLS LAST, game_date NULLS LAST, slate_id LIMIT 5"""

FOLD_MAE = " UNION ALL ".join(
    f"""SELECT '{target}' AS target, fold, count(*) AS n_valid, avg(abs({target} - coalesce(forecast, 0))) AS mae
        FROM {FOLDED_PAIRS} JOIN (SELECT row_id, {_trailing_mean_sql(target, 3)} AS forecast FROM {LOGS}) USING (row_id)
        WHERE fold IS NOT NULL GROUP BY fold"""
    for target in ("rec_yards", "receptions", "targets")
)

_LAST_SNAP_SHARE = f"(SELECT row_id, coalesce({_trailing_mean_sql('snap_pct', 1)}, 0) AS score FROM {LOGS})"

FOLD_AUC = _auc_sql(f"{FOLDED_PAIRS} JOIN {_LAST_SNAP_SHARE} USING (row_id)", "fold")

FOLD_SUMMARY = f"""
    SELECT target, 5 AS n_folds, avg(mae) AS cv_mae, NULL::DOUBLE AS cv_auc FROM ({FOLD_MAE}) GROUP BY target
    UNION ALL
    SELECT 'is_starter', 5, NULL, if(count(auc) = 5, avg(auc), NULL) FROM ({FOLD_AUC})"""

EXACT_SEASON_AUC = _auc_sql(
    f"(SELECT *, coalesce({_trailing_mean_sql('snap_pct', 5)}, 0) AS score FROM {LOGS})",
    "season",
)
