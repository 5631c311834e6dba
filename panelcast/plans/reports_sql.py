"""DuckDB reference queries for the report jobs that produce exact results."""

from panelcast.plans.shared_sql import (
    FORM,
    FORM_FEATURES,
    LOGS,
    SLATE_FORM,
    WIDTHS,
    WINDOW_STATS,
    form_columns,
    number,
    with_form,
)


def _correlation_sql(label: str, feature: str) -> str:
    return number(f"corr(coalesce({label}, 0), coalesce({feature}, 0))")


QUALITY_ISSUE_COUNTS = f"""
    SELECT season, count(*) AS n_rows, count(*) - count(player_id) AS n_no_player,
           count(*) - count(game_id) AS n_no_game, count(*) - count(game_date) AS n_no_date,
           count(*) FILTER (sharing > 1) AS n_shared_label_key,
           count(*) - count({" + ".join(WINDOW_STATS)}) AS n_missing_stat,
           count(*) FILTER (least(targets, receptions, carries, rec_tds) < 0) AS n_negative_count
    FROM (SELECT *, count(*) OVER (PARTITION BY season, player_id, game_date) AS sharing FROM {LOGS})
    GROUP BY season"""

SEASON_OVERVIEW = """
    WITH bounds AS (
        SELECT season, (SELECT max(game_date) FROM player_stats WHERE season = s.season) AS last_stat_date,
               (SELECT min(game_date) FROM game_schedule WHERE season = s.season) AS first_game_date
        FROM (SELECT season FROM player_stats UNION SELECT season FROM game_schedule) s)
    SELECT *, (SELECT count(*) FROM player_stats WHERE season = b.season) AS n_stat_rows,
           (SELECT count(*) FROM game_schedule WHERE season = b.season) AS n_games,
           (SELECT count(*) FROM player_stats WHERE season = b.season AND game_date = last_stat_date) AS n_roster_rows,
           (SELECT count(*) FROM game_schedule WHERE season = b.season AND game_date > last_stat_date) AS n_future_games
    FROM bounds b"""

TARGET_PROFILES = " UNION ALL ".join(
    f"""SELECT '{target}' AS target, '{family}' AS model_type, {column != "NULL"} AS is_present,
               count(*) - count(x) AS n_missing, min(y) AS label_min, avg(y) AS label_mean, max(y) AS label_max
        FROM (SELECT {column}::DOUBLE AS x, coalesce(x, 0) AS y FROM {LOGS})"""
    for target, family, column in (
        ("rec_yards", "regression", "rec_yards"),
        ("Receptions", "poisson", "receptions"),
        ("rush_attempts", "poisson", "carries"),
        ("rec_tds", "poisson", "rec_tds"),
        ("snaps", "regression", "snaps"),
        ("is_starter", "classification", "is_starter"),
        ("has_td", "poisson", "NULL"),
        ("is_100_yards", "regression", "NULL"),
        ("has_catch", "classification", "NULL"),
    )
)

WINDOW_ERRORS = f"WITH form AS MATERIALIZED {FORM} " + " UNION ALL ".join(
    f"""SELECT '{stat}' AS stat, {width} AS width, '{method}' AS method, count({stat}) AS n_rows,
               avg(abs({stat} - coalesce(pre_{stat}_{suffix}, 0))) AS mae
        FROM form WHERE game_no > 1"""
    for stat in WINDOW_STATS
    for width in WIDTHS
    for method, suffix in (("mean", f"roll{width}_mean"), ("ewm", f"ewm{width}"))
)

LEAKAGE = f"WITH form AS MATERIALIZED {FORM} " + " UNION ALL ".join(
    f"""SELECT '{target}' AS target, '{feature}' AS feature,
               {_correlation_sql(target, feature)} AS corr_with_game,
               {_correlation_sql(target, "pre_" + feature)} AS corr_pregame
        FROM form"""
    for target in ("rec_yards", "receptions", "targets")
    for width in WIDTHS
    for feature in (f"{target}_roll{width}_mean", f"{target}_ewm{width}")
)

FEATURE_SHIFT = f"""
    WITH training AS (SELECT {form_columns()} FROM {with_form(f"(FROM {LOGS} WHERE season = 2023)")} f),
    scoring AS (SELECT {form_columns()} FROM {SLATE_FORM} f WHERE source = 'slate'),
    trained AS (
        SELECT name AS feature, avg(value) AS train_mean, stddev_samp(value) AS train_std
        FROM (UNPIVOT training ON COLUMNS(*)) GROUP BY ALL),
    scored AS (SELECT name AS feature, avg(value) AS slate_mean FROM (UNPIVOT scoring ON COLUMNS(*)) GROUP BY ALL)
    SELECT *, (slate_mean - train_mean) / nullif(train_std, 0) AS shift
    FROM unnest({FORM_FEATURES}) names(feature) LEFT JOIN trained USING (feature) LEFT JOIN scored USING (feature)"""
