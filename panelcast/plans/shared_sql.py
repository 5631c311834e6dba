"""DuckDB SQL fragments shared by several jobs' queries, written for clarity and correctness rather than speed."""

from collections.abc import Iterable, Sequence

WINDOW_STATS = (
    "targets",
    "receptions",
    "rec_yards",
    "carries",
    "rush_yards",
    "snap_pct",
    "routes",
)
WIDTHS = (3, 5, 8)

SLATE_COLUMNS = "player_id, player_name, game_id, game_date, team, opp"
STAT_COLUMNS = "targets, receptions, rec_yards, rec_tds, carries, rush_yards, snaps, snap_pct, routes"
FEATURE_KEYS = "f.player_id, f.game_id, f.game_date, f.player_name"
NO_CONTEXT = ", ".join(
    f"0::DOUBLE AS {name}"
    for name in ("pace", "weather_wind", "opp_def_epa_per_play", "opp_yac_allowed")
)

FORM_FEATURES = [
    name
    for width in WIDTHS
    for stat in WINDOW_STATS
    for name in (f"{stat}_roll{width}_mean", f"{stat}_ewm{width}")
]


def number(column: str) -> str:
    """Return a SQL expression that converts NaN to null."""
    return f"if(isnan({column}), NULL, {column})"


def fill_zero_sql(column: str) -> str:
    """Return a SQL expression that replaces null and NaN with 0 and casts to double."""
    return f"coalesce({number(column)}, 0)::DOUBLE"


def comma_separated(parts: Iterable[str]) -> str:
    """Join SQL fragments with commas."""
    return ", ".join(parts)


def with_form(
    relation: str,
    group: str = "player_id",
    ties: str = "row_id",
    widths: Sequence[int] = WIDTHS,
) -> str:
    """Build a subquery that adds ``game_no``, rolling means, standard deviations and EWMAs to ``relation``.

    The added columns are null when ``group`` is null. Each mean also has a ``pre_`` version, lagged by one row.
    """
    stat_widths = [(stat, width) for width in widths for stat in WINDOW_STATS]

    def build_ewm_update(stat: str, width: int) -> str:
        alpha = f"(2::DOUBLE / {width + 1})"
        prev_ewm = f"w.{stat}_ewm{width}"
        decay = f"pow(1 - {alpha}, w.{stat}_gap + 1)"
        return f"coalesce(({decay} * {prev_ewm} + {alpha} * n.{stat}) / ({decay} + {alpha}), n.{stat}, {prev_ewm})"

    def build_window_columns(stat: str, width: int) -> str:
        frame = f"(games ROWS {width - 1} PRECEDING)"
        ewm = f"{stat}_ewm{width}"
        return f"""
            avg({stat}) OVER {frame} AS {stat}_roll{width}_mean,
            coalesce(stddev_samp({stat}) OVER {frame}, 0) AS {stat}_roll{width}_std,
            avg({stat}) OVER (games ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING) AS pre_{stat}_roll{width}_mean,
            {ewm}, lag({ewm}) OVER games AS pre_{ewm}"""

    return f"""(
        WITH RECURSIVE given AS MATERIALIZED (FROM {relation}),
        numbered AS MATERIALIZED (
            SELECT {ties}, {group} AS series, {comma_separated(WINDOW_STATS)},
                   row_number() OVER (PARTITION BY {group} ORDER BY game_date NULLS LAST, {ties}) AS game_no
            FROM given WHERE {group} IS NOT NULL),
        walk AS (
            SELECT DISTINCT series, 0::BIGINT AS game_no,
                   {comma_separated(f"0 AS {stat}_gap" for stat in WINDOW_STATS)},
                   {comma_separated(f"NULL::DOUBLE AS {stat}_ewm{width}" for stat, width in stat_widths)}
            FROM numbered
            UNION ALL
            SELECT n.series, n.game_no,
                   {comma_separated(f"if(n.{stat} IS NULL, w.{stat}_gap + 1, 0)" for stat in WINDOW_STATS)},
                   {comma_separated(build_ewm_update(*pair) for pair in stat_widths)}
            FROM walk w JOIN numbered n ON n.series = w.series AND n.game_no = w.game_no + 1),
        form AS (
            SELECT {ties}, game_no, {comma_separated(build_window_columns(*pair) for pair in stat_widths)}
            FROM numbered JOIN walk USING (series, game_no)
            WINDOW games AS (PARTITION BY series ORDER BY game_no))
        FROM given LEFT JOIN form USING ({ties}))"""


def form_columns(prefix: str = "") -> str:
    """Build the select list for the 42 default form features of table alias ``f``, filling nulls with 0."""
    return comma_separated(
        f"coalesce(f.{prefix}{name}, 0) AS {name}" for name in FORM_FEATURES
    )


LOGS = f"""(
    SELECT row_id, season, week_no, pos, {SLATE_COLUMNS}, is_starter, loaded_at,
           {number("targets")} AS targets, {number("receptions")} AS receptions,
           {number("receiving_yards")} AS rec_yards, {number("receiving_tds")} AS rec_tds,
           {number("carries")} AS carries, {number("rushing_yards")} AS rush_yards,
           {number("snap_count")} AS snaps, {number("snap_pct")} AS snap_pct, {number("routes")} AS routes
    FROM player_stats)"""

FORM = with_form(LOGS)

SCOUT_DATES = r"""(
    SELECT *,
           CASE WHEN coalesce(bare, '') = '' THEN 'missing' WHEN parsed IS NULL THEN 'invalid' ELSE 'ok' END AS status
    FROM (
        SELECT *, trim(game_date, ' ') AS bare,
               try_strptime(bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y']) AS guess,
               regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d\d/\d\d/\d{4}')
                   AS shaped,
               CASE WHEN shaped AND year(guess) BETWEEN 1678 AND 2261 THEN guess END AS parsed
        FROM scout_stats))"""

SCOUT_LOGS = f"""(
    SELECT line_id, gsis_id AS player_id, player AS player_name, game_id, parsed AS game_date, team, opp,
           targets::DOUBLE AS targets, rec::DOUBLE AS receptions, rec_yards::DOUBLE AS rec_yards, 0::DOUBLE AS rec_tds,
           rush_att::DOUBLE AS carries, rush_yards::DOUBLE AS rush_yards, snap_cnt::DOUBLE AS snaps,
           {number("snap_percent")} AS snap_pct, 0::DOUBLE AS routes, scout_note
    FROM {SCOUT_DATES} WHERE status <> 'invalid')"""

HISTORY_AND_SLATE = f"""(
    SELECT 'history' AS source, row_id AS source_id, season, {SLATE_COLUMNS}, {STAT_COLUMNS} FROM {LOGS}
    UNION ALL BY NAME
    SELECT 'slate' AS source, slate_id AS source_id, {SLATE_COLUMNS} FROM next_games)"""

SEASON_AND_SLATE = f"(FROM {HISTORY_AND_SLATE} WHERE season = 2023 OR source = 'slate')"

SLATE_FORM = f"""(
    FROM {with_form(SEASON_AND_SLATE, ties="source, source_id")} WHERE game_id IN (SELECT game_id FROM next_games))"""

PAIRS = f"""(
    SELECT f.row_id, l.row_id AS label_row_id, f.player_id, f.game_date,
           coalesce(l.rec_yards, 0) AS rec_yards, coalesce(l.receptions, 0) AS receptions,
           coalesce(l.targets, 0) AS targets, coalesce(l.is_starter, 0)::DOUBLE AS is_starter
    FROM player_stats f JOIN {LOGS} l
      ON f.player_id IS NOT DISTINCT FROM l.player_id AND f.game_date IS NOT DISTINCT FROM l.game_date)"""

FOLDED_PAIRS = f"""(
    SELECT *, CASE WHEN seq >= n - 5 * (n // 6) THEN 4 - (n - 1 - seq) // (n // 6) END::INT AS fold
    FROM (SELECT *, row_number() OVER (ORDER BY game_date NULLS LAST, row_id, label_row_id) - 1 AS seq,
                 count(*) OVER () AS n
          FROM {PAIRS}))"""

# Context join clauses. Each expects the stats table to be aliased as f.
JOIN_DATED_DEFENSE = """
    LEFT JOIN team_defense d ON d.team IS NOT DISTINCT FROM f.opp AND d.game_date IS NOT DISTINCT FROM f.game_date"""
JOIN_RATINGS = "LEFT JOIN defense_ratings d ON d.team IS NOT DISTINCT FROM f.opp"
JOIN_SCHEDULE = "LEFT JOIN game_schedule g ON g.game_id = f.game_id AND g.game_date IS NOT DISTINCT FROM f.game_date"
JOIN_LINES = "LEFT JOIN game_lines g ON g.game_id IS NOT DISTINCT FROM f.game_id"

# Context features from the dated defense table and the schedule.
FULL_CONTEXT = f"""
    {fill_zero_sql("team_implied_total")} AS team_implied_total, {fill_zero_sql("pace")} AS pace,
    {fill_zero_sql("weather_wind")} AS weather_wind, {fill_zero_sql("def_epa")} AS opp_def_epa_per_play,
    {fill_zero_sql("yac_allowed")} AS opp_yac_allowed"""
