"""Jobs that join, audit and derive opponent and game context."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.names import DEFENSE_METRICS, SLATE_COLUMNS, STATS
from panelcast.functions.numbers import fill_missing_numeric
from panelcast.operators.context import (
    GAME_METRICS,
    add_context,
    add_defense_context,
    add_game_context,
    audit_context_joins,
    prepare_defense_join,
    prepare_games_join,
)
from panelcast.operators.defense import (
    adjusted_defense_effects,
    rate_defenses_before_date,
    rate_defenses_by_date,
    compute_rolling_yards_allowed,
)
from panelcast.sources.tables import read_logs, read_table


def join_defense_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the game logs to defense ratings on opponent and date, keeping all matches."""
    df = add_defense_context(
        read_logs(spark, data_dir), read_table(spark, data_dir, "team_defense")
    )
    return df.select(
        "row_id",
        "game_date",
        "team",
        "opp",
        "targets",
        "team_def",
        "targets_def",
        *DEFENSE_METRICS
    )


def join_defense_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the game logs to static defense ratings on opponent, keeping all matches."""
    df = add_defense_context(
        read_logs(spark, data_dir), read_table(spark, data_dir, "defense_ratings")
    )
    metric_cols = (
        "opp_def_epa_per_play",
        "opp_yac_allowed",
        "opp_pass_def_rank",
        "rush_rank",
    )
    return df.select("row_id", "team", "opp", "team_def", *metric_cols)


def join_game_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the game logs to the schedule on game and date to add expected points, pace and wind."""
    df = add_game_context(
        read_logs(spark, data_dir), read_table(spark, data_dir, "game_schedule")
    )
    game_cols = ("season_g", "week_no_g", "home_team", "away_team")
    metric_cols = (
        "game_total",
        "game_spread",
        "pace",
        "plays",
        "weather_wind",
        "team_implied_total",
    )
    return df.select(
        "row_id", "game_id", "game_date", "season", "week_no", *game_cols, *metric_cols
    )


def join_game_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the game logs to static betting lines on game, keeping all matches and using plays as pace."""
    df = add_game_context(
        read_logs(spark, data_dir), read_table(spark, data_dir, "game_lines")
    )
    return df.select(
        "row_id",
        "player_id",
        "game_id",
        "game_date",
        "game_total",
        "game_spread",
        "pace",
    )


def fill_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder context columns to the game logs and fill missing numeric values with 0."""
    df = fill_missing_numeric(add_context(read_logs(spark, data_dir), None, None))
    return df.select(
        "row_id",
        "week_no",
        *SLATE_COLUMNS,
        *STATS,
        "is_starter",
        *DEFENSE_METRICS,
        *GAME_METRICS
    )


def context_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stat rows that a join would leave unmatched or fan out, per season and context table."""
    join_preparers = {
        "team_defense": prepare_defense_join,
        "defense_ratings": prepare_defense_join,
        "game_schedule": prepare_games_join,
        "game_lines": prepare_games_join,
    }
    tables = {
        name: prepare_join(read_table(spark, data_dir, name))
        for name, prepare_join in join_preparers.items()
    }
    return audit_context_joins(read_logs(spark, data_dir), tables)


def defense_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-date defense ratings from play-by-play data, with column names the feature pipeline recognizes."""
    return rate_defenses_by_date(read_table(spark, data_dir, "play_by_play"))


def pregame_defense_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive point-in-time defense ratings from each team's previous five game dates to avoid leakage."""
    return rate_defenses_before_date(read_table(spark, data_dir, "play_by_play"))


def opponent_allowed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yards allowed per defense and game, with the rolling mean over the previous five games."""
    return compute_rolling_yards_allowed(read_logs(spark, data_dir))


def opponent_adjusted_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a static defense table of receiving yards allowed relative to each opponent's baseline."""
    return adjusted_defense_effects(read_logs(spark, data_dir)).withColumnRenamed(
        "effect", "yards_effect"
    )
