"""Jobs that compute form features over each player's or team's game history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.names import WINDOW_STATS
from panelcast.operators.windows import (
    DEFAULT_WIDTHS,
    WindowFeature,
    add_window_features,
    latest_window_features,
    get_feature_names,
    build_window_features,
)
from panelcast.sources.tables import read_logs


def player_game_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each player's stat rows in date order."""
    df = read_logs(spark, data_dir).select(
        "row_id", "player_id", "game_id", "game_date"
    )
    return add_window_features(df, [], position="game_no")


def rolling_means(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Compute each stat's rolling mean per player, including the current game."""
    return _compute_form_by_group(
        read_logs(spark, data_dir), "player_id", build_window_features(["mean"], widths)
    )


def rolling_deviations(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Compute each stat's rolling sample standard deviation per player."""
    return _compute_form_by_group(
        read_logs(spark, data_dir), "player_id", build_window_features(["std"], widths)
    )


def weighted_means(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Compute each stat's exponentially weighted mean over the player's full history."""
    return _compute_form_by_group(
        read_logs(spark, data_dir), "player_id", build_window_features(["ewm"], spans)
    )


def rolling_features_by_team(
    spark: SparkSession,
    data_dir: str,
    group_col: str = "team",
    widths: Sequence[int] = (10, 50),
) -> DataFrame:
    """Compute rolling mean, standard deviation and EWM features over stat rows partitioned by ``group_col``."""
    return _compute_form_by_group(
        read_logs(spark, data_dir),
        group_col,
        build_window_features(["mean", "std", "ewm"], widths),
    )


def latest_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest stat row, with rolling and weighted means that include that row."""
    features = build_window_features()
    latest_row_cols = ("row_id", "player_name", "team", "game_date")
    logs = read_logs(spark, data_dir).select(
        "player_id", *latest_row_cols, *WINDOW_STATS
    )
    return latest_window_features(logs, features).select(
        "player_id", "n_rows", *latest_row_cols, *get_feature_names(features)
    )


def _compute_form_by_group(
    logs: DataFrame, group_col: str, features: Sequence[WindowFeature]
) -> DataFrame:
    df = logs.select("row_id", group_col, "game_date", *WINDOW_STATS)
    return add_window_features(df, features, group_col).drop(*WINDOW_STATS)
