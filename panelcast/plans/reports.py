"""Jobs that profile the game logs and run feature diagnostics before modeling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.targets import DEFAULT_TARGETS, infer_family
from panelcast.operators import diagnostics, profiles
from panelcast.operators.features import build_feature_table
from panelcast.operators.schedule import season_overview
from panelcast.operators.upcoming import features_for_slate
from panelcast.plans.defaults import SEASON
from panelcast.plans.features import FORM_FEATURES
from panelcast.sources.seasons import load_season
from panelcast.sources.tables import read_logs, read_table

CANDIDATE_TARGETS = (
    "rec_yards",
    "Receptions",
    "rush_attempts",
    "rec_tds",
    "snaps",
    "is_starter",
    "has_td",
    "is_100_yards",
    "has_catch",
)


def stat_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the game logs that affect windows, labels or training, per season."""
    return profiles.count_quality_issues(read_logs(spark, data_dir))


def season_bounds_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each season's last stat date, first scheduled date, and row and game counts."""
    return season_overview(
        read_logs(spark, data_dir), read_table(spark, data_dir, "game_schedule")
    )


def route_targets(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = CANDIDATE_TARGETS
) -> DataFrame:
    """Infer each target's model family from its name and profile its training labels."""
    families = {target: infer_family(target) for target in targets}
    return profiles.profile_labels(
        read_table(spark, data_dir, "player_stats"), families
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each stat by season and position."""
    return profiles.stat_quantiles(read_logs(spark, data_dir), by=["season", "pos"])


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player, game and team counts in the game logs, per season and overall."""
    return profiles.estimate_panel_size(read_logs(spark, data_dir))


def window_width_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each window width and averaging method as a forecast of a player's next-game stats."""
    return diagnostics.compare_windows(read_logs(spark, data_dir))


def label_leakage_report(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Measure the target leakage caused by including the current game in the default features."""
    return diagnostics.measure_leakage(read_logs(spark, data_dir), targets)


def train_slate_feature_shift(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Measure drift in each form feature between a season's training data and the scoring slate."""
    stats = load_season(spark, data_dir, "player_stats", season)
    slate = read_table(spark, data_dir, "next_games")
    training = build_feature_table(stats, feature_cols=FORM_FEATURES)
    scoring = features_for_slate(
        stats, slate, feature_cols=FORM_FEATURES, slate_only=True
    )
    return diagnostics.measure_feature_shift(training.rows, scoring.rows, FORM_FEATURES)
