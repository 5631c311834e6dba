"""Jobs that export and evaluate baseline forecasts based on each player's recent averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from panelcast.functions.names import IDENTIFIERS, LABEL_KEYS
from panelcast.functions.numbers import clip_negative, fill_missing_numeric
from panelcast.models.scoring import first_predictions
from panelcast.models.targets import DEFAULT_TARGETS
from panelcast.operators import metrics
from panelcast.operators.baselines import player_averages, trailing_forecast
from panelcast.operators.folds import ALWAYS_TRAINING, assign_folds
from panelcast.operators.joins import join_null_safe, semi_join
from panelcast.operators.labels import WEIGHT, Examples, Labels, label_column_name
from panelcast.operators.windows import add_window_features, get_feature_names
from panelcast.plans.defaults import SEASON
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.seasons import load_logs
from panelcast.sources.tables import read_logs, read_table
from panelcast.workspace import make_unique_path

STARTER = "is_starter"

# Numeric targets use the mean of the previous three games; starter status is scored by the previous snap share.
BASELINES = {
    **{target: trailing_forecast(target, games=3) for target in DEFAULT_TARGETS},
    STARTER: trailing_forecast("snap_pct", games=1),
}


def write_predictions_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trailing three-game yardage forecasts for every row to CSV, then read them back."""
    stats = ("rec_yards", "rush_yards")
    forecasts = [trailing_forecast(stat, games=3) for stat in stats]
    df = add_window_features(
        read_logs(spark, data_dir).select("row_id", *IDENTIFIERS, *stats), forecasts
    )
    predictions = df.drop(*stats).withColumns(
        {name: clip_negative(col(name)) for name in get_feature_names(forecasts)}
    )
    output = output or make_unique_path(spark, "predictions")
    write_csv(predictions, output)
    return read_csv(spark, output, predictions.schema)


def preview_predictions(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Return the first five slate rows by player and date, with each player's season-average receiving yards."""
    preview_df = first_predictions(
        read_table(spark, data_dir, "next_games"), tie_break="slate_id"
    )
    player_logs = semi_join(load_logs(spark, data_dir, season), preview_df, "player_id")
    averages = player_averages(player_logs, "rec_yards", "average")
    forecast = clip_negative(coalesce("average", lit(0.0))).alias("pred_rec_yards")
    predictions = join_null_safe(preview_df, averages, ["player_id"]).select(
        "slate_id", *IDENTIFIERS, forecast
    )
    return first_predictions(predictions, tie_break="slate_id")


def fold_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the three-game forecast per target and time-series fold."""
    return _compute_fold_mae(
        _build_validation_baselines(spark, data_dir, DEFAULT_TARGETS)
    )


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per time-series fold, scoring starter status by the previous game's snap share."""
    return _compute_fold_auc(_build_validation_baselines(spark, data_dir, [STARTER]))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the baseline cross-validation metrics into one row per target."""
    examples = _build_validation_baselines(spark, data_dir, list(BASELINES))
    auc_df = _compute_fold_auc(examples).withColumn("target", lit(STARTER))
    return metrics.summarize_folds(
        _compute_fold_mae(examples).unionByName(auc_df, allowMissingColumns=True)
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per season, scoring starter status by mean snap share over the previous five games."""
    snap_share = trailing_forecast("snap_pct", games=5)
    df = add_window_features(read_logs(spark, data_dir), [snap_share])
    score = f"coalesce({snap_share.name}, 0D)"
    label = f"int({STARTER} <=> 1)"
    return metrics.approximate_area_under_curve(df, score, label, by=["season"])


def _build_validation_baselines(
    spark: SparkSession, data_dir: str, targets: Sequence[str]
) -> Examples:
    labels = Labels.of(
        read_table(spark, data_dir, "player_stats"), targets, binary=[STARTER]
    )
    forecasts = [BASELINES[target] for target in targets]
    df = add_window_features(labels.logs, forecasts, same_date=labels.totals)
    df = fill_missing_numeric(
        df.select("row_id", *LABEL_KEYS, *get_feature_names(forecasts), *labels.totals)
    )
    examples = assign_folds(Examples.of(df, labels))
    return examples.with_rows(examples.rows.filter(col("fold") != ALWAYS_TRAINING))


def _compute_fold_mae(examples: Examples) -> DataFrame:
    target_by_forecast = {BASELINES[target].name: target for target in DEFAULT_TARGETS}
    mae_df = metrics.mean_absolute_errors(examples, target_by_forecast, by=["fold"])
    return mae_df.select("target", "fold", col(WEIGHT).alias("n_valid"), "mae")


def _compute_fold_auc(examples: Examples) -> DataFrame:
    return metrics.area_under_curve(
        examples.rows,
        BASELINES[STARTER].name,
        label_column_name(STARTER),
        ["fold"],
        WEIGHT,
    )
