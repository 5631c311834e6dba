"""Jobs that build labels and time-series cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.names import LABEL_KEYS
from panelcast.operators.folds import (
    DEFAULT_FOLDS,
    describe_folds,
    build_numbered_pairs,
    compute_date_aligned_folds,
)
from panelcast.operators.labels import Labels, label_column_name, join_label_pairs
from panelcast.sources.tables import read_logs, read_table

LABELLED_TARGETS = ("rec_yards", "receptions", "targets", "is_starter", "fumbles")


def join_labels(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = LABELLED_TARGETS
) -> DataFrame:
    """Join feature rows to label rows and return every training pair with its label for each target."""
    labels = Labels.of(read_table(spark, data_dir, "player_stats"), targets)
    pairs = join_label_pairs(labels.logs.select("row_id", *LABEL_KEYS), labels.rows)
    return pairs.select(
        "row_id",
        "label_row_id",
        *LABEL_KEYS,
        *(pairs[label_column_name(name)].alias(name) for name in targets)
    )


def time_series_folds(
    spark: SparkSession, data_dir: str, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Assign each training pair a chronological sequence number and its validation fold."""
    return build_numbered_pairs(read_logs(spark, data_dir), n_folds)


def fold_boundaries(
    spark: SparkSession, data_dir: str, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Summarize each fold's sizes, boundary dates and number of training pairs on its first validation date."""
    return describe_folds(read_logs(spark, data_dir), n_folds)


def approx_time_folds(
    spark: SparkSession, data_dir: str, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Compute cutoff dates for folds of roughly equal size, never splitting a date across folds."""
    return compute_date_aligned_folds(read_logs(spark, data_dir), n_folds)
