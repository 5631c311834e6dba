"""Single-node reference implementation of training that enumerates every pair, used to validate the Spark jobs."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from panelcast.plans import features_sql
from panelcast.plans.shared_sql import LOGS
from tests.support import run_sql

LABELS = ["rec_yards", "receptions", "targets", "carries", "rec_tds", "is_starter"]


def restrict_to_season(query: str, season: int | None) -> str:
    """Wrap ``query`` so that ``player_stats`` is filtered to ``season``, if given."""
    if season is None:
        return query
    return f"WITH player_stats AS (FROM main.player_stats WHERE season = {season}) FROM ({query})"


def table(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def get_feature_names(features: pd.DataFrame) -> list[str]:
    return [
        name
        for name in features.select_dtypes("float64")
        if name not in (*LABELS, "week_no", "source_id")
    ]


def build_training_pairs(
    data_dir: str,
    features: str = features_sql.DEFAULT_FEATURES,
    season: int | None = None,
) -> pd.DataFrame:
    """Join each feature row to all label rows with the same player and date, sorted in fold order."""
    logs_df = table(data_dir, restrict_to_season(f"FROM {LOGS}", season))
    labels_df = logs_df[["row_id", "player_id", "game_date"]].join(
        logs_df[LABELS].fillna(0.0)
    )
    features_df = table(data_dir, restrict_to_season(features, season)).merge(
        logs_df[["row_id", "season", "week_no"]], on="row_id"
    )
    pairs = features_df.merge(
        labels_df, on=["player_id", "game_date"], suffixes=("", "_of_label")
    )
    return pairs.sort_values(
        ["game_date", "row_id", "row_id_of_label"], ignore_index=True
    )


def folds(
    pairs: pd.DataFrame, n_folds: int = 5
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    fold_size = len(pairs) // (n_folds + 1)
    fold_starts = range(len(pairs) - n_folds * fold_size, len(pairs), fold_size)
    return [(pairs[:start], pairs[start : start + fold_size]) for start in fold_starts]


class ReferenceGLM:
    """Exact Poisson regression for count labels, or exact logistic regression for ``is_starter``."""

    def __init__(
        self, pairs: pd.DataFrame, label: str, features: Sequence[str] | None = None
    ) -> None:
        self.features = list(features or get_feature_names(pairs))
        self.is_logistic = label == "is_starter"
        x = self._inputs(pairs)
        y = pairs[label].to_numpy()
        ridge = np.diag(
            [0.0] + [1.0 if self.is_logistic else 1e-4 * len(y)] * len(self.features)
        )
        self.weights = np.zeros(x.shape[1])
        for _ in range(200):
            mean = self.predict(pairs)
            variance = mean * (1 - mean) if self.is_logistic else mean
            newton_step = np.linalg.solve(
                x.T * variance @ x + ridge, x.T @ (mean - y) + ridge @ self.weights
            )
            max_change = np.abs(x @ newton_step).max()
            self.weights -= newton_step / max(1.0, max_change / 2)
            if max_change < 1e-9:
                return
        raise AssertionError("The brute-force fit did not converge")

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        linear_predictor = self._inputs(df) @ self.weights
        return (
            1 / (1 + np.exp(-linear_predictor))
            if self.is_logistic
            else np.exp(linear_predictor)
        )

    def _inputs(self, df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(df)), df[self.features]])


def poisson_mae(
    train_df: pd.DataFrame, validation_df: pd.DataFrame, label: str
) -> float:
    return np.abs(
        ReferenceGLM(train_df, label).predict(validation_df) - validation_df[label]
    ).mean()


def roc_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs that the scores rank correctly."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels != 1])).mean() + 1
    ) / 2
