"""Tests comparing model jobs with an exact single-machine reference implementation."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from panelcast.plans import streams
from panelcast.plans.shared_sql import LOGS, WIDTHS, WINDOW_STATS
from tests.brute_force import ReferenceGLM, folds, table, build_training_pairs
from tests.support import to_pandas

SOURCE = ["source", "source_id"]
IDENTIFIERS = ["player_id", "player_name", "game_id", "game_date"]


def by(df: pd.DataFrame, keys) -> pd.DataFrame:
    return df.sort_values(keys, ignore_index=True)


def test_streamed_slate_rows_are_scored_independently(spark, messy_dir, short_slices):
    model = ReferenceGLM(build_training_pairs(messy_dir, season=2023), "receptions")
    logs = table(
        messy_dir,
        f"FROM {LOGS} WHERE season = 2023 ORDER BY game_date NULLS LAST, row_id",
    )
    slate = table(messy_dir, "FROM next_games ORDER BY slate_id")

    def compute_features(row) -> dict:
        games = logs[
            (logs.player_id == row.player_id)
            & (pd.isna(row.game_date) | (logs.game_date <= row.game_date))
        ]
        stats = (
            games[list(WINDOW_STATS)]
            .reset_index(drop=True)
            .reindex(range(len(games) + 1))
        )
        rolling_means = [
            stats.tail(width).mean().add_suffix(f"_roll{width}_mean")
            for width in WIDTHS
        ]
        ewm_means = [
            stats.ewm(span=width, adjust=False)
            .mean()
            .iloc[-1]
            .add_suffix(f"_ewm{width}")
            for width in WIDTHS
        ]
        return pd.concat(rolling_means + ewm_means).to_dict()

    features_df = (
        pd.DataFrame(map(compute_features, slate.itertuples()))
        .reindex(columns=model.features)
        .fillna(0.0)
    )
    result = by(to_pandas(streams.stream_score_slate(spark, messy_dir)), "slate_id")
    pd.testing.assert_frame_equal(
        result[["slate_id", *IDENTIFIERS]], slate[["slate_id", *IDENTIFIERS]]
    )
    assert_allclose(result.pred_receptions, model.predict(features_df), rtol=1e-5)
